"""A small byte-level convolutional network for text classification, implemented in NumPy.

Each text is split into overlapping chunks that cover all of it. The bytes are embedded, convolved with
learned filters and max-pooled within each chunk. The mean and maximum of these activations across
chunks feed a single logistic unit.

The filters are only a few bytes wide and cannot detect repeated words. One embedding channel is therefore
not learned, and instead flags whether the 4-gram ending at each position also occurs shortly before it.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields

import numpy as np

from smeltwork.llm.arrays import lengths_to_offsets, concat_ranges

CHUNK, STRIDE = 128, 112
_CHANNELS, _FILTER_WIDTH, _FILTERS = 6, 6, 24
_REPEAT_LOOKBACK = 24
# A symbol is a byte value, plus 256 if flagged as a repeat. An extra symbol pads texts shorter than a chunk.
_PADDING = 512
_CHUNKS_PER_BATCH = 2048

_TEXTS_PER_BATCH = 16
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 0.05
_MOMENTUM, _SQUARES_DECAY = 0.9, 0.99


def chunk_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into rows of `CHUNK` symbols. Return the chunks and the chunk count per text (at least one)."""
    lengths = np.diff(offsets)
    # Pad between texts so that chunks and repeat detection never cross a text boundary.
    padded_offsets = (
        lengths_to_offsets(np.maximum(lengths, CHUNK) + _REPEAT_LOOKBACK + 4)
        + _REPEAT_LOOKBACK
        + 4
    )
    symbols = np.full(padded_offsets[-1], _PADDING, np.uint16)
    for start, text in zip(padded_offsets, np.split(data, offsets[1:-1]), strict=False):
        symbols[start : start + len(text)] = text
    symbols[_REPEAT_LOOKBACK + 3 :] |= _flag_repeats(symbols) * np.uint16(256)

    last_start = np.maximum(lengths - CHUNK, 0)
    counts = -(-last_start // STRIDE) + 1
    starts = np.repeat(padded_offsets[:-1], counts) + np.minimum(
        concat_ranges(0, counts) * STRIDE, np.repeat(last_start, counts)
    )
    return np.lib.stride_tricks.sliding_window_view(symbols, CHUNK)[starts], counts


def _flag_repeats(symbols: np.ndarray) -> np.ndarray:
    ngrams = np.ndarray(
        len(symbols) - 3,
        np.uint32,
        np.minimum(symbols, 255).astype(np.uint8),
        strides=(1,),
    ).copy()
    is_repeat = np.zeros(len(ngrams) - _REPEAT_LOOKBACK, bool)
    for distance in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat |= (
            ngrams[_REPEAT_LOOKBACK:] == ngrams[_REPEAT_LOOKBACK - distance : -distance]
        )
    return is_repeat & (symbols[_REPEAT_LOOKBACK + 3 :] != _PADDING)


@dataclass
class ByteNet:
    """The network weights. `head` has one row for the mean-pooled features and one for the max-pooled features."""

    embedding: np.ndarray
    filters: np.ndarray
    thresholds: np.ndarray
    head: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNet":
        """Initialize a network with random filters and a zero head, so it predicts 0.5 for every text."""
        weights = (
            rng.normal(0, 0.3, (256, _CHANNELS - 1)),
            rng.normal(0, 0.15, (_FILTERS, _FILTER_WIDTH, _CHANNELS)),
            np.zeros(_FILTERS),
            np.zeros((2, _FILTERS)),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    @property
    def is_trained(self) -> bool:
        return bool(self.head.any() or self.bias.any())

    @property
    def weights(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def probabilities(self, chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each text, given the output of `chunk_texts`."""
        return self._read_out(self._pooled(chunks)[0], counts)[0]

    def gradient(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "ByteNet":
        """Compute the gradient of the mean cross-entropy loss, given the output of `chunk_texts`."""
        activations, positions = self._pooled(chunks, with_places=True)
        probabilities, features = self._read_out(activations, counts)
        grad_logits = (probabilities - labels) / len(labels)

        text_indices = np.repeat(np.arange(len(counts)), counts)
        is_max = activations == features[text_indices, 1]
        tie_counts = np.add.reduceat(
            is_max, lengths_to_offsets(counts)[:-1], dtype=np.int64
        )
        grad_pooled = (
            self.head[0] / counts[text_indices, None]
            + self.head[1] * is_max / tie_counts[text_indices]
        )
        grad_pooled *= grad_logits[text_indices, None] * (activations > 0)

        # Accumulate the upstream gradient for each (tap, filter, symbol) combination.
        first_taps = positions + CHUNK * np.arange(len(chunks))[:, None]
        offsets = (_PADDING + 1) * np.arange(_FILTERS + 1)
        indices = (
            (chunks.take(first_taps + tap) + offsets[:-1]).ravel()
            for tap in range(_FILTER_WIDTH)
        )
        grad_taps = np.stack(
            [
                np.bincount(i, grad_pooled.ravel(), offsets[-1]).reshape(_FILTERS, -1)
                for i in indices
            ]
        )
        grad_symbols = np.einsum("tfs,ftc->sc", grad_taps, self.filters)[:_PADDING, :-1]
        return ByteNet(
            embedding=grad_symbols[:256] + grad_symbols[256:],
            filters=np.einsum("tfs,sc->ftc", grad_taps, self._symbol_vectors()),
            thresholds=-grad_pooled.sum(axis=0),
            head=np.einsum("n,nkf->kf", grad_logits, features),
            bias=grad_logits.sum(keepdims=True),
        )

    def _symbol_vectors(self) -> np.ndarray:
        vectors = np.zeros((_PADDING + 1, _CHANNELS), self.embedding.dtype)
        vectors[:_PADDING, :-1] = np.tile(self.embedding, (2, 1))
        vectors[256:_PADDING, -1] = 1
        return vectors

    def _pooled(
        self, chunks: np.ndarray, with_places: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation per chunk and, if `with_places`, its argmax position."""
        vectors = self._symbol_vectors().T.copy()
        filters = self.filters.reshape(_FILTERS, -1)
        pooled = []
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = chunks[start : start + _CHUNKS_PER_BATCH].T.astype(
                np.intp, order="C"
            )
            # The (position, channel, chunk) layout makes the filter input at each position one contiguous matrix.
            embedded = np.stack([channel.take(batch) for channel in vectors], axis=1)
            maxima = np.full((_FILTERS, batch.shape[1]), -np.inf, filters.dtype)
            positions = np.zeros(maxima.shape, np.uint8)
            for position in range(CHUNK - _FILTER_WIDTH + 1):
                response = filters @ embedded[
                    position : position + _FILTER_WIDTH
                ].reshape(filters.shape[1], -1)
                if with_places:
                    np.maximum(
                        positions,
                        (response > maxima).view(np.uint8) * np.uint8(position),
                        out=positions,
                    )
                np.maximum(maxima, response, out=maxima)
            pooled.append((maxima.T, positions.T))
        maxima, positions = map(np.concatenate, zip(*pooled, strict=True))
        return np.maximum(maxima - self.thresholds, 0), positions

    def _read_out(
        self, activations: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = lengths_to_offsets(counts)[:-1]
        means = np.add.reduceat(activations, starts, dtype=np.float64) / counts[:, None]
        features = np.stack((means, np.maximum.reduceat(activations, starts)), axis=1)
        logits = np.einsum("nkf,kf->n", features, self.head) + self.bias
        return (1 + np.tanh(logits / 2)) / 2, features


def train(
    texts: Sequence[bytes], labels: Sequence[float], steps: int, seed: int
) -> ByteNet:
    """Train a network on whole texts using Adam with linear learning rate decay and decoupled weight decay."""
    rng = np.random.default_rng(seed)
    net = ByteNet.untrained(rng)
    if not texts:
        return net
    labels = np.asarray(labels, np.float64)
    net.bias += np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in net.weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.choice(
            len(texts), min(_TEXTS_PER_BATCH, len(texts)), replace=False
        )
        batch = [texts[index] for index in batch_indices]
        chunks = chunk_texts(
            np.frombuffer(b"".join(batch), np.uint8),
            lengths_to_offsets(list(map(len, batch))),
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        grads = net.gradient(*chunks, labels[batch_indices]).weights
        for param, grad, exp_avg, exp_avg_sq in zip(
            net.weights, grads, exp_avgs, exp_avg_sqs, strict=True
        ):
            exp_avg += (1 - _MOMENTUM) * (grad - exp_avg)
            exp_avg_sq += (1 - _SQUARES_DECAY) * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - _MOMENTUM**step)
                / (np.sqrt(exp_avg_sq / (1 - _SQUARES_DECAY**step)) + 1e-6)
            )
            param -= learning_rate * (update + _WEIGHT_DECAY * param * (param.ndim > 1))
    return net
