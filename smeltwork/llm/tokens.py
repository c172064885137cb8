"""Cached tokenization with a `tokenizers` file, several times faster than encoding whole texts with the library.

A byte-level BPE tokenizer pre-tokenizes text with a fixed pattern and never merges across those boundaries.
This module splits texts at positions where that pattern is guaranteed to split, encodes each distinct
fragment once, and reassembles the token ids with array lookups. The output is identical to the library's.
"""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from smeltwork.llm.arrays import from_binary_array, run_offsets, to_binary_array
from smeltwork.llm.workers import byte_lengths, kept, release_memory, slice_by_size

# Every batch scans the whole cache, so batches should be about this large to amortize the cost.
BATCH_BYTES = 4 << 20
_CACHE_BYTES = 48 << 20
_ENCODE_CALL_BYTES = 1 << 16
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition read on the driver and broadcast to the executors."""

    definition: Broadcast

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        file: str = "byte_bpe_50k.json",
        folder: str | None = None,
    ) -> "Vocabulary":
        """Read and broadcast `file` from `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file)
        return cls(spark.sparkContext.broadcast(path.read_text(encoding="utf-8")))

    def encoder(self, parse_special: bool) -> "Encoder":
        """Return this process's encoder, whose cache is reused across consecutive tokenization tasks."""
        return kept(_get_task_encoder, self.definition.value, parse_special)


class Encoder:
    """Encodes texts without adding special tokens. Those in the input are plain text unless `parse_special` is set."""

    def __init__(self, definition: str, parse_special: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = not parse_special
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        self._solid = _split_safe_byte_mask(json.loads(definition))
        self._cache = self._encoded(pa.array([], pa.binary()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and each text's offset. Nulls are treated as empty."""
        fragments, fragment_offsets = self._fragments(texts)
        release_memory()
        token_ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        release_memory()
        return token_ids.flatten().to_numpy(), token_ids.offsets.to_numpy()[
            fragment_offsets
        ].astype(np.int64)

    def _fragments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split `texts` into one dictionary-encoded array of fragments, and return it with each text's offset."""
        data, offsets = from_binary_array(texts)
        bounds = run_offsets(self._cuts(data, offsets))
        return to_binary_array(data, bounds).dictionary_encode(), np.searchsorted(
            bounds, offsets
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mark fragment starts: at each text, around the last whitespace before a word, and at trailing `,` or `.`."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._solid is not None:
            current_byte, next_byte = data[:-1], data[1:]
            word_follows = np.append(self._solid[data], False)
            word_follows[offsets] = False
            word_follows = word_follows[1:-1]
            is_last_newline = (current_byte == ord("\n")) & word_follows
            is_letter = ((current_byte | 0x20) >= ord("a")) & (
                (current_byte | 0x20) <= ord("z")
            )
            is_boundary[:-2] = (
                is_last_newline | (current_byte == ord(" ")) & word_follows
            )
            is_boundary[1:-1] |= is_last_newline | is_letter & (
                (next_byte == ord(",")) | (next_byte == ord("."))
            )
        is_boundary[offsets] = True
        return is_boundary[:-1]

    def _ids_of(self, fragments: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct fragments. A full cache evicts all fragments not in this batch."""
        indices = pc.index_in(self._cache["fragment"], fragments)
        cached = self._cache.filter(indices.is_valid())
        indices = indices.drop_null().to_numpy()
        missing = np.delete(np.arange(len(fragments)), indices)
        encoded = self._encoded(fragments.take(missing))
        self._cache = pa.concat_tables(
            [self._cache if self._cache.nbytes < _CACHE_BYTES else cached, encoded]
        )
        return (
            pa.concat_tables([cached, encoded])["ids"]
            .combine_chunks()
            .take(np.argsort(np.append(indices, missing)))
        )

    def _encoded(self, fragments: pa.Array) -> pa.Table:
        token_ids = [
            encoding.ids
            for chunk in slice_by_size(byte_lengths(fragments), _ENCODE_CALL_BYTES)
            for encoding in self._tokenizer.encode_batch_fast(
                [
                    fragment.decode(errors="replace")
                    for fragment in fragments[chunk].to_pylist()
                ],
                add_special_tokens=False,
            )
        ]
        return pa.table(
            {"fragment": fragments, "ids": pa.array(token_ids, pa.list_(pa.uint32()))}
        )


def _get_task_encoder(definition: str, parse_special: bool) -> Encoder:
    # Disable tokenizer parallelism by default, since each task has only one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, parse_special)


def _split_safe_byte_mask(definition: dict) -> np.ndarray | None:
    """Return a mask of the bytes that start neither whitespace nor an added token, or None if splitting is unsafe."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    if (
        definition.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            set(token["content"]) & set(" \n,.")
            or token["rstrip"]
            or token["single_word"]
            for token in added_tokens
        )
    ):
        return None
    is_safe = np.arange(256) > ord(" ")
    is_safe[
        _WHITESPACE_LEAD_BYTES
        + [token["content"].encode()[0] for token in added_tokens]
    ] = False
    return is_safe
