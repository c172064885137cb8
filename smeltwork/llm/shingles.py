"""Word shingling for text.

Text is split into words on ASCII whitespace, with only A-Z lowercased. A shingle is a sequence of `size`
consecutive words. A text with fewer words yields one shingle, and a text with no words yields none.
"""

import numpy as np

from smeltwork.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the set of unhashed shingles, for exact comparison."""
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(size, len(words))))))


def shingle_hashes(
    data: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and the hash count per text."""
    word_hashes, word_offsets = _word_hashes(data, offsets)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    starts = concat_ranges(word_offsets[:-1], shingle_counts)
    available_words = np.repeat(word_counts, shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(size):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes.take(starts + position, mode="clip") * (
            position < available_words
        )
    hashes = mix64(hashes)

    shingle_offsets = lengths_to_offsets(shingle_counts)
    for text_hashes in np.split(hashes, shingle_offsets[1:-1]):
        text_hashes.sort()
    is_distinct = changes(hashes)
    is_distinct[shingle_offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_distinct], np.diff(
        lengths_to_offsets(is_distinct)[shingle_offsets]
    )


def _word_hashes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word in 8-byte chunks, and return the hashes and each text's offset into them."""
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    lowercased = data | ((data >= ord("A")) & (data <= ord("Z"))).view(
        np.uint8
    ) * np.uint8(0x20)
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(0, chunk_counts) << 3
    remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
    excess_bits = (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
    chunks = (
        sliding_uint64(lowercased)[np.repeat(starts, chunk_counts) + chunk_offsets]
        << excess_bits
    )
    prefix_sums = np.cumsum(
        mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)
    )[np.cumsum(chunk_counts) - 1]
    return np.diff(prefix_sums, prepend=np.uint64(0)), np.searchsorted(starts, offsets)
