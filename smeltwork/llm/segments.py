"""Pigeonhole signatures for a set similarity join (Deng, Li, Wen and Feng, 2015).

Sets are grouped into bands by size, and each band partitions the shingle universe into its own number of
segments. Two similar sets differ in at most `d` shingles, for some bound `d`. A set has two *probes* per segment:
the first finds sets that are identical in that segment, and the second finds sets that differ there by one
shingle. Each probe that misses another set implies one more difference, so any `d + 1` probes find all similar
sets, provided that a second probe is never used without the first.

Each set is indexed in its own band and searches for sets of equal or smaller size. It searches its own band, and
also the next lower band, as a *visitor*, if that band covers sizes close enough to its own.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from smeltwork.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    hash_to_bucket,
    mix64,
)
from smeltwork.llm.shingles import shingle_hashes
from smeltwork.llm.sieve import Entries

# A signature's tag stores these two flags in its low bits and the segment index in the higher bits.
DELETION, VISITOR, FLAG_BITS = 1, 2, 2

# `spare` is the number of probes a set may skip, and `blind` is the number that look up an empty subset.
# Each holds one value for the set's own band and one for the next lower band. Each shingle flips one bit of the
# `parities` bitmap, so the Hamming distance between two bitmaps is a lower bound on the number of shingles in
# which the sets differ (Sandes et al., 2020).
SUMMARY_SCHEMA = "doc_id long, n_shingles long, digest binary, band int, spare array<long>, blind array<long>, parities array<long>"
PARITY_WORDS = 16

# Number of segments per difference that a band must tolerate. Any value above 0.5 allows some probes to be skipped.
_SEGMENTS_PER_DIFFERENCE = 0.6
_EXTRA_SEGMENTS = 6


class _SegmentedSets(NamedTuple):
    """Selected sets from a batch, each partitioned into the segments of one band."""

    members: np.ndarray
    bands: np.ndarray
    segment_counts: np.ndarray
    shingles: np.ndarray
    subset_sizes: np.ndarray


@dataclass(frozen=True)
class Segmentation:
    """Partitioning scheme for a given threshold and shingle length. Band `b` covers set sizes up to `2 ** b`."""

    threshold: Fraction
    shingle_words: int

    @classmethod
    def of(cls, threshold: float, shingle_words: int) -> "Segmentation":
        """Create a segmentation, converting the threshold to a simple fraction so that comparisons are exact."""
        if not 0.5 <= threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must lie between 0.5 and 1, and a shingle needs a word"
            )
        return cls(Fraction(threshold).limit_denominator(1_000_000), shingle_words)

    def segment_count(self, band: np.ndarray | int) -> np.ndarray:
        """Return the number of segments that `band` partitions the shingle universe into."""
        max_differences = float(1 / self.threshold - 1) * 2.0**band
        return (
            np.ceil(_SEGMENTS_PER_DIFFERENCE * max_differences).astype(np.int64)
            + _EXTRA_SEGMENTS
        )

    def summarize(self, texts: pa.RecordBatch) -> pa.RecordBatch:
        """Return one `SUMMARY_SCHEMA` row per text. Identical shingle sets have identical digests."""
        shingles, sizes = shingle_hashes(
            *from_binary_array(texts["text"]), self.shingle_words
        )
        spare_probes, blind_probes = np.zeros((2, len(sizes), 2), np.int64)
        max_diff_ratio = (1 - self.threshold) / (1 + self.threshold)
        for band_offset, segmented in enumerate(self._cuts(shingles, sizes)):
            member_sizes = sizes[segmented.members]
            max_differences = (
                (member_sizes + np.minimum(member_sizes, 1 << segmented.bands))
                * max_diff_ratio.numerator
                // max_diff_ratio.denominator
            )
            spare_probes[segmented.members, band_offset] = (
                2 * segmented.segment_counts - max_differences - 1
            )
            blind_prefix_sums = lengths_to_offsets(
                np.maximum(2 - segmented.subset_sizes, 0)
            )
            blind_probes[segmented.members, band_offset] = np.diff(
                blind_prefix_sums[lengths_to_offsets(segmented.segment_counts)]
            )
        num_bits = 64 * PARITY_WORDS
        bit_indices = np.repeat(np.arange(len(sizes)) * num_bits, sizes) + (
            shingles.view(np.int64) & (num_bits - 1)
        )
        parities = np.packbits(
            np.bincount(bit_indices, minlength=len(sizes) * num_bits) & 1
        ).view(np.int64)
        shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
        return pa.record_batch(
            {
                "doc_id": texts["doc_id"],
                "n_shingles": sizes,
                "digest": [
                    hashlib.blake2b(shingle_set, digest_size=16).digest()
                    for shingle_set in shingle_sets
                ],
                "band": _size_band(sizes).astype(np.int32),
                "spare": spare_probes.tolist(),
                "blind": blind_probes.tolist(),
                "parities": parities.reshape(-1, PARITY_WORDS).tolist(),
            }
        )

    def signatures(self, blind_bands: list[int], texts: pa.RecordBatch) -> Entries:
        """Hash each segment's subset and all of its single-shingle deletion variants.

        A constant fraction of all sets is empty in any given segment, so empty subsets are skipped except in
        `blind_bands`, where some set would otherwise have too few probes.
        """
        doc_ids = texts["doc_id"].to_numpy()
        entries = []
        for band_offset, segmented in enumerate(
            self._cuts(
                *shingle_hashes(*from_binary_array(texts["text"]), self.shingle_words)
            )
        ):
            segments = concat_ranges(0, segmented.segment_counts)
            bands = np.repeat(segmented.bands, segmented.segment_counts)
            subset_offsets = lengths_to_offsets(segmented.subset_sizes)
            # Subset hashes are additive, so deleting a shingle only requires subtracting its hash.
            subset_hashes = np.diff(
                np.concatenate((np.zeros(1, np.uint64), np.cumsum(segmented.shingles)))[
                    subset_offsets
                ]
            )
            subset_hashes += (segments << 6 | bands).view(np.uint64) * GOLDEN_GAMMA
            variant_counts = segmented.subset_sizes + 1
            is_deletion = np.ones(variant_counts.sum(), bool)
            is_deletion[lengths_to_offsets(variant_counts)[:-1]] = False
            hashes = np.repeat(subset_hashes, variant_counts)
            hashes[is_deletion] -= segmented.shingles
            tags = (
                np.repeat(segments << FLAG_BITS | band_offset * VISITOR, variant_counts)
                | is_deletion
            )
            keep_mask = (
                np.repeat(
                    segmented.subset_sizes + np.isin(bands, blind_bands), variant_counts
                )
                > is_deletion
            )
            entry_doc_ids = np.repeat(
                np.repeat(doc_ids[segmented.members], segmented.segment_counts),
                variant_counts,
            )
            entries.append(
                (entry_doc_ids[keep_mask], mix64(hashes[keep_mask]), tags[keep_mask])
            )
        return tuple(map(np.concatenate, zip(*entries, strict=True)))

    def _cuts(
        self, shingles: np.ndarray, sizes: np.ndarray
    ) -> Iterator[_SegmentedSets]:
        """Yield the sets segmented for their own bands, then the visitors segmented for the next lower bands."""
        bands = _size_band(sizes)
        is_visitor = (
            sizes * self.threshold.numerator
            <= (1 << bands >> 1) * self.threshold.denominator
        )
        for band_offset, member_mask in enumerate(
            (sizes > 0, is_visitor & (sizes > 0))
        ):
            member_sizes = sizes[member_mask]
            member_bands = bands[member_mask] - band_offset
            member_shingles = shingles[np.repeat(member_mask, sizes)]
            segment_counts = self.segment_count(member_bands)
            subset_ids = np.repeat(
                lengths_to_offsets(segment_counts)[:-1], member_sizes
            ) + hash_to_bucket(member_shingles, np.repeat(segment_counts, member_sizes))
            yield _SegmentedSets(
                member_mask,
                member_bands,
                segment_counts,
                member_shingles,
                np.bincount(subset_ids, minlength=segment_counts.sum()),
            )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)
