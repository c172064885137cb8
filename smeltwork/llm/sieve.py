"""Prefilter a large hash index down to the few keys that occur in more than one document.

A text index has an entry for every few bytes, and most keys occur only once. Stored as Spark rows, the
entries would be many times the size of the corpus. Instead they are packed into a few bytes each for the
shuffle, and only those with a shared key are expanded into rows. Packing truncates the keys, which can
cause a few false positives but no false negatives.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smeltwork.llm.arrays import (
    changes,
    from_binary_array,
    encode_big_endian,
    run_offsets,
    hash_to_bucket,
    mix64,
    to_binary_array,
    decode_big_endian,
)
from smeltwork.llm.workers import map_texts, get_entries_per_task

type Entries = tuple[np.ndarray, np.ndarray, np.ndarray]

_PACKED_SCHEMA = (
    "task long, bucket long, crowded boolean, doc_ids binary, entries binary"
)

# A key that occurs more often than this in one batch is treated as hot without checking other batches.
_HOT_HASH_THRESHOLD = 12
# A key with more entries than this is emitted even if all are passive, so that no task has to buffer them.
_MAX_BUFFERED = 4096
# Entry states within a task: not yet classified, has a hot hash, or represents a key that was already emitted.
_UNDECIDED, _CROWDED, _REPORTED = range(3)


class _Buffer(NamedTuple):
    entries: np.ndarray
    doc_ids: np.ndarray
    buckets: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class EntryLayout:
    """Bit layout of a packed entry: at least `hash_bits` of its hash, followed by a tag in the low `tag_bits`.

    Two entries have the same key if they match in all but the lowest `payload_bits`. Entries whose tag has
    any bit of `passive_mask` set are passive: they match non-passive entries, but not each other.
    """

    buckets: int
    hash_bits: int
    tag_bits: int
    payload_bits: int
    passive_mask: int = 0

    @property
    def _width(self) -> int:
        return min(8, math.ceil((self.hash_bits + self.tag_bits) / 8))

    def shared(
        self, texts_df: DataFrame, extract_entries: Callable[[pa.RecordBatch], Entries]
    ) -> DataFrame:
        """Return `key`, `doc_id` and `tag` for entries whose key is in another document, plus a few false positives.

        `extract_entries` returns the ids, hashes and tags for a batch of `texts_df`. An entry's target task depends
        on its batch, so the texts are sorted first: a retried task must produce the same batches.
        """
        entries_per_task = get_entries_per_task(texts_df.sparkSession)
        sorted_df = texts_df.sortWithinPartitions("doc_id")
        packed_df = map_texts(
            sorted_df,
            lambda batch: self._pack(*extract_entries(batch)),
            _PACKED_SCHEMA,
            entries_per_task // 2,
        )

        def filter_shared(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return self._sift(
                _coalesce_batches(batches, 2 * entries_per_task * (8 + self._width))
            )

        return packed_df.groupBy("task").applyInArrow(
            filter_shared, "key long, doc_id long, tag long"
        )

    def _pack(
        self, doc_ids: np.ndarray, hashes: np.ndarray, tags: np.ndarray
    ) -> pa.RecordBatch:
        """Pack a batch of entries into one row per bucket and kind: regular, first hot or repeated hot.

        For each hot hash, only the first entry goes to its bucket's task. The rest are salted by batch,
        so that even a key found in a third of all documents causes no skew.
        """
        hot_indices, repeat_indices = _find_hot_hashes(hashes)
        group_ids = hash_to_bucket(hashes, self.buckets) * 3
        group_ids[hot_indices] += 1
        group_ids[repeat_indices] += 1
        group_ids = group_ids.astype(np.min_scalar_type(3 * self.buckets))
        order = np.argsort(group_ids, kind="stable")
        offsets = run_offsets(changes(group_ids[order]))
        bucket, kind = np.divmod(group_ids[order[offsets[:-1]]].astype(np.int64), 3)
        salt = hash_to_bucket(mix64(doc_ids[:1].view(np.uint64)), self.buckets).sum()
        entries = hashes << np.uint64(self.tag_bits) | tags.astype(np.uint64)
        return pa.record_batch(
            {
                "task": (bucket + salt * (kind == 2)) % self.buckets,
                "bucket": bucket,
                "crowded": kind > 0,
                "doc_ids": to_binary_array(doc_ids[order], offsets),
                "entries": to_binary_array(
                    encode_big_endian(entries[order], self._width), offsets
                ),
            }
        )

    def _unpack(self, packed: pa.Table) -> _Buffer:
        doc_ids, offsets = from_binary_array(packed["doc_ids"], np.int64)
        buckets, is_hot = (
            np.repeat(packed[name].to_numpy(), np.diff(offsets))
            for name in ("bucket", "crowded")
        )
        entries = decode_big_endian(
            from_binary_array(packed["entries"])[0].reshape(-1, self._width)
        )
        return _Buffer(entries, doc_ids, buckets, is_hot * np.uint8(_CROWDED))

    def _sift(self, chunks: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
        """Emit entries as soon as their key is known to be shared, keeping one buffered entry per emitted key.

        Task memory therefore scales with the number of distinct keys, not with their frequency.
        """
        buffer = None
        for incoming in map(self._unpack, chunks):
            buffer = (
                _Buffer(*map(np.concatenate, zip(buffer, incoming, strict=True)))
                if buffer
                else incoming
            )
            shared_indices, representatives = self._shared_places(buffer)
            to_emit = shared_indices[buffer.states[shared_indices] != _REPORTED]
            keys = (
                mix64(buffer.entries[to_emit] >> np.uint64(self.payload_bits)).view(
                    np.int64
                )
                ^ buffer.buckets[to_emit]
            )
            tags = buffer.entries[to_emit].view(np.int64) & ((1 << self.tag_bits) - 1)
            yield pa.record_batch(
                {"key": keys, "doc_id": buffer.doc_ids[to_emit], "tag": tags}
            )

            keep_mask = np.ones(len(buffer.states), bool)
            (
                keep_mask[shared_indices],
                keep_mask[representatives],
                buffer.states[representatives],
            ) = (False, True, _REPORTED)
            buffer = _Buffer(*(column[keep_mask] for column in buffer))

    def _shared_places(self, buffer: _Buffer) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(buffer.entries)
        is_key_start = changes(buffer.entries[order] >> np.uint64(self.payload_bits))
        is_candidate = ~(is_key_start & np.append(is_key_start[1:], True)) | (
            buffer.states[order] != _UNDECIDED
        )
        order = order[is_candidate]
        group_offsets = run_offsets(is_key_start[is_candidate])

        starts = group_offsets[:-1]
        sizes = np.diff(group_offsets)
        doc_ids = buffer.doc_ids[order]
        should_emit = np.minimum.reduceat(doc_ids, starts) != np.maximum.reduceat(
            doc_ids, starts
        )
        should_emit &= np.logical_or.reduceat(
            buffer.entries[order] & np.uint64(self.passive_mask) == 0, starts
        )
        should_emit |= np.logical_or.reduceat(
            buffer.states[order] != _UNDECIDED, starts
        ) | (sizes > _MAX_BUFFERED)
        return np.sort(order[np.repeat(should_emit, sizes)]), order[starts[should_emit]]


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        if (pending_bytes := pending_bytes + batch.nbytes) >= target_bytes:
            yield pa.Table.from_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def _find_hot_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of this batch's hot hashes, both with and without the first occurrence of each."""
    slots = hashes.view(np.int64) & ((1 << (len(hashes) // 2).bit_length()) - 1)
    candidates = np.flatnonzero((np.bincount(slots) > _HOT_HASH_THRESHOLD)[slots])
    _, first_indices, inverse, counts = np.unique(
        hashes[candidates], return_index=True, return_inverse=True, return_counts=True
    )
    is_hot = counts[inverse] > _HOT_HASH_THRESHOLD
    is_repeat = is_hot.copy()
    is_repeat[first_indices] = False
    return candidates[is_hot], candidates[is_repeat]
