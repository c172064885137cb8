"""Distributed suffix sorting by prefix doubling (Manber and Myers, 1993), with discarding.

The first pass ranks every position by a short byte prefix. Each later pass sorts the pairs
`(rank[p], rank[p + offset])`, doubling the ranked prefix length. Positions with a unique rank are
discarded. Iteration stops when no positions remain or the prefix covers the whole window.

Positions are packed into *blocks*, with one row holding many positions. Each pass is a sample sort: blocks
range-partition their distinct pairs, each range sorts its pairs and replies with the new ranks, and the
blocks map those ranks back to their positions. Pairs are deduplicated within each block before the
shuffle, so even a passage that appears in a third of all documents causes no task skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltwork.llm.arrays import (
    changes,
    from_binary_array,
    encode_big_endian,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_binary_array,
    decode_big_endian,
)
from smeltwork.llm.steps import store
from smeltwork.llm.workers import (
    map_batches,
    map_groups,
    map_texts,
    task_count,
    get_entries_per_task,
)
from smeltwork.sources.scratch import new_scratch_folder, temporary_scratch

_PASSAGES_SCHEMA = (
    "doc_ids array<long>, starts array<long>, lengths array<long>, symbols binary"
)
_SPANS_SCHEMA = "doc_id long, start long, end long"

# Longest prefix, in bytes, that can be ranked with two sorts of 64-bit integers.
_INITIAL_DEPTH = 13
_SAMPLES_PER_RANGE = 32
# Apply new ranks in this many rounds, because the shuffle that joins blocks with their replies copies both.
_NUM_ROUNDS = 3


@dataclass(frozen=True)
class _SortPass:
    """A sort pass that ranks `depth`-byte prefixes. Each `width`-byte input symbol represents `known` bytes of text.

    In the first pass the symbols are the raw text. In later passes they are ranks, with 0 for a discarded position.
    """

    known: int
    depth: int
    width: int

    def keys(self, block: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's active positions and their sort keys, one row of bytes per position."""
        symbols = from_binary_array(block["symbols"])[0]
        lengths = _get_list_values(block, "lengths")
        positions = concat_ranges(
            lengths_to_offsets(lengths)[:-1], np.maximum(lengths - self.depth + 1, 0)
        )
        if self.known == 1:
            prefixes = np.ndarray(
                len(symbols) - self.depth + 1, f"V{self.depth}", symbols, strides=(1,)
            )
            return positions, prefixes[positions].view(np.uint8).reshape(-1, self.depth)
        offset = self.depth - self.known
        is_active = decode_big_endian(symbols.reshape(-1, self.width)) != 0
        positions = positions[is_active[positions] & is_active[positions + offset]]
        pairs = symbols.view(f"V{self.width}").take(
            np.column_stack((positions, positions + offset)).ravel()
        )
        return positions, pairs.view(np.uint8).reshape(-1, 2 * self.width)

    @property
    def key_bytes(self) -> int:
        return self.depth if self.known == 1 else 2 * self.width


def find_repeated_windows(passages: DataFrame, window: int) -> DataFrame:
    """Find the spans `(doc_id, start, end)` covered by `window`-byte substrings that also occur in a smaller `doc_id`.

    `passages` must be a materialized table of `doc_id`, `start`, `text` (at least `window` bytes) and `likeness`.
    Passages with equal `likeness` are co-located in a block. Spans may overlap. The result is backed by scratch data.
    """
    spark = passages.sparkSession
    num_positions = passages.agg(F.sum(F.length("text"))).first()[0] or 0
    range_size = max(
        math.ceil(num_positions / task_count(spark, num_positions)), _SAMPLES_PER_RANGE
    )
    clustered = passages.repartitionByRange(
        "likeness", "doc_id", "start"
    ).sortWithinPartitions("likeness")
    blocks, folder = map_texts(
        clustered, _build_block, _PASSAGES_SCHEMA, get_entries_per_task(spark) // 4
    ), new_scratch_folder(spark, "blocks")
    blocks = store(
        blocks.select(F.monotonically_increasing_id().alias("block"), "*"), folder
    )

    step = _SortPass(known=1, depth=min(_INITIAL_DEPTH, window), width=1)
    while not blocks.isEmpty():
        range_bounds = _sample_range_bounds(blocks, step, range_size)
        if step.depth == window:
            return _find_later_occurrences(blocks, step, range_bounds)
        previous_folder, folder = folder, new_scratch_folder(spark, "ranks")
        with temporary_scratch():
            round_dfs, width = _rerank_blocks(blocks, step, range_bounds, range_size)
            blocks = reduce(
                DataFrame.union,
                [store(df, folder / str(i)) for i, df in enumerate(round_dfs)],
            )
        previous_folder.remove()
        step = _SortPass(
            known=step.depth, depth=min(2 * step.depth, window), width=width
        )
    return passages.select("doc_id", "start", F.col("start").alias("end")).limit(0)


def _build_block(passages: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = from_binary_array(passages["text"])
    columns = {
        "doc_ids": passages["doc_id"],
        "starts": passages["start"],
        "lengths": np.diff(offsets),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(passages)], values)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {**list_columns, "symbols": to_binary_array(data, offsets[[0, -1]])}
    )


def _get_list_values(block: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return block[name][0].values.to_numpy()


def _iter_blocks(blocks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (blocks.slice(row, 1) for row in range(len(blocks)))


def _sample_range_bounds(
    blocks: DataFrame, step: _SortPass, range_size: int
) -> np.ndarray:
    """Estimate boundary keys for ranges of about `range_size` active positions, using a fixed sample size per range."""

    def sample_keys(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batch):
            keys = step.keys(block)[1]
            rng = np.random.default_rng([block["block"][0].as_py(), step.depth])
            sample_size = rng.binomial(len(keys), _SAMPLES_PER_RANGE / range_size)
            yield pa.record_batch(
                {
                    "keys": [
                        keys[
                            rng.choice(len(keys), sample_size, replace=False)
                        ].tobytes()
                    ]
                }
            )

    samples = b"".join(
        row["keys"] for row in map_batches(blocks, sample_keys, "keys binary").collect()
    )
    return np.unique(
        np.sort(np.frombuffer(samples, f"S{step.key_bytes}"))[
            _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
        ]
    )


def _dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense rank of each key and one representative row index per rank."""
    num_keys, width = keys.shape
    ranks = np.zeros(num_keys, np.uint64)
    offset = 0
    chunk_bytes = 8
    while offset < width:
        values = ranks << np.uint64(8 * chunk_bytes % 64) | decode_big_endian(
            keys[:, offset : offset + chunk_bytes]
        )
        order = np.argsort(values)
        is_run_start = changes(values[order])
        ranks[order] = np.cumsum(is_run_start) - 1
        offset = offset + chunk_bytes
        chunk_bytes = (64 - num_keys.bit_length()) // 8
    return ranks.view(np.int64), order[is_run_start]


def _min_by_rank(values: np.ndarray, ranks: np.ndarray, num_ranks: int) -> np.ndarray:
    min_values = np.full(num_ranks, np.iinfo(np.int64).max)
    np.minimum.at(min_values, ranks, values)
    return min_values


def _doc_ids_by_position(block: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.repeat(
        _get_list_values(block, "doc_ids"), _get_list_values(block, "lengths")
    )


def _build_requests(
    blocks: DataFrame, step: _SortPass, range_bounds: np.ndarray, with_owners: bool
) -> DataFrame:
    """Split each block's sorted distinct keys by range. If `with_owners`, include each key's smallest `doc_id`."""

    def partition_keys(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batch):
            positions, keys = step.keys(block)
            ranks, distinct_indices = _dense_ranks(keys)
            distinct_keys = keys.ravel().view(range_bounds.dtype)[distinct_indices]
            sizes = np.diff(
                np.searchsorted(distinct_keys, range_bounds),
                prepend=0,
                append=len(distinct_keys),
            )
            range_ids = np.flatnonzero(sizes)
            offsets = lengths_to_offsets(sizes[range_ids])
            columns = {
                "block": pa.repeat(block["block"][0], len(range_ids)),
                "range": range_ids,
                "keys": to_binary_array(distinct_keys, offsets),
            }
            if with_owners:
                columns["owners"] = to_binary_array(
                    _min_by_rank(
                        _doc_ids_by_position(block)[positions],
                        ranks,
                        len(distinct_keys),
                    ),
                    offsets,
                )
            yield pa.record_batch(columns)

    return map_batches(
        blocks,
        partition_keys,
        "block long, range long, keys binary" + ", owners binary" * with_owners,
    )


def _answer_requests(requests: DataFrame, range_handler: partial) -> DataFrame:
    """Apply `range_handler` to each range's requests and materialize the replies."""
    # Materializing the replies frees the larger requests before the new ranks take up space.
    return store(
        map_groups(
            requests, "range", range_handler, "block long, range long, answers binary"
        )
    )


def _apply_replies(
    blocks: DataFrame, replies: DataFrame, block_handler: partial, schema: str
) -> DataFrame:
    """Cogroup blocks with their replies and call `block_handler` with each block and its answers in key order."""

    def process_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        return block_handler(
            block, from_binary_array(replies.sort_by("range")["answers"])[0]
        )

    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _rerank_blocks(
    blocks: DataFrame, step: _SortPass, range_bounds: np.ndarray, range_size: int
) -> tuple[list[DataFrame], int]:
    """Return the reranked blocks that still have active positions (one DataFrame per round) and the bytes per rank.

    Each range assigns ranks from its own reserved interval, four times its expected size. Ranks therefore
    have gaps but preserve suffix order, and no range depends on another range's key count.
    """
    ranks_per_range = 4 * range_size
    width = math.ceil(
        (2 * ranks_per_range * (len(range_bounds) + 1) + 1).bit_length() / 8
    )
    requests = _build_requests(blocks, step, range_bounds, with_owners=False)
    replies = _answer_requests(
        requests, partial(_rank_range, step, ranks_per_range, width)
    )
    handler = partial(_apply_ranks, step, width)
    schema = f"block long, {_PASSAGES_SCHEMA}"
    round_filters = (
        F.pmod(F.xxhash64("block"), F.lit(_NUM_ROUNDS)) == i for i in range(_NUM_ROUNDS)
    )
    return [
        _apply_replies(blocks.filter(cond), replies.filter(cond), handler, schema)
        for cond in round_filters
    ], width


def _rank_range(
    step: _SortPass, stretch: int, width: int, requests: pa.Table
) -> pa.Table:
    """Return each key's rank, packed with a low bit that is set if the key occurs in multiple blocks."""
    keys, offsets = from_binary_array(requests["keys"])
    ranks, distinct_indices = _dense_ranks(keys.reshape(-1, step.key_bytes))
    if len(distinct_indices) > stretch:
        raise OverflowError("the sample of sort keys missed a large part of them")
    answers = (requests["range"][0].as_py() * stretch + 1 + ranks) << 1 | (
        np.bincount(ranks) > 1
    )[ranks]
    encoded_answers = to_binary_array(
        encode_big_endian(answers, width), offsets // step.key_bytes
    )
    return requests.select(["block", "range"]).append_column("answers", encoded_answers)


def _apply_ranks(
    step: _SortPass, width: int, block: pa.Table, answers: np.ndarray
) -> pa.Table:
    positions, keys = step.keys(block)
    local_ranks = _dense_ranks(keys)[0]
    answers = decode_big_endian(answers.reshape(-1, width))
    is_repeated = (answers & 1).astype(bool) | (np.bincount(local_ranks) > 1)
    ranks = np.zeros(_get_list_values(block, "lengths").sum(), np.uint64)
    ranks[positions] = ((answers >> 1) * is_repeated)[local_ranks]
    symbols = to_binary_array(
        encode_big_endian(ranks, width), np.array([0, len(ranks)])
    )
    return (
        block.drop_columns("symbols")
        .append_column("symbols", symbols)
        .slice(0, int(is_repeated.any()))
    )


def _find_later_occurrences(
    blocks: DataFrame, step: _SortPass, range_bounds: np.ndarray
) -> DataFrame:
    """Run the final pass, where equal keys are equal windows and each key resolves to its smallest `doc_id`."""
    replies = _answer_requests(
        _build_requests(blocks, step, range_bounds, with_owners=True),
        partial(_find_first_doc_ids, step),
    )
    return _apply_replies(blocks, replies, partial(_build_spans, step), _SPANS_SCHEMA)


def _find_first_doc_ids(step: _SortPass, requests: pa.Table) -> pa.Table:
    doc_ids, offsets = from_binary_array(requests["owners"], np.int64)
    ranks, distinct_indices = _dense_ranks(
        from_binary_array(requests["keys"])[0].reshape(-1, step.key_bytes)
    )
    first_doc_ids = _min_by_rank(doc_ids, ranks, len(distinct_indices))[ranks]
    return requests.select(["block", "range"]).append_column(
        "answers", to_binary_array(first_doc_ids, offsets)
    )


def _build_spans(step: _SortPass, block: pa.Table, answers: np.ndarray) -> pa.Table:
    positions, keys = step.keys(block)
    dup_positions = positions[
        _doc_ids_by_position(block)[positions]
        > answers.view(np.int64)[_dense_ranks(keys)[0]]
    ]
    offsets = lengths_to_offsets(_get_list_values(block, "lengths"))
    passages = np.searchsorted(offsets, dup_positions, "right") - 1
    run_bounds = run_offsets(
        changes(dup_positions - np.arange(len(dup_positions))) | changes(passages)
    )
    run_starts = run_bounds[:-1]
    starts = (
        dup_positions[run_starts]
        + (_get_list_values(block, "starts") - offsets[:-1])[passages[run_starts]]
    )
    ends = starts + np.diff(run_bounds) + step.depth - 1
    return pa.table(
        {
            "doc_id": _get_list_values(block, "doc_ids")[passages[run_starts]],
            "start": starts,
            "end": ends,
        }
    )
