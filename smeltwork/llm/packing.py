"""Pack tokenized documents into training sequences without splitting documents that fit in one sequence.

Only the length histogram is collected for the planner in `bin_plan`, and only the resulting plan is broadcast.
The size of both is bounded by the capacity. Token ids are stored as binary in little-endian uint32 format.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.columns import column
from smeltwork.llm.arrays import lengths_to_offsets, concat_ranges, to_binary_array
from smeltwork.llm.bin_plan import plan_bins, runs_to_slots
from smeltwork.llm.steps import store, stored, text_or_empty
from smeltwork.llm.tokens import BATCH_BYTES, Vocabulary
from smeltwork.llm.workers import map_texts
from smeltwork.operators.ordering import with_global_row_number
from smeltwork.operators.skew import hint_hash_join
from smeltwork.sources.datasets import create_local_dataframe


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    end_id: int = 0,
    parse_special: bool = True,
) -> DataFrame:
    """Tokenize each row's `text`, append `end_id`, and split only documents longer than `capacity`.

    Returns `doc_id`, the zero-based `piece` index, its token offset `start`, `length` and `ids`. Only a document's
    first piece can be shorter than `capacity`. A null or empty text yields just `end_id`. Each row is treated as
    a separate document, even if its id is null or duplicated (as happens after mixing). Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    tokenize_batch = partial(
        _tokenize_and_split, vocabulary, capacity, end_id, parse_special
    )
    return map_texts(
        texts,
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
        BATCH_BYTES,
    )


def _tokenize_and_split(
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    parse_special: bool,
    docs: pa.RecordBatch,
) -> pa.RecordBatch:
    ids, offsets = vocabulary.encoder(parse_special).encode(docs["text"])
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    piece_indices = concat_ranges(0, piece_counts)
    ends = (
        np.repeat(token_counts - (piece_counts - 1) * capacity, piece_counts)
        + piece_indices * capacity
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(
                np.repeat(np.arange(len(docs)), piece_counts)
            ),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(
                np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False),
                lengths_to_offsets(lengths),
            ),
        }
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048, **options) -> DataFrame:
    """Bin-pack the output of `tokenize_into_pieces`, assigning each piece a `sequence_id` and an `offset` within it.

    Aims to minimize the number of sequences. Sequences are numbered from 0 and hold at most `capacity` token ids,
    without gaps. Requires `doc_id`, `piece` and `length`. Other columns are passed through, except that existing
    `sequence_id` and `offset` columns are replaced. `options` are forwarded to `plan_bins`.
    """
    piece = F.struct(*map(column, pieces.drop("sequence_id", "offset").columns)).alias(
        "piece"
    )
    row_id = F.monotonically_increasing_id().alias("row")
    sort_hash = F.xxhash64("doc_id", "piece").alias("lot")
    rows = store(pieces.select(row_id, "length", sort_hash, piece))
    assignments = _places(rows.drop("piece"), capacity, options)
    return rows.join(hint_hash_join(assignments), "row").select(
        "piece.*", "sequence_id", "offset"
    )


@stored
def _places(rows: DataFrame, capacity: int, options: dict) -> DataFrame:
    slots = runs_to_slots(
        plan_bins(dict(rows.groupBy("length").count().collect()), capacity, **options)
    )
    first_row_numbers = accumulate((slot.count for slot in slots), initial=1)
    plan = create_local_dataframe(
        rows.sparkSession,
        [
            (*slot, first_row_number)
            for slot, first_row_number in zip(slots, first_row_numbers, strict=False)
        ],
        "length long, count long, first_bin long, per_bin long, first_offset long, first_number long",
    )
    # Pieces and slots are both sorted by length, so the n-th piece maps to the n-th slot.
    slot_index = F.col("number") - F.col("first_number")
    return (
        with_global_row_number(rows, ["length", "lot"], "number")
        .join(F.broadcast(plan), "length")
        .filter((slot_index >= 0) & (slot_index < F.col("count")))
        .select(
            "row",
            (
                F.col("first_bin")
                + F.call_function("div", slot_index, F.col("per_bin"))
            ).alias("sequence_id"),
            (
                F.col("first_offset") + slot_index % F.col("per_bin") * F.col("length")
            ).alias("offset"),
        )
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Build one row per `sequence_id` with its `ids`, plus the pieces' `doc_ids` and `lengths` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
