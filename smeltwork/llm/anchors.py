"""Filter out text that cannot contain duplicate substrings before suffix sorting.

The *anchor* of a byte window is the minimum hash of its n-grams (a minimizer; Roberts et al., 2004).
Identical windows have identical anchors, and adjacent windows usually share one. If a window's anchor
appears in no other document, neither does the window, and checking this takes only about one entry per
ten bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltwork.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    sliding_uint64,
    from_binary_array,
    concat_ranges,
    run_offsets,
    mix64,
    to_binary_array,
)
from smeltwork.llm.sieve import Entries, EntryLayout
from smeltwork.llm.steps import store, stored
from smeltwork.llm.workers import map_texts, task_count

# Each run of windows with the same anchor has a tag: its start in the high bits, length - 1 in the low bits.
_RUN_BITS = 6
_PASSAGE_WINDOWS = 1 << 16


@stored
def candidate_passages(
    texts: DataFrame, window: int, total_bytes: int, longest_text: int
) -> DataFrame:
    """Return passages of `texts` that cover every substring of `window` bytes shared by two or more documents.

    Each passage has a `doc_id`, a `start` byte offset and a binary `text`. Similar passages tend to have
    the same `likeness` hash.
    """
    gram = window if window <= 8 else max(8, 2 * window // 3 - 1)
    tag_bits = longest_text.bit_length() + _RUN_BITS
    num_anchors = 2 * total_bytes // min(window - gram + 2, 1 << _RUN_BITS)
    layout = EntryLayout(
        task_count(texts.sparkSession, num_anchors),
        hash_bits=32,
        tag_bits=tag_bits,
        payload_bits=tag_bits,
    )
    shared = store(layout.shared(texts, partial(_find_anchor_runs, window, gram)))
    runs = (
        shared.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("tag", "key")).alias("runs"))
    )
    schema = "doc_id long, start long, text binary, likeness long"
    return map_texts(
        texts.join(runs, "doc_id"), partial(_extract_passages, window), schema
    )


def _find_anchor_runs(window: int, gram: int, texts: pa.RecordBatch) -> Entries:
    """Return one entry per run of windows with the same anchor. Every text must be at least `window` bytes long."""
    data, offsets = from_binary_array(texts["text"])
    anchors = _sliding_minimum(_hash_ngrams(data, gram), window - gram + 1)[
        : len(data) - window + 1
    ]
    stops = offsets[1:] - window + 1
    is_run_start = changes(anchors)
    is_run_start[offsets[:-1]] = is_run_start[stops[:-1]] = True
    bounds = run_offsets(is_run_start)
    for long_run in np.flatnonzero(np.diff(bounds) > 1 << _RUN_BITS):
        is_run_start[bounds[long_run] : bounds[long_run + 1] : 1 << _RUN_BITS] = True
    bounds = run_offsets(is_run_start)

    first_runs = np.searchsorted(bounds, offsets[:-1])
    run_counts = np.searchsorted(bounds, stops) - first_runs
    run_indices = concat_ranges(first_runs, run_counts)
    starts = bounds[run_indices]
    tags = (starts - np.repeat(offsets[:-1], run_counts)) << _RUN_BITS | (
        bounds[run_indices + 1] - starts - 1
    )
    return (
        np.repeat(texts["doc_id"].to_numpy(), run_counts),
        mix64(anchors[starts]),
        tags,
    )


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    span = min(gram, 8)
    hashes = sliding_uint64(data) << np.uint64(64 - 8 * span)
    hashes *= GOLDEN_GAMMA
    while span < gram:
        step = min(span, gram - span)
        hashes ^= hashes >> 29
        combined = hashes[:-step] * GOLDEN_GAMMA
        combined += hashes[step:]
        hashes, span = combined, span + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _extract_passages(window: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent runs within each document and extract the bytes covered by their windows."""
    data, offsets = from_binary_array(docs["text"])
    tags, keys = (field.to_numpy() for field in docs["runs"].flatten().flatten())
    doc_indices = np.repeat(
        np.arange(len(docs)), docs["runs"].value_lengths().to_numpy()
    )
    order = np.argsort((offsets[doc_indices] << _RUN_BITS) + tags)
    starts = tags[order] >> _RUN_BITS
    lengths = (tags[order] & ((1 << _RUN_BITS) - 1)) + 1
    is_passage_start = changes(doc_indices) | changes(starts // _PASSAGE_WINDOWS)
    is_passage_start[1:] |= starts[1:] != (starts + lengths)[:-1]
    first_runs = np.flatnonzero(is_passage_start)
    sizes = np.add.reduceat(lengths, first_runs) + window - 1
    passage_bytes = data[
        concat_ranges(offsets[doc_indices[first_runs]] + starts[first_runs], sizes)
    ]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices[first_runs]),
            "start": starts[first_runs],
            "text": to_binary_array(passage_bytes, np.append(0, np.cumsum(sizes))),
            "likeness": np.minimum.reduceat(keys[order], first_runs),
        }
    )
