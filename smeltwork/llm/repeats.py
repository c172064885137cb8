"""Remove substrings that already occur in an earlier document, using suffix sorting (Lee et al., 2022).

`doubling` sorts the suffixes and detects duplicates. Two lossless prefilters reduce its input: only the first copy
of identical texts is passed on, and `anchors` excludes text that provably occurs in no other document.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltwork.functions.columns import first_match
from smeltwork.llm.anchors import candidate_passages
from smeltwork.llm.doubling import find_repeated_windows
from smeltwork.llm.steps import (
    filter_by_ids,
    find_exact_duplicates,
    dedup_by_id,
    stored,
    text_or_empty,
)
from smeltwork.sources.scratch import materialize


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every byte of `text` covered by a `min_bytes`-byte substring that also occurs under a smaller `doc_id`.

    Texts are compared as UTF-8 bytes. Substrings are matched against the original input and never cross document
    boundaries; repeats within a single document are kept. Adds or replaces these columns:

    - `spans`: the maximal removed ranges as sorted `(start, end)` byte offsets;
    - `kept_bytes`: the remaining bytes, which may contain partial characters;
    - `kept_text`: the remainder as valid text, where a character is removed only if all of its bytes are.

    A null text yields empty `spans` and `kept_bytes`, and a null `kept_text`. Rows with a null id are dropped,
    and duplicate ids are deduplicated by keeping the greatest text.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    docs = dedup_by_id(docs.drop("spans", "kept_bytes", "kept_text"))
    text_bytes = text_or_empty().cast("binary")
    spans = _repeated_spans(
        docs.select(F.col("doc_id").cast("long"), text_bytes.alias("text")), min_bytes
    )
    docs_with_spans = docs.join(spans, "doc_id", "left").withColumns(
        {"spans": F.coalesce("spans", F.array()), "kept_bytes": text_bytes}
    )
    raw_bytes = F.col("kept_bytes")
    kept_bytes = _concat_outside_spans(raw_bytes, lambda offset, _: offset).cast(
        "binary"
    )
    kept_text = _concat_outside_spans(
        raw_bytes,
        lambda offset, direction: _character_boundary(raw_bytes, offset, direction),
    )
    return docs_with_spans.withColumn(
        "kept_text", F.when(F.isnotnull("text"), kept_text)
    ).withColumn("kept_bytes", kept_bytes)


@stored
def _repeated_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    texts = texts.filter(F.length("text") >= min_bytes)
    sizes = materialize(
        texts.select(
            "doc_id",
            F.length("text").cast("long").alias("size"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
    )
    total_size, max_size = sizes.agg(F.sum("size"), F.max("size")).first()
    duplicate_ids = find_exact_duplicates(sizes).select("doc_id")
    passages = candidate_passages(
        filter_by_ids(texts, duplicate_ids, "left_anti"),
        min_bytes,
        total_size or 0,
        max_size or 0,
    )
    full_doc_spans = sizes.join(duplicate_ids, "doc_id").select(
        "doc_id", F.lit(0).alias("start"), F.col("size").alias("end")
    )
    return _merge_spans(
        find_repeated_windows(passages, min_bytes).unionByName(full_doc_spans)
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted `spans` array per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _concat_outside_spans(
    data: Column, expand_boundary: Callable[[Column, int], Column]
) -> Column:
    """Concatenate the ranges of `data` outside `spans`, extending both ends of each with `expand_boundary`."""

    def extract_range(start: Column, end: Column) -> Column:
        start = expand_boundary(start.cast("int"), -1)
        end = expand_boundary(end.cast("int"), 1)
        return F.substring(data, start + 1, end - start).cast("string")

    starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.length(data)))
    return F.concat_ws("", F.zip_with(starts, ends, extract_range))


def _character_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest offset in `direction` that does not point to a UTF-8 continuation byte."""
    *candidates, fallback = (offset + direction * distance for distance in range(4))
    return first_match(
        (
            (~F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
            for pos in candidates
        ),
        fallback,
    )
