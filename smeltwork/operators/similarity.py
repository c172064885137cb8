"""Exact edit-distance similarity join that avoids comparing all pairs within a block.

If a text is split into `m` segments, `k` edits can modify at most `k` of them, so the other `m - k`
appear unchanged, at a small offset, in every text within distance `k`. Each choice of segments to
omit gives the text one signature. Other texts probe for those signatures by omitting the same
segments, resized to allow for insertions and deletions. Only texts that share a signature are
compared, and there are no false negatives.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.columns import column
from smeltwork.functions.numbers import floor_divide
from smeltwork.session import get_shuffle_partitions
from smeltwork.sources.datasets import create_local_dataframe
from smeltwork.sources.scratch import materialize

# Target chunk size when splitting a frequent signature, as a fraction of `crowded_texts`.
_CHUNK_FRACTION = 0.1


def similar_pairs(
    rows: DataFrame,
    key: str,
    block: str,
    text: str,
    max_distance: int = 2,
    crowded_texts: int = 5_000,
) -> DataFrame:
    """Return all row pairs in the same `block` with texts within `max_distance` edits, including exact matches.

    Keys must be unique. Returns `left_id`, `right_id`, the block and `distance`, with `left_id < right_id`.

    Texts are deduplicated before matching. Blocks with more than `crowded_texts` distinct texts use
    finer segments. This generates more signatures, but each covers more of the text, so a common first
    name no longer makes unrelated texts candidates. Signatures that are still frequent, such as very
    short ones, are salted across several tasks. `crowded_texts` affects performance only, not the result.
    """
    records = (
        rows.select(column(key), column(block), column(text))
        .toDF("id", "block", "text")
        .dropna()
    )
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    records = materialize(
        records.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(num_partitions)))
    )
    texts = materialize(
        records.groupBy("block", "text").agg(F.collect_set("salt").alias("salts"))
    )

    exact_matches = texts.select(
        "block", "text", F.col("text").alias("other"), F.lit(0).alias("distance")
    )
    matches = _find_similar_texts(
        texts.drop("salts"), max_distance, crowded_texts
    ).unionByName(exact_matches)

    # A text shared by many rows causes join fan-out, so the join is salted. The explicit partition
    # count stops Spark from coalescing these small inputs back into a single task.
    pairs = (
        matches.join(texts.toDF("block", "other", "salts"), ["block", "other"])
        .join(records.drop("salt"), ["block", "text"])
        .select("id", "block", "other", "distance", F.explode("salts").alias("salt"))
        .repartition(num_partitions, "block", "other", "salt")
        .join(
            records.toDF("other_id", "block", "other", "salt"),
            ["block", "other", "salt"],
        )
        .filter((F.col("distance") > 0) | (F.col("id") < F.col("other_id")))
    )
    return pairs.select(
        F.least("id", "other_id").alias("left_id"),
        F.greatest("id", "other_id").alias("right_id"),
        F.col("block").alias(block),
        "distance",
    )


def _find_similar_texts(
    texts: DataFrame, max_distance: int, crowded_texts: int
) -> DataFrame:
    """Return each pair of similar, non-identical texts in a block once, ordered by length and then by value."""
    coarse_segments = max_distance + 1
    fine_segments = 2 * max_distance + 1
    large_blocks = materialize(
        texts.groupBy("block").count().filter(F.col("count") > crowded_texts)
    )
    segmented_texts = texts.join(large_blocks, "block", "left").select(
        "block",
        "text",
        F.length("text").alias("length"),
        F.when(F.col("count").isNull(), coarse_segments)
        .otherwise(fine_segments)
        .alias("segments"),
    )
    edit_patterns = create_local_dataframe(
        texts.sparkSession,
        [
            (n, *pattern)
            for n in {coarse_segments, fine_segments}
            for pattern in set(_enumerate_edit_patterns(n, max_distance))
        ],
        "segments int, growth int, unshifted boolean, runs array<struct<first: int, end: int, shift: int>>",
    )

    def build_signatures(patterns: DataFrame) -> DataFrame:
        return (
            segmented_texts.join(F.broadcast(patterns), "segments")
            .filter(F.col("length") >= F.col("growth"))
            .select(
                "block",
                "text",
                "growth",
                _signature(max_distance + 1).alias("signature"),
            )
        )

    unshifted_patterns = edit_patterns.filter("unshifted")
    index = build_signatures(unshifted_patterns).drop("growth")
    probes = build_signatures(edit_patterns).withColumnRenamed("text", "other")
    if large_blocks.isEmpty():
        candidates = index.join(probes, ["signature", "block"])
    else:
        counts = (
            build_signatures(
                unshifted_patterns.filter(F.col("segments") == fine_segments)
            )
            .groupBy("signature")
            .count()
        )
        num_salts = F.ceil(
            F.col("count") / max(1, _CHUNK_FRACTION * crowded_texts)
        ).alias("parts")
        candidates = _join_in_parts(
            index,
            probes,
            materialize(counts.select("signature", num_salts).filter("parts > 1")),
        )
    return (
        candidates.filter((F.col("growth") > 0) | (F.col("text") < F.col("other")))
        .select(
            "block",
            "text",
            "other",
            F.levenshtein("text", "other", max_distance).alias("distance"),
        )
        .filter(F.col("distance") > 0)
        .distinct()
    )


def _join_in_parts(
    index: DataFrame, probes: DataFrame, frequent: DataFrame
) -> DataFrame:
    """Join on signature, salting the index rows of `frequent` signatures and replicating their probes per salt."""
    num_salts = F.coalesce("parts", F.lit(1))
    join_keys = ["signature", "block", "part"]

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            df.join(frequent, "signature", "left")
            .withColumn("part", salt)
            .drop("parts")
        )
        return salted.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)

    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return salt_and_repartition(index, F.pmod(F.xxhash64("text"), num_salts)).join(
        salt_and_repartition(probes, all_salts), join_keys
    )


def _enumerate_edit_patterns(
    num_segments: int, num_edits: int
) -> Iterator[tuple[int, bool, tuple]]:
    """Yield the patterns of `num_edits` edits that do not shorten a text.

    Each pattern holds the length increase, whether length and offsets are unchanged, and the `num_edits + 1`
    runs of intact segments around the edited ones, as `(first segment, end segment, shift)`.
    """
    single_edits = product(range(num_segments), (-1, 0, 1))
    for edit_script in combinations_with_replacement(single_edits, num_edits):
        growth = _segment_shift(num_segments, edit_script)
        if growth < 0:
            continue
        # If several edits fall in one segment, pad to `num_edits` with the first intact segments.
        omitted = sorted(
            list(
                dict.fromkeys(
                    [*(segment for segment, _ in edit_script), *range(num_segments)]
                )
            )[:num_edits]
        )
        bounds = zip(
            (0, *(segment + 1 for segment in omitted)),
            (*omitted, num_segments),
            strict=True,
        )
        runs = tuple(
            (first, end, _segment_shift(first, edit_script) if first < end else 0)
            for first, end in bounds
        )
        yield growth, not growth and not any(shift for *_, shift in runs), runs


def _segment_shift(segment: int, edit_script: tuple[tuple[int, int], ...]) -> int:
    """Return how far a script of `(segment, length delta)` edits shifts the start of `segment`."""
    return sum(
        delta for edited_segment, delta in edit_script if edited_segment < segment
    )


def _signature(run_count: int) -> Column:
    """Hash the block, the shorter text's length and its intact runs, read at their offsets in this row's text."""
    length = F.col("length") - F.col("growth")
    hash_inputs = [F.col("block"), length]
    for run_index in range(run_count):
        run = F.col("runs")[run_index]
        start, end = (
            floor_divide(run[bound] * length, F.col("segments")).cast("int")
            for bound in ("first", "end")
        )
        hash_inputs += [
            run["end"],
            F.substr("text", start + run["shift"] + 1, end - start),
        ]
    return F.xxhash64(*hash_inputs)
