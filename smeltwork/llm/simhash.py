"""SimHash fingerprints (Charikar, 2002) and exact Hamming distance search (Manku, Jain and Sarma, 2007).

The bit blocks that key each hash table are chosen with a covering code (Pagh, 2016), which needs few tables.
Only built-in Spark expressions are used.
"""

from collections.abc import Iterator
from functools import reduce
from statistics import mean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.columns import column
from smeltwork.llm.steps import WORD_PATTERN, store, text_or_empty
from smeltwork.llm.workers import task_count
from smeltwork.operators.skew import hint_hash_join
from smeltwork.sources.scratch import materialize

BITS = 64
_HALF_BITS = BITS // 2
_MAX_WEIGHT = 12
# Skewed buckets are split into chunks of about this many fingerprints.
_CHUNK_SIZE = 512
# Number of tables shuffled at a time, which bounds the disk usage per fingerprint.
_TABLES_PER_PASS = 32
_MAX_TABLES = 8 * _TABLES_PER_PASS


def simhash(docs_df: DataFrame, by: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Compute the 64-bit `fingerprint` of each document's full `text`. The `by` columns identify a document.

    The terms are the distinct lowercased words. Each fingerprint bit is the weighted majority of that bit
    across the term hashes. A term's weight is its length, capped at 12 bytes. Common words are short, so
    this approximates weighting by inverse document frequency while keeping the fingerprint independent
    of the corpus.

    Null or wordless text has fingerprint 0. Rows with equal `by` values, including nulls, form one document.
    """
    terms = F.array_distinct(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0)
    )
    weight = F.least(F.coalesce(F.octet_length("term"), F.lit(0)), F.lit(_MAX_WEIGHT))
    terms_df = docs_df.select(
        F.struct(*map(column, by)).alias("document"),
        F.explode_outer(terms).alias("term"),
    ).select(
        *[
            F.col("document")[name].alias(f"key_{index}")
            for index, name in enumerate(by)
        ],
        F.xxhash64("term").alias("hash"),
        weight.cast("long").alias("weight"),
    )
    keys = terms_df.columns[: len(by)]

    # Each sum packs the counters for two bits into its 32-bit halves. A text's total weight never exceeds its length.
    bit_pair_mask = (1 << _HALF_BITS) | 1
    bit_sums = [
        F.sum(F.shiftright("hash", bit).bitwiseAND(bit_pair_mask) * F.col("weight"))
        for bit in range(_HALF_BITS)
    ]
    sums_df = terms_df.groupBy(*keys).agg(
        F.array(*bit_sums).alias("ayes"), F.sum("weight").alias("total")
    )

    def get_majority_bits(sums: Column) -> Column:
        low = sums.bitwiseAND((1 << _HALF_BITS) - 1)
        high = F.shiftright(sums, _HALF_BITS)
        return (2 * low > F.col("total")).cast("long") + F.shiftleft(
            (2 * high > F.col("total")).cast("long"), _HALF_BITS
        )

    fingerprint = F.aggregate(
        F.reverse("ayes"),
        F.lit(0).cast("long"),
        lambda acc, sums: F.shiftleft(acc, 1) + get_majority_bits(sums),
    )
    return sums_df.select(
        *[F.col(key).alias(name) for key, name in zip(keys, by, strict=True)],
        fingerprint.alias("fingerprint"),
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / BITS


def find_near_pairs(fingerprints_df: DataFrame, radius: int = 3) -> DataFrame:
    """Return all fingerprint pairs within Hamming distance `radius`, with `fingerprint < other`."""
    matches_df = reduce(
        DataFrame.unionByName,
        _search_tables(_aggregate_fingerprints(fingerprints_df), radius),
    )
    return matches_df.select(
        "fingerprint", F.explode("near.fingerprint").alias("other")
    ).filter("fingerprint < other")


def with_neighbours(fingerprints_df: DataFrame, radius: int = 3) -> DataFrame:
    """Add statistics on the neighbours within `radius` bits to each `(doc_id, fingerprint)` row, without listing pairs.

    `n_near` counts the other rows in range, and `first_near_id` is the smallest id in range, including the row's own.
    Existing columns with those names are replaced. A null fingerprint matches nothing and gets null for both.
    """
    distinct_df = _aggregate_fingerprints(fingerprints_df)
    summary_cols = (
        "fingerprint",
        F.aggregate(
            "near.copies", F.lit(0).cast("long"), lambda acc, copies: acc + copies
        ).alias("copies"),
        F.array_min("near.first_id").alias("first_id"),
    )
    neighbour_dfs = [
        store(matches_df.select(*summary_cols))
        for matches_df in _search_tables(distinct_df, radius)
    ]
    stats_df = (
        reduce(DataFrame.unionByName, neighbour_dfs, distinct_df)
        .groupBy("fingerprint")
        .agg(
            (F.sum("copies") - 1).alias("n_near"),
            F.min("first_id").alias("first_near_id"),
        )
    )
    return fingerprints_df.drop("n_near", "first_near_id").join(
        materialize(stats_df), "fingerprint", "left"
    )


def _aggregate_fingerprints(fingerprints_df: DataFrame) -> DataFrame:
    grouped = fingerprints_df.filter(F.isnotnull("fingerprint")).groupBy("fingerprint")
    return materialize(
        grouped.agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    )


def table_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return the key bitmask of each hash table. Fingerprints within `radius` collide in at least one table.

    Bits are assigned round-robin to groups whose limits sum to more than `radius`, so some group has fewer
    differing bits than its limit. Fewer groups give more tables with longer keys. This uses the fewest groups
    whose tables fit in one pass, or fewer still if unrelated fingerprints would overfill the buckets.
    """
    if not 0 <= radius < _HALF_BITS:
        raise ValueError(f"the radius must lie between 0 and {_HALF_BITS - 1}")
    masks, table_budget = [], _TABLES_PER_PASS
    for num_groups in range(radius + 1, 0, -1):
        limits = [
            len(range(group, radius + 1, num_groups)) for group in range(num_groups)
        ]
        if sum(2**limit - 1 for limit in limits) > table_budget:
            break
        masks = [
            mask
            for group, limit in enumerate(limits)
            for mask in _covering_masks(range(group, BITS, num_groups), limit)
        ]
        expected_collisions = num_fingerprints * mean(
            0.5 ** mask.bit_count() for mask in masks
        )
        table_budget = (
            _MAX_TABLES if expected_collisions > _CHUNK_SIZE / 2 else _TABLES_PER_PASS
        )
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def _covering_masks(bits: range, limit: int) -> list[int]:
    """Build masks of about half of `bits` each, so that any set of fewer than `limit` bits is disjoint from one.

    Blocks and masks are indexed by the nonzero binary vectors of length `limit`, and a mask contains the blocks
    that are not orthogonal to it. Any set of fewer than `limit` vectors has a common orthogonal vector, so a bit
    can go into any block. Each is assigned greedily to the block that extends the shortest keys.
    """
    vectors = range(1, 2**limit)
    blocks = [
        [vector for vector in vectors if (vector & block).bit_count() % 2]
        for block in vectors
    ]
    masks = dict.fromkeys(vectors, 0)
    for bit in bits:
        collision_probs = {
            vector: 0.5 ** mask.bit_count() for vector, mask in masks.items()
        }
        gains = [sum(map(collision_probs.get, block)) for block in blocks]
        for vector in blocks[gains.index(max(gains))]:
            masks[vector] |= 1 << bit
    return list(masks.values())


def _search_tables(distinct_df: DataFrame, radius: int) -> Iterator[DataFrame]:
    """Yield one DataFrame per batch of tables, with a `fingerprint` and a `near` array of its neighbours.

    Each neighbour appears in exactly one of a fingerprint's arrays: only the first table where they collide emits it.
    """
    num_fingerprints = distinct_df.count()
    masks = table_masks(radius, num_fingerprints)
    for start in range(0, len(masks), _TABLES_PER_PASS):
        batch = masks[start : start + _TABLES_PER_PASS]
        tiles_df = _build_tiles(
            distinct_df,
            batch,
            task_count(distinct_df.sparkSession, num_fingerprints * len(batch)),
        )
        yield _find_tile_neighbours(
            tiles_df.withColumn("table", F.col("table") + start), masks, radius
        )


def _long_array(values: list[int]) -> Column:
    return F.array(*[F.lit(value).cast("long") for value in values])


def _build_tiles(
    distinct_df: DataFrame, masks: list[int], num_partitions: int
) -> DataFrame:
    """Collect the `members` of each bucket or, for a skewed bucket, of each pair of its chunks `low <= high`."""
    fingerprint = F.col("fingerprint")
    bucket_cols = ["table", "key"]
    part = F.col("part")
    entries_df = (
        distinct_df.repartition(num_partitions, fingerprint)
        .select("*", F.posexplode(_long_array(masks)).alias("table", "key"))
        .withColumn("key", fingerprint.bitwiseAND(F.col("key")))
    )
    sizes_df = (
        entries_df.repartition(num_partitions, *bucket_cols)
        .groupBy(*bucket_cols)
        .agg(F.ceil(F.count("*") / _CHUNK_SIZE).alias("parts"))
    )
    skewed_df = store(sizes_df.filter("parts > 1"))
    num_parts = F.coalesce("parts", F.lit(1))
    # Spark's size estimate ignores the explode. Keep the entries on the left of an outer join so they are never broadcast.
    return (
        entries_df.join(hint_hash_join(skewed_df), bucket_cols, "left")
        .withColumn("part", F.pmod(F.xxhash64(fingerprint), num_parts))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .withColumns(
            {"low": F.least(part, "partner"), "high": F.greatest(part, "partner")}
        )
        .repartition(num_partitions, *bucket_cols, "low", "high")
        .groupBy(*bucket_cols, "low", "high")
        .agg(
            F.collect_list(F.struct(fingerprint, "copies", "first_id", part)).alias(
                "members"
            )
        )
    )


def _find_tile_neighbours(
    tiles_df: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Compare each tile's members pairwise within the array, and emit rows only for those with a new neighbour."""
    earlier_masks = F.slice(_long_array(masks), 1, F.col("table"))

    def collect_neighbours(member: Column) -> Column:
        def is_new_neighbour(other: Column) -> Column:
            diff_bits = member["fingerprint"].bitwiseXOR(other["fingerprint"])
            belongs_to_tile = (F.col("low") == F.col("high")) | (
                member["part"] != other["part"]
            )
            already_matched = F.exists(
                earlier_masks, lambda mask: diff_bits.bitwiseAND(mask) == 0
            )
            return (
                (F.bit_count(diff_bits) <= radius)
                & (diff_bits != 0)
                & belongs_to_tile
                & ~already_matched
            )

        return F.struct(
            member["fingerprint"].alias("fingerprint"),
            F.filter("members", is_new_neighbour).alias("near"),
        )

    matches = F.when(F.size("members") > 1, F.transform("members", collect_neighbours))
    return tiles_df.select(
        F.inline(F.filter(matches, lambda member: F.size(member["near"]) > 0))
    )
