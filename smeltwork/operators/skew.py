"""Helpers for balancing tasks when join keys or input files are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.columns import column
from smeltwork.session import get_shuffle_partitions

# Maximum size of a hot key's salt buckets, as a fraction of an average shuffle partition.
_SALT_BUCKET_FRACTION = 0.5
_MAX_TRACKED_KEYS = 100_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup` table with few rows per key.

    Adaptive query execution cannot split a skewed join when the other side is aggregated on the join
    key, as most lookups are. Instead, this detects hot keys in one pass with a top-k sketch, salts
    their rows across several tasks, and replicates the matching lookup rows for each salt.
    """
    if how not in ("left", "inner"):
        raise ValueError("a lookup join is 'left' or 'inner'")
    key_hash = F.xxhash64(*map(column, on))
    if df.select(*map(column, on)).dtypes != lookup.select(*map(column, on)).dtypes:
        raise ValueError("the keys must have the same types on both sides")
    salt_counts = _hot_key_salt_counts(df, key_hash)
    if not salt_counts:
        return df.join(lookup, list(on), how)
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)).cast("array<bigint>"),
        F.lit(list(salt_counts.values())),
    )
    num_salts = F.coalesce(F.try_element_at(salt_count_map, key_hash), F.lit(1))
    salted = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def _hot_key_salt_counts(df: DataFrame, key: Column) -> dict[int, int]:
    """Return the number of salt buckets per hot key. The table's total bucket count bounds the number of hot keys."""
    total_buckets = math.ceil(
        get_shuffle_partitions(df.sparkSession) / _SALT_BUCKET_FRACTION
    )
    num_tracked_keys = min(max(1024, 4 * total_buckets), _MAX_TRACKED_KEYS)
    sketch = F.call_function(
        "approx_top_k",
        key,
        F.lit(min(total_buckets, num_tracked_keys)),
        F.lit(num_tracked_keys),
    )
    total_rows, top_keys = df.agg(F.count("*"), sketch).first()
    salt_counts = {
        value: math.ceil(count * total_buckets / total_rows)
        for value, count in top_keys
    }
    return {value: count for value, count in salt_counts.items() if count > 1}


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast join threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        size_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint a hash join on the narrow side (one row per key) to avoid sorting the other side's wide rows.

    Uses a broadcast join if `df` is small enough, and a shuffle hash join otherwise.
    """
    return df.hint("broadcast" if fits_broadcast(df) else "shuffle_hash")


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a file scan that has fewer splits than cores, so that expensive parsing uses all cores.

    Scans with at least one split per core are returned unchanged, so large inputs are not shuffled.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores) if scan.rdd.getNumPartitions() < num_cores else scan
    )
