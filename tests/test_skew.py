"""Test that skew-aware operators match their standard Spark equivalents and distribute rows across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from smeltwork.operators.ordering import (
    with_global_row_number,
    with_lag_values,
    with_row_number,
    with_running_total,
)
from smeltwork.operators.skew import lookup_join, repartition_small_scan
from smeltwork.sources.datasets import create_local_dataframe
from tests.support import get_final_plan, rows, values

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def events(spark):
    """Return skewed events: a hot key with about half the rows, a large null group and many small groups."""
    rng = random.Random(1)
    groups = [
        rng.choice(["hot", "hot", None, f"g{rng.randrange(60)}"]) for _ in range(1_200)
    ]
    records = [(group, time, rng.randrange(-3, 9)) for time, group in enumerate(groups)]
    return create_local_dataframe(
        spark, records, "group string, time int, amount int"
    ).repartition(8)


def max_partition_size(df) -> int:
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_global_row_number_is_contiguous_and_avoids_single_partition(events):
    numbered_df = with_global_row_number(events, [F.desc("time")], "position")
    assert rows(numbered_df, "position", "time") == [
        (n + 1, 1_199 - n) for n in range(1_200)
    ]
    assert "SinglePartition" not in get_final_plan(numbered_df)


def test_row_number_splits_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(4_000, numPartitions=8).select(
        F.lit("same").alias("group"), F.lit(1).alias("time")
    )
    numbered_df = with_row_number(duplicates_df, ["group"], ["time"], "number")
    assert values(numbered_df, "number") == list(range(1, 4_001))
    assert max_partition_size(numbered_df.filter("number > 0")) <= 1_000
    assert "hashpartitioning(group" not in get_final_plan(numbered_df)


def test_running_total_matches_window_sum(events):
    window_sum = F.sum("amount").over(
        Window.partitionBy("group").orderBy(F.desc("time"))
    )
    result_df = with_running_total(
        events, ["group"], [F.desc("time")], F.col("amount"), "total"
    )
    assert rows(result_df) == rows(events.withColumn("total", window_sum))


@pytest.mark.parametrize(("depth", "block_rows"), [(1, 1), (3, 3), (7, 50)])
def test_lag_values_cross_block_but_not_group_boundaries(events, depth, block_rows):
    lag_window = Window.partitionBy("group").orderBy("time").rowsBetween(-depth, -1)
    expected_df = events.withColumn(
        "earlier", F.reverse(F.collect_list("amount").over(lag_window))
    )
    result_df = with_lag_values(
        events, ["group"], ["time"], F.col("amount"), depth, "earlier", block_rows
    )
    assert rows(result_df) == rows(expected_df)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_standard_join_and_salts_hot_key(events, how):
    lookup_df = (
        events.filter(F.col("group") != "g1")
        .groupBy("group")
        .agg(F.max("time").alias("last"))
    )
    salted_df = lookup_join(events, lookup_df, ["group"], how)
    unsalted_df = events.join(lookup_df, "group", how)
    assert (salted_df.columns, rows(salted_df)) == (
        unsalted_df.columns,
        rows(unsalted_df),
    )
    assert max_partition_size(salted_df.dropna()) < 0.6 * max_partition_size(
        unsalted_df.dropna()
    )


def test_only_scans_with_few_files_are_repartitioned(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(100, numPartitions=1).write.parquet(str(tmp_path / "one"))
    spark.range(100 * parallelism, numPartitions=parallelism).write.parquet(
        str(tmp_path / "many")
    )
    single_file_df, multi_file_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("one", "many")
    )
    assert repartition_small_scan(single_file_df).rdd.getNumPartitions() == parallelism
    assert repartition_small_scan(multi_file_df) is multi_file_df
