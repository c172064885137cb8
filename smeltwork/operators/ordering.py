"""Row numbers, running totals and lag values for groups of any size.

A window function processes an entire group in one task. These operators instead range-partition rows
evenly, regardless of group boundaries, process each partition independently, and carry only a small
summary between partitions. Spark picks range boundaries by random sampling, so the partitions are
materialized once to keep them consistent across downstream steps.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltwork.functions.columns import column
from smeltwork.functions.numbers import floor_divide
from smeltwork.session import get_shuffle_partitions
from smeltwork.sources.scratch import materialize

Order = Sequence[Column | str]

# Number of low bits that `monotonically_increasing_id` uses for the row offset within a partition.
_ROW_OFFSET_BITS = 33


def with_global_row_number(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Number all rows from 1, without gaps. Tied rows get consecutive numbers in arbitrary order."""
    partitioned_df = _materialize_sorted_partitions(df, order)
    partition_sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    partition_starts = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    row_number = F.lit(list(partition_starts))[F.col("_slice")] + F.col("_place")
    return partitioned_df.withColumn(output_col, row_number).drop("_slice", "_place")


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_total(df, group_cols, order, F.lit(1), output_col)


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `amount` per group, including the current row. `amount` must not be null."""
    partitioned_df = _materialize_sorted_partitions(
        df, [*map(column, group_cols), *order]
    ).withColumns(
        {"_amount": amount, "_piece": F.struct(*map(column, group_cols), "_slice")}
    )
    prior_partitions_window = (
        Window.partitionBy(*[F.col("_piece")[key] for key in group_cols])
        .orderBy("_piece._slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so this has at most one row per partition.
    prior_totals_df = (
        partitioned_df.groupBy("_piece")
        .agg(F.sum("_amount").alias("_total"))
        .select(
            "_piece", F.sum("_total").over(prior_partitions_window).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    cumulative_window = (
        Window.partitionBy(*map(column, group_cols), "_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.join(F.broadcast(prior_totals_df), "_piece", "left")
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_slice")
        .withColumn(
            output_col,
            F.sum("_amount").over(cumulative_window) + F.coalesce("_carried", F.lit(0)),
        )
        .drop("_piece", "_slice", "_place", "_amount", "_carried")
    )


def with_lag_values(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    value: Column,
    depth: int,
    output_col: str,
    block_rows: int = 20_000,
) -> DataFrame:
    """Add an array of `value` from up to `depth` preceding rows in the group, nearest first.

    Sorted rows are split into overlapping blocks: the last `depth` rows of each are replicated to the next.
    """
    if not 1 <= depth <= block_rows:
        raise ValueError("depth must lie between 1 and block_rows")
    row_number = F.col("_position")
    block_id = floor_divide(row_number, block_rows)
    block_window = Window.partitionBy("_block", *map(column, group_cols)).orderBy(
        row_number
    )
    lag_values = F.array(
        *[F.lag("_value", offset).over(block_window) for offset in range(1, depth + 1)]
    )
    return (
        with_global_row_number(df, [*map(column, group_cols), *order], "_position")
        .withColumn(
            "_block",
            F.explode(
                F.sequence(block_id, floor_divide(row_number + depth, block_rows))
            ),
        )
        .withColumn("_value", value)
        .withColumn(
            output_col, F.slice(lag_values, 1, F.row_number().over(block_window) - 1)
        )
        .filter(F.col("_block") == block_id)
        .drop("_position", "_block", "_value")
    )


def _materialize_sorted_partitions(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition, sort and materialize rows with their partition ID (`_slice`) and row offset (`_place`).

    The source partition ID is the last range key, so large runs of tied rows can also be split.
    """
    row_offset = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order)
        .withColumns({"_slice": F.spark_partition_id(), "_place": row_offset})
    )
