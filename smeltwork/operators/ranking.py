"""Global and per-group top-k selection. Use a sort order without ties for deterministic results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltwork.functions.columns import column
from smeltwork.operators.ordering import Order, with_row_number


def preview_rows(df: DataFrame, n: int = 5, order: Order = ()) -> DataFrame:
    """Return the first `n` rows by `order`, or `n` arbitrary rows if no order is given."""
    return (df.orderBy(*order) if order else df).limit(n)


def top_k(df: DataFrame, order: Order, k: int = 5, rank_col: str = "rank") -> DataFrame:
    """Return the top `k` rows, ranked from 1. Each task keeps only `k` rows, avoiding a full sort."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `n` rows of each group, ranked from 1.

    For `n` up to `windowGroupLimitThreshold`, Spark applies the limit before the shuffle, so a skewed
    group shuffles at most `n` rows per task. Larger `n` falls back to range-partitioned row numbering.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*map(column, group_cols)).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(window)).filter(
            column(rank_col) <= n
        )
    ranked_df = with_row_number(df, group_cols, order, rank_col).filter(
        column(rank_col) <= n
    )
    return ranked_df.withColumn(rank_col, column(rank_col).cast("int"))


def diverse_top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    category_col: str,
    order: Order,
    k: int = 5,
) -> DataFrame:
    """Select up to `k` rows per group, covering as many distinct `category_col` values as possible.

    The top row of each category is flagged `is_leader`. These rows rank ahead of the rest, with
    both sets ranked by `order`. `rank` starts at 1.
    """
    candidates_df = top_n_per_group(df, [*group_cols, category_col], order, k, "_place")
    candidates_df = candidates_df.withColumn("is_leader", F.col("_place") == 1).drop(
        "_place"
    )
    return top_n_per_group(candidates_df, group_cols, [F.desc("is_leader"), *order], k)


def backfill_selection(
    df: DataFrame,
    group_cols: Sequence[str],
    condition: Column,
    order: Order,
    k: int = 5,
) -> DataFrame:
    """Select all rows matching `condition`, then fill each group up to `k` with its top remaining rows.

    `origin` is `chosen` or `backfill`. `rank` starts at 1, with chosen rows first and both sets ranked by `order`.
    """
    is_chosen = F.coalesce(condition, F.lit(False))
    backfill_df = top_n_per_group(df.filter(~is_chosen), group_cols, order, k).drop(
        "rank"
    )
    ranked_df = with_row_number(
        df.filter(is_chosen).unionByName(backfill_df),
        group_cols,
        [is_chosen.desc(), *order],
        "rank",
    )
    return ranked_df.filter(is_chosen | (F.col("rank") <= k)).withColumn(
        "origin", F.when(is_chosen, "chosen").otherwise("backfill")
    )


def groups_within_budget(
    groups_df: DataFrame,
    partition_cols: Sequence[str],
    cost: Column,
    order: Order,
    budget: int,
) -> DataFrame:
    """Keep aggregated rows, in `order`, while the cumulative cost of preceding rows is at most `budget`.

    The first row to exceed the budget is included, so the total cost may be greater than `budget`.
    """
    preceding_window = (
        Window.partitionBy(*map(column, partition_cols))
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_cost = F.coalesce(F.sum(cost).over(preceding_window), F.lit(0))
    return (
        groups_df.withColumn("_spent", preceding_cost)
        .filter(F.col("_spent") <= budget)
        .drop("_spent")
    )
