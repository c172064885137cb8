"""Count, coverage and share metrics. Every operator uses partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltwork.functions.columns import column
from smeltwork.functions.numbers import floor_divide, percentage, whole_percentage
from smeltwork.operators.cleanse import label_flag, union_batches
from smeltwork.operators.ordering import with_row_number
from smeltwork.operators.ranking import top_n_per_group


@dataclass(frozen=True)
class Measure:
    """A boolean `flag` column and the output column names for its count and percentage."""

    flag: str
    count: str
    percent: str


def row_counts(
    df: DataFrame, group_cols: Sequence[str] = (), output_col: str = "n"
) -> DataFrame:
    """Count rows per group, or return a single total if `group_cols` is empty."""
    return df.groupBy(*map(column, group_cols)).agg(F.count("*").alias(output_col))


def quality_summary(
    df: DataFrame, flags: Mapping[str, str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `total_records` and each flag's count of true values. `flags` maps flag columns to output names."""
    count_exprs = [F.count_if(column(flag)).alias(name) for flag, name in flags.items()]
    return df.groupBy(*map(column, group_cols)).agg(
        F.count("*").alias("total_records"), *count_exprs
    )


def flag_counts(measures: Sequence[Measure]) -> list[Column]:
    """Build an aggregate expression for each measure that counts the rows where its flag is true."""
    return [
        F.count_if(column(measure.flag)).alias(measure.count) for measure in measures
    ]


def with_percentages(
    counts_df: DataFrame, measures: Sequence[Measure], total_col: str
) -> DataFrame:
    """Add each measure's count as a percentage of `total_col`, to two decimal places."""
    return counts_df.withColumns(
        {m.percent: percentage(column(m.count), column(total_col)) for m in measures}
    )


def coverage_summary(
    df: DataFrame,
    key: str,
    measures: Sequence[Measure],
    total_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct key count as `total_col`, `total_records`, and each measure's count and percentage.

    Percentages are relative to the distinct key count.
    """
    counts_df = df.groupBy(*map(column, group_cols)).agg(
        F.count_distinct(column(key)).alias(total_col),
        F.count("*").alias("total_records"),
        *flag_counts(measures)
    )
    return with_percentages(counts_df, measures, total_col)


def completeness_breakdown(
    df: DataFrame, flag_col: str, status_col: str, count_col: str
) -> DataFrame:
    """Count `Complete` and `Incomplete` rows. Statuses with no rows are omitted."""
    labeled_df = df.select(
        label_flag(column(flag_col), "Complete", "Incomplete").alias(status_col)
    )
    return row_counts(labeled_df, [status_col], count_col)


def category_counts(
    df: DataFrame, group_cols: Sequence[str], category_col: str, order: Sequence[str]
) -> DataFrame:
    """Count rows per group and category (`n`), and `rank` each group's categories by descending count.

    Ties are broken by first occurrence in `order`. The window processes one row per category,
    regardless of group size.
    """
    counts_df = df.groupBy(*map(column, [*group_cols, category_col])).agg(
        F.count("*").alias("n"), F.min(F.struct(*map(column, order))).alias("_first")
    )
    return counts_df.withColumn("rank", _rank_by_size(group_cols)).drop("_first")


def category_share(
    counts_df: DataFrame, group_cols: Sequence[str], category_col: str
) -> DataFrame:
    """Add pie chart columns to `category_counts` output: an integer `share_pct` and a `label` like `Other (7)`."""
    group_total = F.sum("n").over(Window.partitionBy(*map(column, group_cols)))
    return (
        counts_df.withColumn("_total", group_total)
        .withColumns(
            {
                "share_pct": whole_percentage(F.col("n"), F.col("_total")),
                "label": F.format_string("%s (%d)", column(category_col), "n"),
            }
        )
        .drop("_total")
    )


def group_items(
    df: DataFrame,
    group_cols: Sequence[str],
    category_col: str,
    fields: Sequence[str],
    output_col: str,
    limit: int | None = None,
) -> DataFrame:
    """Collect each category's rows into a sorted array of `fields` structs, with its count `n` and `rank`.

    Each array must fit in one task's memory, so use groups of bounded size, such as a single page.
    Otherwise, pass `limit` to keep only the first items (`n` still counts all rows), or use
    `group_items_in_parts`.
    """
    keys = [*group_cols, category_col]
    items_df = (
        df
        if limit is None
        else top_n_per_group(df, keys, list(map(column, fields)), limit, "_place")
    )
    # Rank on the counts alone to avoid shuffling all of a group's item arrays to a single task.
    counts_df = category_counts(df, group_cols, category_col, [fields[0], category_col])
    return (
        union_batches(
            items_df.select(
                *map(column, keys), F.struct(*map(column, fields)).alias("_item")
            ),
            counts_df,
        )
        .groupBy(*map(column, keys))
        .agg(
            F.max("n").alias("n"),
            F.sort_array(F.collect_list("_item")).alias(output_col),
            F.max("rank").alias("rank"),
        )
    )


def group_items_in_parts(
    df: DataFrame,
    group_cols: Sequence[str],
    fields: Sequence[str],
    output_col: str,
    size: int,
) -> DataFrame:
    """Collect groups of any size into arrays of at most `size` items, sorted by `fields` and numbered by `part`."""
    numbered_df = with_row_number(
        df.select(*map(column, [*group_cols, *fields])),
        group_cols,
        list(map(column, fields)),
        "_number",
    )
    part = (floor_divide(F.col("_number") - 1, size) + 1).alias("part")
    items = F.sort_array(F.collect_list(F.struct(*map(column, fields))))
    return numbered_df.groupBy(*map(column, group_cols), part).agg(
        items.alias(output_col)
    )


def monthly_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    date_col: str,
    months: Column,
    groups_df: DataFrame | None = None,
) -> DataFrame:
    """Count rows (`n`) for each group and each month in the `months` array, filling gaps with 0.

    Groups come from `groups_df`, or default to those with a row in any of the months. Counts are
    aggregated into one map per group before the join and expanded to one row per month after it.
    """
    keys = list(group_cols)
    monthly_df = df.select(
        *map(column, keys), F.trunc(column(date_col), "month").alias("month_start")
    )
    counts_df = row_counts(
        monthly_df.filter(F.array_contains(months, F.col("month_start"))),
        [*keys, "month_start"],
    )
    count_maps_df = counts_df.groupBy(*map(column, keys)).agg(
        F.map_from_entries(F.collect_list(F.struct("month_start", "n"))).alias(
            "_counts"
        )
    )
    if groups_df is not None:
        count_maps_df = groups_df.select(*map(column, keys)).join(
            count_maps_df, keys, "left"
        )
    row_count = F.coalesce(F.try_element_at("_counts", "month_start"), F.lit(0))
    exploded_df = count_maps_df.withColumn("month_start", F.explode(months))
    return exploded_df.select(*map(column, keys), "month_start", row_count.alias("n"))


def _rank_by_size(group_cols: Sequence[str]) -> Column:
    return F.row_number().over(
        Window.partitionBy(*map(column, group_cols)).orderBy(F.desc("n"), "_first")
    )
