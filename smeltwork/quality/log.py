"""Validation log analysis: daily verdicts, outages, table size anomalies and missed runs.

A batch can be logged twice, so every analysis ignores duplicate rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltwork.functions.numbers import to_exact_decimal, floor_divide
from smeltwork.layers import BRONZE, SILVER
from smeltwork.operators.checks import OK, reconcile_counts, verdict
from smeltwork.operators.cleanse import filter_without_pushdown
from smeltwork.operators.ordering import with_lag_values, with_running_total


def extract_namespace(table_name: Column) -> Column:
    """Return the part of a table name before the last dot, or an empty string if the name is unqualified."""
    return F.left(
        table_name, F.length(table_name) - F.length(extract_layer(table_name)) - 1
    )


def extract_layer(table_name: Column) -> Column:
    """Return the table name without its namespace."""
    return F.substring_index(table_name, ".", -1)


def daily_verdicts(log: DataFrame) -> DataFrame:
    """Compute each namespace's daily verdict and bronze-to-silver drop rate from each table's latest check that day."""
    table = F.col("table_name")
    latest_checks = log.groupBy(table, _check_date()).agg(
        F.max_by(F.col("status") == OK, "check_timestamp").alias("passed"),
        F.max_by("record_count", "check_timestamp").alias("records"),
    )
    counts = [
        F.max(
            F.when(F.col("passed") & (extract_layer(table) == layer), F.col("records"))
        ).alias(layer)
        for layer in (BRONZE, SILVER)
    ]
    failed = F.count_if(~F.col("passed"))
    daily_results = latest_checks.groupBy(
        extract_namespace(table).alias("namespace"), "check_date"
    ).agg(
        F.count("*").alias("tables_checked"),
        failed.alias("tables_failed"),
        verdict(failed).alias("verdict"),
        *counts
    )
    return reconcile_counts(daily_results, BRONZE, SILVER).drop(
        BRONZE, SILVER, "records_dropped"
    )


def find_outages(log: DataFrame) -> DataFrame:
    """Find each sequence of consecutive failed checks per table, along with its recovery time.

    Uses gaps-and-islands grouping: an outage's failed checks and the passing check that ends it all have
    the same number of preceding passes, which serves as the grouping key.
    """
    passed = F.col("passed")
    checked_at = F.col("check_timestamp")
    checks = log.select(
        "table_name", checked_at, (F.col("status") == OK).alias("passed"), "error"
    ).distinct()
    with_pass_count = with_running_total(
        checks, ["table_name"], [checked_at], passed.cast("int"), "passes"
    )
    failed_at = F.when(~passed, checked_at)
    return (
        with_pass_count.groupBy(
            "table_name", (F.col("passes") - passed.cast("int")).alias("passes_before")
        )
        .agg(
            F.min(failed_at).alias("started_at"),
            F.max(failed_at).alias("last_failed_at"),
            F.count(failed_at).alias("failed_checks"),
            F.min_by("error", failed_at).alias("first_error"),
            F.max(F.when(passed, checked_at)).alias("recovered_at"),
        )
        .filter(F.col("failed_checks") > 0)
        .drop("passes_before")
    )


def find_size_anomalies(
    log: DataFrame, baseline_checks: int = 7, min_checks: int = 3
) -> DataFrame:
    """Find passing checks where a table's row count changed sharply or its column count changed.

    `baseline` is the median row count over the table's previous passing checks. A `drop` is below 0.5x
    the baseline and a `jump` is above 1.5x.
    """
    counts = F.struct("record_count", "column_count")
    passing = log.filter(F.col("status") == OK)
    checks = passing.select(
        "table_name", "check_timestamp", "record_count", "column_count"
    ).distinct()
    checks = with_lag_values(
        checks, ["table_name"], ["check_timestamp"], counts, baseline_checks, "earlier"
    )

    sample_size = F.size("sizes")
    lower, upper = (
        to_exact_decimal(F.col("sizes")[floor_divide(n, 2)])
        for n in (sample_size - 1, sample_size)
    )
    row_count = to_exact_decimal(F.col("record_count"))
    twice_baseline = F.col("twice_baseline")
    size_change = F.when(4 * row_count < twice_baseline, "drop").when(
        4 * row_count > 3 * twice_baseline, "jump"
    )
    column_change = F.col("column_count") - F.get("earlier.column_count", 0)
    with_baseline = (
        checks.withColumn("sizes", F.sort_array("earlier.record_count"))
        .withColumn("twice_baseline", F.when(sample_size >= min_checks, lower + upper))
        .select(
            "table_name",
            "check_timestamp",
            "record_count",
            (twice_baseline.cast("double") / 2).alias("baseline"),
            size_change.otherwise("none").alias("size_change"),
            F.coalesce(column_change, F.lit(0)).alias("column_change"),
        )
    )
    return filter_without_pushdown(
        with_baseline, (F.col("size_change") != "none") | (F.col("column_change") != 0)
    )


def find_missed_runs(log: DataFrame) -> DataFrame:
    """Find date ranges with no checks, between each namespace's first check and the last date in the log."""
    check_dates = log.select(
        extract_namespace(F.col("table_name")).alias("namespace"), _check_date()
    ).distinct()
    log_end = log.agg(F.max("check_timestamp").cast("date")).scalar()
    next_run = F.lead("check_date").over(
        Window.partitionBy("namespace").orderBy("check_date")
    )
    return (
        check_dates.withColumn("next_run", next_run)
        .withColumn("last_missed", F.coalesce(F.date_sub("next_run", 1), log_end))
        .select(
            "namespace",
            F.date_add("check_date", 1).alias("first_missed"),
            "last_missed",
            F.date_diff("last_missed", "check_date").alias("missed_days"),
            F.col("next_run").isNull().alias("still_missing"),
        )
        .filter(F.col("missed_days") > 0)
    )


def _check_date() -> Column:
    return F.col("check_timestamp").cast("date").alias("check_date")
