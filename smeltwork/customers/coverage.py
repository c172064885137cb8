"""Customer contact coverage by group and by day, and with blanks treated as present or missing."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltwork.customers.records import (
    COVERAGE_MEASURES,
    COMPLETENESS_FLAG_COLUMNS,
    CUSTOMER_KEY,
    LOAD_ORDER_COLUMNS,
    QUALITY_COUNTS,
    cleaned,
    with_completeness_flags,
    keyed,
    get_latest_flags,
    get_latest_records,
)
from smeltwork.operators.checks import freshness, with_age
from smeltwork.operators.dedup import dedup_latest
from smeltwork.operators.metrics import flag_counts, quality_summary, with_percentages


def quality_summary_blanks(bronze: DataFrame) -> DataFrame:
    """Compute silver quality counts twice: with blanks treated as present and as missing."""
    customers = cleaned(get_latest_records(bronze))

    def summarize(blank_is_null: bool) -> DataFrame:
        counts = quality_summary(
            with_completeness_flags(customers, blank_is_null), QUALITY_COUNTS
        )
        return counts.select(F.lit(blank_is_null).alias("blank_is_null"), "*")

    return summarize(False).unionByName(summarize(True))


def coverage_by_territory_segment(bronze: DataFrame) -> DataFrame:
    """Compute coverage over a cube of territory and segment; `level` identifies the grouping set."""
    levels = F.lit(["both", "territory", "segment", "all"])
    counts = (
        get_latest_flags(bronze, ["territory", "segment"])
        .cube("territory", "segment")
        .agg(
            F.grouping_id().alias("grouping"),
            F.count("*").alias("total_customers"),
            *flag_counts(COVERAGE_MEASURES),
        )
        .select(levels[F.col("grouping")].alias("level"), "*")
        .drop("grouping")
    )
    return with_percentages(counts, COVERAGE_MEASURES, "total_customers")


def coverage_by_day(bronze: DataFrame) -> DataFrame:
    """Compute end-of-day coverage for every date from the first load to the last.

    To avoid building daily snapshots, compute each customer's delta from their previous load date,
    then take a running total of the deltas over the calendar.
    """
    snapshot_day = F.col("ingestion_timestamp").cast("date").alias("snapshot_day")
    flags = with_completeness_flags(keyed(bronze)).select(
        CUSTOMER_KEY, snapshot_day, *LOAD_ORDER_COLUMNS, *COMPLETENESS_FLAG_COLUMNS
    )
    daily_flags = dedup_latest(
        flags, [CUSTOMER_KEY, "snapshot_day"], LOAD_ORDER_COLUMNS
    )

    customer_window = Window.partitionBy(CUSTOMER_KEY).orderBy("snapshot_day")
    metrics = {"total_customers": F.lit(1)} | {
        m.count: F.col(m.flag).cast("int") for m in COVERAGE_MEASURES
    }
    deltas = daily_flags.select(
        "snapshot_day",
        *[
            (metric - F.lag(metric, 1, 0).over(customer_window)).alias(name)
            for name, metric in metrics.items()
        ],
    )
    calendar = bronze.select(snapshot_day).agg(
        F.explode(F.sequence(F.min("snapshot_day"), F.max("snapshot_day"))).alias(
            "snapshot_day"
        )
    )
    cumulative_window = Window.orderBy("snapshot_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts = (
        deltas.unionByName(calendar.withColumns(dict.fromkeys(metrics, F.lit(0))))
        .groupBy("snapshot_day")
        .agg(*[F.sum(name).alias(name) for name in metrics])
        .withColumns({name: F.sum(name).over(cumulative_window) for name in metrics})
    )
    return with_percentages(counts, COVERAGE_MEASURES, "total_customers")


def freshness_by_territory(
    bronze: DataFrame, as_of: datetime, max_age: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Compute the age of each territory's latest silver row to detect stale feeds in an otherwise fresh table."""
    timestamp_aliases = {
        "ingestion_timestamp": "latest_ingestion",
        "updated_at": "latest_update",
    }
    latest = freshness(
        get_latest_records(bronze, ["territory", "updated_at"]),
        timestamp_aliases,
        ["territory"],
    )
    return with_age(
        latest.withColumnRenamed("records", "customers"),
        "latest_ingestion",
        as_of,
        max_age,
    )
