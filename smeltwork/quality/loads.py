"""Load metrics for a bronze table: volume, duplicates, dropped rows, null rates and ingestion lag."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltwork.customers.records import CUSTOMER_KEY, PROFILE_COLUMNS, keyed
from smeltwork.functions.columns import column, row_fingerprint
from smeltwork.functions.dates import seconds_between
from smeltwork.functions.numbers import to_exact_decimal
from smeltwork.functions.values import whole_number
from smeltwork.operators.checks import reconcile_counts
from smeltwork.operators.cleanse import union_batches
from smeltwork.operators.profile import SKETCH_BITS, duplicate_count

LAG_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def ingestion_stats(bronze: DataFrame) -> DataFrame:
    """Summarize records, files, runs and ingestion time range per `ingestion_date` (scope `day`) and overall (`all`).

    Rows are pre-aggregated by file and run, so the distinct counts operate on a small table.
    """
    per_file = bronze.groupBy("ingestion_date", "source_file", "pipeline_run_id").agg(
        F.count("*").alias("records"),
        F.min("ingestion_timestamp").alias("first"),
        F.max("ingestion_timestamp").alias("last"),
    )
    stats = [
        F.coalesce(F.sum("records"), F.lit(0)).alias("total_records"),
        F.count_distinct("source_file").alias("source_files"),
        F.count_distinct("pipeline_run_id").alias("runs"),
        F.min("first").alias("first_ingestion"),
        F.max("last").alias("last_ingestion"),
    ]
    daily_stats = per_file.groupBy(F.lit("day").alias("scope"), "ingestion_date").agg(
        *stats
    )
    return union_batches(daily_stats, per_file.agg(F.lit("all").alias("scope"), *stats))


def find_high_null_loads(bronze: DataFrame, max_null_rate: float = 0.5) -> DataFrame:
    """Return the `pipeline_run_id` of each load whose null rate for name, email or phone exceeds `max_null_rate`."""
    max_nulls = F.greatest(*[F.count_if(F.isnull(name)) for name in PROFILE_COLUMNS])
    flagged = bronze.groupBy("pipeline_run_id").agg(
        (max_nulls > max_null_rate * F.count("*")).alias("is_bad")
    )
    return flagged.filter("is_bad").drop("is_bad")


def duplicate_counts(bronze: DataFrame) -> DataFrame:
    """Count duplicates by raw customer ID, by customer ID within a load, and by all columns."""
    key_sets = {
        "customer": bronze.select(CUSTOMER_KEY),
        "customer_in_run": bronze.select(CUSTOMER_KEY, "pipeline_run_id"),
        "whole_row": bronze.select(*row_fingerprint(bronze.columns)),
    }
    counts = {
        name: duplicate_count(keys, keys.columns) for name, keys in key_sets.items()
    }
    return union_batches(
        *[df.select(F.lit(name).alias("key_set"), "*") for name, df in counts.items()]
    )


def reconcile_by_run(bronze: DataFrame) -> DataFrame:
    """Reconcile each load's row count with the distinct customers that silver would keep from that load alone."""
    counts = bronze.groupBy("pipeline_run_id").agg(
        F.count("*").alias("bronze_records"),
        F.count_distinct(whole_number(F.col(CUSTOMER_KEY))).alias("silver_records"),
    )
    return reconcile_counts(counts, "bronze_records", "silver_records")


def null_rate_drift(
    bronze: DataFrame,
    columns: Sequence[str] = (CUSTOMER_KEY, *PROFILE_COLUMNS),
    baseline_days: int = 7,
    max_increase: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Compare each column's null rate per load date with its rate over the previous `baseline_days` calendar days.

    `drifted` flags an increase strictly greater than `max_increase`. The comparison uses exact integer
    arithmetic, because 0.4 - 0.3 > 0.1 in floating point.
    """
    null_counts = [F.count_if(column(name).isNull()).alias(name) for name in columns]
    daily = bronze.groupBy(_load_date()).agg(
        F.count("*").alias("records"), *null_counts
    )
    lookback = (
        Window.partitionBy("column_name")
        .orderBy(F.unix_date("load_date"))
        .rangeBetween(-baseline_days, -1)
    )
    counts = daily.unpivot(
        ["load_date", "records"],
        list(map(column, columns)),
        "column_name",
        "null_count",
    )
    with_baseline = counts.withColumns(
        {
            "base_records": F.sum("records").over(lookback),
            "base_nulls": F.sum("null_count").over(lookback),
        }
    )
    records, null_count, base_records, base_nulls = (
        to_exact_decimal(F.col(name))
        for name in ("records", "null_count", "base_records", "base_nulls")
    )
    scaled_increase = null_count * base_records - base_nulls * records
    drifted = (
        scaled_increase * max_increase.denominator
        > records * base_records * max_increase.numerator
    )
    return with_baseline.select(
        "load_date",
        "column_name",
        "records",
        "null_count",
        (F.col("null_count") / F.col("records")).alias("null_rate"),
        (F.col("base_nulls") / F.col("base_records")).alias("baseline_rate"),
        F.coalesce(drifted, F.lit(False)).alias("drifted"),
    )


def ingestion_lag(bronze: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate quantiles of the lag from source update to ingestion, in whole seconds, per load date.

    Each quantile is an observed lag with a rank error of at most `1 / accuracy` of that day's record count.
    """
    lag = F.floor(
        seconds_between(F.col("updated_at"), F.col("ingestion_timestamp"))
    ).cast("bigint")
    quantiles = F.percentile_approx(lag, list(LAG_QUANTILES.values()), accuracy)
    return (
        bronze.filter(F.col("updated_at").isNotNull())
        .groupBy(_load_date())
        .agg(
            F.count("*").alias("records"),
            *[quantiles[i].alias(name) for i, name in enumerate(LAG_QUANTILES)],
        )
    )


def daily_customer_sketches(bronze: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of customer IDs per load date. Each sketch is a few kilobytes."""
    return (
        keyed(bronze)
        .groupBy(_load_date())
        .agg(F.hll_sketch_agg(CUSTOMER_KEY, SKETCH_BITS).alias("sketch"))
    )


def approx_customers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row estimating the distinct `customers` loaded from `start_date` to `end_date`, inclusive."""
    sketches_in_range = sketches.filter(
        F.col("load_date").between(start_date, end_date)
    )
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers")
    )


def rolling_customer_counts(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct customers per load date, over the trailing `days`, and cumulatively.

    The window functions process one small row per day, regardless of the size of bronze.
    """
    date_window = Window.orderBy(F.unix_date("load_date"))
    merged = {
        "day_customers": F.col("sketch"),
        "trailing_customers": F.hll_union_agg("sketch").over(
            date_window.rangeBetween(1 - days, 0)
        ),
        "total_customers": F.hll_union_agg("sketch").over(date_window),
    }
    return sketches.select(
        "load_date",
        *[F.hll_sketch_estimate(sketch).alias(name) for name, sketch in merged.items()],
    )


def _load_date() -> Column:
    return F.col("ingestion_timestamp").cast("date").alias("load_date")
