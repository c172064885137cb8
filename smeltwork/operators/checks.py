"""Data quality checks for tables: readability, row count reconciliation, freshness, and an overall verdict."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltwork.functions.columns import column
from smeltwork.functions.dates import seconds_between, timestamp_literal
from smeltwork.functions.numbers import drop_percentage
from smeltwork.operators.cleanse import label_flag
from smeltwork.session import run_concurrently
from smeltwork.sources.datasets import create_local_dataframe

OK, FAILED = "OK", "FAILED"
SUCCESS, FAILURE = "Success", "Failed"
MAX_DROP_PCT = 10

_HEALTH_REPORT_SCHEMA = (
    "table_name string, readable boolean, status string, record_count bigint, column_count bigint, "
    "check_timestamp timestamp_ntz, error string"
)


def table_health(
    spark: SparkSession, tables: Sequence[str], as_of: datetime, min_rows: int = 0
) -> DataFrame:
    """Return a health report with the row and column counts of each table.

    An unreadable table is reported as `FAILED` with zero counts and the error message, and the other tables
    are still checked. A readable table fails only if it has fewer than `min_rows` rows.
    """

    def check_table(name: str) -> tuple:
        try:
            df = spark.read.table(name)
            record_count = df.count()
            column_count = len(df.columns)
        except (PySparkException, Py4JJavaError) as error:
            return name, False, FAILED, 0, 0, as_of, str(error) or type(error).__name__
        count_error = (
            f"{record_count} rows, fewer than the minimum of {min_rows}"
            if record_count < min_rows
            else None
        )
        return (
            name,
            True,
            FAILED if count_error else OK,
            record_count,
            column_count,
            as_of,
            count_error,
        )

    return create_local_dataframe(
        spark,
        run_concurrently(spark, [partial(check_table, name) for name in tables]),
        _HEALTH_REPORT_SCHEMA,
    )


def verdict(failed_count: Column) -> Column:
    """Return `Success` if no check failed, otherwise `Failed`."""
    return label_flag(failed_count == 0, SUCCESS, FAILURE)


def quality_verdict(report_df: DataFrame) -> DataFrame:
    """Add the overall `verdict` to every row of a `table_health` report, which has one row per table."""
    failed_rows = report_df.filter(F.col("status") != OK).take(1)
    return report_df.withColumn("verdict", verdict(F.lit(len(failed_rows))))


def reconcile_counts(
    counts_df: DataFrame,
    before_col: str,
    after_col: str,
    max_drop_pct: float = MAX_DROP_PCT,
) -> DataFrame:
    """Compare two count columns and add `records_dropped`, `drop_pct` and `drop_warning`.

    The warning is set only if `drop_pct` is strictly above `max_drop_pct`. Increases and null counts pass.
    """
    drop_pct = drop_percentage(column(before_col), column(after_col))
    return counts_df.withColumns(
        {
            "records_dropped": F.try_subtract(column(before_col), column(after_col)),
            "drop_pct": drop_pct,
            "drop_warning": F.coalesce(drop_pct > max_drop_pct, F.lit(False)),
        }
    )


def freshness(
    df: DataFrame, timestamp_aliases: dict[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's row count as `records`, and the latest value of each timestamp column under its alias."""
    latest_cols = [
        F.max(column(source_col)).alias(alias)
        for source_col, alias in timestamp_aliases.items()
    ]
    return df.groupBy(*map(column, by)).agg(F.count("*").alias("records"), *latest_cols)


def with_age(
    df: DataFrame, timestamp_col: str, as_of: datetime, max_age: timedelta
) -> DataFrame:
    """Add `age_hours`, from `timestamp_col` to `as_of`, and `is_stale`: older than `max_age`, or null (never loaded)."""
    age_seconds = seconds_between(column(timestamp_col), timestamp_literal(as_of)).cast(
        "double"
    )
    is_stale = F.coalesce(age_seconds > max_age.total_seconds(), F.lit(True))
    return df.withColumns({"age_hours": age_seconds / 3600, "is_stale": is_stale})
