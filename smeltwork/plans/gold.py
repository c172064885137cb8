"""Gold layer: coverage and completeness metrics for the customers in silver.

Dashboards read these tables, so overwrites that would change the schema are rejected.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from smeltwork.customers.records import COVERAGE_MEASURES, CUSTOMER_KEY
from smeltwork.layers import GOLD_QUALITY, GOLD_SUMMARY, SILVER
from smeltwork.operators.cleanse import add_snapshot_columns
from smeltwork.operators.metrics import completeness_breakdown, coverage_summary
from smeltwork.run import Run
from smeltwork.session import run_concurrently
from smeltwork.sources.tables import Namespace


def customer_summary(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the total customer count and the counts with an email, a phone and a complete profile."""
    summary = coverage_summary(
        silver, CUSTOMER_KEY, COVERAGE_MEASURES, "total_customers"
    )
    return add_snapshot_columns(
        summary, "snapshot_date", as_of, metric_name="customer_summary"
    )


def quality_metrics(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Count complete and incomplete profiles."""
    breakdown = completeness_breakdown(
        silver, "is_complete", "profile_status", "customer_count"
    )
    return add_snapshot_columns(breakdown, "snapshot_date", as_of)


def publish_customer_summary(namespace: Namespace, run: Run) -> DataFrame:
    """Rebuild the gold summary from the namespace's silver table."""
    return _publish(
        namespace, GOLD_SUMMARY, customer_summary(namespace.read(SILVER), run.as_of)
    )


def publish_quality_metrics(namespace: Namespace, run: Run) -> DataFrame:
    """Rebuild the gold completeness breakdown from the namespace's silver table."""
    return _publish(
        namespace, GOLD_QUALITY, quality_metrics(namespace.read(SILVER), run.as_of)
    )


def publish_gold(namespace: Namespace, run: Run) -> None:
    """Rebuild both gold tables from silver."""
    jobs = (publish_customer_summary, publish_quality_metrics)
    run_concurrently(namespace.spark, [partial(job, namespace, run) for job in jobs])


def _publish(namespace: Namespace, table: str, df: DataFrame) -> DataFrame:
    namespace.overwrite(table, df, replace_schema=False)
    namespace.compact(table)
    return namespace.read(table)
