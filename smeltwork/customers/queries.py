"""Customer queries over the `bronze_history` table in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from smeltwork.customers import coverage, history, identity, survivors
from smeltwork.defaults import VALIDATION_RUN
from smeltwork.sources.datasets import load


def _load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "bronze_history")


def quality_summary_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silver quality counts with blank contacts treated as present and as missing."""
    return coverage.quality_summary_blanks(_load_bronze(spark, data_dir))


def coverage_by_territory_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage by territory, by segment, by both and overall."""
    return coverage.coverage_by_territory_segment(_load_bronze(spark, data_dir))


def coverage_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the end-of-day coverage summary for every date in the load history."""
    return coverage.coverage_by_day(_load_bronze(spark, data_dir))


def freshness_by_territory(
    spark: SparkSession, data_dir: str, as_of: datetime = VALIDATION_RUN.as_of
) -> DataFrame:
    """Compute the age of each territory's latest customer record."""
    return coverage.freshness_by_territory(_load_bronze(spark, data_dir), as_of)


def silver_snapshot_diff(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Return customers added or changed since an earlier snapshot."""
    return history.diff_snapshots(_load_bronze(spark, data_dir), since)


def customer_best_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest non-empty name, email and phone."""
    return history.build_golden_records(_load_bronze(spark, data_dir))


def doubtful_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose silver record was chosen by a tie-breaker or overwrote newer source data."""
    return survivors.find_ambiguous_survivors(_load_bronze(spark, data_dir))


def shared_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails and phone numbers shared by multiple customers."""
    return identity.find_shared_contacts(_load_bronze(spark, data_dir))


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customers with similar names in the same postcode."""
    return identity.find_similar_names(_load_bronze(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids into identity clusters by shared current or historical contacts."""
    return identity.build_identity_clusters(_load_bronze(spark, data_dir))
