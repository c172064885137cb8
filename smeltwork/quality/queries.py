"""Data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from smeltwork.operators import profile
from smeltwork.operators.skew import repartition_small_scan
from smeltwork.quality import landing, loads, log
from smeltwork.sources.datasets import load

# Expected customer columns and the type that each column's string values should parse as.
EXPECTED_CUSTOMER_SCHEMA = {
    "customer_id": "int",
    "customer_name": "string",
    "email": "string",
    "phone": "string",
    "signup_date": "date",
    "credit_limit": "decimal",
    "opt_in": "boolean",
}


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for the landed files and count values that would lose leading zeros in a numeric cast."""
    return landing.infer_column_types(
        repartition_small_scan(load(spark, data_dir, "customer_files"))
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that duplicate an earlier delivery."""
    return landing.redelivered_files(load(spark, data_dir, "customer_files"))


def ingestion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bronze ingestion statistics per load date and overall."""
    return loads.ingestion_stats(load(spark, data_dir, "bronze_history"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each bronze column."""
    return profile.null_profile(load(spark, data_dir, "bronze_history"))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze duplicates by customer ID, by customer ID within a load, and by all columns."""
    return loads.duplicate_counts(load(spark, data_dir, "bronze_history"))


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check bronze against the expected customer schema for missing columns, extra columns and type mismatches."""
    return profile.validate_schema(
        load(spark, data_dir, "bronze_history"), EXPECTED_CUSTOMER_SCHEMA
    )


def reconcile_counts_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each load's rows that silver would drop."""
    return loads.reconcile_by_run(load(spark, data_dir, "bronze_history"))


def null_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily null rates of the key and contact columns with the previous seven days."""
    return loads.null_rate_drift(load(spark, data_dir, "bronze_history"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each bronze column."""
    return profile.approx_cardinality(load(spark, data_dir, "bronze_history"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs, emails and phone numbers that appear in at least 0.5% of bronze rows."""
    return profile.approx_hot_values(
        load(spark, data_dir, "bronze_history"), ["customer_id", "email", "phone"]
    )


def approx_ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and tail latency from source update to bronze ingestion."""
    return loads.ingestion_lag(load(spark, data_dir, "bronze_history"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each namespace's daily verdict and bronze-to-silver drop rate."""
    return log.daily_verdicts(load(spark, data_dir, "validation_history"))


def validation_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's outages with their start time, failed check count and recovery time."""
    return log.find_outages(load(spark, data_dir, "validation_history"))


def record_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passing checks where a table's row count changed sharply or its column count changed."""
    return log.find_size_anomalies(load(spark, data_dir, "validation_history"))


def missed_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a namespace logged no checks."""
    return log.find_missed_runs(load(spark, data_dir, "validation_history"))
