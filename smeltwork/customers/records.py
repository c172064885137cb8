"""Shared rules for customer jobs: key validation, deduplication, cleaning and completeness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.contacts import clean_name, normalize_email, normalize_phone
from smeltwork.operators.cleanse import (
    cast_columns,
    completeness_flags,
    drop_invalid_keys,
)
from smeltwork.operators.dedup import dedup_latest
from smeltwork.operators.metrics import Measure

CUSTOMER_KEY = "customer_id"
PROFILE_COLUMNS = ("customer_name", "email", "phone")

# The latest load takes precedence; the source sequence number breaks ties within a load.
LOAD_ORDER_COLUMNS = ("ingestion_timestamp", "source_seq")

COMPLETENESS_FLAG_COLUMNS = {
    "has_email": ("email",),
    "has_phone": ("phone",),
    "is_complete": PROFILE_COLUMNS,
}

COVERAGE_MEASURES = (
    Measure("has_email", "customers_with_email", "email_coverage_pct"),
    Measure("has_phone", "customers_with_phone", "phone_coverage_pct"),
    Measure("is_complete", "complete_profiles", "completeness_pct"),
)

QUALITY_COUNTS = {
    "has_email": "records_with_email",
    "has_phone": "records_with_phone",
    "is_complete": "complete_records",
}


def keyed(bronze: DataFrame) -> DataFrame:
    """Cast the customer id and `source_seq`, and drop rows whose id is not a 32-bit integer.

    Casting happens before deduplication, so `7` and `007` are the same customer. A missing or
    unparseable `source_seq` becomes null.
    """
    if "source_seq" not in bronze.columns:
        bronze = bronze.withColumn("source_seq", F.lit(None))
    return drop_invalid_keys(
        cast_columns(bronze, {CUSTOMER_KEY: "int", "source_seq": "bigint"}),
        [CUSTOMER_KEY],
    )


def get_latest_records(
    bronze: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Return each customer's latest record: the key, load order columns and `columns`, which break remaining ties."""
    return dedup_latest(
        keyed(bronze).select(CUSTOMER_KEY, *LOAD_ORDER_COLUMNS, *columns),
        [CUSTOMER_KEY],
        LOAD_ORDER_COLUMNS,
    )


def cleaned(df: DataFrame) -> DataFrame:
    """Normalize name, email and phone. Nulls stay null, and no other value becomes null."""
    return df.withColumns(
        {
            "customer_name": clean_name(F.col("customer_name")),
            "email": normalize_email(F.col("email")),
            "phone": normalize_phone(F.col("phone")),
        }
    )


def with_completeness_flags(df: DataFrame, blank_is_null: bool = False) -> DataFrame:
    """Add `has_email`, `has_phone` and `is_complete`."""
    return completeness_flags(df, COMPLETENESS_FLAG_COLUMNS, blank_is_null)


def get_latest_flags(bronze: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the latest records with completeness flags instead of profile strings to reduce shuffle size."""
    return get_latest_records(
        with_completeness_flags(bronze), [*COMPLETENESS_FLAG_COLUMNS, *columns]
    )
