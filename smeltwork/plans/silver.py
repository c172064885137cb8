"""Silver layer: one cleaned, typed row per customer with completeness flags, fully rebuilt or upserted."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row

from smeltwork.customers.history import build_change_history
from smeltwork.customers.records import (
    COMPLETENESS_FLAG_COLUMNS,
    CUSTOMER_KEY,
    LOAD_ORDER_COLUMNS,
    PROFILE_COLUMNS,
    QUALITY_COUNTS,
    cleaned,
    with_completeness_flags,
    get_latest_records,
)
from smeltwork.customers.survivors import find_dropped_rows
from smeltwork.layers import BRONZE, SILVER
from smeltwork.operators.cleanse import conform_columns, add_snapshot_columns
from smeltwork.operators.masking import Mask, mask_pii
from smeltwork.operators.metrics import quality_summary
from smeltwork.operators.profile import duplicate_count, null_profile
from smeltwork.operators.ranking import preview_rows
from smeltwork.run import Run
from smeltwork.session import run_concurrently
from smeltwork.sources.scratch import temporary_scratch
from smeltwork.sources.tables import Namespace, DedupRule

logger = logging.getLogger(__name__)

MASKED_SILVER = "silver_customers_masked"
DROPPED_ROWS = "silver_dropped_rows"
CUSTOMER_HISTORY = "customer_history"

PROCESSED_AT = "silver_processed_timestamp"
SILVER_COLUMNS = (
    CUSTOMER_KEY,
    *PROFILE_COLUMNS,
    *COMPLETENESS_FLAG_COLUMNS,
    "ingestion_timestamp",
    PROCESSED_AT,
)

# A replayed row ties on load order, so break ties by earliest processing time to keep the existing row.
_MERGE_PRECEDENCE = DedupRule(
    [CUSTOMER_KEY], greatest=LOAD_ORDER_COLUMNS, least=[PROCESSED_AT, *PROFILE_COLUMNS]
)

ANALYST_POLICY = {
    CUSTOMER_KEY: Mask.KEEP,
    "customer_name": Mask.INITIAL,
    "email": Mask.HASH,
    "phone": Mask.LAST_FOUR,
    "is_complete": Mask.KEEP,
}
ANALYST_COLUMN_ALIASES = {
    "customer_name": "name_masked",
    "email": "email_hash",
    "phone": "phone_masked",
}


@dataclass(frozen=True)
class SilverReport:
    """Data quality metrics for the bronze input and silver output, with five `sample` rows for display."""

    null_counts: dict[str, int]
    duplicates: int
    rows_kept: int
    rows_removed: int
    records_with_email: int
    records_with_phone: int
    complete_records: int
    sample: list[Row]


def build_silver_rows(
    bronze: DataFrame, as_of: datetime, columns: Sequence[str] = SILVER_COLUMNS
) -> DataFrame:
    """Clean and flag each customer's latest record. Deduplicates first (one shuffle) to avoid cleaning dropped rows."""
    customers = with_completeness_flags(cleaned(get_latest_records(bronze)))
    return conform_columns(
        add_snapshot_columns(customers, PROCESSED_AT, as_of), columns
    )


def rebuild_silver(namespace: Namespace, run: Run) -> DataFrame:
    """Rebuild silver from the full bronze table, overwriting its data and schema."""
    with namespace.sized_files():
        return namespace.overwrite(
            SILVER, build_silver_rows(namespace.read(BRONZE), run.as_of)
        )


def transform_silver(namespace: Namespace, run: Run) -> SilverReport:
    """Rebuild and compact silver, and return data quality metrics for the input and output."""
    bronze = namespace.read(BRONZE)
    jobs = (
        null_profile(bronze).first,
        duplicate_count(bronze, [CUSTOMER_KEY]).first,
        lambda: rebuild_silver(namespace, run),
    )
    null_stats, duplicate_stats, _ = run_concurrently(namespace.spark, jobs)
    null_counts = null_stats.asDict()
    logger.info(
        "%s has %d duplicate ids and these nulls: %s",
        BRONZE,
        duplicate_stats.duplicates,
        null_counts,
    )

    namespace.compact(SILVER)
    silver = namespace.read(SILVER)
    report_jobs = (
        quality_summary(silver, QUALITY_COUNTS).first,
        preview_rows(silver).collect,
    )
    summary, sample = run_concurrently(namespace.spark, report_jobs)
    counts = summary.asDict()
    silver_count = counts.pop("total_records")
    logger.info(
        "%s keeps %d of %d rows: %s",
        SILVER,
        silver_count,
        duplicate_stats.total_records,
        counts,
    )
    return SilverReport(
        null_counts,
        duplicate_stats.duplicates,
        rows_kept=silver_count,
        rows_removed=duplicate_stats.total_records - silver_count,
        sample=sample,
        **counts,
    )


def seed_silver(
    namespace: Namespace,
    bronze: DataFrame,
    as_of: datetime,
    batch_name: str | None = None,
) -> None:
    """Overwrite silver with a table that supports merges, including the `source_seq` column they require."""
    with namespace.sized_files():
        namespace.overwrite(
            SILVER,
            _build_merge_source(bronze, as_of),
            precedence=_MERGE_PRECEDENCE,
            batch=batch_name,
        )


def merge_silver(
    namespace: Namespace,
    batch: DataFrame,
    as_of: datetime,
    batch_name: str | None = None,
) -> None:
    """Upsert each customer's latest record from a bronze batch, without reading or rewriting existing rows.

    An existing row is superseded only by a newer one, so the result matches a full rebuild even if batches
    are replayed or out of order. If silver exists, it must have been created by `seed_silver` or a merge.
    """
    with namespace.sized_files():
        namespace.merge(
            SILVER,
            _build_merge_source(batch, as_of),
            _MERGE_PRECEDENCE,
            batch=batch_name,
        )


def _build_merge_source(bronze: DataFrame, as_of: datetime) -> DataFrame:
    return build_silver_rows(bronze, as_of, (*SILVER_COLUMNS, "source_seq"))


def export_masked(
    silver: DataFrame,
    namespace: Namespace,
    salt: str,
    policy: Mapping[str, Mask | str] = ANALYST_POLICY,
    column_aliases: Mapping[str, str] = ANALYST_COLUMN_ALIASES,
) -> DataFrame:
    """Publish silver for analysts. PII is masked before the write, so it never reaches the export in plaintext."""
    return namespace.overwrite(
        MASKED_SILVER,
        mask_pii(silver, policy, salt).withColumnsRenamed(dict(column_aliases)),
    )


@temporary_scratch()
def quarantine_dropped_rows(namespace: Namespace) -> DataFrame:
    """Store every bronze row excluded from silver, with the reason it was dropped."""
    return namespace.overwrite(DROPPED_ROWS, find_dropped_rows(namespace.read(BRONZE)))


def publish_history(namespace: Namespace) -> DataFrame:
    """Publish the full change history of every customer in bronze."""
    return namespace.overwrite(
        CUSTOMER_HISTORY, build_change_history(namespace.read(BRONZE))
    )
