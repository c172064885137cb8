"""Validate the medallion tables and record the results in the validation log."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltwork.layers import BRONZE, LAYERS, SILVER, VALIDATION_LOG
from smeltwork.operators.checks import (
    SUCCESS,
    freshness,
    quality_verdict,
    reconcile_counts,
    table_health,
)
from smeltwork.plans.silver import PROCESSED_AT
from smeltwork.quality.log import extract_layer
from smeltwork.run import Run
from smeltwork.session import run_concurrently
from smeltwork.sources.csv_files import list_files
from smeltwork.sources.datasets import create_local_dataframe
from smeltwork.sources.storage import file_count
from smeltwork.sources.tables import Namespace

logger = logging.getLogger(__name__)

LOG_COLUMNS = (
    "table_name",
    "status",
    "record_count",
    "column_count",
    "check_timestamp",
    "error",
)

_STORAGE_SCHEMA = (
    "table_name string, table_format string, is_managed boolean, record_count bigint, data_files bigint, "
    "data_bytes bigint, stale_files bigint"
)
_SILVER_TIMESTAMP_ALIASES = {
    "ingestion_timestamp": "latest_bronze_ingestion",
    PROCESSED_AT: "latest_silver_processing",
}


@dataclass(frozen=True)
class ValidationReport:
    """Result of a validation run. `checks` has one row per layer, with the run-level results repeated on each."""

    verdict: str
    drop_warning: bool
    checks: DataFrame

    @property
    def passed(self) -> bool:
        return self.verdict == SUCCESS


def check_and_log(
    namespace: Namespace,
    tables: Sequence[str],
    run: Run,
    *,
    min_rows: int = 0,
    batch: str | None = None
) -> DataFrame:
    """Run health checks on `tables`, append the results to the namespace's validation log, and return them.

    Passing and failing runs use the same log schema. Raises if the log cannot be written. When `batch`
    is given, the append is idempotent for that batch ID.
    """
    checks = table_health(namespace.spark, tables, run.as_of, min_rows)
    entries = checks.select(*LOG_COLUMNS, F.lit(run.run_id).alias("run_id")).coalesce(1)
    namespace.append(VALIDATION_LOG, entries, batch=batch, merge_schema=True)
    return checks


def validate_layers(
    namespace: Namespace, run: Run, *, min_rows: int = 0, batch: str | None = None
) -> ValidationReport:
    """Check and log the four layers. Dropped rows and freshness are reported but do not affect the verdict."""
    tables = [namespace.qualified(layer) for layer in LAYERS]
    run_checks = partial(
        check_and_log, namespace, tables, run, min_rows=min_rows, batch=batch
    )
    checks, latest = run_concurrently(
        namespace.spark, [run_checks, partial(_latest_silver_timestamps, namespace)]
    )
    checks = checks.withColumn("table_name", extract_layer(F.col("table_name")))
    record_counts = {
        check.table_name: check.record_count
        for check in checks.collect()
        if check.readable
    }

    count_cols = {
        layer: F.lit(record_counts.get(layer)).cast("bigint")
        for layer in (BRONZE, SILVER)
    }
    timestamp_cols = {
        name: F.lit(timestamp).cast("timestamp_ntz")
        for name, timestamp in latest.items()
    }
    results = reconcile_counts(
        checks.withColumns(count_cols), BRONZE, SILVER
    ).withColumns(timestamp_cols)
    results = quality_verdict(results.drop("readable", *count_cols))

    summary = results.first()
    if summary.drop_warning:
        logger.warning(
            "%s lacks %.2f%% of the rows of %s", SILVER, summary.drop_pct, BRONZE
        )
    logger.info("validation of %s: %s", namespace.name, summary.verdict)
    return ValidationReport(summary.verdict, summary.drop_warning, results)


def storage_report(namespace: Namespace, tables: Sequence[str]) -> DataFrame:
    """Report each table's format, row count, data file count and size, and stale files left by overwrites."""

    def describe_table(table: str) -> tuple:
        df = namespace.read(table)
        details = namespace.details(table)
        size = namespace.data_files(table).agg(F.zeroifnull(F.sum("length"))).first()[0]
        active_files = file_count(df)
        folders = [details["Location"], *namespace.retired_folders(table)]
        stale_files = (
            sum(file_count(list_files(namespace.spark, folder)) for folder in folders)
            - active_files
        )
        return (
            table,
            details["Provider"].lower(),
            details["Type"] == "MANAGED",
            df.count(),
            active_files,
            size,
            stale_files,
        )

    table_stats = run_concurrently(
        namespace.spark, [partial(describe_table, table) for table in tables]
    )
    return create_local_dataframe(namespace.spark, table_stats, _STORAGE_SCHEMA)


def _latest_silver_timestamps(namespace: Namespace) -> dict[str, str | None]:
    """Return silver's latest timestamps as strings. Values are None on a read error, which its health check reports."""
    names = list(_SILVER_TIMESTAMP_ALIASES.values())
    try:
        latest = freshness(namespace.read(SILVER), _SILVER_TIMESTAMP_ALIASES)
        return (
            latest.select(*[F.col(name).cast("string") for name in names])
            .first()
            .asDict()
        )
    except (PySparkException, Py4JJavaError) as error:
        logger.warning("the freshness of %s is unknown: %s", SILVER, error)
        return dict.fromkeys(names)
