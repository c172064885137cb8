"""Bronze layer: raw records from the landed customer files, with audit columns."""

import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from itertools import batched
from typing import Literal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from smeltwork.customers.records import CUSTOMER_KEY, PROFILE_COLUMNS
from smeltwork.layers import BRONZE
from smeltwork.operators.cleanse import (
    add_audit_columns,
    add_snapshot_columns,
    cast_with_rescue,
)
from smeltwork.operators.dedup import dedup_latest
from smeltwork.operators.profile import infer_types
from smeltwork.operators.ranking import preview_rows
from smeltwork.quality.landing import split_valid_invalid_lines
from smeltwork.quality.loads import daily_customer_sketches, ingestion_stats
from smeltwork.run import Run
from smeltwork.session import run_concurrently
from smeltwork.sources.csv_files import CsvFiles, Paths, list_files
from smeltwork.sources.scratch import temporary_scratch
from smeltwork.sources.tables import Namespace

logger = logging.getLogger(__name__)

ACCEPTED_RECORDS = "landing_accepted"
QUARANTINED_LINES = "landing_quarantine"
LOADED_FILES = "bronze_loaded_files"
HEADERLESS_FILES = "bronze_headerless_files"
CUSTOMER_SKETCHES = "daily_customer_sketches"

# Columns required by silver. Bronze always has these, in addition to any columns found in the files.
REQUIRED_COLUMNS = ("source_seq", CUSTOMER_KEY, *PROFILE_COLUMNS)

# Data types of the non-string columns in the customer files.
CUSTOMER_TYPES = {
    "source_seq": "bigint",
    CUSTOMER_KEY: "int",
    "signup_date": "date",
    "credit_limit": "double",
    "updated_at": "timestamp",
    "opt_in": "boolean",
    "loyalty_points": "int",
}

FILES_PER_APPEND = 100_000
_COMPRESSION_RATIO = 3

Types = Mapping[str, str] | Literal["infer"] | None


@dataclass(frozen=True)
class BronzeReport:
    """Bronze statistics after a load. The five `sample` rows contain PII, so they are returned but not logged."""

    total_records: int
    source_files: int
    first_ingestion: datetime | None
    last_ingestion: datetime | None
    headerless_files: int
    sample: list[Row]


@temporary_scratch()
def load_bronze(
    source: str, namespace: Namespace, run: Run, types: Types = None
) -> BronzeReport:
    """Overwrite bronze, including its schema, with the CSV files under `source` and return a load report.

    Fields stay raw strings, preserving leading zeros, unless `types` maps columns to data types or is
    `"infer"`. In that case, the `rescued` column keeps the raw text of every value that fails to cast.
    """
    files = CsvFiles(namespace.spark, source, REQUIRED_COLUMNS)
    records = files.records()
    if types is not None:
        records = cast_with_rescue(
            records, infer_types(records) if types == "infer" else types
        )
    record_headerless_files(files, namespace, run)
    namespace.overwrite(BRONZE, build_bronze_rows(records, files, namespace, run))
    if namespace.exists(LOADED_FILES):
        namespace.overwrite(LOADED_FILES, namespace.read(LOADED_FILES).limit(0))
    namespace.compact(BRONZE)
    bronze = namespace.read(BRONZE)
    overall_stats = (
        ingestion_stats(bronze)
        .filter(F.col("scope") == "all")
        .drop("scope", "ingestion_date", "runs")
    )
    stats, sample = run_concurrently(
        namespace.spark, [overall_stats.first, preview_rows(bronze).collect]
    )
    logger.info("%s now holds %s", BRONZE, stats.asDict())
    return BronzeReport(
        **stats.asDict(), headerless_files=files.headerless_files, sample=sample
    )


@temporary_scratch()
def append_bronze(source: str, namespace: Namespace, run: Run) -> None:
    """Append the files under `source` that have not been loaded yet, merging new columns into the schema.

    Loaded file names are tracked in a small table. It is derived from the rows written to bronze and
    synced before use, so no file is loaded twice, even after a failed run.
    """
    _record_loaded_files(namespace)
    for paths in _iter_pending_paths(source, namespace):
        files = CsvFiles(namespace.spark, paths, REQUIRED_COLUMNS)
        record_headerless_files(files, namespace, run)
        namespace.append(
            BRONZE,
            build_bronze_rows(files.records(), files, namespace, run),
            merge_schema=True,
        )
    _record_loaded_files(namespace)


def build_bronze_rows(
    records: DataFrame, files: CsvFiles, namespace: Namespace, run: Run
) -> DataFrame:
    """Add audit columns to the `records` read from `files` and partition them for the target file size.

    Shuffles only when there are fewer output files than cores, so that parsing still uses all cores.
    """
    df = add_audit_columns(records, run, "source_file")
    num_files = max(
        1,
        math.ceil(
            files.total_bytes / _COMPRESSION_RATIO / namespace.storage.file_bytes
        ),
    )
    return (
        df.coalesce(num_files)
        if num_files >= namespace.spark.sparkContext.defaultParallelism
        else df.repartition(num_files)
    )


def record_headerless_files(files: CsvFiles, namespace: Namespace, run: Run) -> None:
    """Record the files skipped because of a missing header, with the time each was last seen."""
    if files.headerless_files:
        logger.warning(
            "%d files have no header; they are listed in %s",
            files.headerless_files,
            HEADERLESS_FILES,
        )
        headerless = add_snapshot_columns(files.headerless(), "met_at", run.as_of).hint(
            "rebalance"
        )
        namespace.append(HEADERLESS_FILES, headerless)
        namespace.rewrite(
            HEADERLESS_FILES,
            dedup_latest(namespace.read(HEADERLESS_FILES), ["source_file"], ["met_at"]),
        )


def _record_loaded_files(namespace: Namespace) -> None:
    if changes := namespace.news(BRONZE, LOADED_FILES):
        namespace.append(
            LOADED_FILES,
            changes.rows.select("source_file").distinct(),
            batch=changes.batch,
        )


def _iter_pending_paths(source: str, namespace: Namespace) -> Iterator[Paths]:
    """Yield `source` itself if all its files are new; otherwise yield the new file paths in bounded batches."""
    if not namespace.exists(LOADED_FILES):
        yield source
        return
    files = list_files(namespace.spark, source)
    loaded_files = namespace.read(LOADED_FILES)
    if (
        files.join(loaded_files, "source_file", "left_semi")
        .agg(F.count("*"))
        .first()[0]
    ):
        new_files = files.join(loaded_files, "source_file", "left_anti").select("path")
        yield from batched(
            (row.path for row in new_files.hint("rebalance").toLocalIterator()),
            FILES_PER_APPEND,
        )
    else:
        yield source


def ingest_with_quarantine(files: DataFrame, namespace: Namespace) -> DataFrame:
    """Store the valid lines of `(file_id, content)` rows as records and quarantine the invalid ones.

    Returns the quarantine table: each invalid line unchanged, with its file, line number and rejection reason.
    """
    accepted, rejected = split_valid_invalid_lines(files)
    writes = [
        lambda: namespace.overwrite(ACCEPTED_RECORDS, accepted),
        lambda: namespace.overwrite(QUARANTINED_LINES, rejected),
    ]
    run_concurrently(namespace.spark, writes)
    return namespace.read(QUARANTINED_LINES)


def update_customer_sketches(bronze: DataFrame, namespace: Namespace) -> DataFrame:
    """Merge bronze rows into the stored daily HLL sketches of distinct customers and return all sketches.

    Sketch union is idempotent, so only new loads need to be passed, and replaying old ones is safe.
    """
    sketches = daily_customer_sketches(bronze)
    if namespace.exists(CUSTOMER_SKETCHES):
        combined = sketches.unionByName(namespace.read(CUSTOMER_SKETCHES))
        sketches = combined.groupBy("load_date").agg(
            F.hll_union_agg("sketch").alias("sketch")
        )
    return namespace.overwrite(CUSTOMER_SKETCHES, sketches)
