"""Streaming jobs that update the bronze, silver and gold customer tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltwork.customers.records import (
    COVERAGE_MEASURES,
    CUSTOMER_KEY,
    keyed,
    get_latest_flags,
)
from smeltwork.functions.columns import quoted
from smeltwork.layers import BRONZE, SILVER
from smeltwork.operators.cleanse import add_audit_columns
from smeltwork.plans.bronze import (
    REQUIRED_COLUMNS,
    build_bronze_rows,
    record_headerless_files,
)
from smeltwork.plans.silver import merge_silver
from smeltwork.run import Run
from smeltwork.sources.csv_files import CsvFiles
from smeltwork.sources.datasets import create_local_dataframe
from smeltwork.sources.scratch import materialize, temporary_scratch
from smeltwork.sources.storage import escape_glob
from smeltwork.sources.tables import Namespace, DedupRule
from smeltwork.streaming.runner import (
    FILES_PER_BATCH,
    create_file_stream_reader,
    start_stream,
)
from smeltwork.streaming.totals import add_to_totals

SEGMENT_COVERAGE_TABLE = "gold_segment_coverage"
_CUSTOMER_STATES_TABLE = "segment_coverage_customers"
_SEGMENT_TOTALS_TABLE = "segment_coverage_totals"

# Declared schema of incoming customer files. All columns are strings.
SOURCE_COLUMNS = (
    *REQUIRED_COLUMNS,
    "territory",
    "postcode",
    "segment",
    "signup_date",
    "credit_limit",
    "updated_at",
    "remarks",
    "opt_in",
    "loyalty_points",
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_bronze_ingest(
    source: str,
    namespace: Namespace,
    run_id: str,
    *,
    columns: tuple[str, ...] = SOURCE_COLUMNS,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Append each CSV file that arrives under `source` to bronze, exactly once, with audit columns.

    The stream contains only file paths, up to `files_per_batch` per micro-batch. The files are loaded
    by the batch reader, which splits large files and uses each file's own header. Column names
    not declared in `columns` are logged.

    The checkpoint only tracks files loaded by this stream, so do not also batch-load the same folder.
    """

    @temporary_scratch()
    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        if paths := [row.path for row in batch_df.collect()]:
            csv_files = CsvFiles(batch_df.sparkSession, paths, columns)
            run = Run(run_id, _utc_now())
            record_headerless_files(csv_files, namespace, run)
            bronze_df = build_bronze_rows(
                csv_files.records(keep_others=False), csv_files, namespace, run
            )
            namespace.append(
                BRONZE, bronze_df, batch=f"stream_{batch_id}", merge_schema=True
            )

    if not namespace.exists(BRONZE):
        schema_ddl = ", ".join(
            f"{quoted(name)} string" for name in (*columns, "source_file")
        )
        empty_df = create_local_dataframe(namespace.spark, [], schema_ddl)
        namespace.overwrite(
            BRONZE, add_audit_columns(empty_df, Run(run_id, _utc_now()), "source_file")
        )
    reader = create_file_stream_reader(namespace.spark, files_per_batch)
    paths_df = reader.load(
        escape_glob(source), "binaryFile", _BINARY_FILE_SCHEMA
    ).select("path")
    return start_stream(paths_df, namespace, BRONZE, ingest_batch, every)


def start_silver_upsert(
    bronze: DataFrame, namespace: Namespace, *, every: str | None = None
) -> StreamingQuery:
    """Upsert bronze rows into silver, matching a full rebuild despite late, out-of-order or duplicate rows."""
    return start_stream(
        bronze,
        namespace,
        SILVER,
        lambda df, _: merge_silver(namespace, df, _utc_now()),
        every,
    )


def start_segment_coverage(
    bronze: DataFrame, namespace: Namespace, *, every: str | None = None
) -> StreamingQuery:
    """Maintain coverage counts per segment, based on each customer's latest record.

    Each micro-batch is compared with the stored state of its customers. For each newer record, the new
    counts are added and the old ones retracted. Only the newer records are written to the state table.
    """
    flags = {"total_customers": F.lit(True)} | {
        measure.count: F.col(measure.flag) for measure in COVERAGE_MEASURES
    }

    def compute_deltas(state_col: str, sign: int, changed_df: DataFrame) -> DataFrame:
        delta_cols = [
            (flag.cast("bigint") * sign).alias(name) for name, flag in flags.items()
        ]
        return (
            changed_df.filter(F.isnotnull(state_col))
            .select(f"{state_col}.*")
            .select("segment", *delta_cols)
        )

    @temporary_scratch()
    def update_coverage(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = get_latest_flags(batch_df, ["segment"])
        state_df = (
            namespace.read(_CUSTOMER_STATES_TABLE)
            if namespace.exists(_CUSTOMER_STATES_TABLE)
            else incoming_df.limit(0)
        )
        state = F.struct(*incoming_df.columns)
        previous_df = state_df.join(keyed(batch_df), CUSTOMER_KEY, "left_semi").select(
            CUSTOMER_KEY, state.alias("old")
        )
        joined_df = incoming_df.select(CUSTOMER_KEY, state.alias("new")).join(
            previous_df, CUSTOMER_KEY, "left"
        )
        changed_df = materialize(joined_df.filter("old IS NULL OR new > old"))
        deltas_df = compute_deltas("new", 1, changed_df).union(
            compute_deltas("old", -1, changed_df)
        )
        totals_df = add_to_totals(
            namespace, _SEGMENT_TOTALS_TABLE, deltas_df, ["segment"], batch_id
        )
        namespace.merge(
            _CUSTOMER_STATES_TABLE,
            changed_df.select("new.*"),
            DedupRule([CUSTOMER_KEY], greatest=incoming_df.columns[1:]),
        )
        namespace.overwrite(
            SEGMENT_COVERAGE_TABLE,
            totals_df.filter("total_customers > 0"),
            replace_schema=False,
        )

    return start_stream(
        bronze, namespace, SEGMENT_COVERAGE_TABLE, update_coverage, every
    )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
