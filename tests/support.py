"""Test helpers for creating a Spark session, building small tables and comparing results with reference SQL."""

import inspect
import os
from collections import Counter
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path
from types import ModuleType

import duckdb
from pyspark.sql import DataFrame, SparkSession

from smeltwork import build_session
from smeltwork.sources.datasets import create_local_dataframe

SCHEMAS = {
    "bronze_history": (
        "source_seq bigint, customer_id string, customer_name string, email string, phone string, "
        "territory string, postcode string, segment string, signup_date string, credit_limit string, "
        "updated_at timestamp_ntz, remarks string, ingestion_timestamp timestamp_ntz, source_file string, "
        "ingestion_date string, pipeline_run_id string"
    ),
    "customer_files": "file_id bigint, source_system string, landed_at timestamp_ntz, content string",
    "match_reviews": (
        "review_id bigint, left_seq bigint, right_seq bigint, queued_at timestamp_ntz, same_person boolean"
    ),
    "validation_history": (
        "table_name string, status string, record_count bigint, column_count bigint, "
        "check_timestamp timestamp_ntz, error string"
    ),
    "release_sites": "site_id bigint, site_name string, base_url string",
    "page_fetches": (
        "fetch_id bigint, site_id bigint, month_start date, url string, fetched_at timestamp_ntz, "
        "status int, redirect_url string, error string, html string"
    ),
    "release_notes": (
        "note_id bigint, site_id bigint, month_start date, title string, date_text string, "
        "description string, url string, editor_category string, editor_pick boolean"
    ),
    "category_rules": "rule_id bigint, category string, keyword string",
    "pages": "page_id bigint, url string, html string",
}

# Defaults for non-nullable columns, so tests only need to specify the relevant fields.
_DEFAULTS = {
    "bronze_history": {
        "ingestion_timestamp": datetime(2025, 1, 1),
        "source_file": "a.csv",
        "ingestion_date": "2025-01-01",
        "pipeline_run_id": "run-a",
    },
    "customer_files": {"landed_at": datetime(2025, 3, 25)},
    "validation_history": {"status": "OK", "record_count": 100, "column_count": 9},
    "page_fetches": {
        "site_id": 1,
        "month_start": date(2025, 3, 1),
        "url": "https://docs.example/2025/march",
        "fetched_at": datetime(2025, 3, 10),
        "status": 200,
    },
    "release_notes": {
        "site_id": 1,
        "month_start": date(2024, 3, 1),
        "url": "https://docs.example/2024/march#a",
    },
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def start_session(base_dir: Path) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(base_dir / "scratch"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # Disable the optimising JIT, which only slows down the suite's thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def table(spark: SparkSession, name: str, *records: dict) -> DataFrame:
    """Build an input table. Unless specified, the first column increments from 1 and others use `_DEFAULTS` or null."""
    columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
    filled_records = [
        {columns[0]: n, **_DEFAULTS.get(name, {}), **record}
        for n, record in enumerate(records, start=1)
    ]
    assert all(record.keys() <= set(columns) for record in filled_records)
    return create_local_dataframe(
        spark,
        [[record.get(column) for column in columns] for record in filled_records],
        SCHEMAS[name],
    )


def section(
    anchor: str, title: str, text: str = "Text", date_text: str = "March 5, 2025"
) -> str:
    """Return the HTML for one dated announcement."""
    return (
        f"<h2 id={anchor}>{title}</h2><p><strong>{date_text}</strong></p><p>{text}</p>"
    )


def write_files(output_dir: Path, files: dict[str, str]) -> str:
    """Write text files without newline translation and return the output directory."""
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(content.encode())
    return str(output_dir)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its physical plan as finalized by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def values(df: DataFrame, column: str) -> list:
    """Collect the values of one column in sorted order."""
    return [value for (value,) in rows(df, column)]


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: f
        for name, f in functions
        if f.__module__ == module.__name__ and not name.startswith("_")
    }


def run_sql(sql: str, input_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that columns, types and rows match the SQL result, ignoring row order and comparing doubles exactly."""
    reference = run_sql(sql, input_dir)
    assert df.columns == reference.columns
    for (name, actual), expected in zip(
        df.dtypes, map(str, reference.types), strict=True
    ):
        if not actual.startswith("array"):
            assert (name, actual) == (
                name,
                _SPARK_TYPES.get(expected, expected.lower()),
            )
    actual, expected = (
        Counter(map(_comparable, records))
        for records in (df.collect(), reference.fetchall())
    )
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}, {len(missing)} missing: {missing[:3]}"


def _comparable(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_comparable, value))
    return value
