"""End-to-end tests for the customer job, from landing files to validation. All customer data is synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from smeltwork import ManagedNamespace, Namespace, Run, Storage
from smeltwork.layers import (
    BRONZE,
    GOLD_QUALITY,
    GOLD_SUMMARY,
    LAYERS,
    SILVER,
    VALIDATION_LOG,
)
from smeltwork.plans import bronze, gold, medallion, repairs, silver
from smeltwork.plans.validation import check_and_log, storage_report, validate_layers
from smeltwork.quality.log import daily_verdicts
from smeltwork.sources.tables import SchemaChangeError
from tests.support import rows, table, values, write_files

HEADER = "source_seq,customer_id,customer_name,email,phone"
FIRST_DAY_CSV = f"""{HEADER},territory
1,1,Old,,,North
2,1, Ann , A@Example.COM ,(202) 555-0101,North
3,2,Bo,b@example.com,,
10,2,Bo,,555-0102,
5,3,Cy,  ,n/a,
6,7,Di,,,
7,007,,d@example.com,,
8,,Ed,,,
9,"",Flo,,,
11,x7,Gil,,,
"""
SECOND_DAY_CSV = f"{HEADER},opt_in\n0,1,Ann,,,true\n12,4,Hal,h@example.com,4,false\n"

FIRST, SECOND, THIRD = (
    Run(f"run-{day}", datetime(2025, 4, day, 3)) for day in (1, 2, 3)
)


@pytest.fixture
def landing(tmp_path):
    return write_files(tmp_path / "landing", {"day 1.csv": FIRST_DAY_CSV})


def land_second_day(landing):
    write_files(Path(landing), {"day [2].csv": SECOND_DAY_CSV, "empty.csv": ""})


def read_layers(namespace):
    return {layer: rows(namespace.read(layer)) for layer in LAYERS}


def stop(*_, **__):
    raise InterruptedError


def test_daily_run_builds_layers_and_reports_idempotently(
    spark, namespace, landing, tmp_path
):
    other_namespace = Namespace(
        spark, f"{namespace.name}_other", str(tmp_path / "other")
    )
    other_namespace.overwrite(SILVER, spark.range(1))
    result = medallion.run_daily(landing, namespace, FIRST)

    assert rows(
        namespace.read(SILVER).drop("ingestion_timestamp", silver.PROCESSED_AT)
    ) == [
        (1, "Ann", "a@example.com", "2025550101", True, True, True),
        (2, "Bo", None, "5550102", False, True, False),
        (3, "Cy", "", "", True, True, True),
        (7, None, "d@example.com", None, True, False, False),
    ]
    assert rows(medallion.run_summary(namespace, result)) == [
        (10, 4, 3, 3, 2, 75.0, 75.0, 50.0, True, "Success")
    ]
    assert rows(namespace.read(GOLD_QUALITY)) == [
        ("Complete", 2, FIRST.as_of),
        ("Incomplete", 2, FIRST.as_of),
    ]
    assert "territory" in namespace.read(BRONZE).columns
    assert all(len(namespace.read(layer).inputFiles()) == 1 for layer in LAYERS)

    bronze_report = result.reports["bronze"]
    silver_report = result.reports["silver"]
    assert (
        bronze_report.total_records,
        bronze_report.source_files,
        bronze_report.last_ingestion,
    ) == (10, 1, FIRST.as_of)
    assert (
        silver_report.duplicates,
        silver_report.rows_kept,
        silver_report.rows_removed,
        silver_report.complete_records,
    ) == (3, 4, 6, 2)
    assert (
        silver_report.null_counts["email"],
        len(bronze_report.sample),
        len(silver_report.sample),
    ) == (6, 5, 4)

    snapshot = read_layers(namespace)
    medallion.run_daily(landing, namespace, FIRST)
    assert read_layers(namespace) == snapshot
    assert namespace.read(VALIDATION_LOG).count() == 8
    assert rows(
        daily_verdicts(namespace.read(VALIDATION_LOG)), "namespace", "drop_pct"
    ) == [(namespace.name, 60.0)]
    assert rows(other_namespace.read(SILVER)) == [(0,)]


def test_interrupted_run_resumes_from_failed_stage_and_logs_once(
    namespace, landing, monkeypatch
):
    medallion.run_daily(landing, namespace, FIRST)
    snapshot = read_layers(namespace)
    land_second_day(landing)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(medallion, "transform_silver", stop)
        medallion.run_daily(landing, namespace, SECOND)
    assert {
        layer
        for layer, records in read_layers(namespace).items()
        if records != snapshot[layer]
    } == {BRONZE}
    assert namespace.read(VALIDATION_LOG).count() == 4

    assert list(
        medallion.run_daily(landing, namespace, SECOND, resume=True).reports
    ) == ["silver", "gold"]
    assert (
        list(medallion.run_daily(landing, namespace, SECOND, resume=True).reports) == []
    )
    assert values(namespace.read(GOLD_SUMMARY), "total_customers") == [5]
    assert (
        values(namespace.read(VALIDATION_LOG), "run_id")
        == ["run-1"] * 4 + ["run-2"] * 4
    )


def test_incremental_runs_after_full_load_ingest_each_file_once(namespace, landing):
    medallion.run_daily(landing, namespace, FIRST)
    land_second_day(landing)
    for run in (SECOND, THIRD):
        assert medallion.run_incremental(landing, namespace, run).validation.passed
        assert values(namespace.read(BRONZE), "opt_in") == [None] * 10 + [
            "false",
            "true",
        ]
        customer_df = namespace.read(SILVER).filter("customer_id = 1")
        assert rows(customer_df, "email", silver.PROCESSED_AT) == [(None, SECOND.as_of)]


def test_next_run_merges_pending_load_into_silver(namespace, landing, monkeypatch):
    medallion.run_incremental(landing, namespace, FIRST)
    land_second_day(landing)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(medallion, "merge_silver", stop)
        medallion.run_incremental(landing, namespace, SECOND)
    medallion.run_incremental(landing, namespace, THIRD)
    assert values(namespace.read(SILVER), "customer_id") == [1, 2, 3, 4, 7]


def test_incremental_run_does_not_read_earlier_bronze_files(namespace, landing):
    medallion.run_incremental(landing, namespace, FIRST)
    for file in namespace.read(BRONZE).inputFiles():
        Path(file.removeprefix("file://")).write_text("deliberately not Parquet")
    land_second_day(landing)
    medallion.run_incremental(landing, namespace, SECOND)
    assert values(namespace.read(SILVER), "customer_id") == [1, 2, 3, 4, 7]


def test_merge_preserves_existing_files_and_is_idempotent(
    spark, namespace, monkeypatch
):
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda query, *args: statements.append(query) or original_sql(query, *args),
    )

    def merge_and_count_statements(batch_df):
        statements.clear()
        silver.merge_silver(namespace, batch_df, SECOND.as_of)
        return len(statements)

    wide_key_range_df = table(
        spark, "bronze_history", {"customer_id": "1"}, {"customer_id": "-2000000000"}
    )
    silver.merge_silver(namespace, wide_key_range_df, FIRST.as_of)
    initial_files = set(namespace.read(SILVER).inputFiles())
    newer_df = table(
        spark,
        "bronze_history",
        {"source_seq": 9, "customer_id": "01", "email": " A@x "},
    )
    assert merge_and_count_statements(newer_df) == merge_and_count_statements(
        wide_key_range_df
    )
    assert initial_files < set(namespace.read(SILVER).inputFiles())

    merged_rows = rows(namespace.read(SILVER))
    older_df = table(
        spark, "bronze_history", {"source_seq": 8, "customer_id": "1", "email": "z@x"}
    )
    silver.merge_silver(namespace, newer_df.union(older_df), THIRD.as_of)
    assert rows(namespace.read(SILVER)) == merged_rows
    assert values(namespace.read(SILVER), "email") == [None, "a@x"]


@pytest.mark.parametrize("kind", [Namespace, ManagedNamespace])
def test_daily_run_writes_each_layer_once_in_configured_format(
    spark, namespace, landing, monkeypatch, kind
):
    monkeypatch.setattr(Namespace, "rewrite", stop)
    land_second_day(landing)
    orc_namespace = kind(
        spark, namespace.name, namespace.folder.uri, Storage("orc", keep_replaced=0)
    )
    for run in (FIRST, SECOND):
        assert medallion.run_daily(landing, orc_namespace, run).validation.passed
    report_rows = rows(
        storage_report(orc_namespace, LAYERS),
        "table_format",
        "is_managed",
        "data_files",
        "stale_files",
    )
    assert report_rows == [("orc", kind is ManagedNamespace, 1, 0)] * 4


def test_typed_bronze_rescues_values_that_fail_to_cast(namespace, tmp_path):
    content = "customer_id,phone,credit_limit,opt_in,rescued,Ingestion_Date\n 7 ,0101,1e999,TRUE,a,b\nx7,202,2.5,,,\n"
    source = write_files(tmp_path / "typed", {"a.csv": content})
    bronze.load_bronze(source, namespace, FIRST, bronze.CUSTOMER_TYPES)
    columns = (
        "customer_id",
        "phone",
        "credit_limit",
        "opt_in",
        "rescued",
        "rescued_raw",
        "Ingestion_Date_raw",
    )
    assert rows(namespace.read(BRONZE), *columns) == [
        (None, "202", 2.5, None, [("customer_id", "x7")], None, None),
        (7, "0101", None, True, [("credit_limit", "1e999")], "a", "b"),
    ]
    bronze.load_bronze(source, namespace, FIRST, "infer")
    types = dict(namespace.read(BRONZE).dtypes)
    assert [types[name] for name in columns[:4]] == [
        "string",
        "string",
        "double",
        "boolean",
    ]


def test_headerless_files_are_reported_without_failing_the_load(namespace, landing):
    wide_files = {
        f"{n}.csv": ",".join(str(1000 * n + field) for field in range(900))
        for n in range(3)
    }
    write_files(Path(landing), wide_files | {"blank.csv": "\n1,2"})
    for _ in range(2):
        report = bronze.load_bronze(landing, namespace, FIRST)
    assert (report.total_records, report.headerless_files) == (10, 4)
    assert (
        namespace.read(bronze.HEADERLESS_FILES).count() == 4
        and len(namespace.read(BRONZE).columns) == 10
    )


def test_load_rollback_completes_on_retry_and_files_are_not_reingested(
    namespace, landing, monkeypatch
):
    medallion.run_incremental(landing, namespace, FIRST)
    snapshot = read_layers(namespace)
    land_second_day(landing)
    medallion.run_incremental(landing, namespace, SECOND)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(repairs, "seed_silver", stop)
        repairs.withdraw_loads(namespace, [SECOND.run_id], FIRST)
    repairs.withdraw_loads(namespace, [SECOND.run_id], FIRST)
    assert {
        layer
        for layer, records in read_layers(namespace).items()
        if records == snapshot[layer]
    } == set(LAYERS) - {BRONZE}
    medallion.run_incremental(landing, namespace, THIRD)
    assert values(namespace.read(BRONZE), "pipeline_run_id") == [FIRST.run_id] * 10


def test_erasure_purges_own_copies_and_reports_copies_from_earlier_runs(
    spark, namespace, landing, settings
):
    def find_dirs_containing(value):
        files = Path(namespace.folder.uri.removeprefix("file:")).rglob("*.parquet")
        return {
            f"file:{file.parents[1]}"
            for file in files
            if value in file.read_bytes().lower()
        }

    settings({"spark.sql.parquet.compression.codec": "none"})
    write_files(Path(landing), {"keyless.csv": "customer_id,email\n, D@example.com\n"})
    medallion.run_daily(landing, namespace, FIRST)
    silver.publish_history(namespace)
    requests_df = table(
        spark,
        "bronze_history",
        {"customer_id": "7"},
        {"customer_id": "07"},
        {"customer_id": "99"},
        {},
    )
    assert repairs.erase_customers(namespace, requests_df, SECOND) == []
    assert find_dirs_containing(b"d@example.com") == set() and values(
        namespace.read(GOLD_SUMMARY), "total_customers"
    ) == [3]

    reopened_namespace = Namespace(spark, namespace.name, namespace.folder.uri)
    remaining_dirs = repairs.erase_customers(
        reopened_namespace, table(spark, "bronze_history", {"customer_id": "1"}), THIRD
    )
    assert set() < find_dirs_containing(b"a@example.com") <= set(remaining_dirs)


def test_gold_rejects_schema_changes(spark, namespace):
    namespace.overwrite(
        SILVER, silver.build_silver_rows(table(spark, "bronze_history"), FIRST.as_of)
    )
    namespace.overwrite(GOLD_SUMMARY, spark.range(1))
    with pytest.raises(SchemaChangeError):
        gold.publish_gold(namespace, FIRST)


def test_unreadable_layers_fail_without_stopping_the_other_checks(spark, namespace):
    namespace.overwrite(BRONZE, spark.range(5))
    namespace.overwrite(GOLD_SUMMARY, spark.range(0))
    (file,) = namespace.overwrite(SILVER, spark.range(3, numPartitions=1)).inputFiles()
    Path(file.removeprefix("file://")).write_text("deliberately not Parquet")

    report = validate_layers(namespace, FIRST)
    assert (report.verdict, report.drop_warning) == ("Failed", False)
    assert rows(
        report.checks.selectExpr(
            "table_name", "status", "record_count", "error IS NULL", "drop_pct"
        )
    ) == [
        (BRONZE, "OK", 5, True, None),
        (GOLD_SUMMARY, "OK", 0, True, None),
        (GOLD_QUALITY, "FAILED", 0, False, None),
        (SILVER, "FAILED", 0, False, None),
    ]
    assert namespace.read(VALIDATION_LOG).filter("error IS NOT NULL").count() == 2
    assert (
        values(validate_layers(namespace, FIRST, min_rows=1).checks, "status").count(
            "OK"
        )
        == 1
    )


def test_validation_log_write_failure_raises(spark, namespace):
    namespace.overwrite(VALIDATION_LOG, spark.range(1).toDF("status"))
    with pytest.raises(SchemaChangeError):
        check_and_log(namespace, ["anything"], FIRST)


def test_ingestion_accepts_valid_lines_and_quarantines_malformed_lines(
    spark, namespace
):
    content = 'customer_id,a,a\r\n1,"x,y",\n2,"open,z\n\ncustomer_id,a,a\n3\n4,,,\nx,,'
    quarantine_df = bronze.ingest_with_quarantine(
        table(spark, "customer_files", {"content": content}, {"content": ""}), namespace
    )
    assert rows(quarantine_df, "line_no", "reason") == [
        (3, "open_quote"),
        (5, "repeated_header"),
        (6, "too_few_fields"),
        (7, "too_many_fields"),
        (8, "bad_key"),
    ]
    assert rows(namespace.read(bronze.ACCEPTED_RECORDS)) == [
        (1, 2, {"customer_id": "1", "a": "x,y"})
    ]


def test_masked_export_contains_no_plaintext_pii(spark, namespace, settings, tmp_path):
    settings({"spark.sql.parquet.compression.codec": "none"})
    pii = {
        "customer_name": "Annabel",
        "email": "ann@example.com",
        "phone": "2025550101",
        "remarks": "private",
    }
    customers_df = silver.build_silver_rows(
        table(spark, "bronze_history", {"customer_id": "1", **pii}), FIRST.as_of
    )
    silver.export_masked(customers_df, namespace, salt="pepper")
    parquet_bytes = b"".join(path.read_bytes() for path in tmp_path.rglob("*.parquet"))
    assert b"******0101" in parquet_bytes
    assert not any(
        value.encode() in parquet_bytes for value in [*pii.values(), "pepper"]
    )
