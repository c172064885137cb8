"""Tests for the CLI, run in the shared test Spark session."""

from smeltwork.cli import main
from smeltwork.layers import BRONZE
from smeltwork.plans.bronze import QUARANTINED_LINES
from smeltwork.plans.updates import DIGEST, WEEKLY_SUMMARIES
from tests.support import data_dir, rows, write_files


def command(name, namespace, *options):
    return main(
        [
            name,
            "--namespace",
            namespace.name,
            "--location",
            namespace.folder.uri,
            *options,
        ]
    )


def test_exit_code_reflects_validation_result(namespace, tmp_path, capsys):
    assert command("validate", namespace) == 1
    source = write_files(
        tmp_path / "landing", {"a.csv": "customer_id,email\n1,a@example.com\n"}
    )
    assert (
        command(
            "customers",
            namespace,
            "--source",
            source,
            "--run-time",
            "2025-04-01T01:00+02:00",
        )
        == 0
    )
    assert "rows_kept=1" in capsys.readouterr().out
    assert rows(namespace.read(BRONZE), "ingestion_date", "pipeline_run_id") == [
        ("2025-03-31", "run-20250331T230000")
    ]
    assert command("validate", namespace, "--min-rows", "2") == 1


def test_screen_records_file_and_line_number_of_quarantined_rows(namespace, tmp_path):
    source = write_files(tmp_path / "landing", {"a.csv": "customer_id\n1\nx\n"})
    assert command("screen", namespace, "--source", source) == 0
    assert rows(namespace.read(QUARANTINED_LINES)) == [
        (f"file:{source}/a.csv", 3, "bad_key", "x")
    ]


def test_ingest_and_compact(namespace, tmp_path, capsys):
    source = write_files(tmp_path / "landing", {"a.csv": "customer_id\n1\n"})
    assert (
        command("ingest", namespace, "--source", source)
        == command("compact", namespace, BRONZE)
        == 0
    )
    (first_version,) = (namespace.folder / BRONZE).children("v000001_*")
    assert capsys.readouterr().out.split() == [
        "compacted",
        "retired",
        first_version.uri,
    ]
    assert rows(namespace.read(BRONZE), "customer_id") == [("1",)]


def test_digest_from_stored_fetches(namespace):
    fetches_path = f"{data_dir('sf0.001')}/page_fetches.parquet"
    assert (
        command(
            "digest", namespace, "--fetches", fetches_path, "--run-time", "2025-03-31"
        )
        == 0
    )
    totals = namespace.read(DIGEST).filter("section = 'total'")
    assert (
        rows(totals, "site_id", "n")
        == rows(namespace.read(WEEKLY_SUMMARIES), "site_id", "updates")
        != []
    )


def test_query_output_persists_after_scratch_cleanup(spark, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "gold_quality_metrics",
                "--data-dir",
                data_dir("sf0.001"),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 2
