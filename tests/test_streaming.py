"""Tests for streaming queries. Each restarts for every input batch and must recover from a lost micro-batch commit.

All records are synthetic.
"""

from datetime import date, datetime, timedelta
from functools import partial

import pytest

from smeltwork.layers import BRONZE, SILVER
from smeltwork.operators.classify import KeywordRules
from smeltwork.streaming import customers, monitoring, updates
from smeltwork.streaming.runner import read_parquet_stream, run_stream_to_completion
from tests.support import SCHEMAS, rows, section, table, values, write_files

NOON = datetime(2025, 3, 1, 12)


def drop_last_checkpoint_commit(tmp_path):
    """Delete the latest checkpoint commit to simulate a crash just after the table write."""
    last_commit = max(
        tmp_path.glob("tables/*/_stream/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, namespace, tmp_path):
    """Return a helper that appends input rows and runs a stream over them; `replay` reprocesses the micro-batch."""

    def run_batch(start_query, table_name, *records, replay=False):
        table(spark, table_name, *records).coalesce(1).write.parquet(
            str(tmp_path / "inbox"), mode="append"
        )
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "inbox"), SCHEMAS[table_name]
        )
        run_stream_to_completion(spark, lambda: start_query(stream_df, namespace))
        if replay:
            drop_last_checkpoint_commit(tmp_path)
            run_stream_to_completion(spark, lambda: start_query(stream_df, namespace))

    return run_batch


def test_bronze_ingest_loads_each_file_exactly_once(spark, namespace, tmp_path):
    def ingest(files):
        source = write_files(tmp_path / "landing", files)
        run_stream_to_completion(
            spark,
            lambda: customers.start_bronze_ingest(
                source, namespace, "r", files_per_batch=2
            ),
        )
        return rows(namespace.read(BRONZE), "customer_id", "phone")

    assert ingest({"empty.csv": ""}) == []
    content = "customer_id,phone\n1,01\n1,01\n"
    assert ingest({"a [1].csv": content}) == [("1", "01")] * 2
    expected = [("1", "01")] * 4 + [("2", "02"), ("3", None)]
    assert (
        ingest(
            {
                "again.csv": content,
                "b.csv": "phone,customer_id\n02,2",
                "c/c.csv": "customer_id\n3,x",
            }
        )
        == expected
    )
    drop_last_checkpoint_commit(tmp_path)
    assert ingest({}) == ingest({}) == expected


def test_silver_upsert_streams_from_bronze_table(spark, namespace, tmp_path):
    for seq, email in enumerate(["old@x", "new@x"]):
        source = write_files(
            tmp_path / "landing",
            {f"{seq}.csv": f"source_seq,customer_id,email\n{seq},1,{email}"},
        )
        run_stream_to_completion(
            spark, partial(customers.start_bronze_ingest, source, namespace, "r")
        )
        bronze_df = namespace.stream(BRONZE)
        run_stream_to_completion(
            spark, partial(customers.start_silver_upsert, bronze_df, namespace)
        )
        assert values(namespace.read(SILVER), "email") == [email]


def test_silver_upsert_ignores_stale_rows_and_applies_nulls_from_newer_rows(
    deliver, namespace
):
    start_query = customers.start_silver_upsert
    first_batch = [
        {"source_seq": 5, "customer_id": "1", "email": "A@x"},
        {"customer_id": "2", "email": "b@x"},
    ]
    deliver(start_query, "bronze_history", *first_batch)
    stale = {"source_seq": 4, "customer_id": "01", "email": "old@x"}
    newer = {"source_seq": 7, "customer_id": "2"}
    deliver(start_query, "bronze_history", stale, newer, *first_batch, replay=True)
    assert rows(namespace.read(SILVER), "customer_id", "email", "source_seq") == [
        (1, "a@x", 5),
        (2, None, 7),
    ]


def test_segment_coverage_updates_when_customer_changes_segment(deliver, namespace):
    start_query = customers.start_segment_coverage
    deliver(
        start_query,
        "bronze_history",
        {"customer_id": "1", "segment": "old", "email": ""},
        {"customer_id": "-1"},
    )
    assert rows(namespace.read(customers.SEGMENT_COVERAGE_TABLE)) == [
        (None, 1, 0, 0, 0),
        ("old", 1, 1, 0, 0),
    ]
    deliver(
        start_query,
        "bronze_history",
        {"source_seq": 3, "customer_id": "1", "phone": "1"},
        replay=True,
    )
    assert rows(namespace.read(customers.SEGMENT_COVERAGE_TABLE)) == [
        (None, 2, 0, 1, 0)
    ]


def test_load_monitor_updates_hourly_window_for_late_and_duplicate_rows(
    deliver, namespace
):
    def make_row(seq, updated_at, delay):
        return {
            "source_seq": seq,
            "updated_at": updated_at,
            "ingestion_timestamp": updated_at + delay,
        }

    start_query = monitoring.start_load_monitor
    limit = timedelta(hours=48)
    next_year = NOON.replace(year=2026)
    deliver(
        start_query,
        "bronze_history",
        make_row(1, NOON, limit),
        make_row(2, next_year, timedelta(0)),
        {"source_seq": 3},
    )
    late_row = make_row(
        4, NOON + timedelta(minutes=59), limit + timedelta(microseconds=1)
    )
    deliver(
        start_query, "bronze_history", make_row(1, NOON, limit), late_row, replay=True
    )
    assert rows(namespace.read(monitoring.LOAD_WINDOWS_TABLE)) == [
        (NOON, 2, 1, 1, late_row["ingestion_timestamp"]),
        (next_year, 1, 0, 0, next_year),
    ]


def test_drop_rate_alert_is_raised_once_regardless_of_arrival_order(deliver, namespace):
    def check(layer, minutes, record_count):
        checked_at = NOON + timedelta(minutes=minutes)
        return {
            "table_name": f"prod.a.{layer}",
            "record_count": record_count,
            "check_timestamp": checked_at,
        }

    start_query = monitoring.start_drop_rate_alerts
    early_silver = check(SILVER, 19, 50)
    deliver(
        start_query, "validation_history", early_silver, check(BRONZE, 100_000, 100)
    )
    assert namespace.read(monitoring.DROP_ALERTS_TABLE).isEmpty()
    later_checks = [
        check(BRONZE, 9, 100),
        check(SILVER, 8, 1),
        check(SILVER, 20, 2),
        check(SILVER, 100_000, 89),
    ]
    deliver(start_query, "validation_history", early_silver, *later_checks, replay=True)
    assert values(namespace.read(monitoring.DROP_ALERTS_TABLE), "drop_pct") == [
        11.0,
        50.0,
    ]


def test_new_updates_keeps_earliest_fetch_of_each_announcement(
    deliver, namespace, rules
):
    def start_query(fetches_df, target_namespace):
        return updates.start_new_updates(fetches_df, rules, target_namespace)

    deliver(
        start_query,
        "page_fetches",
        {"html": section("a", "Prices") + section("b", "GPU")},
        {"html": "<h2"},
        {},
    )
    earlier_fetch = {"fetch_id": 8, "fetched_at": NOON, "html": section("a", "Agent")}
    deliver(
        start_query,
        "page_fetches",
        earlier_fetch,
        {"fetch_id": 9, "html": section("b", "Edited")},
        replay=True,
    )
    assert rows(
        namespace.read(updates.NEW_UPDATES_TABLE), "anchor", "title", "category"
    ) == [
        ("a", "Agent", "AI & Agents"),
        ("b", "GPU", "Compute & Runtime"),
    ]


@pytest.mark.parametrize("rule_count", [1, 501])
def test_category_counts_deduplicate_redelivered_notes(
    spark, deliver, namespace, rule_count
):
    rules = KeywordRules.from_keywords(
        spark, {"AI & Agents": ["agent", *(f"k{n}" for n in range(1, rule_count))]}
    )

    def start_query(notes_df, target_namespace):
        return updates.start_category_counts(notes_df, rules, target_namespace)

    deliver(start_query, "release_notes", {"title": "Agent"}, {})
    deliver(
        start_query,
        "release_notes",
        {"title": "Agent"},
        {},
        {},
        {"site_id": 2},
        replay=True,
    )
    march = date(2024, 3, 1)
    assert rows(namespace.read(updates.CATEGORY_COUNTS_TABLE)) == [
        (march, "AI & Agents", 1, 1, 25.0),
        (march, "Other", 3, 2, 75.0),
    ]
