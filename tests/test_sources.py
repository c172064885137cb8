"""Tests for CSV sources, HTTP fetching, the run ledger and scratch storage, using synthetic files and responses."""

import gzip
import io
import ssl
import time
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from email.message import Message
from types import SimpleNamespace
from urllib.response import addinfourl

import pytest
from pyspark import cloudpickle

from smeltwork import Run
from smeltwork.operators.cleanse import add_audit_columns
from smeltwork.quality.landing import validate_lines
from smeltwork.sources.csv_files import (
    CsvFiles,
    read_csv,
    read_by_header,
    read_whole_files,
)
from smeltwork.sources.datasets import create_local_dataframe
from smeltwork.sources.ledger import NamespaceBusyError, RunLedger
from smeltwork.sources.scratch import (
    materialize,
    new_scratch_folder,
    new_scratch_namespace,
    temporary_scratch,
)
from smeltwork.sources.web import USER_AGENT, fetch_pages, make_http_fetcher, http_get
from tests.support import get_final_plan, rows, values, write_files


def test_read_csv_supports_inferred_and_explicit_schemas(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "id,phone\n1,0101\n"})
    assert rows(read_csv(spark, folder)) == [(1, 101)]
    audited_df = add_audit_columns(
        read_csv(spark, folder, "id int, phone string"),
        Run("r", datetime(2025, 4, 1, 3)),
    )
    assert rows(audited_df) == [
        (1, "0101", datetime(2025, 4, 1, 3), f"file:{folder}/a.csv", "2025-04-01", "r")
    ]


def test_read_by_header_maps_columns_per_file(spark, tmp_path):
    files = {
        "a.csv": '\N{BYTE ORDER MARK}id,name\n01," Lee, \\"Ann\\""\n\n2,"",surplus\nid,name\n3',
        "later [1]/b c.csv": "Name,tier,id\r\nBo,gold,4\r\n",
        "empty.csv": "",
        "header only.csv": "id,a.b\n",
    }
    df = read_by_header(spark, write_files(tmp_path, files), ["id", "name", "email"])
    assert sorted(df.columns) == ["a.b", "email", "id", "name", "source_file", "tier"]
    assert rows(df, "id", "name", "tier", "email") == [
        ("01", ' Lee, "Ann"', None, None),
        ("2", None, None, None),
        ("3", None, None, None),
        ("4", "Bo", "gold", None),
        ("id", "name", None, None),
    ]
    declared_only_df = read_by_header(
        spark, str(tmp_path / "later [1]"), ["id"], keep_others=False
    )
    assert rows(declared_only_df.drop("source_file")) == [("4",)]


def test_columns_with_empty_or_duplicate_headers_are_preserved(spark, tmp_path):
    df = read_by_header(
        spark, write_files(tmp_path, {"a.csv": "id,,ID\n1,2,3\n"})
    ).drop("source_file")
    assert (df.columns, rows(df)) == (["id", "_c1", "ID_c2"], [("1", "2", "3")])


def test_spark_reserved_header_names_are_read_as_data_columns(spark, tmp_path):
    df = read_by_header(
        spark, write_files(tmp_path, {"a.csv": "_corrupt_record,_metadata,id\n1,2,3\n"})
    )
    assert rows(df) == [("1", "2", "3", f"file:{tmp_path}/a.csv")]


def test_large_file_is_split_across_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": 2_000})
    ids = [f"{n:05d}" for n in range(2_000)]
    df = read_by_header(
        spark, write_files(tmp_path, {"a.csv": "\n".join(["id", *ids])})
    )
    assert df.rdd.getNumPartitions() > 3
    assert values(df, "id") == ids


@pytest.mark.parametrize("whole_file_bytes", [0, 1000], ids=["in splits", "whole"])
def test_bare_cr_parsing_matches_landing_validation_and_avoids_shuffle(
    spark, tmp_path, settings, whole_file_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    header = "id,name,source_file"
    folder = write_files(
        tmp_path, {"a.csv": f'{header}\r\n1,"Ann\rLee",a\r\n2,Bo\rCy,b\n\n{header}\n'}
    )
    df = CsvFiles(spark, folder, whole_file_bytes=whole_file_bytes).records()
    expected = [
        ("1", "Ann\rLee", "a"),
        ("2", "Bo\rCy", "b"),
        ("id", "name", "source_file"),
    ]
    assert rows(df, "id", "name", "source_file_raw") == expected
    assert (
        list(
            map(
                tuple, values(validate_lines(read_whole_files(spark, folder)), "fields")
            )
        )
        == expected
    )
    assert not any(node in get_final_plan(df) for node in ("ShuffleQueryStage", "Sort"))


def test_reads_mixed_compressed_and_uncompressed_files(spark, tmp_path):
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"name,id\nBo,2\n"))
    df = read_by_header(spark, write_files(tmp_path, {"a.csv": "id\n1\n"}))
    assert rows(df, "id", "name") == [("1", None), ("2", "Bo")]


def test_read_whole_files_returns_landing_schema_and_raw_content(spark, tmp_path):
    files_df = read_whole_files(spark, write_files(tmp_path, {"a.csv": "id\r\n1\r\n"}))
    assert files_df.dtypes == [
        ("file_id", "string"),
        ("landed_at", "timestamp_ntz"),
        ("content", "string"),
    ]
    assert values(files_df, "content") == ["id\r\n1\r\n"]


def test_fetch_pages_requests_each_url_once_and_returns_failures_as_rows(
    spark, tmp_path
):
    def fake_get(url, user_agent, timeout_seconds):
        (tmp_path / url).touch(exist_ok=False)
        if url == "slow":
            raise TimeoutError("no answer")
        return (
            (200, f"{user_agent} {timeout_seconds}")
            if url == "good"
            else (404, "Not found")
        )

    urls_df = create_local_dataframe(
        spark, [("good",), ("gone",), ("slow",)], "url string"
    )
    assert rows(fetch_pages(urls_df, make_http_fetcher(fake_get, tasks=2))) == [
        ("gone", 404, None, None, None, 0),
        ("good", 200, None, f"{USER_AGENT} 20", None, 0),
        ("slow", None, "TimeoutError: no answer", None, None, 0),
    ]


def test_fetch_pages_respects_per_host_concurrency_limit(spark, tmp_path):
    def fake_get(url, user_agent, timeout_seconds):
        (tmp_path / "busy").mkdir()
        time.sleep(0.02)
        (tmp_path / "busy").rmdir()
        return 200, ""

    urls_df = spark.range(30).selectExpr("concat('https://docs.example/', id) AS url")
    assert (
        values(
            fetch_pages(urls_df, make_http_fetcher(fake_get, tasks=4, per_host=1)),
            "status",
        )
        == [200] * 30
    )


def test_http_get_sends_headers_and_decodes_body(monkeypatch):
    def fake_open(opener, request, timeout):
        assert (request.get_header("User-agent"), timeout) == ("agent", 20)
        headers = Message()
        headers["Content-Type"] = "text/html; charset=latin-1"
        if request.full_url.endswith("gone"):
            raise urllib.error.HTTPError(
                request.full_url, 404, "Not found", headers, io.BytesIO()
            )
        return addinfourl(
            io.BytesIO("Café".encode("latin-1")), headers, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request.OpenerDirector, "open", fake_open)
    assert http_get("https://docs.example/page", "agent", 20) == (200, "Café")
    assert http_get("https://docs.example/gone", "agent", 20) == (404, None)
    with pytest.raises(ValueError, match="HTTP"):
        http_get("file:///page.html", "agent", 20)


def test_http_get_loads_ca_certificates_once_per_task(monkeypatch):
    def fake_open(opener, request, timeout):
        return addinfourl(
            io.BytesIO(request.full_url.encode()), Message(), request.full_url, 200
        )

    contexts = []
    urls = [f"https://docs{n}.example/" for n in range(20)]
    monkeypatch.setattr(urllib.request.OpenerDirector, "open", fake_open)
    assert http_get(urls[0], "agent", 20) == (200, urls[0])
    monkeypatch.setattr(
        ssl.SSLContext,
        "load_default_certs",
        lambda context, *_: contexts.append(context),
    )
    deserialized_get = cloudpickle.loads(cloudpickle.dumps(http_get))
    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(lambda url: deserialized_get(url, "agent", 20), urls)) == [
            (200, url) for url in urls
        ]
    assert [(context.verify_mode, context.check_hostname) for context in contexts] == [
        (ssl.CERT_REQUIRED, True)
    ]


def test_namespace_lease_rejects_concurrent_runs(namespace):
    with RunLedger(namespace).attempt("first"):
        for run_id in ("first", "second"):
            with pytest.raises(NamespaceBusyError), RunLedger(namespace).attempt(
                run_id, resume=True
            ):
                pass
    with RunLedger(namespace).attempt("second") as attempt:
        assert attempt.number == 2


def test_stale_lease_can_be_acquired_by_takeover_or_after_expiry(namespace):
    ledger = RunLedger(namespace)
    with ledger.attempt("killed") as killed:
        ledger.finish(killed, "bronze")
        with ledger.attempt(
            "killed", resume=True, take_over=True, lease=timedelta(0)
        ) as resumed:
            assert ledger.is_finished(resumed, "bronze") and not ledger.is_finished(
                resumed, "silver"
            )
            for attempt_number in range(3, 11):
                with ledger.attempt("next") as next_attempt:
                    assert (
                        next_attempt.number == attempt_number
                        and not ledger.is_finished(next_attempt, "bronze")
                    )


def test_run_is_not_resumed_after_another_run_starts(namespace):
    ledger = RunLedger(namespace)
    for run_id in ("first", "second"):
        with ledger.attempt(run_id) as attempt:
            ledger.finish(attempt, "bronze")
    with ledger.attempt("first", resume=True) as attempt:
        assert not ledger.is_finished(attempt, "bronze")


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_scratch_cleans_up_only_its_own_data(spark):
    existing_df = materialize(spark.range(3))
    with temporary_scratch():
        scratch_namespace = new_scratch_namespace(spark, "own")
        scratch_namespace.overwrite("copy", existing_df)
        scratch_namespace.register("borrowed", existing_df.inputFiles()[-1])
    assert not scratch_namespace.folder.exists() and not spark.catalog.databaseExists(
        scratch_namespace.name
    )
    assert values(existing_df, "id") == [0, 1, 2]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(fake_spark, "step")
