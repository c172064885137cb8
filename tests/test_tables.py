"""Tests for the state of catalog tables after successful, failed and retried writes."""

from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from smeltwork import ManagedNamespace, Namespace, Storage
from smeltwork.sources.datasets import create_local_dataframe
from smeltwork.sources.storage import StoragePath
from smeltwork.sources.tables import DedupRule, SchemaChangeError
from tests.support import get_final_plan, rows, values

KEEP_LATEST = DedupRule(["key"], greatest=["time"])


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after the others have written their files."""
    return spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99, "stopped").isNull()
    )


def reopen_namespace(namespace):
    """Drop the namespace's catalog entries and reopen it to simulate a new session."""
    for table in namespace.spark.catalog.listTables(namespace.name):
        namespace.spark.sql(
            f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {namespace.qualified(table.name)}"
        )
    return Namespace(namespace.spark, namespace.name, namespace.folder.uri)


def days(spark, **counts):
    records = [(count, date(2025, 1, int(day[1:]))) for day, count in counts.items()]
    return create_local_dataframe(spark, records, "n int, day date")


def test_table_can_be_overwritten_from_itself_and_queried_with_sql(spark, namespace):
    namespace.overwrite("t", spark.range(3))
    namespace.overwrite("t", namespace.read("t").filter("id > 0"))
    namespace.overwrite("t", namespace.read("t").selectExpr("string(id) AS text"))
    assert rows(spark.sql(f"SELECT text FROM {namespace.name}.t")) == [("1",), ("2",)]


@pytest.mark.parametrize("change", ["string(id) AS id", "id AS other"])
def test_schema_enforcement_rejects_mismatched_writes(spark, namespace, change):
    namespace.overwrite("t", spark.range(2))
    with pytest.raises(SchemaChangeError):
        namespace.overwrite(
            "t", spark.range(5).selectExpr(change), replace_schema=False
        )
    with pytest.raises(SchemaChangeError):
        namespace.append("t", spark.range(5).selectExpr(change))
    assert values(namespace.read("t"), "id") == [0, 1]


@pytest.mark.parametrize("write", [Namespace.overwrite, Namespace.append])
def test_failed_write_leaves_table_unchanged(spark, namespace, write):
    namespace.overwrite("t", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        write(namespace, "t", make_failing_df(spark))
    assert (
        values(namespace.read("t"), "id")
        == values(reopen_namespace(namespace).read("t"), "id")
        == [0, 1]
    )


def test_append_merges_schema_without_rewriting_existing_files(spark, namespace):
    namespace.append(
        "t", create_local_dataframe(spark, [(1, "a")], "id int, old string")
    )
    original_files = set(namespace.read("t").inputFiles())
    namespace.append(
        "t",
        create_local_dataframe(spark, [("b", 2)], "`new one` string, ID int"),
        merge_schema=True,
    )
    assert original_files < set(namespace.read("t").inputFiles())
    assert (
        rows(namespace.read("t"))
        == rows(reopen_namespace(namespace).read("t"))
        == [(1, "a", None), (2, None, "b")]
    )


def test_append_with_batch_id_is_idempotent_across_compaction(spark, namespace):
    for _ in range(2):
        namespace.append("t", spark.range(3), batch="a")
        namespace.append("t", spark.range(3), batch="a")
        namespace.compact("t")
    assert values(namespace.read("t"), "id") == [0, 1, 2]


@pytest.mark.parametrize("stop_before", ["/_batches/", "/appended/"])
def test_interrupted_append_commits_exactly_once_on_retry(
    spark, namespace, monkeypatch, stop_before
):
    original_rename = StoragePath.rename

    def failing_rename(path, target):
        if stop_before in target.uri:
            raise InterruptedError
        original_rename(path, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "rename", failing_rename)
        namespace.append("t", spark.range(3), batch="a")
    assert namespace.read("t").isEmpty()
    namespace.append("t", spark.range(3), batch="a")
    assert values(namespace.read("t"), "id") == [0, 1, 2]


def test_partitioned_table_persists_across_sessions_and_rejects_appends(
    spark, namespace
):
    namespace.overwrite("t", days(spark, d1=1, d2=2), partition_by="day")
    assert rows(reopen_namespace(namespace).read("t")) == rows(days(spark, d1=1, d2=2))
    with pytest.raises(ValueError, match="no appends"):
        namespace.append("t", days(spark, d4=4))


def keyed(spark, time, *keys):
    return create_local_dataframe(
        spark, [(key, time) for key in keys], "key int, time int"
    )


TABLE_OPERATIONS = {
    "compaction": lambda ns: ns.compact("t"),
    "schema change": lambda ns: ns.overwrite(
        "t", ns.read("t").selectExpr("string(key) AS name")
    ),
    "partitioning": lambda ns: ns.overwrite(
        "t", keyed(ns.spark, 2, 1, 5), partition_by="time"
    ),
    "merge": lambda ns: ns.merge("t", keyed(ns.spark, 2, 1, 3_000_000), KEEP_LATEST),
}


@pytest.mark.parametrize("change", TABLE_OPERATIONS)
def test_table_operation_is_atomic_when_any_catalog_statement_fails(
    spark, namespace, monkeypatch, change
):
    original_sql, snapshots = spark.sql, []
    for fail_at in count():
        namespace.overwrite("t", keyed(spark, 1, 1, 3_000_000), precedence=KEEP_LATEST)
        statement_counter = count()

        def failing_sql(
            query, *args, statement_counter=statement_counter, fail_at=fail_at
        ):
            if not query.startswith("DESCRIBE") and next(statement_counter) == fail_at:
                raise InterruptedError
            return original_sql(query, *args)

        with monkeypatch.context() as patch:
            patch.setattr(spark, "sql", failing_sql)
            try:
                TABLE_OPERATIONS[change](namespace)
                break
            except InterruptedError:
                snapshots.append(rows(spark.table(namespace.qualified("t"))))
    assert snapshots and all(
        snapshot in ([(1, 1), (3_000_000, 1)], rows(namespace.read("t")))
        for snapshot in snapshots
    )


def test_merged_batches_are_compacted_when_larger_than_base_table(spark, namespace):
    namespace.merge("t", keyed(spark, 1, 1, 2, None), KEEP_LATEST)
    namespace.merge(
        "t", keyed(spark, 3, 2, None).union(keyed(spark, 0, 1)), KEEP_LATEST
    )
    assert rows(reopen_namespace(namespace).read("t")) == [(None, 3), (1, 1), (2, 3)]
    compacting_ns = Namespace(
        spark, namespace.name, namespace.folder.uri, Storage(file_bytes=1)
    )
    compacting_ns.merge("t", keyed(spark, 4, 4, 5, 6), KEEP_LATEST)
    assert compacting_ns.read("t").count() == 6 and "Exchange" not in get_final_plan(
        compacting_ns.read("t")
    )
    assert compacting_ns.precedence("t") and compacting_ns.retired_folders("t")


def test_compaction_merges_small_files_alongside_large_file(spark, namespace):
    namespace.overwrite(
        "t",
        spark.range(5_000_000, numPartitions=1).select(F.xxhash64("id").alias("id")),
    )
    namespace.append("t", spark.range(8, numPartitions=8))
    assert namespace.compact("t") and len(namespace.read("t").inputFiles()) == 1
    assert namespace.read("t").count() == 5_000_008


def test_overwrite_respects_version_retention_limit(spark, namespace):
    no_retention_ns = Namespace(
        spark, namespace.name, namespace.folder.uri, Storage("orc", keep_replaced=0)
    )
    for row_count in range(3):
        no_retention_ns.overwrite("t", spark.range(row_count))
    assert (
        no_retention_ns.retired_folders("t") == []
        and reopen_namespace(no_retention_ns).details("t")["Provider"] == "orc"
    )


def test_managed_namespace_supports_overwrite_and_schema_evolution(spark, namespace):
    spark.range(3).write.saveAsTable(namespace.qualified("t"))
    managed_ns = ManagedNamespace(
        spark, namespace.name, namespace.folder.uri, Storage("orc")
    )
    managed_ns.overwrite("t", managed_ns.read("t").filter("id > 1"))
    for _ in range(2):
        managed_ns.append(
            "t",
            spark.range(1).selectExpr("'x' AS new", "id"),
            batch="once",
            merge_schema=True,
        )
    managed_ns.compact("t")
    assert (
        rows(managed_ns.read("t")) == [(0, "x"), (2, None)]
        and managed_ns.details("t")["Type"] == "MANAGED"
    )


def test_compaction_meets_target_file_size_and_preserves_rows(spark, namespace):
    fragmented_df = spark.range(40_000, numPartitions=20).select(
        F.xxhash64(F.col("id") % 39_000).alias("n")
    )
    namespace.overwrite("t", fragmented_df)
    assert not namespace.compact("t", small_bytes=1_000)
    assert namespace.compact("t", target_bytes=120_000)
    assert len(namespace.read("t").inputFiles()) == 3
    assert values(namespace.read("t"), "n") == values(fragmented_df, "n")
    assert not namespace.compact("t", target_bytes=120_000)


def test_compaction_keeps_partitions(spark, namespace):
    namespace.overwrite(
        "t",
        spark.range(40, numPartitions=5).selectExpr("id", "int(id % 2) AS p"),
        partition_by="p",
    )
    assert namespace.compact("t")
    assert (namespace.partition_column("t"), len(namespace.read("t").inputFiles())) == (
        "p",
        2,
    )
    assert rows(namespace.read("t")) == [(n, n % 2) for n in range(40)]


def test_run_deletes_only_its_own_table_versions(spark, namespace, tmp_path):
    namespace.overwrite("t", spark.range(1))
    reopened_ns = reopen_namespace(namespace)
    for row_count in range(Storage.keep_replaced + 3):
        reopened_ns.overwrite("t", spark.range(row_count))
    retained = sorted(path.name for path in (tmp_path / "tables" / "t").iterdir())
    assert [name.partition("_")[0] for name in retained] == [
        "v000001",
        "v000004",
        "v000005",
        "v000006",
        "v000007",
    ]
    assert [Path(uri).name for uri in reopened_ns.retired_folders("t")] == retained[:-1]


def test_active_version_is_never_retired(spark, namespace, monkeypatch):
    namespace.overwrite("t", spark.range(1))
    monkeypatch.setattr(Namespace, "_publish", lambda *_: None)
    namespace.overwrite("t", spark.range(2))
    assert namespace.retired_folders("t") == []


def test_registered_external_files_are_never_modified(spark, namespace, tmp_path):
    external_dir = tmp_path / "outside"
    spark.range(4).write.parquet(str(external_dir))
    original_files = sorted(external_dir.iterdir())
    namespace.register("t", str(external_dir))
    with pytest.raises(ValueError, match="no appends"):
        namespace.append("t", spark.range(1))
    namespace.overwrite("t", spark.range(1))
    assert sorted(external_dir.iterdir()) == original_files


def test_overwrite_rejects_managed_table(spark, namespace):
    spark.range(2).write.saveAsTable(namespace.qualified("theirs"))
    with pytest.raises(ValueError, match="managed"):
        namespace.overwrite("theirs", spark.range(1))
    spark.catalog.refreshTable(namespace.qualified("theirs"))
    assert values(namespace.read("theirs"), "id") == [0, 1]
    assert not (namespace.folder / "theirs").children("v*")


@pytest.mark.parametrize("name", ["", "../up", "a b", "a;b", "a.b"])
def test_overwrite_rejects_unsafe_table_names(spark, namespace, name):
    with pytest.raises(ValueError, match="not a name"):
        namespace.overwrite(name, spark.range(1))


def test_namespace_location_can_contain_spaces(spark, tmp_path):
    namespace = Namespace(spark, "spaced", str(tmp_path / "a b"))
    for _ in range(2):
        namespace.append("t", spark.range(2))
        namespace.overwrite("p", days(spark, d1=1, d2=2), partition_by="day")
    assert namespace.compact("t") and not namespace.compact("p")
    assert (namespace.read("t").count(), namespace.read("p").count()) == (4, 2)
