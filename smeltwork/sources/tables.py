"""Versioned tables with atomic writes, so an interrupted write cannot corrupt them.

Spark's built-in overwrite truncates a table before writing. Here each write goes to a new folder and is
committed atomically. A table is exposed as a view over its current version, so any overwrite commits with
a single `ALTER VIEW`, and an append or merge with a single rename:

    silver_customers/v000001_<id>/base/             data written by an overwrite
    silver_customers/v000001_<id>/appended/<id>/    batches appended since then
    silver_customers/v000001_<id>/_layout-<n>       metadata for registering the version in a new session

Each table supports one writer at a time and any number of concurrent readers.
"""

from __future__ import annotations

import json
import math
import re
import time
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, replace
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltwork.functions.columns import quoted
from smeltwork.session import changed_settings
from smeltwork.sources.storage import OwnedFolder, StoragePath, file_count, escape_glob

# Files below this fraction of the target size cost more to open than to read.
_SMALL_FILE_SIZE_RATIO = 1 / 16
# Compaction rewrites the whole table, so skip it unless mergeable small files exceed this fraction of all files.
_SMALL_FILE_TOLERANCE = 0.02

_VERSION_PATTERN = r"v[0-9]{6,}_[0-9a-f]{8}"


class SchemaChangeError(ValueError):
    """Raised when a write would change a table's schema in a way the caller has not allowed."""


@dataclass(frozen=True)
class Storage:
    """Table write settings: file format, target file size and number of old versions to retain.

    Retaining old versions lets in-flight queries finish reading them.
    """

    format: str = "parquet"
    file_bytes: int = 64 * 1024 * 1024
    keep_replaced: int = 3


@dataclass(frozen=True)
class DedupRule:
    """A rule that keeps the first row per `key`, ordered by `greatest` descending, then `least` ascending."""

    key: Sequence[str]
    greatest: Sequence[str] = ()
    least: Sequence[str] = ()

    def winners_sql(self, table: str) -> str:
        order_by = [f"{quoted(name)} DESC" for name in self.greatest] + list(
            map(quoted, self.least)
        )
        row_number = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, self.key))} ORDER BY {', '.join(order_by)})"
        return f"SELECT * EXCEPT (_place) FROM (SELECT *, {row_number} AS _place FROM {table}) WHERE _place = 1"


@dataclass(frozen=True)
class IncrementalBatch:
    """A table's unprocessed `rows` and their `batch` ID. `all_rows` is True for a full snapshot."""

    batch: str
    rows: DataFrame
    all_rows: bool


@dataclass(frozen=True)
class _TableLayout:
    columns: str
    format: str
    partition_by: str | None = None
    precedence: DedupRule | None = None

    def save(self, version: StoragePath) -> None:
        (version / f"_layout-{time.time_ns()}").create(json.dumps(asdict(self)))

    @classmethod
    def of(cls, version: StoragePath) -> _TableLayout | None:
        """Load the version's latest layout, or return None if its write is incomplete or its data is external."""
        for text in filter(
            None, (file.read_text() for file in reversed(version.children("_layout-*")))
        ):
            layout = cls(**json.loads(text))
            return replace(
                layout, precedence=layout.precedence and DedupRule(**layout.precedence)
            )
        return None


class Namespace:
    """A deployment's tables, registered in the catalog namespace `name` and stored under `location`.

    Initialization registers any stored tables missing from the catalog, so sessions without a
    persistent metastore can find tables written by earlier sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        storage: Storage | None = None,
    ):
        self.spark = spark
        self.name = ".".join(_validate_name(part) for part in name.split("."))
        self.folder = StoragePath.of(spark, location)
        self.storage = storage or Storage()
        self._made: dict[str, list[OwnedFolder]] = {}
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.name} LOCATION :uri",
            {"uri": self.folder.uri},
        )
        for child in self.folder.children():
            if re.fullmatch(r"\w+", child.name) and not self.exists(child.name):
                self._attach(child.name)

    def qualified(self, table: str) -> str:
        """Return the qualified table name for use in SQL and `spark.table`."""
        return f"{self.name}.{_validate_name(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.table(self.qualified(table))

    def stream(self, table: str) -> DataFrame:
        """Stream the table's existing rows and later appends, until its current version is replaced."""
        return self.spark.readStream.table(self._stored_name(table))

    def register(
        self, table: str, path: str, schema: StructType | None = None, **options: str
    ) -> None:
        """Register external Parquet files as a table. The files are never copied or modified."""
        backing_table = self._version_name(table, self._next_version(table))
        self.spark.catalog.createTable(
            backing_table,
            StoragePath.of(self.spark, path).uri,
            "parquet",
            schema,
            **options,
        )
        self.spark.sql(
            f"CREATE VIEW {self.qualified(table)} AS SELECT * FROM {backing_table}"
        )

    def sized_files(self) -> AbstractContextManager:
        """Temporarily configure AQE so queries ending in a shuffle write files near the target size."""
        # Shuffle data is about twice the size of the same rows in a columnar file.
        settings = {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
                2 * self.storage.file_bytes
            ),
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        }
        return changed_settings(self.spark, settings)

    def overwrite(
        self,
        table: str,
        rows: DataFrame,
        *,
        replace_schema: bool = True,
        partition_by: str | None = None,
        precedence: DedupRule | None = None,
        batch: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows`, which may be derived from it, and return the updated table.

        Setting `precedence` enables merges and requires `rows` to be unique by key. If a `batch` ID is
        given, it is recorded as committed.
        """
        if not replace_schema and self.exists(table):
            _require_same_columns(
                table,
                _column_types(self.read(table).schema),
                _column_types(rows.schema),
            )
        self._replace(table, rows, partition_by, precedence)
        if batch:
            self._receipt(table, batch).mkdir()
        return self.read(table)

    def rewrite(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table's rows, preserving its schema, partitioning and deduplication rule."""
        layout = {
            "partition_by": self.partition_column(table),
            "precedence": self.precedence(table),
        }
        return self.overwrite(table, rows, replace_schema=False, **layout)

    def append(
        self,
        table: str,
        rows: DataFrame,
        *,
        batch: str | None = None,
        merge_schema: bool = False,
    ) -> bool:
        """Append `rows` atomically, matching columns by name and creating the table if needed.

        Appends are idempotent per `batch` ID: a repeated call returns False without evaluating `rows`. With
        `merge_schema`, new columns are added to the table and missing columns are read as null.
        """
        if not self.exists(table):
            self._publish(
                table,
                self._next_version(table),
                _TableLayout(_to_nullable_ddl(rows.schema), self.storage.format),
            )
        version = self._current(table)
        backing_table = self._version_name(table, version)
        layout = _TableLayout.of(version)
        if not layout or layout.partition_by:
            raise ValueError(
                f"{table} is partitioned or stored elsewhere, so it takes no appends"
            )
        schema = self.spark.read.table(backing_table).schema
        rows, new_fields = align_to_table_schema(table, rows, schema, merge_schema)

        # The batch marker remains after its staged rows move into the table. A retry that finds the
        # marker only needs to finish that move, if it is still pending.
        batch_marker = self._receipt(table, batch or uuid.uuid4().hex)
        is_new_batch = not batch_marker.exists()
        if is_new_batch:
            with (self.folder / table).new_folder(
                f"_pending-{uuid.uuid4().hex}"
            ).removed_on_error() as staging_dir:
                rows.write.save((staging_dir / "rows").uri, layout.format)
                staging_dir.rename(batch_marker)
        if new_fields:
            replace(
                layout, columns=_to_nullable_ddl(StructType([*schema, *new_fields]))
            ).save(version)
            self.spark.sql(
                f"ALTER TABLE {backing_table} ADD COLUMNS ({new_fields.toDDL()})"
            )
        if merge_schema or layout.precedence:
            self._show(table, backing_table, layout.precedence)
        if (batch_marker / "rows").exists():
            (batch_marker / "rows").rename(version / "appended" / f"{time.time_ns()}")
        self.spark.catalog.refreshTable(backing_table)
        return is_new_batch

    def merge(
        self,
        table: str,
        rows: DataFrame,
        precedence: DedupRule,
        *,
        batch: str | None = None,
    ) -> None:
        """Upsert `rows`, which must be unique by key, using merge-on-read.

        The rows are appended and the table's view deduplicates by key. Once the appended files cost more to
        read than the base, the table is compacted into a new version that can be read without a shuffle.
        """
        if not self.exists(table):
            self.overwrite(table, rows, precedence=precedence, batch=batch)
            return
        if not self.precedence(table):
            raise ValueError(f"{table} was not written to take merges")
        self.append(table, rows, batch=batch)
        version = self._current(table)
        (base_bytes, _), (added_bytes, added_files) = (version / "base").usage(), (
            version / "appended"
        ).usage()
        added_read_cost = (
            added_bytes
            + added_files * _SMALL_FILE_SIZE_RATIO * self.storage.file_bytes / 2
        )
        if added_read_cost > max(base_bytes, self.storage.file_bytes):
            with self.sized_files():
                self.rewrite(table, self.read(table))

    def news(self, table: str, consumer_table: str) -> IncrementalBatch | None:
        """Return the rows added to `table` since the last batch committed to `consumer_table`, or None.

        Already processed files are not opened. After an overwrite or compaction, all rows are returned.
        """
        if not self.exists(table):
            return None
        version = self._current(table)
        data_dirs = [version / "base", *(version / "appended").children()]

        def is_unprocessed(data_dir: StoragePath) -> bool:
            batch_marker = self._receipt(
                consumer_table, f"{version.name}_{data_dir.name}"
            )
            return not batch_marker.exists() or (batch_marker / "rows").exists()

        if not (new_dirs := list(takewhile(is_unprocessed, reversed(data_dirs)))):
            return None
        batch_id = f"{version.name}_{data_dirs[-1].name}"
        if len(new_dirs) == len(data_dirs):
            return IncrementalBatch(batch_id, self.read(table), all_rows=True)
        layout = _TableLayout.of(version)
        df = self.spark.read.load(
            [escape_glob(data_dir.uri) for data_dir in new_dirs],
            layout.format,
            layout.columns,
        )
        return IncrementalBatch(batch_id, df, all_rows=False)

    def compact(
        self,
        table: str,
        target_bytes: int | None = None,
        small_bytes: int | None = None,
    ) -> bool:
        """Compact small files into files near the target size if needed. Return whether the table was rewritten.

        A file counts as small if its own size is below `small_bytes`. If the files are already well sized,
        the only cost is a file listing.
        """
        target_bytes = target_bytes or self.storage.file_bytes
        small_bytes = small_bytes or _SMALL_FILE_SIZE_RATIO * self.storage.file_bytes
        df = self.read(table)
        if file_count(df) <= 1:
            return False
        partition_by = self.partition_column(table)
        partition = F.regexp_extract("path", r"(.*)/", 1) if partition_by else F.lit("")
        small_file_partition = F.when(F.col("length") < small_bytes, partition)
        excess_files = F.count(small_file_partition) - F.count_distinct(
            small_file_partition
        )
        num_mergeable, num_files, total_bytes = (
            self.data_files(table)
            .agg(excess_files, F.count("*"), F.sum("length"))
            .first()
        )
        target_num_files = math.ceil(total_bytes / target_bytes)
        if (
            num_files <= target_num_files
            or num_mergeable <= _SMALL_FILE_TOLERANCE * num_files
        ):
            return False
        repartitioned_df = (
            df.hint("rebalance", partition_by)
            if partition_by
            else df.repartition(target_num_files)
        )
        with self.sized_files():
            self.rewrite(table, repartitioned_df)
        return True

    def details(self, table: str) -> dict[str, str]:
        """Return the backing table's catalog metadata, such as `Provider`, `Type` and `Location`."""
        metadata_rows = self.spark.sql(
            f"DESCRIBE EXTENDED {self._stored_name(table)}"
        ).collect()
        return {row.col_name: row.data_type for row in metadata_rows}

    def data_files(self, table: str) -> DataFrame:
        """Return the `path` and `length` of each data file in the table's current version."""
        folder = escape_glob(self.details(table)["Location"])
        return self.spark.read.load(
            folder, "binaryFile", recursiveFileLookup=True
        ).select("path", "length")

    def partition_column(self, table: str) -> str | None:
        """Return the table's partition column, or None if it is unpartitioned."""
        labels = [
            row.col_name
            for row in self.spark.sql(f"DESCRIBE {self._stored_name(table)}").collect()
        ]
        return labels[-1] if "# Partition Information" in labels else None

    def precedence(self, table: str) -> DedupRule | None:
        """Return the table's deduplication rule, or None if the table is missing or does not support merges."""
        layout = self.exists(table) and _TableLayout.of(self._current(table))
        return layout.precedence if layout else None

    def remove_replaced(self, table: str, num_to_keep: int = 0) -> None:
        """Delete superseded versions written by this instance, retaining the latest `num_to_keep` of them."""
        owned_versions = self._made.get(table, [])
        while len(owned_versions) > num_to_keep + 1:
            owned_versions.pop(0).remove()

    def retired_folders(self, table: str) -> list[str]:
        """List superseded version folders for a retention job to delete. A run only deletes versions it wrote."""
        return [
            version.uri
            for version in self._versions(table)
            if version.name < self._current(table).name
        ]

    def _receipt(self, table: str, batch: str) -> StoragePath:
        return self.folder / table / "_batches" / _validate_name(batch)

    def _versions(self, table: str) -> list[StoragePath]:
        return [
            child
            for child in (self.folder / _validate_name(table)).children("v*")
            if re.fullmatch(_VERSION_PATTERN, child.name)
        ]

    def _next_version(self, table: str) -> OwnedFolder:
        # The random suffix stops straggler tasks of a failed write from writing into the next attempt's folder.
        max_version = max(
            (
                int(version.name[1:].partition("_")[0])
                for version in self._versions(table)
            ),
            default=0,
        )
        return (self.folder / table).new_folder(
            f"v{max_version + 1:06d}_{uuid.uuid4().hex[:8]}"
        )

    def _current(self, table: str) -> StoragePath:
        metadata_rows = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(table)}"
        ).collect()
        view_text = "".join(
            row.data_type for row in metadata_rows if row.col_name == "View Text"
        )
        if not (
            version_match := re.search(rf"\.{table}__({_VERSION_PATTERN})\b", view_text)
        ):
            raise ValueError(
                f"{table} is a managed table or was made by other means, so this namespace leaves it alone"
            )
        return self.folder / table / version_match[1]

    def _version_name(self, table: str, version: StoragePath) -> str:
        return f"{self.qualified(table)}__{version.name}"

    def _stored_name(self, table: str) -> str:
        return self._version_name(table, self._current(table))

    def _replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None,
        precedence: DedupRule | None,
    ) -> None:
        old_table = self._stored_name(table) if self.exists(table) else None
        with self._next_version(table).removed_on_error() as version:
            rows.write.save(
                (version / "base").uri, self.storage.format, partitionBy=partition_by
            )
        self._publish(
            table,
            version,
            _TableLayout(
                _to_nullable_ddl(rows.schema),
                self.storage.format,
                partition_by,
                precedence,
            ),
            old_table,
        )

    def _publish(
        self,
        table: str,
        version: OwnedFolder,
        layout: _TableLayout,
        old_table: str | None = None,
    ) -> None:
        layout.save(version)
        self._register_version(table, version, layout)
        self._made.setdefault(table, []).append(version)
        if old_table:
            self.spark.sql(f"DROP TABLE {old_table}")
        self.remove_replaced(table, self.storage.keep_replaced)

    def _register_version(
        self, table: str, version: StoragePath, layout: _TableLayout
    ) -> None:
        backing_table = self._version_name(table, version)
        create_sql = f"CREATE TABLE IF NOT EXISTS {backing_table} ({layout.columns}) USING {_validate_name(layout.format)}"
        if layout.partition_by:
            self.spark.sql(
                f"{create_sql} PARTITIONED BY ({quoted(layout.partition_by)}) LOCATION :uri",
                {"uri": (version / "base").uri},
            )
            self.spark.sql(f"ALTER TABLE {backing_table} RECOVER PARTITIONS")
        else:
            self.spark.sql(
                f"{create_sql} OPTIONS (recursiveFileLookup true) LOCATION :uri",
                {"uri": version.uri},
            )
        self._show(
            table,
            backing_table,
            layout.precedence if (version / "appended").exists() else None,
        )

    def _show(
        self, table: str, backing_table: str, precedence: DedupRule | None
    ) -> None:
        query = (
            precedence.winners_sql(backing_table)
            if precedence
            else f"SELECT * FROM {backing_table}"
        )
        self.spark.sql(
            f"{'ALTER' if self.exists(table) else 'CREATE'} VIEW {self.qualified(table)} AS {query}"
        )

    def _attach(self, table: str) -> None:
        """Register the latest complete version in a table's folder."""
        for version in reversed(self._versions(table)):
            if layout := _TableLayout.of(version):
                self._register_version(table, version, layout)
                return


def align_to_table_schema(
    table: str, rows: DataFrame, table_schema: StructType, merge_schema: bool
) -> tuple[DataFrame, StructType]:
    """Validate `rows` against the table schema. Return them with the table's column casing, plus any new fields."""
    canonical_names = {name.lower(): name for name in table_schema.names}
    rows = rows.toDF(
        *[canonical_names.get(name.lower(), name) for name in rows.columns]
    )
    expected, actual = sorted(_column_types(table_schema)), sorted(
        _column_types(rows.schema)
    )
    if merge_schema:
        expected = [column for column in expected if column[0] in rows.columns]
        actual = [column for column in actual if column[0] in table_schema.names]
    _require_same_columns(table, expected, actual)
    return rows, StructType(
        [
            field
            for field in rows.schema.toNullable()
            if field.name not in table_schema.names
        ]
    )


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} is not a name of letters, digits and underscores")
    return name


def _to_nullable_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()


def _column_types(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema]


def _require_same_columns(table: str, expected: list, actual: list) -> None:
    if expected != actual:
        raise SchemaChangeError(f"{table} has the columns {expected}, not {actual}")
