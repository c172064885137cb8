"""Managed tables, for catalogs and formats that reliably manage their own data files."""

from typing import NoReturn

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from smeltwork.sources.scratch import materialize, temporary_scratch
from smeltwork.sources.storage import StoragePath
from smeltwork.sources.tables import Namespace, DedupRule, align_to_table_schema


class ManagedNamespace(Namespace):
    """A namespace that writes with `saveAsTable`, so it can also overwrite managed tables created elsewhere.

    The catalog must persist across sessions and is responsible for deleting replaced files. Write atomicity
    depends on the format: with plain Parquet or ORC, the table must be rewritten after an interrupted write.
    Overwrites and appends are supported, but merges are not.
    """

    def append(
        self,
        table: str,
        df: DataFrame,
        *,
        batch: str | None = None,
        merge_schema: bool = False,
    ) -> bool:
        if batch and self._receipt(table, batch).exists():
            return False
        if self.exists(table):
            df, added_fields = align_to_table_schema(
                table, df, self.read(table).schema, merge_schema
            )
            if added_fields:
                self.spark.sql(
                    f"ALTER TABLE {self.qualified(table)} ADD COLUMNS ({added_fields.toDDL()})"
                )
            self.spark.sql(
                f"INSERT INTO {self.qualified(table)} BY NAME SELECT * FROM {{rows}}",
                rows=df,
            )
        else:
            self.overwrite(table, df)
        if batch:
            self._receipt(table, batch).mkdir()
        return True

    def news(self, table: str, consumer: str) -> NoReturn:
        raise ValueError(
            "managed tables do not keep their batches apart, so they cannot be loaded incrementally"
        )

    def precedence(self, table: str) -> None:
        return None

    def _receipt(self, table: str, batch: str) -> StoragePath:
        return (
            self.folder / "added-batches" / table / super()._receipt(table, batch).name
        )

    def _stored_name(self, table: str) -> str:
        return self.qualified(table)

    @temporary_scratch()
    def _replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None,
        dedup_rule: DedupRule | None,
    ) -> None:
        if dedup_rule:
            raise ValueError("managed tables take no merges")

        def save(output_df: DataFrame) -> None:
            output_df.write.saveAsTable(
                self.qualified(table), self.storage.format, "overwrite", partition_by
            )

        try:
            save(df)
        except AnalysisException as error:
            # Spark rejects overwriting a table that the query reads from. It fails before writing, so retrying is safe.
            if error.getCondition() != "UNSUPPORTED_OVERWRITE.TABLE":
                raise
            save(materialize(df))
