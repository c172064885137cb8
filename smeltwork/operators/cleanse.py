"""Row-level cleansing of raw records: audit columns, casts, filters, flags, timestamps and projections."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.columns import all_of, column, null_if_empty, make_unique_name
from smeltwork.functions.dates import timestamp_literal
from smeltwork.functions.values import parse_typed_value, whole_number
from smeltwork.run import Run

_RESCUED_TYPE = "array<struct<column_name: string, raw_value: string>>"


def add_audit_columns(
    df: DataFrame, run: Run, file_col: str = "_metadata.file_path"
) -> DataFrame:
    """Add the ingestion timestamp and date, source file and pipeline run ID to each row.

    Source columns that conflict with an audit column are renamed with a suffix.
    """
    audit_cols = {
        "ingestion_timestamp": timestamp_literal(run.as_of),
        "source_file": F.col(file_col),
        "ingestion_date": F.lit(run.as_of.date().isoformat()),
        "pipeline_run_id": F.lit(run.run_id),
    }
    source_cols = [name for name in df.columns if not name == file_col == "source_file"]
    return df.select(
        *_alias_conflicting_columns(source_cols, audit_cols),
        *[expr.alias(name) for name, expr in audit_cols.items()],
    )


def _alias_conflicting_columns(
    names: Sequence[str], reserved: Collection[str]
) -> list[Column]:
    return [
        column(name).alias(
            make_unique_name(name, names) if name.lower() in reserved else name
        )
        for name in names
    ]


def cast_with_rescue(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns as the given types, adding missing columns as nulls.

    Values that fail to parse become null. Their column names and raw values are saved in a new `rescued` column.
    """
    types = {
        (
            make_unique_name(name, df.columns) if name.lower() == "rescued" else name
        ): types[name]
        for name in types
    }
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [
        F.lit(None).cast("string").alias(name)
        for name in types
        if name.lower() not in existing_cols
    ]
    raw_values = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), column(name).alias("raw_value"))
            for name in types
        ]
    )
    rescue_candidates = F.array(
        *[
            F.when(F.isnull(column(name)), F.col("rescued")[i])
            for i, name in enumerate(types)
        ]
    )
    return (
        df.select(*_alias_conflicting_columns(df.columns, ["rescued"]), *missing_cols)
        .withColumn("rescued", raw_values.cast(_RESCUED_TYPE))
        .withColumns(
            {
                name: parse_typed_value(column(name), type_name)
                for name, type_name in types.items()
            }
        )
        .withColumn(
            "rescued",
            F.filter(
                rescue_candidates.cast(_RESCUED_TYPE),
                lambda x: x["raw_value"].isNotNull(),
            ),
        )
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns, returning null where a cast fails. Integers must be written as plain digits."""

    def cast_column(name: str, data_type: str) -> Column:
        if data_type in ("int", "bigint") and (name, data_type) not in df.dtypes:
            return whole_number(column(name), data_type)
        return column(name).try_cast(data_type)

    return df.withColumns(
        {name: cast_column(name, data_type) for name, data_type in types.items()}
    )


def drop_invalid_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key is null or an empty string."""
    types = dict(df.dtypes)
    return df.filter(
        all_of(
            column(key) != "" if types[key] == "string" else column(key).isNotNull()
            for key in keys
        )
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, to avoid recomputing expensive columns.

    Spark pushes filters below projections, re-evaluating a derived column for each reference in the
    condition. A generator that emits zero or one row has the same effect but is not pushed down.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def completeness_flags(
    df: DataFrame, flags: Mapping[str, Sequence[str]], blank_is_null: bool = False
) -> DataFrame:
    """Add non-null boolean flags, each indicating whether all of its listed columns are populated.

    Nulls count as missing. With `blank_is_null`, so do empty strings.
    """

    def is_populated(name: str) -> Column:
        return (
            null_if_empty(column(name).cast("string"))
            if blank_is_null
            else column(name)
        ).isNotNull()

    return df.withColumns(
        {
            flag: all_of(map(is_populated, required_cols))
            for flag, required_cols in flags.items()
        }
    )


def label_flag(flag: Column, true_label: str, false_label: str) -> Column:
    """Return `true_label` where the flag is true, and `false_label` where it is false or null."""
    return F.when(flag, true_label).otherwise(false_label)


def add_snapshot_columns(
    df: DataFrame, timestamp_col: str, as_of: datetime, /, **labels: object
) -> DataFrame:
    """Add the snapshot time as `timestamp_col`, and a literal column for each label."""
    literal_cols = {label: F.lit(value) for label, value in labels.items()}
    return df.withColumns({timestamp_col: timestamp_literal(as_of), **literal_cols})


def conform_columns(
    df: DataFrame, mapping: Mapping[str, str] | Sequence[str]
) -> DataFrame:
    """Select the given columns in order. Pass a mapping of old to new names to also rename them."""
    aliases = (
        mapping if isinstance(mapping, Mapping) else {name: name for name in mapping}
    )
    return df.select(
        *[column(old_name).alias(new_name) for old_name, new_name in aliases.items()]
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )
