"""Pre-ingestion checks for landed CSV files.

Each check takes one row per file, `(file_id, landed_at, content)`, as returned by `read_whole_files` for a directory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.customers.records import CUSTOMER_KEY
from smeltwork.functions.csv import (
    LINE_END,
    csv_fields,
    has_open_quote,
    extract_header_line,
    is_blank,
)
from smeltwork.functions.dates import seconds_between
from smeltwork.functions.values import (
    compatible_type_mask,
    has_leading_zero,
    narrowest_type,
    whole_number,
)
from smeltwork.operators.cleanse import filter_without_pushdown
from smeltwork.operators.ordering import with_row_number
from smeltwork.operators.skew import lookup_join


def validate_lines(files: DataFrame) -> DataFrame:
    """Validate each non-blank data line and return it with its `line_no`, parsed `fields` and header `names`.

    `reason` is null for a well-formed line, otherwise the first of `repeated_header`, `open_quote`,
    `too_few_fields` and `too_many_fields` that applies.
    """
    line = F.col("line")
    field_count = F.size("fields")
    expected_count = F.size("names")
    reason = (
        F.when(line == F.col("header"), "repeated_header")
        .when(has_open_quote(line), "open_quote")
        .when(field_count < expected_count, "too_few_fields")
        .when(field_count > expected_count, "too_many_fields")
    )
    return (
        _with_header(files)
        .select(
            "file_id",
            "header",
            "names",
            F.posexplode(F.split("content", LINE_END)).alias("at", "line"),
        )
        .filter((F.col("at") > 0) & ~is_blank(line))
        .withColumn("fields", csv_fields(line))
        .select(
            "file_id",
            (F.col("at") + 1).alias("line_no"),
            reason.alias("reason"),
            "line",
            "names",
            "fields",
        )
    )


def split_valid_invalid_lines(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid lines as `record` maps of column name to string value, and invalid lines with their `reason`.

    In addition to the reasons from `validate_lines`, `bad_key` marks a missing or unparseable customer ID.
    """
    bad_key = F.when(whole_number(_get_field(CUSTOMER_KEY)).isNull(), "bad_key")
    lines = validate_lines(files).withColumn("reason", F.coalesce("reason", bad_key))

    # Map keys must be unique, so use the first occurrence when a header has duplicate column names.
    names = F.array_distinct("names")
    values = F.when(F.size(names) == F.size("names"), F.col("fields")).otherwise(
        F.transform(names, _get_field)
    )
    record = F.map_from_arrays(names, values).alias("record")
    is_valid = F.col("reason").isNull()
    valid = filter_without_pushdown(lines, is_valid)
    invalid = filter_without_pushdown(lines, ~is_valid)
    return valid.select("file_id", "line_no", record), invalid.drop("names", "fields")


def opted_out_customers(files: DataFrame) -> DataFrame:
    """Return the `customer_id` of every record whose `opt_in` is `false` (case-insensitive)."""
    return (
        validate_lines(files)
        .filter(F.lower(_get_field("opt_in")) == "false")
        .select(_get_field(CUSTOMER_KEY).alias(CUSTOMER_KEY))
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer each column's narrowest compatible type from the non-empty values on well-formed lines.

    `leading_zero_count` counts values that would lose leading zeros in a numeric cast. Each value maps to a
    bitmask of compatible types, so only one row per column and task is shuffled.
    """
    value = F.col("value")
    named_values = F.when(F.col("reason").isNull(), F.arrays_zip("names", "fields"))
    values = (
        validate_lines(files)
        .select(F.inline(named_values).alias("column_name", "value"))
        .filter(value != "")
        .select(
            "column_name",
            compatible_type_mask(value).alias("fits"),
            has_leading_zero(value).alias("zero_led"),
        )
    )
    headers = _with_header(files).select(
        F.explode(F.array_distinct("names")).alias("column_name")
    )
    return (
        values.unionByName(headers, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            narrowest_type(F.bit_and("fits")).alias("inferred_type"),
            F.count_if(F.col("fits").isNull()).alias("file_count"),
            F.count("fits").alias("value_count"),
            F.count_if("zero_led").alias("leading_zero_count"),
        )
    )


def redelivered_files(files: DataFrame) -> DataFrame:
    """Find exact duplicates of earlier files, with the original file's ID and the delay since it landed.

    Files are compared by SHA-256 hash, so their contents are read once and never shuffled.
    """
    deliveries = files.filter(F.col("content") != "").select(
        F.unhex(F.sha2("content", 256)).alias("digest"), "landed_at", "file_id"
    )
    numbered = with_row_number(
        deliveries, ["digest"], ["landed_at", "file_id"], "delivery_no"
    )
    is_original = F.col("delivery_no") == 1
    originals = numbered.filter(is_original).select(
        "digest", F.struct("file_id", "landed_at").alias("original")
    )
    delay = seconds_between(F.col("original.landed_at"), F.col("landed_at"))
    return lookup_join(numbered.filter(~is_original), originals, ["digest"]).select(
        "file_id",
        F.col("original.file_id").alias("original_file_id"),
        F.col("delivery_no").cast("int"),
        F.floor(delay).cast("bigint").alias("delay_seconds"),
    )


def _get_field(name: Column | str) -> Column:
    return F.get("fields", (F.array_position("names", name) - 1).cast("int"))


def _with_header(files: DataFrame) -> DataFrame:
    with_header = files.filter(F.col("content") != "").withColumn(
        "header", extract_header_line(F.col("content"))
    )
    names = F.when(is_blank(F.col("header")), F.array()).otherwise(
        csv_fields(F.col("header"))
    )
    return with_header.withColumn("names", names)
