"""Column profiling: nulls, duplicates, types, cardinality and frequent values."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.columns import column
from smeltwork.functions.values import (
    ASCII_WHITE_SPACE,
    fits_type,
    compatible_type_mask,
    has_leading_zero,
    narrowest_type,
)

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row with each column's null count. Empty strings and NaN do not count as null."""
    return df.agg(
        *[F.count_if(column(name).isNull()).alias(name) for name in df.columns]
    )


def duplicate_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with `total_records`, `distinct_keys`, `duplicates` and `largest_group`.

    Null keys are treated as equal.
    """
    key_counts_df = df.groupBy(*map(column, keys)).agg(F.count("*").alias("_size"))
    total_records = F.coalesce(F.sum("_size"), F.lit(0))
    return key_counts_df.agg(
        total_records.alias("total_records"),
        F.count("*").alias("distinct_keys"),
        (total_records - F.count("*")).alias("duplicates"),
        F.coalesce(F.max("_size"), F.lit(0)).alias("largest_group"),
    )


def validate_schema(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Validate `df` against `expected_types` in a single scan, returning one row per column.

    `presence` is `present`, `missing` or `extra`. For present columns, `checked_values` counts non-null
    values and `bad_values` counts those invalid for the expected type after trimming ASCII whitespace.
    """

    def build_column_stats(name: str) -> Column:
        presence = (
            "extra"
            if name not in expected_types
            else "present" if name in df.columns else "missing"
        )
        checked_count = invalid_count = F.lit(None).cast("bigint")
        if presence == "present":
            text = F.btrim(column(name).cast("string"), F.lit(ASCII_WHITE_SPACE))
            checked_count = F.count(column(name))
            invalid_count = F.count_if(
                text.isNotNull() & ~fits_type(text, expected_types[name])
            )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(presence).alias("presence"),
            F.lit(expected_types.get(name)).cast("string").alias("expected_type"),
            checked_count.alias("checked_values"),
            invalid_count.alias("bad_values"),
        )

    return _aggregate_column_stats(
        df,
        [
            build_column_stats(name)
            for name in dict.fromkeys([*expected_types, *df.columns])
        ],
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type compatible with all values in each string column.

    Numbers with a leading zero are treated as strings. Columns that remain strings are omitted.
    """

    def infer_column_type(name: str) -> Column:
        text = column(name)
        type_mask = F.when(has_leading_zero(text), 0).when(
            text.isNotNull(), compatible_type_mask(text)
        )
        return narrowest_type(F.bit_and(type_mask))

    inferred_types = zip(
        df.columns, df.agg(*map(infer_column_type, df.columns)).first(), strict=True
    )
    return {
        name: type_name for name, type_name in inferred_types if type_name != "string"
    }


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact `non_null_count` and a `distinct_estimate`, using one scan and fixed memory."""

    def build_column_stats(name: str) -> Column:
        # Hash first so the sketch supports every type and counts empty strings, which it would otherwise skip.
        hashed = F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(column(name)).alias("non_null_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        )

    return _aggregate_column_stats(
        df, [build_column_stats(name) for name in df.columns]
    )


def approx_hot_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.005
) -> DataFrame:
    """Find non-null values with a relative frequency of at least `support`, using one scan and fixed memory.

    All such values are returned, and none below `support / 2`. A frequent-items sketch tracking `t`
    values has an error of at most `3.5 / t` of the row count, and `t` is chosen to keep this below
    `support / 8`. The filter threshold is midway between `support / 2` and `support`.
    """
    threshold = 0.75 * support
    max_items_tracked = math.ceil(32 / support)

    def build_column_stats(name: str) -> Column:
        top_values = F.call_function(
            "approx_top_k",
            column(name).cast("string"),
            F.lit(math.ceil(2 / support) + 1),
            F.lit(max_items_tracked),
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            top_values.alias("top"),
            F.count("*").alias("total"),
        )

    return (
        _aggregate_column_stats(df, [build_column_stats(name) for name in columns])
        .select(
            "column_name", "total", F.inline("top").alias("raw_value", "estimated_rows")
        )
        .filter(
            F.col("raw_value").isNotNull()
            & (F.col("estimated_rows") >= threshold * F.col("total"))
        )
        .drop("total")
    )


def _aggregate_column_stats(df: DataFrame, stats_exprs: Sequence[Column]) -> DataFrame:
    return df.agg(F.array(*stats_exprs).alias("findings")).select(F.inline("findings"))
