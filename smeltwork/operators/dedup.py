"""Deduplication by key.

These operators use aggregations instead of window functions to handle skew. Partial aggregation leaves
one row per key per task before the shuffle, so a hot key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from smeltwork.functions.columns import column
from smeltwork.operators.skew import hint_hash_join


def dedup_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the row with the highest `order` values for each key. Nulls sort lowest.

    The remaining orderable columns break ties from left to right, so the choice does not depend on
    partitioning. All columns are shuffled, so select only the ones you need first.
    """
    return _dedup_by_order(df, keys, order, F.max, F.max_by)


def dedup_earliest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like `dedup_latest`, but keep the row with the lowest `order` values."""
    return _dedup_by_order(df, keys, order, F.min, F.min_by)


def dedup_latest_wide(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate wide rows like `dedup_latest`. The last `order` column must uniquely identify a row.

    The latest rows are selected using only the key and order columns, so payload columns are never sorted.
    """
    latest_ids_df = dedup_latest(
        df.select(*map(column, [*keys, *order])), keys, order
    ).select(column(order[-1]))
    return df.join(hint_hash_join(latest_ids_df), order[-1], "left_semi")


def _dedup_by_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    agg_by_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload_fields = [field for field in df.schema if field.name not in (*keys, *order)]
    sort_cols = [
        *order,
        *[field.name for field in payload_fields if _is_orderable(field.dataType)],
    ]
    sort_key = F.struct(*map(column, sort_cols))
    unorderable_aggs = [
        agg_by_func(column(f.name), sort_key).alias(f.name)
        for f in payload_fields
        if f.name not in sort_cols
    ]
    deduped_df = df.groupBy(*map(column, keys)).agg(
        agg_func(sort_key).alias("_kept"), *unorderable_aggs
    )
    return deduped_df.select(
        *[
            F.col("_kept")[name].alias(name) if name in sort_cols else column(name)
            for name in df.columns
        ]
    )


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
