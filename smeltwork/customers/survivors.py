"""Deduplication audits: dropped bronze rows and surviving records that need review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltwork.customers.records import (
    CUSTOMER_KEY,
    LOAD_ORDER_COLUMNS,
    PROFILE_COLUMNS,
    cleaned,
    keyed,
    get_latest_records,
)
from smeltwork.functions.values import ASCII_WHITE_SPACE, whole_number
from smeltwork.operators.dedup import dedup_latest
from smeltwork.operators.skew import lookup_join
from smeltwork.sources.scratch import materialize


def find_dropped_rows(bronze: DataFrame) -> DataFrame:
    """Return every bronze row excluded from silver, with its `reason` and the `kept_seq` that replaced it.

    Exact duplicates are indistinguishable, but one of them is kept. Each row therefore gets a unique
    id, and the result is materialized so that both sides of the join see the same ids.
    """
    raw_id = F.col(CUSTOMER_KEY)
    records = materialize(
        bronze.select(
            *LOAD_ORDER_COLUMNS,
            CUSTOMER_KEY,
            "source_file",
            whole_number(raw_id).alias("key"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    has_key = F.col("key").isNotNull()
    survivors = dedup_latest(
        records.filter(has_key).select("key", *LOAD_ORDER_COLUMNS, "row_no"),
        ["key"],
        LOAD_ORDER_COLUMNS,
    )
    survivors = survivors.select(
        "key",
        F.col("source_seq").alias("kept_seq"),
        F.col("row_no").alias("kept_row_no"),
    )
    reason = (
        F.when(raw_id.isNull(), "null_key")
        .when(F.btrim(raw_id, F.lit(ASCII_WHITE_SPACE)) == "", "empty_key")
        .when(~has_key, "bad_key")
        .when(F.col("source_seq") == F.col("kept_seq"), "repeat")
        .otherwise("superseded")
    )
    return (
        lookup_join(records, survivors, ["key"])
        .filter(~F.col("row_no").eqNullSafe(F.col("kept_row_no")))
        .select(
            "source_seq",
            CUSTOMER_KEY,
            "source_file",
            reason.alias("reason"),
            "kept_seq",
        )
    )


def find_ambiguous_survivors(bronze: DataFrame) -> DataFrame:
    """Find customers whose silver record was chosen over a tied or newer record with a different profile.

    `tied_rivals` counts conflicting records from the same load. `newer_rivals` counts those updated at
    the source after the surviving record, which means the survivor is stale, late-arriving data.
    """
    survivors = cleaned(
        get_latest_records(bronze, [*PROFILE_COLUMNS, "updated_at"])
    ).select(
        CUSTOMER_KEY,
        F.struct(
            *LOAD_ORDER_COLUMNS,
            "updated_at",
            F.struct(*PROFILE_COLUMNS).alias("profile"),
        ).alias("kept"),
    )
    records = cleaned(keyed(bronze)).select(
        CUSTOMER_KEY,
        *LOAD_ORDER_COLUMNS,
        "updated_at",
        F.struct(*PROFILE_COLUMNS).alias("profile"),
    )
    survivor = F.col("kept")
    is_tied = F.col("ingestion_timestamp") == survivor["ingestion_timestamp"]
    is_newer = F.col("updated_at") > survivor["updated_at"]
    return (
        lookup_join(records, survivors, [CUSTOMER_KEY], "inner")
        .filter((is_tied | is_newer) & (F.col("profile") != survivor["profile"]))
        .select(
            CUSTOMER_KEY,
            survivor["source_seq"].alias("kept_seq"),
            "source_seq",
            is_tied.alias("tied"),
            is_newer.alias("newer"),
        )
        .distinct()
        .groupBy(CUSTOMER_KEY, "kept_seq")
        .agg(
            F.count_if("tied").alias("tied_rivals"),
            F.count_if("newer").alias("newer_rivals"),
        )
    )
