"""Customer history that silver deduplication discards: earlier versions, changes and overwritten contacts."""

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltwork.customers.records import (
    CUSTOMER_KEY,
    LOAD_ORDER_COLUMNS,
    PROFILE_COLUMNS,
    cleaned,
    keyed,
)
from smeltwork.functions.columns import all_of, any_of
from smeltwork.functions.dates import timestamp_literal
from smeltwork.operators.dedup import dedup_latest


def build_change_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's name and contacts, with validity based on ingestion time.

    Rows are first deduplicated per customer and load. This bounds each window partition by the
    number of loads, even for a heavily skewed customer key.
    """
    records = keyed(bronze).select(CUSTOMER_KEY, *LOAD_ORDER_COLUMNS, *PROFILE_COLUMNS)
    latest_per_load = cleaned(
        dedup_latest(records, [CUSTOMER_KEY, "ingestion_timestamp"], ["source_seq"])
    )
    customer_window = Window.partitionBy(CUSTOMER_KEY).orderBy("ingestion_timestamp")
    profile = F.struct(*PROFILE_COLUMNS)
    return (
        latest_per_load.withColumn("previous", F.lag(profile).over(customer_window))
        .filter(~profile.eqNullSafe(F.col("previous")))
        .select(
            CUSTOMER_KEY,
            F.row_number().over(customer_window).alias("version_no"),
            *PROFILE_COLUMNS,
            F.col("ingestion_timestamp").alias("valid_from"),
            F.lead("ingestion_timestamp").over(customer_window).alias("valid_to"),
        )
    )


def diff_snapshots(bronze: DataFrame, cutoff: datetime) -> DataFrame:
    """Return customers `added` or `changed` since the silver snapshot just before `cutoff`.

    Both snapshots come from one aggregation, so there is one scan, one shuffle and no join.
    """
    record = F.struct(*LOAD_ORDER_COLUMNS, *PROFILE_COLUMNS)
    is_before_cutoff = F.col("ingestion_timestamp") < timestamp_literal(cutoff)
    snapshots = (
        cleaned(keyed(bronze))
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.max(F.when(is_before_cutoff, record)).alias("old"),
            F.max(record).alias("new"),
        )
    )

    old, new = F.col("old"), F.col("new")
    change_flags = [~old[name].eqNullSafe(new[name]) for name in PROFILE_COLUMNS]
    diff_columns = dict(
        zip(
            ("name_changed", "email_changed", "phone_changed"),
            change_flags,
            strict=True,
        )
    )
    diff_columns["was_complete"] = _is_complete(old)
    return snapshots.filter(old.isNull() | any_of(change_flags)).select(
        CUSTOMER_KEY,
        F.when(old.isNull(), "added").otherwise("changed").alias("change_type"),
        *[
            F.when(old.isNotNull(), flag).alias(name)
            for name, flag in diff_columns.items()
        ],
        _is_complete(new).alias("is_complete"),
    )


def build_golden_records(bronze: DataFrame) -> DataFrame:
    """Build each customer's golden record from the latest non-null, non-empty value of every profile field.

    `recovered_fields` counts the fields missing from the latest row and filled from an earlier one.
    """
    load_order = F.struct(*LOAD_ORDER_COLUMNS).alias("order")
    latest_non_empty = [
        F.max(
            F.when(F.col(name) != "", F.struct(load_order, F.col(name).alias("value")))
        ).alias(name)
        for name in PROFILE_COLUMNS
    ]
    profiles = (
        cleaned(keyed(bronze))
        .groupBy(CUSTOMER_KEY)
        .agg(F.max(load_order).alias("latest"), *latest_non_empty)
    )
    recovered_flags = [
        F.when(F.col(name)["order"] < F.col("latest"), 1).otherwise(0)
        for name in PROFILE_COLUMNS
    ]
    return profiles.select(
        CUSTOMER_KEY,
        *[F.col(name)["value"].alias(name) for name in PROFILE_COLUMNS],
        reduce(operator.add, recovered_flags).alias("recovered_fields"),
        all_of(F.col(name).isNotNull() for name in PROFILE_COLUMNS).alias(
            "is_complete"
        ),
    )


def _is_complete(record: Column) -> Column:
    return all_of(record[name].isNotNull() for name in PROFILE_COLUMNS)
