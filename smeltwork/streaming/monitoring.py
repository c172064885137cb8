"""Streaming monitors for data loads and quality checks."""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltwork.functions.dates import seconds_between, timestamp_literal
from smeltwork.functions.numbers import drop_percentage
from smeltwork.layers import BRONZE, SILVER
from smeltwork.operators.checks import MAX_DROP_PCT, OK
from smeltwork.quality.log import extract_layer, extract_namespace
from smeltwork.sources.tables import Namespace
from smeltwork.streaming.runner import start_stream

LOAD_WINDOWS_TABLE = "load_windows"
DROP_ALERTS_TABLE = "drop_rate_alerts"


def start_load_monitor(
    bronze: DataFrame,
    namespace: Namespace,
    *,
    late_after: timedelta = timedelta(hours=48),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts of distinct, late and duplicate changes per hourly `updated_at` window."""
    changes_df = bronze.filter(F.col("updated_at").isNotNull()).select(
        "source_seq", "updated_at", "ingestion_timestamp"
    )

    # Streaming does not support distinct counts, so union the deduplicated and raw rows and count each set.
    is_first = F.col("is_first")
    deduped_df = changes_df.dropDuplicates(["source_seq"]).withColumn(
        "is_first", F.lit(True)
    )
    is_late = F.col("ingestion_timestamp") - F.col("updated_at") > late_after
    hourly_counts_df = (
        deduped_df.unionByName(changes_df.withColumn("is_first", F.lit(False)))
        .groupBy(F.window("updated_at", "1 hour").start.alias("window_start"))
        .agg(
            F.count_if(is_first).alias("changes"),
            (F.count_if(~is_first) - F.count_if(is_first)).alias("repeats"),
            F.count_if(is_first & is_late).alias("late_changes"),
            F.max("ingestion_timestamp").alias("last_ingestion"),
        )
    )

    def write_counts(counts_df: DataFrame, _: int) -> None:
        namespace.overwrite(LOAD_WINDOWS_TABLE, counts_df)

    return start_stream(
        hourly_counts_df, namespace, LOAD_WINDOWS_TABLE, write_counts, every, "complete"
    )


def start_drop_rate_alerts(
    log: DataFrame,
    namespace: Namespace,
    *,
    within: timedelta = timedelta(minutes=10),
    max_drop_pct: float = MAX_DROP_PCT,
    every: str | None = None,
) -> StreamingQuery:
    """Append an alert, exactly once, when the bronze-to-silver drop rate exceeds `max_drop_pct`.

    Each bronze check is compared with the silver checks timestamped up to `within` after it. Either check
    may arrive first, with any delay. Checks are joined on namespace and time bucket to spread a busy
    namespace across tasks, with each silver check matching its own bucket and the previous one.
    """
    table_name = F.col("table_name")
    check_time = F.col("check_timestamp")

    def get_layer_checks(layer: str, prefix: str, time_buckets: Column) -> DataFrame:
        passed_df = log.filter(
            (F.col("status") == OK) & (extract_layer(table_name) == layer)
        )
        checks_df = passed_df.select(
            extract_namespace(table_name).alias("namespace"), check_time, "record_count"
        ).dropDuplicates()
        return checks_df.select(
            "namespace",
            F.explode(time_buckets).alias("slot"),
            check_time.alias(f"{prefix}_checked_at"),
            F.col("record_count").alias(f"{prefix}_records"),
        )

    epoch_seconds = seconds_between(timestamp_literal(datetime(1970, 1, 1)), check_time)
    time_bucket = F.floor(epoch_seconds / math.ceil(within.total_seconds())).cast(
        "bigint"
    )
    bronze_checks_df = get_layer_checks(BRONZE, "bronze", F.array(time_bucket))
    silver_checks_df = get_layer_checks(
        SILVER, "silver", F.array(time_bucket, time_bucket - 1)
    )
    check_lag = F.col("silver_checked_at") - F.col("bronze_checked_at")
    alerts_df = (
        bronze_checks_df.join(silver_checks_df, ["namespace", "slot"])
        .filter(check_lag.between(timedelta(0), within))
        .select(
            "namespace",
            "bronze_checked_at",
            "silver_checked_at",
            "bronze_records",
            "silver_records",
        )
        .withColumn(
            "drop_pct",
            drop_percentage(F.col("bronze_records"), F.col("silver_records")),
        )
        .filter(F.col("drop_pct") > max_drop_pct)
    )

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        if not namespace.append(
            DROP_ALERTS_TABLE, batch_df, batch=f"stream_{batch_id}"
        ):
            # This batch is already written, but it must still be evaluated for the join to commit its state.
            batch_df.write.format("noop").mode("append").save()

    return start_stream(alerts_df, namespace, DROP_ALERTS_TABLE, append_alerts, every)
