"""Helpers for reading file streams and running streaming queries that write to a namespace."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from smeltwork.session import use_default_settings
from smeltwork.sources.storage import escape_glob
from smeltwork.sources.tables import Namespace

FILES_PER_BATCH = 10_000

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a recursive file stream reader. Override `maxFileAge`, whose default skips files over a week late."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving under `folder` as a streaming DataFrame."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(escape_glob(folder))
    )


def start_stream(
    stream_df: DataFrame,
    namespace: Namespace,
    table: str,
    write_batch: Callable[[DataFrame, int], object],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that updates `table` by passing each micro-batch and its ID to `write_batch`.

    Spark may replay the last micro-batch after a restart, so `write_batch` must be idempotent. The
    checkpoint is stored in the table's folder so that both are deleted together and stay in sync.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .option("checkpointLocation", (namespace.folder / table / "_stream").uri)
    )
    with use_default_settings(stream_df.sparkSession, _STATE_STORE_CONF):
        return writer.start(queryName=namespace.qualified(table))


def run_stream_to_completion(
    spark: SparkSession, start_query: Callable[[], StreamingQuery]
) -> None:
    """Start a streaming query and wait for it to terminate, propagating any failure.

    While it runs, file listing for each micro-batch uses one task per core instead of Spark's one per file.
    """
    parallelism = str(spark.sparkContext.defaultParallelism)
    with use_default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        query = start_query()
        try:
            query.awaitTermination()
        finally:
            query.stop()
