"""DataFrame steps that several operators share."""

import gc
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.operators.dedup import dedup_latest
from smeltwork.operators.graph import connected_components
from smeltwork.sources.scratch import materialize, new_scratch_folder, temporary_scratch
from smeltwork.sources.storage import StoragePath

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A hash table of this many ids takes some 30 MB.
_MAX_BROADCAST_IDS = 1_000_000


def text_or_empty() -> Column:
    """The column `text`, in which null counts as the empty text."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def dedup_by_id(rows: DataFrame, key: str = "doc_id", value: str = "text") -> DataFrame:
    """Leave out rows without an id. Of rows that share one, keep the one with the greatest `value`.

    Only the ids are shuffled, unless some do repeat.
    """
    rows = rows.filter(F.col(key).isNotNull())
    repeated = rows.groupBy(key).count().filter("count > 1")
    return rows if repeated.isEmpty() else dedup_latest(rows, [key], [value])


def filter_by_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join with a stored column of ids. If they are few, `rows` stay where they are."""
    return rows.join(
        F.broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids, ids.columns, how
    )


def find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """For rows `(doc_id, digest)`: each `doc_id` whose digest a smaller one has, and the smallest as `original`."""
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    originals = materialize(groups.filter("copies > 1"))
    return materialize(
        digests.join(originals, "digest")
        .filter("doc_id > original")
        .select("doc_id", "original")
    )


def label_connected_components(links: DataFrame) -> DataFrame:
    """Give every `node` on a link the smallest node that it is connected with, as `component`."""
    labels = materialize(connected_components(links))
    smallest = materialize(
        labels.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return materialize(
        labels.join(smallest, "component").select(
            "node", F.col("smallest").alias("component")
        )
    )


def store(rows: DataFrame, folder: StoragePath | None = None) -> DataFrame:
    """Materialize `rows`, and free the disk space of the shuffles that made them.

    Spark removes shuffle files when the garbage collector finds their plan unused, and left to itself
    looks only every half hour.
    """
    written = materialize(rows, folder)
    gc.collect()
    rows.sparkSession._jvm.System.gc()
    return written


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a function of a DataFrame store its result and then clear away its other scratch data."""

    @wraps(step)
    def run(rows: DataFrame, *args, **options) -> DataFrame:
        folder = new_scratch_folder(rows.sparkSession, step.__name__.strip("_"))
        with temporary_scratch():
            return store(step(rows, *args, **options), folder)

    return run
