"""Helpers for running vectorized NumPy and Arrow code in Spark's Python workers."""

import ctypes
import math
import sys
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from smeltwork.llm.arrays import changes, lengths_to_offsets, run_offsets
from smeltwork.session import get_shuffle_partitions
from smeltwork.sources.scratch import new_session_folder

_PACKAGE_NAME = __name__.partition(".")[0]
# Vectorized code allocates many temporaries of 8 bytes per input byte. Slices of this size keep them in the CPU cache.
_SLICE_BYTES = 1 << 19

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
TASK_ENTRIES_CONF = "spark.smeltwork.taskEntries"

# Per-worker cache that persists across tasks, and the cache keys requested by the current task.
_kept: dict[Hashable, object] = {}
_requested_keys: set[Hashable] = set()


def get_entries_per_task(spark: SparkSession) -> int:
    """Return the number of index entries a task sorts at once. Each takes about 100 bytes of memory.

    Map-side batches scale with this value, and each has a row for every reduce task. To keep those rows well
    filled on corpora above about 30 GB, scale `TASK_ENTRIES_CONF` with the square root of the corpus size.
    """
    return int(spark.conf.get(TASK_ENTRIES_CONF, None) or 1 << 20)


def task_count(spark: SparkSession, num_entries: int) -> int:
    """Return the number of tasks for `num_entries` index entries, at least the shuffle partition count."""
    return max(
        get_shuffle_partitions(spark),
        math.ceil(num_entries / get_entries_per_task(spark)),
    )


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it even if it is not installed.

    Also default to small Arrow batches, since both the JVM and the worker retain the memory of their largest batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    archive = BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(files(_PACKAGE_NAME), _PACKAGE_NAME):
            zip_file.writestr(name, source)
    folder = new_session_folder(spark, _PACKAGE_NAME)
    archive_path = folder / f"{folder.name}.zip"
    archive_path.create(archive.getvalue())
    spark.sparkContext.addPyFile(archive_path.uri)


def _iter_source_files(package: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices. A slice's total size may exceed `limit` by less than its last row."""
    bounds = run_offsets(changes(lengths_to_offsets(sizes)[:-1] // limit)).tolist()
    return map(slice, bounds, bounds[1:])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def kept[T](factory: Callable[..., T], *args: Hashable) -> T:
    """Return `factory(*args)`, cached on this worker until a `map_batches` task finishes without requesting it."""
    _requested_keys.add(key := (factory, *args))
    if key not in _kept:
        _kept[key] = factory(*args)
    return _kept[key]


def release_memory() -> None:
    """Release freed memory to the operating system.

    Arrow and NumPy use separate allocators. Each retains the memory of its largest batch, making it unavailable
    to the other and to the executor, and a worker lives as long as its executor.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def _run_task(
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    _requested_keys.clear()
    yield from (output_batch for batch in batches for output_batch in func(batch))
    for key in _kept.keys() - _requested_keys:
        del _kept[key]
    release_memory()


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map `func` over the Arrow record batches of `df`."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: _run_task(func, batches), schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    limit: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to batches with about `limit` bytes of `text`. Individual texts are never split."""
    return map_batches(
        df,
        lambda batch: (
            func(batch[chunk])
            for chunk in slice_by_size(byte_lengths(batch["text"]), limit)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by `key` and apply `func` to each whole group. The caller must ensure that each group fits in memory."""
    prepare_workers(df.sparkSession)
    return df.groupBy(key).applyInArrow(lambda group: func(group), schema)
