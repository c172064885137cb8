"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Every executor can read that folder, so a result stored there outlives the executor that wrote it.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from smeltwork.sources.storage import OwnedFolder, StoragePath, escape_glob
from smeltwork.sources.tables import Namespace, Storage

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete the scratch folders and namespaces created in this context on exit.

    Those created outside such a context are kept, because a returned DataFrame may still read from them.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="smeltwork-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_session_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a unique path in the shared directory that `temporary_scratch` does not clean up."""
    return StoragePath.of(spark, _get_shared_root(spark)).new_folder(
        f"{prefix}_{uuid.uuid4().hex}"
    )


def new_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a unique path in the shared directory, cleaned up by the enclosing `temporary_scratch`, if any."""
    folder = new_session_folder(spark, prefix)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.remove)
    return folder


def new_scratch_namespace(
    spark: SparkSession,
    prefix: str,
    namespace_cls: type[Namespace] = Namespace,
    storage: Storage | None = None,
) -> Namespace:
    """Create an empty namespace in the shared directory."""
    folder = new_scratch_folder(spark, prefix)
    namespace = namespace_cls(spark, folder.name, folder.uri, storage)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(spark.sql, f"DROP NAMESPACE {namespace.name} CASCADE")
    return namespace


def materialize(df: DataFrame, folder: StoragePath | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back, truncating its lineage and freezing its values."""
    spark = df.sparkSession
    folder = folder or new_scratch_folder(spark, "step")
    df.write.parquet(folder.uri)
    return spark.read.schema(df.schema).parquet(escape_glob(folder.uri))
