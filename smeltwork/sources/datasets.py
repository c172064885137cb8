"""Load Parquet input tables from a data directory and build small DataFrames from literals."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def dataset_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of table `name` in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`."""
    return spark.read.parquet(dataset_path(data_dir, name))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker and has known size statistics."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
