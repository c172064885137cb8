"""Running totals maintained by summing the deltas from each micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltwork.sources.tables import Namespace


def add_to_totals(
    namespace: Namespace,
    table: str,
    deltas_df: DataFrame,
    group_by: Sequence[str],
    batch_id: int,
) -> DataFrame:
    """Add a micro-batch's deltas to the stored totals for each `group_by` key, and return the updated totals.

    The totals are stored with `batch_id`, so a replayed micro-batch is not counted twice. Call this
    before modifying any table that `deltas_df` is derived from.
    """
    if namespace.exists(table):
        totals_df = namespace.read(table)
        if not totals_df.filter(F.col("batch") >= batch_id).isEmpty():
            return totals_df.drop("batch")
        deltas_df = deltas_df.unionByName(totals_df.drop("batch"))
    sum_exprs = [
        F.sum(name).alias(name) for name in deltas_df.columns if name not in group_by
    ]
    return namespace.overwrite(
        table,
        deltas_df.groupBy(*group_by).agg(*sum_exprs, F.lit(batch_id).alias("batch")),
    ).drop("batch")
