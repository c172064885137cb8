"""Iterative graph algorithms: connected components and chain resolution.

In both, the iteration count is logarithmic in the length of the longest chain. Each iteration is
materialized in the shared scratch directory to truncate lineage, so losing an executor costs at most
one iteration. Joining materialized tables also lets adaptive query execution (AQE) split the skewed
partitions of high-degree nodes.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list `(a, b)` with a representative node of its `component`.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node merges
    into the lowest-hash node among itself and its neighbors. The graph shrinks by a constant factor in
    expectation, and fully contracted components drop out. On alternate iterations a node cannot choose
    itself, which merges all leaves of a star into one node. The representative is arbitrary.
    """
    edges = materialize(edges.toDF("a", "b"))
    merges = []
    for seed in count():
        merges.append(materialize(_choose_merge_targets(edges, seed)))
        edges = materialize(_contract_edges(edges, merges[-1]))
        if edges.isEmpty():
            break

    labels_df = merges.pop()
    while merges:
        final_labels_df = labels_df.toDF("component", "final")
        joined_df = merges.pop().join(final_labels_df, "component", "left")
        labels_df = joined_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels_df


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    neighbors_df = edges.select(
        F.inline(
            F.array(
                F.struct("a", "b"),
                F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
            )
        )
    )
    prefers_self = (hash_node("a") < hash_node("b")) & F.lit(seed % 2 == 0)
    candidates_df = neighbors_df.withColumn(
        "best", F.when(prefers_self, F.col("a")).otherwise(F.col("b"))
    )
    return candidates_df.groupBy(F.col("a").alias("node")).agg(
        F.min_by("best", hash_node("best")).alias("component")
    )


def _contract_edges(edges: DataFrame, merge: DataFrame) -> DataFrame:
    return (
        edges.join(merge.toDF("a", "new_a"), "a")
        .join(merge.toDF("b", "new_b"), "b")
        .filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )


def follow_chains(links: DataFrame) -> DataFrame:
    """Resolve `(node, target)` links to their terminal nodes. Each node may have at most one outgoing link.

    Returns `node`, its terminal `target` and the number of `hops`; the last two are null if the path
    enters a cycle. Uses pointer jumping: each iteration advances unresolved nodes to their target's
    target, doubling the distance covered. If an iteration resolves no nodes, all remaining paths enter
    a cycle, because a terminating chain has a node at every distance from its end.
    """
    unresolved_df = links.toDF("node", "target").withColumn("hops", F.lit(1))
    unresolved_count = unresolved_df.count()
    paths_df = unresolved_df.withColumn("closed", F.lit(False))
    resolved_df = paths_df.filter("closed")
    while unresolved_count:
        successors_df = paths_df.toDF("target", "next", "next_hops", "next_closed")
        advanced_df = materialize(
            unresolved_df.join(successors_df, "target", "left").select(
                "node",
                F.coalesce("next", "target").alias("target"),
                (
                    F.col("hops").cast("bigint") + F.coalesce("next_hops", F.lit(0))
                ).alias("hops"),
                F.coalesce("next_closed", F.lit(True)).alias("closed"),
            )
        )
        paths_df = resolved_df.unionByName(advanced_df)
        resolved_df = paths_df.filter("closed")
        unresolved_df = advanced_df.filter(~F.col("closed")).drop("closed")
        previous_count = unresolved_count
        unresolved_count = unresolved_df.count()
        if unresolved_count == previous_count:
            break
    is_resolved = F.col("closed")
    return paths_df.select(
        "node",
        F.when(is_resolved, F.col("target")).alias("target"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
    )
