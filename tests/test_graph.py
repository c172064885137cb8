"""Tests for connected components and chain traversal against Python reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from smeltwork.operators import graph
from smeltwork.operators.graph import connected_components, follow_chains
from smeltwork.sources.datasets import create_local_dataframe
from smeltwork.sources.scratch import materialize
from tests.support import get_final_plan, rows


def test_connected_components_on_path_star_and_random_graphs(spark, many_partitions):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(-1, -n) for n in range(2, 200)]
        + [(900, 900), (3, 2)]
    )
    edges += [
        (rng.randrange(1_000, 1_300), rng.randrange(1_000, 1_300)) for _ in range(140)
    ]
    expected = []
    for edge in map(set, edges):
        overlapping = [component for component in expected if component & edge]
        expected = [
            component for component in expected if component not in overlapping
        ] + [edge.union(*overlapping)]

    result_df = connected_components(
        create_local_dataframe(spark, edges, "a int, b int")
    )
    components = result_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, expected)
    )


def test_follow_chains_resolves_terminal_nodes_and_detects_cycles(
    spark, many_partitions
):
    rng = random.Random(3)
    edges = {n: n + 1 for n in range(130)} | {
        n: rng.randrange(200, 420) for n in range(200, 400)
    }
    edges |= {500: 500, 501: 500} | {n: 600 + (n + 1) % 32 for n in range(600, 632)}

    def traverse(start):
        node, hops = start, 0
        while node in edges and hops <= len(edges):
            node, hops = edges[node], hops + 1
        return (start, None, None) if node in edges else (start, node, hops)

    assert rows(
        follow_chains(create_local_dataframe(spark, edges.items(), "a int, b int"))
    ) == sorted(map(traverse, edges))


@pytest.mark.parametrize("operator", [connected_components, follow_chains])
def test_hub_node_triggers_aqe_skew_join(
    spark, many_partitions, settings, monkeypatch, operator
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_final_plan(df))
        return materialize(df)

    monkeypatch.setattr(graph, "materialize", capture_plan_and_materialize)
    star_df = materialize(
        spark.range(1, 20_000, numPartitions=8).withColumn(
            "hub", F.lit(0).cast("bigint")
        )
    )
    operator(star_df)
    assert any("skew=true" in plan for plan in plans)
