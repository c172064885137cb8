import math

import numpy as np
from pyspark.sql import functions as F

from smeltwork.llm import queries
from smeltwork.llm.embeddings import near_duplicate_vectors
from tests.llm.corpus import documents, generate_table_rows, find_connected_components
from tests.support import data_dir, rows, values

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_dedup(matrix):
    adjacency = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )
    components = find_connected_components(
        range(len(matrix)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root_id, root_id == vec_id)
        for vec_id, root_id in components.items()
    ]


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(0)
    originals = normalize_rows(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal = normalize_rows(
        noise - (noise * originals).sum(axis=1, keepdims=True) * originals
    )
    cosines = np.repeat([0.900001, 0.899999], 1000)[:, None]
    matrix = np.vstack(
        [originals, 7 * (cosines * originals + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    result_df = near_duplicate_vectors(
        documents(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    )
    linked = rows(result_df.filter("n_links > 0"))
    assert set(linked) <= set(brute_force_dedup(matrix)) and len(linked) >= 0.97 * 2000


def test_dense_cluster_and_transitive_chain_match_brute_force(spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + rng.normal(0, 0.2, (1300, 16))
    chain = np.zeros((9, 16))
    chain[:, 0], chain[:, 1] = np.cos(0.3 * np.arange(9)), np.sin(0.3 * np.arange(9))
    matrix = rng.permutation(
        np.vstack(
            [cluster, chain, cluster[:5].repeat(20, axis=0), rng.normal(size=(200, 16))]
        )
    )
    result_df = near_duplicate_vectors(
        documents(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA),
        recall=1 - 1e-9,
        tables_at_once=20,
    )
    assert rows(result_df) == brute_force_dedup(matrix)


def test_invalid_vectors_have_no_links(spark):
    unmatched = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2 + [[1.0, 1.0, 0.0]]
    similar = [
        (20, [1e300, 1e300]),
        (21, [1e-310, 1e-310]),
        (22, [1.0, 1.0]),
        (22, [-1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = documents(
        spark, [*enumerate(unmatched), *similar], VECTORS_SCHEMA
    ).withColumn("kept", F.lit("mine"))
    assert rows(near_duplicate_vectors(vectors)) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(unmatched))),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
    ]


def test_generated_vectors_match_brute_force(spark):
    matrix = np.array([row["embedding"] for row in generate_table_rows("embeddings")])
    result_df = queries.near_duplicate_embeddings(spark, data_dir("sf0.01"))
    assert values(result_df, "n_links") == sorted(
        n_links for _, n_links, _, _ in brute_force_dedup(matrix)
    )


def test_empty_input(spark):
    assert rows(near_duplicate_vectors(documents(spark, [], VECTORS_SCHEMA))) == []
