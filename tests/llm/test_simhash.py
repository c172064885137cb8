import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from smeltwork.llm.simhash import find_near_pairs, simhash, table_masks, with_neighbours
from tests.llm.corpus import documents, replace_random_words, generate_text
from tests.support import get_final_plan, rows

FINGERPRINTS_SCHEMA = "doc_id long, fingerprint long"
# The seed used by Spark's `xxhash64`.
SEED = 42


def signed(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def brute_force_simhash(text):
    weighted_hashes = [
        (xxhash.xxh64_intdigest(term, SEED), min(len(term), 12))
        for term in set((text or "").lower().encode().split())
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if sum(
                w if term_hash >> bit & 1 else -w for term_hash, w in weighted_hashes
            )
            > 0
        )
    )


def test_fingerprints_match_brute_force(spark):
    rng = random.Random(0)
    text = generate_text(rng, 400)
    texts = [
        text,
        replace_random_words(rng, text, 2),
        generate_text(rng, 400),
        generate_text(rng, 30_000),
        None,
        "",
        " \n",
        "É a\tA",
        "x" * 9000,
    ]
    docs = documents(spark, [(None, "no id"), *enumerate(texts), (0, text)]).withColumn(
        "weight", F.lit("mine")
    )
    actual = dict(rows(simhash(docs)))
    assert actual == {None: brute_force_simhash("no id")} | {
        doc_id: brute_force_simhash(text) for doc_id, text in enumerate(texts)
    }
    assert (
        hamming_distance(actual[0], actual[1]) <= 6
        and hamming_distance(actual[0], actual[2]) >= 18
    )
    assert "Python" not in get_final_plan(simhash(docs))


@pytest.mark.parametrize("fingerprints", [0, 10**5, 10**11])
def test_at_least_one_table_matches_for_any_three_bit_difference(fingerprints):
    masks = table_masks(3, fingerprints)
    assert all(
        any(mask & sum(bits) == 0 for mask in masks)
        for bits in combinations([1 << bit for bit in range(64)], 3)
    )


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_neighbour_search_matches_brute_force_on_skewed_data(spark, radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(20)]
    skewed_centres = centres * 10 + centres[:1] * 1500
    fingerprints = [
        signed(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
        for centre in skewed_centres
    ]
    neighbour_ids = [
        [
            n
            for n, right in enumerate(fingerprints)
            if hamming_distance(left, right) <= radius
        ]
        for left in fingerprints
    ]
    df = documents(
        spark, [*enumerate(fingerprints), (-1, None)], FINGERPRINTS_SCHEMA
    ).withColumn("n_near", F.lit("mine"))
    assert rows(with_neighbours(df, radius), "doc_id", "n_near", "first_near_id") == [
        (-1, None, None),
        *((doc_id, len(ids) - 1, ids[0]) for doc_id, ids in enumerate(neighbour_ids)),
    ]
    expected_pairs = {
        (left, fingerprints[n])
        for left, ids in zip(fingerprints, neighbour_ids, strict=True)
        for n in ids
        if left < fingerprints[n]
    }
    assert rows(find_near_pairs(df, radius)) == sorted(expected_pairs)


@pytest.mark.parametrize("radius", [1, 4, 7, 12, 31])
@pytest.mark.parametrize("fingerprints", [10**5, 10**9])
def test_at_least_one_table_matches_at_any_radius(radius, fingerprints):
    masks = table_masks(radius, fingerprints)
    rng = random.Random(radius)
    for _ in range(5000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(mask & differing_bits == 0 for mask in masks)


@pytest.mark.parametrize("fingerprints", [10**5, 10**7, 10**9])
def test_expected_collisions_per_fingerprint_are_bounded(fingerprints):
    assert (
        sum(
            fingerprints / 2 ** hamming_distance(mask, 0)
            for mask in table_masks(7, fingerprints)
        )
        < 10_000
    )


def test_pairs_are_reported_once_with_large_corpus_table_masks(spark, monkeypatch):
    monkeypatch.setattr(
        "smeltwork.llm.simhash.table_masks",
        lambda radius, _: table_masks(radius, 10**9),
    )
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(100)]
    perturbed = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for centre in centres
        for n in (0, 7, 8)
    ]
    fingerprints = list(map(signed, perturbed))
    neighbour_ids = [
        [
            n
            for n, right in enumerate(fingerprints)
            if hamming_distance(left, right) <= 7
        ]
        for left in fingerprints
    ]
    result_df = with_neighbours(
        documents(spark, enumerate(fingerprints), FINGERPRINTS_SCHEMA), 7
    )
    assert rows(result_df, "doc_id", "n_near", "first_near_id") == [
        (n, len(ids) - 1, ids[0]) for n, ids in enumerate(neighbour_ids)
    ]


def find_plan_nodes(plan, name):
    children = plan.children()
    descendant_matches = [
        node
        for n in range(children.size())
        for node in find_plan_nodes(children.apply(n), name)
    ]
    return descendant_matches + [plan] * (plan.nodeName() == name)


def find_broadcast_exchanges(plan):
    return [node.toString() for node in find_plan_nodes(plan, "BroadcastExchange")]


def test_table_entries_are_not_broadcast_or_materialized(spark, settings, monkeypatch):
    settings({"spark.sql.adaptive.enabled": False})
    original_parquet = DataFrameWriter.parquet
    broadcast_plans = []
    written_row_counts = []

    def parquet_spy(writer, path):
        original_parquet(writer, path)
        broadcast_plans.extend(
            find_broadcast_exchanges(writer._df._jdf.queryExecution().executedPlan())
        )
        written_row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    unrelated_df = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.xxhash64("id").alias("fingerprint")
    )
    assert with_neighbours(unrelated_df, 7).filter("n_near = 0").count() == 40_000
    assert not any("Generate" in plan for plan in broadcast_plans)
    assert max(written_row_counts) == 40_000


def test_exploded_row_counts_grow_at_most_linearly_with_corpus_size(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.enabled": False})
    original_parquet = DataFrameWriter.parquet
    row_counts_by_size = {2000: [], 10_000: []}

    def parquet_spy(writer, path):
        original_parquet(writer, path)
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        for node in find_plan_nodes(execution.executedPlan(), "Generate"):
            row_counts_by_size[size].append(node.longMetric("numOutputRows").value())

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    for size in row_counts_by_size:
        with_neighbours(
            spark.range(size).selectExpr("id AS doc_id", "xxhash64(id) AS fingerprint"),
            7,
        )
    assert max(row_counts_by_size[2000]) > 2000
    assert all(
        large <= 5 * small
        for small, large in zip(*row_counts_by_size.values(), strict=True)
    )


def test_no_documents(spark):
    assert rows(with_neighbours(simhash(documents(spark, [])))) == []
