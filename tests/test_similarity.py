"""Tests for the similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from smeltwork.operators import similarity
from smeltwork.operators.similarity import similar_pairs
from smeltwork.sources.datasets import create_local_dataframe
from tests.support import rows

ALPHABET = "ab é🙂"


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def add_typos(text: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *ALPHABET]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize(
    ("max_distance", "crowded_texts"), [(2, 5_000), (2, 0), (1, 0), (3, 60), (0, 60)]
)
def test_returns_each_similar_pair_exactly_once(spark, max_distance, crowded_texts):
    rng = random.Random(max_distance + crowded_texts)
    originals = [
        "".join(rng.choices(ALPHABET, k=length)) for length in [*range(14), 23, 40]
    ]
    texts = [add_typos(original, rng) for original in originals for _ in range(16)]
    records = [(key, rng.choice("xxxy"), text) for key, text in enumerate(texts)]
    candidates = [(a, b) for a, b in combinations(records, 2) if a[1] == b[1]]
    pairs = [(a[0], b[0], a[1], edit_distance(a[2], b[2])) for a, b in candidates]

    records_with_nulls = [(-1, None, "ab"), (-2, None, "ab"), (-3, "x", None)]
    df = create_local_dataframe(
        spark, records + records_with_nulls, "id int, area string, name string"
    )
    result_df = similar_pairs(df, "id", "area", "name", max_distance, crowded_texts)
    assert rows(result_df) == [pair for pair in pairs if pair[3] <= max_distance]


def test_short_text_comparisons_are_distributed_across_partitions(
    spark, many_partitions, monkeypatch
):
    original_join = similarity._join_in_parts
    joined_dfs = []

    def capture_join(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(similarity, "_join_in_parts", capture_join)
    single_char_records = [(key, "x", chr(ord("一") + key)) for key in range(400)]
    df = create_local_dataframe(
        spark, single_char_records, "id int, area string, name string"
    )
    assert (
        similar_pairs(
            df, "id", "area", "name", max_distance=1, crowded_texts=50
        ).count()
        == 400 * 399 // 2
    )
    partition_sizes = [
        count
        for _, count in joined_dfs[0].groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
