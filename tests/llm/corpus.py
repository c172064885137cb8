"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from smeltwork.sources.datasets import dataset_path, create_local_dataframe
from tests.support import data_dir


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdeéfgñhik", k=rng.randint(2, 11))) for _ in range(count)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` random word replacements to `text`. A position may be replaced more than once."""
    parts = text.split(" ")
    for word in words(rng, num_edits):
        parts[rng.randrange(len(parts))] = word
    return " ".join(parts)


def documents(
    spark: SparkSession,
    records: Iterable[tuple],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_local_dataframe(spark, records, schema).repartition(3)


def generate_table_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    """Read the rows of a generated table as dicts."""
    return pq.read_table(dataset_path(data_dir(scale), name)).to_pylist()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
