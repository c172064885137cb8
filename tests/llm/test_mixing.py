from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from smeltwork.llm import queries
from smeltwork.llm.mixing import (
    mix_documents,
    plan_curriculum,
    assign_round_robin_schedules,
)
from smeltwork.sources.datasets import create_local_dataframe
from tests.llm.corpus import documents, generate_table_rows
from tests.support import data_dir, rows

DOCS_SCHEMA = "doc_id long, source string, text string"
SCHEDULES_SCHEMA = "source string, weights array<double>"


def allocate_with_caps(sizes, weights):
    """Allocate the total size by weight, capping one source at a time at 3x its size and redistributing the rest."""
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source for source in uncapped if scale * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets[over_cap[0]] = 3 * sizes[over_cap[0]]


def test_generated_corpus_meets_source_targets(spark):
    plan = queries.curriculum_mix(spark, data_dir("sf0.01")).collect()
    assert {row.doc_id: row.size for row in plan} == {
        doc["doc_id"]: len(doc["text"].encode().split())
        for doc in generate_table_rows("documents")
    }
    sizes = {row.source: row.source_size for row in plan}
    targets = allocate_with_caps(
        sizes,
        {source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))},
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert source_rows[0].target == pytest.approx(target) and sizes[source] == sum(
            row.size for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in plan)


def test_handles_cascading_caps_and_edge_case_rows(spark):
    counts = {"Z": 2, "a": 14, "b": 200, "é": 30, None: 40}
    sources = [source for source, count in counts.items() for _ in range(count)]
    records = [(doc_id, source, "two words") for doc_id, source in enumerate(sources)]
    docs = documents(
        spark,
        [*records, records[0], (None, "a", "x"), (-1, "a", None), (-2, "c", " ")],
        DOCS_SCHEMA,
    )
    plan = plan_curriculum(
        docs.withColumn("size", F.lit(0)),
        assign_round_robin_schedules(docs, [[5], [1, 3], [1]]),
    ).collect()

    sizes = {source: 2 * count for source, count in counts.items()} | {"c": 0}
    targets = allocate_with_caps(
        sizes, {"Z": 5, "a": 2, "b": 1, "c": 5, "é": 2, None: 1}
    )
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sorted(row.doc_id for row in plan) == list(range(-2, len(records)))
    assert all(
        len(row.moments) == (3 if row.size else 0)
        for row in plan
        if row.source in ("Z", "a", "c")
    )


def test_document_order_follows_weight_schedules(spark, many_partitions):
    weights = {
        "fading": [4.0, 0.0],
        "late": [0.0, 0.0, 4.0],
        "flat": [1.0],
        "off": [None, -1.0],
    }
    sources = (
        ["fading"] * 1200
        + ["late"] * 300
        + ["flat"] * 800
        + ["off"] * 50
        + ["unknown"] * 50
    )
    docs = documents(
        spark, [(n, source, "word") for n, source in enumerate(sources)], DOCS_SCHEMA
    )
    docs = docs.withColumns({"position": F.lit("mine"), "moment": F.lit("mine")})
    mixed = mix_documents(
        docs, create_local_dataframe(spark, weights.items(), SCHEDULES_SCHEMA)
    ).collect()
    assert [row.position for row in mixed] == list(range(1, 2401))
    for progress in np.linspace(0.1, 1, 10):
        cumulative_weights = {
            "fading": 4 * progress - 2 * progress**2,
            "late": 4 * max(progress - 0.5, 0) ** 2,
            "flat": progress,
        }
        source_counts = Counter(
            row.source for row in mixed[: round(600 * sum(cumulative_weights.values()))]
        )
        assert all(
            abs(source_counts[source] - 600 * weight) <= 2
            for source, weight in cumulative_weights.items()
        )
    assert (
        mix_documents(
            docs.repartition(5),
            create_local_dataframe(spark, weights.items(), SCHEDULES_SCHEMA),
        ).collect()
        == mixed
    )


def test_empty_input(spark):
    docs = documents(spark, [], DOCS_SCHEMA)
    assert rows(mix_documents(docs, assign_round_robin_schedules(docs, [[1]]))) == []
