import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from smeltwork.llm import queries, recipe
from smeltwork.llm.arrays import from_binary_array
from smeltwork.llm.byte_net import ByteNet, chunk_texts
from smeltwork.llm.quality import fit_quality_model, with_quality
from smeltwork.sources.datasets import create_local_dataframe
from tests.llm.corpus import documents, generate_table_rows, generate_text
from tests.support import data_dir, rows, values

LABELS_SCHEMA = "doc_id long, label int"


def chunks_of(*texts):
    return chunk_texts(*from_binary_array(pa.array(texts, pa.binary())))


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 240, 241, 256])
def test_chunks_cover_text_and_are_independent_of_adjacent_texts(length):
    text = bytes(range(length))
    chunks, _ = chunks_of(text)
    assert set(chunks[chunks < 256]) == set(text)
    assert np.array_equal(chunks_of(text, text)[0][len(chunks) :], chunks)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    net = ByteNet(
        *(
            weights + rng.normal(0, 0.05, weights.shape)
            for weights in ByteNet.untrained(rng).weights
        )
    )
    batch = chunks_of(rng.bytes(352), b"abc " * 9 + rng.bytes(50))
    labels = np.array([1.0, 0.0])

    def compute_loss():
        probabilities = net.probabilities(*batch)
        return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()

    for weights, gradient in zip(
        net.weights, net.gradient(*batch, labels).weights, strict=True
    ):
        perturbation = rng.normal(0, 1e-8, weights.shape)
        baseline_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=0
        )
        weights -= perturbation


def test_model_predicts_held_out_labels(spark):
    scored = {
        row.doc_id: row
        for row in queries.quality_scores(spark, data_dir("sf0.01")).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scored.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scored.values())
    held_out = [
        (row["quality"], scored[row["doc_id"]])
        for row in generate_table_rows("labels")
        if scored[row["doc_id"]].held_out
    ]
    assert np.mean([row.predicted for label, row in held_out if label == 1]) > 0.97
    assert np.mean([row.predicted for label, row in held_out if label == 0]) < 0.25


def test_held_out_labels_do_not_leak_into_training(spark):
    docs = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(30)])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    flipped_labels = labels.withColumn(
        "quality",
        F.when(recipe.held_out(), 1 - F.col("quality")).otherwise(F.col("quality")),
    )
    original_weights, flipped_weights = (
        recipe.train_quality_model(docs, labels_df).weights
        for labels_df in (labels, flipped_labels)
    )
    assert all(map(np.array_equal, original_weights, flipped_weights))


def test_scoring_covers_end_of_long_text_and_null_or_empty_rows(spark):
    rng = random.Random(0)
    texts = [
        generate_text(rng, 60).replace(" ", " " if doc_id % 2 else "$$$ ")
        for doc_id in range(60)
    ]
    edge_case_labels = [(1, 1), (2, None), (None, 0), (999, 0)]
    labels = create_local_dataframe(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(60)] + edge_case_labels,
        LABELS_SCHEMA,
    )
    model = fit_quality_model(
        documents(spark, enumerate(texts)), labels, sample_rows=50, steps=80
    )

    clean_text = generate_text(rng, 80_000)
    records = [
        (1, clean_text),
        (2, clean_text + texts[0] * 1500),
        (3, None),
        (3, None),
        (None, ""),
    ]
    docs = documents(spark, records).withColumn("score", F.lit("mine"))
    empty_score, clean_score, noisy_score, null_score, duplicate_null_score = (
        score for _, score in rows(with_quality(docs, model), "doc_id", "score")
    )
    assert (
        noisy_score < 0.7 < clean_score
        and 0 <= empty_score == null_score == duplicate_null_score <= 1
    )


def test_model_without_labels_returns_neutral_score(spark):
    model = fit_quality_model(
        documents(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert values(with_quality(documents(spark, [(1, "text")]), model), "score") == [
        0.5
    ]
    assert rows(with_quality(documents(spark, []), model)) == []
