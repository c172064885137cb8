"""Quality filtering: train the `byte_net` classifier on labelled documents and score the full corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltwork.llm.arrays import from_binary_array
from smeltwork.llm.byte_net import CHUNK, ByteNet, chunk_texts, train
from smeltwork.llm.steps import text_or_empty
from smeltwork.llm.workers import byte_lengths, prepare_workers, slice_by_size

_SLICE_BYTES = 200_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4_000,
    sample_bytes: int = 32_000_000,
    steps: int = 300,
    seed: int = 0,
) -> ByteNet:
    """Train the classifier on the texts in `docs` and the `(doc_id, label)` rows in `labels` (1 is good, 0 is bad).

    Training runs on the driver, on a reproducible random sample limited to `sample_rows` untruncated texts and
    `sample_bytes` in total. Null labels and labels with no matching document are ignored, and multiple labels
    for a document are averaged. If there are no labels, the model scores every text 0.5.
    """
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col("label").between(0, 1))
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .orderBy(sample_hash, "doc_id")
        .limit(sample_rows)
    )
    sample = (
        docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
        .filter(F.length("text") <= sample_bytes // 4)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn(
            "bytes", F.sum(F.length("text")).over(Window.orderBy(sample_hash, "doc_id"))
        )
        .filter(F.col("bytes") <= sample_bytes)
        .collect()
    )
    return train(
        [bytes(row.text) for row in sample], [row.label for row in sample], steps, seed
    )


def with_quality(
    docs: DataFrame, model: ByteNet, output_col: str = "score"
) -> DataFrame:
    """Add or replace `output_col` with the probability that each row's full `text` is high quality.

    The score depends only on the text, with null treated as empty. Keeps all rows and requires no shuffle.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for batch_slice in slice_by_size(byte_lengths(texts) + CHUNK, _SLICE_BYTES):
            scores[batch_slice] = model.probabilities(
                *chunk_texts(*from_binary_array(texts[batch_slice]))
            )
        return pa.array(scores)

    return docs.withColumn(output_col, predict_quality(text_or_empty()))
