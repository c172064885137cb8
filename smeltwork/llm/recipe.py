"""Settings and helpers shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.llm.byte_net import ByteNet
from smeltwork.llm.packing import tokenize_into_pieces
from smeltwork.llm.quality import fit_quality_model
from smeltwork.llm.tokens import Vocabulary

MIN_QUALITY = 0.7

# Weights at the start, middle and end of training, with means of 5, 2 and 1: high-weight sources decay,
# medium-weight sources peak halfway, and low-weight sources ramp up.
WEIGHT_SCHEDULES = ((7, 5, 3), (1, 3, 1), (0.25, 0.75, 2.25))


def held_out() -> Column:
    """Return whether a row's `doc_id` is in the 25% holdout split reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> ByteNet:
    """Train the classifier on the `quality` labels, excluding the holdout split."""
    return fit_quality_model(
        docs,
        labels.filter(~held_out()).select("doc_id", F.col("quality").alias("label")),
    )


def chunks_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` into pieces of at most 2,048 tokens and add a checksum of their token ids as `ids_crc32`."""
    return tokenize_into_pieces(docs, Vocabulary.load(docs.sparkSession)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
