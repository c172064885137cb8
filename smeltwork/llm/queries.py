"""Queries that run each corpus operator with production settings over a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltwork.llm import recipe
from smeltwork.llm.chat import rotate_perspectives
from smeltwork.llm.embeddings import near_duplicate_vectors
from smeltwork.llm.jaccard import jaccard_components
from smeltwork.llm.mixing import (
    plan_curriculum,
    assign_round_robin_schedules,
    build_training_order,
)
from smeltwork.llm.packing import pack_pieces
from smeltwork.llm.quality import with_quality
from smeltwork.llm.repeats import remove_duplicate_substrings
from smeltwork.llm.steps import text_or_empty
from smeltwork.llm.tokens import Vocabulary
from smeltwork.sources.datasets import load


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether it was held out from training."""
    docs = load(spark, data_dir, "documents")
    scored = with_quality(
        docs, recipe.train_quality_model(docs, load(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= recipe.MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        recipe.held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its first and last positions in the training order."""
    docs = load(spark, data_dir, "documents")
    plan = plan_curriculum(
        docs, assign_round_robin_schedules(docs, recipe.WEIGHT_SCHEDULES)
    )
    sampling_stats = (
        build_training_order(plan)
        .groupBy("doc_id")
        .agg(
            F.sum("size").alias("taken"),
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
        )
    )
    output_cols = (
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "first_position",
        "last_position",
    )
    return (
        plan.join(sampling_stats, "doc_id", "left")
        .fillna({"taken": 0})
        .select(*output_cols)
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    return jaccard_components(load(spark, data_dir, "documents"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training sample per conversation and participating role."""
    turns = load(spark, data_dir, "conversations").withColumn("speaker", F.col("role"))
    return rotate_perspectives(turns, Vocabulary.load(spark))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a digest of the kept bytes."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_duplicate_substrings(
        load(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    return pack_pieces(
        recipe.chunks_with_checksums(load(spark, data_dir, "documents")).drop("ids")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at a cosine threshold of 0.9, its cluster, and whether it is the representative."""
    return near_duplicate_vectors(load(spark, data_dir, "embeddings"))
