"""Turn raw documents into packed training sequences using five `smeltwork.llm` stages.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains `documents.parquet` and `labels.parquet`.
All but the last return the columns of `docs`. As a script, this writes one row per sequence:

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///sequences
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltwork.functions.columns import column
from smeltwork.llm import recipe
from smeltwork.llm.jaccard import drop_near_duplicates
from smeltwork.llm.mixing import mix_documents, assign_round_robin_schedules
from smeltwork.llm.packing import pack_pieces, build_sequences
from smeltwork.llm.quality import with_quality
from smeltwork.llm.repeats import remove_duplicate_substrings
from smeltwork.llm.steps import store
from smeltwork.session import build_session
from smeltwork.sources.datasets import load
from smeltwork.sources.scratch import new_scratch_folder, temporary_scratch


def _pack_passthrough_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select `required_columns` and nest the rest in a struct so that operators cannot overwrite them."""
    passthrough_columns = [
        column(name) for name in docs.columns if name not in required_columns
    ]
    return docs.select(
        *required_columns, F.struct(*passthrough_columns).alias("others")
    )


def _unpack_passthrough_columns(packed: DataFrame, columns: list[str]) -> DataFrame:
    nested_fields = packed.schema["others"].dataType.names
    return packed.select(
        *[
            F.col("others")[name].alias(name) if name in nested_fields else name
            for name in columns
        ]
    )


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows that score below the quality threshold. Null text is scored as an empty string.

    The model is trained on the labelled documents in `sf_dir`. If there are none, all rows are kept.
    """
    model = recipe.train_quality_model(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels")
    )
    if not model.is_trained:
        return docs
    scored = with_quality(_pack_passthrough_columns(docs, "text"), model)
    return _unpack_passthrough_columns(
        scored.filter(F.col("score") >= recipe.MIN_QUALITY), docs.columns
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group, deduplicating by id and dropping null ids."""
    return drop_near_duplicates(docs).select(*map(column, docs.columns))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute `n_chars`. Null text stays null."""
    deduped = remove_duplicate_substrings(
        _pack_passthrough_columns(docs, "doc_id", "text")
    ).withColumn("text", F.col("kept_text"))
    return _unpack_passthrough_columns(deduped, docs.columns).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, repeated as the curriculum requires. Documents with no words are excluded."""
    schedules = assign_round_robin_schedules(docs, recipe.WEIGHT_SCHEDULES)
    return _unpack_passthrough_columns(
        mix_documents(
            _pack_passthrough_columns(docs, "doc_id", "text", "source"), schedules
        ),
        docs.columns,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into 2,048-token sequences. Null text is treated as empty.

    Each chunk includes its token ids; `packing.build_sequences` concatenates them into one row per sequence.
    """
    return pack_pieces(recipe.chunks_with_checksums(docs))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's Parquet output is deleted once the next has been written."""
    docs = load(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = new_scratch_folder(spark, name)
        with temporary_scratch():
            docs = store(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    options = parser.parse_args()
    with temporary_scratch():
        build_sequences(run(build_session(), options.data_dir)).write.parquet(
            options.output
        )


if __name__ == "__main__":
    main()
