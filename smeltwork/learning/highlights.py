"""Model that predicts which release notes editors would pick as highlights."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltwork.learning.training import (
    TEST,
    TrainingResult,
    filter_split,
    extract_note_terms,
    assign_split,
    with_term_features,
    with_probability,
)
from smeltwork.operators.ordering import with_row_number
from smeltwork.sources.scratch import materialize

logger = logging.getLogger(__name__)

_SCORE_BINS = 10_000


def train_highlight_scorer(notes: DataFrame, train_before: date) -> TrainingResult:
    """Train on term features, predict each note's probability of being picked, and rank notes per site."""
    split = assign_split(F.col("editor_pick"), F.col("month_start") < train_before)
    df = notes.select(
        "note_id", "site_id", split, "editor_pick", "title", "description"
    ).distinct()
    scored = with_probability(
        with_term_features(df.select("*", extract_note_terms())),
        "editor_pick",
        "score",
        prior_strength=10,
    )
    scored = materialize(
        scored.select("note_id", "site_id", "split", "editor_pick", "score")
    )

    metrics = (
        area_under_roc(filter_split(scored, TEST), "score", "editor_pick")
        .first()
        .asDict()
    )
    logger.info("highlight model: %s", metrics)
    ranked = with_row_number(
        scored.drop("editor_pick"),
        ["site_id"],
        [F.desc("score"), "note_id"],
        "site_rank",
    )
    return TrainingResult(ranked, metrics)


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with the ROC AUC, approximated from a fine-grained histogram of scores in [0, 1]."""
    bins = df.groupBy(F.floor(F.col(score_col) * _SCORE_BINS).alias("bin")).agg(
        F.count_if(label_col).cast("double").alias("hits"),
        F.count_if(~F.col(label_col)).alias("misses"),
    )
    negatives_below = F.sum("misses").over(Window.orderBy("bin")) - F.col("misses") / 2
    return bins.withColumn("wins", F.col("hits") * negatives_below).agg(
        F.try_divide(F.sum("wins"), F.sum("hits") * F.sum("misses")).alias(
            "area_under_roc"
        )
    )
