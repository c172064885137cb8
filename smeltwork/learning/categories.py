"""Release note category classifier, trained on editor labels to cover terms the keyword rules miss."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.learning.training import (
    TEST,
    TRAIN,
    TrainingResult,
    filter_split,
    extract_note_terms,
    assign_split,
)
from smeltwork.operators.classify import DEFAULT_CATEGORY, KeywordRules
from smeltwork.sources.scratch import materialize

logger = logging.getLogger(__name__)


def train_category_classifier(
    notes: DataFrame, rules: KeywordRules, train_before: date
) -> TrainingResult:
    """Train on note titles and descriptions, returning predictions alongside the rule-based `category`.

    Naive Bayes is fitted with a single aggregation, so training takes one pass regardless of archive size.
    """
    label = F.col("editor_category")
    split = assign_split(label, F.col("month_start") < train_before)
    df = notes.select("note_id", split, label, "title", "description").distinct()
    df = materialize(
        rules.classify(df, "title").select(
            "note_id", "split", label, "category", extract_note_terms()
        )
    )
    predictions = materialize(
        _with_naive_bayes_prediction(df).select(
            "note_id", "split", label, "category", "predicted_category"
        )
    )

    accuracy_exprs = [
        F.avg((F.col(prediction_col) == label).cast("double")).alias(name)
        for name, prediction_col in {
            "model_accuracy": "predicted_category",
            "rules_accuracy": "category",
        }.items()
    ]
    metrics = (
        filter_split(predictions, TEST)
        .agg(F.count("*").alias("test_notes"), *accuracy_exprs)
        .first()
        .asDict()
    )
    logger.info("category model: %s", metrics)
    return TrainingResult(predictions.drop("editor_category"), metrics)


def _with_naive_bayes_prediction(df: DataFrame) -> DataFrame:
    """Fit multinomial naive Bayes on the training split and add `predicted_category`.

    The model is stored as one row per term, so it scales to any number of terms and labels. A label's score
    is its log prior, plus `log(count + 1)` for each note term seen with that label, minus the log of its
    smoothed total for each in-vocabulary term. All notes share one term, so every label is scored.
    """
    train_df = filter_split(df, TRAIN).select(
        F.col("editor_category").alias("label"), "terms"
    )
    term_counts = (
        train_df.select("label", F.explode("terms").alias("term"))
        .groupBy("term", "label")
        .count()
    )
    weights = F.collect_list(
        F.struct("label", _fixed_point_log(F.col("count") + 1).alias("weight"))
    )
    model = materialize(term_counts.groupBy("term").agg(weights.alias("weights")))
    label_stats = train_df.groupBy("label").agg(
        _fixed_point_log(F.count("*")).alias("prior"),
        _fixed_point_log(F.sum(F.size("terms")) + model.count()).alias("per_term"),
    )

    known_terms = df.select("note_id", F.explode("terms").alias("term")).join(
        model, "term"
    )
    label_weights = (
        known_terms.select("note_id", F.inline("weights"))
        .groupBy("note_id", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    score = F.col("prior") + F.col("weight") - F.col("count") * F.col("per_term")
    best_labels = (
        label_weights.join(materialize(label_stats), "label")
        .join(known_terms.groupBy("note_id").count(), "note_id")
        .groupBy("note_id")
        .agg(F.max(F.struct(score, "label"))["label"].alias("best"))
    )
    return df.join(best_labels, "note_id", "left").withColumn(
        "predicted_category", F.coalesce("best", F.lit(DEFAULT_CATEGORY))
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the log in millionths. Integer sums are order-independent, so identical texts get the same label."""
    return (F.log(value) * 1_000_000).cast("bigint")
