"""Queries that train and apply each model on the tables in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from smeltwork.learning.categories import train_category_classifier
from smeltwork.learning.forecast import forecast_record_counts
from smeltwork.learning.highlights import train_highlight_scorer
from smeltwork.learning.matching import train_match_classifier
from smeltwork.learning.topics import discover_topics
from smeltwork.releases.categories import load_rules
from smeltwork.sources.datasets import load

NOTES_CUTOFF = date(2024, 7, 1)
REVIEWS_CUTOFF = datetime(2025, 3, 15)
FORECAST_START = date(2025, 3, 25)


def learned_update_category(
    spark: SparkSession, data_dir: str, train_before: date = NOTES_CUTOFF
) -> DataFrame:
    """Return each note's predicted category, learned from editor labels, alongside its keyword category."""
    return train_category_classifier(
        load(spark, data_dir, "release_notes"),
        load_rules(spark, data_dir),
        train_before,
    ).rows


def learned_highlight_score(
    spark: SparkSession, data_dir: str, train_before: date = NOTES_CUTOFF
) -> DataFrame:
    """Return each note's probability of being an editor's pick, and its rank within its site."""
    return train_highlight_scorer(
        load(spark, data_dir, "release_notes"), train_before
    ).rows


def learned_customer_match(
    spark: SparkSession, data_dir: str, train_before: datetime = REVIEWS_CUTOFF
) -> DataFrame:
    """Return the match probability for each queued pair of customer records."""
    reviews = load(spark, data_dir, "match_reviews")
    bronze = load(spark, data_dir, "bronze_history")
    return train_match_classifier(reviews, bronze, train_before).rows


def learned_record_count_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Forecast each bronze table's daily record count for the week starting on `first_day`."""
    return forecast_record_counts(
        load(spark, data_dir, "validation_history"), first_day
    )


def learned_other_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring topics among notes that match no keyword rule, as candidates for new categories."""
    return discover_topics(
        load(spark, data_dir, "release_notes"), load_rules(spark, data_dir)
    ).topics
