"""Entity resolution: train a classifier on reviewed pairs to predict whether two customer records match."""

import logging
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.columns import null_if_empty
from smeltwork.functions.contacts import normalize_phone
from smeltwork.functions.dates import timestamp_literal
from smeltwork.functions.text import strip_whitespace, words
from smeltwork.learning.training import (
    TEST,
    TrainingResult,
    filter_split,
    assign_split,
    with_probability,
)
from smeltwork.sources.scratch import materialize

logger = logging.getLogger(__name__)

_MATCH_FIELDS = (
    "customer_name",
    "email",
    "phone",
    "territory",
    "postcode",
    "segment",
    "signup_date",
)
_NATIONAL_NUMBER_DIGITS = 10
_MAX_EDIT_DISTANCE = 2


def train_match_classifier(
    reviews: DataFrame, bronze: DataFrame, train_before: datetime
) -> TrainingResult:
    """Train the classifier and score every queued pair with its match probability. Scores are symmetric."""
    split = assign_split(
        F.col("same_person"), F.col("queued_at") < timestamp_literal(train_before)
    )
    records = materialize(_normalize_records(reviews, bronze))
    pairs = (
        reviews.join(records.toDF("left_seq", "left"), "left_seq", "left")
        .join(records.toDF("right_seq", "right"), "right_seq", "left")
        .select(
            "review_id",
            split,
            "same_person",
            _build_match_features(F.col("left"), F.col("right")).alias("features"),
        )
    )
    scored = with_probability(
        pairs, "same_person", "match_score", prior_strength=1
    ).drop("features")
    scored = materialize(scored.withColumn("is_match", F.col("match_score") >= 0.5))

    accuracy = F.avg((F.col("is_match") == F.col("same_person")).cast("double")).alias(
        "accuracy"
    )
    metrics = (
        filter_split(scored, TEST)
        .agg(F.count("*").alias("test_reviews"), accuracy)
        .first()
        .asDict()
    )
    logger.info("match model: %s", metrics)
    return TrainingResult(scored.drop("same_person"), metrics)


def _normalize_records(reviews: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the distinct bronze rows referenced by a review pair, with their match fields normalized."""
    referenced_keys = reviews.select(
        F.explode(F.array("left_seq", "right_seq")).alias("source_seq")
    ).distinct()
    df = (
        bronze.join(referenced_keys, "source_seq", "left_semi")
        .select("source_seq", *_MATCH_FIELDS)
        .distinct()
    )
    normalized = {
        name: F.lower(strip_whitespace(F.col(name))) for name in _MATCH_FIELDS
    }
    without_extension = F.split(normalized["phone"], "ext|x")[0]
    normalized |= {
        "customer_name": _normalize_name(normalized["customer_name"]),
        "email": F.replace(normalized["email"], F.lit(" at "), F.lit("@")),
        "phone": F.right(
            normalize_phone(without_extension), F.lit(_NATIONAL_NUMBER_DIGITS)
        ),
    }
    record = F.struct(
        *[null_if_empty(value).alias(name) for name, value in normalized.items()]
    )
    return df.select("source_seq", record.alias("record"))


def _normalize_name(name: Column) -> Column:
    """Drop nicknames, put the given name first and collapse whitespace: `Lee, Ann "Annie"` becomes `ann lee`."""
    without_nickname = F.regexp_replace(name, '"[^"]*"', " ")
    return F.array_join(
        words(F.regexp_replace(without_nickname, r"(?s)\A([^,]*),(.*)", "$2 $1")), " "
    )


def _build_match_features(left: Column, right: Column) -> Column:
    """Build the binary feature vector for a pair of records. Null comparisons are encoded as 0.

    Unrelated people can share a name and housemates can share contact details, so each is a weak signal
    alone. A linear model cannot learn their interaction, so it is added as an explicit feature.
    """
    matches = {name: left[name] == right[name] for name in _MATCH_FIELDS}
    shares_contact = matches["email"] | matches["phone"] | matches["postcode"]
    distance = F.levenshtein(
        left["customer_name"], right["customer_name"], _MAX_EDIT_DISTANCE
    )
    flags = [
        *matches.values(),
        distance > 0,
        distance < 0,
        shares_contact,
        matches["customer_name"] & shares_contact,
    ]
    return array_to_vector(
        F.array(*[F.when(flag, 1.0).otherwise(0.0) for flag in flags])
    )
