"""Shared helpers for supervised models: time-based splits, term features and logistic regression with a fallback."""

import operator
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.text import WORD_PATTERN
from smeltwork.sources.scratch import materialize

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

_NUM_TERM_FEATURES = 1 << 18

# Added to every note, so even notes with empty text have at least one term.
_BIAS_TERM = "_"


@dataclass(frozen=True)
class TrainingResult:
    """Predictions for every row, plus `quality` metrics on the test split (None when there are no test rows)."""

    rows: DataFrame
    quality: dict[str, float | None]


def assign_split(label: Column, is_before_cutoff: Column) -> Column:
    """Assign labelled rows to `train` before the cutoff and `test` otherwise. Null labels go to `unlabelled`."""
    return (
        F.when(label.isNull(), UNLABELLED)
        .when(is_before_cutoff, TRAIN)
        .otherwise(TEST)
        .alias("split")
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(F.col("split") == split)


def extract_note_terms() -> Column:
    """Tokenize a note's title and description. Title terms are upper-cased so they get separate weights."""
    text = F.concat_ws(" ", F.lit(_BIAS_TERM), F.upper("title"), F.lower("description"))
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("terms")


def with_term_features(df: DataFrame) -> DataFrame:
    """Add a binary `features` vector from `terms`. Feature hashing covers every term without a vocabulary."""
    return HashingTF(
        numFeatures=_NUM_TERM_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="features",
    ).transform(df)


def with_probability(
    df: DataFrame, label_col: str, output_col: str, prior_strength: float
) -> DataFrame:
    """Add the probability that the boolean `label_col` is true, using logistic regression on `features` in [0, 1].

    The model is fitted on the training split only, with an L2 penalty of `prior_strength` divided by its row
    count. If that split has fewer than two classes, every row gets the Laplace-smoothed positive rate.
    """
    train_df = materialize(
        filter_split(df, TRAIN).select(
            "features", F.col(label_col).cast("double").alias("label")
        )
    )
    total, positives = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, total):
        return df.withColumn(output_col, F.lit((positives + 1) / (total + 2)))
    estimator = LogisticRegression(
        regParam=prior_strength / total, standardization=False, maxIter=40, tol=1e-4
    )
    model = estimator.fit(train_df)

    # Send only the coefficients to the executors. The model references the SparkSession, which can no longer
    # be serialized once any of its jobs has used an `Observation`.
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients, inputCol="features", outputCol="weighted"
    )
    log_odds = F.aggregate(
        F.unwrap_udt("weighted")["values"], F.lit(model.intercept), operator.add
    )
    return scaler.transform(df).select(
        *df.columns, (1 / (1 + F.exp(-log_odds))).alias(output_col)
    )
