"""Release-note trends: category shares, monthly volume, trailing windows and feature lifecycles."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.dates import (
    MONTH_STEPS,
    calendar_months_between,
    format_date_label,
    trailing_months,
)
from smeltwork.functions.stages import (
    BETA,
    DEPRECATED,
    GENERALLY_AVAILABLE,
    PREVIEW,
    stage_label,
)
from smeltwork.operators.classify import KeywordRules
from smeltwork.operators.cleanse import filter_without_pushdown
from smeltwork.operators.metrics import (
    category_counts,
    category_share,
    monthly_counts,
    row_counts,
)
from smeltwork.releases.feed import ARCHIVE_ORDER, WINDOW_MONTHS

# If a title matches several stages, the latest stage takes precedence.
LIFECYCLE_STAGES = {
    "deprecated": DEPRECATED,
    "ga": GENERALLY_AVAILABLE,
    "preview": PREVIEW,
    "beta": BETA,
}


def site_category_shares(notes: DataFrame, rules: KeywordRules) -> DataFrame:
    """Return ranked note counts per site and category, with percentages and chart labels."""
    counts = category_counts(
        rules.classify(notes, "title"), ["site_id"], "category", ARCHIVE_ORDER
    )
    return category_share(counts, ["site_id"], "category")


def site_monthly_counts(
    notes: DataFrame, sites: DataFrame, as_of: date, months: int
) -> DataFrame:
    """Count notes per month for each site in `sites` over the trailing `months`, including empty months."""
    month = F.col("month_start")
    return monthly_counts(
        notes, ["site_id"], "month_start", trailing_months(as_of, months), sites
    ).select(
        "site_id",
        month,
        format_date_label(month, "month").alias("month_label"),
        format_date_label(month, "short_month").alias("short_label"),
        "n",
    )


def trailing_window_counts(
    notes: DataFrame, rules: KeywordRules, months: int = WINDOW_MONTHS
) -> DataFrame:
    """Return the digest's category counts as of each historical date, for both calendar-month and 30-day steps.

    Notes are pre-aggregated by month so that the calendar join does not fan out individual notes.
    """
    classified_notes = rules.classify(notes, "title").withColumn(
        "month", F.trunc("month_start", "month")
    )
    days = F.sequence(F.min("month_start"), F.last_day(F.max("month_start")))
    windows = F.array(
        *[trailing_months(F.col("as_of"), months, step) for step in MONTH_STEPS]
    )
    calendar = (
        notes.agg(F.explode(days).alias("as_of"))
        .select(
            "as_of",
            F.explode(F.map_from_arrays(F.lit(list(MONTH_STEPS)), windows)).alias(
                "step", "months"
            ),
        )
        .select("as_of", "step", F.explode("months").alias("month"))
    )
    counts = row_counts(classified_notes, ["month", "category"])
    return (
        calendar.join(counts, "month")
        .groupBy("as_of", "step", "category")
        .agg(F.sum("n").alias("n"))
    )


def feature_lifecycles(notes: DataFrame) -> DataFrame:
    """Return the first month of each stage and the months to general availability, per site and feature.

    The feature name is the lowercase title up to the first ` is ` or ` (`.
    """
    text = F.col("text")
    normalized_notes = notes.withColumn(
        "text", F.trim(F.regexp_replace(F.lower("title"), "  +", " "))
    )
    notes_with_stage = filter_without_pushdown(
        normalized_notes.withColumn("stage", stage_label(text, LIFECYCLE_STAGES)),
        F.isnotnull("stage"),
    )
    feature = F.split(text, r" (?:is |\()", 2)[0].alias("feature")
    first_stage_months = [
        F.min(F.when(F.col("stage") == stage, F.col("month_start"))).alias(
            f"{stage}_month"
        )
        for stage in reversed(LIFECYCLE_STAGES)
    ]
    months_to_ga = calendar_months_between(
        F.least("beta_month", "preview_month"), F.col("ga_month")
    )
    features = notes_with_stage.groupBy("site_id", feature).agg(
        F.count_distinct("note_id").alias("notes"), *first_stage_months
    )
    return features.withColumn("months_to_ga", months_to_ga)
