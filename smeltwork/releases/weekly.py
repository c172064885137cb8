"""Compute the visible and newly reported updates for a series of weekly digest runs.

All runs are computed together, so each fetch is parsed once even if several runs use it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltwork.functions.dates import calendar_months_between
from smeltwork.operators.classify import KeywordRules
from smeltwork.operators.cleanse import union_batches
from smeltwork.operators.dedup import dedup_earliest, dedup_latest
from smeltwork.operators.skew import hint_hash_join
from smeltwork.releases.feed import (
    ANNOUNCEMENT_KEY,
    FEED_ORDER,
    FETCH_ORDER,
    PAGE_KEY,
    WINDOW_MONTHS,
    extract_fetched_sections,
)
from smeltwork.releases.highlights import PRIORITY_ORDER, with_priority
from smeltwork.sources.web import HTTP_OK

_REPORT_KEYS = ("run_date", "site_id")


def select_latest_fetches_per_run(
    fetches: DataFrame, run_dates: Sequence[date], months: int = WINDOW_MONTHS
) -> DataFrame:
    """Return each page's latest fetch as of each run, without its body and with the `run_dates` that use it."""

    def is_visible_on(run_date: Column) -> Column:
        age_months = calendar_months_between(F.col("month_start"), run_date)
        return (run_date >= F.col("fetched_at").cast("date")) & age_months.between(
            0, months - 1
        )

    eligible_runs = F.filter(
        F.lit(sorted(run_dates)).cast("array<date>"), is_visible_on
    )
    fetch_metadata = fetches.select(
        *PAGE_KEY, *FETCH_ORDER, "status", F.get(eligible_runs, 0).alias("first_run")
    ).dropna(subset="first_run")
    replaced_on = F.lead("first_run").over(
        Window.partitionBy(*PAGE_KEY).orderBy("first_run")
    )
    return (
        dedup_latest(fetch_metadata, [*PAGE_KEY, "first_run"], FETCH_ORDER)
        .withColumn("replaced_on", F.coalesce(replaced_on, F.lit(date.max)))
        .select(
            *PAGE_KEY,
            "fetch_id",
            "status",
            F.filter(
                eligible_runs, lambda run_date: run_date < F.col("replaced_on")
            ).alias("run_dates")
        )
    )


def extract_classified_updates(
    fetches: DataFrame, pages: DataFrame, rules: KeywordRules
) -> DataFrame:
    """Extract and classify updates for the `pages` from `select_latest_fetches_per_run`, keeping their `run_dates`."""
    selected_fetches = fetches.join(
        hint_hash_join(pages.select("fetch_id", "run_dates")), "fetch_id"
    )
    sections = extract_fetched_sections(
        selected_fetches, *PAGE_KEY, "run_dates"
    ).select(*ANNOUNCEMENT_KEY, "section_pos", "title", "run_dates")
    return with_priority(rules.classify(sections, "title"))


def get_first_reported_updates(updates: DataFrame) -> DataFrame:
    """Return each announcement as first reported, with the date of that run as `surfaced_on`."""
    dated_updates = updates.withColumn("surfaced_on", F.col("run_dates")[0]).drop(
        "run_dates"
    )
    return dedup_earliest(
        dated_updates, ANNOUNCEMENT_KEY, ["surfaced_on", "section_pos"]
    )


def weekly_reports(
    pages: DataFrame, updates: DataFrame, first_reported: DataFrame
) -> DataFrame:
    """Return page, update and new-announcement counts per run and site, with the top category and titles."""
    run_date = F.explode("run_dates").alias("run_date")
    is_new = F.col("run_date") == F.col("surfaced_on")
    ranking_key = F.struct(*PRIORITY_ORDER, *FEED_ORDER, "title")
    first_occurrences = first_reported.select(
        *ANNOUNCEMENT_KEY, "surfaced_on", F.col("section_pos").alias("first_pos")
    )
    category_stats = (
        updates.join(first_occurrences, list(ANNOUNCEMENT_KEY))
        .withColumn("run_date", run_date)
        .groupBy(*_REPORT_KEYS, "category")
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_new & (F.col("section_pos") == F.col("first_pos"))).alias(
                "new"
            ),
            F.min(F.struct(*FEED_ORDER)).alias("first"),
            F.min(ranking_key).alias("top"),
            F.min(F.when(is_new, ranking_key)).alias("top_new"),
        )
    )
    fetch_outcomes = pages.select(
        run_date, "site_id", F.col("status").eqNullSafe(HTTP_OK).alias("is_ok")
    )
    return (
        union_batches(fetch_outcomes, category_stats)
        .groupBy(*_REPORT_KEYS)
        .agg(
            F.count("is_ok").cast("int").alias("pages"),
            F.count_if(~F.col("is_ok")).cast("int").alias("failed_pages"),
            F.zeroifnull(F.sum("n")).alias("total_updates"),
            F.zeroifnull(F.sum("new")).alias("new_updates"),
            F.min_by(
                "category", F.when(F.isnotnull("n"), F.struct(-F.col("n"), "first"))
            ).alias("top_category"),
            F.min("top")["title"].alias("top_title"),
            F.min("top_new")["title"].alias("top_new_title"),
        )
    )
