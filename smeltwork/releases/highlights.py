"""Rank updates and select highlights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.dates import shorten_date_text
from smeltwork.functions.stages import (
    BETA,
    DEPRECATED,
    GENERALLY_AVAILABLE,
    stage_label,
    stage_priority,
)
from smeltwork.functions.text import ellipsize
from smeltwork.operators.classify import KeywordRules
from smeltwork.operators.cleanse import filter_without_pushdown
from smeltwork.operators.metrics import row_counts
from smeltwork.operators.ranking import (
    backfill_selection,
    diverse_top_k,
    top_k,
    top_n_per_group,
)
from smeltwork.releases.feed import ARCHIVE_ORDER

HIGHLIGHT_COUNT = 5
POSTER_TITLE_WIDTH = 80

# Sort keys, highest priority first. Callers append the feed order as a tiebreaker.
PRIORITY_ORDER = ("priority", "category")

# Stages reported in the weekly summary. Deprecation takes precedence over any other stage in the title.
SUMMARY_STAGES = {"Deprecation": DEPRECATED, "GA": GENERALLY_AVAILABLE, "Beta": BETA}

_ARCHIVE_RANKING = (*PRIORITY_ORDER, *ARCHIVE_ORDER)


def with_priority(updates: DataFrame) -> DataFrame:
    """Add a `priority` column based on the release stage in the title; 0 is the highest priority."""
    return updates.withColumn("priority", stage_priority(F.col("title")))


def poster_highlights(
    notes: DataFrame, rules: KeywordRules, k: int = HIGHLIGHT_COUNT
) -> DataFrame:
    """Return the top `k` notes across all sites, with titles and dates shortened to fit a poster."""
    return top_k(
        with_priority(rules.classify(notes, "title")), _ARCHIVE_RANKING, k
    ).select(
        "rank",
        "note_id",
        "site_id",
        *PRIORITY_ORDER,
        ellipsize(F.col("title"), POSTER_TITLE_WIDTH).alias("short_title"),
        shorten_date_text(F.col("date_text")).alias("short_date"),
    )


def diverse_highlights(
    notes: DataFrame, rules: KeywordRules, k: int = HIGHLIGHT_COUNT
) -> DataFrame:
    """Select up to `k` highlights per site, covering every category before repeating any."""
    highlights = diverse_top_k(
        _dedup_and_prioritize(notes, rules),
        ["site_id"],
        "category",
        _ARCHIVE_RANKING,
        k,
    )
    return highlights.select(
        "site_id", "rank", "note_id", "category", "priority", "is_leader"
    )


def editor_highlights(
    notes: DataFrame, rules: KeywordRules, k: int = HIGHLIGHT_COUNT
) -> DataFrame:
    """Return all editor picks for each site, backfilled to `k` with its top-ranked remaining notes."""
    candidates = _dedup_and_prioritize(notes, rules, "editor_pick")
    highlights = backfill_selection(
        candidates, ["site_id"], F.col("editor_pick"), _ARCHIVE_RANKING, k
    )
    return highlights.select(
        "site_id",
        F.col("rank").cast("int"),
        "note_id",
        "origin",
        "category",
        "priority",
    )


def stage_highlights(
    updates: DataFrame,
    position_col: str,
    passthrough_cols: Sequence[str] = (),
    n: int = HIGHLIGHT_COUNT,
) -> DataFrame:
    """Return the latest `n` updates per site and release `stage`, with `stage_count` and `passthrough_cols`.

    `position_col` holds an update's position on its page. Pages list the newest first, so lower is more recent.
    """
    group_cols = ["site_id", "stage"]
    stage = stage_label(F.col("title"), SUMMARY_STAGES).alias("stage")
    stage_updates = updates.select(
        "site_id", stage, "month_start", position_col, "title", *passthrough_cols
    )
    stage_updates = filter_without_pushdown(
        stage_updates, F.isnotnull("stage")
    ).distinct()
    latest_updates = top_n_per_group(
        stage_updates, group_cols, [F.desc("month_start"), position_col], n, "item_rank"
    )
    return latest_updates.join(
        row_counts(stage_updates, group_cols, "stage_count"), group_cols
    ).select(
        *group_cols,
        "stage_count",
        "item_rank",
        position_col,
        "title",
        *passthrough_cols,
    )


def _dedup_and_prioritize(
    notes: DataFrame, rules: KeywordRules, *passthrough_cols: str
) -> DataFrame:
    """Classify, prioritize and deduplicate notes. Titles are processed first to keep them out of the shuffle."""
    return (
        with_priority(rules.classify(notes, "title"))
        .select("site_id", *_ARCHIVE_RANKING, *passthrough_cols)
        .distinct()
    )
