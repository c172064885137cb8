"""Transform stored page fetches into update records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.dates import format_date_label, trailing_months
from smeltwork.functions.urls import section_url
from smeltwork.operators.classify import KeywordRules
from smeltwork.operators.cleanse import union_batches
from smeltwork.operators.dedup import dedup_latest_wide
from smeltwork.operators.sections import extract_sections
from smeltwork.sources.web import HTTP_OK

WINDOW_MONTHS = 3

PAGE_KEY = ("site_id", "month_start")
ANNOUNCEMENT_KEY = (*PAGE_KEY, "anchor")
FETCH_ORDER = ("fetched_at", "fetch_id")

# Sort keys that put a site's updates in reading order, for fetched pages and the archive respectively.
FEED_ORDER = ("month_start", "section_pos")
ARCHIVE_ORDER = ("month_start", "note_id")

_TEXT_COLUMNS = ("title", "date_text", "description")


def extract_fetched_sections(fetches: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract dated announcements from every successful fetch, retaining `passthrough_cols`."""
    return extract_sections(
        fetches.filter(F.col("status") == HTTP_OK).select(*passthrough_cols, "html")
    )


def filter_trailing_months(
    fetches: DataFrame, as_of: date, months: int = WINDOW_MONTHS
) -> DataFrame:
    """Filter fetches to pages for the trailing calendar months. The predicate is pushed down to the scan."""
    month_starts = trailing_months(as_of, months)
    return fetches.filter(
        F.col("month_start").isin([month_starts[i] for i in range(months)])
    )


def updates_feed(
    fetches: DataFrame, rules: KeywordRules, as_of: date, months: int = WINDOW_MONTHS
) -> DataFrame:
    """Return classified updates for the trailing months, using the latest fetch of each page.

    A page whose latest fetch failed yields no rows, because an older fetch might contain withdrawn announcements.
    """
    updates = rules.classify(
        _latest_sections(filter_trailing_months(fetches, as_of, months)), "title"
    )
    month_name = format_date_label(F.col("month_start"), "month_name").alias(
        "month_name"
    )
    return updates.select(
        *PAGE_KEY, "section_pos", *_TEXT_COLUMNS, "category", month_name, "url"
    )


def combined_updates(archive: DataFrame, fetches: DataFrame) -> DataFrame:
    """Union archived notes with sections from each page's latest successful fetch; `batch` identifies the source."""
    archived = archive.select(
        F.lit("archive").alias("batch"), *PAGE_KEY, "note_id", *_TEXT_COLUMNS, "url"
    )
    fetched = _latest_sections(fetches.filter(F.col("status") == HTTP_OK)).withColumn(
        "batch", F.lit("fetched")
    )
    return union_batches(archived, fetched).select(
        "batch", *PAGE_KEY, "note_id", "section_pos", *_TEXT_COLUMNS, "url"
    )


def _latest_sections(fetches: DataFrame) -> DataFrame:
    latest_fetches = dedup_latest_wide(
        fetches.select(*PAGE_KEY, *FETCH_ORDER, "url", "status", "html"),
        PAGE_KEY,
        FETCH_ORDER,
    )
    return extract_fetched_sections(latest_fetches, *PAGE_KEY, "url").withColumn(
        "url", section_url(F.col("url"), F.col("anchor"))
    )
