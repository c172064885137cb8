"""Release notes report queries over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltwork.defaults import ARCHIVE_END
from smeltwork.operators import sections
from smeltwork.operators.skew import repartition_small_scan
from smeltwork.releases import feed, fetches, highlights, keywords, listings, trends
from smeltwork.releases.categories import load_rules
from smeltwork.sources.datasets import load


def _load_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "release_notes")


def extract_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dated announcements from every stored page."""
    return feed.extract_fetched_sections(
        repartition_small_scan(load(spark, data_dir, "page_fetches")), "fetch_id"
    )


def extract_page_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main headings from generic web pages, each with its first paragraph."""
    pages = load(spark, data_dir, "pages").select("page_id", "html")
    return sections.extract_sections(
        repartition_small_scan(pages), sections.HEADLINES
    ).drop("anchor", "date_text")


def fetch_yield_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed fetches and skipped headings per site and month."""
    return fetches.audit_fetch_yield(
        repartition_small_scan(load(spark, data_dir, "page_fetches"))
    )


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final URL, flagging loops and targets that were never fetched."""
    return fetches.resolve_redirects(load(spark, data_dir, "page_fetches"))


def classify_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each archived note with its category, whole-word category and priority."""
    return listings.labelled_notes(
        _load_notes(spark, data_dir), load_rules(spark, data_dir)
    )


def parse_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived note's free-text date, flagging missing, unparseable and out-of-month values."""
    return listings.parse_note_dates(_load_notes(spark, data_dir))


def detail_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all archived notes, numbered from 1 starting with the newest."""
    return listings.detail_listing(
        _load_notes(spark, data_dir), load_rules(spark, data_dir)
    )


def group_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest each monthly page's notes by category."""
    return listings.page_groups(
        _load_notes(spark, data_dir), load_rules(spark, data_dir)
    )


def category_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each site's archive by category, with 50 notes per page to bound group size."""
    return listings.category_pages(
        _load_notes(spark, data_dir), load_rules(spark, data_dir)
    )


def one_pager_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories and notes that fit on each site's one-page summary."""
    return listings.one_pager_listing(
        _load_notes(spark, data_dir), load_rules(spark, data_dir)
    )


def poster_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-priority notes in the archive."""
    return highlights.poster_highlights(
        _load_notes(spark, data_dir), load_rules(spark, data_dir)
    )


def diverse_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five highlights per site, covering as many categories as possible."""
    return highlights.diverse_highlights(
        _load_notes(spark, data_dir), load_rules(spark, data_dir)
    )


def backfill_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's editor picks, backfilled to five highlights."""
    return highlights.editor_highlights(
        _load_notes(spark, data_dir), load_rules(spark, data_dir)
    )


def stage_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's note counts and latest notes for the GA, beta and deprecation stages."""
    return highlights.stage_highlights(_load_notes(spark, data_dir), "note_id", ["url"])


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notes per site and category, with percentages and chart labels."""
    return trends.site_category_shares(
        _load_notes(spark, data_dir), load_rules(spark, data_dir)
    )


def monthly_counts(
    spark: SparkSession, data_dir: str, as_of: date = ARCHIVE_END, months: int = 24
) -> DataFrame:
    """Count notes per site and month over a trailing window, including months with no notes."""
    sites = load(spark, data_dir, "release_sites")
    return trends.site_monthly_counts(
        _load_notes(spark, data_dir), sites, as_of, months
    )


def trailing_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the digest's category counts as of each past day, using both calendar months and 30-day periods."""
    return trends.trailing_window_counts(
        _load_notes(spark, data_dir), load_rules(spark, data_dir)
    )


def feature_stage_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each feature's lifecycle through beta, general availability and deprecation."""
    return trends.feature_lifecycles(_load_notes(spark, data_dir))


def keyword_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each keyword rule matches, determines the category and is overridden."""
    return keywords.audit_rules(
        _load_notes(spark, data_dir), load_rules(spark, data_dir)
    )


def suggest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to ten new keywords that would classify the most unmatched notes."""
    return keywords.suggest_keywords(
        _load_notes(spark, data_dir), load_rules(spark, data_dir)
    )
