"""Build labelled, dated, numbered, nested and one-page listings of archived notes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.columns import first_match
from smeltwork.functions.dates import (
    DATE_FORMS,
    format_date_label,
    parse_date_text,
    shorten_date_text,
)
from smeltwork.functions.text import ellipsize
from smeltwork.operators.classify import DEFAULT_CATEGORY, KeywordRules
from smeltwork.operators.metrics import (
    category_counts,
    group_items,
    group_items_in_parts,
)
from smeltwork.operators.ordering import with_global_row_number
from smeltwork.operators.ranking import groups_within_budget, top_n_per_group
from smeltwork.releases.feed import ARCHIVE_ORDER, PAGE_KEY
from smeltwork.releases.highlights import with_priority

ITEMS_PER_CATEGORY = 6
LISTING_TITLE_WIDTH = 95

# One-page layout dimensions, in thousandths of the page height: a category header with margins, one
# line of text, and the vertical offset beyond which no new category starts.
HEADER_HEIGHT = 60
LINE_HEIGHT = 28
PAGE_HEIGHT_BUDGET = 930


def labelled_notes(notes: DataFrame, rules: KeywordRules) -> DataFrame:
    """Return deduplicated notes with their category, matched keyword, whole-word category and priority."""
    titles = notes.select("note_id", "title").distinct()
    category = F.coalesce("rule.category", F.lit(DEFAULT_CATEGORY)).alias("category")
    labelled = rules.with_rule(titles, "title", "rule").select(
        "note_id", "title", category, "rule.keyword"
    )
    labelled = with_priority(
        rules.classify(labelled, "title", "whole_word_category", whole_word=True)
    )
    return labelled.drop("title")


def parse_note_dates(notes: DataFrame) -> DataFrame:
    """Return deduplicated notes with the parsed date, its format, and a flag for dates outside the page's month."""
    date_text = F.trim("date_text")
    parsed = notes.withColumns(
        {fmt: parse_date_text(date_text, [fmt]) for fmt in DATE_FORMS}
    )
    published_on = F.coalesce(*DATE_FORMS)
    format_cases = [(F.col(fmt).isNotNull(), fmt) for fmt in DATE_FORMS]
    return parsed.select(
        "note_id",
        published_on.alias("published_on"),
        first_match([*format_cases, (date_text != "", "unreadable")], "missing").alias(
            "date_form"
        ),
        (F.trunc(published_on, "month") != F.trunc("month_start", "month")).alias(
            "outside_month"
        ),
    ).distinct()


def detail_listing(notes: DataFrame, rules: KeywordRules) -> DataFrame:
    """Number all notes from 1 by parsed publication date, descending with nulls last."""
    parsed = notes.select(
        *ARCHIVE_ORDER,
        "title",
        "date_text",
        parse_date_text(F.col("date_text")).alias("published_on"),
    )
    numbered = with_global_row_number(
        parsed, [F.desc_nulls_last("published_on"), *ARCHIVE_ORDER], "row_no"
    )
    return rules.classify(numbered, "title").select(
        "row_no",
        "note_id",
        "date_text",
        "published_on",
        "category",
        "title",
        format_date_label(F.col("month_start"), "month_name").alias("month_name"),
    )


def page_groups(
    notes: DataFrame, rules: KeywordRules, limit: int | None = None
) -> DataFrame:
    """Nest each monthly page's notes by category for a report template, ranking the largest group first."""
    item_cols = ["note_id", "title", "date_text"]
    groups = group_items(
        rules.classify(notes, "title"),
        PAGE_KEY,
        "category",
        item_cols,
        "updates",
        limit,
    )
    return groups.select(
        *PAGE_KEY, "category", "n", F.col("rank").alias("group_rank"), "updates"
    )


def category_pages(
    notes: DataFrame, rules: KeywordRules, page_size: int = 50
) -> DataFrame:
    """Paginate each site's archive by category in feed order, so each page fits in a task at any archive size."""
    item_cols = [*ARCHIVE_ORDER, "title"]
    return group_items_in_parts(
        rules.classify(notes, "title"),
        ["site_id", "category"],
        item_cols,
        "updates",
        page_size,
    )


def one_pager_listing(
    notes: DataFrame, rules: KeywordRules, height_budget: int = PAGE_HEIGHT_BUDGET
) -> DataFrame:
    """Return the largest categories that fit on each site's one-page summary, with the first notes in each."""
    classified = rules.classify(notes, "title")
    group_cols = ["site_id", "category"]
    category_size = F.col("n")

    # A truncated category needs one extra line to show the number of omitted notes.
    category_height = HEADER_HEIGHT + LINE_HEIGHT * F.least(
        category_size, F.lit(ITEMS_PER_CATEGORY + 1)
    )
    counts = category_counts(classified, ["site_id"], "category", ARCHIVE_ORDER)
    selected_categories = groups_within_budget(
        counts, ["site_id"], category_height, ["rank"], height_budget
    )
    top_items = top_n_per_group(
        classified, group_cols, ARCHIVE_ORDER, ITEMS_PER_CATEGORY, "item_rank"
    )
    return top_items.join(selected_categories, group_cols).select(
        *group_cols,
        F.col("rank").alias("category_rank"),
        category_size.alias("category_size"),
        "item_rank",
        "note_id",
        ellipsize(F.col("title"), LISTING_TITLE_WIDTH).alias("short_title"),
        shorten_date_text(F.col("date_text"), keep_commas=False).alias("short_date"),
        F.greatest(category_size - ITEMS_PER_CATEGORY, F.lit(0)).alias("more_count"),
    )
