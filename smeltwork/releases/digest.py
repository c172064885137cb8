"""Build per-site digests of recent updates, as template rows or a Markdown summary.

Both formats scan the feed several times, so pass in the materialized updates table.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.dates import (
    DATE_FORMS,
    format_date_label,
    parse_date_text,
    period_label,
    trailing_months,
)
from smeltwork.operators.cleanse import union_batches
from smeltwork.operators.metrics import category_counts, category_share
from smeltwork.operators.ranking import diverse_top_k, top_n_per_group
from smeltwork.releases.feed import FEED_ORDER, WINDOW_MONTHS
from smeltwork.releases.highlights import (
    HIGHLIGHT_COUNT,
    PRIORITY_ORDER,
    stage_highlights,
    with_priority,
)
from smeltwork.releases.listings import ITEMS_PER_CATEGORY

_SITE_KEY = ["site_id"]
_STAGE_HEADINGS = {
    "GA": "Now generally available",
    "Beta": "In beta",
    "Deprecation": "Being deprecated",
}
_TITLES_PER_STAGE = 3


def digest_rows(
    updates: DataFrame, as_of: date, months: int = WINDOW_MONTHS
) -> DataFrame:
    """Return the digest as `(site_id, section, rank, label, n)` rows for every site with updates.

    | section     | label                             | n                  |
    | `total`     | reporting period                  | update count       |
    | `category`  | each category, largest first      | update count       |
    | `month`     | each month, oldest first          | update count, or 0 |
    | `item`      | first titles in each category     | category rank      |
    | `highlight` | titles of the top-ranked updates  | update priority    |
    """
    month_starts = trailing_months(as_of, months)
    group_cols = [*_SITE_KEY, "category"]
    monthly_counts = F.array(
        *[F.count_if(F.col("month_start") == month_starts[i]) for i in range(months)]
    )
    counts = updates.groupBy(*group_cols).agg(
        F.count("*").alias("n"), monthly_counts.alias("by_month")
    )
    top_items = _collect_top_updates(
        updates, group_cols, FEED_ORDER, ITEMS_PER_CATEGORY, "items"
    )
    category_struct = F.struct(
        (-F.col("n")).alias("order"), "items", "category", "n", "by_month"
    )
    site_digests = (
        counts.join(top_items, group_cols)
        .groupBy(*_SITE_KEY)
        .agg(
            F.sort_array(F.collect_list(category_struct)).alias("categories"),
            F.sum("n").alias("n"),
            F.array(*[F.sum(F.col("by_month")[i]) for i in range(months)]).alias(
                "by_month"
            ),
        )
        .join(
            _collect_top_updates(
                with_priority(updates),
                _SITE_KEY,
                [*PRIORITY_ORDER, *FEED_ORDER],
                HIGHLIGHT_COUNT,
                "highlights",
            ),
            _SITE_KEY,
        )
    )

    def build_item_entries(category: Column, index: Column) -> Column:
        return F.transform(
            category["items"], lambda item: _digest_entry(item["title"], index + 1)
        )

    sections = {
        "total": F.array(_digest_entry(period_label(month_starts), F.col("n"))),
        "category": F.transform(
            "categories",
            lambda category: _digest_entry(category["category"], category["n"]),
        ),
        "month": F.zip_with(
            month_starts,
            "by_month",
            lambda month, n: _digest_entry(format_date_label(month, "month"), n),
        ),
        "item": F.flatten(F.transform("categories", build_item_entries)),
        "highlight": F.transform(
            "highlights",
            lambda update: _digest_entry(update["title"], update["priority"]),
        ),
    }
    section_map = F.create_map(
        *[expr for name, entries in sections.items() for expr in (F.lit(name), entries)]
    )
    return (
        site_digests.select(
            *_SITE_KEY, F.explode(section_map).alias("section", "lines")
        )
        .select(*_SITE_KEY, "section", F.posexplode("lines").alias("place", "line"))
        .select(*_SITE_KEY, "section", (F.col("place") + 1).alias("rank"), "line.*")
    )


def _collect_top_updates(
    updates: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Collect the top `n` updates per group into a sorted array of structs holding `order_cols` and the title."""
    top_updates = top_n_per_group(updates, group_cols, order_cols, n)
    return top_updates.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct(*order_cols, "title"))).alias(output_col)
    )


def _digest_entry(label: Column, n: Column) -> Column:
    return F.struct(label.alias("label"), n.cast("bigint").alias("n"))


def written_summary(
    updates: DataFrame,
    as_of: date,
    months: int = WINDOW_MONTHS,
    sites: DataFrame | None = None,
    report_url: str | None = None,
) -> DataFrame:
    """Build a ready-to-post Markdown `summary` per site for the week ending on `as_of`.

    Each summary has an opening line with the `site_name` from `sites`, highlights from as many categories as
    possible, a category breakdown, updates by release stage and a link to the full report. The link is
    `report_url` with `{site_id}` and `{week}` substituted, and defaults to the site's latest page. All
    figures and titles come directly from the feed.
    """
    paragraphs = union_batches(
        _opening_sentence(updates, as_of, months).withColumn("place", F.lit(0)),
        _highlight_list(updates).withColumn("place", F.lit(1)),
        _category_sentence(updates).withColumn("place", F.lit(2)),
        _stage_sentences(updates).withColumn("place", 2 + F.col("place")),
    )
    summaries = paragraphs.groupBy(*_SITE_KEY).agg(
        *[
            F.max(col_name).alias(col_name)
            for col_name in ("updates", "new_this_week", "newest_page")
        ],
        _ordered_string_agg(F.col("text"), "place", "\n\n").alias("body"),
    )
    site_name = F.format_string("Site %d", "site_id")
    report_link = F.col("newest_page")
    if sites is not None:
        summaries = summaries.join(
            sites.select(*_SITE_KEY, "site_name"), _SITE_KEY, "left"
        )
        site_name = F.coalesce("site_name", site_name)
    if report_url:
        report_link = F.replace(
            F.lit(report_url.replace("{week}", str(as_of))),
            F.lit("{site_id}"),
            F.col("site_id"),
        )
    summary = F.format_string(
        "**%s**: %s\n\n[Full report](%s)", site_name, "body", report_link
    )
    return summaries.select(
        *_SITE_KEY,
        F.lit(as_of).alias("week_ending"),
        "updates",
        "new_this_week",
        summary.alias("summary"),
    )


def _opening_sentence(updates: DataFrame, as_of: date, months: int) -> DataFrame:
    published_on = parse_date_text(F.col("date_text"), DATE_FORMS)
    counts = updates.groupBy(*_SITE_KEY).agg(
        F.count("*").alias("updates"),
        F.count_if(published_on.between(as_of - timedelta(days=6), as_of)).alias(
            "new_this_week"
        ),
        F.substring_index(F.max_by("url", "month_start"), "#", 1).alias("newest_page"),
    )
    text = F.format_string(
        "%s brought %d update%s, %d of them in the week to %s.",
        period_label(trailing_months(as_of, months)),
        "updates",
        F.when(F.col("updates") == 1, "").otherwise("s"),
        "new_this_week",
        format_date_label(F.lit(as_of), "day"),
    )
    return counts.withColumn("text", text)


def _highlight_list(updates: DataFrame) -> DataFrame:
    highlights = diverse_top_k(
        with_priority(updates),
        _SITE_KEY,
        "category",
        [*PRIORITY_ORDER, *FEED_ORDER],
        HIGHLIGHT_COUNT,
    )
    link_text = F.regexp_replace("title", r"[\[\]]", r"\\$0")
    line = F.format_string("%d. [%s](%s), %s", "rank", link_text, "url", "category")
    return highlights.groupBy(*_SITE_KEY).agg(
        F.concat(F.lit("Highlights:\n"), _ordered_string_agg(line, "rank", "\n")).alias(
            "text"
        )
    )


def _category_sentence(updates: DataFrame) -> DataFrame:
    shares = category_share(
        category_counts(updates, _SITE_KEY, "category", FEED_ORDER),
        _SITE_KEY,
        "category",
    )
    share_text = F.format_string("%s %d (%d%%)", "category", "n", "share_pct")
    return shares.groupBy(*_SITE_KEY).agg(
        F.format_string(
            "By category: %s.", _ordered_string_agg(share_text, "rank", ", ")
        ).alias("text")
    )


def _stage_sentences(updates: DataFrame) -> DataFrame:
    latest_updates = stage_highlights(updates, "section_pos", n=_TITLES_PER_STAGE)
    stage_index = F.array_position(F.lit(list(_STAGE_HEADINGS)), F.col("stage")).cast(
        "int"
    )
    omitted_count = F.col("stage_count") - _TITLES_PER_STAGE
    text = F.format_string(
        "%s (%d): %s%s.",
        F.element_at(F.lit(list(_STAGE_HEADINGS.values())), stage_index),
        "stage_count",
        _ordered_string_agg(F.col("title"), "item_rank", "; "),
        F.when(
            omitted_count > 0, F.format_string("; and %d more", omitted_count)
        ).otherwise(""),
    )
    sentences = latest_updates.groupBy(*_SITE_KEY, "stage", "stage_count").agg(
        text.alias("text")
    )
    return sentences.select(*_SITE_KEY, stage_index.alias("place"), "text")


def _ordered_string_agg(text: Column, order_col: str, separator: str) -> Column:
    """Concatenate a group's `text` values, sorted by `order_col`. Intended for small groups."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text.alias("text"))))["text"],
        separator,
    )
