"""Audit the fetch log for missed announcements and resolve redirects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.numbers import percentage
from smeltwork.operators.dedup import dedup_latest
from smeltwork.operators.graph import follow_chains
from smeltwork.operators.sections import ANNOUNCEMENTS
from smeltwork.releases.feed import FETCH_ORDER, PAGE_KEY
from smeltwork.sources.scratch import materialize
from smeltwork.sources.web import HTTP_OK


def audit_fetch_yield(fetches: DataFrame) -> DataFrame:
    """Report fetch outcomes and the share of headings extracted as sections for each page.

    Failed fetches and skipped headings both silently drop updates from the digest.
    """
    is_ok = F.col("status") == HTTP_OK
    html = F.coalesce(F.when(is_ok, F.col("html")), F.lit(""))
    fetch_stats = fetches.select(
        *PAGE_KEY,
        "status",
        ANNOUNCEMENTS.heading_count(html).alias("page_headings"),
        ANNOUNCEMENTS.section_count(html).alias("page_sections"),
    )
    ok_count = F.count_if(is_ok)
    redirect_count = F.count_if(_is_redirect())
    heading_count = F.sum("page_headings")
    section_count = F.sum("page_sections")
    return fetch_stats.groupBy(*PAGE_KEY).agg(
        F.count("*").alias("fetches"),
        ok_count.alias("ok_fetches"),
        redirect_count.alias("redirects"),
        (F.count("*") - ok_count - redirect_count).alias("failures"),
        heading_count.alias("headings"),
        section_count.alias("sections"),
        F.count_if(is_ok & (F.col("page_sections") == 0)).alias("empty_pages"),
        percentage(section_count, heading_count, scale=None).alias("yield_pct"),
    )


def resolve_redirects(fetches: DataFrame) -> DataFrame:
    """Resolve each redirecting URL to its final target, using the latest response per URL.

    The `outcome` is `resolved`, `unknown` (the chain ends at a URL that was never fetched), or `loop`.
    """
    responses = fetches.select("url", *FETCH_ORDER, "status", "redirect_url")
    latest_responses = materialize(
        dedup_latest(responses, ["url"], FETCH_ORDER).drop(*FETCH_ORDER)
    )
    redirect_edges = latest_responses.filter(
        _is_redirect() & F.col("redirect_url").isNotNull()
    ).select("url", "redirect_url")
    target_statuses = latest_responses.select(
        F.col("url").alias("target"), "status", F.lit(True).alias("fetched")
    )
    outcome = (
        F.when(F.col("hops").isNull(), "loop")
        .when(F.col("fetched"), "resolved")
        .otherwise("unknown")
    )
    return (
        follow_chains(redirect_edges)
        .join(target_statuses, "target", "left")
        .select(
            F.col("node").alias("url"),
            outcome.alias("outcome"),
            F.col("target").alias("final_url"),
            F.col("hops").cast("int"),
            F.col("status").alias("final_status"),
        )
    )


def _is_redirect() -> Column:
    return F.col("status").between(300, 399)
