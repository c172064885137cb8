"""The release-notes jobs: fetch the pages, extract the updates, and publish the digest."""

import hashlib
import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.dates import trailing_months
from smeltwork.functions.urls import page_url
from smeltwork.operators.classify import KeywordRules
from smeltwork.operators.cleanse import add_snapshot_columns, union_batches
from smeltwork.operators.metrics import row_counts
from smeltwork.releases.digest import digest_rows, written_summary
from smeltwork.releases.feed import (
    ANNOUNCEMENT_KEY,
    PAGE_KEY,
    WINDOW_MONTHS,
    combined_updates,
    filter_trailing_months,
    updates_feed,
)
from smeltwork.releases.tracking import TEXT_COLUMNS, sightings, track_announcements
from smeltwork.releases.weekly import (
    get_first_reported_updates,
    select_latest_fetches_per_run,
    extract_classified_updates,
    weekly_reports,
)
from smeltwork.run import Run
from smeltwork.sources.scratch import materialize, temporary_scratch
from smeltwork.sources.tables import Namespace, DedupRule
from smeltwork.sources.web import MAX_HOPS, Fetcher, fetch_pages

logger = logging.getLogger(__name__)

PAGE_REPLIES = "page_replies"
UPDATES = "updates"
PAGE_COUNTS = "updates_per_page"
DIGEST = "updates_digest"
WEEKLY_SUMMARIES = "weekly_summaries"
COMBINED_UPDATES = "combined_updates"
TRACKED_UPDATES = "tracked_updates"
SIGHTINGS = "announcement_sightings"
WEEKLY_REPORTS = "weekly_reports"
SURFACED_UPDATES = "surfaced_updates"


def fetch_release_pages(
    sites: DataFrame,
    fetcher: Fetcher,
    namespace: Namespace,
    run: Run,
    months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Fetch each site's page for each trailing month, store the raw responses, and return this run's rows.

    Responses accumulate across runs into the fetch log format that the other jobs read, with one row per
    redirect hop. Retrying a run whose responses are already stored sends no new requests.
    """
    pages = sites.withColumn(
        "month_start", F.explode(trailing_months(run.as_of.date(), months))
    )
    urls = pages.select(
        *PAGE_KEY, page_url(F.col("base_url"), F.col("month_start")).alias("url")
    )
    responses = add_snapshot_columns(
        fetch_pages(urls, fetcher), "fetched_at", run.as_of, run_id=run.run_id
    )
    # All redirect hops of a request share a timestamp, so fetch_id has to encode their order.
    request_id = F.shiftrightunsigned(
        F.xxhash64(*PAGE_KEY, "run_id"), MAX_HOPS.bit_length()
    )
    batch = hashlib.sha256(run.run_id.encode()).hexdigest()
    namespace.append(
        PAGE_REPLIES,
        responses.withColumn("fetch_id", request_id * MAX_HOPS + F.col("hop")),
        batch=batch,
    )
    return namespace.read(PAGE_REPLIES).filter(F.col("run_id") == run.run_id)


def publish_feed(
    fetches: DataFrame,
    rules: KeywordRules,
    namespace: Namespace,
    as_of: date,
    months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Overwrite the updates table with the classified updates for the months up to `as_of`."""
    return namespace.overwrite(UPDATES, updates_feed(fetches, rules, as_of, months))


def publish_page_counts(
    fetches: DataFrame, namespace: Namespace, as_of: date, months: int = WINDOW_MONTHS
) -> int:
    """Write the feed's update count for each fetched page, including zero counts, and return the total."""
    pages = filter_trailing_months(fetches, as_of, months).select(*PAGE_KEY).distinct()
    counts = pages.join(
        row_counts(namespace.read(UPDATES), PAGE_KEY, "updates"), list(PAGE_KEY), "left"
    )
    per_page = namespace.overwrite(PAGE_COUNTS, counts.fillna({"updates": 0}))
    total, page_count = per_page.agg(
        F.coalesce(F.sum("updates"), F.lit(0)), F.count("*")
    ).first()
    logger.info(
        "found %d updates on %d pages, listed in %s", total, page_count, PAGE_COUNTS
    )
    return total


def publish_digest(
    fetches: DataFrame,
    rules: KeywordRules,
    namespace: Namespace,
    as_of: date,
    months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Publish the feed and the digest from stored pages. All digest sections use the same persisted feed."""
    feed = publish_feed(fetches, rules, namespace, as_of, months)
    return namespace.overwrite(DIGEST, digest_rows(feed, as_of, months))


def publish_weekly_summary(
    namespace: Namespace,
    as_of: date,
    months: int = WINDOW_MONTHS,
    sites: DataFrame | None = None,
    report_url: str | None = None,
) -> DataFrame:
    """Insert or replace this week's `written_summary` of the stored feed, preserving other weeks."""
    summaries = written_summary(
        namespace.read(UPDATES), as_of, months, sites, report_url
    )
    this_week = F.col("week_ending") == as_of
    if (
        namespace.exists(WEEKLY_SUMMARIES)
        and not namespace.read(WEEKLY_SUMMARIES).filter(this_week).isEmpty()
    ):
        namespace.overwrite(
            WEEKLY_SUMMARIES,
            namespace.read(WEEKLY_SUMMARIES).filter(~this_week).unionByName(summaries),
        )
    else:
        namespace.append(WEEKLY_SUMMARIES, summaries)
    return namespace.read(WEEKLY_SUMMARIES).filter(this_week)


@temporary_scratch()
def run_weekly(
    fetches: DataFrame,
    rules: KeywordRules,
    namespace: Namespace,
    first: date,
    last: date | None = None,
    months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Run the digest every seven days from `first` through `last`, and return the reports.

    Each run uses only fetches up to its run date. Each announcement is stored with the first run that reported it.
    Runs that already have stored reports are skipped, so late-arriving data does not change those reports.
    """
    in_range = F.col("run_date").between(first, last or first)
    pending_dates = {
        first + timedelta(days)
        for days in range(0, ((last or first) - first).days + 1, 7)
    }
    if namespace.exists(WEEKLY_REPORTS):
        pending_dates -= {
            day
            for (day,) in namespace.read(WEEKLY_REPORTS)
            .filter(in_range)
            .select("run_date")
            .distinct()
            .collect()
        }
    if pending_dates:
        pages = materialize(
            select_latest_fetches_per_run(fetches, sorted(pending_dates), months)
        )
        updates = materialize(extract_classified_updates(fetches, pages, rules))
        keep_earliest = DedupRule(
            ANNOUNCEMENT_KEY, least=["surfaced_on", "section_pos"]
        )
        namespace.merge(
            SURFACED_UPDATES, get_first_reported_updates(updates), keep_earliest
        )
        namespace.append(
            WEEKLY_REPORTS,
            weekly_reports(pages, updates, namespace.read(SURFACED_UPDATES)),
        )
    return namespace.read(WEEKLY_REPORTS).filter(in_range)


def publish_combined_updates(
    archive: DataFrame, fetches: DataFrame, namespace: Namespace
) -> DataFrame:
    """Write the union of archived and newly extracted updates to one table."""
    return namespace.overwrite(COMBINED_UPDATES, combined_updates(archive, fetches))


@temporary_scratch()
def merge_refetches(fetches: DataFrame, namespace: Namespace) -> None:
    """Merge a batch of fetches into the tracked announcements. Batches may arrive out of order or be replayed.

    Each observation of an announcement is stored as a fetch reference and a text hash. Pages in the batch are
    recomputed from that history, and only their announcements are upserted.
    """
    incoming = materialize(sightings(fetches))
    months = [month for (month,) in incoming.select("month_start").distinct().collect()]

    def read_affected_pages(table: str) -> DataFrame:
        return (
            namespace.read(table)
            .filter(F.col("month_start").isin(months))
            .join(incoming, list(PAGE_KEY), "left_semi")
        )

    namespace.append(SIGHTINGS, incoming.drop(*TEXT_COLUMNS))
    texts = incoming
    if namespace.exists(TRACKED_UPDATES):
        column_renames = {"last_seen": "fetched_at", "last_fetch_id": "fetch_id"}
        texts = union_batches(
            incoming,
            read_affected_pages(TRACKED_UPDATES).withColumnsRenamed(column_renames),
        )
    tracked = track_announcements(read_affected_pages(SIGHTINGS), texts)
    namespace.merge(
        TRACKED_UPDATES,
        tracked,
        DedupRule(ANNOUNCEMENT_KEY, greatest=["page_sightings"]),
    )


def merge_fetch_history(fetches: DataFrame, namespace: Namespace) -> DataFrame:
    """Merge a full fetch log in calendar-month batches of `fetched_at`, and return the tracked updates table."""
    fetched_at = F.col("fetched_at")
    months = fetches.select(
        F.trunc(fetched_at.cast("date"), "month").alias("first_day")
    ).distinct()
    month_starts = [F.lit(row.first_day) for row in sorted(months.collect())]
    batches = [
        fetches.filter(
            (fetched_at >= start.cast("timestamp_ntz"))
            & (fetched_at < F.add_months(start, 1).cast("timestamp_ntz"))
        )
        for start in month_starts
    ]
    for batch in batches or [fetches]:
        merge_refetches(batch, namespace)
    return namespace.read(TRACKED_UPDATES)
