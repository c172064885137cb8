"""Track when announcements are first seen, revised and withdrawn across page fetches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltwork.operators.dedup import dedup_earliest, dedup_latest
from smeltwork.releases.feed import (
    ANNOUNCEMENT_KEY,
    FETCH_ORDER,
    PAGE_KEY,
    extract_fetched_sections,
)
from smeltwork.sources.scratch import materialize

TEXT_COLUMNS = ("title", "description")


def sightings(fetches: DataFrame) -> DataFrame:
    """Return one row per announcement and fetch, with the text columns and `text_hash` of its first section."""
    sections = extract_fetched_sections(fetches, *PAGE_KEY, *FETCH_ORDER).drop(
        "date_text"
    )
    first_sections = dedup_earliest(
        sections, [*ANNOUNCEMENT_KEY, *FETCH_ORDER], ["section_pos"]
    )
    return first_sections.select(
        *ANNOUNCEMENT_KEY,
        *FETCH_ORDER,
        *TEXT_COLUMNS,
        F.xxhash64(*TEXT_COLUMNS).alias("text_hash"),
    )


def track_announcements(
    history: DataFrame, sightings_with_text: DataFrame
) -> DataFrame:
    """Aggregate the sighting history of a set of pages into one row per announcement.

    `history` must contain every sighting for those pages. It may be unordered, contain duplicates and omit
    the text columns. `sightings_with_text` supplies the text and must include each announcement's latest
    sighting. `page_sightings` counts the page's sightings and serves as a row version: higher is newer.

    Sightings are aggregated into spans, each holding its first and last sighting and a revision count.
    To limit skew on heavily polled pages, spans are merged within each hour and then across hours, so no
    single task processes all of an announcement's sightings.
    """
    fetched_at = F.col("fetched_at")
    hourly_keys = [*ANNOUNCEMENT_KEY, "hour"]
    sighting = F.struct(F.struct(*FETCH_ORDER).alias("fetch"), "text_hash")
    initial_spans = (
        history.withColumn(
            "hour", F.unix_date(fetched_at.cast("date")) * 24 + F.hour(fetched_at)
        )
        .repartition(*hourly_keys)
        .distinct()
        .withColumns(
            {
                "first": sighting,
                "last": sighting,
                "revisions": F.lit(0),
                "sightings": F.lit(1),
            }
        )
    )
    spans = materialize(
        _merge_spans(_merge_spans(initial_spans, hourly_keys), ANNOUNCEMENT_KEY)
    )
    page_stats = spans.groupBy(*PAGE_KEY).agg(
        F.max("last.fetch").alias("last_of_page"),
        F.sum("sightings").alias("page_sightings"),
    )
    return (
        spans.join(materialize(page_stats), list(PAGE_KEY))
        .join(
            dedup_latest(
                sightings_with_text.select(
                    *ANNOUNCEMENT_KEY, *FETCH_ORDER, *TEXT_COLUMNS
                ),
                ANNOUNCEMENT_KEY,
                FETCH_ORDER,
            ),
            list(ANNOUNCEMENT_KEY),
        )
        .select(
            *ANNOUNCEMENT_KEY,
            *TEXT_COLUMNS,
            F.col("first.fetch.fetched_at").alias("first_seen"),
            fetched_at.alias("last_seen"),
            "revisions",
            (F.col("last.fetch") < F.col("last_of_page")).alias("withdrawn"),
            F.col("fetch_id").alias("last_fetch_id"),
            "page_sightings",
        )
    )


def _merge_spans(spans: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Merge each group's spans, counting a revision whenever the text hash changes between consecutive spans."""
    previous_hash = F.lag("last.text_hash").over(
        Window.partitionBy(*group_keys).orderBy("first")
    )
    return (
        spans.withColumn("revised", F.col("first.text_hash") != previous_hash)
        .groupBy(*group_keys)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            (F.sum("revisions") + F.count_if("revised")).alias("revisions"),
            F.sum("sightings").alias("sightings"),
        )
    )
