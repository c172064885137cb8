"""Streaming jobs that maintain the announcement and monthly category count tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltwork.functions.numbers import percentage
from smeltwork.operators.classify import KeywordRules
from smeltwork.operators.cleanse import union_batches
from smeltwork.operators.dedup import dedup_earliest
from smeltwork.operators.metrics import row_counts
from smeltwork.releases.feed import (
    ANNOUNCEMENT_KEY,
    FETCH_ORDER,
    PAGE_KEY,
    extract_fetched_sections,
)
from smeltwork.sources.scratch import materialize, temporary_scratch
from smeltwork.sources.tables import Namespace, DedupRule
from smeltwork.streaming.runner import start_stream
from smeltwork.streaming.totals import add_to_totals

NEW_UPDATES_TABLE = "new_updates"
CATEGORY_COUNTS_TABLE = "monthly_category_counts"

_OBSERVATION_ORDER = ("first_seen", "fetch_id", "section_pos")
_COUNTED_SITES_TABLE = "monthly_category_sites"
_CATEGORY_TOTALS_TABLE = "monthly_category_totals"


def start_new_updates(
    fetches: DataFrame,
    rules: KeywordRules,
    namespace: Namespace,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that classifies and upserts the earliest record of each announcement.

    Each micro-batch writes the earliest records from its own pages without reading stored data. The table
    resolves to the earliest record per key, so a late-arriving fetch corrects the row.
    """

    def upsert(batch_df: DataFrame, _: int) -> None:
        sections = extract_fetched_sections(
            batch_df, *PAGE_KEY, *FETCH_ORDER
        ).withColumnRenamed("fetched_at", "first_seen")
        earliest = dedup_earliest(
            sections.select(*ANNOUNCEMENT_KEY, *_OBSERVATION_ORDER, "title"),
            ANNOUNCEMENT_KEY,
            _OBSERVATION_ORDER,
        )
        namespace.merge(
            NEW_UPDATES_TABLE,
            rules.classify(earliest, "title"),
            DedupRule(ANNOUNCEMENT_KEY, least=_OBSERVATION_ORDER),
        )

    return start_stream(fetches, namespace, NEW_UPDATES_TABLE, upsert, every)


def start_category_counts(
    notes: DataFrame,
    rules: KeywordRules,
    namespace: Namespace,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains the distinct note count, site count and share per month and category.

    The streaming query only deduplicates notes. Classification runs inside each micro-batch, which supports
    any number of rules.
    """
    group_keys = ["month_start", "category"]
    site_keys = [*group_keys, "site_id"]

    @temporary_scratch()
    def update_counts(new_notes: DataFrame, batch_id: int) -> None:
        counts = materialize(
            row_counts(rules.classify(materialize(new_notes), "title"), site_keys)
        )
        new_sites = counts.select(*site_keys)
        if namespace.exists(_COUNTED_SITES_TABLE):
            counted_sites = namespace.read(_COUNTED_SITES_TABLE).join(
                new_sites, site_keys, "left_semi"
            )
            new_sites = new_sites.join(counted_sites, site_keys, "left_anti")
        increments = union_batches(
            counts, new_sites.withColumn("sites", F.lit(1))
        ).drop("site_id")
        totals = add_to_totals(
            namespace, _CATEGORY_TOTALS_TABLE, increments, group_keys, batch_id
        )
        namespace.append(_COUNTED_SITES_TABLE, new_sites, batch=f"stream_{batch_id}")
        month_total = F.sum("n").over(Window.partitionBy("month_start"))
        namespace.overwrite(
            CATEGORY_COUNTS_TABLE,
            totals.withColumn(
                "share_pct", percentage(F.col("n"), month_total, scale=None)
            ),
        )

    distinct_notes = notes.select(
        "note_id", "site_id", "month_start", "title"
    ).dropDuplicates(["note_id"])
    return start_stream(
        distinct_notes, namespace, CATEGORY_COUNTS_TABLE, update_counts, every
    )
