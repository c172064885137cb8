"""Example queries for the building blocks that no job or report demonstrates in isolation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltwork.customers.records import (
    COVERAGE_MEASURES,
    COMPLETENESS_FLAG_COLUMNS,
    CUSTOMER_KEY,
    QUALITY_COUNTS,
    with_completeness_flags,
    keyed,
    get_latest_flags,
)
from smeltwork.defaults import VALIDATION_RUN, LOAD_RUN
from smeltwork.functions import contacts, dates, numbers, stages, text, urls
from smeltwork.operators import checks, cleanse, dedup, metrics, ranking
from smeltwork.operators.skew import repartition_small_scan
from smeltwork.releases.categories import load_rules
from smeltwork.releases.feed import ARCHIVE_ORDER, PAGE_KEY, extract_fetched_sections
from smeltwork.sources.datasets import dataset_path, load
from smeltwork.sources.scratch import new_scratch_namespace


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze table by its qualified catalog name."""
    namespace = new_scratch_namespace(spark, "example")
    namespace.register("bronze", dataset_path(data_dir, "bronze_history"))
    return namespace.read("bronze")


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive by overwriting the same table that is being read."""
    namespace = new_scratch_namespace(spark, "example")
    namespace.register("archive", dataset_path(data_dir, "release_notes"))
    return namespace.overwrite(
        "archive", namespace.read("archive").distinct(), replace_schema=False
    )


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archive as a named batch, creating the target table."""
    namespace = new_scratch_namespace(spark, "example")
    namespace.append(
        "archive", load(spark, data_dir, "release_notes"), batch="backfill"
    )
    return namespace.read("archive")


def trailing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trailing three months as of each site's latest fetch."""
    last_fetch = F.max("fetched_at").cast("date").alias("as_of")
    sites = load(spark, data_dir, "page_fetches").groupBy("site_id").agg(last_fetch)
    return sites.withColumn(
        "month_start", F.explode(dates.trailing_months(F.col("as_of")))
    )


def add_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed file with the audit columns its records would receive."""
    files = load(spark, data_dir, "customer_files").select(
        "file_id",
        "source_system",
        F.format_string("%d.csv", "file_id").alias("source_file"),
    )
    return cleanse.add_audit_columns(files, LOAD_RUN, "source_file")


def drop_invalid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop bronze rows whose raw customer ID is null or empty."""
    return cleanse.drop_invalid_keys(
        load(spark, data_dir, "bronze_history"), [CUSTOMER_KEY]
    ).select("source_seq", CUSTOMER_KEY)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the bronze customer ID, postcode and load date, returning null for invalid values."""
    types = {CUSTOMER_KEY: "int", "postcode": "bigint", "ingestion_timestamp": "date"}
    return cleanse.cast_columns(
        load(spark, data_dir, "bronze_history").select("source_seq", *types), types
    )


def completeness_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the populated contact fields of each bronze row, treating empty strings as missing."""
    flags = cleanse.completeness_flags(
        load(spark, data_dir, "bronze_history"),
        COMPLETENESS_FLAG_COLUMNS,
        blank_is_null=True,
    )
    return flags.select("source_seq", *COMPLETENESS_FLAG_COLUMNS)


def stamp_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add snapshot date and name columns to the site list."""
    sites = load(spark, data_dir, "release_sites")
    return cleanse.add_snapshot_columns(
        sites, "snapshot_date", LOAD_RUN.as_of, snapshot_name="release_sites"
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename archive columns to their report headings."""
    column_mapping = {
        "date_text": "Date",
        "editor_category": "Category",
        "title": "Update",
        "month_start": "Month",
    }
    return cleanse.conform_columns(
        load(spark, data_dir, "release_notes"), column_mapping
    )


def label_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each note's `editor_pick` flag to a text label."""
    label = cleanse.label_flag(F.col("editor_pick"), "Picked", "Not picked")
    return load(spark, data_dir, "release_notes").select(
        "note_id", label.alias("pick_status")
    )


def stage_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each note's highlight priority, with and without excluding `(GA)` from top priority."""
    title = F.col("title")
    lenient_stages = (stages.GENERALLY_AVAILABLE, stages.PREVIEW, stages.BETA)
    return load(spark, data_dir, "release_notes").select(
        "note_id",
        stages.stage_priority(title).alias("priority"),
        stages.stage_priority(title, lenient_stages).alias("lenient_priority"),
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived notes per monthly page."""
    return metrics.row_counts(load(spark, data_dir, "release_notes"), PAGE_KEY)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each load that have an email, a phone number or a complete profile, respectively."""
    df = with_completeness_flags(load(spark, data_dir, "bronze_history"))
    return metrics.quality_summary(df, QUALITY_COUNTS, ["pipeline_run_id"])


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage per load before deduplication. Duplicate customers can push it above 100%."""
    df = with_completeness_flags(keyed(load(spark, data_dir, "bronze_history")))
    return metrics.coverage_summary(
        df, CUSTOMER_KEY, COVERAGE_MEASURES, "total_customers", ["pipeline_run_id"]
    )


def completeness_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete and incomplete profiles directly from bronze."""
    customers = get_latest_flags(load(spark, data_dir, "bronze_history"))
    return metrics.completeness_breakdown(
        customers, "is_complete", "profile_status", "customer_count"
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notes per category across the archive and rank the categories by count."""
    notes = load_rules(spark, data_dir).classify(
        load(spark, data_dir, "release_notes"), "title"
    )
    return metrics.category_counts(notes, [], "category", ARCHIVE_ORDER)


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logged check per table, giving the current state of all deployments."""
    return dedup.dedup_latest(
        load(spark, data_dir, "validation_history"), ["table_name"], ["check_timestamp"]
    )


def top_n_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six notes on each monthly page."""
    notes = load(spark, data_dir, "release_notes").select(*PAGE_KEY, "note_id", "title")
    return ranking.top_n_per_group(notes, PAGE_KEY, ["note_id"], 6)


def groups_within_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each site's latest months until they exceed a newsletter budget of 20 notes."""
    monthly_counts = metrics.row_counts(
        load(spark, data_dir, "release_notes"), PAGE_KEY
    )
    return ranking.groups_within_budget(
        monthly_counts, ["site_id"], F.col("n"), [F.desc("month_start")], 20
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five latest changes in bronze."""
    return ranking.preview_rows(
        load(spark, data_dir, "bronze_history"), order=[F.desc("source_seq")]
    )


def clean_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the customer names in bronze."""
    df = load(spark, data_dir, "bronze_history")
    return df.select(
        "source_seq", contacts.clean_name(df.customer_name).alias("customer_name")
    )


def normalize_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the email addresses in bronze."""
    df = load(spark, data_dir, "bronze_history")
    return df.select("source_seq", contacts.normalize_email(df.email).alias("email"))


def normalize_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the phone numbers in bronze to digits only."""
    df = load(spark, data_dir, "bronze_history")
    return df.select("source_seq", contacts.normalize_phone(df.phone).alias("phone"))


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML comments and tags from every fetched page."""
    pages = repartition_small_scan(load(spark, data_dir, "page_fetches"))
    return pages.select("fetch_id", text.strip_markup(pages.html).alias("text"))


def clean_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each archived title, both with and without dropping Latin-1 characters."""
    notes = load(spark, data_dir, "release_notes")
    return notes.select(
        "note_id",
        text.clean_title(notes.title).alias("cleaned"),
        text.clean_title(notes.title, drop_latin1=True).alias("without_latin1"),
    )


def text_snippet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each logged check's error as a single line, as shown in alerts."""
    validation_log = load(spark, data_dir, "validation_history")
    return validation_log.select(
        "table_name",
        "check_timestamp",
        text.text_snippet(validation_log.error).alias("error_line"),
    )


def ellipsize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each archived title to the listing width."""
    notes = load(spark, data_dir, "release_notes")
    return notes.select("note_id", text.ellipsize(notes.title, 95).alias("short_title"))


def section_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each announcement's URL from its site's base URL, regardless of where the page was fetched."""
    announcements = extract_fetched_sections(
        repartition_small_scan(load(spark, data_dir, "page_fetches")), *PAGE_KEY
    ).select(*PAGE_KEY, "anchor")
    url = urls.section_url(
        urls.page_url(F.col("base_url"), F.col("month_start")), F.col("anchor")
    )
    joined = announcements.distinct().join(
        load(spark, data_dir, "release_sites"), "site_id"
    )
    return joined.select(*PAGE_KEY, "anchor", url.alias("url"))


def date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each fetch date in every label style, along with the digest period as of that date."""
    fetch_date = F.col("fetched_at").cast("date")
    labels = [
        dates.format_date_label(fetch_date, style).alias(f"{style}_label")
        for style in dates.LABEL_STYLES
    ]
    period = dates.period_label(dates.trailing_months(fetch_date)).alias("period_label")
    return load(spark, data_dir, "page_fetches").select("fetch_id", *labels, period)


def percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of logged checks that passed for each table."""
    passed_pct = numbers.percentage(
        F.count_if(F.col("status") == checks.OK), F.count("*")
    )
    return (
        load(spark, data_dir, "validation_history")
        .groupBy("table_name")
        .agg(passed_pct.alias("passed_pct"))
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped from each source file because they lack a valid customer ID."""
    df = cleanse.cast_columns(
        load(spark, data_dir, "bronze_history"), {CUSTOMER_KEY: "int"}
    )
    counts = df.groupBy("source_file").agg(
        F.count("*").alias("records"), F.count(CUSTOMER_KEY).alias("with_key")
    )
    return checks.reconcile_counts(counts, "records", "with_key")


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's latest fetch time, flagged as stale if more than a week old."""
    latest = checks.freshness(
        load(spark, data_dir, "page_fetches"),
        {"fetched_at": "latest_fetch"},
        ["site_id"],
    )
    return checks.with_age(
        latest, "latest_fetch", VALIDATION_RUN.as_of, timedelta(days=7)
    )
