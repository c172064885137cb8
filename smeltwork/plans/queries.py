"""Entry points that run the batch jobs on the tables in a data directory.

Each writes to a new scratch namespace, then reads back and returns its output.
"""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltwork.customers.records import (
    CUSTOMER_KEY,
    PROFILE_COLUMNS,
    get_latest_records,
)
from smeltwork.defaults import VALIDATION_RUN, DIGEST_DATE, FIRST_WEEKLY_RUN, LOAD_RUN
from smeltwork.layers import BRONZE, GOLD_SUMMARY, SILVER
from smeltwork.operators.skew import repartition_small_scan
from smeltwork.plans import bronze, gold, repairs, silver, updates, validation
from smeltwork.quality.landing import opted_out_customers
from smeltwork.quality.loads import find_high_null_loads, rolling_customer_counts
from smeltwork.releases.categories import load_rules
from smeltwork.releases.feed import FETCH_ORDER, PAGE_KEY
from smeltwork.run import Run
from smeltwork.sources.datasets import dataset_path, load
from smeltwork.sources.scratch import new_scratch_namespace
from smeltwork.sources.tables import Namespace
from smeltwork.sources.web import Fetcher, make_http_fetcher, make_replay_fetcher


def _namespace_with_bronze(spark: SparkSession, data_dir: str) -> Namespace:
    """Create a namespace with the `bronze_history` dataset registered in place as its bronze table."""
    namespace = new_scratch_namespace(spark, "customers")
    namespace.register(BRONZE, dataset_path(data_dir, "bronze_history"))
    return namespace


def _namespace_with_silver(spark: SparkSession, data_dir: str, run: Run) -> Namespace:
    namespace = _namespace_with_bronze(spark, data_dir)
    silver.rebuild_silver(namespace, run)
    return namespace


def csv_malformed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed files and return the quarantined lines."""
    files = repartition_small_scan(load(spark, data_dir, "customer_files"))
    return bronze.ingest_with_quarantine(files, new_scratch_namespace(spark, "landing"))


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HLL sketches of bronze customers and estimate daily, rolling and total distinct counts."""
    history = load(spark, data_dir, "bronze_history")
    return rolling_customer_counts(
        bronze.update_customer_sketches(
            history, new_scratch_namespace(spark, "customers")
        )
    )


def silver_transformation(
    spark: SparkSession, data_dir: str, run: Run = LOAD_RUN
) -> DataFrame:
    """Build the silver table and log its data quality report."""
    namespace = _namespace_with_bronze(spark, data_dir)
    silver.transform_silver(namespace, run)
    return namespace.read(SILVER)


def silver_masked_export(
    spark: SparkSession, data_dir: str, salt: str = "salt-1"
) -> DataFrame:
    """Publish silver with names and phones masked and emails hashed. Production exports need a secret `salt`."""
    customers = silver.build_silver_rows(
        load(spark, data_dir, "bronze_history"), LOAD_RUN.as_of
    )
    return silver.export_masked(
        customers, new_scratch_namespace(spark, "analysts"), salt
    )


def silver_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze rows that silver drops."""
    return silver.quarantine_dropped_rows(_namespace_with_bronze(spark, data_dir))


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of each customer with its validity period."""
    return silver.publish_history(_namespace_with_bronze(spark, data_dir))


def gold_customer_summary(
    spark: SparkSession, data_dir: str, run: Run = LOAD_RUN
) -> DataFrame:
    """Publish the counts of customers with an email, a phone and a complete profile."""
    return gold.publish_customer_summary(
        _namespace_with_silver(spark, data_dir, run), run
    )


def gold_quality_metrics(
    spark: SparkSession, data_dir: str, run: Run = LOAD_RUN
) -> DataFrame:
    """Publish the counts of complete and incomplete profiles."""
    return gold.publish_quality_metrics(
        _namespace_with_silver(spark, data_dir, run), run
    )


def data_quality_check(
    spark: SparkSession,
    data_dir: str,
    run: Run = LOAD_RUN,
    validation_run: Run = VALIDATION_RUN,
) -> DataFrame:
    """Build silver and gold, then validate all four layers and log the results."""
    namespace = _namespace_with_silver(spark, data_dir, run)
    gold.publish_gold(namespace, run)
    return validation.validate_layers(namespace, validation_run).checks


def medallion_withdraw_loads(
    spark: SparkSession, data_dir: str, run: Run = LOAD_RUN
) -> DataFrame:
    """Roll back loads in which a contact column is mostly null, and return the outcome for each customer."""
    namespace = _namespace_with_silver(spark, data_dir, run)
    history = load(spark, data_dir, "bronze_history")
    gold.publish_gold(namespace, run)
    bad_run_ids = [run_id for (run_id,) in find_high_null_loads(history).collect()]
    repairs.withdraw_loads(namespace, bad_run_ids, run)

    previous_records = get_latest_records(history, ["pipeline_run_id"]).select(
        CUSTOMER_KEY, "pipeline_run_id"
    )
    is_unaffected = ~F.col("pipeline_run_id").isin(bad_run_ids)
    repair_status = (
        F.when(is_unaffected, "kept")
        .when(F.isnull("is_complete"), "removed")
        .otherwise("restored")
    )
    totals = _summary_scalars(namespace, "total_customers", "complete_profiles")
    return previous_records.join(namespace.read(SILVER), CUSTOMER_KEY, "left").select(
        CUSTOMER_KEY,
        repair_status.alias("repair"),
        *PROFILE_COLUMNS,
        "is_complete",
        "ingestion_timestamp",
        *totals,
    )


def customer_erasure(
    spark: SparkSession, data_dir: str, run: Run = LOAD_RUN
) -> DataFrame:
    """Erase customers who opted out in the landed files, and return the remaining bronze rows."""
    namespace = new_scratch_namespace(spark, "customers")
    namespace.overwrite(BRONZE, load(spark, data_dir, "bronze_history"))
    silver.rebuild_silver(namespace, run)
    gold.publish_gold(namespace, run)
    repairs.erase_customers(
        namespace,
        opted_out_customers(
            repartition_small_scan(load(spark, data_dir, "customer_files"))
        ),
        run,
    )
    silver_records = (
        namespace.read(SILVER).agg(F.count("*")).scalar().alias("silver_records")
    )
    return namespace.read(BRONZE).select(
        "source_seq",
        CUSTOMER_KEY,
        *PROFILE_COLUMNS,
        silver_records,
        *_summary_scalars(namespace, "complete_profiles"),
    )


def _summary_scalars(namespace: Namespace, *column_names: str) -> list[Column]:
    return [
        namespace.read(GOLD_SUMMARY).select(name).scalar().alias(name)
        for name in column_names
    ]


def fetch_release_pages(
    spark: SparkSession, data_dir: str, as_of: date = DIGEST_DATE
) -> DataFrame:
    """Fetch the trailing months' pages by replaying recorded fetches, and store the responses."""
    recorded_fetches = load(spark, data_dir, "page_fetches")
    return _fetch_pages(
        spark,
        data_dir,
        make_replay_fetcher(recorded_fetches, PAGE_KEY, FETCH_ORDER),
        as_of,
    )


def fetch_live_pages(
    spark: SparkSession, data_dir: str, as_of: date = DIGEST_DATE
) -> DataFrame:
    """Fetch the trailing months' pages over HTTP and store the responses. Unreachable sites produce error rows."""
    return _fetch_pages(spark, data_dir, make_http_fetcher(), as_of)


def _fetch_pages(
    spark: SparkSession, data_dir: str, fetcher: Fetcher, as_of: date
) -> DataFrame:
    sites = load(spark, data_dir, "release_sites")
    run = Run(f"fetch-{as_of}", datetime.combine(as_of, time()))
    responses = updates.fetch_release_pages(
        sites, fetcher, new_scratch_namespace(spark, "releases"), run
    )
    return responses.select(
        *PAGE_KEY, "url", "status", "error", F.length("html").alias("html_length")
    )


def updates_feed(
    spark: SparkSession, data_dir: str, as_of: date = DIGEST_DATE
) -> DataFrame:
    """Publish the classified updates for the trailing three months, and their counts per page."""
    fetches = load(spark, data_dir, "page_fetches")
    rules = load_rules(spark, data_dir)
    namespace = new_scratch_namespace(spark, "releases")
    feed = updates.publish_feed(fetches, rules, namespace, as_of)
    updates.publish_page_counts(fetches, namespace, as_of)
    return feed


def updates_digest(
    spark: SparkSession, data_dir: str, as_of: date = DIGEST_DATE
) -> DataFrame:
    """Publish each site's three-month digest."""
    fetches = load(spark, data_dir, "page_fetches")
    rules = load_rules(spark, data_dir)
    return updates.publish_digest(
        fetches, rules, new_scratch_namespace(spark, "releases"), as_of
    )


def weekly_written_summary(
    spark: SparkSession, data_dir: str, as_of: date = DIGEST_DATE
) -> DataFrame:
    """Publish a weekly text summary for each site."""
    namespace = new_scratch_namespace(spark, "releases")
    updates.publish_feed(
        load(spark, data_dir, "page_fetches"),
        load_rules(spark, data_dir),
        namespace,
        as_of,
    )
    return updates.publish_weekly_summary(
        namespace, as_of, sites=load(spark, data_dir, "release_sites")
    )


def updates_weekly_runs(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_WEEKLY_RUN,
    end_date: date = DIGEST_DATE,
) -> DataFrame:
    """Run the digest for every Monday and return a report per run and site, including newly reported updates."""
    fetches = load(spark, data_dir, "page_fetches")
    rules = load_rules(spark, data_dir)
    return updates.run_weekly(
        fetches, rules, new_scratch_namespace(spark, "releases"), start_date, end_date
    )


def union_update_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived and newly extracted updates as one table."""
    archive = load(spark, data_dir, "release_notes")
    fetches = load(spark, data_dir, "page_fetches")
    return updates.publish_combined_updates(
        archive, fetches, new_scratch_namespace(spark, "releases")
    )


def updates_merge_refetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all fetches, month by month, into a table tracking when announcements were added, changed and removed."""
    fetches = load(spark, data_dir, "page_fetches")
    tracked_updates = updates.merge_fetch_history(
        fetches, new_scratch_namespace(spark, "releases")
    )
    return tracked_updates.drop("last_fetch_id", "page_sightings")
