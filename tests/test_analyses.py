"""Tests for thresholds in the customer and quality analyses, and error bounds of approximate queries."""

from datetime import date, datetime, timedelta

from smeltwork.customers.identity import build_identity_clusters
from smeltwork.customers.records import get_latest_flags
from smeltwork.customers.sql import KEYED_CTE
from smeltwork.plans import queries as jobs
from smeltwork.plans.bronze import update_customer_sketches
from smeltwork.quality import loads, log
from smeltwork.quality import queries as quality
from smeltwork.releases.feed import updates_feed
from smeltwork.sources.datasets import load
from tests.support import data_dir, get_final_plan, rows, run_sql, table, values

UNPIVOTED_CELLS_SQL = "(UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM bronze_history) ON COLUMNS(*) INTO NAME name VALUE cell)"


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_shared_contact_links_twenty_customers_but_not_twenty_one(spark):
    records = [
        {"customer_id": str(n), "phone": "1" if n < 20 else "2"}
        for n in [*range(41), 0]
    ]
    records.append({"customer_id": "50", "email": "1"})
    clusters = build_identity_clusters(table(spark, "bronze_history", *records))
    assert rows(clusters) == [
        (n, 0, 20) if n < 20 else (n, n, 1) for n in [*range(41), 50]
    ]


def test_null_rate_drift_threshold_comparison_is_exact(spark):
    records = [
        {
            "ingestion_timestamp": datetime(2025, 1, day),
            "email": None if n < null_count else "x",
        }
        for day, null_count in {1: 3, 8: 4, 15: 6, 23: 10}.items()
        for n in range(10)
    ]
    drift = loads.null_rate_drift(table(spark, "bronze_history", *records), ["email"])
    assert rows(drift, "null_count", "baseline_rate", "drifted") == [
        (3, None, False),
        (4, 0.3, False),
        (6, 0.4, True),
        (10, None, False),
    ]


def test_size_anomalies_use_exclusive_thresholds_and_rolling_baseline(spark):
    sizes = [100, 100, 100, 50, 150, 49, 151, 400, 400, 400, 400, 400]
    start = datetime(2025, 3, 1)
    checks = [
        {
            "table_name": "t",
            "record_count": size,
            "check_timestamp": start + timedelta(days=day),
        }
        for day, size in enumerate(sizes)
    ]
    anomalies = log.find_size_anomalies(table(spark, "validation_history", *checks))
    assert rows(anomalies, "record_count", "baseline", "size_change") == [
        (49, 100.0, "drop"),
        (151, 100.0, "jump"),
        *[(400, baseline, "jump") for baseline in (100.0, 100.0, 150.0, 151.0)],
    ]


def test_cardinality_estimates_are_within_tolerance(spark, any_data_dir):
    counts = run_sql(
        f"SELECT name, count(*), count(DISTINCT cell) FROM {UNPIVOTED_CELLS_SQL} GROUP BY 1",
        any_data_dir,
    )
    exact_counts = {
        name: (exact_non_null, exact_distinct)
        for name, exact_non_null, exact_distinct in counts.fetchall()
    }
    actual = rows(quality.approx_column_cardinality(spark, any_data_dir))
    assert len(actual) == 16
    for name, non_null_count, estimate in actual:
        exact_non_null, exact_distinct = exact_counts.get(name, (0, 0))
        assert (
            non_null_count == exact_non_null
            and is_close(estimate, exact_distinct)
            and bool(estimate) == bool(exact_distinct)
        )


def test_hot_key_estimates_are_within_error_bounds(spark, any_data_dir):
    total_rows = load(spark, any_data_dir, "bronze_history").count()
    sql = f"SELECT name, cell, count(*) FROM {UNPIVOTED_CELLS_SQL} WHERE name IN ('customer_id', 'email', 'phone') GROUP BY ALL"
    exact_counts = {
        (name, value): n for name, value, n in run_sql(sql, any_data_dir).fetchall()
    }
    approx_counts = {
        (name, value): n
        for name, value, n in rows(quality.approx_hot_keys(spark, any_data_dir))
    }
    assert all(
        key in approx_counts
        for key, n in exact_counts.items()
        if n >= 0.005 * total_rows
    )
    assert all(
        abs(n - exact_counts[key]) <= 0.0025 * total_rows <= exact_counts[key]
        for key, n in approx_counts.items()
    )


def test_lag_quantiles_are_observed_values_within_rank_error(spark, any_data_dir):
    sql = """
        SELECT ingestion_timestamp::DATE,
            list_sort(list(floor(date_diff('microsecond', updated_at, ingestion_timestamp) / 1e6)))
        FROM bronze_history WHERE updated_at IS NOT NULL GROUP BY 1
    """
    lags_by_day = dict(run_sql(sql, any_data_dir).fetchall())
    actual = rows(quality.approx_ingestion_lag(spark, any_data_dir))
    assert [(day, n) for day, n, *_ in actual] == sorted(
        (day, len(lags)) for day, lags in lags_by_day.items()
    )
    for day, n, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [
                rank
                for rank, lag in enumerate(lags_by_day[day], start=1)
                if lag == estimate
            ]
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)


def test_rolling_customer_estimates_are_within_tolerance(spark, any_data_dir):
    sql = f"WITH {KEYED_CTE} SELECT DISTINCT ingestion_timestamp::DATE, customer_id FROM keyed"
    daily_customers = run_sql(sql, any_data_dir).fetchall()
    actual = rows(jobs.approx_rolling_customers(spark, any_data_dir))
    assert [day for day, *_ in actual] == sorted({day for day, _ in daily_customers})
    for window_end, *estimates in actual:
        for window_days, estimate in zip((1, 30, 9_999), estimates, strict=True):
            assert is_close(
                estimate,
                len(
                    {
                        key
                        for day, key in daily_customers
                        if 0 <= (window_end - day).days < window_days
                    }
                ),
            )


def test_stored_sketches_support_overlapping_loads_and_date_range_queries(
    spark, namespace
):
    records = [
        {
            "customer_id": str(n % 7),
            "ingestion_timestamp": datetime(2025, 1, 1 + n // 3),
        }
        for n in range(12)
    ]
    update_customer_sketches(table(spark, "bronze_history", *records[:8]), namespace)
    sketches = update_customer_sketches(
        table(spark, "bronze_history", *records[5:]), namespace
    )
    for start_day, end_day, expected in [(2, 3, 6), (1, 4, 7), (8, 9, 0)]:
        result_df = loads.approx_customers_between(
            sketches, date(2025, 1, start_day), date(2025, 1, end_day)
        )
        assert values(result_df, "customers") == [expected]


def test_latest_flags_use_one_shuffle_with_partial_aggregation_and_column_pruning(
    spark,
):
    plan = get_final_plan(
        get_latest_flags(load(spark, data_dir("sf0.001"), "bronze_history"))
    )
    assert (
        plan.count("Exchange") == 1 and "partial_max" in plan and "remarks" not in plan
    )


def test_feed_month_filter_is_pushed_down_to_scan(spark, rules):
    feed = updates_feed(
        load(spark, data_dir("sf0.001"), "page_fetches"), rules, date(2025, 3, 31)
    )
    assert (
        "PushedFilters: [In(month_start, [2025-01-01,2025-02-01,2025-03-01])]"
        in get_final_plan(feed)
    )
