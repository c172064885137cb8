"""Tests for cleansing, deduplication, masking, metrics, ranking and data quality checks on small DataFrames."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from smeltwork.functions.dates import trailing_months
from smeltwork.operators import checks, cleanse, metrics, profile, ranking
from smeltwork.operators.dedup import dedup_earliest, dedup_latest
from smeltwork.operators.masking import Mask, mask_pii
from smeltwork.sources.datasets import create_local_dataframe
from tests.support import get_final_plan, rows, values


def test_drop_invalid_keys_handles_mixed_key_types(spark):
    df = create_local_dataframe(
        spark,
        [(0, "a"), (2, ""), (None, "c"), (4, None), (5, " ")],
        "id int, code string",
    )
    assert values(cleanse.drop_invalid_keys(df, ["id", "code"]), "id") == [0, 5]


def test_union_keeps_duplicates_and_fills_missing_columns(spark):
    narrow_df = create_local_dataframe(spark, [(1,)], "a int")
    wide_df = create_local_dataframe(spark, [("x", 1)], "b string, a int")
    assert rows(cleanse.union_batches(narrow_df, wide_df, narrow_df)) == [
        (1, None),
        (1, None),
        (1, "x"),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_dedup_tie_breaking_is_independent_of_partitioning(spark, partitions):
    records = [
        (1, 2, "a", 0),
        (1, 2, "b", 1),
        (1, None, "z", 2),
        (None, 1, None, 3),
        (None, 1, "c", 4),
    ]
    tied_df = create_local_dataframe(
        spark, records, "key int, time int, `odd.name` string, extra int"
    ).repartition(partitions)
    tied_df = tied_df.withColumn("extra", F.create_map(F.lit("n"), "extra"))
    assert rows(dedup_latest(tied_df, ["key"], ["time"])) == [
        (None, 1, "c", {"n": 4}),
        (1, 2, "b", {"n": 1}),
    ]
    assert rows(dedup_earliest(tied_df, ["key"], ["time"]), "key", "extra.n") == [
        (None, 3),
        (1, 2),
    ]


def test_masking_drops_columns_not_in_policy(spark):
    people_df = create_local_dataframe(
        spark,
        [(1, "Ann", 5550101, "note")],
        "id int, name string, phone int, remarks string",
    )
    masked_df = mask_pii(
        people_df, {"id": Mask.KEEP, "name": "drop", "phone": Mask.LAST_FOUR}
    )
    assert (masked_df.columns, rows(masked_df)) == (["id", "phone"], [(1, "***0101")])
    with pytest.raises(ValueError, match="salt"):
        mask_pii(people_df, {"name": Mask.HASH})


def test_profiling_groups_nulls_and_treats_nan_as_non_null(spark):
    df = create_local_dataframe(
        spark, [(None, float("nan")), (None, None), ("", 1.0)], "`a b` string, x double"
    )
    assert rows(profile.null_profile(df)) == [(2, 1)]
    assert rows(profile.duplicate_count(df, ["a b"])) == [(3, 2, 1, 2)]


def test_reconcile_counts_warns_only_when_drop_exceeds_threshold(spark):
    counts_df = create_local_dataframe(
        spark,
        [(100, 90), (100, 89), (0, 0), (100, 150), (100, None)],
        "a bigint, b bigint",
    )
    assert rows(
        checks.reconcile_counts(counts_df, "a", "b"), "b", "drop_pct", "drop_warning"
    ) == [
        (None, None, False),
        (0, 0.0, False),
        (89, 11.0, True),
        (90, 10.0, False),
        (150, -50.0, False),
    ]


def test_table_is_stale_if_never_loaded_or_older_than_max_age(spark):
    now = datetime(2025, 4, 3)
    max_age = timedelta(hours=48)
    load_times = [
        (None,),
        (now - max_age - timedelta(microseconds=1),),
        (now - max_age,),
        (now + max_age,),
    ]
    freshness_df = checks.with_age(
        create_local_dataframe(spark, load_times, "latest timestamp_ntz"),
        "latest",
        now,
        max_age,
    )
    assert [is_stale for _, is_stale in rows(freshness_df, "latest", "is_stale")] == [
        True,
        True,
        False,
        False,
    ]


@pytest.fixture
def items(spark):
    """Return six high-ranking items of kind A and one low-ranking item of kind B."""
    return create_local_dataframe(
        spark,
        [(1, "A", n) for n in range(6)] + [(1, "B", 9)],
        "site int, kind string, place int",
    )


def test_diverse_top_k_includes_category_omitted_by_top_k(items):
    assert values(ranking.top_k(items, ["place"]), "kind") == ["A"] * 5
    diverse_df = ranking.diverse_top_k(items, ["site"], "kind", ["place"])
    assert rows(diverse_df, "rank", "place") == [(1, 0), (2, 9), (3, 1), (4, 2), (5, 3)]


@pytest.mark.parametrize(
    ("first_chosen", "expected"), [(9, [9, 0, 1]), (3, [3, 4, 5, 9]), (10, [0, 1, 2])]
)
def test_backfill_fills_to_k_without_dropping_selected_rows(
    items, first_chosen, expected
):
    selected_df = ranking.backfill_selection(
        items, ["site"], F.col("place") >= first_chosen, ["place"], k=3
    )
    assert rows(selected_df, "rank", "place") == list(enumerate(expected, start=1))


def test_first_group_to_exceed_budget_is_included(items):
    assert values(
        ranking.groups_within_budget(items, [], F.lit(256), ["place"], 930), "place"
    ) == [0, 1, 2, 3]


def test_top_n_limits_before_shuffle_and_supports_large_n(spark):
    df = spark.range(5_000).withColumn("group", F.col("id") < 10)
    assert "Partial" in get_final_plan(
        ranking.top_n_per_group(df, ["group"], ["id"], 6)
    )
    large_top_n_df = ranking.top_n_per_group(df, ["group"], [F.desc("id")], 2_000)
    assert values(large_top_n_df, "id") == [*range(10), *range(3_000, 5_000)]


def test_group_items_counts_all_items_regardless_of_limit(items):
    groups_df = metrics.group_items(
        items, ["site"], "kind", ["place"], "first", limit=2
    )
    assert rows(groups_df, "rank", "kind", "n", "first.place") == [
        (1, "A", 6, [0, 1]),
        (2, "B", 1, [9]),
    ]


def test_monthly_counts_match_the_year_and_keep_empty_months(spark):
    dates_df = create_local_dataframe(
        spark,
        [(1, date(2025, 3, 9)), (1, date(2024, 3, 1)), (1, None)],
        "site int, day date",
    )
    counts_df = metrics.monthly_counts(
        dates_df, ["site"], "day", trailing_months(date(2025, 3, 31), 2)
    )
    assert rows(counts_df) == [(1, date(2025, 2, 1), 0), (1, date(2025, 3, 1), 1)]
