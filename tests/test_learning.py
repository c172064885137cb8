"""Tests for model accuracy on held-out data, label leakage and behaviour with minimal training data."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from smeltwork.learning import queries
from smeltwork.learning.categories import train_category_classifier
from smeltwork.learning.forecast import compute_forecast_errors, forecast_record_counts
from smeltwork.learning.highlights import area_under_roc, train_highlight_scorer
from smeltwork.learning.matching import train_match_classifier
from smeltwork.learning.queries import NOTES_CUTOFF, REVIEWS_CUTOFF
from smeltwork.learning.topics import discover_topics
from smeltwork.sources.datasets import create_local_dataframe, load
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import data_dir, rows, table, values


def awkward(spark, name):
    return table(spark, name, *EDGE_CASE_TABLES[name])


def overwrite_later_labels(df, label_col, is_held_out, value):
    return df.withColumn(
        label_col,
        F.when(is_held_out & F.col(label_col).isNotNull(), value).otherwise(
            F.col(label_col)
        ),
    )


def test_category_classifier_outperforms_rules_without_label_leakage(spark, rules):
    notes_df = load(spark, data_dir("sf0.01"), "release_notes")
    result = train_category_classifier(notes_df, rules, NOTES_CUTOFF)
    held_out = rows(
        result.rows.filter("split = 'test'").join(notes_df.distinct(), "note_id"),
        "editor_category",
        "predicted_category",
    )
    accuracy = sum(label == prediction for label, prediction in held_out) / len(
        held_out
    )
    assert accuracy == pytest.approx(result.quality["model_accuracy"])
    assert accuracy >= result.quality["rules_accuracy"] + 0.05

    corrupted_df = overwrite_later_labels(
        notes_df, "editor_category", F.col("month_start") >= NOTES_CUTOFF, "Spoiled"
    )
    assert rows(
        train_category_classifier(corrupted_df, rules, NOTES_CUTOFF).rows
    ) == rows(result.rows)


@pytest.mark.parametrize(
    ("labels", "allowed"), [([], {"Other"}), (["A"], {"A"}), (["A", "B"], {"A", "B"})]
)
def test_category_classifier_handles_minimal_training_data(
    spark, rules, labels, allowed
):
    notes_df = table(
        spark,
        "release_notes",
        {"title": "Agent"},
        *[{"editor_category": label} for label in labels],
    )
    assert (
        set(
            values(
                train_category_classifier(notes_df, rules, NOTES_CUTOFF).rows,
                "predicted_category",
            )
        )
        <= allowed
    )


def test_category_classifier_does_not_truncate_labels_or_vocabulary(spark, rules):
    def make_note(label, month, **fields):
        return {
            "title": f"area{label}",
            "editor_category": f"Area {label}",
            "month_start": date(2024, month, 1),
            **fields,
        }

    frequent_term_notes = [
        make_note(0, 1, description=" ".join(f"word{n}" for n in range(51_000)))
    ] * 3
    notes_df = table(
        spark,
        "release_notes",
        *frequent_term_notes,
        *[make_note(n, month) for n in range(1, 251) for month in (1, 9)],
    )
    assert (
        train_category_classifier(notes_df, rules, NOTES_CUTOFF).quality[
            "model_accuracy"
        ]
        == 1
    )


def test_highlight_scores_rank_held_out_picks_first(spark):
    result = train_highlight_scorer(
        load(spark, data_dir("sf0.1"), "release_notes"), NOTES_CUTOFF
    )
    assert result.quality["area_under_roc"] >= 0.7
    sort_keys_by_site = {}
    for site_id, rank, score, note_id in rows(
        result.rows, "site_id", "site_rank", "score", "note_id"
    ):
        sort_keys_by_site.setdefault(site_id, []).append((-score, note_id))
        assert rank == len(sort_keys_by_site[site_id]) and 0 <= score <= 1
    assert all(
        sort_keys == sorted(sort_keys) for sort_keys in sort_keys_by_site.values()
    )


def test_highlight_scores_depend_only_on_text_and_training_labels(spark):
    cutoff = date(2024, 3, 1)
    records = [
        {
            "title": title,
            "editor_pick": title == "Big",
            "month_start": date(2024, month, 1),
        }
        for title in ("Big", "Small", None)
        for month in [2] * 12 + [3]
    ]
    notes_df = table(spark, "release_notes", *records)
    scores = [
        score
        for _, score in rows(
            train_highlight_scorer(notes_df, cutoff).rows, "note_id", "score"
        )
    ]
    assert len(set(scores)) == 3 and scores[0] == max(scores)
    corrupted_df = overwrite_later_labels(
        notes_df, "editor_pick", F.col("month_start") >= cutoff, ~F.col("editor_pick")
    )
    assert values(
        train_highlight_scorer(corrupted_df, cutoff).rows, "score"
    ) == pytest.approx(sorted(scores))
    assert set(
        values(train_highlight_scorer(notes_df, date(2000, 1, 1)).rows, "score")
    ) == {0.5}


def test_area_under_roc_counts_ties_as_half(spark):
    scored_df = create_local_dataframe(
        spark,
        [(0.9, True), (0.5, True), (0.5, False), (0.1, False)],
        "score double, pick boolean",
    )
    assert rows(area_under_roc(scored_df, "score", "pick")) == [(0.875,)]


def test_match_classifier_is_accurate_and_symmetric_without_label_leakage(spark):
    reviews_df, bronze_df = (
        load(spark, data_dir("sf0.01"), name)
        for name in ("match_reviews", "bronze_history")
    )
    result = train_match_classifier(reviews_df, bronze_df, REVIEWS_CUTOFF)
    assert result.quality["accuracy"] >= 0.75

    swapped_df = reviews_df.withColumns(
        {"left_seq": reviews_df.right_seq, "right_seq": reviews_df.left_seq}
    )
    swapped_df = overwrite_later_labels(
        swapped_df, "same_person", F.col("queued_at") >= "2025-03-15", False
    )
    scores = dict(
        rows(
            train_match_classifier(swapped_df, bronze_df, REVIEWS_CUTOFF).rows,
            "review_id",
            "match_score",
        )
    )
    assert scores == pytest.approx(dict(rows(result.rows, "review_id", "match_score")))


def test_pairs_with_missing_or_duplicate_records_are_scored_once(spark):
    result = train_match_classifier(
        awkward(spark, "match_reviews"),
        awkward(spark, "bronze_history"),
        REVIEWS_CUTOFF,
    )
    assert [0 < score < 1 for score in values(result.rows, "match_score")] == [True] * 3
    assert result.quality == {"test_reviews": 0, "accuracy": None}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_last_count_baseline(spark, scale):
    errors = compute_forecast_errors(
        queries.learned_record_count_forecast(spark, data_dir(scale))
    ).first()
    assert errors.days >= 100 and errors.forecast_error <= 0.7 * errors.last_count_error


def test_forecast_fits_trend_and_weekly_seasonality_despite_outliers(spark):
    start = datetime(2025, 2, 3, 6)

    def compute_count(day):
        return round(1e6 * 1.01**day * (0.5 if day % 7 >= 5 else 1))

    series = {
        "clean": {day: compute_count(day) for day in range(28)}
        | {9: 0, 27: 3 * compute_count(27), 28: 5},
        "mondays": {day: 40 for day in range(-98, 28, 7)},
        "wild": {day: 2 ** (4 * day) - 2 for day in range(15)},
        "young": {day: 1 for day in range(13)},
    }
    checks = [
        {
            "table_name": f"{name}.bronze_customers",
            "record_count": n,
            "check_timestamp": start + timedelta(days=day),
        }
        for name, daily_counts in series.items()
        for day, n in daily_counts.items()
    ]
    forecast_df = forecast_record_counts(
        table(spark, "validation_history", *checks), date(2025, 3, 3)
    )
    predictions = [predicted for *_, predicted in rows(forecast_df)]
    assert predictions[:14] == pytest.approx(
        [*map(compute_count, range(28, 35)), *[40] * 7], rel=1e-3
    )
    assert [math.isfinite(predicted) for predicted in predictions[14:]] == [True] * 7


def test_topics_align_with_editor_categories(spark, rules):
    notes_df = load(spark, data_dir("sf0.01"), "release_notes")
    result = discover_topics(notes_df.drop("editor_category"), rules)
    labelled_df = result.notes.join(
        notes_df.distinct().dropna(subset="editor_category"), "note_id"
    )
    majority_counts_df = (
        labelled_df.groupBy("label", "editor_category")
        .count()
        .groupBy("label")
        .agg(F.max("count").alias("n"))
    )
    assert sum(values(majority_counts_df, "n")) >= 0.85 * labelled_df.count()
    named_topics_df = result.topics.dropna(subset="label")
    assert (
        5 <= named_topics_df.count() <= 12
        and sum(values(named_topics_df, "share_pct")) > 60
    )
    assert sum(values(result.topics, "share_pct")) == pytest.approx(100)


def test_empty_input_returns_no_topics(spark, rules):
    assert discover_topics(table(spark, "release_notes"), rules).topics.isEmpty()
