"""Tests for keyword classification, using both the inline expression and the join strategy."""

import pytest

from smeltwork.operators.classify import KeywordRules
from smeltwork.releases.categories import load_rules
from smeltwork.releases.keywords import audit_rules
from smeltwork.releases.listings import labelled_notes
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import data_dir, get_final_plan, rows, table


def test_first_matching_rule_takes_precedence_even_on_substring_match(spark, rules):
    titles = ["Mobile layout", "AGENT dashboard", "Workflow runtime", None]
    notes = table(spark, "release_notes", *[{"title": title} for title in titles])
    assert rows(
        labelled_notes(notes, rules),
        "note_id",
        "category",
        "keyword",
        "whole_word_category",
    ) == [
        (1, "BI & Analytics", "bi", "Other"),
        (2, "AI & Agents", "agent", "AI & Agents"),
        (3, "Data Engineering", "flow", "Compute & Runtime"),
        (4, "Other", None, "Other"),
    ]


def test_small_rule_set_avoids_shuffle(spark, rules):
    assert "Exchange" not in get_final_plan(
        rules.classify(spark.range(3).selectExpr("string(id) AS title"), "title")
    )


@pytest.mark.parametrize("report", [labelled_notes, audit_rules])
def test_join_strategy_matches_inline_results(spark, report):
    notes = table(spark, "release_notes", *EDGE_CASE_TABLES["release_notes"])
    catch_all = {"rule_id": 99, "category": "Any", "keyword": ""}
    rules_df = table(
        spark, "category_rules", *EDGE_CASE_TABLES["category_rules"], catch_all
    )
    assert rows(report(notes, KeywordRules(rules_df, max_inline=2))) == rows(
        report(notes, KeywordRules(rules_df))
    )


def test_largest_inline_rule_set_compiles(spark):
    large_rule_set = KeywordRules.from_keywords(
        spark, {f"Area {n}": [f"k{n}."] for n in range(500)}
    )
    notes = (
        table(spark, "release_notes", {"title": "K499."}, {"title": "k500."})
        .repartition(2)
        .distinct()
    )
    assert rows(large_rule_set.classify(notes, "title"), "note_id", "category") == [
        (1, "Area 499"),
        (2, "Other"),
    ]


def test_category_defaults_to_other_without_rules(spark):
    empty_rules = KeywordRules(table(spark, "category_rules"))
    notes = table(spark, "release_notes", {"title": "x"})
    assert rows(labelled_notes(notes, empty_rules), "category", "keyword") == [
        ("Other", None)
    ]
    assert rows(audit_rules(notes, empty_rules)) == []


def test_built_in_rules_match_stored_rules(spark, rules):
    assert rows(rules.table) == rows(load_rules(spark, data_dir("sf0.001")).table)
