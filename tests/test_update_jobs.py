"""Tests for the release-notes jobs, using synthetic sites and pages."""

import re
from datetime import date, datetime, timedelta

import pytest

from smeltwork import Run
from smeltwork.plans import updates
from smeltwork.releases.digest import digest_rows
from smeltwork.releases.feed import updates_feed
from smeltwork.releases.fetches import resolve_redirects
from smeltwork.releases.listings import page_groups
from smeltwork.sources.datasets import load
from smeltwork.sources.web import make_http_fetcher
from tests.support import data_dir, get_final_plan, rows, section, table, values

MARCH_END = date(2025, 3, 31)


def test_end_to_end_pipeline_publishes_digest_idempotently(spark, namespace, rules):
    march_html = section("a", "Agent tools (Beta)") + section(
        "b", "Lineage is generally available"
    )

    def fake_get(url, user_agent, timeout_seconds):
        if url.endswith("february"):
            raise ConnectionError("reset")
        return (
            (200, march_html)
            if url == "https://docs.example/2025/march"
            else (200, "<h2 id=cut")
        )

    sites_df = table(spark, "release_sites", {"base_url": "https://docs.example"})
    responses_df = updates.fetch_release_pages(
        sites_df,
        make_http_fetcher(fake_get),
        namespace,
        Run("r", datetime(2025, 3, 31, 9)),
    )
    updates.publish_feed(responses_df, rules, namespace, MARCH_END)
    assert updates.publish_page_counts(responses_df, namespace, MARCH_END) == 2
    assert values(namespace.read(updates.PAGE_COUNTS), "updates") == [0, 0, 2]

    for _ in range(2):
        digest_df = updates.publish_digest(responses_df, rules, namespace, MARCH_END)
        assert rows(digest_df, "section", "rank", "label", "n") == [
            ("category", 1, "AI & Agents", 1),
            ("category", 2, "Governance & Sharing", 1),
            ("highlight", 1, "Lineage is generally available", 0),
            ("highlight", 2, "Agent tools (Beta)", 2),
            ("item", 1, "Agent tools (Beta)", 1),
            ("item", 2, "Lineage is generally available", 2),
            ("month", 1, "January 2025", 0),
            ("month", 2, "February 2025", 0),
            ("month", 3, "March 2025", 2),
            ("total", 1, "January 2025 - March 2025", 2),
        ]


def test_weekly_summary_renders_markdown_and_retains_previous_weeks(
    spark, namespace, rules
):
    beta_sections = "".join(section(f"b{n}", f"Agent {n} (Beta)") for n in range(4))
    html = (
        section("a", "Prices are deprecated", date_text="Mar 25, 2025") + beta_sections
    )
    updates.publish_feed(
        table(spark, "page_fetches", {"html": html, "url": "u"}),
        rules,
        namespace,
        MARCH_END,
    )
    updates.publish_weekly_summary(namespace, date(2025, 3, 24))
    (default_summary,) = values(
        updates.publish_weekly_summary(namespace, MARCH_END), "summary"
    )
    assert default_summary.startswith("**Site 1**") and default_summary.endswith(
        "[Full report](u)"
    )
    options = {
        "sites": table(spark, "release_sites", {"site_name": "Docs"}),
        "report_url": "/{site_id}/{week}",
    }
    assert values(
        updates.publish_weekly_summary(namespace, MARCH_END, **options), "summary"
    ) == [
        "**Docs**: January 2025 - March 2025 brought 5 updates, 1 of them in the week to March 31, 2025.\n\n"
        "Highlights:\n"
        "1. [Agent 0 (Beta)](u#b0), AI & Agents\n"
        "2. [Prices are deprecated](u#a), Other\n"
        "3. [Agent 1 (Beta)](u#b1), AI & Agents\n"
        "4. [Agent 2 (Beta)](u#b2), AI & Agents\n"
        "5. [Agent 3 (Beta)](u#b3), AI & Agents\n\n"
        "By category: AI & Agents 4 (80%), Other 1 (20%).\n\n"
        "In beta (4): Agent 0 (Beta); Agent 1 (Beta); Agent 2 (Beta); and 1 more.\n\n"
        "Being deprecated (1): Prices are deprecated.\n\n"
        "[Full report](/1/2025-03-31)"
    ]
    assert values(namespace.read(updates.WEEKLY_SUMMARIES), "new_this_week") == [0, 1]


def test_merge_refetches_counts_revisions_across_hours_and_overlapping_batches(
    spark, namespace
):
    pages = [section("a", title) for title in "xxyxxyyx"] + [""]
    pages[0] += section("gone", "Gone") + section("back", "Back")
    pages[7] += section("back", "Back")
    times = [
        datetime(2025, 3, 1) + timedelta(minutes=25 * n) for n in range(len(pages))
    ]
    fetches_df = table(
        spark,
        "page_fetches",
        *[{"html": h, "fetched_at": t} for h, t in zip(pages, times, strict=True)],
    )

    def read_tracked():
        return rows(
            namespace.read(updates.TRACKED_UPDATES),
            "anchor",
            "last_seen",
            "revisions",
            "withdrawn",
        )

    updates.merge_refetches(fetches_df.filter("fetch_id <= 4"), namespace)
    assert read_tracked() == [
        ("a", times[3], 2, False),
        ("back", times[0], 0, True),
        ("gone", times[0], 0, True),
    ]
    for _ in range(2):
        updates.merge_refetches(fetches_df, namespace)
        assert read_tracked() == [
            ("a", times[7], 4, False),
            ("back", times[7], 0, False),
            ("gone", times[0], 0, True),
        ]


def test_late_arriving_fetch_upserts_announcements(spark, namespace):
    first_seen = datetime(2025, 3, 1)
    last_seen = datetime(2025, 3, 8)
    current_df = table(
        spark, "page_fetches", {"fetched_at": last_seen, "html": section("a", "New")}
    )
    late_df = table(
        spark,
        "page_fetches",
        {"fetched_at": first_seen, "html": section("a", "Old") + section("b", "Brief")},
    )
    for batch_df in (current_df, late_df, late_df):
        updates.merge_refetches(batch_df, namespace)
    tracked_df = namespace.read(updates.TRACKED_UPDATES)
    assert rows(
        tracked_df,
        "anchor",
        "title",
        "first_seen",
        "last_seen",
        "revisions",
        "withdrawn",
    ) == [
        ("a", "New", first_seen, last_seen, 1, False),
        ("b", "Brief", first_seen, first_seen, 0, True),
    ]


@pytest.mark.parametrize("order", [(1, 3, 2), (3, 2, 1)])
def test_revision_count_is_independent_of_batch_order(spark, namespace, order):
    fetches_df = table(
        spark, "page_fetches", *[{"html": section("a", title)} for title in "xyx"]
    )
    for fetch_id in order:
        updates.merge_refetches(fetches_df.filter(f"fetch_id = {fetch_id}"), namespace)
    assert rows(
        namespace.read(updates.TRACKED_UPDATES), "title", "revisions", "last_fetch_id"
    ) == [("x", 2, 3)]


def test_responses_stored_across_runs_support_redirect_and_revision_analysis(
    spark, namespace
):
    sites_df = table(spark, "release_sites", {"base_url": "https://docs.example"})
    for day, title in (
        (3, "First"),
        (10, "Second"),
        (10, "A repeated run fetches nothing"),
    ):

        def fake_get(url, user_agent, timeout_seconds, title=title):
            return (
                (200, section("a", title))
                if url.endswith("moved")
                else (301, "../moved")
            )

        updates.fetch_release_pages(
            sites_df,
            make_http_fetcher(fake_get, 1),
            namespace,
            Run(f"r{day}", datetime(2025, 3, day)),
            1,
        )
    responses_df = namespace.read(updates.PAGE_REPLIES)
    assert rows(
        resolve_redirects(responses_df), "final_url", "hops", "final_status"
    ) == [("https://docs.example/moved", 1, 200)]
    assert rows(
        updates.merge_fetch_history(responses_df, namespace), "title", "revisions"
    ) == [("Second", 1)]


def test_feed_avoids_sorting_html_and_digest_scans_feed_at_most_three_times(
    spark, namespace, rules, many_partitions
):
    fetches_df = load(spark, data_dir("sf0.001"), "page_fetches")
    plan = get_final_plan(updates_feed(fetches_df, rules, MARCH_END))
    assert "ShuffledHashJoin" in plan and not re.search(
        r"SortMergeJoin|Aggregate.*html", plan
    )
    digest_df = digest_rows(
        updates.publish_feed(fetches_df, rules, namespace, MARCH_END), MARCH_END
    )
    assert get_final_plan(digest_df).count("FileScan") <= 3


def test_page_groups_shuffles_only_counts_by_page_key(spark, rules):
    plan = get_final_plan(
        page_groups(load(spark, data_dir("sf0.001"), "release_notes"), rules)
    )
    (page_exchange_child,) = re.findall(
        r"hashpartitioning\(site_id#\w+, month_start#\w+, \d+\).*\n(.*)", plan
    )
    assert "count(1)" in page_exchange_child and "title" not in page_exchange_child
