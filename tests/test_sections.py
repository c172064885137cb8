"""Tests for section extraction using synthetic, intentionally malformed HTML."""

from smeltwork.operators.sections import HEADLINES, SectionLayout, extract_sections
from smeltwork.sources.datasets import create_local_dataframe
from tests.support import rows, section


def extract_sections_from_html(spark, html, *layout):
    return extract_sections(
        create_local_dataframe(spark, [(html,), (None,)], "html string"), *layout
    )


def test_undated_heading_does_not_consume_next_section(spark):
    html = "<h2 id=a>About</h2><p>Intro</p>" + section(
        '"b" class="x"', "<i>New</i> ", "Some\n text"
    )
    assert rows(extract_sections_from_html(spark, html)) == [
        (2, "b", "New", "March 5, 2025", "Some text")
    ]


def test_anchor_is_parsed_only_from_id_attribute(spark):
    body = "T</h2><p><strong>D</strong></p><p>x"
    tag_suffixes = [
        ' title="a id=b" id=c',
        "\nid = 'd'",
        " data-id=e",
        ' title=" id=f"',
        "0 id=g",
        ' id="" class=h',
    ]
    tag_suffixes += [" id= x", ' id=" y "']
    sections_df = extract_sections_from_html(
        spark, "".join(f"<h2{suffix}>{body}" for suffix in tag_suffixes)
    )
    assert rows(sections_df, "section_pos", "anchor") == [
        (1, "c"),
        (2, "d"),
        (6, ""),
        (7, "x"),
        (8, " y "),
    ]


def test_headlines_do_not_require_id_date_or_paragraph(spark):
    sections_df = extract_sections_from_html(
        spark, "<h1 id=a>One</h1><div><p>first<p>second<h1>Two</h1><h1>Open", HEADLINES
    )
    assert rows(sections_df) == [
        (1, "a", "One", None, "first"),
        (2, None, "Two", None, None),
    ]


def test_heading_tag_is_configurable(spark):
    html = "<h3>T</h3><p><strong>D</strong></p><p>x</p>"
    assert rows(
        extract_sections_from_html(spark, html, SectionLayout("h3", require_id=False))
    ) == [(1, None, "T", "D", "x")]


def test_large_sections_are_parsed_without_truncation(spark):
    tags = "<b></b>" * 100_000
    html = f"<h2 {'x=1 ' * 50_000}id=a>{tags}T</h2><p><strong>D</strong></p><p>{tags}{' ' * 200_000}end"
    assert rows(extract_sections_from_html(spark, html)) == [(1, "a", "T", "D", "end")]
