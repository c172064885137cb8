"""Tests for column expressions against manually computed results."""

import hashlib
import re
from datetime import date, datetime
from fractions import Fraction

import pytest
import hypothesis
from hypothesis import strategies as st
from pyspark.sql import functions as F

from smeltwork.functions import (
    contacts,
    csv,
    dates,
    numbers,
    stages,
    text,
    urls,
    values,
)
from smeltwork.sources.datasets import create_local_dataframe

MALFORMED_MARKUP = st.lists(
    st.sampled_from(["<", ">", "<!--", "-->", "-", "a", "$1", "\n"])
).map("".join)


def apply(spark, function, inputs, data_type="string"):
    """Apply a column function and return a dict mapping each input to its result."""
    df = create_local_dataframe(
        spark, [(value,) for value in inputs], f"value {data_type}"
    )
    return dict(df.select("value", function(F.col("value"))).collect())


def check(spark, function, expected, data_type="string"):
    assert apply(spark, function, expected, data_type) == expected


def test_integer_parsing_requires_ascii_digits_within_int_range(spark):
    valid_cases = {
        "7": 7,
        "007": 7,
        " +7\t\n": 7,
        "-2147483648": -(2**31),
        "0" * 40 + "1": 1,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "+",
        "x7",
        "7.0",
        "7 7",
        "1e3",
        "７",
        "2147483648",
        "7\x00",
        "\xa07",
    ]
    check(spark, values.whole_number, valid_cases | dict.fromkeys(invalid_inputs))


@pytest.mark.parametrize(
    ("type_name", "fitting", "others"),
    [
        ("int", ["0", "-007"], ["", " 1", "2147483648", "1.0"]),
        ("bigint", ["2147483648"], ["9223372036854775808"]),
        ("decimal", ["+1", "9" * 50 + ".5"], ["1.", ".5", "1e3", "1,5"]),
        ("double", ["1", "1.5E-3", "1e999"], ["NaN", "Infinity", "1d", "0x1"]),
        ("boolean", ["true", "FALSE"], ["t", "yes", "1", "truefalse"]),
        (
            "date",
            ["2024-02-29"],
            ["2023-02-29", "2024-2-9", "2024", "0000-00-00", "2024-02-29\n"],
        ),
        (
            "timestamp",
            ["2024-02-29", "2024-02-29 23:59:59"],
            ["2024-02-30 00:00:00", "2024-02-29 24:00:00"],
        ),
    ],
)
def test_fits_type(spark, type_name, fitting, others):
    expected = dict.fromkeys(fitting, True) | dict.fromkeys(others, False)
    check(spark, lambda value: values.fits_type(value, type_name), expected)


def test_contacts_are_cleaned_but_never_nulled(spark):
    check(
        spark,
        contacts.clean_name,
        {" Ann  Lee ": "Ann  Lee", "\tAnn\xa0": "\tAnn\xa0", " ": "", None: None},
    )
    check(
        spark,
        contacts.normalize_email,
        {" É@Example.COM ": "é@example.com", "  ": "", None: None},
    )
    check(
        spark,
        contacts.normalize_phone,
        {"+1 (202) 555-0101": "12025550101", "n/a": "", "٣": "", None: None},
    )


def test_masking_functions(spark):
    check(
        spark,
        contacts.mask_after_initial,
        {"Ann": "A***", "🙂x": "🙂***", "": "", None: None},
    )
    check(
        spark,
        contacts.mask_all_but_last,
        {"12345": "*2345", "1234": "****", "": "", None: None},
    )
    digest = hashlib.sha256("pepperé".encode()).hexdigest()
    check(
        spark,
        lambda value: contacts.salted_hash(value, "pepper"),
        {"é": digest, "": "", None: None},
    )


def test_percentage_rounds_half_up_and_is_null_for_zero_denominator(spark):
    check(
        spark,
        lambda denominator: numbers.percentage(F.lit(1), denominator),
        {3: 33.33, 32: 3.13, 0: None},
        "bigint",
    )


def test_whole_percentage_rounds_half_to_even(spark):
    expected = {
        numerator: round(Fraction(100 * numerator, 200)) for numerator in range(201)
    }
    check(
        spark,
        lambda numerator: numbers.whole_percentage(numerator, F.lit(200)),
        expected,
        "bigint",
    )


def test_clean_title_preserves_accents_by_default(spark):
    title = " <b>Café</b>\N{ZERO WIDTH SPACE}  &amp;<!-- c -->\x85\xa0"
    check(spark, text.clean_title, {title: "Café  &amp;", None: None})
    check(
        spark,
        lambda html: text.clean_title(html, drop_latin1=True),
        {title: "Caf  &amp;"},
    )


def test_snippets_and_ellipses_count_code_points(spark):
    check(
        spark,
        lambda html: text.text_snippet(html, 4),
        {"\xa0🙂\n <i>b</i>\N{EM SPACE}c": "🙂 b ", None: None},
    )
    check(
        spark,
        lambda title: text.ellipsize(title, 2),
        {"🙂🙂": "🙂🙂", "🙂🙂🙂": "🙂🙂...", None: None},
    )


@hypothesis.settings(max_examples=15, deadline=None, database=None)
@hypothesis.given(st.lists(MALFORMED_MARKUP, min_size=40))
def test_strip_markup_matches_reference_regexes(spark, fragments):
    check(
        spark,
        text.strip_markup,
        {x: re.sub("<[^>]*>", "", re.sub("<!--[^>]*-->", "", x)) for x in fragments},
    )


def test_strip_markup_preserves_long_run_of_unclosed_tags(spark):
    unclosed_tags = "<!--<" * 400_000
    check(spark, lambda html: text.strip_markup(html) == html, {unclosed_tags: True})


def test_contains_word_matches_literal_whole_words(spark):
    expected = {
        "bi": True,
        "mobile": False,
        "mobile (bi)": True,
        "bi_x": False,
        "ébi": True,
        None: None,
    }
    check(spark, lambda title: text.contains_word(title, F.lit("bi")), expected)
    check(
        spark,
        lambda title: text.contains_word(title, F.lit(r"\E.")),
        {r"a \E. b": True, r"\Ex": False},
    )


def test_date_parsing_requires_valid_date_and_exact_format(spark):
    day = date(2024, 3, 5)
    invalid_inputs = [
        None,
        "",
        "March 5 2024",
        "March 5, 24",
        "February 30, 2024",
        "Marchy 5, 2024",
        "May 5, 0000",
    ]
    null_cases = dict.fromkeys(invalid_inputs)
    check(
        spark,
        dates.parse_date_text,
        {"March 5, 2024": day, "mARCH 05, 2024": day, "Mar 5, 2024": None} | null_cases,
    )
    all_format_cases = {
        "Mar 5, 2024": day,
        "2024-03-05": day,
        "2024-03-05 ": None,
    } | null_cases
    check(
        spark,
        lambda value: dates.parse_date_text(value, dates.DATE_FORMS),
        all_format_cases,
    )


def test_thirty_day_steps_skip_and_repeat_months(spark):
    december, january, february, march = date(2024, 12, 1), *(
        date(2025, month, 1) for month in (1, 2, 3)
    )
    check(
        spark,
        dates.trailing_months,
        {date(2025, 3, 31): [january, february, march]},
        "date",
    )
    expected = {
        date(2025, 3, 31): [january, march, march],
        march: [december, january, march],
    }
    check(spark, lambda day: dates.trailing_months(day, step="30d"), expected, "date")


def test_labels_and_urls(spark):
    day = date(2025, 1, 5)
    check(
        spark,
        lambda d: dates.period_label(dates.trailing_months(d)),
        {day: "November 2024 - January 2025"},
        "date",
    )
    check(
        spark,
        lambda d: dates.format_date_label(d, "short_day"),
        {day: "Jan 05, 2025"},
        "date",
    )
    check(
        spark,
        lambda t: dates.shorten_date_text(t, keep_commas=False),
        {"January 15, 2025": "January 15 2"},
    )
    expected = {day: "https://X.example/2025/january#A"}
    check(
        spark,
        lambda d: urls.section_url(
            urls.page_url(F.lit("https://X.example"), d), F.lit("A")
        ),
        expected,
        "date",
    )


def test_timestamps_ignore_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/Toronto"})
    start, end = (
        dates.timestamp_literal(datetime(2025, 3, 9, hour, 30)) for hour in (2, 3)
    )
    row = spark.range(1).select(start, dates.seconds_between(start, end)).first()
    assert tuple(row) == (datetime(2025, 3, 9, 2, 30), 3600)


def test_ga_substring_excludes_title_from_top_priority(spark):
    expected = {
        "X is Generally Available": 0,
        "Gateway is generally available": 3,
        "X is generally available (GA), was Beta": 2,
        "X leaves Beta for Public Preview": 1,
        None: 3,
    }
    check(spark, stages.stage_priority, expected)


def test_csv_fields(spark):
    expected = {
        "a, b ,,": ["a", " b ", "", ""],
        r'"a,\"b\"","",c"d,e\f': ['a,"b"', "", 'c"d', r"e\f"],
        '"' + "x," * 50_000 + '"': ["x," * 50_000],
    }
    check(spark, csv.csv_fields, expected)
    check(
        spark,
        csv.has_open_quote,
        dict.fromkeys(expected, False) | {'a,"b': True, r'"b\"': True},
    )
    check(spark, csv.is_blank, {"": True, " \t": True, " ,": False, "\xa0": False})
