"""Small input tables in which nearly every row is an edge case.

All people, addresses and pages are synthetic, and the CSV and HTML are intentionally malformed.
"""

from datetime import date, datetime, timedelta

from tests.support import section

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"


def _make_customer_row(
    seq, customer_id, day_offset, name=None, email=None, phone=None, **extra_fields
):
    ingested_at = datetime(2025, 1, 1, 3) + timedelta(days=day_offset)
    return {
        "source_seq": seq,
        "customer_id": customer_id,
        "customer_name": name,
        "email": email,
        "phone": phone,
        "ingestion_timestamp": ingested_at,
        "ingestion_date": str(ingested_at.date()),
        "pipeline_run_id": f"run-{day_offset}",
        "source_file": f"{seq % 3}.csv",
        **extra_fields,
    }


_BRONZE_ROWS = [
    _make_customer_row(1, None, 0, "No key"),
    _make_customer_row(
        2,
        "7",
        2,
        " Ann Lee ",
        " A@Example.COM ",
        "(202) 555-0101",
        postcode="001",
        territory="North",
    ),
    _make_customer_row(
        3,
        "007",
        35,
        "Ann Lee",
        None,
        "n/a",
        postcode="001",
        updated_at=datetime(2025, 3, 9),
    ),
    _make_customer_row(
        4,
        "+7\t",
        70,
        "Ann Lee",
        "a@example.com",
        "2025550101",
        postcode="001",
        segment="",
    ),
    _make_customer_row(
        5,
        " 7\n",
        70,
        "Anne Lee",
        "  ",
        "123",
        postcode="001",
        updated_at=datetime(2025, 1, 9),
    ),
    _make_customer_row(
        5,
        " 7\n",
        70,
        "Anne Lee",
        "  ",
        "123",
        postcode="001",
        updated_at=datetime(2025, 1, 9),
    ),
    _make_customer_row(
        6,
        "-2147483648",
        2,
        "ÁNN LEE",
        "a@example.com",
        "1",
        postcode="001",
        segment="retail",
    ),
    _make_customer_row(
        7,
        "2147483647",
        35,
        "🙂nne Lee",
        "b@example.com",
        "1",
        postcode="001",
        territory="north",
    ),
    _make_customer_row(
        8, "2147483648", 35, signup_date="2024-02-30", credit_limit="1e3"
    ),
    _make_customer_row(9, "7.0", 35, signup_date=" 2024-02-29\t", credit_limit="-1.50"),
    _make_customer_row(10, "７", 35, signup_date="2024-2-9", credit_limit="1."),
    _make_customer_row(11, "", 36, signup_date="", credit_limit=""),
    _make_customer_row(12, " \t", 36, updated_at=datetime(2025, 2, 4, 3)),
    _make_customer_row(
        13, f"7{NO_BREAK_SPACE}", 36, updated_at=datetime(2025, 2, 4, 2, 59, 59, 999999)
    ),
    _make_customer_row(14, "7\x01", 36, updated_at=datetime(1969, 12, 31, 23, 30)),
    _make_customer_row(15, "0", 2, "Al", "c@example.com", "55501", postcode="002"),
    _make_customer_row(16, "-0", 36, None, None, None, postcode="002"),
    _make_customer_row(
        17, "0" * 30, 95, "Al", "c@example.com", "55501", postcode="002", territory=""
    ),
    _make_customer_row(
        18,
        "1048576",
        95,
        "b",
        "",
        "12345",
        postcode="002",
        updated_at=datetime(2026, 1, 1),
    ),
    _make_customer_row(
        19, "9", 36, f"\tAl{NO_BREAK_SPACE}", "C@EXAMPLE.COM", "٣٤", postcode=""
    ),
    _make_customer_row(20, "10", 88),
]

_HEADER = "source_seq,customer_id,customer_name,email,phone"
_REDELIVERED_CSV = f'{_HEADER}\n1,7," Lee, \\"Ann\\" ",a@example.com,0101\n\n2,007,"",,\n{_HEADER}\n3,8\nx,9,Bo,,1,surplus'
_REORDERED_CSV = "phone,opt_in,customer_id,seen,big\r\n 1 ,TRUE,9,2024-02-29,4000000000\r\n2,false,x,2024-01-01 23:59:59,-1\r\n"


def _file(day, content, seconds=0.0):
    return {
        "landed_at": datetime(2025, 3, day) + timedelta(seconds=seconds),
        "content": content,
    }


_FILES = [
    _file(26, _REDELIVERED_CSV, 0.25),
    _file(25, _REDELIVERED_CSV, 0.5),
    _file(26, _REDELIVERED_CSV, 0.25),
    _file(24, ""),
    _file(26, ""),
    _file(26, f"{_HEADER},never_filled\n"),
    _file(30, _REORDERED_CSV),
    _file(30, "remarks,ratio\nno key column,1e-3\n#not a comment,2\n"),
]


def _make_check_row(
    table_name, minutes, record_count=100, status="OK", columns=9, error=None
):
    return {
        "table_name": table_name,
        "status": status,
        "record_count": record_count,
        "column_count": columns,
        "check_timestamp": datetime(2025, 3, 1, 23, 50) + timedelta(minutes=minutes),
        "error": error,
    }


_MINUTES_PER_DAY = 24 * 60

_CHECK_LOG_ROWS = [
    _make_check_row("a.b.bronze_customers", 0),
    _make_check_row("a.b.bronze_customers", 0),
    _make_check_row("a.b.silver_customers", 0, 90),
    _make_check_row("a.b.silver_customers", 9, 89),
    _make_check_row("a.b.silver_customers", 10, 50),
    _make_check_row("a.b.silver_customers", 10.01, 44, columns=8),
    _make_check_row("a.b.silver_customers", 3 * _MINUTES_PER_DAY, 105),
    _make_check_row("a.b.bronze_customers", _MINUTES_PER_DAY, 0, "FAILED", 0),
    _make_check_row("a.b.bronze_customers", 3 * _MINUTES_PER_DAY, 0, "ok", 0, "second"),
    _make_check_row("a.b.bronze_customers", 3 * _MINUTES_PER_DAY, 0, "ok", 0, "second"),
    _make_check_row("a.b.bronze_customers", 4 * _MINUTES_PER_DAY, 6_000_000_000),
    _make_check_row(
        "a.b.bronze_customers", 9 * _MINUTES_PER_DAY, 0, "FAILED", 0, "still failing"
    ),
    _make_check_row("bronze_customers", 1, 0),
    _make_check_row("silver_customers", 2, 5),
    _make_check_row("c.bronze_customers", 5),
    _make_check_row("c.silver_customers", 4, 1),
    _make_check_row("c.", 2 * _MINUTES_PER_DAY),
]


def _make_fetch_row(day_offset, html=None, **extra_fields):
    return {
        "fetched_at": datetime(2025, 2, 20) + timedelta(days=day_offset),
        "html": html,
        **extra_fields,
    }


def _make_redirect_row(url, target, status=301):
    return _make_fetch_row(1, site_id=3, url=url, status=status, redirect_url=target)


_MALFORMED_HTML = "".join(
    [
        " id=a>Before any heading</h2><p><strong>D</strong></p><p>x</p>",
        "<h2 id=undated>Undated</h2><p>x</p>",
        section(
            "'b' class='x'",
            f"Café{ZERO_WIDTH_SPACE} <!-- a -->agent<a href=#b></a>{NO_BREAK_SPACE}",
        ),
        section(
            '"c d"',
            "1 < 2 <!-- a > b --> beta",
            f" a{NO_BREAK_SPACE}\n b <> &amp; " + "long " * 60,
        ),
        "<h2 data-id=e>No id</h2><p><strong>D</strong></p><p>x</p>",
        "<h2 id=f></h2><p><strong>D</strong></p><p>x</p>",
        "<h2 id=g>No date</h2><p><strong></strong></p><p>x</p>",
        "<h2 id=h>No text</h2><p><strong>D</strong></p><p><p>x</p>",
        "<h2 id=i>Two</h2> ends</h2><p><strong>D</strong></p><p>x</p>",
        "<h2 id=j>Late close</h2><p><strong>D</strong>!</strong></p><p>x</p>",
        "<H2 id=k>Upper</H2><p><strong>D</strong></p><p>x</p>",
        f"<h2 id=b><b></b></h2>{NO_BREAK_SPACE}\n<p><strong> <i>D</i> </strong></p> <p>unclosed<p>next",
        "<h2 id=B>Cut off is generally available</h2><p><strong>D</strong></p><p>te<x",
    ]
)

_FETCHES = [
    _make_fetch_row(0, section("b", "First") + section("gone", "Withdrawn")),
    _make_fetch_row(0, section("b", "Second") + section("b", "Repeat")),
    _make_fetch_row(15, section("b", "First")),
    _make_fetch_row(16, _MALFORMED_HTML),
    _make_fetch_row(0, section("x", "Mobile"), month_start=date(2025, 2, 1)),
    _make_fetch_row(1, "", month_start=date(2025, 2, 1)),
    _make_fetch_row(
        2, section("x", "Error page"), month_start=date(2025, 2, 1), status=503
    ),
    _make_fetch_row(2, section("x", "Too old"), month_start=date(2024, 12, 1)),
    _make_fetch_row(2, site_id=2),
    _make_fetch_row(
        3,
        site_id=2,
        month_start=date(2025, 1, 1),
        url="broken",
        status=None,
        error="timed out",
    ),
    *[_make_redirect_row(f"chain{n}", f"chain{n + 1}") for n in range(5)],
    _make_redirect_row("chain5", "broken", 399),
    _make_redirect_row("self", "self"),
    _make_redirect_row("into", "ping"),
    _make_redirect_row("ping", "pong"),
    _make_redirect_row("pong", "ping"),
    _make_redirect_row("lost", "nowhere"),
    _make_redirect_row("stops", "no target"),
    _make_redirect_row("no target", None),
]

_TITLES_AND_DATES = [
    (None, None),
    ("", ""),
    ("Mobile layout is generally available", "March 5, 2024"),
    ("Gateway is generally available", " march 05, 2024 "),
    ("AGENT dashboard (GA)", "MAY 5, 2024"),
    ("Agent  dashboard (Beta)", "Sep 30, 2023"),
    ("agent dashboard is in Public Preview", "Sept 3, 2023"),
    ("Agent dashboard is deprecated, beta ends", "February 30, 2024"),
    ("BI_tools and mobile BI", "2024-03-05"),
    ("Workflow " + "🙂" * 90, "2024-3-5"),
    ("C++ (new) runtime.", "March  5, 2024"),
    ("Quiet region opens", "March 5-7, 2024"),
    ("Quiet region quiet", "March 5, 2024\n"),
    ("Zonal prices", "March 5, 20245"),
    ("a b", "   "),
    *[(f"Pipeline {n} in beta", "July 9, 2023") for n in range(8)],
]

_NOTES = [
    {
        "note_id": n,
        "site_id": 1 if n % 7 else 9,
        "month_start": date(2024, 3 - n % 3, 1),
        "title": title,
        "date_text": date_text,
        "editor_pick": True if n >= 15 else None if n % 2 else False,
    }
    for n, (title, date_text) in enumerate(_TITLES_AND_DATES)
]

_RULES = [
    (9, "AI", "agent"),
    (10, "BI", "dashboard"),
    (11, "BI", "bi"),
    (2, "Code", "c++ (new)"),
    (30, "Code", "runtime."),
    (31, "Engineering", "flow"),
    (32, "Engineering", "pipeline"),
    (33, "Never", "\\E.*"),
]

EDGE_CASE_TABLES = {
    "bronze_history": _BRONZE_ROWS,
    "customer_files": _FILES,
    "match_reviews": [
        {
            "review_id": 2**40 + left,
            "left_seq": left,
            "right_seq": right,
            "queued_at": datetime(2025, 3, day),
            "same_person": same_person,
        }
        for left, right, day, same_person in [
            (2, 5, 1, True),
            (5, 2**40, 2, False),
            (2**41, 2**42, 20, None),
        ]
    ],
    "validation_history": _CHECK_LOG_ROWS,
    "release_sites": [
        {"base_url": "https://Docs.example/"},
        {"base_url": ""},
        {"site_id": 4, "base_url": "x"},
    ],
    "page_fetches": _FETCHES,
    "release_notes": [*_NOTES, _NOTES[2], _NOTES[-1], _NOTES[-1]],
    "category_rules": [
        {"rule_id": n, "category": category, "keyword": keyword}
        for n, category, keyword in _RULES
    ],
    "pages": [
        {"html": None},
        {
            "html": "<h1></h1><h1 class=a>One<!-- c --></h1><div><p> a\n b<p>next<h1>Open<h1>Bare</h1><p></p>"
        },
        {
            "html": "<script>'</p>'</script><H1>Upper</H1><h1>Last</h1><p class=x>skipped</p><p>to the end"
        },
    ],
}
