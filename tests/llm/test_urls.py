from collections import Counter

import pytest
from pyspark.sql import functions as F

from smeltwork.llm.bloom import BloomFilter
from smeltwork.llm.urls import canonical_url, classify_urls
from smeltwork.sources.datasets import create_local_dataframe
from tests.support import rows

RULES_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("net", "/", "block"),
    ("Example.net", "/en/", "allow"),
    ("example.com", "/de", "block"),
    ("example.com", "/de", "allow"),
    ("any.example", None, "block"),
    (None, "/", "block"),
    ("org", "/", None),
]
VERDICT_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("a.example.net/x", "", "", None, "allow"),
    (
        "http://A.Example.NET/en/X?q=/1#f",
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net?x=/en/", "example.net", "", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    (
        "x://É.example.com/demo\n://b.net/",
        "É.example.com",
        "/demo\n://b.net/",
        "example.com/de",
        "block",
    ),
    ("http://any.example", "any.example", "", "any.example", "block"),
    ("http://" + "a." * 50_000 + "net/", "a." * 50_000 + "net", "/", "net/", "block"),
    (
        "https://www.shop.example.org/offer/?utm_source=x",
        "www.shop.example.org",
        "/offer/",
        None,
        "block",
    ),
    ("https://shop.example.org/offer/2", "shop.example.org", "/offer/2", None, "allow"),
]


def make_urls_df(spark, urls):
    return create_local_dataframe(spark, [(url,) for url in urls], "url string")


def test_urls_are_normalized_to_canonical_form(spark):
    expected = {
        " HTTPS://user@WWW.Site.example.:443//a/./b/index.html?z=1&utm_medium=m&a=2#top": "site.example/a/b?a=2&z=1",
        "http://site.example/": "site.example",
        "http://site.example:8080/A?reference=1": "site.example:8080/A?reference=1",
        "site.example/a": None,
    }
    assert (
        dict(
            make_urls_df(spark, expected)
            .select("url", canonical_url(F.col("url")))
            .collect()
        )
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).select(F.col("id").cast("string").alias("key"), "id")
    bloom = BloomFilter.of(keys.filter("id < 20000").select("key"))
    hits = keys.filter(F.size(bloom.possible(F.array("key"))) > 0)
    assert (
        hits.filter("id < 20000").count() == 20_000
        and hits.filter("id >= 20000").count() < 100
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
@pytest.mark.parametrize("filter_bytes", [32, 1 << 20])
def test_verdicts_are_exact_regardless_of_bloom_filter_saturation(
    spark, settings, filter_bytes, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    blocked_urls = [
        "http://shop.example.org/offer",
        "http://a.example.net/en/X?q=/1",
        None,
        "junk",
    ]
    blocklist_df = make_urls_df(
        spark,
        blocked_urls + [f"http://other.example/{number}" for number in range(2000)],
    )
    pages = make_urls_df(spark, [url for url, *_ in VERDICT_CASES * 2]).withColumns(
        {"verdict": F.lit(1), "key": F.lit("mine")}
    )
    classified_df = classify_urls(
        pages,
        create_local_dataframe(spark, RULES * 2, RULES_SCHEMA),
        blocklist_df,
        filter_bytes,
    )
    actual = classified_df.select(
        "url", "host", "path", "rule", "verdict", "key"
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        [(*row, "mine") for row in VERDICT_CASES * 2], key=str
    )


def count_shuffled_rows(plan) -> int:
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    descendant_total = sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return descendant_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_pages_without_bloom_filter_hits_are_not_shuffled(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    urls = [f"http://site.example/{number}" for number in range(2000)]
    pages = make_urls_df(spark, urls + [None] * 1000).withColumns(
        {"odd.name": F.lit(1), "Hits": F.lit(7)}
    )
    classified_df = classify_urls(
        pages,
        create_local_dataframe(spark, RULES, RULES_SCHEMA),
        make_urls_df(spark, urls[:50]),
    )
    assert Counter((page.verdict, page.Hits) for page in classified_df.collect()) == {
        ("block", 7): 50,
        ("allow", 7): 2950,
    }
    assert (
        100
        <= count_shuffled_rows(classified_df._jdf.queryExecution().executedPlan())
        < 200
    )


def test_empty_tables(spark):
    empty_rules = create_local_dataframe(spark, [], RULES_SCHEMA)
    empty_urls = make_urls_df(spark, [])
    assert rows(
        classify_urls(make_urls_df(spark, ["http://a.net/"]), empty_rules, empty_urls),
        "verdict",
    ) == [("allow",)]
    assert (
        rows(
            classify_urls(
                empty_urls,
                create_local_dataframe(spark, RULES, RULES_SCHEMA),
                empty_urls,
            )
        )
        == []
    )
