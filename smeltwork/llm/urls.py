"""Classify pages by URL against rule lists and blocklists of any size.

Each URL yields a few join keys: its canonical form, and every combination of parent domain and path prefix
that a rule could match. A Bloom filter built from the lists drops nearly all keys before the shuffle. Only
the candidates are shuffled, into an exact hash join that removes the false positives.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.columns import make_unique_name
from smeltwork.llm.bloom import BloomFilter
from smeltwork.operators.skew import fits_broadcast
from smeltwork.sources.scratch import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that only record where a visitor came from.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|ref)(=|\z)"
_LISTED, _RULE = "url ", "rule "


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _URL_PATTERN, group_index
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, with A-Z lowercased; empty if there is none."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or null if it has no host.

    Removes the scheme, user info, `www.`, default port, fragment, tracking parameters, index file, and
    repeated or trailing slashes, and sorts the query parameters.
    """
    url = F.trim(url)
    host = F.regexp_replace(url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.regexp_replace(url_path(url), r"/\.?(?=/)|/(index\.(html?|php))?\z", "")
    params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    blocklist_df: DataFrame,
    filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Add or replace the columns `host`, `path`, `rule`, `listed` and `verdict` on every row of `pages_df`.

    A rule `(host, path, verdict)` matches pages on its host or any subdomain whose path starts with the
    rule's path. The longest rule takes precedence, then the longer host, then `block` over `allow`. A page
    with no matching rule is blocked if it is `listed`, meaning its `url` has the same canonical form as one
    in `blocklist_df`. All other pages are allowed, including those whose `url` is null or has no `://`.

    Duplicate pages get the same verdict. A null rule path is treated as empty. Rules without a host or verdict and
    blocklist URLs without a host are ignored. `filter_bytes` caps the broadcast Bloom filter without affecting results.
    """
    lookup_df = materialize(_build_rule_lookup(rules_df, blocklist_df))
    max_labels, path_lengths = lookup_df.agg(
        F.max("labels"), F.collect_set("path_length")
    ).first()
    bloom = BloomFilter.of(lookup_df.select("key"), max_bytes=filter_bytes)

    url = F.col("url")
    parsed_df = pages_df.drop("rule", "listed", "verdict").withColumns(
        {"host": url_host(url), "path": url_path(url)}
    )
    keys = F.array_append(
        _candidate_rule_keys(max_labels or 1, path_lengths),
        F.concat(F.lit(_LISTED), canonical_url(url)),
    )
    candidates_df = parsed_df.select(url, keys.alias("keys")).select(
        url, F.explode(bloom.possible(F.col("keys"))).alias("key")
    )
    matches_df = (
        candidates_df.join(lookup_df.hint("shuffle_hash"), "key")
        .groupBy("url")
        .agg(
            F.max("match").alias("match"), F.bool_or(F.isnull("match")).alias("listed")
        )
        .select("url", "match.rule", "listed", "match.verdict")
    )
    is_listed = F.coalesce("listed", F.lit(False))
    return _join_matches(parsed_df, materialize(matches_df), bloom, keys).withColumns(
        {
            "listed": is_listed,
            "verdict": F.coalesce(
                "verdict", F.when(is_listed, "block").otherwise("allow")
            ),
        }
    )


def _join_matches(
    pages_df: DataFrame, matches_df: DataFrame, bloom: BloomFilter, keys: Column
) -> DataFrame:
    """Left join on `url`. If the join needs a shuffle, pages with no Bloom filter hit bypass it."""
    if fits_broadcast(matches_df):
        return pages_df.join(matches_df, "url", "left")
    hits_col = make_unique_name("hits", pages_df.columns)
    probed_df = pages_df.withColumn(hits_col, keys).withColumn(
        hits_col, F.size(bloom.possible(F.col(hits_col)))
    )
    joined_df = probed_df.filter(F.col(hits_col) > 0).join(matches_df, "url", "left")
    return joined_df.unionByName(
        probed_df.filter(F.col(hits_col) == 0), allowMissingColumns=True
    ).drop(hits_col)


def _build_rule_lookup(rules_df: DataFrame, blocklist_df: DataFrame) -> DataFrame:
    """Union the rules and blocklist into a lookup by `key`. Only rules have a `match`; the greatest takes precedence."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    rule_keys_df = rules_df.filter((host != "") & F.isnotnull("verdict")).select(
        F.concat(F.lit(_RULE), rule).alias("key"),
        F.struct(
            F.length(rule).alias("length"),
            F.length(host).alias("host_length"),
            rule.alias("rule"),
            "verdict",
        ).alias("match"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )
    url_keys_df = blocklist_df.select(
        F.concat(F.lit(_LISTED), canonical_url(F.col("url"))).alias("key")
    ).dropna()
    return rule_keys_df.unionByName(url_keys_df, allowMissingColumns=True).distinct()


def _candidate_rule_keys(max_labels: int, path_lengths: list[int]) -> Column:
    """Build all rule keys that could match a row's `host` and `path`, for the given domain depth and path lengths."""
    host, path = F.col("host"), F.col("path")
    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split(host, r"\.")), F.lit(max_labels))
    )
    prefix_lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"), lambda length: length <= F.length(path)
    )

    def build_domain_keys(depth: Column) -> Column:
        domain = F.call_function("substring_index", host, F.lit("."), -depth)
        return F.transform(
            prefix_lengths,
            lambda length: F.concat(F.lit(_RULE), domain, F.left(path, length)),
        )

    return F.flatten(F.transform(depths, build_domain_keys))
