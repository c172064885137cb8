"""Generate candidate pairs from an inverted index of pigeonhole signatures.

The *index* has a `(key, doc_id, segment, deletion, visitor)` row for each signature shared between sets. A *search*
`(doc_id, visitor, size, parities, spare)` represents one set querying one band, and may skip `spare` probes.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltwork.llm.segments import PARITY_WORDS
from smeltwork.llm.steps import filter_by_ids, stored
from smeltwork.sources.scratch import materialize

_SEARCH_KEYS = ["doc_id", "visitor"]
# Long posting lists are salted into chunks of roughly this many sets.
_POSTING_CHUNK_SIZE = 256


def prune_searches(
    index: DataFrame, searches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep searches whose set shares enough segments to be on either side of a match.

    Both probes of an unshared segment fail, regardless of which set is probing. The bound includes a margin
    because a larger set may differ from this one in a few more shingles than this set's own search allows.
    """
    margin = (
        float((1 - threshold) / threshold - 2 * (1 - threshold) / (1 + threshold))
        * F.col("size")
        + 1
    )
    shared_counts = index.groupBy(*_SEARCH_KEYS).agg(
        F.count_distinct("segment").alias("segments")
    )
    has_enough_segments = 2 * F.col("segments") > F.col("spare") - F.when(
        F.col("visitor"), 0
    ).otherwise(margin)
    return (
        searches.join(shared_counts, _SEARCH_KEYS)
        .filter(has_enough_segments)
        .drop("segments")
    )


def find_hub_pairs(
    query_entries: DataFrame, subsets: DataFrame, weight: Column
) -> DataFrame:
    """Pair each set in `query_entries` with the hub that it matches on the most keys.

    A key's hub is the set in its posting list whose indexed `subsets` have the highest total `weight`.
    """
    total_weights = subsets.groupBy("doc_id").agg(F.sum(weight).alias("ties"))
    hubs = (
        subsets.join(total_weights, "doc_id")
        .groupBy("key")
        .agg(F.max(F.struct("ties", "doc_id"))["doc_id"].alias("hub"))
    )
    match_counts = (
        query_entries.join(materialize(hubs), "key")
        .filter("doc_id != hub")
        .groupBy("doc_id", "hub")
        .count()
    )
    return match_counts.groupBy("doc_id").agg(
        F.max_by("hub", "count").alias("other_id")
    )


@stored
def priced_entries(index: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the entries of keys that span multiple components, annotated with posting list lengths.

    `searches` must also include each set's `component` and `reach`, the maximum size of a matching set. A set is
    `indexed` in its own band if it can match a larger set. `subsets` and `deletions` count the indexed entries
    outside the entry's own component, and `least_size` is the minimum indexed set size. `in_largest` counts the
    indexed entries in the key's largest component and `in_others` counts the rest; `major` flags entries that
    belong to the largest component.
    """
    is_indexed = F.col("indexed")
    is_deletion = F.col("deletion")
    searches = searches.withColumn(
        "indexed", ~F.col("visitor") & (F.col("reach") >= F.col("size"))
    )
    entries = materialize(
        filter_by_ids(index, searches.select("doc_id"), "left_semi").join(
            searches, _SEARCH_KEYS
        )
    )
    component_stats = entries.groupBy("key", "component").agg(
        F.count_if(is_indexed & ~is_deletion).alias("subsets"),
        F.count_if(is_indexed & is_deletion).alias("deletions"),
        F.min(F.when(is_indexed, F.col("size"))).alias("smallest"),
        F.bool_and(is_deletion).alias("only_deletions"),
    )
    indexed_count = F.col("subsets") + F.col("deletions")
    key_stats = component_stats.groupBy("key").agg(
        ((F.count("*") > 1) & ~F.bool_and("only_deletions")).alias("can_match"),
        F.min("smallest").alias("least_size"),
        F.sum("subsets").alias("all_subsets"),
        F.sum("deletions").alias("all_deletions"),
        F.max_by("component", indexed_count).alias("largest"),
        F.max(indexed_count).alias("in_largest"),
        (F.sum(indexed_count) - F.max(indexed_count)).alias("in_others"),
    )
    lookup_costs = component_stats.join(
        materialize(key_stats.filter("can_match")), "key"
    ).select(
        "key",
        "component",
        "least_size",
        "in_largest",
        "in_others",
        (F.col("all_subsets") - F.col("subsets")).alias("subsets"),
        (F.col("all_deletions") - F.col("deletions")).alias("deletions"),
        (F.col("component") == F.col("largest")).alias("major"),
    )
    return entries.join(lookup_costs, ["key", "component"])


def allocate_probes(entries: DataFrame) -> DataFrame:
    """Return the `(key, deletion)` lookups that remain after each set skips its `spare` most expensive probes.

    A segment's first probe matches its subset against indexed subsets. The second matches the subset against
    indexed deletions, and its own deletions against indexed subsets. The second probe is ranked as at least as
    expensive as the first, so it is never selected without it.
    """
    is_deletion = F.col("deletion")

    def build_lookup(is_second: Column, match_deletions: bool, cost_col: str) -> Column:
        return F.struct(
            is_second.alias("second"),
            F.lit(match_deletions).alias("deletion"),
            F.col(cost_col).alias("price"),
        )

    lookups = F.array(
        F.when(F.col("subsets") > 0, build_lookup(is_deletion, False, "subsets")),
        F.when(
            ~is_deletion & (F.col("subsets") + F.col("deletions") > 0),
            build_lookup(F.lit(True), True, "deletions"),
        ),
    )
    passthrough_cols = (
        "key",
        "size",
        "parities",
        "reach",
        "component",
        "major",
        "in_largest",
        "in_others",
    )
    cost = F.sum("price").over(
        Window.partitionBy(*_SEARCH_KEYS, "segment").orderBy("second")
    )
    cost_desc_window = Window.partitionBy(*_SEARCH_KEYS).orderBy(
        F.desc("cost"), "segment", F.desc("second")
    )
    return (
        entries.filter(F.col("least_size") <= F.least("size", "reach"))
        .select(*_SEARCH_KEYS, *passthrough_cols, "segment", "spare", F.inline(lookups))
        .filter(F.isnotnull("price"))
        .repartition("doc_id")
        .withColumn("cost", cost)
        .withColumn("place", F.dense_rank().over(cost_desc_window))
        .filter("place > spare AND price > 0")
        .select("doc_id", *passthrough_cols, "deletion", "price")
    )


def generate_candidate_pairs(
    probes: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each set with the smaller sets from other components in the posting lists it probes.

    The largest component of each posting list gets a separate join key, which its own members do not probe.
    Pairs whose sizes or parity bitmaps rule out a match are filtered out.
    """
    posting_count = F.when(F.col("major"), F.col("in_largest")).otherwise(
        F.col("in_others")
    )
    size = F.col("size")
    num_salts = F.ceil(posting_count / _POSTING_CHUNK_SIZE)
    index_side = entries.filter("indexed").select(
        "key",
        "deletion",
        "major",
        F.pmod(F.xxhash64("doc_id"), num_salts).alias("part"),
        F.struct("size", "doc_id").alias("other"),
        F.col("component").alias("other_component"),
        F.col("reach").alias("other_reach"),
        F.col("parities").alias("other_parities"),
    )
    numerator, denominator = threshold.as_integer_ratio()
    xor_words = (
        F.col("parities")[i].bitwiseXOR(F.col("other_parities")[i])
        for i in range(PARITY_WORDS)
    )
    hamming_distance = sum(map(F.bit_count, xor_words)).cast("long")
    probe_side = probes.withColumn(
        "major", F.explode(F.array_distinct(F.array(F.lit(False), ~F.col("major"))))
    )
    return (
        probe_side.filter(posting_count > 0)
        .withColumn("part", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .join(index_side, ["key", "deletion", "major", "part"])
        .filter(
            (F.col("component") != F.col("other_component"))
            & (F.col("other") < F.struct("size", "doc_id"))
        )
        .filter(
            (F.col("other.size") <= F.col("reach")) & (size <= F.col("other_reach"))
        )
        .filter(
            hamming_distance * (denominator + numerator)
            <= (size + F.col("other.size")) * (denominator - numerator)
        )
        .select("doc_id", F.col("other.doc_id").alias("other_id"))
    )
