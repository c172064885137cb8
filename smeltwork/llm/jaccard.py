"""Near-duplicate text detection using an exact, pigeonhole-based Jaccard similarity join on word shingles.

`segments` defines the signatures, and `probes` generates candidate pairs from the signature index. This module
builds that index, verifies candidates against their texts, and groups the links into connected components.
"""

import math
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltwork.llm.arrays import from_binary_array
from smeltwork.llm.probes import (
    allocate_probes,
    generate_candidate_pairs,
    prune_searches,
    find_hub_pairs,
    priced_entries,
)
from smeltwork.llm.segments import (
    DELETION,
    FLAG_BITS,
    SUMMARY_SCHEMA,
    VISITOR,
    Segmentation,
)
from smeltwork.llm.shingles import shingle_hashes, shingle_set
from smeltwork.llm.sieve import Entries, EntryLayout
from smeltwork.llm.steps import (
    filter_by_ids,
    find_exact_duplicates,
    dedup_by_id,
    label_connected_components,
    store,
    stored,
    text_or_empty,
)
from smeltwork.llm.workers import map_texts, task_count
from smeltwork.sources.scratch import materialize

# If probes average at most this many candidates, all remaining candidates are checked in a single pass.
_FEW_CANDIDATES = 256


def jaccard_components(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Cluster documents `(doc_id, text)` that are linked by a Jaccard similarity of at least `threshold`.

    Returns `doc_id`, `n_shingles` (the size of its shingle set) and `component_id` (the smallest id in its
    connected component). No link between components is missed, and every link is verified against the actual
    words. Documents that are already connected are not compared, so the number of comparisons is roughly
    linear in the size of a near-duplicate cluster.

    Text that is null or contains no words has no shingles and is never linked. Rows with a null id are dropped,
    and duplicate ids keep the greatest text. Other columns are ignored.
    """
    return _components(_prepare_texts(docs), Segmentation.of(threshold, shingle_words))


def jaccard_links(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return the links underlying `jaccard_components` as `doc_id`, a smaller `other_id` and their `similarity`.

    Documents with identical shingle sets link only to the first of them, which represents them in all other links.
    Every link between distinct sets is returned, so the output can be quadratic in near-duplicate cluster size.
    """
    return _links(_prepare_texts(docs), Segmentation.of(threshold, shingle_words))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest `doc_id` in each `jaccard_components` cluster."""
    components = jaccard_components(docs, threshold, shingle_words)
    duplicates = components.filter("doc_id != component_id").select("doc_id")
    return filter_by_ids(dedup_by_id(docs), duplicates, "left_anti")


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return dedup_by_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


@stored
def _links(texts: DataFrame, segmentation: Segmentation) -> DataFrame:
    sets, duplicates = _build_sets_and_duplicates(texts, segmentation)
    index, searches = _build_index(texts, sets, duplicates, segmentation)
    texts = _get_search_texts(searches, texts)
    entries = priced_entries(
        index, _open_searches(searches, duplicates.limit(0), texts, segmentation)
    )
    links = _verified(
        generate_candidate_pairs(
            allocate_probes(entries), entries, segmentation.threshold
        ),
        texts,
        segmentation,
    )
    canonical_links = links.select(
        F.greatest("doc_id", "other_id"), F.least("doc_id", "other_id"), "similarity"
    )
    return canonical_links.union(duplicates.withColumn("similarity", F.lit(1.0))).toDF(
        *links.columns
    )


@stored
def _components(texts: DataFrame, segmentation: Segmentation) -> DataFrame:
    sets, duplicates = _build_sets_and_duplicates(texts, segmentation)
    index, searches = _build_index(texts, sets, duplicates, segmentation)
    labels = _label_components(
        index, searches, _get_search_texts(searches, texts), segmentation
    )
    return (
        sets.join(duplicates, "doc_id", "left")
        .withColumn("node", F.coalesce("original", "doc_id"))
        .join(labels, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "node").alias("component_id"),
        )
    )


def _build_sets_and_duplicates(
    texts: DataFrame, segmentation: Segmentation
) -> tuple[DataFrame, DataFrame]:
    sets = materialize(map_texts(texts, segmentation.summarize, SUMMARY_SCHEMA))
    return sets, find_exact_duplicates(sets.filter("n_shingles > 0"))


def _build_index(
    texts: DataFrame, sets: DataFrame, duplicates: DataFrame, segmentation: Segmentation
) -> tuple[DataFrame, DataFrame]:
    """Build the index of shared signatures and the searches for sets that share enough signatures to be linked."""
    searches = sets.select(
        "*", F.posexplode(F.arrays_zip("spare", "blind")).alias("below", "probes")
    )
    band = F.col("band") - F.col("below")
    spare = F.col("probes.spare")
    blind = F.col("probes.blind")
    num_signatures, max_band, blind_bands = searches.agg(
        F.sum("n_shingles"), F.max("band"), F.collect_set(F.when(blind > spare, band))
    ).first()
    layout = EntryLayout(
        buckets=task_count(texts.sparkSession, num_signatures or 0),
        hash_bits=24,
        tag_bits=int(segmentation.segment_count(max_band or 0)).bit_length()
        + FLAG_BITS,
        payload_bits=FLAG_BITS,
        passive_mask=DELETION,
    )
    unique_texts = filter_by_ids(texts, duplicates.select("doc_id"), "left_anti")
    tag = F.col("tag")
    index = store(
        layout.shared(
            unique_texts, partial(segmentation.signatures, blind_bands)
        ).select(
            "key",
            "doc_id",
            F.shiftright(tag, FLAG_BITS).alias("segment"),
            (tag.bitwiseAND(DELETION) > 0).alias("deletion"),
            (tag.bitwiseAND(VISITOR) > 0).alias("visitor"),
        )
    )
    searches = searches.select(
        "doc_id",
        (F.col("below") == 1).alias("visitor"),
        F.col("n_shingles").alias("size"),
        "parities",
        F.when(band.isin(blind_bands), spare).otherwise(spare - blind).alias("spare"),
    )
    return index, store(prune_searches(index, searches, segmentation.threshold))


def _get_search_texts(searches: DataFrame, texts: DataFrame) -> DataFrame:
    return materialize(filter_by_ids(texts, searches.select("doc_id"), "left_semi"))


def _label_components(
    index: DataFrame, searches: DataFrame, texts: DataFrame, segmentation: Segmentation
) -> DataFrame:
    """Label every linked `node` with its connected `component`.

    Each set is first compared with a single hub. This connects a near-duplicate cluster, so its members need no
    further comparisons with each other. More hubs are tried while the candidate lists are long and still shrinking.
    The final pass compares all remaining candidates, so correctness does not depend on the hubs.
    """
    subsets = filter_by_ids(
        index.filter(~F.col("deletion")), searches.select("doc_id"), "left_semi"
    )
    initial_pairs = find_hub_pairs(subsets, subsets.filter(~F.col("visitor")), F.lit(1))
    labels = label_connected_components(
        _verified(initial_pairs, texts, segmentation).drop("similarity")
    )
    previous_cost = math.inf
    while True:
        entries = priced_entries(
            index, _open_searches(searches, labels, texts, segmentation)
        )
        probes = materialize(allocate_probes(entries))
        probe_count, cost = probes.agg(F.count("*"), F.sum("price")).first()
        if not probe_count:
            return labels
        if (
            is_final_pass := cost <= _FEW_CANDIDATES * probe_count
            or cost > previous_cost / 2
        ):
            pairs = generate_candidate_pairs(probes, entries, segmentation.threshold)
        else:
            pairs = find_hub_pairs(
                probes, entries.filter("indexed AND NOT deletion"), F.log1p("subsets")
            )
        links = _verified(pairs, texts, segmentation).drop("similarity")
        previous_cost = cost
        if not links.isEmpty():
            labels = label_connected_components(labels.union(links))
        if is_final_pass:
            return labels


@stored
def _open_searches(
    searches: DataFrame, labels: DataFrame, texts: DataFrame, segmentation: Segmentation
) -> DataFrame:
    """Return the searches that could still match another component, with their `component` and `reach`.

    Sets in different components can only share shingles that occur in multiple components. Counting those gives
    `reach`, an upper bound on the size of a matching set. This prunes short texts that share a boilerplate
    passage, which match on too many segments for any choice of probes to separate them.
    """

    def with_component(df: DataFrame) -> DataFrame:
        joined = df.join(labels.toDF("doc_id", "component"), "doc_id", "left")
        return joined.withColumn("component", F.coalesce("component", "doc_id"))

    num_shingles = searches.agg(F.sum("size")).first()[0] or 0
    layout = EntryLayout(
        task_count(texts.sparkSession, num_shingles),
        hash_bits=64,
        tag_bits=0,
        payload_bits=0,
    )
    shared_shingles = layout.shared(
        with_component(texts),
        partial(_shingles_by_component, segmentation.shingle_words),
    )
    component_keys = materialize(
        shared_shingles.select("key", F.col("doc_id").alias("component")).distinct()
    )
    cross_component_keys = materialize(
        component_keys.groupBy("key").count().filter("count > 1")
    )
    shared_counts = (
        component_keys.join(cross_component_keys, "key", "left_semi")
        .groupBy("component")
        .agg(F.count("*").alias("common"))
    )

    numerator, denominator = segmentation.threshold.as_integer_ratio()
    size = F.col("size")
    max_overlap = F.least("common", "size")
    max_match_size = (
        F.call_function(
            "div", max_overlap * (denominator + numerator), F.lit(numerator)
        )
        - size
    )
    return (
        with_component(searches)
        .join(shared_counts, "component")
        .filter(max_overlap * denominator >= size * numerator)
        .withColumn("reach", max_match_size)
    )


def _shingles_by_component(shingle_words: int, texts: pa.RecordBatch) -> Entries:
    hashes, counts = shingle_hashes(*from_binary_array(texts["text"]), shingle_words)
    return (
        np.repeat(texts["component"].to_numpy(), counts),
        hashes,
        np.zeros_like(hashes),
    )


@stored
def _verified(
    pairs: DataFrame, texts: DataFrame, segmentation: Segmentation
) -> DataFrame:
    text_pairs = (
        materialize(pairs.distinct())
        .join(texts, "doc_id")
        .join(texts.toDF("other_id", "other_text"), "other_id")
    )
    return map_texts(
        text_pairs,
        partial(_filter_similar_pairs, segmentation),
        "doc_id long, other_id long, similarity double",
    )


def _filter_similar_pairs(
    segmentation: Segmentation, pairs: pa.RecordBatch
) -> pa.RecordBatch:
    get_shingles = lru_cache(maxsize=4)(
        partial(shingle_set, size=segmentation.shingle_words)
    )

    def score_pair(text: bytes, other_text: bytes) -> float | None:
        left = get_shingles(text)
        right = get_shingles(other_text)
        intersection_size = len(left & right)
        similarity = Fraction(
            intersection_size, len(left) + len(right) - intersection_size
        )
        return float(similarity) if similarity >= segmentation.threshold else None

    texts = (
        pairs[name].cast(pa.large_binary()).to_pylist()
        for name in ("text", "other_text")
    )
    similarities = pa.array(map(score_pair, *texts), pa.float64())
    return (
        pairs.select(["doc_id", "other_id"])
        .append_column("similarity", similarities)
        .drop_null()
    )
