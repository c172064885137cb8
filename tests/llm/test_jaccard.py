import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from smeltwork.llm import jaccard, queries, sql
from smeltwork.llm.arrays import from_binary_array
from smeltwork.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from smeltwork.llm.segments import Segmentation
from smeltwork.llm.shingles import shingle_hashes
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_table_rows,
    generate_text,
    find_connected_components,
    words,
)
from tests.support import assert_matches_sql, data_dir, rows


def shingles(text, size=5):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def find_similar_pairs(shingle_sets, percent):
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets, reverse=True):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - n
        for (a, b), n in overlaps.items()
    }
    return {
        pair: n / union_sizes[pair]
        for pair, n in overlaps.items()
        if 100 * n >= percent * union_sizes[pair]
    }


def brute_force_clusters(texts, percent=75, size=5):
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    components = find_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets, percent)
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root_id)
        for doc_id, root_id in components.items()
    )


def brute_force_links(texts, percent, size):
    pairs = find_similar_pairs(
        {doc_id: shingles(text, size) for doc_id, text in texts.items()}, percent
    )
    duplicate_ids = {
        higher_id for (higher_id, _), similarity in pairs.items() if similarity == 1
    }
    return sorted(
        (a, b, score)
        for (a, b), score in pairs.items()
        if b not in duplicate_ids and (score == 1 or a not in duplicate_ids)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAb \n\x00\xa0É", max_size=40), min_size=1, max_size=5
    ),
    st.integers(1, 5),
)
def test_hash_counts_match_distinct_shingle_counts(texts, size):
    hashes, counts = shingle_hashes(
        *from_binary_array(pa.array(texts, pa.string())), size
    )
    assert counts.tolist() == [len(shingles(text, size)) for text in texts]
    assert len(np.unique(hashes)) == len(
        set().union(*(shingles(text, size) for text in texts))
    )


def test_generated_corpus_matches_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in generate_table_rows("documents")}
    result_df = queries.near_duplicate_texts(spark, data_dir("sf0.01"))
    assert rows(result_df) == brute_force_clusters(texts)
    assert_matches_sql(result_df, sql.NEAR_DUPLICATE_TEXTS, data_dir("sf0.01"))


@pytest.mark.parametrize(("percent", "size"), [(75, 5), (75, 1), (50, 2)])
def test_pairs_near_threshold_and_band_boundaries_match_brute_force(
    spark, percent, size
):
    rng = random.Random(percent + size)
    texts = [None, "", " \n\t", "", "One", "one ", "É", "é", "a b", "a  B", "a\xa0b"]
    for length in [*range(2, 45), *range(60, 75), *range(125, 140, 2), 260, 30_000]:
        text = generate_text(rng, length + size - 1)
        max_extra_words = length * (100 - percent) // percent
        texts += [text, f"{text} {generate_text(rng, max_extra_words + length % 2)}"]
        text = generate_text(rng, length + size - 1)
        texts += [
            text,
            replace_random_words(
                rng,
                text,
                length * (100 - percent) // (100 + percent) // size + length % 3,
            ),
        ]
    boilerplate = generate_text(rng, 60)
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(8, 22))}" for _ in range(60)
    ]
    rng.shuffle(texts)
    texts_by_id = {(index - 100) * 2**40: text for index, text in enumerate(texts)}
    components = jaccard_components(
        documents(spark, texts_by_id.items()), percent / 100, size
    )
    assert rows(components) == brute_force_clusters(texts_by_id, percent, size)
    links = jaccard_links(documents(spark, texts_by_id.items()), percent / 100, size)
    assert rows(links) == brute_force_links(texts_by_id, percent, size)


def test_finds_links_when_shingles_span_too_few_segments(spark):
    segmentation = Segmentation(Fraction(3, 4), 1)
    vocabulary = sorted(set(words(random.Random(1), 2000)))
    hashes = shingle_hashes(*from_binary_array(pa.array(vocabulary)), 1)[0]
    low_hash_words = [vocabulary[index] for index in np.argsort(hashes)[:40]]
    texts = {
        1: " ".join(low_hash_words[:28]),
        2: " ".join(low_hash_words[3:31]),
        3: " ".join(low_hash_words[12:40]),
    }
    summary = segmentation.summarize(
        pa.record_batch({"doc_id": [1], "text": [texts[1]]})
    ).to_pylist()[0]
    assert summary["blind"][0] > summary["spare"][0]
    components = jaccard_components(documents(spark, texts.items()), shingle_words=1)
    assert rows(components) == [(1, 28, 1), (2, 28, 1), (3, 28, 3)]


@pytest.mark.parametrize(
    "edits", [1, 2], ids=["all alike", "alike through the original"]
)
def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, monkeypatch, edits
):
    rng = random.Random(2)
    pair_counts = []
    original_verify = jaccard._verified
    base_text = generate_text(rng, 120)
    texts = dict(
        enumerate(
            [replace_random_words(rng, base_text, edits) for _ in range(500)]
            + [base_text] * 300
        )
    )

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    assert set(
        rows(jaccard_components(documents(spark, texts.items())), "component_id")
    ) == {(0,)}
    assert sum(pair_counts) < 5 * 500


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    docs = documents(
        spark,
        [
            (1, "a b"),
            (1, "a b"),
            (2, "a"),
            (2, "a b"),
            (None, "z"),
            (3, None),
            (4, None),
        ],
    )
    docs = docs.withColumns({"component_id": F.lit("mine"), "count": F.lit(7)})
    assert rows(drop_near_duplicates(docs)) == [
        (1, "a b", "mine", 7),
        (3, None, "mine", 7),
        (4, None, "mine", 7),
    ]


def test_empty_input(spark):
    assert rows(jaccard_components(documents(spark, []))) == []
