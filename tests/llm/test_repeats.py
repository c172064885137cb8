import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from smeltwork.llm import queries
from smeltwork.llm.doubling import _dense_ranks, find_repeated_windows
from smeltwork.llm.repeats import remove_duplicate_substrings
from smeltwork.llm.steps import store
from smeltwork.llm.workers import TASK_ENTRIES_CONF
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_table_rows,
    generate_text,
)
from tests.support import data_dir, rows


def brute_force_remove_repeats(texts, window=50):
    """Return the duplicate spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, substring in enumerate(windows):
            if substring in seen:
                duplicate_mask[start : start + window] = b"\1" * window
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
    return results


@settings(deadline=None)
@given(
    st.integers(1, 16).flatmap(
        lambda n: st.lists(
            st.lists(st.sampled_from([0, 1, 255]), min_size=n, max_size=n)
        )
    )
)
def test_dense_ranks_follow_key_order(keys):
    distinct_keys = sorted(set(map(tuple, keys)))
    ranks, representative_indices = _dense_ranks(
        np.array(keys, np.uint8).reshape(len(keys), len(keys[0]) if keys else 8)
    )
    assert ranks.tolist() == [distinct_keys.index(tuple(key)) for key in keys]
    assert [tuple(keys[index]) for index in representative_indices] == distinct_keys


def test_generated_corpus_matches_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in generate_table_rows("documents")}
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert rows(queries.repeated_passages(spark, data_dir("sf0.01"))) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force_remove_repeats(texts).items()
    ]


@pytest.mark.parametrize("window", [6, 50, 120])
def test_overlapping_periodic_and_boundary_cases_match_brute_force(
    spark, settings, window
):
    settings({TASK_ENTRIES_CONF: 20_000})
    rng = random.Random(window)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 45_000)
    digits = "".join(rng.choices("0123456789", k=2 * window))
    texts = [
        None,
        "",
        "x" * (window - 1),
        "x" * (window - 1),
        "y" * 900,
        "y" * window,
        "\0" * 300,
        "\0" * 200,
    ]
    texts += [
        "ab" * 200,
        "ba" * 100 + "c",
        digits[:window],
        digits[window:],
        digits[1:-1],
        digits,
        digits,
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 3),
        3 * generate_text(rng, 30),
    ]
    texts += [
        f"{generate_text(rng, 9)} {replace_random_words(rng, passage, n % 3)} {generate_text(rng, n % 9)}"
        for n in range(150)
    ]
    texts += [
        "".join(rng.choices(["ab" * 9, "c" * 17, "é" * 11], k=25)) for _ in range(30)
    ]
    texts_by_id = {(index - 20) * 2**40: text for index, text in enumerate(texts)}
    actual = remove_duplicate_substrings(
        documents(spark, texts_by_id.items()), window
    ).collect()
    assert {
        row.doc_id: (list(map(tuple, row.spans)), row.kept_bytes) for row in actual
    } == brute_force_remove_repeats(texts_by_id, window)


def test_preserves_valid_utf8_and_handles_nulls_and_duplicate_ids(spark):
    # In UTF-8, the accented letters share their first byte, and `é` and `©` share their last byte.
    records = [
        (1, "é12345678é"),
        (2, "©12345678è"),
        (2, "!"),
        (None, "12345678"),
        (3, None),
        (3, None),
    ]
    docs = documents(spark, records).withColumns(
        {"spans": F.lit(0), "start": F.lit("mine")}
    )
    assert rows(
        remove_duplicate_substrings(docs, 8),
        "doc_id",
        "kept_bytes",
        "kept_text",
        "start",
    ) == [
        (1, "é12345678é".encode(), "é12345678é", "mine"),
        (2, b"\xc2\xa8", "©è", "mine"),
        (3, b"", None, "mine"),
    ]


def test_sorting_terminates_when_all_ranks_are_unique(spark):
    records = [
        (doc_id, 0, random.Random(doc_id).randbytes(200), 0) for doc_id in range(5)
    ]
    assert (
        rows(
            find_repeated_windows(
                documents(
                    spark,
                    records,
                    "doc_id long, start long, text binary, likeness long",
                ),
                50,
            )
        )
        == []
    )


def test_reranking_is_split_across_shuffles(spark, settings, monkeypatch):
    def store_spy(df, folder=None):
        stored_df = store(df, folder)
        if "symbols" in stored_df.columns:
            block_counts.append(stored_df.count())
        return stored_df

    block_counts = []
    settings({TASK_ENTRIES_CONF: 2000})
    monkeypatch.setattr("smeltwork.llm.doubling.store", store_spy)
    records = [
        (doc_id, 0, random.Random(doc_id // 2).randbytes(500), 0)
        for doc_id in range(90)
    ]
    passages = documents(
        spark, records, "doc_id long, start long, text binary, likeness long"
    )
    assert rows(find_repeated_windows(passages, 26)) == [
        (doc_id, 0, 500) for doc_id in range(1, 90, 2)
    ]
    total_blocks, *reranked_counts = block_counts
    assert (
        sum(reranked_counts) == total_blocks
        and max(reranked_counts) < 0.6 * total_blocks
    )


def test_no_documents(spark):
    assert rows(remove_duplicate_substrings(documents(spark, []))) == []
