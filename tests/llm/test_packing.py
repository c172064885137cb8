import os
import random
import zlib
from collections import Counter
from functools import cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from smeltwork.llm import queries
from smeltwork.llm.bin_plan import plan_bins
from smeltwork.llm.packing import pack_pieces, build_sequences, tokenize_into_pieces
from smeltwork.llm.tokens import Encoder, Vocabulary
from tests.llm.corpus import documents, generate_table_rows, generate_text
from tests.support import data_dir, rows

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\r",
    "\t",
    "\xa0",
    "\u2003",
    "\x85",
    "\x1c",
    "a",
    "The",
    "é",
    "7",
    ",",
    ".",
    "'s",
    "'",
    "😀",
    "<|endoftext|>",
]


@cache
def encoders(file="byte_bpe_50k.json", parse_special=True):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], file).read_text()
    reference = Tokenizer.from_str(tokenizer_json)
    reference.encode_special_tokens = not parse_special
    return (
        Encoder(tokenizer_json, parse_special),
        lambda text: reference.encode(text or "", add_special_tokens=False).ids,
    )


def count_bins(runs):
    return sum(run.bins for run in runs)


def assert_contiguous(pieces, capacity):
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for _, sequence_pieces in groupby(sorted_pieces, lambda piece: piece.sequence_id):
        next_offset = 0
        for piece in sequence_pieces:
            assert piece.offset == next_offset
            next_offset += piece.length
        assert next_offset <= capacity


@pytest.mark.parametrize(
    "options", [(), ("byte_bpe_50k.json", False), ("word_bpe_49k.json",)]
)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_fragment_encoding_matches_reference_tokenizer(options, texts):
    encoder, reference_encode = encoders(*options)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(reference_encode, texts)
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**12)),
    st.integers(1, 30),
)
def test_bin_plan_assigns_every_piece_once(histogram, num_groups):
    assigned_counts = Counter()
    for run in plan_bins(histogram, 60, num_groups):
        assert run.bins > 0 and run.lengths and 0 <= run.free == 60 - sum(run.lengths)
        for length in run.lengths:
            assigned_counts[length] += run.bins
    assert assigned_counts == histogram


def test_configurations_use_fewer_bins_than_best_fit_alone():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert count_bins(plan_bins(histogram, 1000)) == 900
    assert count_bins(plan_bins(histogram, 1000, small_shares=[1])) == 1100


def test_generated_corpus_packs_within_one_percent_of_optimal(spark):
    pieces = queries.packed_pieces(spark, data_dir("sf0.01")).collect()
    ids = {
        doc["doc_id"]: np.array([*encoders()[1](doc["text"]), 0], "<u4")
        for doc in generate_table_rows("documents")
    }
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    assert all(
        piece.ids_crc32 == zlib.crc32(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert all(piece.length == 2048 for piece in pieces if piece.piece)
    assert_contiguous(pieces, 2048)
    assert (
        len({piece.sequence_id for piece in pieces})
        <= 1.01 * sum(map(len, ids.values())) / 2048
    )


def test_sequences_preserve_every_row_of_edge_case_corpus(spark, many_partitions):
    rng, capacity = random.Random(0), 64
    records = [(n, generate_text(rng, rng.randint(1, 14))) for n in range(80)] + [
        (80, generate_text(rng, 20_000))
    ]
    records += [
        (81, None),
        (82, ""),
        (None, "no id"),
        (83, " a" * 63),
        (84, " a" * 64),
        *[(85, "twice over")] * 40,
    ]
    docs = documents(spark, records).withColumn("length", F.lit("mine"))
    packed = pack_pieces(
        tokenize_into_pieces(docs, Vocabulary.load(spark), capacity).withColumn(
            "number", F.lit(1)
        ),
        capacity,
    )
    assert_contiguous(packed.collect(), capacity)

    expected = Counter()
    for doc_id, text in records:
        ids = [*encoders()[1](text), 0]
        expected.update(
            (doc_id, *ids[max(end - capacity, 0) : end])
            for end in range(len(ids), 0, -capacity)
        )
    actual = Counter(
        (doc_id, *ids.tolist())
        for row in build_sequences(packed).collect()
        for doc_id, ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1]),
            strict=True,
        )
    )
    assert actual == expected


def test_empty_input(spark):
    assert (
        rows(
            build_sequences(
                pack_pieces(
                    tokenize_into_pieces(documents(spark, []), Vocabulary.load(spark))
                )
            )
        )
        == []
    )
