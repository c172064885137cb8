import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from smeltwork.sources.datasets import dataset_path, create_local_dataframe, load
from smeltwork.sources.scratch import materialize
from tests.llm.corpus import documents, replace_random_words, generate_text
from tests.support import rows

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, output_dir, records, labels):
    docs = documents(
        spark,
        [
            (doc_id, text, None, source, len(text or ""))
            for doc_id, text, source in records
        ],
        DOCS_SCHEMA,
    )
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("score", "spans", "position", "others", "odd.name")
    }
    docs.withColumns(conflicting_columns).write.parquet(
        dataset_path(output_dir, "documents")
    )
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        dataset_path(output_dir, "labels")
    )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    texts = {doc_id: generate_text(rng, 150) for doc_id in range(100)}
    low_quality_ids = set(range(60, 90))
    texts |= {doc_id: texts[doc_id].replace(" ", "### ") for doc_id in low_quality_ids}
    passage = generate_text(rng, 60)
    texts |= {
        91: texts[1],
        92: replace_random_words(rng, texts[2], 2),
        3: f"{texts[3]} {passage}",
        93: f"{passage}\n{texts[93]}",
    }
    records = [
        (doc_id, text, ("a", "b", None)[doc_id % 3]) for doc_id, text in texts.items()
    ]
    records += [records[5], (None, generate_text(rng, 150), "a"), (100, None, "a")]
    input_dir = write_tables(
        spark,
        tmp_path,
        records,
        [(doc_id, int(doc_id not in low_quality_ids)) for doc_id in range(90)],
    )

    docs = load(spark, input_dir, "documents")
    stage_outputs = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, input_dir))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, trimmed, mixed, packed = stage_outputs

    assert {row.doc_id for row in filtered} - {
        None,
        100,
    } == texts.keys() - low_quality_ids
    assert sorted(row.doc_id for row in deduplicated if row.text) == sorted(
        texts.keys() - low_quality_ids - {91, 92}
    )
    assert {
        row.doc_id: row.text for row in trimmed if row.text != texts.get(row.doc_id)
    } == {93: texts[93].removeprefix(passage)}
    assert set(mixed) <= set(trimmed) and max(Counter(mixed).values()) == 2
    assert all(
        row.n_chars == len(row.text) and row[5:] == ("mine",) * 5 for row in mixed
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))) == []
