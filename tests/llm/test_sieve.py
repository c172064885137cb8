from collections import Counter

import numpy as np
import pyarrow as pa

from smeltwork.llm.arrays import from_binary_array, mix64
from smeltwork.llm.sieve import EntryLayout
from smeltwork.llm.workers import TASK_ENTRIES_CONF
from tests.llm.corpus import documents
from tests.support import rows

SIEVE = EntryLayout(buckets=50, hash_bits=40, tag_bits=16, payload_bits=16)


def test_returns_only_keys_shared_by_multiple_documents(spark, settings):
    settings(
        {TASK_ENTRIES_CONF: 1000, "spark.sql.execution.arrow.maxRecordsPerBatch": 40}
    )

    def extract_entries(batch):
        batch_keys = np.array(
            [text.split() for text in batch["text"].to_pylist()], np.uint64
        )
        return (
            np.repeat(batch["doc_id"].to_numpy(), 3),
            mix64(batch_keys.ravel()),
            batch_keys.ravel(),
        )

    # Key 0 is a hot key in the first batches and occurs once more in the last batch.
    keys_by_doc = {
        n: [1000 + n, 1000 + n, 0 if n < 200 or n == 599 else 2000 + n // 2]
        for n in range(600)
    }
    docs = documents(
        spark,
        [(doc_id, " ".join(map(str, keys))) for doc_id, keys in keys_by_doc.items()],
    )
    doc_frequency = Counter(key for keys in keys_by_doc.values() for key in set(keys))
    expected = sorted(
        (doc_id, key)
        for doc_id, keys in keys_by_doc.items()
        for key in keys
        if doc_frequency[key] > 1
    )
    assert rows(SIEVE.shared(docs, extract_entries), "doc_id", "tag") == expected


def test_entries_split_across_batches_are_reported_once():
    layout = EntryLayout(buckets=1, hash_bits=40, tag_bits=16, payload_bits=16)
    keys = np.random.default_rng(0).integers(400, size=600)
    batches = (
        layout._pack(ids, mix64(keys[ids].view(np.uint64)), keys[ids])
        for ids in np.arange(600).reshape(30, -1)
    )
    actual = pa.Table.from_batches(layout._sift(map(pa.table, batches)))
    assert (
        sorted(actual["doc_id"].to_pylist())
        == np.flatnonzero(np.bincount(keys)[keys] > 1).tolist()
    )


def test_hot_key_does_not_cause_task_skew():
    entries_per_task = Counter()
    for batch in np.arange(120_000).reshape(400, -1):
        packed = SIEVE._pack(
            batch,
            mix64((batch * (batch % 3 > 0)).view(np.uint64)),
            np.zeros_like(batch),
        )
        for task, count in zip(
            packed["task"].to_pylist(),
            np.diff(from_binary_array(packed["doc_ids"], np.int64)[1]),
            strict=True,
        ):
            entries_per_task[task] += count
    assert (
        entries_per_task.total() == 120_000
        and max(entries_per_task.values())
        < 1.5 * entries_per_task.total() / SIEVE.buckets
    )
