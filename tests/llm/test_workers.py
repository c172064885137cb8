import pyarrow as pa

from smeltwork.llm.packing import tokenize_into_pieces
from smeltwork.llm.tokens import Vocabulary
from smeltwork.llm.workers import map_batches
from tests.support import values


def test_workers_release_token_cache_when_running_other_tasks(spark):
    def report_allocated_bytes(batch):
        yield pa.record_batch({"held": [pa.total_allocated_bytes()]})

    # Unique synthetic words leave about 2 MB in the token cache of each task's worker.
    text_expr = "concat_ws(' ', transform(sequence(1, 40000), n -> hex(xxhash64(id, n)))) AS text"
    docs = spark.range(0, 2, 1, 2).selectExpr("id AS doc_id", text_expr)
    assert tokenize_into_pieces(docs, Vocabulary.load(spark)).count() > 2

    num_tasks = 6 * spark.sparkContext.defaultParallelism
    for _ in range(2):
        allocated_bytes = values(
            map_batches(
                spark.range(0, num_tasks, 1, num_tasks),
                report_allocated_bytes,
                "held long",
            ),
            "held",
        )
    assert max(allocated_bytes) < 1 << 20
