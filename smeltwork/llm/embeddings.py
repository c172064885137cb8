"""Near-duplicate vector detection using Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, cosine similarity `c` corresponds to distance `sqrt(2 - 2c)`. Each hash table buckets the
normalized vectors by several quantized Gaussian projections, and vectors within a bucket are compared exactly.
A pair is counted only in the first table where it collides, so pairs are never materialized or deduplicated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.columns import row_fingerprint
from smeltwork.llm.arrays import changes, run_offsets, mix64
from smeltwork.llm.steps import dedup_by_id, label_connected_components, store, stored
from smeltwork.llm.workers import map_batches, map_groups
from smeltwork.session import get_shuffle_partitions
from smeltwork.sources.scratch import materialize

# Quantization grid width, as a multiple of the distance at the similarity threshold.
_GRID_WIDTH = 4.0
# Target number of unrelated vectors per bucket. Comparing them is cheaper than adding more hash tables.
_TARGET_BUCKET_SIZE = 256
# Skewed buckets are split into parts of about this many vectors. Each pair of parts is one unit of work (a tile).
_TILE_SIZE = 1024
_VALUES_PER_TASK = 1 << 21
_LINKS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "links": pa.int64(), "reaches": pa.int64()}
)


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that one projection maps two points `distance` apart to the same grid cell."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(
        2 / math.pi
    ) / ratio * -math.expm1(-(ratio**2) / 2)


@dataclass(frozen=True)
class HashTables:
    """LSH parameters: the number of `tables`, the `projections` per table and the quantization grid `width`."""

    tables: int
    projections: int
    width: float
    seed: int

    @classmethod
    def sized_for(
        cls, vectors: int, threshold: float, recall: float, seed: int
    ) -> "HashTables":
        """Choose parameters that keep buckets small and find a pair at `threshold` with probability `recall`."""
        radius = math.sqrt(2 - 2 * threshold)
        p_near, p_far = (
            _collision_probability(distance, _GRID_WIDTH * radius)
            for distance in (radius, math.sqrt(2))
        )
        projections = max(
            2, math.ceil(math.log(_TARGET_BUCKET_SIZE / max(vectors, 1), p_far))
        )
        return cls(
            math.ceil(math.log(1 - recall, 1 - p_near**projections)),
            projections,
            _GRID_WIDTH * radius,
            seed,
        )

    def buckets(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each unit vector's bucket id in `table`. Bucket ids are specific to the table and dimension."""
        rng = np.random.default_rng([self.seed, table, unit_vectors.shape[1]])
        directions = rng.standard_normal((unit_vectors.shape[1], self.projections))
        cells = np.floor(
            unit_vectors @ directions / self.width + rng.random(self.projections)
        ).astype(np.int64)
        salts = rng.integers(1 << 64, size=self.projections, dtype=np.uint64)
        return mix64(cells.view(np.uint64) + salts).sum(axis=1).view(np.int64)


@stored
def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    tables_at_once: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Link rows `(vec_id, embedding)` whose cosine similarity, in double precision, is at least `threshold`.

    Returns `vec_id`, `n_links` (the number of linked vectors), `component_id` (the smallest id in its connected
    component) and `kept` (whether `vec_id` equals `component_id`). Pairs below the threshold are never linked.
    Pairs at the threshold are found with probability `recall`, and more similar pairs with higher probability.
    The shuffle holds about `tables_at_once` copies of the vectors at a time.

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked. Neither are
    vectors of different dimensions. Rows with a null id are dropped, and duplicate ids keep the greatest
    vector. Other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie strictly between 0 and 1")
    df = dedup_by_id(
        vectors.select(F.col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    digest = F.when(
        is_finite & F.exists("embedding", lambda x: x != 0),
        F.struct(*row_fingerprint(["embedding"])),
    )
    df = df.withColumn("digest", digest)
    distinct_vectors = materialize(
        df.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    matches = _search_neighbors(
        distinct_vectors.drop("digest"), threshold, recall, tables_at_once, seed
    )

    labels = label_connected_components(
        matches.filter("vec_id != reaches").select("vec_id", "reaches").distinct()
    )
    results_by_digest = (
        distinct_vectors.join(
            matches.groupBy("vec_id").agg(F.sum("links").alias("links")),
            "vec_id",
            "left",
        )
        .join(labels.toDF("vec_id", "component"), "vec_id", "left")
        .select(
            "digest",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "vec_id").alias("component"),
        )
    )
    component = F.coalesce("component", "vec_id")
    return df.join(materialize(results_by_digest), "digest", "left").select(
        "vec_id",
        F.zeroifnull("links").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def _search_neighbors(
    vectors: DataFrame, threshold: float, recall: float, tables_at_once: int, seed: int
) -> DataFrame:
    """Return each linked vector's per-tile link count (`links`) and its component root in that tile (`reaches`)."""
    hashing = HashTables.sized_for(vectors.count(), threshold, recall, seed)
    entries = materialize(
        map_batches(
            vectors,
            partial(_hash_vectors, hashing),
            "vec_id long, table long, bucket long",
        )
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .count()
        .filter("count > 1")
        .select("bucket", F.ceil(F.col("count") / _TILE_SIZE).alias("parts"))
    )
    bucket_list = F.collect_list(F.struct("table", "bucket", "parts")).alias("places")
    indexed = store(
        vectors.join(
            entries.join(materialize(shared_buckets), "bucket")
            .groupBy("vec_id")
            .agg(bucket_list),
            "vec_id",
        )
    )

    part = F.col("part")
    other_part = F.col("other_part")
    tiles = (
        indexed.select("vec_id", "copies", "embedding", F.inline("places"))
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn(
            "tile",
            F.xxhash64(
                "bucket", F.least(part, other_part), F.greatest(part, other_part)
            ),
        )
        .select(
            "vec_id",
            "copies",
            "embedding",
            "table",
            "tile",
            F.signum(part - other_part).alias("side"),
        )
    )
    values_per_table = (
        tiles.agg(F.sum(F.size("embedding"))).first()[0] or 0
    ) / hashing.tables
    num_tasks = max(
        get_shuffle_partitions(vectors.sparkSession),
        math.ceil(values_per_table * tables_at_once / _VALUES_PER_TASK),
    )
    tiles = tiles.withColumn("task", F.pmod("tile", F.lit(num_tasks)))
    compare = partial(_compare_tiles, hashing, threshold)
    table_batches = (
        tiles.filter(
            F.col("table").between(first_table, first_table + tables_at_once - 1)
        )
        for first_table in range(0, hashing.tables, tables_at_once)
    )
    return reduce(
        DataFrame.union,
        [
            store(
                map_groups(
                    batch, "task", compare, "vec_id long, links long, reaches long"
                )
            )
            for batch in table_batches
        ],
    )


def _normalize_vectors(embeddings: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix of L2-normalized rows, rescaling first to avoid overflow."""
    matrix = (
        embeddings.flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy()
        .reshape(len(embeddings), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _hash_vectors(
    hashing: HashTables, vectors: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    dimensions = vectors["embedding"].value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        batch = vectors.filter(dimensions == dimension)
        unit_vectors = _normalize_vectors(batch["embedding"])
        for table in range(hashing.tables):
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "table": np.full(len(batch), table),
                    "bucket": hashing.buckets(unit_vectors, table),
                }
            )


def _compare_tiles(
    hashing: HashTables, threshold: float, members: pa.Table
) -> pa.Table:
    (members,) = (
        members.sort_by([("tile", "ascending"), ("side", "ascending")])
        .combine_chunks()
        .to_batches()
    )
    bounds = run_offsets(changes(members["tile"].to_numpy())).tolist()
    tile_results = (
        _compare_tile(hashing, threshold, members[start:stop])
        for start, stop in zip(bounds, bounds[1:], strict=False)
    )
    return pa.Table.from_batches(filter(None, tile_results), _LINKS_SCHEMA)


def _compare_tile(
    hashing: HashTables, threshold: float, tile: pa.RecordBatch
) -> pa.RecordBatch | None:
    """Compare all pairs across the tile's two parts, or within its single part for a diagonal tile."""
    unit_vectors = _normalize_vectors(tile["embedding"])
    sides = tile["side"].to_numpy()
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    is_linked = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
        left[:, None] < right
    )
    for previous_table in range(tile["table"][0].as_py()):
        if not is_linked.any():
            break
        buckets = hashing.buckets(unit_vectors, previous_table)
        is_linked &= buckets[left, None] != buckets[right]
    if not is_linked.any():
        return None

    rows, columns = np.nonzero(is_linked)
    src = np.append(left[rows], right[columns])
    dst = np.append(right[columns], left[rows])
    degrees = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    roots = np.arange(len(tile))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return pa.record_batch(
        [tile["vec_id"], degrees, tile["vec_id"].take(roots)], _LINKS_SCHEMA
    ).filter(degrees > 0)
