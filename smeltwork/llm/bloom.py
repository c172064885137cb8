"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built by an aggregate and probed in numpy.

A key's hash picks one block of eight 32-bit words and one bit in each of them, so a probe touches a
single cache line.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.llm.arrays import lengths_to_offsets
from smeltwork.llm.workers import prepare_workers

_WORDS, _BLOCK_BYTES = 8, 32
# Each word takes five bits of the hash. The 24 that are left pick the block.
_BLOCK_SHIFT = 5 * _WORDS


@dataclass(frozen=True)
class BloomFilter:
    """A set of strings that may claim some it was not given, but never denies one that it was."""

    blocks: Broadcast

    @classmethod
    def of(
        cls, keys: DataFrame, bits_per_key: int = 16, max_bytes: int = 64 << 20
    ) -> "BloomFilter":
        """The filter of a column of `keys`. It takes `max_bytes` at most, and errs more often if that is tight."""
        wanted = math.ceil(keys.count() * bits_per_key / 8 / _BLOCK_BYTES)
        count = max(1, min(wanted, max_bytes // _BLOCK_BYTES, 1 << (64 - _BLOCK_SHIFT)))
        hashed = F.xxhash64(keys[0])

        def bit(word: int) -> Column:
            return F.call_function(
                "shiftleft",
                F.lit(1),
                F.shiftright(hashed, 5 * word).bitwiseAND(31).cast("int"),
            )

        block = F.shiftrightunsigned(hashed, _BLOCK_SHIFT) % count
        numbers, *words = (
            keys.groupBy(block)
            .agg(*[F.bit_or(bit(word)) for word in range(_WORDS)])
            .toArrow()
            .columns
        )
        blocks = np.zeros((count, _WORDS), np.int32)
        blocks[numbers.to_numpy()] = np.column_stack(
            [word.to_numpy() for word in words]
        )
        prepare_workers(keys.sparkSession)
        return cls(keys.sparkSession.sparkContext.broadcast(blocks))

    def possible(self, keys: Column) -> Column:
        """Those of an array of `keys`, which is not null, that the filter may hold."""
        shared = self.blocks

        @F.arrow_udf("array<boolean>")
        def held(lists: pa.Array) -> pa.Array:
            blocks = shared.value
            hashes = lists.flatten().to_numpy()
            words = blocks[(hashes.view(np.uint64) >> _BLOCK_SHIFT) % len(blocks)]
            bits = hashes[:, None] >> 5 * np.arange(_WORDS) & 31
            offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
            return pa.ListArray.from_arrays(offsets, (words >> bits & 1).all(axis=1))

        # Declared so, a filter on the result is not pushed down into the expressions that make the keys.
        hits = held.asNondeterministic()(F.transform(keys, lambda key: F.xxhash64(key)))
        return F.array_compact(
            F.zip_with(hits, keys, lambda hit, key: F.when(hit, key))
        )
