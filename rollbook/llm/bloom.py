"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) that is built and probed inside the JVM.

Each key hashes to one 512-bit block (a cache line) and sets one bit in each of its eight words. Blocks are
stored as rows of a broadcast table. The block count is capped, so exceeding the filter's capacity increases
the false positive rate rather than the size. There are no false negatives.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
# Caps the filter at 32 MiB, for a false positive rate of 0.1% at up to 16 million keys.
MAX_BLOCKS = 1 << 19
_WORDS = [f"bloom_word_{index}" for index in range(8)]


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``n_blocks`` blocks that stores only the non-empty ones. Null keys never match."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, rows: DataFrame, key_col: str, n_keys: int, max_blocks: int = MAX_BLOCKS
    ) -> "BloomFilter":
        """Build a filter from a column with approximately ``n_keys`` distinct values."""
        n_blocks = min(
            max_blocks, math.ceil(max(n_keys, 1) * BITS_PER_KEY / (64 * len(_WORDS)))
        )
        block_index, masks = _block_and_bits(rows[key_col], n_blocks)
        word_aggs = (F.bit_or(mask).alias(word) for word, mask in zip(_WORDS, masks))
        return cls(
            rows.groupBy(block_index.alias("bloom_block")).agg(*word_aggs), n_blocks
        )

    def possible_hits(self, rows: DataFrame, key_col: str) -> DataFrame:
        """Return rows whose key may be in the filter, without shuffling them. The key type must match the filter's."""
        return self._probe(rows, key_col, "left_semi")

    def certain_misses(self, rows: DataFrame, key_col: str) -> DataFrame:
        """Return rows whose key is definitely not in the filter, the complement of ``possible_hits``."""
        return self._probe(rows, key_col, "left_anti")

    def _probe(self, rows: DataFrame, key_col: str, join_type: str) -> DataFrame:
        block_index, masks = _block_and_bits(F.col(f"probed.{key_col}"), self.n_blocks)
        bit_checks = (
            F.col(f"bloom.{word}").bitwiseAND(mask) != 0
            for word, mask in zip(_WORDS, masks)
        )
        all_bits_set = reduce(
            operator.and_, bit_checks, F.col("bloom.bloom_block") == block_index
        )
        join_condition = all_bits_set & F.isnotnull(f"probed.{key_col}")
        return rows.alias("probed").join(
            F.broadcast(self.blocks.alias("bloom")), join_condition, join_type
        )


def _block_and_bits(key: Column, n_blocks: int) -> tuple[Column, list[Column]]:
    """Return a key's block index and its bit mask for each word."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    masks = [
        F.call_function("shiftleft", one, _extract_bit_index(key_hash, index))
        for index in range(len(_WORDS))
    ]
    return F.pmod(F.xxhash64(key_hash), F.lit(n_blocks)), masks


def _extract_bit_index(key_hash: Column, word_index: int) -> Column:
    return F.shiftrightunsigned(key_hash, 6 * word_index).bitwiseAND(63).cast("int")
