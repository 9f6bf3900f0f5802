"""A Bloom filter built from DataFrame operations, applied before an exact join to avoid shuffling most rows.

This is a split block filter (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007):
a key's hash selects one block, stored as a row of a broadcast table, and one bit in each word of that block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, expr, lit, xxhash64

# Session config key and default for a filter's executor memory budget, in bytes.
MAX_BYTES_CONFIG_KEY = "spark.backhaul.sieve.maxBytes"
DEFAULT_MAX_BYTES = 32 * 2**20

# The false positive rate is under 0.1% at BITS_PER_KEY and about 25% at MIN_BITS_PER_KEY.
BITS_PER_KEY = 24
MIN_BITS_PER_KEY = 4

_WORDS_PER_BLOCK = 6
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
# A block's words plus the per-row overhead of a broadcast hash table.
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK + 32
# Each word uses six low-order bits of the hash. The remaining high bits select the block.
_WORD_HASH_BITS = 6 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BloomFilter:
    """Splits rows into those whose key may be in the key set and those whose key is definitely absent.

    The filter grows with the key count up to the session's memory budget, which by default fits 40 million keys.
    Beyond that it would prune too few rows to be worthwhile, so `blocks` is None: nothing is built or broadcast,
    all rows pass, and the exact join shuffles them once. The filter size never affects the join result.

    The key must have the same type on the build and probe sides. Null is treated as a regular key.
    """

    key: Column | str
    size: int
    blocks: DataFrame | None

    @classmethod
    def of(
        cls, keys_df: DataFrame, key: Column | str, num_keys: int | None = None
    ) -> BloomFilter:
        """Lazily build a filter for about `num_keys` keys. If omitted, the filter may use the full memory budget."""
        num_blocks = (
            int(
                keys_df.sparkSession.conf.get(
                    MAX_BYTES_CONFIG_KEY, str(DEFAULT_MAX_BYTES)
                )
            )
            // _BLOCK_BYTES
        )
        if (
            num_blocks < 1
            or (num_keys or 0) * MIN_BITS_PER_KEY > num_blocks * _BLOCK_BITS
        ):
            return cls(key, 0, None)
        if num_keys is not None:
            num_blocks = min(num_blocks, num_keys * BITS_PER_KEY // _BLOCK_BITS + 1)
        words = [
            expr(f"bit_or({_bit_mask_sql(i)}) AS _sieve_word{i}")
            for i in range(_WORDS_PER_BLOCK)
        ]
        hashes = keys_df.select(xxhash64(key).alias("_sieve_hash"))
        return cls(
            key,
            num_blocks,
            hashes.groupBy(expr(f"{_block_index_sql(num_blocks)} AS _sieve_block")).agg(
                *words
            ),
        )

    @classmethod
    def measured(cls, keys_df: DataFrame, key: Column | str) -> BloomFilter:
        """Build a filter sized to a materialized DataFrame's approximate distinct key count. Costs one extra scan."""
        return cls.of(
            keys_df,
            key,
            keys_df.agg(approx_count_distinct(xxhash64(key), 0.1)).collect()[0][0],
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the key set, plus any false positives."""
        return df if self.blocks is None else self._probe(df, "left_semi")

    def held_back(self, df: DataFrame) -> DataFrame:
        """Return the rows the filter rejects, the exact complement of `passed`."""
        return (
            df.filter(lit(False))
            if self.blocks is None
            else self._probe(df, "left_anti")
        )

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        bit_checks = [
            f"({_bit_mask_sql(i)} & _sieve_word{i}) != 0"
            for i in range(_WORDS_PER_BLOCK)
        ]
        might_contain = expr(
            " AND ".join([f"{_block_index_sql(self.size)} = _sieve_block", *bit_checks])
        )
        hashed = df.withColumn("_sieve_hash", xxhash64(self.key))
        return hashed.join(broadcast(self.blocks), might_contain, how).drop(
            "_sieve_hash"
        )


def _block_index_sql(num_blocks: int) -> str:
    """Build a SQL expression that maps the high bits of a hash to a block index."""
    return f"shiftright(shiftrightunsigned(_sieve_hash, {_WORD_HASH_BITS}) * {num_blocks}L, {64 - _WORD_HASH_BITS})"


def _bit_mask_sql(word_index: int) -> str:
    """Build a SQL expression for the single bit that a hash sets in the given word of its block."""
    return f"shiftleft(1L, int(shiftrightunsigned(_sieve_hash, {6 * word_index}) & 63))"
