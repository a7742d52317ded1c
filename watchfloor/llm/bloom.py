"""A blocked Bloom filter built from DataFrame operations, and a left join that uses it to reduce shuffle.

All bits of a key lie in one 256-bit block (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007). The filter is therefore a table with one row per block: ``bit_or`` builds it, and one lookup probes it.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.logic import all_of
from watchfloor.llm.tables import store, materialize_with_count

BITS_PER_KEY = 16
MAX_BLOCKS = 1 << 21

_LANES = 4
_BITS_PER_LANE = 2


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A probabilistic set of keys that allows false positives but no false negatives."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, num_keys: int, max_blocks: int = MAX_BLOCKS
    ) -> "BlockedBloomFilter":
        """Build a filter over the ``key`` column, sized for about ``num_keys`` keys.

        The filter is capped at ``max_blocks`` blocks (64 MiB by default) so it can always be broadcast. Exceeding
        that capacity only increases the false positive rate.
        """
        num_blocks = (
            min(math.ceil(num_keys * BITS_PER_KEY / (64 * _LANES)), max_blocks - 1) | 1
        )
        key_hash = F.xxhash64(key)
        lanes = (
            F.bit_or(_lane_bitmask(key_hash, lane)).alias(f"lane_{lane}")
            for lane in range(_LANES)
        )
        return cls(
            store(
                df.groupBy(F.pmod(key_hash, F.lit(num_blocks)).alias("block")).agg(
                    *lanes
                )
            ),
            num_blocks,
        )

    def possible_hits(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows whose key may be in the filter, without a shuffle. The key type must match the filter's."""
        return self._probe(df, key, "left_semi")

    def sure_misses(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return self._probe(df, key, "left_anti")

    def _probe(self, df: DataFrame, key: str, join_type: str) -> DataFrame:
        key_hash = F.xxhash64(df[key])
        unset_bits = (
            _lane_bitmask(key_hash, lane).bitwiseAND(
                F.bitwise_not(self.blocks[f"lane_{lane}"])
            )
            for lane in range(_LANES)
        )
        join_condition = (
            F.pmod(key_hash, F.lit(self.size)) == self.blocks["block"]
        ) & all_of(bits == 0 for bits in unset_bits)
        return df.join(F.broadcast(self.blocks), join_condition, join_type)


def split_join_by_bloom_filter(
    left_df: DataFrame, right_df: DataFrame, join_key: str, max_blocks: int = MAX_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Left-join with a Bloom pre-filter so that only the left rows that may match are shuffled.

    ``right_df`` should have one row per join key and cover a minority of the keys in ``left_df``.

    Returns two DataFrames: the left rows ruled out by the filter, unchanged, and the remaining rows after an exact
    hash join with ``right_df``, whose columns are null for false positives. ``left_df`` is scanned once per output.
    """
    right_df, num_keys = materialize_with_count(
        right_df.withColumn(
            join_key, F.col(join_key).cast(left_df.select(join_key).dtypes[0][1])
        )
    )
    bloom_filter = BlockedBloomFilter.of(right_df, join_key, num_keys, max_blocks)
    candidates_df = bloom_filter.possible_hits(left_df, join_key)
    joined_df = candidates_df.join(
        right_df.hint("shuffle_hash"),
        candidates_df[join_key] == right_df[join_key],
        "left",
    ).drop(right_df[join_key])
    return bloom_filter.sure_misses(left_df, join_key), joined_df


def bloom_left_join(
    left_df: DataFrame, right_df: DataFrame, join_key: str, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Union both outputs of ``split_join_by_bloom_filter``, giving the same result as a plain left join."""
    unmatched_df, joined_df = split_join_by_bloom_filter(
        left_df, right_df, join_key, max_blocks
    )
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _lane_bitmask(key_hash: Column, lane: int) -> Column:
    """Return the key's bitmask for one 64-bit lane of its block. Each bit position comes from six bits of the hash."""
    shifted_hashes = (
        F.shiftright(key_hash, 6 * (_BITS_PER_LANE * lane + bit))
        for bit in range(_BITS_PER_LANE)
    )
    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, shifted.bitwiseAND(63).cast("int"))
        for shifted in shifted_hashes
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
