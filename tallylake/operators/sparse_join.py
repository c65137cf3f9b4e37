"""Bloom filter joins that reduce shuffle when few rows of a wide table match a narrow one."""

from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from tallylake.operators.reshape import unique_column_name

# The Bloom filter is capped at 2**20 64-bit words, regardless of the number of keys.
_WORD_INDEX_BITS = 20
_BITS_PER_KEY = 4


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its bitmask within that word."""
    key_hash = xxhash64(key)
    shifted_hashes = (
        shiftright(key_hash, _WORD_INDEX_BITS + 6 * n) for n in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("long")
    bits = (
        call_function("shiftleft", one, h.bitwiseAND(63).cast("int"))
        for h in shifted_hashes
    )
    return key_hash.bitwiseAND(2**_WORD_INDEX_BITS - 1), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches for `keys_df` and definite misses.

    The keys are aggregated into a size-capped Bloom filter, which is broadcast. False positives
    increase beyond about ten million keys, but there are no false negatives. The join key must
    have the same type on both sides; use a struct for composite keys or null-safe matching.
    """
    index_col = unique_column_name(df, "_word_index")
    word_col = unique_column_name(df, "_word")
    word_index, mask = _bloom_word_and_mask(col(on))
    bloom_df = broadcast(
        keys_df.groupBy(word_index.alias(index_col)).agg(bit_or(mask).alias(word_col))
    )
    may_match = (word_index == col(index_col)) & (
        col(word_col).bitwiseAND(mask) == mask
    )
    return df.join(bloom_df, may_match, "left_semi"), df.join(
        bloom_df, may_match, "left_anti"
    )


def sparse_join(
    wide_df: DataFrame,
    narrow_df: DataFrame,
    on: str,
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Join `wide_df` to `narrow_df`, shuffling only the wide rows that pass the Bloom filter.

    `narrow_df` is read twice, as is `wide_df` in a left or anti join.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(wide_df, narrow_df, on)
    joined_df = candidates_df.join(narrow_df, on, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
