"""Bloom filters for selecting a few rows from a large table without shuffling the whole table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# Caps the row count of the broadcast filter. Past the cap, false positives increase but there are no false negatives.
MAX_WORDS = 1 << 20
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `keys_df` and the rest, without shuffling it. Key types must match.

    Uses a blocked Bloom filter in which each key sets a few bits of one 64-bit word. `keys_df` is read twice.
    """
    key_hash = xxhash64(*key)
    n_words = min(MAX_WORDS, keys_df.count() // _KEYS_PER_WORD + 1)
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words
    bit_positions = (
        shiftrightunsigned(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), bit) for bit in bit_positions),
    )
    bloom_df = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        bitwise_not(bit_or(mask)).alias("unset_bits")
    )
    may_match = (word_index == col("sieve_word")) & (
        mask.bitwiseAND(col("unset_bits")) == 0
    )
    return df.join(broadcast(bloom_df), may_match, "left_semi"), df.join(
        broadcast(bloom_df), may_match, "left_anti"
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in `keys_df`, plus any false positives."""
    return split_by_bloom_filter(df, keys_df, key)[0]


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run an exact semi join that shuffles few unmatched rows, even if `keys_df` is too large to broadcast."""
    return apply_bloom_filter(df, keys_df, key).join(keys_df, list(key), "left_semi")
