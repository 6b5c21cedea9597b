"""Blocked Bloom filters sized by key count, and joins that use them to prefilter wide rows.

Each key sets a few bits in one 64-bit word. With one word per one or two keys, the false positive
rate is below 0.1%. The word count is capped so that a filter can always be broadcast. An overfull
filter passes more false positives to the exact join, but never produces false negatives.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewtally.sources.scratch import materialize_as_table

#: Maximum number of keys to broadcast directly, without a Bloom filter.
MAX_BROADCAST_KEYS = 1 << 19
_MIN_WORDS = 1 << 16
# Size limits for a filter stored as a broadcast table and as a plain array, about 64 MB each.
_MAX_JOINED_WORDS = 1 << 21
_MAX_ARRAY_WORDS = 1 << 23
# Each six-bit field of a hash selects one bit of the mask, and the higher bits select the word.
_BIT_SHIFTS, _WORD_SHIFT = range(0, 36, 6), 36


def build_bloom_filter(df: DataFrame, hash_column: str) -> np.ndarray:
    """Build a Bloom filter from a materialized hash column, for use with :func:`may_contain`."""
    num_words = _word_count(df, _MAX_ARRAY_WORDS)
    indices, bits = (
        column.to_numpy()
        for column in _words(df, df[hash_column], num_words).toArrow().columns
    )
    bloom = np.zeros(num_words, np.int64)
    bloom[indices] = bits
    return bloom


def may_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that pass the Bloom filter."""
    keys = hashes.view(np.int64)
    indices = np.arange(len(hashes))
    bits = bloom[(keys >> _WORD_SHIFT) & (len(bloom) - 1)]
    for shift in _BIT_SHIFTS:
        hits = np.flatnonzero((bits >> ((keys >> shift) & 63)) & 1)
        keys = keys[hits]
        bits = bits[hits]
        indices = indices[hits]
    return indices


def bloom_prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows that may match the materialized ``keys`` on all key columns.

    The result can include false positives. ``df`` is not shuffled.
    """
    return df.join(*_prepare_bloom_join(df, keys), "left_semi")


def with_bloom_match(df: DataFrame, keys: DataFrame, output_column: str) -> DataFrame:
    """Add a boolean column indicating whether each row passes :func:`bloom_prefilter`."""
    bloom, condition = _prepare_bloom_join(df, keys)
    return df.join(bloom, condition, "left").select(
        df["*"], bloom["word"].isNotNull().alias(output_column)
    )


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join on all columns of the materialized ``keys``. Suits wide rows with few matches."""
    return bloom_prefilter(df, keys).join(keys, keys.columns, "left_semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join on all columns of ``keys``. Suits wide rows with few matches."""
    keys = materialize_as_table(keys)
    if keys.count() <= MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(keys), _join_conditions(df, keys), "left_anti")
    false_positives = bloom_prefilter(df, keys).join(
        keys, _join_conditions(df, keys), "left_anti"
    )
    return df.join(*_prepare_bloom_join(df, keys), "left_anti").union(false_positives)


def _join_conditions(df: DataFrame, keys: DataFrame) -> list[Column]:
    return [df[name] == keys[name] for name in keys.columns]


def _prepare_bloom_join(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return the Bloom filter of ``keys`` as a broadcast table, and its join condition for ``df``."""

    def hash_keys(table: DataFrame) -> Column:
        return F.xxhash64(
            *(table[field.name].cast(field.dataType) for field in keys.schema)
        )

    num_words = _word_count(keys, _MAX_JOINED_WORDS)
    bloom = F.broadcast(_words(keys, hash_keys(keys), num_words))
    mask = _pattern(hash_keys(df))
    all_bits_set = bloom["bits"].bitwiseAND(mask) == mask
    return (
        bloom,
        (bloom["word"] == _word_index(hash_keys(df), num_words)) & all_bits_set,
    )


def _word_count(keys: DataFrame, max_words: int) -> int:
    return min(max(1 << (keys.count() // 2).bit_length(), _MIN_WORDS), max_words)


def _words(df: DataFrame, key: Column, num_words: int) -> DataFrame:
    return df.groupBy(_word_index(key, num_words).alias("word")).agg(
        F.bit_or(_pattern(key)).alias("bits")
    )


def _word_index(key: Column, num_words: int) -> Column:
    return F.shiftright(key, _WORD_SHIFT).bitwiseAND(num_words - 1)


def _pattern(key: Column) -> Column:
    positions = (
        F.shiftright(key, shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
