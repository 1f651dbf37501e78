"""A blocked Bloom filter stored as a DataFrame, so it need not fit in one machine's memory.

All bits for a key fall in a single 64-bit word, so building the filter is an aggregation and
probing it is a single join on the word index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.operators.joins import lookup_join

# Together these give a false positive rate of about 0.4%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def optimal_word_count(key_count: int) -> int:
    """Return the filter size, in 64-bit words, for ``key_count`` keys."""
    return key_count // _KEYS_PER_WORD + 1


def build(df: DataFrame, keys: Sequence[str], word_count: int) -> DataFrame:
    """Build the filter as ``(word, bits)`` rows, sorted so that the word indices compress well."""
    return (
        df.groupBy(_word(keys, word_count).alias("word"))
        .agg(F.bit_or(_build_bit_mask(keys)).alias("bits"))
        .sortWithinPartitions("word")
    )


def probe(
    df: DataFrame,
    keys: Sequence[str],
    filter_df: DataFrame,
    word_count: int,
    output_col: str,
) -> DataFrame:
    """Add boolean ``output_col``: true for every key in the filter, plus a few false positives."""
    mask = _build_bit_mask(keys)
    might_contain = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    indexed_df = df.withColumn("_word", _word(keys, word_count))
    joined_df = lookup_join(
        indexed_df, filter_df.selectExpr("word AS _word", "bits AS _bits"), "_word"
    )
    return joined_df.select(*df.columns, might_contain.alias(output_col))


def prefilter(
    df: DataFrame, keys: Sequence[str], filter_df: DataFrame, word_count: int
) -> DataFrame:
    """Keep rows whose keys may be in the filter, which must be small enough to broadcast."""
    mask = _build_bit_mask(keys)
    join_condition = (_word(keys, word_count) == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(
        F.broadcast(filter_df.toDF("_word", "_bits")), join_condition, "left_semi"
    )


def _word(keys: Sequence[str], word_count: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(word_count))


def _build_bit_mask(keys: Sequence[str]) -> Column:
    digest = F.xxhash64(F.lit("bits"), *keys)
    mask = F.lit(0).cast("bigint")
    for index in range(_BITS_PER_KEY):
        bit_position = F.shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.expr("1L"), bit_position))
    return mask
