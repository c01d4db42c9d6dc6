"""A blocked Bloom filter stored as a table, so it never has to fit in one process's memory.

Each key maps to one block of four 64-bit words and sets two bits in each word. Building the filter
is an aggregation and probing it is a join. At 12 keys per 40-byte row, it uses under 3.4 bytes per
key and has a false positive rate below 0.1%.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    lit,
    pmod,
    xxhash64,
)

from tillbook.operators.joins import lookup_join

_KEYS_PER_BLOCK = 12
_MIN_BLOCKS = 1024
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


def _block_index(key: Column, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks))


def _bit_mask(key: Column, word: str) -> Column:
    def hash_to_bit(seed: int) -> Column:
        position = pmod(xxhash64(key, lit(f"{word}/{seed}")), lit(64)).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), position)

    return hash_to_bit(0).bitwiseOR(hash_to_bit(1))


def build_bloom_filter(df: DataFrame, key: Column) -> DataFrame:
    """Build a Bloom filter over the non-null keys. Empty blocks are omitted."""
    non_null_df = df.filter(key.isNotNull())
    n_blocks = max(non_null_df.count() // _KEYS_PER_BLOCK, _MIN_BLOCKS)
    return (
        non_null_df.groupBy(_block_index(key, n_blocks).alias("block"))
        .agg(*(bit_or(_bit_mask(key, word)).alias(word) for word in _WORD_COLUMNS))
        .withColumn("n_blocks", lit(n_blocks).cast("long"))
    )


def with_membership(
    df: DataFrame, output_col: str, key: Column, bloom_filter: DataFrame
) -> DataFrame:
    """Add a column flagging whether the filter might contain each key, with no false negatives."""
    first_block = bloom_filter.select("n_blocks").first()
    with_block = df.withColumn(
        "block", _block_index(key, first_block["n_blocks"] if first_block else 1)
    )
    all_bits_set = reduce(
        and_,
        (
            bitwise_not(word).bitwiseAND(_bit_mask(key, word)) == 0
            for word in _WORD_COLUMNS
        ),
    )
    return lookup_join(with_block, bloom_filter, "block", "left").select(
        *df.columns, (key.isNotNull() & all_bits_set.eqNullSafe(True)).alias(output_col)
    )
