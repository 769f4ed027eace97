"""A Bloom filter stored as a table, so its size is not limited by a single machine's memory.

The filter is split into blocks of four 64-bit words (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). A value sets two bits in each word of one block. Building
the filter is therefore an aggregation by block, and a membership test is an equi-join.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_COLUMNS = [f"word_{index}" for index in range(4)]
# Two bytes per value gives a false positive rate of about 0.13%.
VALUES_PER_BLOCK = 16


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter over `column`, one row per block, with the filter size in `blocks`."""
    num_blocks = (
        df.agg(F.approx_count_distinct(column)).first()[0] // VALUES_PER_BLOCK + 1
    )
    return df.groupBy(_block_index(column, num_blocks).alias("block")).agg(
        *(F.bit_or(mask).alias(word) for word, mask in _bit_masks(column).items()),
        F.lit(num_blocks).cast("bigint").alias("blocks"),
    )


def might_contain(
    df: DataFrame, column: str, bloom_filter: DataFrame, answer: str
) -> DataFrame:
    """Add the membership flag `answer`, with rare false positives and no false negatives."""
    num_blocks = next((row.blocks for row in bloom_filter.select("blocks").take(1)), 1)
    word_matches = (
        F.col(word).bitwiseAND(mask) == mask
        for word, mask in _bit_masks(column).items()
    )
    is_match = F.coalesce(reduce(operator.and_, word_matches), F.lit(False))
    joined_df = df.withColumn("block", _block_index(column, num_blocks)).join(
        bloom_filter, "block", "left"
    )
    return joined_df.select(*df.columns, is_match.alias(answer))


def _block_index(column: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_blocks))


def _bit_masks(column: str) -> dict[str, Column]:
    """Return a value's bit mask for each word, derived from six-bit slices of a second hash."""
    second_hash = F.xxhash64(F.lit("bits"), column)

    def bit_mask(slice_index: int) -> Column:
        position = (
            F.shiftrightunsigned(second_hash, 6 * slice_index)
            .bitwiseAND(63)
            .cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

    return {
        word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i, word in enumerate(WORD_COLUMNS)
    }
