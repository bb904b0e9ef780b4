"""Semi and anti joins that use a Bloom filter to avoid shuffling non-matching rows.

A join against more keys than can be broadcast shuffles every row, however few of them match. A Bloom
filter of the keys has a fixed size, so it can always be broadcast. It has no false negatives. Its false
positive rate grows with the number of keys, reaching about 2% at six million keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    lit,
    shiftright,
    when,
    xxhash64,
)

from walletlake.operators.joins import balanced_join, measured

# The filter has at most _BLOCKS rows of _WORDS 64-bit words each, 8 MB in total.
_BLOCKS = 1 << 16
_WORDS = 16


def _place(key: Column) -> dict[str, Column]:
    """Map a key to a filter block, a word and three bits in that word, using separate parts of its hash."""
    key_hash = xxhash64(key)
    one = lit(1).cast("bigint")

    def extract_index(shift: int, size: int) -> Column:
        return shiftright(key_hash, shift).bitwiseAND(size - 1).cast("int")

    bits = [
        call_function("shiftleft", one, extract_index(shift, 64))
        for shift in (0, 6, 12)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return {
        "_block": extract_index(32, _BLOCKS),
        "_word": extract_index(18, _WORDS),
        "_bits": mask,
    }


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may occur in ``other`` and those whose key definitely does not.

    Rows with equal keys end up on the same side. Null keys never match; wrap the key in a struct for
    null-safe matching.
    """
    word_index, mask = col("_word"), col("_bits")
    position_columns = _place(key)
    words = [
        bit_or(when(word_index == index, mask).otherwise(0)) for index in range(_WORDS)
    ]
    bloom_filter = (
        other.withColumns(position_columns)
        .groupBy("_block")
        .agg(array(*words).alias("_words"))
    )
    joined = rows.withColumns(position_columns).join(
        broadcast(bloom_filter), "_block", "left"
    )
    might_match = key.isNotNull() & get("_words", word_index).bitwiseAND(
        mask
    ).eqNullSafe(mask)
    return joined.filter(might_match).select(rows.columns), joined.filter(
        ~might_match
    ).select(rows.columns)


def semi_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs in ``other``."""
    other, is_broadcastable = measured(other.select(key))
    candidates = (
        rows if is_broadcastable else split_by_bloom_filter(rows, other, col(key))[0]
    )
    return balanced_join(candidates, other, [key], "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Drop the rows whose ``key`` occurs in ``other``. ``rows`` may be read twice."""
    other, is_broadcastable = measured(other.select(key))
    if is_broadcastable:
        return balanced_join(rows, other, [key], "left_anti")
    candidates, unmatched = split_by_bloom_filter(rows, other, col(key))
    return unmatched.unionByName(balanced_join(candidates, other, [key], "left_anti"))
