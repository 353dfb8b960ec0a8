"""Equi-join variants that Spark's `join` does not provide directly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    shiftright,
)

_BLOOM_WORDS = 2**22


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named key columns using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def bloom_semi_join(left: DataFrame, right: DataFrame, key_hash: Column) -> DataFrame:
    """Return the rows of `left` whose 64-bit hash may occur in `right`, without shuffling `left`.

    The hashes are broadcast as a Bloom filter of at most 2**22 words. There are no false negatives. The false positive
    rate is about 1 in 500 with 10 million keys in `right`, and 1 in 3 with 100 million.
    """
    word_index = key_hash.bitwiseAND(_BLOOM_WORDS - 1)
    bits = [
        call_function("shiftleft", expr("1L"), shiftright(key_hash, shift).cast("int"))
        for shift in (40, 46, 52)
    ]
    mask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])
    bloom_filter = right.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return left.join(broadcast(bloom_filter), might_contain, "left_semi")


def join_with_suffix(
    left: DataFrame, right: DataFrame, key: str, suffix: str
) -> DataFrame:
    """Left join on `key`, appending `suffix` to non-key columns of `right` whose names also appear in `left`."""
    renames = {
        name: name + suffix
        for name in right.columns
        if name != key and name in left.columns
    }
    return left.join(right.withColumnsRenamed(renames), key, "left")
