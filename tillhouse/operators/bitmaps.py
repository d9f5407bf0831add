"""Bitmaps of integer keys, used to filter a large table without shuffling it.

A bitmap has one row for each `_word` of 64 consecutive keys with any of its `_bits` set. It is
often small enough to broadcast when the list of its keys is not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.conditions import ColumnOrName, as_column

# Size of the hashed bitmap used when an exact one would be too large: about a million words.
SIEVE_BITS = 2**26


def build_bitmap(rows: DataFrame, key: ColumnOrName, *group_cols: str) -> DataFrame:
    """Build a bitmap of the non-null keys, or one per group if `group_cols` are given."""
    by_word = rows.filter(as_column(key).isNotNull()).groupBy(
        *group_cols, _word(key).alias("_word")
    )
    return by_word.agg(bit_or(_bit_mask(key)).alias("_bits"))


def is_broadcastable(bitmap: DataFrame) -> bool:
    """Return whether a staged bitmap fits the broadcast size limit of `prefilter_by_bitmap`."""
    return bitmap.count() <= SIEVE_BITS // 64


def subtract_bitmap(bitmap: DataFrame, other: DataFrame) -> DataFrame:
    """Return a bitmap of the keys in `bitmap` but not in `other`."""
    remaining_bits = col("_bits").bitwiseAND(bitwise_not(zeroifnull("_other")))
    joined_df = bitmap.join(other.toDF("_word", "_other"), "_word", "left")
    return joined_df.select("_word", remaining_bits.alias("_bits")).filter(
        col("_bits") != 0
    )


def in_bitmap(key: ColumnOrName) -> Column:
    """Return a join condition testing whether `key` is in a bitmap. A row matches at most once."""
    return (_word(key) == col("_word")) & (col("_bits").bitwiseAND(_bit_mask(key)) != 0)


def prefilter_by_bitmap(
    rows: DataFrame, keys_df: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """Keep rows whose key is in `keys_df`, plus false positives, using a bounded-size broadcast.

    With `how="anti"`, return the remaining rows instead.
    """
    bit_index = pmod(xxhash64(col(key).cast("bigint")), SIEVE_BITS)
    return rows.join(
        broadcast(build_bitmap(keys_df, bit_index)), in_bitmap(bit_index), how
    )


def _word(key: ColumnOrName) -> Column:
    return shiftright(as_column(key).cast("bigint"), 6)


def _bit_mask(key: ColumnOrName) -> Column:
    bit_offset = as_column(key).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
