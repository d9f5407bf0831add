"""Aggregate expressions that Spark lacks, or that fail in Spark on constant groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    lit,
    shiftright,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from tillhouse.functions.conditions import ColumnOrName, as_column

# Hashes are summed in three chunks of this bit width, so trillions of rows fit without overflow.
_PIECE_BITS = 21


def varies(column: ColumnOrName) -> Column:
    """Return whether a group contains at least two distinct values.

    Variance is unreliable for this check: merging partial aggregates leaves a small floating-point
    error even when all values are equal.
    """
    return F.min(column) < F.max(column)


def complete_pair(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    """Return `x` and `y` where both are non-null, otherwise two nulls."""
    x, y = as_column(x), as_column(y)
    return when(y.isNotNull(), x), when(x.isNotNull(), y)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation over complete pairs, or null if either column is constant."""
    x, y = complete_pair(x, y)
    coefficient = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(varies(x) & varies(y), coefficient)


def content_fingerprint(*columns: str) -> Column:
    """Return an order-independent fingerprint of a group's rows, including duplicates.

    Two row hashes are summed separately, so partial aggregation works for groups of any size and
    a false match requires both sums to collide. Spark's hash skips nulls, so each value is hashed
    together with a null indicator.
    """
    hash_inputs = [expr for name in columns for expr in (col(name).isNull(), col(name))]

    def aggregate_hash(row_hash: Column) -> Column:
        shifted = (
            shiftright(row_hash, chunk_index * _PIECE_BITS) for chunk_index in range(3)
        )
        return xxhash64(
            *(F.sum(bits.bitwiseAND(2**_PIECE_BITS - 1)) for bits in shifted)
        )

    return struct(
        *(
            aggregate_hash(xxhash64(lit(field), *hash_inputs)).alias(field)
            for field in ("high", "low")
        )
    )
