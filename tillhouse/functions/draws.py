"""Deterministic pseudorandom column expressions.

Each value is a hash of the seed, a salt and the row ID. Unlike `rand`, the result does not depend
on partitioning, so a retried task produces the same values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

from tillhouse.functions.conditions import ColumnOrName

SEED = 42

# Inclusive bounds for the quantity of a generated order.
MIN_QUANTITY, MAX_QUANTITY = 1, 5


def random_bits(row_id: ColumnOrName, seed: int, salt: str) -> Column:
    """Return 64 uniformly distributed bits per row. Different salts give independent values."""
    return xxhash64(lit(f"{seed}:{salt}"), row_id)


def random_below(
    bound: Column | int, row_id: ColumnOrName, seed: int, salt: str
) -> Column:
    """Return a uniformly distributed integer from 0 to `bound` - 1, inclusive."""
    return pmod(random_bits(row_id, seed, salt), bound)


def random_quantity(
    row_id: ColumnOrName,
    seed: int = SEED,
    low: int = MIN_QUANTITY,
    high: int = MAX_QUANTITY,
) -> Column:
    """Return a uniformly distributed quantity from `low` to `high`, inclusive."""
    return (low + random_below(high - low + 1, row_id, seed, "quantity")).cast("int")
