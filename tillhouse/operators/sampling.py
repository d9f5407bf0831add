"""Exact-size stratified sampling without sorting entire strata."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, least, lit, shiftright, shiftrightunsigned

from tillhouse.functions.draws import SEED, random_bits
from tillhouse.sources.scratch import stage

BUCKET_BITS = 16

# Buckets past this multiple of the sampling fraction are merged into one overflow bucket, which
# only very small strata sample from.
POOLED_BEYOND = 4


def sampling_hash(key: str, seed: int = SEED) -> Column:
    """Return the non-negative hash used to rank keys for sampling."""
    return shiftrightunsigned(random_bits(key, seed, "sample"), 1)


def stratified_sample(
    rows: DataFrame, stratum: str, key: str, one_in: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly k = ceil(n / `one_in`) rows from each stratum of n rows, with `weight` n / k.

    Selects the k rows with the lowest hash of their unique `key`. A histogram of the hashes'
    leading bits gives the number of rows preceding each bucket, so only the lowest buckets need to
    be ranked, each independently. `stratum` must not be null.
    """
    hashed = rows.withColumn("_draw", sampling_hash(key, seed))
    max_bucket = lit(POOLED_BEYOND * 2**BUCKET_BITS // one_in + 1)
    bucketed = hashed.withColumn(
        "_bucket", least(shiftright("_draw", 63 - BUCKET_BITS), max_bucket)
    )
    stratum_window = Window.partitionBy(stratum)
    stratum_size = F.sum("count").over(stratum_window)
    sample_size = ceil(stratum_size / one_in)
    preceding_rows = F.sum("count").over(stratum_window.orderBy("_bucket")) - col(
        "count"
    )
    lowest_buckets = stage(
        bucketed.groupBy(stratum, "_bucket")
        .count()
        .withColumns(
            {
                "_room": sample_size - preceding_rows,
                "weight": stratum_size / sample_size,
            }
        )
        .filter(col("_room") > 0)
        .drop("count")
    )
    row_number = F.row_number().over(
        Window.partitionBy(stratum, "_bucket").orderBy("_draw", key)
    )
    return (
        bucketed.join(lowest_buckets, [stratum, "_bucket"])
        .withColumn("_place", row_number)
        .filter(col("_place") <= col("_room"))
        .select(*rows.columns, "weight")
    )
