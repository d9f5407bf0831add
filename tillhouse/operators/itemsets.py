"""Level-wise frequent itemset mining with joins and aggregations.

MLlib's FP-growth builds an item's entire prefix tree in one task, and that tree grows with the
data. Here tasks hold only counts, and a popular item's transactions stay spread across all tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from tillhouse.operators.cooccurrence import pair_counts
from tillhouse.operators.reports import union_all
from tillhouse.sources.scratch import release, restage, stage


def frequent_itemsets(
    transactions: DataFrame, items_col: str, min_count: int
) -> DataFrame:
    """Return itemsets found in at least `min_count` rows, as sorted `items` with an exact `count`.

    `items_col` must hold arrays of distinct strings. It is read twice, so stage costly input first.
    """
    counts = stage(
        pair_counts(transactions, items_col)
        .filter(col("together") >= min_count)
        .select(array("item").alias("prefix"), col("partner").alias("last"), "together")
    )
    is_singleton = col("prefix")[0] == col("last")
    itemsets = [
        counts.filter(is_singleton).select(col("prefix").alias("items"), "together")
    ]

    level = counts.filter(~is_singleton)
    projections = (
        transactions.filter(size(items_col) > 2)
        .select(explode(items_col).alias("first"), col(items_col).alias("rest"))
        .select(
            array("first").alias("prefix"),
            "rest",
            lit(1).cast("bigint").alias("weight"),
        )
    )
    while not level.isEmpty():
        itemsets.append(level.select(_extend_prefix().alias("items"), "together"))
        projections = restage(_extend(projections, level), projections)
        level = stage(
            projections.select("prefix", explode("rest").alias("last"), "weight")
            .groupBy("prefix", "last")
            .agg(F.sum("weight").alias("together"))
            .filter(col("together") >= min_count)
        )
    release(projections)
    return union_all(itemsets).withColumnRenamed("together", "count")


def _extend(projections: DataFrame, level: DataFrame) -> DataFrame:
    """Extend each prefix with the items that keep it frequent.

    Each projection represents `weight` transactions containing `prefix` and `rest`. An item that is
    infrequent with a prefix is also infrequent with any extension of it, so it is pruned.
    """
    extensions = level.groupBy("prefix").agg(collect_list("last").alias("allowed"))
    return (
        projections.join(extensions, "prefix")
        .withColumn("rest", sort_array(array_intersect("rest", "allowed")))
        .select(
            "prefix", "rest", "weight", posexplode("rest").alias("position", "last")
        )
        .filter(col("position") + 1 < size("rest"))
        .groupBy(
            _extend_prefix().alias("prefix"),
            F.slice("rest", col("position") + 2, size("rest")).alias("rest"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _extend_prefix() -> Column:
    return array_append("prefix", col("last"))
