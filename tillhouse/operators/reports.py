"""Filtering, ranking and reshaping transformations shared by reports."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    desc_nulls_last,
    explode,
    sequence,
    struct,
    zeroifnull,
)

from tillhouse.functions.conditions import ColumnOrName
from tillhouse.functions.dates import in_month
from tillhouse.functions.statistics import content_fingerprint
from tillhouse.sources.scratch import stage

# Number of best sellers shown in a report.
BEST_SELLERS = 5


def filter_month(rows: DataFrame, month: int, year: int) -> DataFrame:
    """Return the rows whose `order_date` falls in the given calendar month."""
    return rows.filter(in_month("order_date", month, year))


def filter_flag(rows: DataFrame, flag_col: str) -> DataFrame:
    """Return the rows where a 0/1 flag column is set."""
    return rows.filter(col(flag_col) == 1)


def sort_report(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending, with nulls first."""
    return rows.orderBy(*(asc_nulls_first(key) for key in keys))


def top_groups(
    rows: DataFrame, key: str = "name", measure: str = "quantity", k: int = BEST_SELLERS
) -> DataFrame:
    """Return the top `k` groups by the `total` of a measure, breaking ties by key, nulls last."""
    totals = rows.groupBy(key).agg(F.sum(measure).alias("total"))
    return totals.orderBy(desc_nulls_last("total"), asc_nulls_last(key)).limit(k)


def keep_top_groups(
    rows: DataFrame, key: str = "name", measure: str = "quantity", k: int = BEST_SELLERS
) -> DataFrame:
    """Return all rows of the top `k` groups. A null key can rank among them but matches no rows."""
    top_k = broadcast(top_groups(rows, key, measure, k))
    return rows.join(top_k, key, "semi").select(*rows.columns)


def attach_means(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `mean_<column>`, the mean over the whole table, to every row."""
    means = rows.agg(struct(*(avg(name).alias(f"mean_{name}") for name in columns)))
    return rows.withColumn("_means", means.scalar()).select(*rows.columns, "_means.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def merge_summaries(summaries: Iterable[DataFrame], key: Sequence[str]) -> DataFrame:
    """Merge summaries by summing all non-key columns per key. Null keys group like any other."""
    rows = union_all(summaries)
    return rows.groupBy(*key).agg(
        *(F.sum(c).alias(c) for c in rows.columns if c not in key)
    )


def content_digest(rows: DataFrame) -> str:
    """Return a hex digest of a table's contents, independent of row order and file layout."""
    (fingerprint,) = rows.agg(content_fingerprint(*rows.columns)).first()
    return "".join(f"{half % 2**64:016x}" for half in fingerprint)


def subtotals_by_price(fact: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate `line_count`, `quantity` and `quantified_lines` by keys, price and `working_hours`.

    Revenue computed from these subtotals is identical, but needs one decimal multiplication per
    price rather than per line.
    """
    return fact.groupBy(*keys, "price", "working_hours").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        count("quantity").alias("quantified_lines"),
    )


def fill_calendar(daily: DataFrame) -> DataFrame:
    """Zero-fill the missing days between the first and last `order_date` of a daily summary."""
    daily = stage(daily.filter(col("order_date").isNotNull()))
    date_range = daily.agg(
        sequence(F.min("order_date"), F.max("order_date")).alias("days")
    )
    measures = [name for name in daily.columns if name != "order_date"]
    return (
        date_range.select(explode("days").alias("order_date"))
        .join(daily, "order_date", "left")
        .withColumns({name: zeroifnull(name) for name in measures})
    )


def money_as_double(report: DataFrame) -> DataFrame:
    """Cast the exact decimal totals of a final report to doubles."""
    decimal_cols = [
        name for name, dtype in report.dtypes if dtype.startswith("decimal")
    ]
    return report.withColumns({name: col(name).cast("double") for name in decimal_cols})
