"""Row numbers, ids and running aggregates over a total order, without a single-partition window.

Rows are range-partitioned by the sort key and staged, which fixes the partition boundaries. Each
partition is then processed independently, starting from the aggregate of the preceding partitions.
The sort key must uniquely identify each row.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.conditions import ColumnOrName
from tillhouse.sources.scratch import stage

# `monotonically_increasing_id` stores a row's index within its partition in the lower 33 bits.
_ID_PARTITION_STRIDE = 2**33


def number_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1."""
    partitioned = _with_preceding_range_aggregates(
        _stage_range_partitions(rows, order_by), {"rows": count("*")}, _null_safe_add
    )
    row_number = zeroifnull("_carried.rows") + col("_place") + 1
    return partitioned.select(*rows.columns, row_number.alias(name))


def with_prefix_sums(
    rows: DataFrame, order_by: Sequence[ColumnOrName], values: Mapping[str, Column]
) -> DataFrame:
    """Add a column per entry in `values` with its sum over all preceding rows, or 0 if none."""
    sums = {name: F.sum(value) for name, value in values.items()}
    prefix_sums = [
        (
            zeroifnull(f"_carried.{name}")
            + zeroifnull(total.over(_preceding_rows_window()))
        ).alias(name)
        for name, total in sums.items()
    ]
    return _with_preceding_range_aggregates(
        _stage_range_partitions(rows, order_by), sums, _null_safe_add
    ).select(*rows.columns, *prefix_sums)


def with_previous_non_null(
    rows: DataFrame, order_by: Sequence[ColumnOrName], value: Column, name: str
) -> DataFrame:
    """Add the last non-null value from the preceding rows, like a `lag` that ignores nulls."""
    last_value = max_by(value, when(value.isNotNull(), col("_place")))
    partitioned = _with_preceding_range_aggregates(
        _stage_range_partitions(rows, order_by), {"last": last_value}, _last_non_null
    )
    previous = coalesce(
        last(value, ignorenulls=True).over(_preceding_rows_window()), "_carried.last"
    )
    return partitioned.select(*rows.columns, previous.alias(name))


def with_prefix_max(
    rows: DataFrame, order_by: Sequence[ColumnOrName], value: Column, name: str
) -> DataFrame:
    """Add the maximum value over all preceding rows, or null if there is none."""
    partitioned = _with_preceding_range_aggregates(
        _stage_range_partitions(rows, order_by),
        {"highest": F.max(value)},
        _null_safe_max,
    )
    prefix_max = greatest(
        F.max(value).over(_preceding_rows_window()), "_carried.highest"
    )
    return partitioned.select(*rows.columns, prefix_max.alias(name))


def next_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Return a single row with `next_id`: the maximum id plus one, or 1 for an empty table."""
    return rows.agg((coalesce(F.max(id_column), lit(0)) + 1).alias("next_id"))


def nth_free_id(
    row_number: Column, existing: DataFrame, id_column: str, min_id: int | None = None
) -> Column:
    """Return the id for the n-th new row of a table, starting no lower than `min_id`."""
    first_id = next_id(existing, id_column).scalar()
    return greatest(first_id, lit(min_id).cast("bigint")) + (row_number - 1)


def assign_ids(
    rows: DataFrame,
    existing: DataFrame,
    id_column: str,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Assign consecutive ids to new rows, continuing from the maximum id in `existing`."""
    numbered = number_rows(rows, order_by, id_column)
    return numbered.withColumn(
        id_column, nth_free_id(col(id_column), existing, id_column)
    )


def _stage_range_partitions(
    rows: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    row_index = monotonically_increasing_id() % _ID_PARTITION_STRIDE
    return stage(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_range": spark_partition_id(), "_place": row_index})
    )


def _preceding_rows_window() -> WindowSpec:
    partition_window = Window.partitionBy("_range").orderBy("_place")
    return partition_window.rowsBetween(Window.unboundedPreceding, -1)


def _with_preceding_range_aggregates(
    partitioned: DataFrame,
    aggregates: Mapping[str, Column],
    merge: Callable[[Any, Any], Any],
) -> DataFrame:
    """Add a `_carried` struct of aggregates merged over all preceding ranges (null in the first).

    One row per range is collected and broadcast: at most `spark.sql.shuffle.partitions` rows,
    regardless of data size.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    per_range = (
        partitioned.groupBy("_range").agg(*agg_exprs).toArrow().sort_by("_range")
    )
    columns = per_range.to_pydict()
    for name in aggregates:
        columns[name] = list(accumulate([None, *columns[name]], merge))[:-1]
    nullable_schema = pa.schema(field.with_nullable(True) for field in per_range.schema)
    preceding = partitioned.sparkSession.createDataFrame(
        pa.table(columns, schema=nullable_schema)
    )
    preceding = preceding.select("_range", struct(*aggregates).alias("_carried"))
    return partitioned.join(broadcast(preceding), "_range")


def _null_safe_add(earlier: Any, later: Any) -> Any:
    return (earlier or 0) + (later or 0)


def _last_non_null(earlier: Any, later: Any) -> Any:
    return earlier if later is None else later


def _null_safe_max(earlier: Any, later: Any) -> Any:
    return max((value for value in (earlier, later) if value is not None), default=None)
