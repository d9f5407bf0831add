"""Fact table drift detection is exact even though rows are shuffled without their strings."""

from pyspark.sql.functions import lit

from tests.building import create_dataframe
from tests.comparison import assert_same_rows
from tests.plans import bytes_shuffled
from tillhouse.analytics.audits import fact_drift
from tillhouse.schemas import SALES_FACT
from tillhouse.sources.scratch import stage


def as_fact(df):
    missing_columns = {
        name: lit(None) for name in SALES_FACT.columns if name not in df.columns
    }
    return stage(SALES_FACT.conform(df.withColumns(missing_columns)))


def test_drift_compares_known_and_unknown_product_ids(spark):
    cases = [
        (("a", "small"), ("a", "small"), None),
        (("x", None), ("x", None), None),
        (("a", "small"), ("b", "small"), "product_id"),
        (("x", None), ("y", None), "product_id"),
        (("x", None), (None, None), "product_id"),
        (("x", None), ("x", "small"), "size"),
        (("a", "small"), ("x", None), "product_id,size"),
    ]
    schema = "line_id BIGINT, product_id STRING, size STRING"
    stored_df, rebuilt_df = (
        as_fact(
            create_dataframe(
                spark, schema, [(n, *case[side]) for n, case in enumerate(cases)]
            )
        )
        for side in (0, 1)
    )
    expected = [(n, changed) for n, (*_, changed) in enumerate(cases) if changed]
    assert_same_rows(
        fact_drift(stored_df, rebuilt_df).select("line_id", "changed_columns"), expected
    )


def test_known_product_ids_are_not_shuffled(spark, small_tasks):
    num_lines, id_length = 5000, 500
    columns = (
        "id AS line_id",
        f"repeat(id % 7, {id_length}) AS product_id",
        "'small' AS size",
    )
    stored_df, rebuilt_df = (
        as_fact(spark.range(n, n + num_lines).selectExpr(*columns)) for n in (0, 1)
    )
    drift_df = fact_drift(stored_df, rebuilt_df).select("line_id", "drift")
    assert_same_rows(drift_df.collect(), [(0, "surplus"), (num_lines, "missing")])
    assert 0 < bytes_shuffled(drift_df) < num_lines * id_length
