"""Test that catalog product codes are integer-encoded in the fact shuffle and all codes round-trip."""

from pyspark.sql.functions import col, get, lit

from tests.building import create_dataframe
from tests.bulk_data import generate_headers, generate_lines
from tests.comparison import assert_same_rows
from tests.plans import bytes_shuffled
from tillhouse.etl.fact import build_clustered_fact, sales_fact
from tillhouse.schemas import PRODUCT_TYPES, PRODUCTS
from tillhouse.sources.scratch import stage

NUM_LINES = 8000


def test_long_product_codes_do_not_increase_shuffle_size(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "12k"})
    headers_df = generate_headers(spark, NUM_LINES // 2)
    lines_df = generate_lines(spark, NUM_LINES)
    product_types_df = stage(
        create_dataframe(spark, PRODUCT_TYPES, [("t1", "Alpha", "Veggie", "Olives")])
    )

    def measure_shuffle_bytes(code):
        products_df = stage(
            create_dataframe(
                spark, PRODUCTS, [(c, "t1", "S", None) for c in (code, code, None)]
            )
        )
        round_robin_code = get(
            lit([code, "ghost", "", None]), (col("line_id") % 4).cast("int")
        )
        tables = (
            headers_df,
            stage(lines_df.withColumn("product_id", round_robin_code)),
            products_df,
            product_types_df,
        )
        fact_df = build_clustered_fact(*tables)
        assert_same_rows(fact_df.collect(), sales_fact(*tables).collect())
        return bytes_shuffled(fact_df)

    assert 0 < measure_shuffle_bytes("p" * 60) == measure_shuffle_bytes("p")
