"""Test that range-partitioned joins match regular joins and keep task sizes bounded."""

import pytest

from tests.building import create_dataframe
from tests.bulk_data import max_partition_rows, generate_headers, generate_lines
from tests.comparison import assert_same_rows
from tillhouse.etl.fact import sold_lines
from tillhouse.intake.checks import validate_working_hours
from tillhouse.operators.ranges import join_in_ranges


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_matches_regular_join_with_null_duplicate_and_extreme_keys(
    spark, small_tasks, how
):
    edge_cases = [None, None, 6, 6, -(2**63), 2**63 - 1]
    left_df = create_dataframe(
        spark, "a BIGINT, key BIGINT", enumerate([*range(-2000, 2000, 2), *edge_cases])
    )
    right_df = create_dataframe(
        spark, "b BIGINT, key BIGINT", enumerate([*range(-900, 3000, 3), *edge_cases])
    )
    expected = left_df.join(right_df, "key", how).collect()
    assert_same_rows(join_in_ranges(left_df, right_df, "key", how), expected)


def test_working_hours_validation_keeps_partition_sizes_bounded(
    spark, settings, small_tasks
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sales_df = sold_lines(
        generate_headers(spark, 10_000), generate_lines(spark, 20_000)
    )
    valid_df, _ = validate_working_hours(sales_df)
    assert valid_df.count() == 20_000
    assert max_partition_rows(valid_df) <= small_tasks
