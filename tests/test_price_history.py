"""Test price validity periods built from synthetic price releases."""

import datetime as dt

from tests.building import create_dataframe
from tests.comparison import assert_same_rows
from tillhouse.etl.price_history import (
    PRICE_PERIODS,
    PRICE_RELEASES,
    RELEASE_DELIVERY,
    RELEASE_REJECTS,
    apply_releases,
    price_as_of,
)

RELEASES = {
    1: ["a,t,S,1", "b,t,S,", "a,t,S,9", ",t,S,9"],
    2: ["a,t,S,1.00", "b,t,S,junk"],
    3: ["a,t,S,2"],
    5: ["a,t,S,1", "b,t,S,3"],
    None: ["a,t,S,7"],
}


def day(offset):
    return offset and dt.date(2015, 1, 1 + offset)


def test_price_periods_handle_out_of_order_and_duplicate_deliveries(spark, warehouse):
    for release_ids in ([5, 2], [None, 1, 3], [1]):
        lines = [
            (f"{release_id}.csv", line_no, line, day(release_id))
            for release_id in release_ids
            for line_no, line in enumerate(["head", *RELEASES[release_id]], start=1)
        ]
        apply_releases(warehouse, create_dataframe(spark, RELEASE_DELIVERY, lines))

    periods = [("a", 1, 1, 2), ("a", 2, 3, 4), ("a", 1, 5, None)]
    periods += [("b", None, 1, 4), ("b", 3, 5, None)]
    periods_df = warehouse.read(PRICE_PERIODS)
    assert_same_rows(
        periods_df, [(*fields, day(start), day(end)) for *fields, start, end in periods]
    )
    assert warehouse.read(PRICE_RELEASES).count() == 7
    rejected_df = warehouse.read(RELEASE_REJECTS).select("line_no", "reason")
    assert_same_rows(rejected_df, [(4, "duplicate_key"), (5, "null_key")])

    amounts = {
        dt.date(2015, 1, 1): None,
        day(2): 2.0,
        day(3): 4.0,
        day(20): 2.0,
        None: None,
    }
    schema = "product_id STRING, quantity INT, order_date DATE"
    sales_df = create_dataframe(spark, schema, [("a", 2, date) for date in amounts])
    assert_same_rows(
        price_as_of(sales_df, periods_df).select("order_date", "amount"),
        amounts.items(),
    )
