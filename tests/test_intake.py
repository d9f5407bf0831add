"""Tests for line and order ingestion: validation, table writes and partial failure recovery."""

import math
from collections import Counter
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, localtimestamp

from tests.building import create_dataframe
from tests.comparison import assert_same_rows, sorted_rows
from tests.row_by_row import Restaurant
from tests.small_data import NIGHT, NOON, SMALL_DATASET
from tests.stopping import stopped_before
from tillhouse.analytics.audits import fact_drift
from tillhouse.etl.corrections import adopt_orphan_lines, rebuild_fact_month
from tillhouse.etl.fact import compute_current_fact, rebuild_fact
from tillhouse.intake import checks, lines, orders
from tillhouse.intake.records import LINE_QUARANTINE, IncompleteBatchError
from tillhouse.plans import ingestion, warehousing
from tillhouse.plans.inputs import Inputs
from tillhouse.schemas import (
    INCOMING_LINES,
    ORDER_HEADERS,
    ORDER_LINES,
    ORDER_REQUESTS,
    PRODUCTS,
    SALES_FACT,
)
from tillhouse.sources.warehouse import Batch, BatchConflictError

TILL_BATCH = Batch("till")
INCOMING = SMALL_DATASET[INCOMING_LINES]
OUTPUT_TABLES = (LINE_QUARANTINE, ORDER_HEADERS, ORDER_LINES, SALES_FACT)
SIZES_BEFORE = [0, 10, 13, 12]
SIZES_AFTER = [6, 11, 16, 15]


@pytest.fixture
def incoming(spark):
    return create_dataframe(spark, INCOMING_LINES, INCOMING)


def output_row_counts(warehouse):
    return [warehouse.read(table).count() for table in OUTPUT_TABLES]


def test_batch_validation_matches_row_by_row_model(spark, messy_folder, messy_rows):
    inputs = Inputs(spark, messy_folder)
    expected = Restaurant.stored_in(messy_folder).insert_lines(
        messy_rows[INCOMING_LINES]
    )
    results_df = lines.validate_lines(
        inputs.incoming_lines, inputs.headers, inputs.lines, inputs.products
    )
    assert_same_rows(results_df.select(*lines.VALIDATION_RESULT_COLUMNS), expected)


def test_duplicate_line_ids_across_orders_resolve_in_arrival_order(
    spark, small_folder, split_joins
):
    rng = Random(3)
    inputs = Inputs(spark, small_folder)
    rows = [
        (
            n,
            rng.randrange(20, 170),
            rng.randrange(20, 140),
            "t1_s",
            1,
            rng.choice([NOON, NIGHT]),
        )
        for n in range(400)
    ]
    incoming_df = create_dataframe(spark, INCOMING_LINES, rows)
    results_df = lines.validate_lines(
        incoming_df, inputs.headers, inputs.lines, inputs.products
    )
    expected = Restaurant.stored_in(small_folder).insert_lines(rows)
    assert_same_rows(results_df.select(*lines.VALIDATION_RESULT_COLUMNS), expected)


def test_rejected_line_id_can_be_reused(spark, small_warehouse):
    for batch_number, timestamp in enumerate([NIGHT, NOON]):
        line_df = create_dataframe(
            spark, INCOMING_LINES, [(batch_number, 30, 60, "t1_s", 1, timestamp)]
        )
        result = lines.ingest_lines(
            small_warehouse, line_df, Batch("till", batch_number)
        ).first()
    assert result.status == "accepted"


def test_accepted_lines_are_written_to_each_table_exactly_once(
    small_warehouse, incoming
):
    for _ in range(2):
        lines.ingest_lines(small_warehouse, incoming, TILL_BATCH)
        assert output_row_counts(small_warehouse) == SIZES_AFTER
    assert dict(
        small_warehouse.read(LINE_QUARANTINE).select("arrival_id", "reason").collect()
    ) == {
        4: "unknown_product",
        5: "outside_hours",
        6: "outside_hours",
        7: "unknown_product",
        8: "duplicate_key",
        9: "null_key",
    }
    new_headers_df = small_warehouse.read(ORDER_HEADERS).filter("order_id > 10")
    assert_same_rows(new_headers_df, [(50, NOON.date(), "12:00:00")])
    stored_fact_df = small_warehouse.read(SALES_FACT).drop("arrival_id")
    assert_same_rows(
        stored_fact_df, compute_current_fact(small_warehouse).drop("arrival_id")
    )
    assert small_warehouse.read_view("busiest_times").agg(
        F.sum("order_count")
    ).first() == (15,)


@pytest.mark.parametrize("table", OUTPUT_TABLES, ids=lambda table: table.name)
def test_retried_batch_does_not_reject_own_rows_as_duplicates(
    small_warehouse, incoming, table
):
    with stopped_before(table):
        lines.ingest_lines(small_warehouse, incoming, TILL_BATCH)
    assert small_warehouse.read(SALES_FACT).count() == SIZES_BEFORE[-1]
    results_df = lines.ingest_lines(small_warehouse, incoming, TILL_BATCH)
    assert results_df.filter("status = 'accepted'").count() == 3
    assert output_row_counts(small_warehouse) == SIZES_AFTER


@pytest.mark.parametrize(
    "table", [ORDER_LINES, SALES_FACT], ids=lambda table: table.name
)
def test_incomplete_batch_blocks_later_batches(small_warehouse, incoming, table):
    with stopped_before(table):
        lines.ingest_lines(small_warehouse, incoming, TILL_BATCH)
    with pytest.raises(IncompleteBatchError, match="till"):
        orders.generate_orders(small_warehouse, 1, "trial", now=NOON)
    with pytest.raises(IncompleteBatchError, match="till"):
        rebuild_fact_month(small_warehouse, 1, 2015)


def test_retry_after_fact_rebuild_does_not_duplicate_rows(small_warehouse, incoming):
    with stopped_before(SALES_FACT):
        lines.ingest_lines(small_warehouse, incoming, TILL_BATCH)
    rebuild_fact(small_warehouse)
    lines.ingest_lines(small_warehouse, incoming, TILL_BATCH)
    assert output_row_counts(small_warehouse) == SIZES_AFTER


def test_fact_built_after_ingestion_includes_earlier_batches_once(
    spark, small_folder, warehouse
):
    ingestion.ingest_lines(spark, small_folder, warehouse)
    for job in (warehousing.build_sales_fact, ingestion.maintain_sales_fact):
        job(spark, small_folder, warehouse)
        assert output_row_counts(warehouse) == SIZES_AFTER


def test_new_rows_with_reused_or_stale_batch_id_raise_conflict(
    small_warehouse, incoming
):
    lines.ingest_lines(small_warehouse, incoming, TILL_BATCH)
    with pytest.raises(BatchConflictError):
        lines.ingest_lines(
            small_warehouse, incoming.withColumn("quantity", lit(7)), TILL_BATCH
        )
    orders.place_order(small_warehouse, "t1_s", 1, Batch("counter", 5), NOON)
    with pytest.raises(BatchConflictError):
        orders.place_order(small_warehouse, "t1_s", 1, Batch("counter", 4), NOON)


def test_strict_ingestion_is_all_or_nothing(small_warehouse, incoming):
    with pytest.raises(checks.BatchRejectedError) as exc_info:
        lines.ingest_lines(small_warehouse, incoming, TILL_BATCH, on_error="raise")
    assert exc_info.value.violations == {
        "null_key": (1, 9),
        "unknown_product": (2, 4),
        "duplicate_key": (1, 8),
        "outside_hours": (2, 5),
    }
    assert output_row_counts(small_warehouse) == SIZES_BEFORE
    lines.ingest_lines(
        small_warehouse,
        incoming.filter("arrival_id <= 3"),
        TILL_BATCH,
        on_error="raise",
    )
    assert output_row_counts(small_warehouse) == [0, *SIZES_AFTER[1:]]


def test_individual_checks_can_reject_batch(spark, small_folder, incoming):
    inputs = Inputs(spark, small_folder)
    with pytest.raises(checks.BatchRejectedError, match="unknown_product: 2"):
        checks.validate_products(incoming, inputs.products, on_error="raise")
    with pytest.raises(checks.BatchRejectedError, match="outside_hours: 3"):
        checks.validate_working_hours(inputs.sold_lines, on_error="raise")
    with pytest.raises(ValueError, match="on_error"):
        checks.validate_working_hours(inputs.sold_lines, on_error="ignore")


def test_replay_leaves_only_invalid_lines_in_quarantine(
    spark, small_warehouse, incoming
):
    lines.ingest_lines(small_warehouse, incoming, TILL_BATCH)
    small_warehouse.append(
        {
            PRODUCTS: create_dataframe(
                spark, PRODUCTS, [("ghost", "t1", "S", Decimal(1))]
            )
        }
    )
    with stopped_before(LINE_QUARANTINE):
        lines.replay_quarantined_lines(small_warehouse, Batch("retry"))
    for _ in range(2):
        results_df = lines.replay_quarantined_lines(small_warehouse, Batch("retry"))
        statuses = dict(results_df.select("arrival_id", "status").collect())
        assert statuses == {4: "accepted", 7: "outside_hours"}
        assert output_row_counts(small_warehouse) == [5, 12, 17, 16]
    quarantine_df = small_warehouse.read(LINE_QUARANTINE)
    assert quarantine_df.filter("arrival_id = 7").first().reason == "outside_hours"


def test_backfill_orders_is_idempotent(small_warehouse, incoming):
    created_df = lines.backfill_orders(small_warehouse, incoming)
    assert lines.backfill_orders(small_warehouse, incoming).isEmpty()
    assert_same_rows(
        created_df, [(50, NOON.date(), "03:00:00", 2), (51, NOON.date(), "12:00:00", 1)]
    )
    assert small_warehouse.read(ORDER_HEADERS).count() == 12


def test_stored_fact_matches_rebuild_after_orphan_backfill(spark, small_warehouse):
    incoming_df = create_dataframe(
        spark, INCOMING_LINES, [(1, 14, 99, "t2_m", 1, NOON)]
    )
    results_df = lines.ingest_lines(small_warehouse, incoming_df, TILL_BATCH)
    backfilled_df = adopt_orphan_lines(small_warehouse, results_df, Batch("orphans"))
    assert_same_rows(backfilled_df.select("line_id", "order_date"), [(13, NOON.date())])
    assert adopt_orphan_lines(
        small_warehouse, results_df, Batch("orphans", 1)
    ).isEmpty()
    assert fact_drift(
        small_warehouse.read(SALES_FACT), compute_current_fact(small_warehouse)
    ).isEmpty()


def test_order_timestamp_defaults_to_current_time(spark):
    row = (
        checks.with_order_timestamp(spark.range(1))
        .withColumn("now", localtimestamp())
        .first()
    )
    assert f"{row.order_date} {row.order_time}" == f"{row.now:%Y-%m-%d %H:%M:%S}"


def test_add_orders_assigns_sequential_ids(spark, small_warehouse):
    first_batch = [
        (7, "t1_s", 2, NOON),
        (3, "t2_m", None, NOON),
        (4, "ghost", 1, NIGHT),
        (5, "t1_s", 1, NIGHT),
    ]
    second_batch = [first_batch[0], first_batch[2], (1, "t1_s", -1, NOON)]
    batches = [
        create_dataframe(spark, ORDER_REQUESTS, rows)
        for rows in (first_batch * 2, second_batch)
    ]
    with stopped_before(ORDER_LINES):
        orders.add_orders(small_warehouse, batches[0], TILL_BATCH)
    for batch_number, requests_df in enumerate(batches):
        orders.add_orders(small_warehouse, requests_df, Batch("till", batch_number))

    new_lines = [(14, 11, "t2_m", None), (15, 12, "t1_s", 2), (16, 13, "t1_s", -1)]
    assert_same_rows(
        small_warehouse.read(ORDER_LINES), SMALL_DATASET[ORDER_LINES] + new_lines
    )
    assert_same_rows(
        small_warehouse.read(ORDER_HEADERS).filter("order_id > 10"),
        [(order_id, NOON.date(), "12:00:00") for order_id in (11, 12, 13)],
    )
    assert_same_rows(
        small_warehouse.read(orders.REQUEST_QUARANTINE),
        [(*first_batch[2], "unknown_product"), (*first_batch[3], "outside_hours")],
    )
    assert_same_rows(
        small_warehouse.read(SALES_FACT), compute_current_fact(small_warehouse)
    )


def test_ids_continue_from_max_id_written_by_another_feed(
    spark, small_warehouse, split_joins
):
    def place_order(batch_number):
        order_df = orders.place_order(
            small_warehouse, "t1_s", 1, Batch("counter", batch_number), NOON
        )
        return order_df.select("order_id", "line_id").first()

    assert [place_order(0), place_order(1)] == [(11, 14), (12, 15)]
    till_df = create_dataframe(spark, INCOMING_LINES, [(1, 40, 50, "t1_s", 1, NOON)])
    lines.ingest_lines(small_warehouse, till_df, TILL_BATCH)
    assert [place_order(2), place_order(9)] == [(51, 41), (52, 42)]


def test_generated_orders_are_uniform_with_sequential_ids(small_warehouse):
    count = 8000
    generated_orders = orders.generate_orders(
        small_warehouse, count, "trial", now=NOON
    ).collect()
    ids = sorted((order.order_id, order.line_id) for order in generated_orders)
    assert ids == [(10 + n, 13 + n) for n in range(1, count + 1)]
    pair_counts = Counter(
        (order.product_id, order.quantity) for order in generated_orders
    )
    assert set(pair_counts) == {
        (p[0], q) for p in SMALL_DATASET[PRODUCTS] for q in range(1, 6)
    }
    expected = count / len(pair_counts)
    assert all(
        abs(observed - expected) < 5 * math.sqrt(expected)
        for observed in pair_counts.values()
    )
    assert output_row_counts(small_warehouse)[1:] == [
        size + count for size in SIZES_BEFORE[1:]
    ]


@pytest.mark.parametrize("count, now", [(0, NOON), (-1, NOON), (5, NIGHT)])
def test_generates_no_orders_for_non_positive_count_or_outside_hours(
    small_warehouse, count, now
):
    orders.generate_orders(small_warehouse, count, "trial", now=now)
    assert output_row_counts(small_warehouse) == SIZES_BEFORE


def test_product_sampling_depends_on_seed_not_partitioning(
    spark, small_folder, settings
):
    products_df = Inputs(spark, small_folder).products
    sample = sorted_rows(orders.sample_products(products_df, 200, seed=1))
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"}
    )
    assert (
        sorted_rows(orders.sample_products(products_df.repartition(5), 200, seed=1))
        == sample
    )
    assert sorted_rows(orders.sample_products(products_df, 200, seed=2)) != sample
