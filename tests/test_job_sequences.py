"""Integration tests that run sequences of jobs against the same warehouse."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException

from tests.building import build_delivery_rows, create_dataframe, write_input_tables
from tests.comparison import assert_matches_sql, assert_same_rows, sorted_rows
from tests.row_by_row import Restaurant, expected_loaded_rows, total
from tests.small_data import NIGHT, NOON, SMALL_DATASET
from tests.stopping import stopped_before
from tillhouse.etl.summaries import (
    CATEGORY_MONTHS,
    SOURCE_MONTHS,
    refresh_summary,
    summarise,
)
from tillhouse.intake import lines, orders
from tillhouse.intake.records import LINE_JOURNAL, REQUEST_JOURNAL, IncompleteBatchError
from tillhouse.plans import ingestion, lifecycle, steps, streams, warehousing
from tillhouse.plans.registry import load_expected_sql, discover_queries
from tillhouse.schemas import (
    INCOMING_LINES,
    ORDER_LINES,
    ORDER_REQUESTS,
    ORDER_TABLES,
    PRODUCTS,
    SALES_FACT,
)
from tillhouse.sources.deliveries import delivery_table
from tillhouse.sources.warehouse import Batch, TableNotFoundError, Warehouse

QUERIES = discover_queries()
JOB_SEQUENCES = [
    "rebuild_warehouse refresh_monthly_mart add_orders rebuild_warehouse ingest_lines",
    "maintain_sales_fact refresh_monthly_mart replay_quarantined_lines restate_fact_prices",
    "ingest_lines build_sales_fact refresh_monthly_mart load_order_lines_csv adopt_orphan_lines",
    "refresh_monthly_mart generate_orders create_tables generate_orders rebuild_fact_month",
]


def run_concurrently(check_fn, cases):
    with ThreadPoolExecutor() as pool:
        list(pool.map(check_fn, cases))


def assert_consistent(warehouse):
    order_ids, line_ids, fact_line_ids = (
        [key for (key,) in warehouse.read(table).select(*table.key).collect()]
        for table in (*ORDER_TABLES, SALES_FACT)
    )
    assert all(
        len(set(keys)) == len(keys) for keys in (order_ids, line_ids, fact_line_ids)
    )
    assert set(fact_line_ids) <= set(line_ids)
    for journal in (LINE_JOURNAL, REQUEST_JOURNAL):
        accepted_rows = warehouse.read(journal).filter("status = 'accepted'").collect()
        assert {row.order_id for row in accepted_rows} <= set(order_ids)
        assert {row.line_id for row in accepted_rows} <= set(fact_line_ids or line_ids)
    if warehouse.holds(CATEGORY_MONTHS):
        recomputed_df = summarise(warehouse.read(SALES_FACT), CATEGORY_MONTHS)
        assert_same_rows(warehouse.read_view(CATEGORY_MONTHS.name), recomputed_df)


def accepted_ids(validation_results):
    return [
        line_id
        for _, line_id, _, status, *_ in validation_results
        if status == "accepted"
    ]


def test_warehouse_is_consistent_after_each_job(spark, messy_folder):
    def check_sequence(sequence):
        warehouse = Warehouse.scratch(spark)
        for job_name in sequence.split():
            QUERIES[job_name](spark, messy_folder, warehouse)
            assert_consistent(warehouse)

    run_concurrently(check_sequence, JOB_SEQUENCES)


def test_ingestion_after_fact_only_build_writes_enriched_fact_rows(spark, tmp_path):
    feeds = {
        INCOMING_LINES: SMALL_DATASET[INCOMING_LINES][:1],
        ORDER_REQUESTS: [(1, "t3_m", 1, NOON)],
    }
    products = {PRODUCTS: SMALL_DATASET[PRODUCTS][3:4]}
    folder = write_input_tables(tmp_path, SMALL_DATASET | feeds | products)

    def check_job(job_name):
        warehouse = Warehouse.scratch(spark)
        warehousing.build_sales_fact(spark, folder, warehouse)
        QUERIES[job_name](spark, folder, warehouse)
        added_df = (
            warehouse.read(SALES_FACT)
            .filter("line_id > 13")
            .select("name", "has_keyword")
        )
        assert set(sorted_rows(added_df)) == {("Charlie", 1)}

    jobs = "ingest_lines ingest_lines_strict generate_orders replay_quarantined_lines"
    run_concurrently(check_job, [*jobs.split(), "stream_add_orders"])


def test_missing_table_raises_before_any_write(
    spark, small_folder, warehouse, tmp_path
):
    with pytest.raises(AnalysisException):
        lifecycle.update_warehouse(spark, str(tmp_path), warehouse)
    assert not warehouse.holds(ORDER_LINES)
    warehousing.build_sales_fact(spark, small_folder, warehouse)
    with pytest.raises(TableNotFoundError, match="product_types"):
        orders.place_order(warehouse, "t1_s", 1, Batch("counter"), NOON)
    assert not warehouse.holds(REQUEST_JOURNAL)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_ids_continue_from_stored_max_regardless_of_broadcast_threshold(
    spark, small_folder, warehouse, settings, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    for batch_number in range(2):
        steps.create_tables(spark, small_folder, warehouse)
        order = orders.place_order(
            warehouse, "t1_s", 1, Batch("counter", batch_number), NOON
        ).first()
        assert (order.order_id, order.line_id) == (11, 14)


def test_interrupted_rebuild_blocks_ingestion_and_reruns_cleanly(
    spark, messy_folder, warehouse
):
    def rebuild_and_ingest():
        warehousing.rebuild_warehouse(spark, messy_folder, warehouse)
        ingestion.ingest_lines(spark, messy_folder, warehouse)
        return [
            sorted_rows(warehouse.read(table)) for table in (ORDER_LINES, SALES_FACT)
        ]

    expected = rebuild_and_ingest()
    with stopped_before(PRODUCTS):
        warehousing.rebuild_warehouse(spark, messy_folder, warehouse)
    with pytest.raises(IncompleteBatchError, match="reload"):
        ingestion.ingest_lines(spark, messy_folder, warehouse)
    assert rebuild_and_ingest() == expected


def test_strict_ingestion_reports_violations_for_already_ingested_batch(
    spark, small_folder, warehouse
):
    ingestion.ingest_lines(spark, small_folder, warehouse)
    report = ingestion.ingest_lines_strict(spark, small_folder, warehouse).collect()
    assert sum(row.violations for row in report) == 6 and not report[0].committed


def test_catalog_release_replay_is_idempotent_and_deduplicates_across_feeds(
    spark, warehouse, tmp_path_factory
):
    def write_catalog_release(product_id):
        delivery_rows = build_delivery_rows(
            {"products.csv": ["head", f"{product_id},t1,S,1"]}
        )
        dataset = SMALL_DATASET | {delivery_table(PRODUCTS): delivery_rows}
        return write_input_tables(tmp_path_factory.mktemp("release"), dataset)

    first_folder = write_catalog_release("other")
    second_folder = write_catalog_release("ghost")
    ingestion.ingest_lines(spark, first_folder, warehouse, feed="earlier")
    ingestion.replay_quarantined_lines(spark, first_folder, warehouse)
    for _ in range(2):
        results_df = ingestion.replay_quarantined_lines(spark, second_folder, warehouse)
        expected = [(4, "accepted"), (4, "duplicate_key"), *[(7, "outside_hours")] * 2]
        assert_same_rows(results_df.select("arrival_id", "status"), expected)
        assert warehouse.read(ORDER_LINES).count() == 17


def test_stream_results_exclude_other_feeds(spark, messy_folder, messy_rows, warehouse):
    ingestion.generate_orders(spark, messy_folder, warehouse)
    processed_df = streams.stream_add_orders(spark, messy_folder, warehouse).select(
        "request_id"
    )
    assert_same_rows(
        processed_df, {request[:1] for request in messy_rows[ORDER_REQUESTS]}
    )


def test_mart_matches_sql_when_lines_are_already_in_fact(
    spark, messy_folder, warehouse
):
    ingestion.maintain_sales_fact(spark, messy_folder, warehouse)
    mart_df = ingestion.refresh_monthly_mart(spark, messy_folder, warehouse)
    assert_matches_sql(mart_df, load_expected_sql("refresh_monthly_mart"), messy_folder)


def test_mart_catches_up_on_missed_batch_after_compaction(
    spark, small_warehouse, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.warehouse.COMPACT_EVERY", 2)
    refresh_summary(small_warehouse, CATEGORY_MONTHS)
    late_df = create_dataframe(spark, INCOMING_LINES, [(1, 14, 2, "t3_m", 1, NIGHT)])
    with stopped_before(CATEGORY_MONTHS):
        lines.ingest_lines(small_warehouse, late_df, Batch("till"))
    orders.place_order(small_warehouse, "t1_s", 2, Batch("counter"), NOON)
    veggie_df = small_warehouse.read(CATEGORY_MONTHS).filter(
        "category = 'Veggie' AND order_month = 1"
    )
    assert_same_rows(
        veggie_df, [(2015, 1, "Veggie", 4, 8, 97), (2016, 1, "Veggie", 1, 2, 20)]
    )


def test_update_interrupted_twice_matches_row_by_row_model(
    spark, messy_folder, messy_rows, warehouse
):
    model = Restaurant.stored_in(messy_folder)
    incoming = messy_rows[INCOMING_LINES]
    model.headers = expected_loaded_rows(messy_folder, "order_headers") | model.headers
    model.lines = expected_loaded_rows(messy_folder, "order_lines") | model.lines
    model.post(model.lines, "exports")
    retry_arrival_ids = {
        result[0]
        for result in model.insert_lines(incoming)
        if result[3] == "unknown_product"
    }
    model.post(model.lines, "lines")
    model.products |= expected_loaded_rows(messy_folder, "products")
    model.recipes |= expected_loaded_rows(messy_folder, "product_types")
    model.insert_lines([line for line in incoming if line[0] in retry_arrival_ids])
    model.post(model.lines, "retry")
    model.add_orders(messy_rows[ORDER_REQUESTS])
    model.post(model.lines, "requests")
    groups = defaultdict(list)
    for key, *measures in model.fact.values():
        groups[key].append(measures)
    expected = [
        (*key, len(rows), *map(total, zip(*rows))) for key, rows in groups.items()
    ]
    assert len({key[3] for key in groups}) == 5

    for table, successful_writes in ((SALES_FACT, 2), (SOURCE_MONTHS, 3)):
        with stopped_before(table, successful_writes):
            lifecycle.update_warehouse(spark, messy_folder, warehouse)
    assert_same_rows(
        lifecycle.update_warehouse(spark, messy_folder, warehouse), expected
    )


def test_both_feeds_can_be_reingested_after_rebuild(spark, messy_folder, messy_rows):
    incoming = messy_rows[INCOMING_LINES]
    requests = set(messy_rows[ORDER_REQUESTS])
    expected = []
    for stage, feed in enumerate(
        [(), incoming, requests, (), requests, incoming], start=1
    ):
        if not feed:
            model = Restaurant.rebuilt_from(messy_folder)
            added_ids = []
            num_quarantined = 0
        elif feed is incoming:
            added_ids = accepted_ids(model.insert_lines(feed))
        else:
            added_ids = model.add_orders(feed)
        model.post(added_ids, "intake")
        num_quarantined += len(feed) - len(added_ids)
        *_, flags, revenue = zip(*model.fact.values())
        row_counts = map(len, (model.headers, model.lines, model.fact))
        aggregates = max(model.headers), max(model.lines), total(flags), total(revenue)
        expected.append(
            (stage, len(added_ids), num_quarantined, *row_counts, *aggregates)
        )
    assert_same_rows(lifecycle.rebuild_after_intake(spark, messy_folder), expected)


def test_files_contain_only_current_rows_after_reclaim(spark, messy_folder, messy_rows):
    model = Restaurant.stored_in(messy_folder)
    model.insert_lines(messy_rows[INCOMING_LINES])
    tables = {
        "order_headers": model.headers,
        "order_lines": model.lines,
        "products": model.products | expected_loaded_rows(messy_folder, "products"),
        "product_types": model.recipes
        | expected_loaded_rows(messy_folder, "product_types"),
    }
    fact = tables["sales_fact"] = Restaurant(*tables.values()).fact
    report = {
        row[0]: row
        for row in lifecycle.reclaim_replaced_data(spark, messy_folder).collect()
    }
    for name, rows in tables.items():
        assert report[name].row_count == report[name].rows_in_files == len(rows)
        assert (report[name].freed_bytes == 0) == name.startswith("order_")
    assert report["sales_fact"].total_revenue == pytest.approx(
        total(r[-1] for r in fact.values())
    )
