"""Convert product requests into single-line orders with the next available ids."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillhouse.etl.fact import ORDER_ATTRIBUTES
from tillhouse.functions.clock import in_working_hours
from tillhouse.functions.draws import SEED, random_below, random_quantity
from tillhouse.intake import checks
from tillhouse.intake.checks import ACCEPTED, OUTSIDE_HOURS, UNKNOWN_PRODUCT
from tillhouse.intake.posting import filter_rejected, post, record_validation_results
from tillhouse.intake.records import REQUEST_JOURNAL, REQUEST_QUARANTINE
from tillhouse.operators.keys import with_exists_flag, find_new_rows
from tillhouse.operators.numbering import nth_free_id, number_rows
from tillhouse.schemas import ORDER_REQUESTS, ORDER_TABLES, PRODUCTS, Table
from tillhouse.sources.scratch import stage
from tillhouse.sources.warehouse import Batch, Warehouse


def validate_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Add each request's `status`, `order_date` and `order_time`.

    The product is checked first and then the time. The quantity is never checked.
    """
    timestamped = checks.with_order_timestamp(requests, "requested_at")
    status = (
        when(~col("listed"), UNKNOWN_PRODUCT)
        .when(~in_working_hours("order_time"), OUTSIDE_HOURS)
        .otherwise(ACCEPTED)
    )
    flagged = with_exists_flag(timestamped, products, "product_id", "listed")
    return flagged.withColumn("status", status).drop("listed")


def validate_and_assign_ids(
    requests: DataFrame,
    headers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    lowest_id: int | None = None,
) -> DataFrame:
    """Validate distinct requests and assign accepted ones consecutive ids in `request_id` order.

    Order and line ids continue from their own table's maximum, but start at `lowest_id` or above.
    """
    accepted_first = [col("status") != ACCEPTED, "request_id"]
    numbered = number_rows(
        validate_requests(requests, products), accepted_first, "number"
    )
    return _with_ids(numbered, headers, lines, lowest_id)


def add_orders(
    warehouse: Warehouse,
    requests: DataFrame,
    batch: Batch,
    lowest_id: int | None = None,
    on_error: checks.OnError = "quarantine",
) -> DataFrame:
    """Insert an order for each valid request and return one validation result per new request.

    Requests are deduplicated within and across the feed's batches. Rejected requests go to
    `request_quarantine` and create no header. The fact table is updated if it exists. All tables
    are written from the stored validation results, so their ids and timestamps are consistent.
    """

    def validate() -> DataFrame:
        processed = warehouse.read_feed(REQUEST_JOURNAL, batch.feed)
        new_requests = find_new_rows(
            requests.dropDuplicates(["request_id"]), processed, "request_id"
        )
        headers, lines = (
            _read_max_id_candidates(warehouse, table) for table in ORDER_TABLES
        )
        return validate_and_assign_ids(
            new_requests, headers, lines, warehouse.read(PRODUCTS), lowest_id
        )

    return _process_requests(warehouse, requests, batch, validate, on_error)


def place_order(
    warehouse: Warehouse,
    product_id: str,
    quantity: int,
    batch: Batch,
    now: checks.TimestampLike = None,
) -> DataFrame:
    """Insert and return a single order; raise `BatchRejectedError` if the request is rejected."""
    request = warehouse.spark.range(1).select(
        lit(batch.number), lit(product_id), lit(quantity), checks.resolve_timestamp(now)
    )
    typed_request = ORDER_REQUESTS.conform(request.toDF(*ORDER_REQUESTS.columns))
    return add_orders(warehouse, typed_request, batch, on_error="raise")


def sample_products(products: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """Sample `n` product ids uniformly with replacement, numbered by `draw_id` from 1."""
    numbered = stage(
        number_rows(products.select("product_id"), ["product_id"], "place")
    )
    product_count = numbered.count()
    draws = products.sparkSession.range(1, max(n, 0) + 1 if product_count else 1).toDF(
        "draw_id"
    )
    sampled_positions = draws.withColumn(
        "place", 1 + random_below(product_count or 1, "draw_id", seed, "product")
    )
    return sampled_positions.join(numbered, "place").select("draw_id", "product_id")


def random_requests(
    products: DataFrame, n: int, seed: int = SEED, now: checks.TimestampLike = None
) -> DataFrame:
    """Generate `n` requests, each with a uniformly sampled product and quantity."""
    return sample_products(products, n, seed).select(
        col("draw_id").alias("request_id"),
        "product_id",
        random_quantity("draw_id", seed).alias("quantity"),
        checks.resolve_timestamp(now).alias("requested_at"),
    )


def generate_orders(
    warehouse: Warehouse,
    n: int,
    feed: str,
    seed: int = SEED,
    now: checks.TimestampLike = None,
) -> DataFrame:
    """Validate and insert `n` random test orders, and return the validation results.

    `feed` is the idempotency key: calling again with the same name inserts nothing.
    """
    products = warehouse.read(PRODUCTS)
    requests = random_requests(products, n, seed, now)

    def validate() -> DataFrame:
        # No renumbering is needed: these requests are numbered from 1 and all get the same status.
        numbered = validate_requests(requests, products).withColumn(
            "number", col("request_id")
        )
        return _with_ids(
            numbered,
            *(_read_max_id_candidates(warehouse, table) for table in ORDER_TABLES)
        )

    return _process_requests(warehouse, requests, Batch(feed), validate)


def _process_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    batch: Batch,
    validate: Callable[[], DataFrame],
    on_error: checks.OnError = "quarantine",
) -> DataFrame:
    # Exclude `requested_at` from the rerun check: if set to the current time, it differs each run.
    input_rows = requests.select("request_id", "product_id", "quantity")
    results = record_validation_results(
        warehouse, REQUEST_JOURNAL, batch, input_rows, validate, on_error
    )
    orders = results.withColumn("created_header", lit(True))
    post(warehouse, orders, batch, also={REQUEST_QUARANTINE: filter_rejected(results)})
    return results


def _with_ids(
    numbered: DataFrame,
    headers: DataFrame,
    lines: DataFrame,
    lowest_id: int | None = None,
) -> DataFrame:
    is_accepted = col("status") == ACCEPTED
    order_columns = {
        "order_id": nth_free_id(col("number"), headers, "order_id", lowest_id),
        "line_id": nth_free_id(col("number"), lines, "line_id", lowest_id),
        **{name: col(name) for name in ORDER_ATTRIBUTES},
    }
    return REQUEST_JOURNAL.conform(
        numbered.withColumns(
            {name: when(is_accepted, value) for name, value in order_columns.items()}
        )
    )


def _read_max_id_candidates(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the stored ids that could be the maximum, skipping those below the last append's max."""
    (key,) = table.key
    stored_ids = warehouse.read(table).select(key)
    last_append = warehouse.read_last_append(table)
    lower_bound = last_append and last_append.agg(F.max(key)).first()[0]
    return (
        stored_ids
        if lower_bound is None
        else stored_ids.filter(col(key) >= lower_bound)
    )
