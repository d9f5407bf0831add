"""Data quality audits for the feeds and for warehouse data that bypassed intake validation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tillhouse.etl.fact import (
    PRODUCT_ATTRIBUTES,
    normalize_order_times,
    filter_valid_time_headers,
)
from tillhouse.functions.amounts import line_amount, percent, sum_or_zero
from tillhouse.functions.clock import in_working_hours, second_of_day
from tillhouse.functions.conditions import (
    conditional_value,
    is_distinct_from,
    differs_from_struct,
)
from tillhouse.functions.statistics import content_fingerprint
from tillhouse.functions.text import fold
from tillhouse.operators.joins import join_order_lines, join_products, summarise_orders
from tillhouse.operators.keys import with_exists_flag
from tillhouse.operators.numbering import with_prefix_max, with_previous_non_null
from tillhouse.operators.ranges import join_in_ranges
from tillhouse.operators.reports import union_all
from tillhouse.operators.skew import join_parent
from tillhouse.schemas import INCOMING_LINES, ORDER_REQUESTS, SALES_FACT
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import stage

# Maximum lag for each band, in whole seconds.
LATENESS_BANDS = {"none": 0, "minute": 60, "hour": 3600, "day": 86_400, "week": 604_800}

_CATALOG_COLUMNS = (*PRODUCT_ATTRIBUTES, "has_keyword")


def integrity_audit(
    headers: DataFrame, lines: DataFrame, products: DataFrame, product_types: DataFrame
) -> DataFrame:
    """Return the checked and failed row counts for each of the ten integrity rules."""
    return union_all(
        [
            _audit_orders(headers, lines, products),
            _audit_catalog(products, product_types),
        ]
    )


def unknown_product_report(
    lines: DataFrame, incoming: DataFrame, requests: DataFrame, products: DataFrame
) -> DataFrame:
    """Count references to each unknown product id by source and suggest a likely catalog match."""
    references = union_all(
        [
            lines.select("product_id", lit(True).alias("stored")),
            incoming.select("product_id", lit(True).alias("fed")),
            requests.select("product_id", "request_id"),
        ]
    )
    suggestions = products.groupBy(fold("product_id").alias("folded")).agg(
        F.min("product_id").alias("suggested_product_id")
    )
    return (
        references.join(products, "product_id", "anti")
        .groupBy("product_id")
        .agg(
            count("stored").alias("stored_lines"),
            count("fed").alias("feed_lines"),
            count_distinct("request_id").alias("requests"),
        )
        .join(suggestions, fold("product_id") == col("folded"), "left")
        .drop("folded")
    )


def order_id_gaps(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Find gaps in the order id sequence and count the orphan lines in each gap.

    Order ids from headers and lines are sorted together and tagged with the preceding header id.
    This finds both gaps and orphans without a range join or enumerating the missing ids.
    """
    order_ids = (
        union_all(
            [
                headers.select("order_id", lit(True).alias("is_header")),
                lines.select("order_id", lit(False).alias("is_header")).dropna(),
            ]
        )
        .groupBy("order_id")
        .agg(bool_or("is_header").alias("is_header"), count("*").alias("mentions"))
    )
    header_id = when(col("is_header"), col("order_id"))
    orphan_lines = when(~col("is_header"), col("mentions"))
    return (
        with_previous_non_null(order_ids, ["order_id"], header_id, "header_before")
        .withColumn("gap_start", col("header_before") + 1)
        .filter(col("gap_start").isNotNull() & is_distinct_from(header_id, "gap_start"))
        .groupBy("gap_start")
        .agg(
            (F.max(header_id) - 1).alias("gap_end"),
            (F.max(header_id) - col("gap_start")).alias("missing_ids"),
            sum_or_zero(orphan_lines).alias("orphan_lines"),
            count(orphan_lines).alias("orphan_orders"),
        )
        .filter(col("gap_end").isNotNull())
    )


def double_entered_orders(
    headers: DataFrame, lines: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Find orders that duplicate the lines of a same-day order up to `within_seconds` earlier.

    Each order is compared only with its immediate predecessor, first by a fingerprint of its lines.
    Distinct lines are collected for an exact comparison only for the few resulting candidates.
    """
    fingerprint = content_fingerprint("product_id", "quantity").alias("content")
    timed_headers = filter_valid_time_headers(headers).withColumn(
        "second", second_of_day("order_time")
    )
    pairs = _find_repeat_orders(
        summarise_orders(timed_headers, lines, fingerprint), within_seconds
    )
    order_cols = ["order_id", "order_date", "second", "line_count"]
    order_pair = array(
        struct(*order_cols), struct(*(f"previous.{name}" for name in order_cols))
    )
    candidates = stage(pairs.select(inline(order_pair)).distinct())
    sorted_items = sort_array(collect_list(struct("product_id", "quantity", "count")))
    order_contents = (
        join_order_lines(candidates, lines)
        .groupBy(*order_cols, "product_id", "quantity")
        .count()
        .groupBy(*order_cols)
        .agg(struct(sorted_items.alias("items")).alias("content"))
    )
    return _find_repeat_orders(order_contents, within_seconds).select(
        "order_id",
        col("previous.order_id").alias("previous_order_id"),
        "order_date",
        "seconds_apart",
        "line_count",
    )


def refund_audit(
    headers: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile refunds (negative quantities) against units sold for each order and product.

    Intake does not validate quantities, so a refund may have no matching sale. `verdict` is
    `partial` if fewer units were returned than sold, `voided` if equal, and `unbacked` if more.
    """
    quantity = col("quantity").cast("bigint")
    refund_orders = stage(lines.filter(quantity < 0).select("order_id").distinct())
    sold = col("sold_units")
    returned = col("returned_units")
    refund_status = (
        when(returned < sold, "partial")
        .when(returned == sold, "voided")
        .otherwise("unbacked")
    )
    balances = (
        join_parent(lines, refund_orders, "order_id")
        .groupBy("order_id", "product_id")
        .agg(
            F.sum(greatest(quantity, lit(0))).alias("sold_units"),
            F.sum(greatest(-quantity, lit(0))).alias("returned_units"),
        )
        .filter(returned > 0)
    )
    return join_products(headers.join(balances, "order_id"), products).select(
        "order_id",
        "product_id",
        "order_date",
        sold,
        returned,
        line_amount(quantity=returned).cast("double").alias("returned_value"),
        refund_status.alias("verdict"),
    )


def feed_lateness(incoming: DataFrame, requests: DataFrame) -> DataFrame:
    """Bucket each feed's rows by their lag behind the maximum event time seen before they arrived.

    Watermarks use the same lag, so `cumulative_pct` shows the share of rows that a watermark of
    each band's length would retain, and how long to wait before closing a day. Duplicate requests
    are counted once.
    """
    feeds = {
        INCOMING_LINES.name: incoming.select("arrival_id", "entered_at"),
        ORDER_REQUESTS.name: requests.select("request_id", "requested_at").distinct(),
    }
    feed_window = Window.partitionBy("feed")
    cumulative_count = F.sum("row_count").over(
        feed_window.orderBy("longest_lag_seconds")
    )
    return union_all(
        run_concurrently(_count_by_lateness_band, feeds).values()
    ).withColumn(
        "cumulative_pct",
        percent(cumulative_count, F.sum("row_count").over(feed_window)),
    )


def fact_drift(
    stored: DataFrame, rebuilt: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Return the lines that differ between an incrementally maintained fact and a full rebuild.

    `drift` is `missing` for lines only in `rebuilt`, `surplus` for lines only in `stored`, and
    otherwise `changed`, with the differing columns listed alphabetically.

    Catalog attributes can dominate row size but have few distinct combinations, so they are
    dictionary-encoded before the shuffle and decoded only for differing lines. The facts are joined
    in line id ranges, and `rebuilt` is computed once. To avoid staging it, pass a cheaper `probe`
    that contains at least the same lines, with their catalog columns.
    """
    if probe is None:
        probe = rebuilt = stage(rebuilt)
    compare_cols = sorted(set(SALES_FACT.values) - {"arrival_id"})
    # Unknown product ids have unbounded cardinality, so they are not dictionary-encoded.
    in_catalog = greatest(*map(isnotnull, PRODUCT_ATTRIBUTES))
    known_id, unknown_id = (
        when(cond, col("product_id")) for cond in (in_catalog, ~in_catalog)
    )
    attrs = struct(known_id.alias("product_id"), *_CATALOG_COLUMNS).alias("texts")
    distinct_attrs = stored.select(attrs).union(probe.select(attrs)).distinct()
    lookup = stage(distinct_attrs.withColumn("number", monotonically_increasing_id()))
    line_cols = (
        name for name in compare_cols if name not in ("product_id", *_CATALOG_COLUMNS)
    )
    encoded_row = struct("number", *line_cols, unknown_id.alias("product_id"))
    left, right = (
        fact.select("*", attrs)
        .join(lookup, "texts")
        .select("line_id", encoded_row.alias(side))
        for side, fact in (("kept", stored), ("rebuilt", rebuilt))
    )
    joined = join_in_ranges(left, right, "line_id", "full", (stored, probe))
    drifted = joined.filter(is_distinct_from("kept", "rebuilt"))
    for side in ("kept", "rebuilt"):
        side_lookup = lookup.toDF(f"{side}_texts", f"{side}_number")
        drifted = drifted.join(
            side_lookup, expr(f"{side}.number = {side}_number"), "left"
        )

    def get_value(side: str, name: str) -> Column:
        if name == "product_id":
            return coalesce(f"{side}_texts.{name}", f"{side}.{name}")
        return col(
            f"{side}_texts.{name}" if name in _CATALOG_COLUMNS else f"{side}.{name}"
        )

    def name_if_changed(name: str) -> Column:
        return when(
            is_distinct_from(get_value("kept", name), get_value("rebuilt", name)), name
        )

    is_matched = col("kept").isNotNull() & col("rebuilt").isNotNull()
    unmatched_status = conditional_value(col("kept").isNull(), "missing", "surplus")
    return drifted.select(
        "line_id",
        coalesce("rebuilt.order_id", "kept.order_id").alias("order_id"),
        conditional_value(is_matched, "changed", unmatched_status).alias("drift"),
        when(is_matched, concat_ws(",", *map(name_if_changed, compare_cols))).alias(
            "changed_columns"
        ),
        col("kept_texts.price").alias("kept_price"),
        col("rebuilt_texts.price").alias("rebuilt_price"),
    )


def _find_repeat_orders(orders: DataFrame, within_seconds: int) -> DataFrame:
    """Pair orders with the `previous` order of equal `content` at most `within_seconds` earlier."""
    orders = orders.select(
        "content.*", "line_count", "order_date", "second", "order_id"
    )
    sort_key = orders.columns
    match_cols = orders.drop("second", "order_id").columns
    return (
        with_previous_non_null(orders, sort_key, struct(*sort_key), "previous")
        .withColumn("seconds_apart", col("second") - col("previous.second"))
        .filter(
            ~differs_from_struct("previous", match_cols)
            & (col("seconds_apart") <= within_seconds)
        )
    )


def _count_by_lateness_band(feed: str, arrivals: DataFrame) -> DataFrame:
    arrivals = arrivals.toDF("position", "moment")
    bands = (
        when(col("lag") <= max_lag, name) for name, max_lag in LATENESS_BANDS.items()
    )
    return (
        with_prefix_max(arrivals, ["position"], col("moment"), "newest")
        .withColumn(
            "lag", greatest((col("newest") - col("moment")).cast("bigint"), lit(0))
        )
        .groupBy(
            lit(feed).alias("feed"), coalesce(*bands, lit("longer")).alias("lag_band")
        )
        .agg(count("*").alias("row_count"), F.max("lag").alias("longest_lag_seconds"))
    )


def _audit_orders(
    headers: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Run all line and header checks with a single scan of each table."""
    is_valid_quantity = coalesce(col("quantity") >= 1, lit(False))
    per_order = (
        with_exists_flag(lines, products, "product_id", "listed")
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            count_if(~col("listed")).alias("unlisted"),
            count_if(~is_valid_quantity).alias("bad_quantities"),
        )
    )
    normalized_headers = normalize_order_times(headers).withColumn("header", lit(True))
    has_header = col("header")
    is_invalid_time = col("order_time").isNull()
    orphan_lines = when(has_header.isNull(), col("lines"))
    line_count = sum_or_zero("lines")
    header_count = count(has_header)
    return _aggregate_checks(
        normalized_headers.join(per_order, "order_id", "full"),
        {
            "line_without_header": (line_count, sum_or_zero(orphan_lines)),
            "line_unknown_product": (line_count, sum_or_zero("unlisted")),
            "line_bad_quantity": (line_count, sum_or_zero("bad_quantities")),
            "order_without_lines": (header_count, count_if(col("lines").isNull())),
            "order_null_date": (
                header_count,
                count_if(has_header & col("order_date").isNull()),
            ),
            "order_bad_time": (header_count, count_if(has_header & is_invalid_time)),
            "order_outside_hours": (
                header_count,
                count_if(~is_invalid_time & ~in_working_hours("order_time")),
            ),
        },
    )


def _audit_catalog(products: DataFrame, product_types: DataFrame) -> DataFrame:
    per_recipe = products.groupBy("product_type_id").agg(
        count("*").alias("products"), count_if(col("price").isNull()).alias("unpriced")
    )
    known_types = product_types.select("product_type_id", lit(True).alias("recipe"))
    orphan_products = when(col("recipe").isNull(), col("products"))
    return _aggregate_checks(
        known_types.join(per_recipe, "product_type_id", "full"),
        {
            "product_unknown_type": (
                sum_or_zero("products"),
                sum_or_zero(orphan_products),
            ),
            "product_null_price": (sum_or_zero("products"), sum_or_zero("unpriced")),
            "type_without_products": (
                count("recipe"),
                count_if(col("products").isNull()),
            ),
        },
    )


def _aggregate_checks(
    df: DataFrame, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Evaluate each check's (checked, failed) aggregates and return one row per check."""
    results = [
        struct(
            lit(name).alias("check_name"),
            checked.alias("checked_rows"),
            failed.alias("failed_rows"),
        )
        for name, (checked, failed) in checks.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))
