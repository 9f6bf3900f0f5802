"""Flatten the shops' order search responses and join them to the cases pending enrichment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    count,
    desc,
    expr,
    flatten,
    inline_outer,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from backhaul import codes
from backhaul.config import DEFAULTS, Settings
from backhaul.functions.numbers import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    entry_count,
    shop_amount,
    sum_decimal_array,
)
from backhaul.functions.order_keys import order_name
from backhaul.functions.text import (
    is_name_mismatch,
    full_name,
    is_subset,
    null_if_empty,
    to_word_set,
)
from backhaul.functions.times import timestamp_literal
from backhaul.operators.intake import audit_columns
from backhaul.operators.relational import (
    first_per_key,
    salted_lookup_join,
    prefilter_by_keys,
)

ORDER_KEY = ("channel", "requested_name")
OLDEST_CASE_FIRST = ("created_at", "receipt_id")

# Maps each order total column to its field in the shop's response.
TOTALS = {
    "current_total": "currentTotalPriceSet",
    "original_total": "totalPriceSet",
    "current_subtotal": "currentSubtotalPriceSet",
    "shipping": "totalShippingPriceSet",
    "discounts": "totalDiscountsSet",
    "refunded": "totalRefundedSet",
}

_ORDER_FIELDS = {
    "order_gid": "id",
    "order_created_at": "createdAt",
    "email": "email",
    "default_email": "customer.defaultEmailAddress.emailAddress",
    "financial_status": "displayFinancialStatus",
    "fulfillment_status": "displayFulfillmentStatus",
    **{name: f"{source}.shopMoney.amount" for name, source in TOTALS.items()},
    "customer_gid": "customer.id",
    "first_name": "customer.firstName",
    "last_name": "customer.lastName",
    "shipping_address": "shippingAddress",
    "line_items": "lineItems",
    "fulfillments": "fulfillments",
}


def parse_order_lookups(responses: DataFrame) -> DataFrame:
    """Return the latest response per shop and requested name, with the order's header fields.

    The shop's search is fuzzy, so the outcome is ok only if a single order matches the name exactly. It
    is error for a failed search and not_found otherwise; in both cases the order columns are null. Each
    field is extracted from its own array so that Spark can prune the nested columns a caller doesn't use.
    """
    field_arrays = responses.selectExpr(
        *ORDER_KEY,
        "fetched_at",
        "response_id",
        "fetch_error",
        "body.orders.edges.node.name AS names",
        *[
            f"body.orders.edges.node.{path} AS {name}"
            for name, path in _ORDER_FIELDS.items()
        ],
    )
    requested_name = col("requested_name")
    match_count = entry_count(F.filter("names", lambda name: name == requested_name))
    outcome = (
        when(isnotnull("fetch_error"), "error")
        .when(match_count == 1, "ok")
        .otherwise("not_found")
    )
    position = when(
        col("outcome") == "ok", array_position("names", requested_name) - 1
    ).cast("int")
    orders = (
        field_arrays.withColumn("outcome", outcome)
        .withColumn("position", position)
        .withColumns({name: expr(f"get({name}, position)") for name in _ORDER_FIELDS})
        .withColumns(
            {
                "customer_email": coalesce(null_if_empty("email"), "default_email"),
                "line_items": col("line_items.edges.node"),
                **{name: col(name).try_cast(MONEY_TYPE) for name in TOTALS},
            }
        )
        .drop("fetch_error", "names", "position", "email", "default_email")
    )
    return first_per_key(orders, ORDER_KEY, [desc("fetched_at"), desc("response_id")])


def get_found_orders(responses: DataFrame) -> DataFrame:
    """Return the lookups that matched an order."""
    return parse_order_lookups(responses).filter("outcome = 'ok'")


def with_lines(orders: DataFrame) -> DataFrame:
    """Add `lines`, each with an estimate of its value after discounts.

    Some line totals already include their discount. If subtracting it again would give a negative
    value, the total is used as the estimate and discount_counted_twice is set.
    """

    def parse_line(node: Column) -> Column:
        total = shop_amount(node["discountedTotalSet"])
        discount = sum_decimal_array(
            transform(node["discountAllocations"]["allocatedAmountSet"], shop_amount)
        )
        is_double_counted = coalesce(total < discount, lit(False))
        taxes = transform(
            node["taxLines"],
            lambda tax: struct(
                tax["ratePercentage"].alias("percent"),
                shop_amount(tax["priceSet"]).alias("amount"),
            ),
        )
        return struct(
            node["id"].alias("line_gid"),
            node["sku"].alias("sku"),
            node["title"].alias("title"),
            node["quantity"].alias("quantity"),
            node["currentQuantity"].alias("current_quantity"),
            node["refundableQuantity"].alias("refundable_quantity"),
            shop_amount(node["originalUnitPriceSet"]).alias("unit_price"),
            total.alias("line_total"),
            discount.alias("discount"),
            when(is_double_counted, total)
            .otherwise(total - discount)
            .try_cast(MONEY_TYPE)
            .alias("estimated_value"),
            is_double_counted.alias("discount_counted_twice"),
            coalesce(taxes, array()).alias("taxes"),
        )

    return orders.withColumn(
        "lines", coalesce(transform("line_items", parse_line), array())
    ).drop("line_items")


def with_shipments(orders: DataFrame) -> DataFrame:
    """Add `shipments`, one per tracking entry of each fulfillment."""

    def parse_fulfillment(fulfillment: Column, index: Column) -> Column:
        return transform(
            fulfillment["trackingInfo"],
            lambda tracking, position: struct(
                (index + 1).alias("fulfillment_no"),
                (position + 1).alias("tracking_no"),
                tracking["company"].alias("carrier"),
                tracking["number"].alias("tracking_number"),
                tracking["url"].alias("tracking_url"),
                fulfillment["displayStatus"].alias("shipment_status"),
                fulfillment["createdAt"].alias("shipped_at"),
            ),
        )

    shipments = flatten(array_compact(transform("fulfillments", parse_fulfillment)))
    return orders.withColumn("shipments", coalesce(shipments, array())).drop(
        "fulfillments"
    )


def with_buyer_check(orders: DataFrame) -> DataFrame:
    """Add buyer, recipient and buyer_differs. A buyer named in the c/o line is treated as the recipient."""
    with_names = orders.withColumns(
        {
            "buyer": full_name("first_name", "last_name"),
            "recipient": col("shipping_address.name"),
        }
    )
    buyer_words = to_word_set("buyer")
    buyer_differs = is_name_mismatch(
        buyer_words, to_word_set("recipient")
    ) & ~is_subset(buyer_words, to_word_set("shipping_address.address2"))
    return with_names.withColumn("buyer_differs", buyer_differs)


def order_lines(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per line item."""
    lines = with_lines(orders).select(
        *ORDER_KEY, posexplode_outer("lines").alias("index", "line")
    )
    return (
        lines.filter("index IS NOT NULL")
        .selectExpr(*ORDER_KEY, "index + 1 AS line_no", "line.*")
        .withColumns(
            {
                "tax_count": size("taxes"),
                "tax_amount": sum_decimal_array("taxes.amount"),
            }
        )
    )


def explode_shipments(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per tracking entry."""
    return (
        with_shipments(orders)
        .select(*ORDER_KEY, inline_outer("shipments"))
        .filter("tracking_no IS NOT NULL")
    )


def count_discount_patterns(orders: DataFrame) -> DataFrame:
    """Count matched orders per shop by whether their line totals include discounts."""
    order_totals = with_lines(orders).select(
        "channel",
        expr("original_total - shipping").alias("goods_value"),
        sum_decimal_array("lines.line_total", "decimal(30,2)").alias("totals"),
        sum_decimal_array("lines.estimated_value", "decimal(30,2)").alias("estimates"),
        expr(
            "size(lines) > 0 AND forall(lines, line -> line.line_total IS NOT NULL)"
        ).alias("priced"),
        expr("exists(lines, line -> line.discount != 0)").alias("discounted"),
    )
    goods_value = col("goods_value")
    is_complete = col("priced") & goods_value.isNotNull()
    pattern = (
        when(~is_complete, "incomplete")
        .when(~col("discounted"), "no_discount")
        .when(col("totals") == goods_value, "included")
        .when(col("estimates") == goods_value, "not_included")
        .otherwise("unexplained")
    )
    estimate_gap = when(is_complete, F.abs(goods_value - col("estimates")))
    return order_totals.groupBy("channel", pattern.alias("pattern")).agg(
        count("*").alias("order_count"),
        F.sum(estimate_gap).cast(MONEY_TOTAL_TYPE).alias("estimate_gap"),
    )


def get_shop_cases(cases: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the cases eligible for an order lookup, with the requested_name to search for."""
    eligible = cases.filter(
        col("channel").isin(settings.shops) & isnotnull("order_reference")
    )
    return eligible.withColumn(
        "requested_name", order_name("order_reference", settings.order_name_prefix)
    )


def get_pending_cases(
    cases: DataFrame, settings: Settings = DEFAULTS, retry: bool = False
) -> DataFrame:
    """Return the shop cases that were never looked up and, if `retry` is set, those whose lookup failed."""
    pending_filter = "enrichment_status IS NULL" + (
        " OR enrichment_status = 'error'" if retry else ""
    )
    return get_shop_cases(cases, settings).filter(pending_filter)


def filter_responses_for_cases(responses: DataFrame, cases: DataFrame) -> DataFrame:
    """Keep all responses matching the cases' order keys. Nearly all others are dropped in the scan, before any shuffle."""
    return prefilter_by_keys(responses, cases, struct(*ORDER_KEY))


def select_enrichment_columns(orders: DataFrame) -> DataFrame:
    """Select the columns each lookup writes to its cases, from orders with lines and an optional `comparison`.

    A lookup without an order clears the order columns. order_total_net is gross despite its name: the
    shops' prices include tax.
    """
    is_found = col("outcome") == "ok"
    header_cols = [
        "customer_gid",
        "first_name",
        "last_name",
        "shipping_address",
        "financial_status",
        "fulfillment_status",
    ]
    comparison_cols = ["comparison"] if "comparison" in orders.columns else []
    snapshot = struct(
        *header_cols, *TOTALS, "buyer_differs", "lines", "shipments", *comparison_cols
    )
    return with_buyer_check(with_shipments(orders)).select(
        *ORDER_KEY,
        col("outcome").alias("enrichment_status"),
        "order_gid",
        when(is_found, col("requested_name")).alias("order_name"),
        "order_created_at",
        "customer_email",
        col("current_subtotal").alias("order_total_net"),
        when(is_found, snapshot).alias("order_snapshot"),
        struct("fetched_at", "response_id").alias("order_version"),
    )


def build_enrichment_patch(
    cases: DataFrame, enrichments: DataFrame, as_of: datetime, newer_only: bool = False
) -> DataFrame:
    """Build the patch for the given shop cases that have a lookup response.

    If `newer_only` is set, an enriched case is updated only by a response newer than the one already applied.
    """
    case_keys = cases.select(
        "receipt_id", *ORDER_KEY, col("order_version").alias("applied")
    )
    matched = salted_lookup_join(case_keys, enrichments, ORDER_KEY, "receipt_id")
    if newer_only:
        matched = matched.filter("applied IS NULL OR order_version > applied")
    return matched.drop("applied", *ORDER_KEY).select(
        "*",
        timestamp_literal(as_of).alias("enriched_at"),
        *audit_columns(codes.ACTOR_ENRICHMENT, as_of),
    )


def explode_orders(responses: DataFrame) -> DataFrame:
    """Explode deduplicated responses into one row per order, regardless of name, with the full order document."""
    edges = responses.dropDuplicates(["response_id"]).select(
        "response_id",
        *ORDER_KEY,
        "fetched_at",
        posexplode("body.orders.edges.node").alias("index", "document"),
    )
    return edges.withColumns(
        {
            "edge_no": col("index") + 1,
            "order_gid": col("document.id"),
            "order_name": col("document.name"),
            "order_created_at": col("document.createdAt"),
            "current_total": shop_amount(col("document.currentTotalPriceSet")),
            "line_count": entry_count("document.lineItems.edges").cast("bigint"),
        }
    ).drop("index")
