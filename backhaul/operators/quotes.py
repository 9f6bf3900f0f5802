"""Parse and join the shops' refund quotes. A quote prices its whole request and can't be split or summed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    desc,
    exists,
    expr,
    isnull,
    lit,
    lower,
    size,
    struct,
    transform,
    when,
)

from backhaul.functions.numbers import (
    EXACT_SHARE_TYPE,
    MONEY_TYPE,
    entry_count,
    prorate,
    shop_amount,
    sum_decimal_array,
    round_to_cents,
)
from backhaul.functions.order_keys import format_request_entry, request_key
from backhaul.operators.relational import first_per_key, lookup_join

QUOTE_KEY = ("channel", "order_gid", "request_key")

# The shop's error when the lines were refunded after our snapshot was taken. Treated as a status, not a failure.
ALREADY_REFUNDED_MESSAGE = "cannot refund more items than were purchased"

# Maps each quote amount column to its field in the shop's response.
AMOUNTS = {
    "amount": "amountSet",
    "subtotal": "subtotalSet",
    "tax": "totalTaxSet",
    "maximum": "maximumRefundableSet",
}


def get_latest_quote_outcomes(responses: DataFrame) -> DataFrame:
    """Return the latest response per order and set of lines, classified as already_refunded, failed, empty or quoted."""
    suggested_refund = col("body.order.suggestedRefund")
    is_refunded = exists(
        "errors.message",
        lambda message: lower(message).contains(ALREADY_REFUNDED_MESSAGE),
    )
    has_errors = entry_count("errors") > 0
    outcome = (
        when(is_refunded, "already_refunded")
        .when(has_errors, "failed")
        .when(suggested_refund.isNull(), "empty")
    )
    entries = transform(
        "request",
        lambda entry: format_request_entry(entry["lineItemId"], entry["quantity"]),
    )
    quotes = responses.select(
        "channel",
        "order_gid",
        request_key(entries).alias("request_key"),
        outcome.otherwise("quoted").alias("outcome"),
        *[
            when(~has_errors, shop_amount(suggested_refund[source])).alias(name)
            for name, source in AMOUNTS.items()
        ],
        when(has_errors, array_join("errors.message", "; ")).alias("error"),
        "fetched_at",
        "quote_id",
    )
    return first_per_key(
        quotes, QUOTE_KEY, [desc("fetched_at"), desc("quote_id")]
    ).drop("fetched_at", "quote_id")


def with_quote(
    df: DataFrame, quotes: DataFrame, key_column: str, output_column: str
) -> DataFrame:
    """Add the quote for each row's channel, order_gid and request as a struct, or null if there is none yet.

    Rows without a request are common, and a null join key would skew them into one task. Real request keys are
    therefore prefixed and null keys become an empty string, which matches no quote and partitions those rows by order.
    """
    quote = struct("outcome", *AMOUNTS, "error")
    key_prefix = lit("?")
    quote_lookup = quotes.select(
        "channel",
        "order_gid",
        concat(key_prefix, "request_key").alias("_asked"),
        quote.alias(output_column),
    )
    keyed = df.withColumn("_asked", coalesce(concat(key_prefix, key_column), lit("")))
    return lookup_join(keyed, quote_lookup, ["channel", "order_gid", "_asked"]).drop(
        "_asked"
    )


def with_comparison(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add `comparison` to orders with lines, reconciling our estimated refundable value with the shop's quote.

    This only measures the accuracy of our estimate. Proposals always use the shop's prices.
    """

    def get_refundable_quantity(line: Column) -> Column:
        return coalesce(line["refundable_quantity"], line["current_quantity"])

    def get_refundable_value(line: Column) -> Column:
        value = line["estimated_value"]
        return coalesce(
            prorate(value, get_refundable_quantity(line), line["quantity"]),
            value.cast(EXACT_SHARE_TYPE),
        )

    refundable_lines = F.filter(
        "lines",
        lambda line: (line["line_gid"] != "") & (get_refundable_quantity(line) > 0),
    )
    entries = transform(
        "_open",
        lambda line: format_request_entry(
            line["line_gid"], get_refundable_quantity(line)
        ),
    )
    requests = orders.withColumn("_open", refundable_lines).withColumns(
        {
            "_request": when(size("_open") > 0, request_key(entries)),
            "_own_sum": round_to_cents(
                sum_decimal_array(
                    transform("_open", get_refundable_value), EXACT_SHARE_TYPE
                )
            ),
        }
    )
    quote_outcome = col("_quote.outcome")
    outcome = (
        when(isnull("_request"), "nothing_refundable")
        .when(quote_outcome.isNull(), "pending")
        .when(quote_outcome == "quoted", "compared")
        .when(quote_outcome == "empty", "no_quote")
        .otherwise("error")
    )
    comparison = struct(
        outcome.alias("outcome"),
        when(quote_outcome == "quoted", col("_own_sum")).alias("own_sum"),
        col("_quote.amount").alias("quoted_amount"),
        col("_quote.subtotal").alias("quoted_subtotal"),
        col("_quote.tax").alias("quoted_tax"),
        col("_quote.maximum").alias("maximum"),
        expr("_own_sum - _quote.amount").try_cast(MONEY_TYPE).alias("difference"),
        col("_quote.error").alias("error"),
    )
    return (
        with_quote(requests.drop("_open"), quotes, "_request", "_quote")
        .withColumn("comparison", comparison)
        .drop("_request", "_own_sum", "_quote")
    )
