"""Build quote requests from allocated units, and refund proposals from the shop's quotes.

Whole packs use the shop's quote directly. For an opened pack, the quote for one pack is prorated by the
units returned. Our estimated line values never set a price: they are only used to detect earlier refunds.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    nullifzero,
    size,
    struct,
    when,
)

from backhaul import codes
from backhaul.config import DEFAULTS, Settings
from backhaul.functions.numbers import MONEY_TYPE, zero_if_null, prorate, round_to_cents
from backhaul.functions.order_keys import format_request_entry, request_key
from backhaul.functions.text import null_if_empty
from backhaul.operators.intake import audit_columns
from backhaul.operators.quotes import with_quote
from backhaul.runtime import materialize

# Statuses of cases that could not be priced and keep any existing proposal.
UNPRICED_STATUSES = (
    codes.REFUND_MANUAL_REVIEW,
    codes.REFUND_PENDING,
    codes.REFUND_ERROR,
)

_TOLERANCE = Decimal("0.01")


def get_cases_to_price(
    cases: DataFrame, settings: Settings = DEFAULTS, reprice: bool = False
) -> DataFrame:
    """Return the shop cases with an order, excluding those that already have a proposal unless `reprice` is set."""
    cases_with_order = cases.filter(
        col("channel").isin(settings.shops) & isnotnull("order_gid")
    )
    return (
        cases_with_order
        if reprice
        else cases_with_order.filter("proposed_refund IS NULL")
    )


def get_refundable_lines(allocation: DataFrame, cases: DataFrame) -> DataFrame:
    """Return the given cases' allocation rows that have units to refund, with channel and order_gid."""
    return allocation.filter("units > 0").join(
        cases.select("receipt_id", "channel", "order_gid"), "receipt_id"
    )


def limit_lines_by_case(lines: DataFrame, limit: int | None) -> DataFrame:
    """Keep the lines of the first `limit` cases by id. Cases are kept whole, as a truncated one would be underpriced."""
    if limit is None:
        return lines
    lines = materialize(lines)
    selected_ids = (
        lines.select("receipt_id").distinct().orderBy("receipt_id").limit(limit)
    )
    return lines.join(selected_ids, "receipt_id", "left_semi")


def build_claims(lines: DataFrame) -> DataFrame:
    """Return one row per refundable case with its optional request keys, whole_key and pack_key, and its `opened` pack.

    A case with multiple opened packs gets no request: it goes to manual review to avoid guessing. A case's
    lines come from one form, so a single shuffle by case serves both aggregations.
    """
    is_whole = col("kind") == codes.WHOLE_PACKS
    opened_pack = struct(
        "line_gid",
        "line_sku",
        "units",
        "units_per_pack",
        "ordered_quantity",
        "line_value",
    )
    case_key = ("receipt_id", "channel", "order_gid")
    per_line = (
        lines.repartition("receipt_id")
        .groupBy(*case_key, "line_gid")
        .agg(
            F.sum(when(is_whole, expr("units div units_per_pack")).otherwise(0)).alias(
                "packs"
            ),
            min_by("refundable_quantity", when(is_whole, col("item_index"))).alias(
                "refundable_packs"
            ),
            count_if(~is_whole).alias("opened_packs"),
            F.max(when(~is_whole, opened_pack)).alias("opened"),
        )
    )
    capped_packs = least("packs", "refundable_packs")
    per_case = per_line.groupBy(*case_key).agg(
        collect_list(
            when(capped_packs >= 1, format_request_entry("line_gid", capped_packs))
        ).alias("entries"),
        F.sum("opened_packs").alias("opened_packs"),
        F.max("opened").alias("opened"),
    )
    can_auto_price = col("opened_packs") <= 1
    return per_case.select(
        *case_key,
        "opened_packs",
        "opened",
        size("entries").cast("bigint").alias("whole_lines"),
        when(can_auto_price, null_if_empty(request_key("entries"))).alias("whole_key"),
        when(can_auto_price, format_request_entry("opened.line_gid", lit(1))).alias(
            "pack_key"
        ),
    )


def build_quote_requests(case_claims: DataFrame) -> DataFrame:
    """Unpivot claims into one row per required quote, with request_kind whole or pack."""
    unpivot_expr = expr(
        "stack(2, 'whole', whole_key, whole_lines, 'pack', pack_key, 1L)"
    )
    requests = case_claims.select(
        "*", unpivot_expr.alias("request_kind", "request_key", "line_count")
    )
    return requests.filter("request_key IS NOT NULL")


def price_claims(case_claims: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add status, pro_rata, full_amount and maximum to each claim, along with their components.

    pro_rata is the proposed refund. full_amount refunds the opened pack in full as a goodwill gesture. The
    shop's maximum is reported but does not cap either amount.
    """
    quoted_claims = with_quote(
        with_quote(case_claims, quotes, "whole_key", "whole"),
        quotes,
        "pack_key",
        "pack",
    )
    whole_amount = zero_if_null("whole.amount")
    with_components = quoted_claims.withColumns(
        {
            "obstacle": coalesce(
                when(col("opened_packs") > 1, codes.REFUND_MANUAL_REVIEW),
                _blocking_status("whole"),
                _blocking_status("pack"),
            ),
            "whole_packs": when(
                col("whole.outcome") == "quoted",
                struct(
                    col("whole_lines").alias("line_count"), whole_amount.alias("amount")
                ),
            ),
            "opened_pack": when(col("pack.outcome") == "quoted", _opened_pack_refund()),
        }
    )
    blocking_status = col("obstacle")
    refunded_before = col("opened_pack.refunded_before").eqNullSafe(True)
    amounts = {
        "pro_rata": when(
            ~refunded_before, whole_amount + zero_if_null("opened_pack.amount")
        ),
        "full_amount": whole_amount + zero_if_null("pack.amount"),
        "maximum": coalesce("whole.maximum", "pack.maximum"),
    }
    status = (
        when(amounts["maximum"] <= 0, codes.REFUND_ALREADY_PAID)
        .when(refunded_before, codes.REFUND_PARTLY_PAID)
        .when(amounts["pro_rata"] <= 0, codes.REFUND_NO_AMOUNT)
        .otherwise(codes.REFUND_OPEN)
    )
    final_amounts = {
        name: when(blocking_status.isNull(), amount)
        .when(blocking_status == codes.REFUND_ALREADY_PAID, 0)
        .try_cast(MONEY_TYPE)
        for name, amount in amounts.items()
    }
    return with_components.withColumns(
        {"status": coalesce(blocking_status, status), **final_amounts}
    )


def get_pending_requests(priced_claims: DataFrame) -> DataFrame:
    """Return the requests to send to the shop: those with no response and those whose latest attempt failed."""
    quote = expr("if(request_kind = 'whole', whole, pack)")
    return (
        build_quote_requests(priced_claims)
        .filter(quote.isNull() | (quote["outcome"] == "failed"))
        .withColumn("last_error", quote["error"])
    )


def build_refund_patch(priced_claims: DataFrame, as_of: datetime) -> DataFrame:
    """Build the patch for the cases that could be priced. A null proposal overwrites an earlier amount."""
    note = when(
        isnotnull("obstacle"), "The order was refunded after its snapshot was taken."
    ).when(
        col("opened_pack.refunded_before"),
        "Part of the opened pack's line was refunded before; check it by hand.",
    )
    components = [
        when(isnull("obstacle"), col(name)).alias(name)
        for name in ("whole_packs", "opened_pack")
    ]
    options = struct(
        "pro_rata",
        "full_amount",
        "maximum",
        "status",
        lit("shop_quote").alias("source"),
        note.alias("note"),
        *components,
    )
    return priced_claims.filter(~col("status").isin(*UNPRICED_STATUSES)).select(
        "receipt_id",
        col("pro_rata").alias("proposed_refund"),
        options.alias("refund_options"),
        *audit_columns(codes.ACTOR_REFUNDS, as_of),
    )


def filter_changed_proposals(patch: DataFrame, cases: DataFrame) -> DataFrame:
    """Keep the refund patch rows that differ from the values stored on their cases."""
    stored = cases.select(
        "receipt_id", struct("proposed_refund", "refund_options").alias("stored")
    )
    return (
        patch.join(stored, "receipt_id")
        .filter("struct(proposed_refund, refund_options) != stored")
        .drop("stored")
    )


def _blocking_status(request_kind: str) -> Column:
    """Return the case status when a request's quote blocks pricing, or null if the quote is usable or not needed."""
    outcome = col(f"{request_kind}.outcome")
    return (
        when(isnotnull(f"{request_kind}_key") & outcome.isNull(), codes.REFUND_PENDING)
        .when(outcome == "failed", codes.REFUND_ERROR)
        .when(outcome == "already_refunded", codes.REFUND_ALREADY_PAID)
    )


def _opened_pack_refund() -> Column:
    """Prorate the quote for one pack by the units returned.

    A quote below the pack's value in the order means that the shop has already reduced it to the balance
    left after an earlier refund. Prorating would reduce it twice, so no amount is proposed.
    """
    units = col("opened.units")
    pack_size = col("opened.units_per_pack")
    one = lit(1)
    pack_amount = zero_if_null("pack.amount")
    expected_pack_value = prorate(
        nullifzero("opened.line_value"), one, col("opened.ordered_quantity")
    )
    refunded_before = coalesce(
        pack_amount + _TOLERANCE < expected_pack_value, lit(False)
    )
    return struct(
        "opened.line_sku",
        units.alias("units"),
        pack_size.alias("units_per_pack"),
        pack_amount.alias("pack_amount"),
        round_to_cents(expected_pack_value).alias("expected_pack_value"),
        refunded_before.alias("refunded_before"),
        bround(prorate(one, units, pack_size), 4)
        .try_cast("decimal(18,4)")
        .alias("pack_share"),
        when(
            ~refunded_before, round_to_cents(prorate(pack_amount, units, pack_size))
        ).alias("amount"),
    )
