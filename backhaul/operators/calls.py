"""Plan the shop and helpdesk API calls whose responses must be landed before the jobs can use them."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, date_sub, isnotnull, lit

from backhaul.config import DEFAULTS, Settings
from backhaul.functions.text import normalize_email
from backhaul.operators.orders import get_pending_cases
from backhaul.operators.ticket_search import get_cases_to_search, search_reference_date

CALL_KEY = ("source", "channel", "target", "request_key", "searched_from")


def plan_order_calls(
    cases: DataFrame, settings: Settings = DEFAULTS, retry: bool = False
) -> DataFrame:
    """Plan one order search per pending case."""
    return get_pending_cases(cases, settings, retry).selectExpr(
        "'order' AS source",
        "channel",
        "requested_name AS target",
        "enrichment_status IS NOT NULL AS is_retry",
    )


def plan_ticket_calls(
    cases: DataFrame,
    receipts: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    retry: bool = False,
) -> DataFrame:
    """Plan one ticket search per unlinked case, skipping blank email addresses."""
    searches = get_cases_to_search(cases, receipts, retry).select(
        lit("ticket").alias("source"),
        normalize_email("customer_email").alias("target"),
        date_sub(search_reference_date(as_of), settings.ticket_lookback_days).alias(
            "searched_from"
        ),
        isnotnull("last_tried").alias("is_retry"),
    )
    return searches.filter("target IS NOT NULL")


def plan_quote_calls(cases: DataFrame, requests: DataFrame) -> DataFrame:
    """Plan one call per distinct quote request of each case."""
    quotes = requests.select(
        "receipt_id", "channel", "order_gid", "request_key"
    ).distinct()
    return quotes.join(
        cases.select("receipt_id", "proposed_refund"), "receipt_id"
    ).selectExpr(
        "'quote' AS source",
        "channel",
        "order_gid AS target",
        "request_key",
        "proposed_refund IS NOT NULL AS is_retry",
    )


def build_work_list(
    orders: DataFrame, tickets: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Deduplicate the planned calls, counting the total and retry-only cases for each."""
    calls = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (orders, tickets, quotes),
    )
    return calls.groupBy(*CALL_KEY).agg(
        count("*").alias("case_count"), count_if("is_retry").alias("retry_cases")
    )
