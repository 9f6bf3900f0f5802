"""Tests for order lookups, order lines, refund quotes and the enrichment job."""

from decimal import Decimal

import pytest

from backhaul.operators import orders, quotes
from backhaul.plans.enrichment import run_enrichment
from backhaul.sources.tables import CASES, ORDER_RESPONSES, REFUND_QUOTES
from tests.builders import (
    NOW,
    ago,
    collect_by_key,
    case,
    list_data_files,
    make_df,
    quote,
    response,
    rows,
    shop_line,
    shop_order,
)


def found(*shop_orders):
    return orders.get_found_orders(
        make_df(
            ORDER_RESPONSES,
            *[response(1, order["name"], order) for order in shop_orders],
        )
    )


def test_lookup_requires_single_exact_name_match_in_latest_response():
    customer = {"defaultEmailAddress": {"emailAddress": "kim@example.org"}}
    responses = make_df(
        ORDER_RESPONSES,
        response(
            1,
            "#1",
            None,
            shop_order("#10"),
            shop_order("#1", email="", customer=customer),
        ),
        response(2, "#2", shop_order("#2"), shop_order("#2")),
        response(3, "#g3", shop_order("#G3")),
        response(4, "#4", shop_order("#4")),
        response(5, "#4", shop_order("#4"), error="timeout"),
        response(6, "#5") | {"body": None},
    )
    assert collect_by_key(
        orders.parse_order_lookups(responses),
        "requested_name",
        "outcome",
        "order_gid",
        "customer_email",
    ) == {
        "#1": ("ok", "order#1", "kim@example.org"),
        "#2": ("not_found", None, None),
        "#g3": ("not_found", None, None),
        "#4": ("error", None, None),
        "#5": ("not_found", None, None),
    }


def test_discount_is_not_applied_twice():
    lines = (
        shop_line("a", "100.5", "10", "n/a", "0.25"),
        shop_line("b", "0", "12.50"),
        shop_line("c", "free", "1"),
    )
    order_lines = orders.order_lines(found(shop_order("#1", *lines)))
    assert collect_by_key(
        order_lines, "line_gid", "estimated_value", "discount_counted_twice"
    ) == {
        "a": (Decimal("90.25"), False),
        "b": (0, True),
        "c": (None, False),
    }


def test_fulfillment_numbering_includes_untracked_fulfillments():
    fulfillments = [{"trackingInfo": None}, {"trackingInfo": [{"number": "x"}, None]}]
    shipments = orders.explode_shipments(
        found(shop_order("#1", fulfillments=fulfillments), shop_order("#2"))
    )
    assert rows(shipments, "fulfillment_no", "tracking_no", "tracking_number") == [
        (2, 1, "x"),
        (2, 2, None),
    ]


def test_buyer_check_ignores_name_formatting_and_flags_mismatches():
    expected = {
        ("MÜLLER, Alex J.", None): False,
        ("Dr. Alex Müller-Roth", None): False,
        ("Kim Roth", "c/o Alex Müller"): False,
        (None, None): False,
        ("Kim Roth", "c/o Müller"): True,
        ("Alex Muller", None): True,
    }
    customer = {"firstName": "Alex", "lastName": "Müller"}
    shop_orders = [
        shop_order(
            f"#{index}",
            customer=customer,
            shippingAddress={"name": name, "address2": care_of},
        )
        for index, (name, care_of) in enumerate(expected)
    ]
    flags = collect_by_key(
        orders.with_buyer_check(found(*shop_orders)), "requested_name", "buyer_differs"
    )
    assert list(flags.values()) == list(expected.values())


def test_quotes_are_keyed_by_line_item_set():
    refund_quotes = make_df(
        REFUND_QUOTES,
        quote("retried", {"b": 1, "a": 2}, error="throttled"),
        quote("retried", {"a": 2, "x": None, "b": 1}, "9.9") | {"quote_id": 2},
        quote(
            "refunded",
            {"a": 1},
            "1",
            error="Cannot refund more items than were purchased.",
        ),
        quote("failed", {"a": 1}, "1", error="throttled"),
        quote("empty", {}),
    )
    assert collect_by_key(
        quotes.get_latest_quote_outcomes(refund_quotes),
        "order_gid",
        "request_key",
        "outcome",
        "amount",
    ) == {
        "retried": ("a:2,b:1", "quoted", Decimal("9.90")),
        "refunded": ("a:1", "already_refunded", None),
        "failed": ("a:1", "failed", None),
        "empty": ("", "empty", None),
    }


def test_computed_refund_total_is_exact_before_half_even_rounding():
    def make_fractional_cent_order(name, first_amount):
        values = (first_amount, 3), ("0.01", 3), ("0.01", 3), ("0.01", 3), ("0.01", 6)
        lines = [
            shop_line(str(i), value, quantity=n, currentQuantity=1)
            for i, (value, n) in enumerate(values)
        ]
        return shop_order(name, *lines)

    shop_orders = found(
        make_fractional_cent_order("#1.5 cents", "0.01"),
        make_fractional_cent_order("#2.5 cents", "0.04"),
        shop_order("#unscaled", shop_line("a", "7", quantity=0, refundableQuantity=2)),
        shop_order(
            "#refunded", shop_line("a", "7", currentQuantity=1, refundableQuantity=0)
        ),
        shop_order("#unasked", shop_line("a", "7", currentQuantity=1)),
    )
    line_quantities = dict.fromkeys("01234", 1)
    refund_quotes = make_df(
        REFUND_QUOTES,
        quote("order#1.5 cents", line_quantities, "0"),
        quote("order#2.5 cents", line_quantities, "0"),
        quote("order#unscaled", {"a": 2}, "8"),
    )
    comparisons = quotes.with_comparison(
        orders.with_lines(shop_orders), quotes.get_latest_quote_outcomes(refund_quotes)
    )
    assert collect_by_key(
        comparisons, "requested_name", "comparison.outcome", "comparison.difference"
    ) == {
        "#1.5 cents": ("compared", Decimal("0.02")),
        "#2.5 cents": ("compared", Decimal("0.02")),
        "#unscaled": ("compared", -1),
        "#refunded": ("nothing_refundable", None),
        "#unasked": ("pending", None),
    }


@pytest.fixture
def responses(warehouse):
    cases = make_df(
        CASES,
        case("found", order_reference="1_02", created_at=ago(days=90)),
        case("cleared", order_reference="2", customer_email="stale@example.org"),
        case("pending", order_reference="3"),
        case("failed before", order_reference="1", enrichment_status="error"),
        case("given up", order_reference="1", enrichment_status="not_found"),
        case("marketplace", order_reference="1", channel="market_a"),
    )
    warehouse.append(CASES, cases)
    order = shop_order(
        "#1",
        shop_line("a", "5", quantity=1, refundableQuantity=1),
        email="kim@example.org",
    )
    return make_df(ORDER_RESPONSES, response(1, "#1", order), response(2, "#2"))


def test_enrichment_updates_only_pending_cases_and_is_idempotent(warehouse, responses):
    counts = run_enrichment(warehouse, responses, NOW).counts

    assert counts == {"waiting": 3, "found": 1, "not_found": 1, "errors": 0}
    assert collect_by_key(
        warehouse.read(CASES),
        "receipt_id",
        "enrichment_status",
        "customer_email",
        "updated_by",
    ) == {
        "found": ("ok", "kim@example.org", "anreicherung"),
        "cleared": ("not_found", None, "anreicherung"),
        "pending": (None, None, "staff"),
        "failed before": ("error", None, "staff"),
        "given up": ("not_found", None, "staff"),
        "marketplace": (None, None, "staff"),
    }
    files = list_data_files(warehouse.root)
    run_enrichment(warehouse, responses, NOW)
    assert list_data_files(warehouse.root) == files


def test_dry_run_with_limit_retry_and_comparison_writes_nothing(warehouse, responses):
    files = list_data_files(warehouse.root)
    refund_quotes = make_df(REFUND_QUOTES, quote("order#1", {"a": 1}, "4"))
    result = run_enrichment(
        warehouse,
        responses,
        NOW,
        dry_run=True,
        retry=True,
        compare_with=refund_quotes,
        limit=3,
    )
    differences = collect_by_key(
        result.changes, "receipt_id", "order_snapshot.comparison.difference"
    )
    assert differences == {"found": 1, "cleared": None, "failed before": 1}
    assert (result.counts["waiting"], result.counts["deferred"]) == (4, 0)
    assert list_data_files(warehouse.root) == files


def test_limit_skips_cases_without_new_response(warehouse):
    names = ["unanswered", "failing", "second", "third"]
    cases = [
        case(name, order_reference=name, created_at=ago(days=9 - index))
        for index, name in enumerate(names)
    ]
    warehouse.append(CASES, make_df(CASES, *cases))
    order_responses = (
        response(1, "#failing", error="timeout"),
        response(2, "#second"),
        response(3, "#third"),
    )
    results = [
        run_enrichment(
            warehouse,
            make_df(ORDER_RESPONSES, *order_responses),
            NOW,
            retry=True,
            limit=1,
        )
        for _ in range(2)
    ]
    assert [
        (rows(result.changes, "receipt_id"), result.counts["deferred"])
        for result in results
    ] == [
        (["failing"], 2),
        (["second"], 1),
    ]


def test_filters_out_responses_without_pending_case():
    order_responses = make_df(
        ORDER_RESPONSES, *[response(index, f"#{index % 50}") for index in range(100)]
    )
    pending_cases = orders.get_pending_cases(
        make_df(CASES, case("a", order_reference="7_02"))
    )
    assert rows(
        orders.filter_responses_for_cases(order_responses, pending_cases), "response_id"
    ) == [7, 57]
