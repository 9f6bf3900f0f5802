"""Tests for item allocation, refund pricing and the refund job."""

from decimal import Decimal

import pytest

from backhaul.operators import allocation, refunds
from backhaul.operators.quotes import get_latest_quote_outcomes
from backhaul.operators.skus import build_shop_sku_lookup
from backhaul.plans.master_data import Catalogue
from backhaul.plans.refunds import run_refunds
from backhaul.sources import tables
from tests.builders import (
    NOW,
    collect_by_key,
    case,
    list_data_files,
    make_df,
    item,
    quote,
    rows,
)

ALREADY_REFUNDED_ERROR = "cannot refund more items than were purchased"


@pytest.fixture(scope="module")
def catalogue():
    mapping = [
        {"sku_reported": reported_sku, "shop_sku": shop_sku}
        for reported_sku, shop_sku in ("1a", "1z", "2b")
    ]
    components = make_df(
        "parent_sku string, child_sku string, amount bigint, units_per_pack bigint",
        *[
            ("a-x3", "a", 3, 3),
            ("b-x2", "b", 2, 2),
            ("mix", "a", 1, 3),
            ("mix", "b", 2, 3),
        ],
    )
    return Catalogue(
        build_shop_sku_lookup(make_df(tables.SKU_MAPPING, *mapping)), components
    )


def line(sku, refundable=1, **fields):
    return {
        "line_gid": sku,
        "sku": sku,
        "quantity": 1,
        "refundable_quantity": refundable,
        **fields,
    }


def case_with_order(receipt_id, *lines, **fields):
    return case(
        receipt_id,
        **{"order_gid": receipt_id, "order_snapshot": {"lines": list(lines)}, **fields},
    )


def test_allocates_items_to_best_line_in_form_order_without_spillover(catalogue):
    cases = make_df(
        tables.CASES,
        case_with_order("direct first", line("a-x3"), line("a", 3)),
        case_with_order(
            "open first", line("a", 0), line("a-x3", None, current_quantity=1)
        ),
        case_with_order("mixed set", line("mix"), line("b", line_gid=None)),
        case_with_order("no items"),
    )
    items = make_df(
        tables.ITEMS,
        *[
            item("direct first", index, "1", quantity)
            for index, quantity in enumerate((2, -5, None, 2, 1), 1)
        ],
        item("open first", 1, "1", 3),
        item("mixed set", 1, "2", 2),
        item("mixed set", 2, "unknown"),
        item("no case", 1, "1"),
    )
    allocated = allocation.allocate_items(items, cases, *catalogue)
    assert rows(allocated, "receipt_id", "item_index", "line_sku", "units", "kind") == [
        *[
            ("direct first", index, "a", units, "position")
            for index, units in enumerate((2, 0, 0, 1, 0), 1)
        ],
        ("mixed set", 1, "mix", 2, "betrag"),
        ("mixed set", 2, None, 0, None),
        ("no case", 1, None, 0, None),
        ("open first", 1, "a-x3", 3, "position"),
    ]
    assert collect_by_key(
        allocation.summarize_cases(allocated, cases),
        "receipt_id",
        "received_units",
        "verdict",
    ) == {
        "direct first": (5, "partial"),
        "open first": (3, "full"),
        "mixed set": (3, "partial"),
        "no items": (0, "none"),
    }


def test_detects_lines_overclaimed_by_two_returns_of_one_order(catalogue):
    cases = make_df(
        tables.CASES,
        *[
            case_with_order(name, line("a", 3), line("b", 4), order_gid="o")
            for name in "xy"
        ],
    )
    items = make_df(
        tables.ITEMS, *[item(name, int(sku), sku, 2) for name in "xy" for sku in "12"]
    )
    overclaimed = allocation.find_overclaimed_lines(
        allocation.allocate_items(items, cases, *catalogue), cases
    )
    assert rows(overclaimed) == [("o", "a", "a", 2, 4, 3, 1)]


def allocated_item(receipt_id, index, line_gid, units, units_per_pack, **fields):
    kind = "betrag" if units % units_per_pack else "position"
    base_fields = {
        "receipt_id": receipt_id,
        "item_index": index,
        "line_gid": line_gid,
        "units": units,
        "kind": kind,
    }
    return {**base_fields, "units_per_pack": units_per_pack, **fields}


def due(*lines):
    return make_df(tables.ITEM_ALLOCATION, *lines).selectExpr(
        "*", "'shop_a' AS channel", "receipt_id AS order_gid"
    )


def test_whole_packs_are_summed_per_line_and_capped():
    lines = [
        allocated_item(str(cap), index, "L", 4, 2, refundable_quantity=cap)
        for cap in (3, None, 0)
        for index in (1, 2)
    ]
    assert collect_by_key(
        refunds.build_quote_requests(refunds.build_claims(due(*lines))),
        "receipt_id",
        "request_key",
    ) == {
        "3": "L:3",
        "None": "L:4",
    }


def test_overflowing_quantities_are_capped_at_line_capacity(catalogue):
    cases = make_df(tables.CASES, case_with_order("r", line("a", 3)))
    items = make_df(
        tables.ITEMS, *[item("r", index, "1", 9 * 10**18) for index in (1, 2, 3)]
    )
    allocated_items = allocation.allocate_items(items, cases, *catalogue)
    assert collect_by_key(allocated_items, "item_index", "units") == {1: 3, 2: 0, 3: 0}
    assert rows(
        allocation.summarize_cases(allocated_items, cases), "received_units", "verdict"
    ) == [(None, "partial")]


def test_limit_keeps_all_lines_of_selected_cases():
    lines = due(
        *[allocated_item(name, index, "L", 1, 1) for name in "cab" for index in (1, 2)]
    )
    assert rows(refunds.limit_lines_by_case(lines, 2), "receipt_id") == [
        "a",
        "a",
        "b",
        "b",
    ]


def test_opened_pack_is_priced_pro_rata_unless_already_refunded():
    scenarios = {
        "two thirds": ({"amount": "90"}, ("offen", 60, 90)),
        "a cent below": (
            {"amount": "89.99"},
            ("offen", Decimal("59.99"), Decimal("89.99")),
        ),
        "refunded in part": ({"amount": "30"}, ("teilweise_erstattet", None, 30)),
        "nothing left": (
            {"amount": "0", "maximum": "0"},
            ("bereits_erstattet", None, 0),
        ),
        "refunded since": (
            {"error": ALREADY_REFUNDED_ERROR},
            ("bereits_erstattet", 0, 0),
        ),
        "empty answer": ({}, ("kein_betrag", 0, 0)),
        "failed": ({"error": "throttled"}, ("error", None, None)),
    }
    lines = due(
        *[
            allocated_item(name, 1, "L", 2, 3, line_value=180, ordered_quantity=2)
            for name in scenarios
        ]
    )
    quotes = make_df(
        tables.REFUND_QUOTES,
        *[
            quote(name, {"L": 1}, **response)
            for name, (response, _) in scenarios.items()
        ],
    )
    priced = refunds.price_claims(
        refunds.build_claims(lines), get_latest_quote_outcomes(quotes)
    )
    expected = {name: proposal for name, (_, proposal) in scenarios.items()}
    assert (
        collect_by_key(priced, "receipt_id", "status", "pro_rata", "full_amount")
        == expected
    )


def test_sums_whole_and_opened_packs_and_prioritizes_whole_pack_status():
    receipt_ids = ["both", "whole pending", "whole refunded"]
    lines = [
        row
        for name in receipt_ids
        for row in (
            allocated_item(name, 1, "W", 2, 1),
            allocated_item(name, 2, "P", 1, 2),
        )
    ]
    lines += [
        allocated_item("two opened", 1, "P", 1, 2),
        allocated_item("two opened", 2, "P", 1, 2),
    ]
    quotes = make_df(
        tables.REFUND_QUOTES,
        quote("both", {"W": 2}, "10", maximum="5"),
        quote("both", {"P": 1}, "0.05"),
        quote("whole pending", {"P": 1}, error=ALREADY_REFUNDED_ERROR),
        quote("whole refunded", {"W": 2}, error=ALREADY_REFUNDED_ERROR),
    )
    priced = refunds.price_claims(
        refunds.build_claims(due(*lines)), get_latest_quote_outcomes(quotes)
    )
    assert collect_by_key(
        priced, "receipt_id", "status", "pro_rata", "full_amount", "maximum"
    ) == {
        "both": ("offen", Decimal("10.02"), Decimal("10.05"), 5),
        "whole pending": ("pending", None, None, None),
        "whole refunded": ("bereits_erstattet", 0, 0, 0),
        "two opened": ("manual_review", None, None, None),
    }


@pytest.fixture
def quotes(warehouse):
    cases = [
        case_with_order(name, line("a-x3"), line("b-x2"))
        for name in ("due", "pending", "manual")
    ]
    cases.append(
        case_with_order("priced", line("a-x3", estimated_value=90), proposed_refund=60)
    )
    warehouse.append(tables.CASES, make_df(tables.CASES, *cases))
    items = [item(row["receipt_id"], 1, "1", 2) for row in cases] + [
        item("manual", 2, "2", 1)
    ]
    warehouse.append(tables.ITEMS, make_df(tables.ITEMS, *items))
    return make_df(
        tables.REFUND_QUOTES,
        quote("due", {"a-x3": 1}, "90"),
        quote("priced", {"a-x3": 1}, "30"),
    )


def test_job_stores_proposals_open_requests_and_manual_reviews(
    warehouse, catalogue, quotes
):
    counts = run_refunds(warehouse, quotes, NOW, catalogue=catalogue).counts

    cases = warehouse.read(tables.CASES)
    assert collect_by_key(
        cases,
        "receipt_id",
        "proposed_refund",
        "refund_options.opened_pack.pack_share",
        "updated_by",
    ) == {
        "due": (60, Decimal("0.6667"), "erstattung"),
        "pending": (None, None, "staff"),
        "manual": (None, None, "staff"),
        "priced": (60, None, "staff"),
    }
    assert rows(
        warehouse.read(tables.OPEN_QUOTE_REQUESTS), "receipt_id", "request_key"
    ) == [("pending", "a-x3:1")]
    assert rows(
        warehouse.read(tables.MANUAL_REFUND_REVIEWS), "receipt_id", "opened_packs"
    ) == [("manual", 2)]
    assert [
        counts[name]
        for name in ("allocated_items", "allocated_cases", "priced", "pending")
    ] == [5, 4, 1, 1]


def test_repricing_can_clear_proposed_refund_except_in_dry_run(
    warehouse, catalogue, quotes
):
    files_before = list_data_files(warehouse.root)
    run_refunds(warehouse, quotes, NOW, catalogue=catalogue, reprice=True, dry_run=True)
    assert list_data_files(warehouse.root) == files_before

    run_refunds(warehouse, quotes, NOW, catalogue=catalogue, reprice=True)
    stored = collect_by_key(
        warehouse.read(tables.CASES),
        "receipt_id",
        "proposed_refund",
        "refund_options.status",
    )
    assert stored["priced"] == (None, "teilweise_erstattet")


def test_limited_runs_are_not_blocked_by_unpriceable_or_null_amount_cases(
    warehouse, catalogue, quotes
):
    new_cases = [
        case_with_order(name, line("a-x3", estimated_value=90))
        for name in ("refunded in part", "waiting behind")
    ]
    warehouse.append(tables.CASES, make_df(tables.CASES, *new_cases))
    warehouse.append(
        tables.ITEMS,
        make_df(
            tables.ITEMS, *[item(row["receipt_id"], 1, "1", 2) for row in new_cases]
        ),
    )
    responses = quote("refunded in part", {"a-x3": 1}, "30"), quote(
        "waiting behind", {"a-x3": 1}, "90"
    )
    new_quotes = make_df(tables.REFUND_QUOTES, *responses)

    results = [
        run_refunds(warehouse, new_quotes, NOW, catalogue=catalogue, limit=1)
        for _ in range(2)
    ]

    assert [result.counts["deferred"] for result in results] == [1, 0]
    updated_cases = warehouse.read(tables.CASES).filter("updated_by = 'erstattung'")
    assert collect_by_key(updated_cases, "receipt_id", "proposed_refund") == {
        "refunded in part": None,
        "waiting behind": 60,
    }
