"""Tests for worklist, queue and metric queries on small datasets with hand-calculated expected results."""

import json
import zlib
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from backhaul.queries import catalogue, helpdesk, overview, receipts, refunds, shop
from backhaul.sources import tables
from tests.builders import (
    NOW,
    STATUS_FIELDS,
    ago,
    collect_by_key,
    case,
    file_part,
    item,
    message,
    money,
    notice,
    page,
    product,
    quote,
    receipt,
    response,
    rows,
    sent_mail,
    shop_line,
    shop_order,
    ticket,
    workbook,
)

INPUT_TABLES = {
    "mails": tables.MAIL_MESSAGES,
    "pages": tables.FEED_PAGES,
    "responses": tables.ORDER_RESPONSES,
    "quotes": tables.REFUND_QUOTES,
    "polls": tables.HELPDESK_TICKETS,
    "logs": tables.JOB_LOGS,
    "stored": tables.RECEIPTS,
    "items": tables.ITEMS,
    "cases": tables.CASES,
    "actions": tables.ACTIONS,
    "mapping": tables.SKU_MAPPING,
    "reasons": tables.REASON_MAPPING,
}


@pytest.fixture
def given(spark, tmp_path):
    """Factory that writes the input tables (empty unless specified) and returns the query arguments."""

    def write_tables(**records):
        for name, table in INPUT_TABLES.items():
            arrow_table = pa.Table.from_pylist(
                records.get(name, []), to_arrow_schema(table.schema)
            )
            pq.write_table(arrow_table, table.path(tmp_path))
        return spark, str(tmp_path)

    return write_tables


def collect_tuples(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


def test_quantity_mismatches_use_latest_receipt_and_handle_overflow(given):
    totals = {
        "right": 2,
        "no total": None,
        "no items": 1,
        "empty": 0,
        "absurd": None,
        "twice": 5,
    }
    receipt_rows = [receipt(name, summary_qty=total) for name, total in totals.items()]
    receipt_rows.append(receipt("twice", summary_qty=6, ingested_at=NOW))
    quantities = {
        "right": [3, -1, None],
        "absurd": [9 * 10**18] * 2,
        "twice": [5],
        "leftover": [1],
    }
    items = [
        item(name, index, "7", qty)
        for name, values in quantities.items()
        for index, qty in enumerate(values, 1)
    ]
    query_args = given(
        stored=receipt_rows,
        items=items,
        cases=[case("leftover"), case("only a case"), case("absurd")],
    )
    assert collect_tuples(
        overview.quantity_mismatches(*query_args),
        "receipt_id",
        "summary_qty",
        "items_qty_sum",
    ) == [
        ("twice", 6, 5),
        ("absurd", None, None),
        ("no items", 1, 0),
        ("no total", None, 0),
    ]
    orphaned = rows(
        overview.half_stored_receipts(*query_args),
        "receipt_id",
        "item_rows",
        "has_case",
    )
    assert orphaned == [("leftover", 1, True), ("only a case", 0, True)]
    assert rows(
        overview.monthly_quality_review(*query_args), "received_units", "mismatched"
    ) == [(None, 1)]


def test_channel_worklists_match_exactly_and_keep_null_groups(given):
    cases = [
        case(
            "a",
            channel="unbekannt",
            order_reference=" x ",
            enrichment_status="not_found",
        ),
        case(
            "b",
            channel="unbekannt",
            status="abgeschlossen",
            enrichment_status="not_found",
        ),
        case("c", channel="Unbekannt", enrichment_status="NOT_FOUND"),
        *[case(name) for name in "de"],
        case("f", enrichment_status="ok"),
    ]
    receipt_rows = [
        receipt("a", sender_name="old"),
        receipt("a", sender_name="new", ingested_at=NOW),
        receipt("c"),
    ]
    query_args = given(cases=cases, stored=receipt_rows)
    assert rows(overview.unknown_channels(*query_args)) == [("a", " x "), ("b", None)]
    assert rows(overview.orders_not_found(*query_args)) == [
        ("a", "unbekannt", " x ", "new")
    ]
    assert collect_tuples(overview.enrichment_by_channel(*query_args), "*") == [
        ("Unbekannt", "NOT_FOUND", 1),
        ("shop_a", None, 2),
        ("shop_a", "ok", 1),
        ("unbekannt", "not_found", 2),
    ]


def test_ticket_metrics_count_only_searched_cases(given):
    snapshots = {
        "a": ("kein_ticket", 0),
        "b": (None, 1),
        "c": (None, 2),
        "d": (None, None),
    }
    fields = "selection_reason", "tickets_found"
    cases = [
        case(name, ticket_snapshot=dict(zip(fields, snapshot)))
        for name, snapshot in snapshots.items()
    ]
    query_args = given(cases=[*cases, case("unsearched", ticket_id=4)])
    assert collect_tuples(overview.ticket_selection_reasons(*query_args), "*") == [
        (None, 3),
        ("kein_ticket", 1),
    ]
    assert rows(overview.multi_ticket_cases(*query_args)) == [("c", None, None, 2)]


def test_followup_is_overdue_only_after_more_than_168_hours(given):
    update_times = {
        "exactly": ago(hours=168),
        "just over": ago(hours=168, microseconds=1),
        "unknown": None,
    }
    cases = [
        case(name, status="kunde_kontaktiert", ticket_updated_at=ts)
        for name, ts in update_times.items()
    ]
    query_args = given(
        cases=[*cases, case("not contacted", ticket_updated_at=ago(days=30))]
    )
    assert rows(overview.overdue_followups(*query_args), "receipt_id") == ["just over"]


def test_partial_refunds_include_amounts_above_or_below_full_sorted_descending(given):
    amounts = {
        "b": (60, 90),
        "a": (60, 61),
        "above": (120, 90),
        "same": (5, 5),
        "none": (None, 5),
        "open": (5, None),
    }
    cases = [
        case(name, proposed_refund=proposed, refund_options={"full_amount": full})
        for name, (proposed, full) in amounts.items()
    ]
    assert collect_tuples(
        overview.partial_refunds(*given(cases=cases)), "receipt_id"
    ) == [("above",), ("a",), ("b",)]


def test_flags_sender_buyer_mismatch_unless_one_name_contains_the_other(given):
    senders = {
        "same": "LANG, kim",
        "longer": "Dr. Kim A. Lang",
        "spouse": "Alex Lang",
        "accent": "Kím Láng",
        "": None,
    }
    cases = [
        case(name, order_snapshot={"first_name": "Kim", "last_name": "Lang"})
        for name in senders
    ]
    query_args = given(
        cases=cases,
        stored=[receipt(name, sender_name=sender) for name, sender in senders.items()],
    )
    assert collect_by_key(
        overview.sender_buyer_check(*query_args), "receipt_id", "shared_words"
    ) == {"spouse": 1, "accent": 0}


def test_monthly_review_counts_each_case_once(given):
    cases = [
        case(
            "a",
            enrichment_status="not_found",
            proposed_refund=Decimal("1.50"),
            ticket_snapshot={},
        ),
        case(
            "b",
            enrichment_status="error",
            status="abgeschlossen",
            ticket_snapshot={},
            ticket_id=1,
        ),
        case("undated", enrichment_status="order_unresolved"),
        case("without receipt"),
    ]
    receipt_rows = [
        receipt("a", goods_received_date=date(2026, 8, 31)),
        receipt(
            "a", goods_received_date=date(2026, 9, 1), summary_qty=3, ingested_at=NOW
        ),
        receipt("b", goods_received_date=date(2026, 9, 30), summary_qty=1),
        receipt("undated", summary_qty=0),
    ]
    query_args = given(
        cases=cases,
        stored=receipt_rows,
        items=[item("a", 1, "7", 2), item("a", 2, "7"), item("b", 1, "7", 4)],
    )
    assert rows(overview.monthly_quality_review(*query_args)) == [
        (date(2026, 9, 1), "shop_a", 2, 7, 1, 1, 1, 1, 1, Decimal("1.50")),
        (None, "shop_a", 1, 0, 0, 1, 0, 0, 1, 0),
    ]


def test_frequent_sku_threshold_is_one_in_500_rows(given):
    skus = ["7"] * 997 + ["07"] * 2 + ["rare"] + ["", None] * 50
    query_args = given(items=[item("r", index, sku) for index, sku in enumerate(skus)])
    assert rows(overview.frequent_returned_skus(*query_args)) == [
        ("07", 2, 1000),
        ("7", 997, 1000),
    ]


def test_unresolved_skus_and_return_causes_use_refreshed_mappings(given):
    articles = [
        {"article_no": article_no, "order_id": "OIL"}
        for article_no in ("7", "08", "008")
    ]
    query_args = given(
        pages=[page("stock", 1, {"articles": articles})],
        mapping=[
            {"sku_reported": "hand", "match_method": "manual"},
            {"sku_reported": "old", "article_no": "1"},
        ],
        reasons=[
            {"reason_normalized": reason, "cause_category": "damage"}
            for reason in ("torn", "wet")
        ],
        stored=[receipt("a", reason_raw="torn\nwet\nodd"), receipt("b")],
        items=[
            item("a", 1, "7", 2),
            item("a", 2, "7", -1),
            item("b", 1, "8"),
            item("b", 2, "8"),
            item("gone", 1, "x"),
        ],
    )
    assert collect_tuples(
        catalogue.unresolved_skus(*query_args),
        "sku_reported",
        "match_method",
        "item_rows",
    ) == [
        ("8", "mehrdeutig", 2),
        ("hand", "manual", 0),
        ("x", "kein_treffer", 1),
    ]
    assert rows(catalogue.return_causes_by_product(*query_args)) == [
        ("OIL", "damage", 1, 2, 2),
        ("OIL", "unbekannt", 1, 2, 2),
        (None, "unbekannt", 1, 2, 2),
    ]


def test_discount_audit_classifies_all_five_patterns(given):
    lines = {
        "incomplete": shop_line("a", None),
        "no_discount": shop_line("a", "21", "0"),
        "included": shop_line("a", "20", "3"),
        "not_included": shop_line("a", "23", "1", "2"),
        "unexplained": shop_line("a", "30", "2.50"),
    }
    totals = {"totalPriceSet": money("25"), "totalShippingPriceSet": money("5")}
    responses = [
        response(1, name, shop_order(name, line, **totals))
        for name, line in lines.items()
    ]
    query_args = given(
        responses=[
            *responses,
            response(2, "no lines", shop_order("no lines", **totals)),
            response(3, "none"),
        ]
    )
    assert collect_by_key(
        shop.discount_audit(*query_args), "pattern", "order_count", "estimate_gap"
    ) == {
        "incomplete": (2, None),
        "no_discount": (1, 1),
        "included": (1, 3),
        "not_included": (1, 0),
        "unexplained": (1, Decimal("7.50")),
    }


def test_taxes_are_listed_and_summed_per_line(given):
    standard_tax, reduced_tax = (
        {"ratePercentage": rate, "priceSet": money(tax)}
        for rate, tax in ((19.0, "1.90"), (7.0, "0.35"))
    )
    lines = shop_line("a", "9", taxLines=[standard_tax, None, reduced_tax]), shop_line(
        "b", "1"
    )
    query_args = given(responses=[response(1, "#1", shop_order("#1", *lines))])
    assert rows(shop.order_lines(*query_args), "tax_count", "tax_amount") == [
        (0, 0),
        (3, Decimal("2.25")),
    ]
    assert collect_by_key(
        shop.order_line_taxes(*query_args), "tax_no", "percent", "amount"
    ) == {
        1: (19, Decimal("1.90")),
        2: (None, None),
        3: (7, Decimal("0.35")),
    }


def test_queues_break_ties_at_limit_by_id_and_include_failures_only_on_retry(given):
    lookup_fields = {"order_reference": "1_02", "customer_email": " Kim@example.org"}
    cases = [case(name, **lookup_fields) for name in ("b", "B", "a")] + [
        case("oldest", created_at=ago(days=20), **lookup_fields)
    ]
    cases.append(
        case("A failed", enrichment_status="error", ticket_snapshot={}, **lookup_fields)
    )
    receipt_rows = [
        receipt(name, goods_received_date=date(2026, 10, 1))
        for name in ("b", "B", "a", "A failed")
    ]
    query_args = given(cases=cases, stored=[*receipt_rows, receipt("oldest")])

    def collect_queue(query, **options):
        return list(
            collect_by_key(
                query(*query_args, limit=3, **options), "queue_no", "receipt_id"
            ).items()
        )

    assert collect_queue(shop.enrichment_queue) == [(1, "oldest"), (2, "B"), (3, "a")]
    assert collect_queue(shop.enrichment_queue, retry=True) == [
        (1, "oldest"),
        (2, "A failed"),
        (3, "B"),
    ]
    assert collect_queue(helpdesk.ticket_queue) == [(1, "B"), (2, "a"), (3, "b")]
    assert collect_queue(helpdesk.ticket_queue, retry=True) == [
        (1, "A failed"),
        (2, "B"),
        (3, "a"),
    ]
    assert rows(overview.retry_work_list(*query_args, retry_tickets=False)) == [
        ("order", "shop_a", "#1", None, None, 5, 1),
        ("ticket", None, "kim@example.org", None, date(2026, 6, 3), 3, 0),
        ("ticket", None, "kim@example.org", None, date(2026, 7, 4), 1, 0),
    ]


def test_poll_count_uses_distinct_fetch_times(given):
    polls = [
        ticket(1),
        ticket(1),
        ticket(1, 4, None, fetched_at=ago(days=-1)),
        ticket(2, 4, None),
    ]
    actual = collect_by_key(
        helpdesk.current_tickets(*given(polls=polls)),
        "ticket_id",
        "status_code",
        "poll_count",
    )
    assert actual == {1: (2, 2), 2: (4, 1)}


def test_unalerted_runs_include_only_killed_and_stalled_runs(given):
    runs = {
        "fine": (0, 9),
        "alerted": (1, 9),
        "killed": (137, 0),
        "silent": (None, 2),
        "running": (None, 1),
    }
    logs = [
        {
            "ts": ago(hours=hours),
            "run_id": run_id,
            "message": f"Container called exit({exit_code}).",
        }
        | {"resource_type": "batch_job", "job_name": "rma-intake-1"}
        for run_id, (exit_code, hours) in runs.items()
    ]
    unalerted = overview.unalerted_job_runs(*given(logs=logs))
    assert collect_by_key(unalerted, "run_id", "exit_code") == {
        "killed": 137,
        "silent": None,
    }


def test_resent_form_is_triaged_and_compared_using_custom_decoder(given):
    # Use compressed JSON to simulate a binary workbook format.
    def make_message(message_id, total, hours_ago):
        form = workbook([("Oil", "07", None, 2)], E14=total, B3="Kim", B12="05.07.2026")
        return message(
            message_id, file_part("A.xls", zlib.compress(form)), at=ago(hours=hours_ago)
        )

    def decode(content):
        return json.loads(zlib.decompress(content))

    query_args = given(
        mails=[
            make_message("m3", 9, 1),
            make_message("m2", 2, 1),
            make_message("m1", 9, 2),
        ],
        stored=[
            receipt("wh|A", summary_qty=7),
            receipt("wh|A", summary_qty=2, sender_name="kim", ingested_at=NOW),
        ],
        items=[
            item("wh|A", 1, "7", 2, description="Oil"),
            item("wh|A", 2, None, 1),
            item("wh|other", 1, "9"),
        ],
    )
    assert rows(receipts.receipt_triage(*query_args), "outcome") == ["unreadable"] * 3
    assert (
        rows(receipts.receipt_triage(*query_args, decoder=decode), "outcome")
        == ["already_stored"] * 3
    )
    assert rows(receipts.resent_form_changes(*query_args, decoder=decode)) == [
        ("wh|A", 0, "goods_received_date", "m2", None, "2026-07-05"),
        ("wh|A", 0, "sender_name", "m2", "kim", "Kim"),
        ("wh|A", 1, "sku_reported", "m2", "7", "07"),
        ("wh|A", 2, "quantity", "m2", "1", None),
    ]


@pytest.fixture
def one_day(given):
    """A new return (two units of a three-pack, one single item) and a similar stored return with a resolved ticket."""
    skus = {"pack": "OIL-x3", "single": "BAR"}
    prices = {"pack": "90", "single": "5"}
    lines = [
        shop_line(gid, "90", sku=sku, quantity=1, refundableQuantity=1)
        for gid, sku in skus.items()
    ]
    snapshot = {
        "lines": [
            {"line_gid": gid, "sku": sku, "refundable_quantity": 1}
            for gid, sku in skus.items()
        ]
    }
    ticket_fields = {"ticket_id": 1, "ticket_status": "Open", "ticket_snapshot": {}}
    articles = [
        {"article_no": "07", "order_id": "OIL"},
        {"article_no": "8", "order_id": "BAR"},
    ]
    form = {
        "items": [("Oil", 7, None, 2), ("Bar", 8, None, 1)],
        "B9": "#100001",
        "B12": "30.10.2026",
    }
    return given(
        mails=[
            notice("m1", "new", **form),
            notice("m2", "new", **form),
            message("m3", {"filename": "a.pdf"}),
        ],
        pages=[
            page("stock", 31, {"articles": articles}),
            page("products", 31, {"Data": [product(1, "OIL-x3", (2, "OIL", 3))]}),
            STATUS_FIELDS,
        ],
        responses=[
            response(
                1, "#100001", shop_order("#100001", *lines, email="kim@example.org")
            )
        ],
        quotes=[
            quote(gid, {line: 1}, price)
            for gid in ("order#100001", "old")
            for line, price in prices.items()
        ],
        polls=[ticket(1, 4), ticket(2, subject="Order 100001", created_at=ago(days=5))],
        stored=[receipt("old"), receipt("stuck")],
        items=[item("old", 1, "7", 2), item("old", 2, "8")],
        cases=[
            case(
                "old",
                enrichment_status="ok",
                order_gid="old",
                order_snapshot=snapshot,
                **ticket_fields,
            ),
            case("stuck", order_reference="100002", customer_email="alex@example.org"),
        ],
        actions=[sent_mail("old")],
    )


def test_run_summary_evaluates_each_job_against_current_tables(one_day):
    assert rows(overview.run_summary(*one_day)) == [
        ("enrichment", "pending", 1),
        ("ingest", "duplicate", 1),
        ("ingest", "new", 1),
        ("ingest", "no_spreadsheet", 1),
        ("refund", "offen", 1),
        ("ticket_close", "close", 1),
        ("ticket_link", "kein_ticket", 1),
        ("ticket_refresh", "updated", 1),
    ]
    assert rows(refunds.refund_breakdown(*one_day)) == [
        ("old", 65, 1, 5, "OIL-x3", Decimal("0.6667"), 60)
    ]


def test_daily_run_ingests_return_links_ticket_and_proposes_refund(one_day):
    columns = "assignee status enrichment_status ticket_id selection_reason proposed_refund updated_by".split()
    assert collect_by_key(
        overview.scheduled_day_run(*one_day), "receipt_id", *columns
    ) == {
        "wh|new": (
            "agent_a",
            "offen",
            "ok",
            2,
            "bestellnummer_im_betreff",
            65,
            "erstattung",
        ),
        "old": (None, "abgeschlossen", "ok", 1, None, 65, "erstattung"),
        "stuck": (None, "offen", None, None, "kein_ticket", None, "tickets"),
    }
