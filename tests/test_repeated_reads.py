"""Tests that each job computes its worklist once and reuses it across steps. All test data is synthetic."""

from datetime import date

import pytest

from backhaul import Warehouse
from backhaul.operators import feeds, tickets
from backhaul.operators.forms import parse_forms
from backhaul.operators.ticket_search import search_tickets
from backhaul.plans.enrichment import run_enrichment
from backhaul.plans.ingest import decode_notices, store_items_and_cases
from backhaul.plans.master_data import run_master_data, read_catalogue
from backhaul.plans.tickets import run_tickets
from backhaul.runtime import stage
from backhaul.sources import tables
from backhaul.sources.tables import (
    CASES,
    FEED_PAGES,
    HELPDESK_TICKETS,
    ORDER_RESPONSES,
    PRODUCT_SNAPSHOT,
)
from tests.builders import (
    NOW,
    STATUS_FIELDS,
    case,
    make_df,
    notice,
    page,
    product,
    response,
    rows,
    sent_mail,
    shop_order,
    ticket,
)
from tests.support import work_done

ROW_COUNT = 2_000


def make_large_df(spark, *columns):
    return spark.range(ROW_COUNT).selectExpr("string(id) AS receipt_id", *columns)


def test_earlier_snapshots_are_scanned_only_for_row_counts(spark, warehouse):
    for table in (tables.STOCK_SNAPSHOT, PRODUCT_SNAPSHOT):
        warehouse.append(
            table, make_large_df(spark, "DATE '2026-10-01' AS snapshot_date")
        )
    stock_page = page("stock", 2, {"articles": [{"article_no": "1"}]})
    pages = make_df(
        FEED_PAGES,
        stock_page,
        page("products", 2, {"Data": [product(1, "set", (2, "part", 6))]}),
    )

    with work_done(spark) as metrics:
        counts = run_master_data(warehouse, pages, NOW).counts
        components = read_catalogue(warehouse).components

    assert metrics["recordsRead"] < 2.5 * ROW_COUNT
    assert (counts["stock_rows"], counts["product_rows"]) == (
        ROW_COUNT + 1,
        ROW_COUNT + 1,
    )
    assert rows(components, "parent_sku", "child_sku", "amount") == [("set", "part", 6)]


def test_latest_snapshot_ignores_cleared_and_null_partitions(spark, warehouse):
    def get_latest_skus(source):
        return rows(
            feeds.get_latest_snapshot(
                source.read(PRODUCT_SNAPSHOT), source.latest_day(PRODUCT_SNAPSHOT)
            ),
            "sku",
        )

    assert get_latest_skus(warehouse) == []
    dates_by_sku = {
        "old": date(2026, 9, 30),
        "new": date(2026, 10, 1),
        "cleared": date(2026, 10, 2),
        "unknown": None,
    }
    warehouse.append(
        PRODUCT_SNAPSHOT,
        make_df("sku string, snapshot_date date", *dates_by_sku.items()),
    )
    warehouse.clear_partitions(PRODUCT_SNAPSHOT, {"2026-10-02"})
    assert (
        get_latest_skus(warehouse)
        == get_latest_skus(Warehouse.trial(spark, warehouse.root))
        == ["new"]
    )


def test_master_data_dry_run_uses_feed_despite_newer_stored_snapshot(warehouse):
    warehouse.append(
        PRODUCT_SNAPSHOT, make_df("snapshot_date date", (date(2026, 10, 9),))
    )
    pages = make_df(
        FEED_PAGES, page("products", 2, {"Data": [product(1, "set", (2, "part", 6))]})
    )
    assert run_master_data(warehouse, pages, NOW, dry_run=True).counts["edge_rows"] == 1


def test_new_forms_are_read_once_for_items_and_once_for_cases(spark, warehouse):
    messages = make_df(
        tables.MAIL_MESSAGES, *[notice(f"m{index}", f"r{index}") for index in range(50)]
    )
    forms = stage(parse_forms(decode_notices(messages)))
    with work_done(spark) as metrics:
        store_items_and_cases(warehouse, forms, NOW)
    assert metrics["recordsRead"] == 2 * 50
    assert warehouse.read(CASES).filter("assignee IS NOT NULL").count() == 50


def test_pending_cases_are_selected_in_one_scan(spark, warehouse):
    warehouse.append(
        CASES,
        make_large_df(spark, "'shop_a' AS channel", "string(id) AS order_reference"),
    )
    responses = make_df(ORDER_RESPONSES, response(1, "#1", shop_order("#1")))
    with work_done(spark) as metrics:
        counts = run_enrichment(warehouse, responses, NOW, dry_run=True).counts
    assert metrics["recordsRead"] < 1.5 * ROW_COUNT
    assert (counts["waiting"], counts["found"]) == (ROW_COUNT, 1)


def test_pending_case_counts_include_duplicate_and_null_ids(warehouse):
    cases = [case(name, order_reference="1") for name in ("twice", "twice", None)] + [
        case("no reference")
    ]
    warehouse.append(CASES, make_df(CASES, *cases))
    result = run_enrichment(
        warehouse,
        make_df(ORDER_RESPONSES, response(1, "#1", shop_order("#1"))),
        NOW,
        dry_run=True,
    )
    assert result.counts == {"waiting": 3, "found": 3, "not_found": 0, "errors": 0}
    assert rows(result.changes, "receipt_id") == ["twice", "twice", None]


def test_open_linked_cases_are_selected_in_one_scan(spark, warehouse):
    warehouse.append(
        CASES,
        make_large_df(
            spark,
            "id AS ticket_id",
            "if(id % 20 = 0, 'offen', 'abgeschlossen') AS status",
        ),
    )
    with work_done(spark) as metrics:
        counts = run_tickets(
            warehouse,
            make_df(HELPDESK_TICKETS, ticket(0)),
            make_df(FEED_PAGES),
            NOW,
            dry_run=True,
        ).counts
    # Allow a second scan, which counts the cases per ticket, including closed cases.
    assert metrics["recordsRead"] < 2.5 * ROW_COUNT
    assert (counts["refreshed"], counts["errors"]) == (1, ROW_COUNT // 20 - 1)


@pytest.mark.parametrize(
    ("refresh", "expected"), [(True, [5, 1, 4]), (False, [0, 0, 0])]
)
def test_cases_with_duplicate_id_or_null_status_count_as_sharing_a_ticket(
    warehouse, refresh, expected
):
    links = [
        ("alone", 1),
        ("twice", 2),
        ("twice", 2),
        ("shared", 3),
        (None, 4),
        ("unlinked", None),
    ]
    cases = [case(name, ticket_id=ticket_id) for name, ticket_id in links] + [
        case("no status", ticket_id=3, status=None)
    ]
    warehouse.append(CASES, make_df(CASES, *cases))
    warehouse.append(
        tables.ACTIONS,
        make_df(tables.ACTIONS, *map(sent_mail, ["alone", "twice", "shared"])),
    )
    polls = make_df(
        HELPDESK_TICKETS, *[ticket(ticket_id, 4) for ticket_id in (1, 2, 3, 4, None)]
    )
    counts = run_tickets(
        warehouse,
        polls,
        make_df(FEED_PAGES, STATUS_FIELDS),
        NOW,
        dry_run=True,
        refresh=refresh,
    ).counts
    assert [counts[name] for name in ("refreshed", "closed", "blocked")] == expected


def test_cases_with_high_volume_emails_are_not_refiltered_per_timeline():
    schema = "receipt_id string, customer_email string, order_reference string, goods_received_date date"
    cases = make_df(
        schema,
        *[("twice", "kim@example.org", None, None)] * 2,
        ("no email", None, "1", None),
    )
    labelled_tickets = tickets.get_labelled_tickets(
        make_df(HELPDESK_TICKETS, *map(ticket, range(20))), make_df(FEED_PAGES)
    )
    result = search_tickets(cases, labelled_tickets, NOW)
    assert rows(result, "receipt_id", "tickets_found") == [
        ("no email", 0),
        ("twice", 20),
        ("twice", 20),
    ]
    # The only expected semi join matches subject substrings to order references.
    assert (
        result._jdf.queryExecution().optimizedPlan().toString().count("LeftSemi") == 1
    )
