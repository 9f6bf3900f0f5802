"""Tests for notice classification, channel rules, case creation and assignment, and the reason mapping."""

from dataclasses import replace

from backhaul.config import DEFAULTS, ChannelRule
from backhaul.operators import intake, reasons
from backhaul.sources.tables import CASES, REASON_MAPPING, RECEIPTS
from tests.builders import NOW, ago, collect_by_key, case, make_df, receipt, rows

NOTICES_SCHEMA = (
    "message_id string, received_at timestamp, receipt_id string, outcome string"
)
FORMS_SCHEMA = "order_reference_raw string, receipt_id string, message_id string, received_at timestamp, items_qty_sum bigint"


def test_classify_notices_marks_each_receipt_new_at_most_once():
    notices = make_df(
        NOTICES_SCHEMA,
        ("old", ago(days=2), "r1", "ok"),
        ("tie a", ago(days=1), "r1", "ok"),
        ("tie b", ago(days=1), "r1", "ok"),
        ("broken", NOW, None, "unreadable"),
        ("resent", NOW, "r2", "ok"),
    )
    assert collect_by_key(
        intake.classify_notices(notices, make_df(RECEIPTS, receipt("r2"))),
        "message_id",
        "outcome",
    ) == {
        "old": "duplicate",
        "tie a": "new",
        "tie b": "duplicate",
        "broken": "unreadable",
        "resent": "already_stored",
    }


def test_first_matching_rule_determines_channel():
    expected = {
        "#100001_02": ("shop_a", "100001_02", 2, "#100001"),
        "G12345": ("shop_b", "G12345", 1, "#G12345"),
        "#g418": ("shop_b", "g418", 1, "#g418"),
        "com-x\ny_03": ("market_a", "com-x\ny_03", 3, None),
        "BG-7": ("b2b", "BG-7", 1, None),
        "100001": ("provider_internal", "100001", 1, None),
        "A1B2C3": ("market_b", "A1B2C3", 1, None),
        "R100001_02": ("unbekannt", "R100001_02", 2, None),
        "##": ("unbekannt", None, 1, None),
        None: ("lager", None, 1, None),
    }
    classified = intake.with_channel(
        make_df(FORMS_SCHEMA, *[(reference,) for reference in expected])
    )
    columns = ("channel", "order_reference", "shipment_no", "order_name")
    assert collect_by_key(classified, "order_reference_raw", *columns) == expected


def test_channel_rules_are_configurable():
    settings = replace(
        DEFAULTS,
        channel_rules=(ChannelRule("outlet", r"R\d+"),),
        order_name_prefix="OUT-",
    )
    classified = intake.with_channel(
        make_df(FORMS_SCHEMA, ("r17",), ("#100001",)), settings
    )
    assert rows(classified, "channel", "order_name") == [
        ("outlet", "OUT-r17"),
        ("unbekannt", None),
    ]


def test_initial_case_state_depends_on_channel():
    raw_references = ["#100001", "#100001_02", "100001", "BG-7", "?", ""]
    cases = intake.create_cases(
        make_df(
            FORMS_SCHEMA, *[(reference, reference) for reference in raw_references]
        ),
        NOW,
    )
    assert collect_by_key(
        cases,
        "receipt_id",
        "case_type",
        "enrichment_status",
        "internal_note IS NOT NULL",
    ) == {
        "#100001": ("kundenfall", None, False),
        "#100001_02": ("kundenfall", None, True),
        "100001": ("kundenfall", "order_unresolved", True),
        "BG-7": ("kundenfall", "not_applicable", False),
        "?": ("kundenfall", "not_found", False),
        "": ("lagerfall", "not_applicable", False),
    }


def test_round_robin_starts_at_least_loaded_assignee_without_rebalancing():
    existing_cases = make_df(
        CASES,
        *[
            case(str(index), assignee=name)
            for index, name in enumerate([*"aaaaabbcc", "B", None])
        ],
    )
    new_notices = make_df(
        NOTICES_SCHEMA, *[(f"m{hours}", ago(hours=hours)) for hours in range(4)]
    )
    assigned = intake.assign_round_robin(
        new_notices, intake.count_cases_by_assignee(existing_cases), "abc"
    )
    assert rows(assigned, "message_id", "turn", "assignee") == [
        ("m0", 0, "b"),
        ("m1", 1, "c"),
        ("m2", 2, "a"),
        ("m3", 3, "b"),
    ]


def test_assignees_without_cases_have_zero_load():
    counts = intake.count_cases_by_assignee(
        make_df(CASES, case("r", assignee="a", status="abgeschlossen"))
    )
    load = intake.compute_assignee_load(counts, "abc")
    assert collect_by_key(load, "assignee", "case_count", "open_count", "is_next") == {
        "a": (1, 0, False),
        "b": (0, 0, True),
        "c": (0, 0, False),
    }


def test_merge_reasons_updates_counts_and_preserves_manual_edits():
    receipts = make_df(
        RECEIPTS,
        receipt(
            "r",
            reason_raw="Widerruf\nwiderruf\nGlas gebrochen\nzu süß",
            ingested_at=NOW,
        ),
    )
    earlier = ago(days=50)
    existing_mapping = make_df(
        REASON_MAPPING,
        ("widerruf", None, "by hand", earlier, earlier, 40, None),
        ("unused", "warenschaden", None, earlier, earlier, 3, True),
    )
    statistics = reasons.compute_reason_statistics(receipts)
    merged = reasons.merge_reasons(existing_mapping, statistics)
    assert rows(merged) == [
        ("glas gebrochen", "warenschaden", "glasbruch", NOW, NOW, 1, False),
        ("unused", "warenschaden", None, earlier, earlier, 3, True),
        ("widerruf", None, "by hand", earlier, NOW, 2, None),
        ("zu süß", "unbekannt", None, NOW, NOW, 1, False),
    ]
    assert rows(reasons.merge_reasons(merged, statistics)) == rows(merged)
    assert rows(reasons.find_reasons_to_review(merged), "reason_normalized") == [
        "glas gebrochen",
        "zu süß",
    ]
