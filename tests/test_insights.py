"""Validate approximate aggregates, classifiers and case grouping against exact results and held-out labels."""

from bisect import bisect_left, bisect_right
from datetime import UTC, date, datetime
from random import Random

import pytest

from backhaul.operators import customers, monitoring, suggestions
from backhaul.queries import helpdesk, overview, sql
from backhaul.sources.tables import CASES, HELPDESK_TICKETS, REASON_MAPPING, RECEIPTS
from tests.builders import (
    NOW,
    ago,
    collect_by_key,
    case,
    make_df,
    receipt,
    rows,
    ticket,
)
from tests.support import connect_duckdb


def test_turnaround_quantiles_are_within_rank_error_bound(spark, rough_dir):
    exact = connect_duckdb(rough_dir).sql(
        sql.load_statements()["closing_durations"] + " ORDER BY ALL"
    )
    estimates = rows(overview.case_turnaround_quantiles(spark, rough_dir))
    for (channel, month, durations), estimate in zip(
        exact.fetchall(), estimates, strict=True
    ):
        size = len(durations)
        assert estimate[:3] == (channel, month, size)
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:]):
            ranks = range(
                bisect_left(durations, value) + 1, bisect_right(durations, value) + 1
            )
            assert any(abs(rank - quantile * size) <= 0.01 * size + 1 for rank in ranks)


def test_approx_distinct_customer_counts_are_within_tolerance(spark, rough_dir):
    exact = connect_duckdb(rough_dir).sql(
        sql.load_statements()["exact_customer_counts"] + " ORDER BY ALL"
    )
    estimates = rows(overview.distinct_returning_customers(spark, rough_dir))
    for expected, estimate in zip(exact.fetchall(), estimates, strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def reference_case_groups(cases):
    def get_link_keys(record):
        email = (record["customer_email"] or "").strip().lower()
        identifiers = {
            "email": email,
            "account": record["order_snapshot"]["customer_gid"],
            "ticket": record["ticket_id"],
        }
        return {
            (kind, value)
            for kind, value in identifiers.items()
            if value not in (None, "")
        }

    groups = []
    for record in cases:
        keys, members = get_link_keys(record), [record["receipt_id"]]
        for linked_group in [group for group in groups if group[0] & keys]:
            groups.remove(linked_group)
            keys, members = keys | linked_group[0], members + linked_group[1]
        groups.append((keys, members))
    return {
        member: (min(members), len(members))
        for _, members in groups
        for member in members
    }


def test_case_groups_match_reference_connected_components():
    rng = Random(8)

    def make_linked_case(key, email, account, ticket_id):
        return case(
            key,
            customer_email=email,
            order_snapshot={"customer_gid": account},
            ticket_id=ticket_id,
        )

    def sample_id():
        return rng.choice([None, "", str(rng.randrange(150))])

    random_cases = [
        make_linked_case(
            f"r{key}", sample_id(), sample_id(), rng.choice([None, rng.randrange(150)])
        )
        for key in range(300)
    ]
    chained_cases = [
        make_linked_case(f"c{key}", f" E{key // 2:03}", f"a{(key + 1) // 2:03}", None)
        for key in range(120)
    ]
    grouped = customers.group_linked_cases(
        make_df(CASES, *random_cases, *chained_cases)
    )
    assert collect_by_key(
        grouped, "receipt_id", "group_id", "group_cases"
    ) == reference_case_groups(random_cases + chained_cases)


def test_notice_gaps_use_warehouse_timezone_and_extend_through_yesterday():
    arrival_times = [
        datetime(2026, 10, day, hour, tzinfo=UTC)
        for day, hour in ((22, 23), (26, 9), (27, 9), (31, 23))
    ]
    receipts = make_df(
        RECEIPTS,
        *[receipt("r", source_received_at=timestamp) for timestamp in arrival_times],
    )
    assert rows(monitoring.find_notice_gaps(receipts, NOW.date())) == [
        (date(2026, 10, 24), date(2026, 10, 25), 2, 0),
        (date(2026, 10, 28), date(2026, 10, 31), 4, 3),
    ]


def test_cause_suggestions_meet_accuracy_threshold_and_are_deterministic(
    spark, sample_dir
):
    predictions = overview.reason_category_suggestion(spark, sample_dir)
    assert (
        suggestions.accuracy(predictions, "label", "suggested_category")["accuracy"]
        >= 0.85
    )
    assert all(0 < confidence <= 1 for confidence in rows(predictions, "confidence"))
    assert rows(predictions) == rows(
        overview.reason_category_suggestion(spark, sample_dir)
    )


def suggested_causes(labels):
    records = [
        {"reason_normalized": text, "cause_category": label, "reviewed": True}
        for text, label in labels.items()
    ]
    predictions = suggestions.suggest_causes(make_df(REASON_MAPPING, *records))
    return collect_by_key(
        predictions, "reason_normalized", "suggested_category", "confidence"
    )


def test_reviewed_token_label_does_not_leak_into_its_own_prediction():
    training_labels = {
        "widerruf": "a",
        "wideruf": "a",
        "glas gebrochen": "b",
        "glas kaputt": "b",
    }
    unlabelled_prediction = suggested_causes(training_labels | {"widerruf glas": None})[
        "widerruf glas"
    ]
    assert unlabelled_prediction[0] == "a"
    assert (
        suggested_causes(training_labels | {"widerruf glas": "b"})["widerruf glas"]
        == unlabelled_prediction
    )
    assert suggested_causes({"only one": "a", "xyz": "unbekannt"}) == {
        "only one": (None, None),
        "xyz": ("a", 1.0),
    }


def test_misspelled_reason_gets_majority_category_despite_outlier_label():
    labels = {
        f"{reason} {n}": "common"
        for reason in ("widerruf", "sonstige", "paketstopp")
        for n in range(9)
    }
    assert (
        suggested_causes(labels | {"widerruf!": "stray", "wideruf": None})["wideruf"][0]
        == "common"
    )


def test_ticket_type_predictions_meet_accuracy_threshold(spark, sample_dir):
    predictions = helpdesk.ticket_type_prediction(spark, sample_dir)
    assert (
        suggestions.accuracy(predictions, "actual_type", "predicted_type")["accuracy"]
        >= 0.7
    )
    assert predictions.filter(
        "predicted_type IS NULL OR confidence NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_training_uses_only_tickets_dated_before_cutoff():
    tickets = make_df(
        HELPDESK_TICKETS,
        ticket(
            -1, subject="Rechnung fehlt", ticket_type="invoice", created_at=ago(days=1)
        ),
        ticket(
            -2, subject="Paket fehlt", ticket_type="delivery", created_at=ago(days=1)
        ),
        ticket(
            -3, subject="Paket kaputt", ticket_type="delivery", created_at=ago(days=1)
        ),
        ticket(1, subject="RECHNUNG 77", ticket_type="later", created_at=NOW),
        ticket(2, subject=None, ticket_type="undated"),
    )
    predictions = suggestions.predict_ticket_types(tickets, NOW)
    assert collect_by_key(predictions, "ticket_id", "predicted_type") == {
        1: "invoice",
        2: "delivery",
    }
