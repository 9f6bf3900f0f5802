"""Compare each query with its SQL equivalent, where one exists, on the sample tables and a corrupted copy."""

import pytest

from backhaul.queries import sql
from backhaul.queries.index import get_query_registry
from backhaul.runtime import run_concurrently
from tests.support import assert_matches_sql, connect_duckdb

QUERIES = get_query_registry()
STATEMENTS = sql.load_statements()


@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS])
def test_query_matches_reference_sql(spark, sample_dir, rough_dir, name):
    def assert_results_match(data_dir):
        result = QUERIES[name](spark, data_dir).toArrow()
        assert result.num_rows > 0
        assert_matches_sql(result, connect_duckdb(data_dir), STATEMENTS[name])

    run_concurrently(
        spark,
        lambda: assert_results_match(sample_dir),
        lambda: assert_results_match(rough_dir),
    )


@pytest.mark.parametrize(
    ("name", "order"),
    [
        (
            "quantity_mismatches",
            [("ingested_at", "descending"), ("receipt_id", "ascending")],
        ),
        (
            "enrichment_by_channel",
            [("channel", "ascending"), ("case_count", "descending")],
        ),
        ("ticket_selection_reasons", [("case_count", "descending")]),
        (
            "partial_refunds",
            [("proposed_refund", "descending"), ("receipt_id", "ascending")],
        ),
        ("unresolved_skus", [("sku_reported", "ascending")]),
    ],
)
def test_worklists_have_expected_sort_order(spark, rough_dir, name, order):
    result = QUERIES[name](spark, rough_dir).toArrow()
    assert result.equals(result.sort_by(order))
