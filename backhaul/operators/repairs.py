"""Reparse stored receipts from their audit copies and detect errors in the original parse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, isnotnull, lit, struct, when

from backhaul import codes
from backhaul.config import FormLayout
from backhaul.functions import cells
from backhaul.operators.forms import with_header, with_items, with_quantity_check
from backhaul.operators.intake import audit_columns, get_latest_receipts
from backhaul.operators.relational import with_column_no_pushdown

_PARSE_RESULT_COLUMNS = (
    "summary_qty",
    "items_qty_sum",
    "qty_check_ok",
    "layout_version",
)


def reparse_audit_copies(
    receipts: DataFrame, layout: FormLayout, layout_version: str
) -> DataFrame:
    """Reparse each receipt that has an audit copy.

    Returns a `readable` flag, the parsed `items`, and the quantity check `before` and `after` reparsing.
    Receipts stored more than once are deduplicated to the latest copy.
    """
    audit_copies = receipts.filter("cells_json IS NOT NULL").withColumn(
        "before", struct(*_PARSE_RESULT_COLUMNS)
    )
    grids = with_column_no_pushdown(
        audit_copies, "grid", cells.grid_from_json("cells_json")
    )
    forms = with_quantity_check(with_items(with_header(grids, layout), layout))
    is_readable = isnotnull("grid")
    reparsed = forms.withColumn("layout_version", lit(layout_version)).select(
        "receipt_id",
        "ingested_at",
        is_readable.alias("readable"),
        "items",
        "before",
        when(is_readable, struct(*_PARSE_RESULT_COLUMNS)).alias("after"),
    )
    return get_latest_receipts(reparsed)


def item_rows(forms: DataFrame) -> DataFrame:
    """Explode reparsed forms into item table rows, preserving each receipt's ingestion time."""
    return forms.select("receipt_id", inline("items"), "ingested_at")


def find_misparsed_receipts(forms: DataFrame, stored_items: DataFrame) -> DataFrame:
    """Return the IDs of reparsed receipts whose stored items have a missing row, an extra row or a differing field."""
    reparsed_items = item_rows(forms).drop("ingested_at")
    signed_items = reparsed_items.withColumn("sign", lit(1)).union(
        stored_items.select(*reparsed_items.columns, lit(-1))
    )
    unmatched = (
        signed_items.groupBy(reparsed_items.columns)
        .agg(F.sum("sign").alias("balance"))
        .filter("balance != 0")
    )
    return unmatched.select("receipt_id").distinct()


def build_case_patch(forms: DataFrame, cases: DataFrame, as_of: datetime) -> DataFrame:
    """Build a patch for cases whose received_units differs from the reparsed total."""
    joined = forms.join(cases.select("receipt_id", "received_units"), "receipt_id")
    return joined.filter("received_units IS DISTINCT FROM after.items_qty_sum").select(
        "receipt_id",
        col("after.items_qty_sum").alias("received_units"),
        *audit_columns(codes.ACTOR_REPARSE, as_of),
    )


def build_receipt_patch(forms: DataFrame) -> DataFrame:
    """Build a patch for receipts whose quantity check or layout version changed."""
    return forms.filter("before IS DISTINCT FROM after").select("receipt_id", "after.*")
