"""Parse warehouse return forms from workbook grids, one row per form and without shuffles.

The column expressions are large and needed in every streaming micro-batch, so they are cached per layout.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    struct,
    transform,
    try_add,
)

from backhaul.config import DEFAULTS, FormLayout, Settings
from backhaul.functions import cells
from backhaul.functions.numbers import zero_if_null, truncate
from backhaul.functions.reasons import reason_note, reason_tokens
from backhaul.functions.text import (
    drop_blank_lines,
    find_last_locality_line,
    parse_locality_line,
)
from backhaul.operators.relational import with_column_no_pushdown


def list_cells(workbooks: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with its 1-based position and its value as text, number and integer."""
    rows = workbooks.select("message_id", posexplode("grid").alias("row_index", "row"))
    indexed_cells = rows.select(
        "message_id", "row_index", posexplode("row").alias("col_index", "cell")
    )
    cell = col("cell")
    return (
        indexed_cells.filter(cell["kind"].isin(*cells.NON_EMPTY_CELL_KINDS))
        .select(
            "message_id",
            (col("row_index") + 1).alias("row_no"),
            (col("col_index") + 1).alias("col_no"),
            "cell.kind",
            cells.text(cell).alias("cell_text"),
            cells.number(cell).alias("cell_number"),
        )
        .withColumn("cell_integer", truncate(col("cell_number")))
    )


def with_header(
    workbooks: DataFrame, layout: FormLayout = DEFAULTS.layout
) -> DataFrame:
    """Add the text and count columns parsed from the form's fixed header cells."""
    header_texts, header_columns = _parse_header(layout)
    return (
        workbooks.withColumn("_texts", header_texts)
        .withColumns(header_columns)
        .drop("_texts")
    )


def with_times(workbooks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add reported_at, read on the warehouse's clock, and goods_received_date."""
    return workbooks.withColumns(_parse_dates(settings.layout, settings.warehouse_zone))


def with_items(workbooks: DataFrame, layout: FormLayout = DEFAULTS.layout) -> DataFrame:
    """Add the `items` array. It ends before the first row with neither description nor SKU, to exclude footers."""
    blank_flags = transform(
        "items", lambda row: coalesce(row["description"], row["sku_reported"]).isNull()
    )
    item_count = (array_position(array_append(blank_flags, True), True) - 1).cast("int")
    return workbooks.withColumn("items", _parse_item_rows(layout)).withColumn(
        "items", F.slice("items", 1, item_count)
    )


def with_quantity_check(forms: DataFrame) -> DataFrame:
    """Add items_qty_sum and qty_check_ok. A form without a reported total fails the check."""
    total = aggregate(
        "items.quantity",
        lit(0).cast("bigint"),
        lambda acc, qty: try_add(acc, zero_if_null(qty)),
    )
    totals_match = coalesce(col("summary_qty") == col("items_qty_sum"), lit(False))
    return forms.withColumn("items_qty_sum", total).withColumn(
        "qty_check_ok", totals_match
    )


def with_place(receipts: DataFrame) -> DataFrame:
    """Clean sender_lines and add the country_code, postal_code and city parsed from them."""
    return (
        receipts.withColumn("sender_lines", drop_blank_lines("sender_lines"))
        .withColumn("_place", find_last_locality_line("sender_lines"))
        .withColumns(parse_locality_line("_place"))
        .drop("_place")
    )


def with_reasons(receipts: DataFrame) -> DataFrame:
    """Add reason_tokens and reason_note, split from reason_raw."""
    return receipts.withColumns(
        {
            "reason_tokens": reason_tokens("reason_raw"),
            "reason_note": reason_note("reason_raw"),
        }
    )


def with_audit_copy(workbooks: DataFrame) -> DataFrame:
    """Add row_count, col_count and cells_json, a copy of the raw grid for debugging parsing problems."""
    with_col_count = with_column_no_pushdown(
        workbooks, "col_count", cells.get_grid_width("grid")
    )
    return with_col_count.withColumns(
        {"row_count": array_size("grid"), "cells_json": _cells_json()}
    )


def parse_forms(workbooks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Replace each grid with its parsed receipt fields and an array of line items."""
    return (
        workbooks.transform(with_audit_copy)
        .transform(with_header, settings.layout)
        .transform(with_times, settings)
        .transform(with_items, settings.layout)
        .transform(with_quantity_check)
        .transform(with_place)
        .transform(with_reasons)
        .drop("grid", "date_mode", "row_count", "col_count")
    )


@cache
def _parse_header(layout: FormLayout) -> tuple[Column, dict[str, Column]]:
    """Return an array of header text values and the header columns, which expect that array in `_texts`."""
    fields = {
        "return_number": layout.return_number,
        "sender_name": layout.sender_name,
        "reason_raw": layout.reason,
        "order_reference_raw": layout.order_reference,
        "processed_by": layout.clerk,
    }
    text_cells = array(
        *[
            cells.at("grid", address)
            for address in (*fields.values(), *layout.address_lines)
        ]
    )
    return transform(text_cells, cells.text), {
        **{name: get("_texts", index) for index, name in enumerate(fields)},
        "sender_lines": array_compact(
            F.slice("_texts", len(fields) + 1, len(layout.address_lines))
        ),
        "package_count": cells.to_integer(cells.at("grid", layout.package_count)),
        "summary_qty": cells.to_integer(cells.at("grid", layout.total_quantity)),
    }


@cache
def _parse_dates(layout: FormLayout, zone: str) -> dict[str, Column]:
    date_mode = col("date_mode")
    return {
        "reported_at": cells.timestamp(
            cells.at("grid", layout.reported_at), date_mode, zone
        ),
        "goods_received_date": cells.day(
            cells.at("grid", layout.goods_date), date_mode
        ),
    }


@cache
def _parse_item_rows(layout: FormLayout) -> Column:
    def parse_item(row: Column, index: Column) -> Column:
        return struct(
            (index + 1).cast("bigint").alias("item_index"),
            cells.text(cells.get_cell(row, layout.item_description)).alias(
                "description"
            ),
            cells.text(cells.get_cell(row, layout.item_sku)).alias("sku_reported"),
            cells.text(cells.get_cell(row, layout.item_bin)).alias("storage_bin"),
            cells.to_integer(cells.get_cell(row, layout.item_quantity)).alias(
                "quantity"
            ),
            cells.text(cells.get_cell(row, layout.item_condition)).alias(
                "condition_flag"
            ),
        )

    return transform(
        F.slice("grid", layout.first_item_row, array_size("grid")), parse_item
    )


@cache
def _cells_json() -> Column:
    return cells.grid_to_json("grid", col("col_count"), col("date_mode"))
