"""Allocate returned units to their original order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    least,
    posexplode,
    struct,
    when,
)

from backhaul import codes
from backhaul.functions.numbers import (
    clamp_non_negative,
    sum_as_decimal,
    zero_if_null,
    sum_as_bigint,
)
from backhaul.operators.relational import first_per_key, lookup_join


def allocate_items(
    items: DataFrame, cases: DataFrame, shop_skus: DataFrame, components: DataFrame
) -> DataFrame:
    """Return one row per item with the order line to refund and the number of refundable units.

    The warehouse counts single units while the shop sells packs, so a line's capacity is its open
    quantity times the product's units per pack. Items consume capacity in return-form order. `kind`
    distinguishes whole packs from opened ones. Unmatched items are kept with 0 units.

    The running-total window is bounded because it covers a single form, which was ingested as one row.
    """
    received = clamp_non_negative("quantity").alias("received_units")
    mapped = lookup_join(
        items.select("receipt_id", "item_index", "sku_reported", received),
        shop_skus,
        ["sku_reported"],
    )
    matched = mapped.join(
        _select_refund_lines(cases, components), ["receipt_id", "shop_sku"], "left"
    )

    preceding_window = (
        Window.partitionBy("receipt_id", "shop_sku")
        .orderBy("item_index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_capacity = zero_if_null("capacity") - zero_if_null(
        sum_as_decimal("received_units").over(preceding_window)
    )
    remainder = col("units") % col("units_per_pack")
    return (
        matched.withColumn(
            "units",
            clamp_non_negative(least("received_units", remaining_capacity)).cast(
                "bigint"
            ),
        )
        .withColumn(
            "kind",
            when(remainder == 0, codes.WHOLE_PACKS).when(
                remainder > 0, codes.OPENED_PACK
            ),
        )
        .drop("sku_reported")
    )


def summarize_cases(allocation: DataFrame, cases: DataFrame) -> DataFrame:
    """Return one row per case with its allocation totals and a verdict of "none", "partial" or "full"."""
    totals = allocation.groupBy("receipt_id").agg(
        count("*").alias("item_count"),
        count("line_gid").alias("matched_items"),
        sum_as_decimal("received_units").alias("received_units"),
        F.sum("units").alias("refundable_units"),
        count_if(col("kind") == codes.OPENED_PACK).alias("partial_items"),
    )
    refundable = col("refundable_units")
    verdict = (
        when(refundable == 0, "none")
        .when(refundable == col("received_units"), "full")
        .otherwise("partial")
    )
    summaries = cases.select("receipt_id").join(totals, "receipt_id", "left").fillna(0)
    return summaries.withColumns(
        {"verdict": verdict, "received_units": col("received_units").try_cast("bigint")}
    )


def count_allocation_rows(item_rows: DataFrame, case_rows: DataFrame) -> DataFrame:
    """Return per-table row counts, total units and the verdict for every receipt in either allocation table."""
    tagged_rows = item_rows.selectExpr(
        "receipt_id", "true AS is_item", "units", "string(NULL) AS verdict"
    ).union(case_rows.selectExpr("receipt_id", "false", "0", "verdict"))
    return tagged_rows.groupBy("receipt_id").agg(
        count_if("is_item").alias("item_rows"),
        count_if(~col("is_item")).alias("case_rows"),
        sum_as_bigint("units").alias("units"),
        F.max("verdict").alias("verdict"),
    )


def find_overclaimed_lines(allocation: DataFrame, cases: DataFrame) -> DataFrame:
    """Find order lines where the units claimed across receipts exceed the line's capacity.

    Receipts are allocated independently, so two parcels from the same order can claim the same units.
    """
    orders = cases.filter("order_gid IS NOT NULL").select("receipt_id", "order_gid")
    return (
        allocation.filter("units > 0")
        .join(orders, "receipt_id")
        .groupBy("order_gid", "line_gid", "shop_sku")
        .agg(
            count_distinct("receipt_id").alias("receipt_count"),
            sum_as_bigint("units").alias("claimed_units"),
            F.max("capacity").alias("capacity"),
        )
        .withColumn("excess_units", expr("claimed_units - capacity"))
        .filter("excess_units > 0")
    )


def _select_refund_lines(cases: DataFrame, components: DataFrame) -> DataFrame:
    """Select the line to refund for each case and shop SKU in its order, whether sold standalone or in a bundle.

    Prefer lines with a remaining refundable quantity, then standalone products, then the earliest line.
    """
    lines = (
        cases.select(
            "receipt_id", posexplode("order_snapshot.lines").alias("position", "line")
        )
        .filter("line.line_gid IS NOT NULL AND line.sku IS NOT NULL")
        .selectExpr(
            "receipt_id",
            "position",
            "line.line_gid",
            "line.sku AS line_sku",
            "line.quantity AS ordered_quantity",
            "line.refundable_quantity",
            "line.estimated_value AS line_value",
            "coalesce(line.refundable_quantity, line.current_quantity, 0) AS open_quantity",
        )
    )
    component = struct("child_sku", "amount", "units_per_pack")
    component_lookup = components.select(
        col("parent_sku").alias("line_sku"), component.alias("part")
    )
    stacked_skus = expr(
        "stack(2, line_sku, 1L, 1L, false, part.child_sku, part.amount, part.units_per_pack, true)"
    )
    candidates = (
        lookup_join(lines, component_lookup, ["line_sku"])
        .select(
            *lines.columns,
            stacked_skus.alias("shop_sku", "amount", "units_per_pack", "in_set"),
        )
        .filter("shop_sku IS NOT NULL")
    )
    best = first_per_key(
        candidates,
        ["receipt_id", "shop_sku"],
        [expr("open_quantity <= 0"), "in_set", "position"],
    )
    return best.withColumn("capacity", expr("open_quantity * amount")).drop(
        "position", "open_quantity", "amount", "in_set"
    )
