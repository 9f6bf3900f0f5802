"""Historical views over the daily snapshots. The list of snapshot dates stays small, at most one per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    sort_array,
)

from backhaul.functions.numbers import (
    MONEY_TOTAL_TYPE,
    clamp_non_negative,
    zero_if_null,
)
from backhaul.operators.relational import first_per_key

TRACKED_FIELDS = ("sku", "price", "cost_price", "is_deactivated")


def compute_daily_product_totals(products: DataFrame) -> DataFrame:
    """Compute daily control totals for detecting duplicated or truncated product snapshots."""
    return products.groupBy("snapshot_date").agg(
        count("*").alias("product_rows"),
        count_if("is_deactivated").alias("deactivated_rows"),
        F.sum(zero_if_null("price")).cast(MONEY_TOTAL_TYPE).alias("price_sum"),
    )


def compute_inventory_value(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Compute daily inventory value per shop SKU, using cost prices from the latest catalogue as of that day."""
    price_date = array_max(F.filter("days", lambda day: day <= col("snapshot_date")))
    daily_units = (
        stock.filter("shop_sku != ''")
        .groupBy("snapshot_date", "shop_sku")
        .agg(F.sum(clamp_non_negative("amount")).alias("units"))
        .withColumn("days", _collect_snapshot_dates(products))
        .withColumn("price_date", price_date)
    )
    cost_prices = first_per_key(
        products.filter("sku IS NOT NULL AND cost_price IS NOT NULL"),
        ["snapshot_date", "sku"],
        ["is_deactivated", asc_nulls_last("article_id"), "cost_price"],
    ).selectExpr("snapshot_date AS price_date", "sku AS shop_sku", "cost_price")
    inventory_value = (col("units").cast("decimal(19,0)") * col("cost_price")).cast(
        MONEY_TOTAL_TYPE
    )
    return daily_units.join(cost_prices, ["price_date", "shop_sku"], "left").select(
        "snapshot_date",
        "shop_sku",
        "units",
        "price_date",
        "cost_price",
        inventory_value.alias("capital"),
    )


def build_product_history(products: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per product and run of consecutive snapshots with equal tracked fields.

    Uses gaps and islands: among days with equal values, the day number minus the row number identifies a run.
    """
    valid_products = products.filter("article_id IS NOT NULL")
    daily_products = first_per_key(
        valid_products, ["article_id", "snapshot_date"], ["page_no", "entry_no"]
    )
    numbered = daily_products.withColumn(
        "days", _collect_snapshot_dates(products)
    ).selectExpr(
        "article_id",
        "snapshot_date",
        *TRACKED_FIELDS,
        "array_position(days, snapshot_date) AS day_no",
        "snapshot_date = element_at(days, -1) AS is_latest",
    )
    row_number = F.row_number().over(
        Window.partitionBy("article_id", *TRACKED_FIELDS).orderBy("day_no")
    )
    return (
        numbered.withColumn("run", col("day_no") - row_number)
        .groupBy("article_id", *TRACKED_FIELDS, "run")
        .agg(
            F.min("snapshot_date").alias("first_day"),
            F.max("snapshot_date").alias("last_day"),
            bool_or("is_latest").alias("is_current"),
        )
        .select("article_id", "first_day", "last_day", *TRACKED_FIELDS, "is_current")
    )


def _collect_snapshot_dates(snapshots: DataFrame) -> Column:
    return snapshots.agg(sort_array(collect_set("snapshot_date"))).scalar()
