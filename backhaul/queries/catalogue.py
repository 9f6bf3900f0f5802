"""Queries for stock, products, sets, SKU resolution and the master data job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from backhaul.config import DEFAULTS, Settings
from backhaul.operators import bom, feeds, history, skus
from backhaul.operators.reasons import merge_reasons, compute_reason_statistics
from backhaul.operators.reports import count_causes_by_product
from backhaul.plans import master_data
from backhaul.plans.result import report, collect_counts
from backhaul.queries import AS_OF
from backhaul.runtime import materialize, run_concurrently
from backhaul.sources.tables import (
    FEED_PAGES,
    ITEMS,
    REASON_MAPPING,
    RECEIPTS,
    SKU_MAPPING,
)
from backhaul.sources.warehouse import Warehouse


def stock_feed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day's stock feed is complete enough to load."""
    return feeds.validate_days(
        feeds.parse_pages(FEED_PAGES.read(spark, data_dir), feeds.STOCK)
    )


def product_feed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day's product feed is readable, to explain days missing from the snapshot."""
    return feeds.validate_days(
        feeds.parse_pages(FEED_PAGES.read(spark, data_dir), feeds.PRODUCTS)
    ).selectExpr(
        "snapshot_date",
        "page_count",
        "unreadable_pages",
        "articles_received AS products_received",
        "accepted",
    )


def stock_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock snapshot for every accepted day; is_current marks the latest day."""
    pages = feeds.parse_and_validate_pages(
        FEED_PAGES.read(spark, data_dir), feeds.STOCK
    )
    is_current = col("snapshot_date").isin(pages.days[-1:])
    return feeds.stock_snapshot(pages.on(pages.days)).withColumn(
        "is_current", is_current
    )


def product_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product snapshot for every accepted day; is_current marks the latest day."""
    pages = feeds.parse_and_validate_pages(
        FEED_PAGES.read(spark, data_dir), feeds.PRODUCTS
    )
    is_current = col("snapshot_date").isin(pages.days[-1:])
    return (
        feeds.product_snapshot(pages.on(pages.days))
        .withColumns(
            {"bom_entries": size("bill_of_material"), "is_current": is_current}
        )
        .drop("bill_of_material")
    )


def bom_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current products' bills of materials as set-to-component edges."""
    return bom.build_bom_edges(
        feeds.get_current_products(FEED_PAGES.read(spark, data_dir))
    )


def components_by_sku(
    spark: SparkSession, data_dir: str, sku: str | None = None
) -> DataFrame:
    """Return the components and pack size of each set by SKU, optionally filtered to one `sku`."""
    return master_data.build_components_from_feed(FEED_PAGES.read(spark, data_dir), sku)


def sets_without_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active sets that have no bill of materials."""
    products = materialize(feeds.get_current_products(FEED_PAGES.read(spark, data_dir)))
    return bom.find_sets_without_bom(products, bom.build_bom_edges(products))


def nested_set_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each set into its leaf articles, flagging cycles in the bill of materials."""
    return bom.explode_sets(bom_edges(spark, data_dir))


def sku_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each reported SKU to a warehouse article, restoring dropped leading zeros."""
    stock = feeds.get_current_stock(FEED_PAGES.read(spark, data_dir))
    return skus.resolve_skus(ITEMS.read(spark, data_dir), stock)


def sku_mapping_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert new resolutions into the SKU mapping, preserving manual rows, and return the stored table."""
    warehouse = Warehouse.trial(spark, data_dir)
    warehouse.replace_partitions(
        SKU_MAPPING, _refresh_sku_mapping(spark, data_dir, as_of)
    )
    mapping = warehouse.read(SKU_MAPPING)
    return report(
        "sku_mapping",
        collect_counts(master_data.compute_mapping_metrics(mapping)),
        mapping,
    ).changes


def unresolved_skus(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find reported SKUs that need manual mapping."""
    return skus.unresolved_skus(
        _refresh_sku_mapping(spark, data_dir, as_of), ITEMS.read(spark, data_dir)
    )


def stock_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inventory value at cost per product and day."""
    cost_columns = (
        "snapshot_date",
        "sku",
        "is_deactivated",
        "article_id",
        "cost_price",
    )
    stock, products = run_concurrently(
        spark,
        lambda: stock_snapshot(spark, data_dir),
        lambda: materialize(product_snapshot(spark, data_dir).select(*cost_columns)),
    )
    return history.compute_inventory_value(stock, products)


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history (SCD Type 2) of each product's SKU, price, cost and status."""
    columns = (
        "snapshot_date",
        "page_no",
        "entry_no",
        "article_id",
        *history.TRACKED_FIELDS,
    )
    return history.build_product_history(
        materialize(product_snapshot(spark, data_dir).select(*columns))
    )


def return_causes_by_product(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count receipts and returned units per product and return cause."""
    receipts = RECEIPTS.read(spark, data_dir)
    reasons = merge_reasons(
        REASON_MAPPING.read(spark, data_dir),
        compute_reason_statistics(receipts, settings.reason_rules),
    )
    return count_causes_by_product(
        receipts,
        ITEMS.read(spark, data_dir),
        _refresh_sku_mapping(spark, data_dir, AS_OF),
        reasons,
    )


def master_data_sync(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the master data job and return a single row of metrics for the four tables it writes."""
    result = master_data.run_master_data(
        Warehouse.trial(spark, data_dir), FEED_PAGES.read(spark, data_dir), as_of
    )
    return result.changes.select(
        "stock_day",
        "product_day",
        "stock_rows",
        "product_rows",
        "articles",
        "articles_with_shop_sku",
        "products",
        "edge_rows",
        "set_count",
        "mapping_rows",
        "unresolved_rows",
    )


def _refresh_sku_mapping(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    stock = feeds.get_current_stock(FEED_PAGES.read(spark, data_dir))
    return skus.refresh_mapping(
        SKU_MAPPING.read(spark, data_dir), ITEMS.read(spark, data_dir), stock, as_of
    )
