"""Master data job: load daily snapshots and refresh the bill of materials (BOM) and SKU mapping."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, max_by

from backhaul.functions.numbers import zero_if_null
from backhaul.functions.times import timestamp_literal
from backhaul.operators import bom, feeds, history, skus
from backhaul.plans.result import (
    LOG,
    JobResult,
    compute_metrics,
    combine_metrics,
    report,
)
from backhaul.runtime import materialize, run_concurrently, stage
from backhaul.sources import tables
from backhaul.sources.warehouse import Warehouse

_SNAPSHOTS = {
    feeds.STOCK: (tables.STOCK_SNAPSHOT, feeds.stock_snapshot),
    feeds.PRODUCTS: (tables.PRODUCT_SNAPSHOT, feeds.product_snapshot),
}


class Catalogue(NamedTuple):
    """Lookup tables for allocation: the shop SKU for each reported SKU, and the components of each set.

    Both are staged so that Spark has size statistics when deciding whether to shuffle the items.
    """

    shop_skus: DataFrame
    components: DataFrame


def run_master_data(
    warehouse: Warehouse,
    feed_pages: DataFrame,
    as_of: datetime,
    *,
    day: date | None = None,
    dry_run: bool = False,
) -> JobResult:
    """Load the feeds for all days or one `day`, then refresh BOM edges and SKU mapping from the latest stored snapshot.

    The result's `changes` is a single row of metrics for the four tables. A dry run computes them from the feeds only.
    """
    pages = (
        feed_pages if day is None else feed_pages.filter(col("snapshot_date") == day)
    )

    def sync_stock() -> tuple[list[date], list[DataFrame]]:
        stock, rejected = load_snapshot(warehouse, pages, feeds.STOCK, dry_run)
        latest = feeds.get_latest_snapshot(
            stock, None if dry_run else warehouse.latest_day(tables.STOCK_SNAPSHOT)
        )
        mapping = skus.refresh_mapping(
            warehouse.read(tables.SKU_MAPPING),
            warehouse.read(tables.ITEMS),
            latest,
            as_of,
        )
        if not dry_run:
            warehouse.replace_partitions(tables.SKU_MAPPING, mapping)
            mapping = warehouse.read(tables.SKU_MAPPING)
        return rejected, [
            _compute_stock_metrics(stock),
            compute_mapping_metrics(mapping),
        ]

    def sync_products() -> tuple[list[date], list[DataFrame]]:
        products, rejected = load_snapshot(warehouse, pages, feeds.PRODUCTS, dry_run)
        latest = feeds.get_latest_snapshot(
            products, None if dry_run else warehouse.latest_day(tables.PRODUCT_SNAPSHOT)
        )
        edges = bom.build_bom_edges(latest)
        if not dry_run:
            replace_catalogue_edges(warehouse, edges, as_of)
            edges = warehouse.read(tables.PACK_COMPONENTS)
        edge_metrics = compute_metrics(
            edges, edge_rows=count("*"), set_count=count_distinct("parent_article_id")
        )
        return rejected, [_compute_product_metrics(products), edge_metrics]

    (stock_rejected, stock_metrics), (products_rejected, product_metrics) = (
        run_concurrently(warehouse.spark, sync_stock, sync_products)
    )
    summary = materialize(combine_metrics(*stock_metrics, *product_metrics))
    rejected_days = {
        "rejected_stock_days": stock_rejected,
        "rejected_product_days": products_rejected,
    }
    return report("master_data", summary.first().asDict() | rejected_days, summary)


def load_snapshot(
    warehouse: Warehouse, feed_pages: DataFrame, feed: feeds.Feed, dry_run: bool = False
) -> tuple[DataFrame, list[date]]:
    """Overwrite the snapshot partition for each accepted day of a feed; return the table and the rejected days.

    Incomplete, unreadable or empty days are rejected, and their existing partitions are left unchanged.
    """
    table, flatten = _SNAPSHOTS[feed]
    pages = feeds.parse_and_validate_pages(feed_pages, feed)
    failed_checks = [check for check in pages.checks if not check.accepted]
    for check in failed_checks:
        LOG.warning(
            "%s feed of %s rejected: %d unreadable pages, %d short pages, %d entries",
            feed.name,
            check.snapshot_date,
            check.unreadable_pages,
            check.short_pages,
            check.articles_received,
        )
    snapshot = flatten(pages.on(pages.days))
    if not dry_run:
        warehouse.replace_partitions(table, snapshot)
        snapshot = warehouse.read(table)
    return snapshot, [check.snapshot_date for check in failed_checks]


def replace_catalogue_edges(
    warehouse: Warehouse, edges: DataFrame, as_of: datetime
) -> None:
    """Overwrite the catalogue's BOM edges. Edges from other sources are in separate partitions and are unaffected."""
    warehouse.replace_partitions(
        tables.PACK_COMPONENTS, edges.withColumn("synced_at", timestamp_literal(as_of))
    )


def compute_mapping_metrics(mapping: DataFrame) -> DataFrame:
    """Return a single row with the total and unresolved SKU mapping counts."""
    return compute_metrics(
        mapping,
        mapping_rows=count("*"),
        unresolved_rows=count_if(skus.needs_manual_mapping()),
    )


def read_catalogue(warehouse: Warehouse) -> Catalogue:
    """Read the catalogue stored by the last master data run."""
    latest_day = warehouse.latest_day(tables.PRODUCT_SNAPSHOT)
    products = feeds.get_latest_snapshot(
        warehouse.read(tables.PRODUCT_SNAPSHOT), latest_day
    )
    return _stage_catalogue(
        warehouse.spark,
        lambda: warehouse.read(tables.SKU_MAPPING),
        lambda: bom.components_by_sku(warehouse.read(tables.PACK_COMPONENTS), products),
    )


def build_components_from_feed(
    feed_pages: DataFrame, sku: str | None = None
) -> DataFrame:
    """Build the components of all sets, or of one `sku`, directly from the product feed."""
    products = materialize(
        feeds.get_current_products(feed_pages).select(
            "article_id", "sku", "is_deactivated", "bill_of_material"
        )
    )
    return bom.components_by_sku(bom.build_bom_edges(products), products, sku)


def build_catalogue_from_feed(
    feed_pages: DataFrame, mapping: DataFrame, items: DataFrame, as_of: datetime
) -> Catalogue:
    """Build the catalogue that a master data run would produce now, without writing any tables."""
    return _stage_catalogue(
        feed_pages.sparkSession,
        lambda: skus.refresh_mapping(
            mapping,
            items,
            feeds.get_current_stock(feed_pages),
            as_of,
            with_confidence=False,
        ),
        lambda: build_components_from_feed(feed_pages),
    )


def _stage_catalogue(
    spark: SparkSession,
    get_mapping: Callable[[], DataFrame],
    get_components: Callable[[], DataFrame],
) -> Catalogue:
    return Catalogue(
        *run_concurrently(
            spark,
            lambda: stage(skus.build_shop_sku_lookup(get_mapping())),
            lambda: stage(get_components()),
        )
    )


def _compute_stock_metrics(stock: DataFrame) -> DataFrame:
    daily_counts = stock.groupBy("snapshot_date").agg(
        count("*").alias("size"), count_if(col("shop_sku") != "").alias("sold")
    )
    return compute_metrics(
        daily_counts,
        stock_day=F.max("snapshot_date"),
        stock_rows=zero_if_null(F.sum("size")),
        articles=zero_if_null(max_by("size", "snapshot_date")),
        articles_with_shop_sku=zero_if_null(max_by("sold", "snapshot_date")),
    )


def _compute_product_metrics(products: DataFrame) -> DataFrame:
    return compute_metrics(
        history.compute_daily_product_totals(products),
        product_day=F.max("snapshot_date"),
        product_rows=zero_if_null(F.sum("product_rows")),
        products=zero_if_null(max_by("product_rows", "snapshot_date")),
    )
