"""Validate the pages of the daily stock and product feeds and flatten them into snapshots.

Only complete days are stored, since articles missing from a partial day would look delisted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from backhaul.functions.documents import (
    is_json_object,
    variant_to_integer,
    quote_numeric_fields,
    parse_json,
)
from backhaul.functions.numbers import MONEY_TYPE, entry_count, zero_if_null
from backhaul.functions.text import null_if_empty
from backhaul.operators.relational import first_per_key, with_column_no_pushdown
from backhaul.runtime import stage


@dataclass(frozen=True)
class Feed:
    """Definition of a paginated feed: its entries field, entry schema and optional declared count field.

    JSON numbers in an entry's `text_fields` are read as strings, exactly as written.
    """

    name: str
    entries_field: str
    entry_schema: str
    declared_field: str | None = None
    text_fields: tuple[str, ...] = ()

    @property
    def page_schema(self) -> str:
        """DDL schema of a page. Entries stay JSON strings so that a malformed one can't invalidate the rest."""
        declared_ddl = f", {self.declared_field} double" if self.declared_field else ""
        return f"{self.entries_field} array<string>{declared_ddl}"


STOCK_TEXT_FIELDS = ("article_no", "order_id", "description", "ean")
STOCK_QUANTITY_FIELDS = (
    "amount",
    "in_open",
    "in_picking",
    "in_parked",
    "in_partly_shipped",
    "open_po_stock",
)

STOCK = Feed(
    "stock",
    "articles",
    ", ".join(
        [
            *(f"{name} string" for name in STOCK_TEXT_FIELDS),
            *(f"{name} variant" for name in STOCK_QUANTITY_FIELDS),
        ]
    ),
    declared_field="total_articles",
    text_fields=STOCK_TEXT_FIELDS,
)

PRODUCTS = Feed(
    "products",
    "Data",
    """Id string, SKU string, Type string, IsDeactivated boolean, CostPrice string, Price string,
    Title array<struct<LanguageCode: string, Text: string>>,
    BillOfMaterial array<struct<ArticleId: string, SKU: string, Amount: string>>""",
)


def latest_fetch_first() -> list[Column]:
    """Return the sort order for deduplicating fetches of a page, latest first."""
    return [desc("fetched_at"), desc("fetch_id")]


def parse_pages(feed_pages: DataFrame, feed: Feed) -> DataFrame:
    """Parse the latest fetch of each page into an `unreadable` flag, its `entries` and the `declared` count."""
    fetches = feed_pages.filter(col("feed") == feed.name)
    latest_fetches = first_per_key(
        fetches, ["snapshot_date", "page_no"], latest_fetch_first()
    )
    body = (
        quote_numeric_fields("body", feed.text_fields) if feed.text_fields else "body"
    )
    page = when(is_json_object("body"), parse_json(body, feed.page_schema))
    declared_count = (
        col(f"page.{feed.declared_field}") if feed.declared_field else lit(None)
    )
    return with_column_no_pushdown(latest_fetches, "page", page).select(
        "snapshot_date",
        "page_no",
        isnull("page").alias("unreadable"),
        col(f"page.{feed.entries_field}").alias("entries"),
        zero_if_null(declared_count.try_cast("bigint")).alias("declared"),
    )


def validate_days(pages: DataFrame) -> DataFrame:
    """Compute daily validation counts from parsed pages.

    A day is accepted if it has entries and no page is unreadable or has fewer entries than declared.
    """
    return pages.groupBy("snapshot_date").agg(*_validation_aggregates())


class ValidatedPages(NamedTuple):
    """Parsed pages and their daily validation results, which are sorted by date."""

    pages: DataFrame
    checks: list[Row]

    @property
    def days(self) -> list[date]:
        """Snapshot dates that passed validation."""
        return [check.snapshot_date for check in self.checks if check.accepted]

    def on(self, days: Sequence[date]) -> DataFrame:
        """Return the pages for the given snapshot dates."""
        return self.pages.filter(col("snapshot_date").isin(list(days)))


def parse_and_validate_pages(feed_pages: DataFrame, feed: Feed) -> ValidatedPages:
    """Parse and validate a feed's pages, staging them so the snapshot doesn't parse them again."""
    pages = stage(parse_pages(feed_pages, feed))
    return ValidatedPages(pages, sorted(validate_days(pages).collect()))


def get_current_pages(feed_pages: DataFrame, feed: Feed) -> DataFrame:
    """Return the parsed pages of the latest accepted day. Older days are parsed only if the newest is rejected."""
    dates = feed_pages.filter(col("feed") == feed.name).select("snapshot_date")
    latest_days = [day for (day,) in dates.orderBy(desc("snapshot_date")).take(1)]
    pages = parse_pages(feed_pages.filter(col("snapshot_date").isin(latest_days)), feed)
    observation = Observation()
    pages = stage(pages.observe(observation, *_validation_aggregates()))
    if observation.get["accepted"]:
        return pages
    validated = parse_and_validate_pages(feed_pages, feed)
    return validated.on(validated.days[-1:])


def stock_snapshot(pages: DataFrame) -> DataFrame:
    """Flatten parsed stock pages to one row per article. The feed's order_id field holds the shop SKU."""
    return _explode_entries(pages, STOCK).select(
        "snapshot_date",
        "page_no",
        "entry_no",
        "article_no",
        col("order_id").alias("shop_sku"),
        "description",
        "ean",
        *[variant_to_integer(col(name)).alias(name) for name in STOCK_QUANTITY_FIELDS],
    )


def product_snapshot(pages: DataFrame) -> DataFrame:
    """Flatten parsed catalogue pages to one row per product, including its bill of materials."""

    def parse_component(entry: Column) -> Column:
        return struct(
            entry["ArticleId"].try_cast("bigint").alias("article_id"),
            entry["SKU"].alias("sku"),
            entry["Amount"].try_cast("double").alias("amount"),
        )

    german_titles = F.filter(
        "Title", lambda title: (title["LanguageCode"] == "DE") & (title["Text"] != "")
    )
    return _explode_entries(pages, PRODUCTS).select(
        "snapshot_date",
        "page_no",
        "entry_no",
        col("Id").try_cast("bigint").alias("article_id"),
        null_if_empty("SKU").alias("sku"),
        get(german_titles, 0)["Text"].alias("title_de"),
        col("Type").try_cast("bigint").alias("product_type"),
        coalesce("IsDeactivated", lit(False)).alias("is_deactivated"),
        col("CostPrice").try_cast(MONEY_TYPE).alias("cost_price"),
        col("Price").try_cast(MONEY_TYPE).alias("price"),
        coalesce(transform("BillOfMaterial", parse_component), array()).alias(
            "bill_of_material"
        ),
    )


def get_current_stock(feed_pages: DataFrame) -> DataFrame:
    """Return the stock snapshot of the latest accepted day, which excludes delisted articles."""
    return stock_snapshot(get_current_pages(feed_pages, STOCK))


def get_current_products(feed_pages: DataFrame) -> DataFrame:
    """Return the product snapshot of the latest accepted day."""
    return product_snapshot(get_current_pages(feed_pages, PRODUCTS))


def get_latest_snapshot(
    snapshots: DataFrame, latest_day: date | None = None
) -> DataFrame:
    """Filter a snapshot table to its latest day. Without `latest_day`, all days are scanned to find it."""
    return snapshots.filter(
        col("snapshot_date")
        == (latest_day or snapshots.agg(F.max("snapshot_date")).scalar())
    )


def _validation_aggregates() -> list[Column]:
    received_count = entry_count("entries")
    unreadable_count = count_if("unreadable")
    incomplete_count = count_if(received_count < col("declared"))
    return [
        count("*").alias("page_count"),
        unreadable_count.alias("unreadable_pages"),
        incomplete_count.alias("short_pages"),
        F.sum(received_count).alias("articles_received"),
        F.sum("declared").alias("articles_declared"),
        (
            (unreadable_count + incomplete_count == 0) & (F.sum(received_count) > 0)
        ).alias("accepted"),
    ]


def _explode_entries(pages: DataFrame, feed: Feed) -> DataFrame:
    """Explode parsed pages to one row per entry, with its position and parsed fields."""
    entries = pages.select(
        "snapshot_date", "page_no", posexplode("entries").alias("index", "entry")
    )
    parsed = with_column_no_pushdown(
        entries, "entry", parse_json("entry", feed.entry_schema)
    )
    return parsed.selectExpr(
        "snapshot_date", "page_no", "index + 1 AS entry_no", "entry.*"
    )
