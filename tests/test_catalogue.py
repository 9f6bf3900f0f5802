"""Tests for feeds, bills of materials, SKU resolution and the master data job. Malformed pages are synthetic."""

from collections import Counter
from datetime import date
from decimal import Decimal
from functools import cache
from pathlib import Path
from random import Random

import pytest

from backhaul.operators import bom, feeds, history, skus
from backhaul.plans.master_data import run_master_data
from backhaul.sources.tables import (
    FEED_PAGES,
    ITEMS,
    PACK_COMPONENTS,
    PRODUCT_SNAPSHOT,
    SKU_MAPPING,
    STOCK_SNAPSHOT,
)
from tests.builders import NOW, collect_by_key, make_df, item, page, product, rows

EDGES_SCHEMA = "parent_article_id bigint, child_article_id bigint, amount bigint"


def stock_page(day, *article_numbers, declared=None, **page_kwargs):
    articles = [
        {"article_no": number, "order_id": f"sku-{number}"}
        for number in article_numbers
    ]
    return page(
        "stock", day, {"total_articles": declared, "articles": articles}, **page_kwargs
    )


def make_catalogue(*products):
    return feeds.get_current_products(
        make_df(FEED_PAGES, page("products", 1, {"Data": products}))
    )


def test_day_is_accepted_only_if_latest_fetches_are_complete():
    pages = make_df(
        FEED_PAGES,
        page("stock", 1, '{"articles": [{"article_no": "1"}'),
        stock_page(1, "1", declared=1, fetch=2),
        stock_page(2, "1", declared=2),
        stock_page(2, "2", "3", "4", declared=1, page_no=2),
        stock_page(3, "1"),
        page("stock", 3, "<html>busy</html>", page_no=2),
        page("stock", 3, "[]", page_no=3),
        stock_page(4),
    )
    checks = feeds.validate_days(feeds.parse_pages(pages, feeds.STOCK))
    assert collect_by_key(
        checks,
        "day(snapshot_date)",
        "unreadable_pages",
        "short_pages",
        "articles_received",
        "accepted",
    ) == {
        1: (0, 0, 1, True),
        2: (0, 1, 4, False),
        3: (2, 0, 1, False),
        4: (0, 0, 0, False),
    }
    assert rows(feeds.get_current_pages(pages, feeds.STOCK), "snapshot_date") == [
        date(2026, 10, 1)
    ]
    assert feeds.get_current_pages(pages, feeds.PRODUCTS).isEmpty()


def test_stock_quantities_are_parsed_only_from_json_numbers():
    articles = [
        {"article_no": 41000, "amount": value} for value in (3, -2.9, "3", True, 1e30)
    ] + [None, "odd"]
    stock = feeds.get_current_stock(
        make_df(FEED_PAGES, page("stock", 1, {"articles": articles}))
    )
    assert list(collect_by_key(stock, "entry_no", "amount").values()) == [
        3,
        -2,
        None,
        None,
        None,
        None,
        None,
    ]
    assert rows(stock, "article_no") == ["41000"] * 5 + [None] * 2


def test_stock_string_fields_preserve_numeric_literals():
    article = {
        "article_no": -7,
        "order_id": 12345678.5,
        "ean": 4012345678901.0,
        "description": 'says "ean": 5',
    }
    stock = feeds.get_current_stock(
        make_df(FEED_PAGES, page("stock", 1, {"articles": [article]}))
    )
    assert rows(stock, "article_no", "shop_sku", "ean", "description") == [
        ("-7", "12345678.5", "4012345678901.0", 'says "ean": 5')
    ]


def test_product_parsing_applies_defaults():
    titles = [
        {"LanguageCode": code, "Text": text}
        for code, text in (("de", "a"), ("DE", ""), ("DE", "b"))
    ]
    products = make_catalogue(
        {"Id": 2**53 + 1, "SKU": "", "Title": titles, "Price": 2.675}, {}
    )
    assert rows(
        products,
        "article_id",
        "sku",
        "title_de",
        "is_deactivated",
        "price",
        "bill_of_material",
    ) == [
        (2**53 + 1, None, "b", False, Decimal("2.68"), []),
        (None, None, None, False, None, []),
    ]


def test_bom_edges_require_both_ids_and_an_amount():
    components = [
        (2, "a", 2.9),
        (2, "a", 0.5),
        (3, "", 1),
        (None, "b", 1),
        (4, "c", 0),
        (5, "d", None),
    ]
    products = make_catalogue(
        product(1, "set", *components, Type=2),
        product(None, "no id", (2, "a", 1), Type=2),
        product(6, "all dropped", (4, "c", 0), Type=2),
        product(7, "retired", Type=2, IsDeactivated=True),
    )
    edges = bom.build_bom_edges(products)
    assert rows(edges, "child_article_id", "child_sku", "amount") == [
        (2, "a", 0),
        (2, "a", 2),
        (3, None, 1),
    ]
    assert rows(bom.find_sets_without_bom(products, edges), "sku") == ["all dropped"]


def test_duplicate_sku_resolves_to_one_product():
    products = make_catalogue(
        product(1, "mix", (10, "a", 9), IsDeactivated=True),
        product(2, "mix", (10, "a", 1), (10, "a", 1), (11, "b", 3), (12, "c", 0.5)),
        product(3, "mix", (10, "a", 7)),
        product(4, "other", (10, "a", 2)),
    )
    components = bom.components_by_sku(
        bom.build_bom_edges(products), products, sku="mix"
    )
    assert rows(components) == [("mix", "a", 2, 2, 5), ("mix", "b", 2, 3, 5)]


def reference_bom_explosion(edges):
    children = {}
    for parent, child, amount in edges:
        if amount > 0:
            children.setdefault(parent, Counter())[child] += amount
    acyclic = set()
    while ready := {
        s
        for s in children.keys() - acyclic
        if children[s].keys() & children.keys() <= acyclic
    }:
        acyclic |= ready

    @cache
    def get_leaves(node):
        if node not in children:
            return {node: (1, 0)}
        leaves = {}
        for child, amount in children[node].items():
            for leaf, (units, depth) in get_leaves(child).items():
                total_units, max_depth = leaves.get(leaf, (0, 0))
                leaves[leaf] = (total_units + units * amount, max(max_depth, depth + 1))
        return leaves

    expanded = {
        (s, leaf, *stats, False)
        for s in acyclic
        for leaf, stats in get_leaves(s).items()
    }
    return expanded | {(s, None, None, None, True) for s in children.keys() - acyclic}


def test_explode_sets_matches_recursive_reference():
    rng = Random(3)
    random_edges = [
        (a, a + rng.randint(-1, 12), rng.randint(0, 3))
        for a in rng.choices(range(60), k=110)
    ]
    chain = [(a, a + 1, 1) for a in range(1000, 1100)] + [
        (a, a + 500, 2) for a in range(1000, 1100)
    ]
    cyclic_edges = [
        edge for a in range(2001, 2100) for edge in ((2000, a, 2**40), (a, 2000, 2**40))
    ]
    edges = random_edges + chain + cyclic_edges + [(3000, 2001, 1), (3000, 1100, 1)]
    assert Counter(rows(bom.explode_sets(make_df(EDGES_SCHEMA, *edges)))) == Counter(
        reference_bom_explosion(edges)
    )


def test_skus_resolve_by_exact_match_or_unique_integer_value():
    stock = make_df(
        "article_no string, ean string, shop_sku string, description string",
        *[
            ("030016", "e1"),
            ("07", "e2"),
            ("007", "e2"),
            ("twice", None),
            ("twice", "e3"),
            ("1.5", "e4"),
        ],
    )
    reported = [
        "30016",
        " +30016",
        "3001",
        "07",
        "07",
        "7",
        "twice",
        "x",
        "1",
        "",
        None,
    ]
    resolved = skus.resolve_skus(
        make_df(ITEMS, *[item("r", index, sku) for index, sku in enumerate(reported)]),
        stock,
    )
    assert rows(
        resolved,
        "sku_reported",
        "article_no",
        "match_method",
        "match_confidence",
        "is_ambiguous",
    ) == [
        (" +30016", "030016", "zero_padded", "high", False),
        ("07", "07", "exact", "medium", False),
        ("1", None, "kein_treffer", "medium", False),
        ("3001", None, "kein_treffer", "medium", False),
        ("30016", "030016", "zero_padded", "high", False),
        ("7", None, "mehrdeutig", "medium", True),
        ("twice", "twice", "exact", "high", False),
        ("twice", "twice", "exact", "medium", False),
        ("x", None, "kein_treffer", "medium", False),
    ]


def test_refresh_keeps_manual_mappings_over_new_matches():
    def make_mapping(sku, method):
        return {"sku_reported": sku, "match_method": method}

    existing = make_df(
        SKU_MAPPING,
        make_mapping("a", "manual"),
        make_mapping("a", "old"),
        make_mapping("b", None),
        *[make_mapping("c", None)] * 2,
    )
    items = make_df(ITEMS, item("r", 1, "a"), item("r", 2, "b"))
    stock = make_df(STOCK_SNAPSHOT, {"article_no": "a"}, {"article_no": "b"})
    assert rows(
        skus.refresh_mapping(existing, items, stock, NOW),
        "sku_reported",
        "match_method",
        "resolved_at",
    ) == [
        ("a", "manual", None),
        ("b", "exact", NOW),
        ("c", None, None),
        ("c", None, None),
    ]


def product_snapshot_row(day, article_id, **fields):
    return {
        "snapshot_date": date(2026, 10, day),
        "article_id": article_id,
        "is_deactivated": False,
        **fields,
    }


def test_history_periods_close_on_change_or_removal_but_not_on_missing_snapshot():
    prices = {
        1: {1: 5, 2: 5, 5: 6, 6: 5},
        2: {1: None, 5: None, 6: None},
        3: {2: 1, 5: 1},
    }
    snapshot_rows = [
        product_snapshot_row(day, key, price=price)
        for key, days in prices.items()
        for day, price in days.items()
    ]
    periods = history.build_product_history(make_df(PRODUCT_SNAPSHOT, *snapshot_rows))
    assert rows(
        periods, "article_id", "day(first_day)", "day(last_day)", "is_current"
    ) == [
        (1, 1, 2, False),
        (1, 5, 5, False),
        (1, 6, 6, True),
        (2, 1, 1, False),
        (2, 5, 6, True),
        (3, 2, 5, False),
    ]


def test_inventory_value_uses_catalogue_as_of_snapshot_date():
    stock_levels = [(1, 4), (3, 4), (3, -1), (3, None), (4, 4)]
    stock = make_df(
        STOCK_SNAPSHOT,
        *[
            product_snapshot_row(day, None, shop_sku="a", amount=amount)
            for day, amount in stock_levels
        ],
    )
    products = make_df(
        PRODUCT_SNAPSHOT,
        product_snapshot_row(2, 1, sku="a", cost_price=9, is_deactivated=True),
        product_snapshot_row(2, None, sku="a", cost_price=1),
        product_snapshot_row(2, 5, sku="a", cost_price=3),
        product_snapshot_row(4, 6, sku="b", cost_price=7),
    )
    inventory_value = history.compute_inventory_value(stock, products)
    assert collect_by_key(
        inventory_value, "day(snapshot_date)", "day(price_date)", "capital"
    ) == {
        1: (None, None),
        3: (2, 12),
        4: (4, None),
    }


@pytest.fixture
def first_feeds():
    sets = {"Data": [product(1, "set", (2, "unit", 3))]}
    return make_df(
        FEED_PAGES,
        stock_page(1, "07", "08"),
        stock_page(2, "07", "09"),
        page("products", 2, sets),
    )


def test_rerun_overwrites_its_day_and_rejected_day_keeps_existing_data(
    warehouse, first_feeds
):
    warehouse.append(ITEMS, make_df(ITEMS, item("r", 1, "7"), item("r", 2, "9")))
    warehouse.append(
        PACK_COMPONENTS,
        make_df(
            PACK_COMPONENTS, {"source": "manual"}, {"source": "catalog", "amount": 9}
        ),
    )
    run_master_data(warehouse, first_feeds, NOW)

    second_feeds = make_df(
        FEED_PAGES,
        stock_page(1, "x"),
        stock_page(2, "07"),
        page("products", 2, {"Data": []}),
    )
    counts = run_master_data(warehouse, second_feeds, NOW, day=date(2026, 10, 2)).counts

    assert rows(warehouse.read(STOCK_SNAPSHOT), "day(snapshot_date)", "article_no") == [
        (1, "07"),
        (1, "08"),
        (2, "07"),
    ]
    assert rows(warehouse.read(PACK_COMPONENTS), "source", "amount") == [
        ("catalog", 3),
        ("manual", None),
    ]
    assert collect_by_key(warehouse.read(SKU_MAPPING), "sku_reported", "shop_sku") == {
        "7": "sku-07",
        "9": None,
    }
    assert (counts["products"], counts["unresolved_rows"]) == (1, 1)
    assert counts["rejected_product_days"] == [date(2026, 10, 2)]


def test_dry_run_reports_feed_counts_without_writing(warehouse, first_feeds):
    counts = run_master_data(warehouse, first_feeds, NOW, dry_run=True).counts
    assert (counts["stock_rows"], counts["articles"], counts["edge_rows"]) == (4, 2, 1)
    assert not Path(warehouse.root).exists()
