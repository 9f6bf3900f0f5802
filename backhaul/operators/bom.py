"""Bills of materials (BOMs): resolve product sets to their component articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode_outer,
    isnotnull,
    lit,
    struct,
    try_sum,
    when,
)

from backhaul.functions.numbers import truncate
from backhaul.functions.text import null_if_empty
from backhaul.operators.relational import first_per_key, lookup_join
from backhaul.runtime import materialize, stage

CATALOG_SOURCE = "catalog"
SET_TYPE = 2

# Maximum row count at which a partially expanded set is still inlined into its parents.
_INLINE_EARLY_ROWS = 64


def build_bom_edges(products: DataFrame) -> DataFrame:
    """Build one edge per component in a daily product snapshot, keyed by article id as SKUs aren't unique."""
    components = products.filter("article_id IS NOT NULL").select(
        "article_id", "sku", explode_outer("bill_of_material").alias("part")
    )
    return components.filter("part.article_id IS NOT NULL AND part.amount != 0").select(
        col("article_id").alias("parent_article_id"),
        col("sku").alias("parent_sku"),
        col("part.article_id").alias("child_article_id"),
        null_if_empty("part.sku").alias("child_sku"),
        truncate(col("part.amount")).alias("amount"),
        lit(CATALOG_SOURCE).alias("source"),
    )


def components_by_sku(
    edges: DataFrame, products: DataFrame, sku: str | None = None
) -> DataFrame:
    """Return the components of every set, or only of `sku`, with each set's total units_per_pack.

    If several products share a SKU, prefer active products, then the lowest article id.
    """
    valid_edges = edges.filter(
        "amount > 0 AND parent_sku IS NOT NULL AND child_sku IS NOT NULL"
    )
    if sku is not None:
        valid_edges = valid_edges.filter(col("parent_sku") == sku)
    parent_keys = ["parent_sku", "parent_article_id"]
    active_flags = products.groupBy(col("article_id").alias("parent_article_id")).agg(
        bool_or(~col("is_deactivated")).alias("active")
    )
    pack_sizes = valid_edges.groupBy(*parent_keys).agg(
        F.sum("amount").alias("units_per_pack")
    )
    sort_order = [coalesce("active", lit(False)).desc(), "parent_article_id"]
    parents = first_per_key(
        pack_sizes.join(active_flags, "parent_article_id", "left"),
        ["parent_sku"],
        sort_order,
    )
    amounts = valid_edges.groupBy(*parent_keys, "child_sku").agg(
        F.sum("amount").alias("amount")
    )
    return lookup_join(amounts, parents, parent_keys, "inner").select(
        "parent_sku", "child_sku", "parent_article_id", "amount", "units_per_pack"
    )


def find_sets_without_bom(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Find active sets with no BOM edges. Returns of their components can't be allocated."""
    active_sets = products.filter(
        f"product_type = {SET_TYPE} AND NOT is_deactivated AND article_id IS NOT NULL"
    )
    parent_ids = edges.select(col("parent_article_id").alias("article_id")).distinct()
    return lookup_join(active_sets, parent_ids, ["article_id"], "left_anti").select(
        "article_id", "sku", "title_de"
    )


def explode_sets(edges: DataFrame) -> DataFrame:
    """Expand nested sets to leaf articles, with units summed over all paths and the maximum depth.

    A set that can reach a cycle yields a single row with is_cyclic set and null leaf, units and depth.

    Each iteration replaces child sets with their current expansion. Partially expanded children are also
    inlined while they are small, which halves the remaining depth of long chains while avoiding row explosion
    from high-degree nodes in a cycle. Each iteration fully expands at least one set until only cycles remain.
    """
    direct_edges = materialize(
        edges.filter("amount > 0")
        .groupBy(
            col("parent_article_id").alias("set_id"),
            col("child_article_id").alias("part_id"),
        )
        .agg(try_sum("amount").alias("units"), lit(1).alias("depth"))
    )
    set_flags = direct_edges.select(
        col("set_id").alias("part_id"), lit(True).alias("is_set")
    ).distinct()
    contents = stage(
        lookup_join(direct_edges, set_flags, ["part_id"]).fillna({"is_set": False})
    )

    previous_count = None
    while True:
        nested_sets = _find_nested_sets(contents)
        nested_count, max_size = nested_sets.agg(count("*"), F.max("size")).first()
        if nested_count in (0, previous_count):
            break
        inlinable = contents
        if max_size > _INLINE_EARLY_ROWS:
            inlinable = lookup_join(
                contents,
                nested_sets.filter(col("size") > _INLINE_EARLY_ROWS),
                ["set_id"],
                "left_anti",
            )
        previous_count = nested_count
        contents = stage(_inline_child_sets(contents, inlinable))

    cyclic_sets = nested_sets.select("set_id")
    leaves = lookup_join(contents, cyclic_sets, ["set_id"], "left_anti").withColumn(
        "is_cyclic", lit(False)
    )
    return leaves.unionByName(
        cyclic_sets.withColumn("is_cyclic", lit(True)), allowMissingColumns=True
    ).selectExpr(
        "set_id AS set_article_id",
        "part_id AS leaf_article_id",
        "units",
        "depth",
        "is_cyclic",
    )


def _find_nested_sets(contents: DataFrame) -> DataFrame:
    """Return the sets that still contain another set, with their row counts."""
    sizes = contents.groupBy("set_id").agg(
        count("*").alias("size"), bool_or("is_set").alias("unfinished")
    )
    return sizes.filter("unfinished")


def _inline_child_sets(contents: DataFrame, inlinable: DataFrame) -> DataFrame:
    """Replace each inlinable child set with its components. Units become null on 64-bit overflow."""
    children = inlinable.select(
        col("set_id").alias("part_id"),
        struct("part_id", "units", "depth", "is_set").alias("inner"),
    )
    return (
        lookup_join(contents, children, ["part_id"])
        .selectExpr(
            "set_id",
            "coalesce(inner.part_id, part_id) AS part_id",
            "coalesce(inner.is_set, is_set) AS is_set",
            "if(inner IS NULL, units, try_multiply(units, inner.units)) AS units",
            "try_add(depth, coalesce(inner.depth, 0)) AS depth",
        )
        .groupBy("set_id", "part_id", "is_set")
        .agg(
            when(bool_and(isnotnull("units")), try_sum("units")).alias("units"),
            F.max("depth").alias("depth"),
        )
    )
