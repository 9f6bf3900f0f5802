"""Customer identity resolution: group cases linked by shared emails, accounts or tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    get,
    lit,
)

from backhaul.functions.numbers import MONEY_TOTAL_TYPE, zero_if_null
from backhaul.functions.text import normalize_email, null_if_empty
from backhaul.operators.graph import connected_components
from backhaul.operators.relational import lookup_join
from backhaul.runtime import materialize


def group_linked_cases(cases: DataFrame) -> DataFrame:
    """Group transitively linked cases, returning group_id, group_cases and group_proposed for each case.

    To avoid pairwise comparisons, each case is represented by its first identifier (its anchor), and only
    identifiers that occur with multiple anchors add edges. This keeps the graph far smaller than the table:
    even an email shared by a third of all cases is a single node.
    """
    identifiers = array(
        concat(lit("email:"), normalize_email("customer_email")),
        concat(lit("account:"), null_if_empty("order_snapshot.customer_gid")),
        concat(lit("ticket:"), col("ticket_id").cast("string")),
    )
    anchor = coalesce(get("identifiers", 0), concat(lit("case:"), "receipt_id"))
    keyed_cases = cases.withColumn(
        "identifiers", array_compact(identifiers)
    ).withColumn("anchor", anchor)

    links = keyed_cases.select(
        explode_outer("identifiers").alias("identifier"), "anchor"
    )
    bounds = links.groupBy("identifier").agg(
        F.min("anchor").alias("hub"), F.max("anchor").alias("last")
    )
    edges = lookup_join(
        links, bounds.filter("hub != last"), ["identifier"], "inner"
    ).selectExpr("anchor AS a", "hub AS b")

    components = connected_components(edges).withColumnRenamed("node", "anchor")
    members = materialize(
        lookup_join(keyed_cases, components, ["anchor"]).selectExpr(
            "receipt_id", "proposed_refund", "coalesce(component, anchor) AS component"
        )
    )
    groups = members.groupBy("component").agg(
        F.min("receipt_id").alias("group_id"),
        count("*").alias("group_cases"),
        F.sum(zero_if_null("proposed_refund"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("group_proposed"),
    )
    return lookup_join(members, groups, ["component"]).select(
        "receipt_id", "group_id", "group_cases", "group_proposed"
    )
