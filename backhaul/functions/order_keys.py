"""Parse warehouse order references and build lookup keys for shop requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    sort_array,
    substring_index,
    when,
)

from backhaul import codes
from backhaul.config import ChannelRule
from backhaul.functions.text import null_if_empty


def classify_sales_channel(reference: Column, rules: Sequence[ChannelRule]) -> Column:
    """Return the channel of the first rule that fully matches an already stripped order reference."""
    channel = when(null_if_empty(reference).isNull(), codes.WAREHOUSE_CHANNEL)
    for rule in rules:
        channel = channel.when(
            reference.rlike(rf"(?is)\A(?:{rule.pattern})\z"), rule.channel
        )
    return channel.otherwise(codes.UNKNOWN_CHANNEL)


def normalize_reference(reference: Column | str) -> Column:
    """Strip leading "#" characters from an order reference; return null if the result is empty."""
    return null_if_empty(regexp_replace(reference, r"\A#+", ""))


def extract_shipment_number(reference: Column | str) -> Column:
    """Extract the shipment number from an order reference's _NN suffix, defaulting to 1."""
    return coalesce(
        null_if_empty(regexp_extract(reference, r"_(\d{2})\z", 1)).cast("int"), lit(1)
    )


def order_name(normalized_reference: Column | str, prefix: str) -> Column:
    """Build the shop's order name from a normalized order reference."""
    return concat(lit(prefix), substring_index(normalized_reference, "_", 1))


def format_request_entry(line_gid: Column | str, quantity: Column) -> Column:
    """Format a refund request line as "line:quantity"; return null if either value is null."""
    return concat(line_gid, lit(":"), quantity.cast("string"))


def request_key(entries: Column | str) -> Column:
    """Build a refund request key that is independent of entry order. Null entries are ignored."""
    return array_join(sort_array(entries), ",")
