"""Compare forms resent by the warehouse with the originally stored receipts and items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit

from backhaul.config import DEFAULTS, Settings
from backhaul.operators.forms import parse_forms
from backhaul.operators.intake import get_latest_receipts, newest_first
from backhaul.operators.relational import first_per_key, prefilter_by_keys
from backhaul.runtime import stage

HEADER_FIELDS = (
    "return_number",
    "sender_name",
    "reason_raw",
    "processed_by",
    "package_count",
    "summary_qty",
    "goods_received_date",
)
ITEM_FIELDS = (
    "description",
    "sku_reported",
    "storage_bin",
    "quantity",
    "condition_flag",
)


def diff_resent_forms(
    notices: DataFrame,
    receipts: DataFrame,
    items: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per field that differs between a stored receipt and its latest successfully opened notice.

    Both values are cast to strings. Header fields use item_index 0. An item present on only one side is
    compared against nulls.
    """
    latest_notices = first_per_key(
        notices.filter("outcome = 'ok'"), ["receipt_id"], newest_first()
    )
    resent_notices = latest_notices.join(
        receipts.select("receipt_id").distinct(), "receipt_id", "left_semi"
    )
    forms = stage(
        parse_forms(resent_notices, settings).select(
            "receipt_id", "message_id", *HEADER_FIELDS, "items"
        )
    )

    mailed_fields = _unpivot_fields(
        forms, forms.select("receipt_id", inline("items")), "mailed_value"
    )
    receipts, items = (
        prefilter_by_keys(df, forms, "receipt_id") for df in (receipts, items)
    )
    stored_fields = _unpivot_fields(
        get_latest_receipts(receipts), items, "stored_value"
    )
    return (
        stored_fields.join(mailed_fields, ["receipt_id", "item_index", "field"], "full")
        .filter("NOT stored_value <=> mailed_value")
        .join(forms.select("receipt_id", "message_id"), "receipt_id")
        .select(
            "receipt_id",
            "item_index",
            "field",
            "message_id",
            "stored_value",
            "mailed_value",
        )
    )


def _unpivot_fields(
    headers: DataFrame, items: DataFrame, value_column: str
) -> DataFrame:
    def unpivot_as_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        string_df = df.withColumns({name: col(name).cast("string") for name in columns})
        return string_df.unpivot(
            ["receipt_id", "item_index"], list(columns), "field", value_column
        )

    return unpivot_as_strings(
        headers.withColumn("item_index", lit(0)), HEADER_FIELDS
    ).union(unpivot_as_strings(items, ITEM_FIELDS))
