"""Test data builders. All names, addresses, emails and orders are synthetic."""

from __future__ import annotations

import base64
import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backhaul.sources.tables import Table

NOW = datetime(2026, 11, 1, tzinfo=UTC)


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def make_df(table: Table | str, *records: dict | tuple) -> DataFrame:
    """Create a DataFrame using a table's schema or a DDL string. Omitted fields default to null."""
    schema = table.schema if isinstance(table, Table) else StructType.fromDDL(table)
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def rows(df: DataFrame, *columns: str) -> list:
    """Collect the given expressions as sorted tuples, or as plain values for a single column."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    records = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        records, key=lambda row: [(value is None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    records = rows(df, key, *columns)
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else row[1:] for row in records
    }
    assert len(values_by_key) == len(records), f"{key} is not unique"
    return values_by_key


def list_data_files(directory: str | Path) -> set[Path]:
    return {path for path in Path(directory).rglob("part-*") if path.is_file()}


def cell(value: object) -> dict | None:
    if value is None or isinstance(value, dict):
        return value
    return (
        {"kind": "text", "text": value}
        if isinstance(value, str)
        else {"kind": "number", "number": value}
    )


def date_cell(days: float) -> dict:
    return {"kind": "date", "number": days}


def workbook(items: list[tuple] = (), date_mode: int = 0, **cells: object) -> bytes:
    """Build a serialized return form from item rows and cell values, such as B7="Widerruf"."""
    sheet = [[None] * 8 for _ in range(15)] + [
        [cell(value) for value in item] for item in items
    ]
    for address, value in cells.items():
        sheet[int(address[1:]) - 1][ord(address[0]) - ord("A")] = cell(value)
    return json.dumps({"date_mode": date_mode, "sheets": [sheet]}).encode()


def encode_base64(content: bytes) -> str:
    return base64.urlsafe_b64encode(content).decode()


def file_part(name: str, content: bytes) -> dict:
    return {"filename": name, "body": {"data": encode_base64(content)}}


def message(
    message_id: str,
    *parts: dict | None,
    at: datetime = NOW,
    headers: list[tuple[str, str]] | None = None,
    attachments: list[tuple[str, str | None]] = (),
) -> dict:
    headers = headers or [
        ("From", "Depot <notices@depot.example>"),
        ("Subject", "Return booked: 1"),
    ]
    payload = {
        "headers": [{"name": name, "value": value} for name, value in headers],
        "parts": list(parts),
    }
    return {
        "message_id": message_id,
        "thread_id": "t",
        "internal_date": str(int(at.timestamp() * 1000)),
        "payload": json.dumps(payload),
        "attachments": [
            {"attachment_id": attachment_id, "data": data}
            for attachment_id, data in attachments
        ],
    }


def notice(
    message_id: str,
    stem: str,
    items: list[tuple] = (),
    at: datetime = NOW,
    **cells: object,
) -> dict:
    return message(
        message_id, file_part(f"{stem}.xls", workbook(items, **cells)), at=at
    )


def case(receipt_id: str, **fields: object) -> dict:
    defaults = {
        "channel": "shop_a",
        "status": "offen",
        "created_at": ago(days=9),
        "updated_at": ago(days=9),
    }
    return {"receipt_id": receipt_id, "updated_by": "staff", **defaults, **fields}


def receipt(receipt_id: str, **fields: object) -> dict:
    return {"receipt_id": receipt_id, "ingested_at": ago(days=9), **fields}


def item(
    receipt_id: str,
    index: int,
    sku: str | None,
    quantity: int | None = 1,
    **fields: object,
) -> dict:
    base_fields = {
        "receipt_id": receipt_id,
        "item_index": index,
        "sku_reported": sku,
        "quantity": quantity,
    }
    return {**base_fields, "ingested_at": ago(days=9), **fields}


def page(feed: str, day: int, body: object, page_no: int = 1, fetch: int = 1) -> dict:
    return {
        "fetch_id": day * 10_000 + page_no * 100 + fetch,
        "feed": feed,
        "snapshot_date": date(2026, 10, day),
        "page_no": page_no,
        "fetched_at": datetime(2026, 10, day, fetch, tzinfo=UTC),
        "body": body if isinstance(body, str) else json.dumps(body),
    }


def product(
    article_id: int | None, sku: str, *components: tuple, **fields: object
) -> dict:
    bom = [
        {"ArticleId": child_id, "SKU": child_sku, "Amount": amount}
        for child_id, child_sku, amount in components
    ]
    return {"Id": article_id, "SKU": sku, "BillOfMaterial": bom, **fields}


def money(amount: str | None) -> dict:
    return {"shopMoney": {"amount": amount}}


def shop_line(gid: str, total: str | None, *discounts: str, **fields: object) -> dict:
    allocations = [{"allocatedAmountSet": money(discount)} for discount in discounts]
    return {
        "id": gid,
        "discountedTotalSet": money(total),
        "discountAllocations": allocations,
        **fields,
    }


def shop_order(name: str, *lines: dict, **fields: object) -> dict:
    return {
        "id": f"order{name}",
        "name": name,
        "lineItems": {"edges": [{"node": line} for line in lines]},
        **fields,
    }


def response(
    response_id: int, name: str, *orders: dict | None, error: str | None = None
) -> dict:
    return {
        "response_id": response_id,
        "channel": "shop_a",
        "requested_name": name,
        "fetched_at": ago(days=1) + timedelta(minutes=response_id),
        "fetch_error": error,
        "body": {"orders": {"edges": [{"node": order} for order in orders]}},
    }


def quote(
    order_gid: str,
    lines: dict[str, int],
    amount: str | None = None,
    maximum: str = "500",
    error: str | None = None,
) -> dict:
    suggested_refund = (
        None
        if amount is None
        else {"amountSet": money(amount), "maximumRefundableSet": money(maximum)}
    )
    return {
        "quote_id": 1,
        "channel": "shop_a",
        "order_gid": order_gid,
        "fetched_at": ago(hours=1),
        "request": [
            {"lineItemId": gid, "quantity": quantity} for gid, quantity in lines.items()
        ],
        "errors": error and [{"message": error}],
        "body": {"order": {"suggestedRefund": suggested_refund}},
    }


def ticket(
    ticket_id: int,
    status_code: int = 2,
    updated_at: datetime | None = NOW,
    **fields: object,
) -> dict:
    base_fields = {
        "ticket_id": ticket_id,
        "status_code": status_code,
        "updated_at": updated_at,
    }
    return {
        **base_fields,
        "email": "kim@example.org",
        "fetched_at": updated_at or NOW,
        **fields,
    }


STATUS_FIELDS = page(
    "ticket_fields",
    31,
    [{"name": "status", "choices": {"2": ["Open", "x"], "4": "Resolved"}}],
)


def sent_mail(receipt_id: str, success: bool | None = True) -> dict:
    base_fields = {
        "action_id": f"mail-{receipt_id}",
        "receipt_id": receipt_id,
        "success": success,
    }
    return {**base_fields, "action_type": "email_gesendet", "executed_at": ago(days=2)}
