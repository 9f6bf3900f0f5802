"""Generate deliberately corrupted copies of the tables for fuzz testing.

Any non-key value may become null, blank, padded or negative, at any nesting depth, including inside JSON
documents. Duplicate rows receive identical mutations, so they remain duplicates.
"""

from __future__ import annotations

import base64
import json
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns of each table. These are not mutated, except for values inside JSON documents.
REQUIRED_COLUMNS = {
    "mail_messages": ("message_id", "thread_id", "payload"),
    "feed_pages": (
        "fetch_id",
        "feed",
        "snapshot_date",
        "page_no",
        "fetched_at",
        "body",
    ),
    "order_responses": ("response_id", "channel", "requested_name", "fetched_at"),
    "refund_quotes": ("quote_id", "channel", "order_gid", "fetched_at", "request"),
    "helpdesk_tickets": ("ticket_id", "fetched_at"),
    "helpdesk_messages": ("ticket_id", "turn", "sent_at"),
    "job_logs": ("log_id", "ts", "job_name", "run_id"),
    "conversations": ("conv_id",),
    "return_receipts": (
        "receipt_id",
        "ingested_at",
        "sender_lines",
        "source_message_id",
        "source_received_at",
    ),
    "return_receipt_items": ("receipt_id", "item_index", "ingested_at"),
    "return_cases": (
        "receipt_id",
        "channel",
        "status",
        "created_at",
        "updated_at",
        "updated_by",
    ),
    "return_actions": ("action_id", "receipt_id", "action_type", "executed_at"),
    "sku_mapping": ("sku_reported",),
    "reason_mapping": (
        "reason_normalized",
        "first_seen_at",
        "last_seen_at",
        "occurrence_count",
    ),
}

EDGE_CASE_STRINGS = (
    "",
    " \t",
    "\N{NO-BREAK SPACE}",
    "0",
    "+7",
    "1e2",
    "x:y\r\n:z",
    '"\\[',
    "\N{GRINNING FACE}_É",
    "#",
    "_02",
)


def write_fuzzed_copy(
    source_dir: Path, target_dir: Path, seed: int = 0, rate: float = 0.03
) -> None:
    """Copy each table from `source_dir` to `target_dir`, mutating values with probability `rate`."""
    for table_name, required_columns in REQUIRED_COLUMNS.items():
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = [
            _Fuzzer(f"{seed}{row}", rate).row(row, required_columns)
            for row in table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{table_name}.parquet",
        )


class _Fuzzer:
    def __init__(self, seed: str, rate: float) -> None:
        self.random, self.rate = Random(seed), rate

    def row(self, row: dict, required_columns: tuple[str, ...]) -> dict:
        return {
            name: self.inside(value) if name in required_columns else self.value(value)
            for name, value in row.items()
        }

    def value(self, value: object) -> object:
        if self.random.random() >= self.rate:
            return self.inside(value)
        return self.random.choice([None, self.random.choice(self.variants(value))])

    def inside(self, value: object) -> object:
        if isinstance(value, dict):
            return {name: self.value(field) for name, field in value.items()}
        if isinstance(value, list):
            return [self.value(entry) for entry in value]
        if isinstance(value, str):
            return self.document(value)
        return value

    def document(self, text: str) -> str:
        try:
            if text.startswith("{"):
                return json.dumps(self.inside(json.loads(text)))
            if text.startswith("eyJ"):
                workbook = self.inside(
                    json.loads(base64.b64decode(text, "-_", validate=True))
                )
                return base64.urlsafe_b64encode(json.dumps(workbook).encode()).decode()
        except ValueError:
            pass
        return text

    def variants(self, value: object) -> list:
        if isinstance(value, bool):
            return [not value]
        if isinstance(value, str):
            return [
                self.random.choice(EDGE_CASE_STRINGS),
                "",
                value.upper(),
                f"\N{EM SPACE}{value}\n",
            ]
        if isinstance(value, float):
            return [0.0, -value, value / 7]
        if isinstance(value, int):
            return [0, -value, value + 1]
        if isinstance(value, datetime):
            return [value.replace(hour=0, minute=0, second=0, microsecond=0)]
        if isinstance(value, list):
            return [[], value + value[:1], [None, *value], value[::-1]]
        return [None]
