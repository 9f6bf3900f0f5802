"""Table definitions with explicit schemas and partitioning. Schemas are never inferred from files.

Files written before a column or nested field was added are still readable; the missing field reads as null.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from backhaul.functions.numbers import MONEY_TYPE, MONEY_TOTAL_TYPE
from backhaul.functions.times import utc_month


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column and, if it is not in the schema, the expression that derives it.

    If `bucket_key` is set, each derived partition is further split into hash buckets on that column.
    """

    column: str
    derive: Callable[[], Column] | None = None
    bucket_key: str | None = None


@dataclass(frozen=True)
class Table:
    """A Parquet table stored as `name`.parquet.

    Rows of an append-only table are immutable, except for its `correctable` columns. Files are sorted by
    `lookup_key` and have a Bloom filter on it, so point lookups skip nearly all files. Each column in
    `other_keys` also has a Bloom filter.
    """

    name: str
    ddl: str
    partitioning: Partitioning | None = None
    append_only: bool = False
    lookup_key: str | None = None
    other_keys: tuple[str, ...] = ()
    correctable: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def path(self, root_dir: str) -> str:
        return f"{str(root_dir).rstrip('/')}/{self.name}.parquet"

    def scan(self, spark: SparkSession, root_dir: str) -> DataFrame:
        """Read the table from `root_dir`, including the partition column if the files are partitioned."""
        return spark.read.schema(self.ddl).parquet(self.path(root_dir))

    def read(self, spark: SparkSession, root_dir: str) -> DataFrame:
        """Read the table from `root_dir`, returning exactly the columns in its schema."""
        df = self.scan(spark, root_dir)
        return (
            df.drop(self.partitioning.column)
            if self.partitioning and self.partitioning.derive
            else df
        )


def _partition_by_month(
    column: str, of: str, bucket_key: str | None = None
) -> Partitioning:
    return Partitioning(column, lambda: utc_month(of), bucket_key)


# With a single constant partition, dynamic partition overwrite replaces a table only after the new data is
# fully written, whereas a static overwrite would delete the old data first.
SINGLE_PARTITION_VALUE = "current"
SINGLE_PARTITION = Partitioning("edition", lambda: lit(SINGLE_PARTITION_VALUE))

# Landing tables: raw responses from the mailbox, feeds, shops, helpdesk and job platform.

MAIL_MESSAGES = Table(
    "mail_messages",
    """message_id string, thread_id string, internal_date string, payload string,
    attachments array<struct<attachment_id: string, data: string>>""",
)

FEED_PAGES = Table(
    "feed_pages",
    "fetch_id bigint, feed string, snapshot_date date, page_no bigint, fetched_at timestamp, body string",
)

_MONEY_SET_SCHEMA = "struct<shopMoney: struct<amount: string, currencyCode: string>>"

_ADDRESS_SCHEMA = "struct<name: string, address1: string, address2: string, zip: string, city: string, countryCodeV2: string>"

_SHOP_LINE_SCHEMA = f"""struct<
    id: string, sku: string, title: string, quantity: bigint, currentQuantity: bigint, refundableQuantity: bigint,
    originalUnitPriceSet: {_MONEY_SET_SCHEMA}, discountedTotalSet: {_MONEY_SET_SCHEMA},
    discountAllocations: array<struct<allocatedAmountSet: {_MONEY_SET_SCHEMA}>>,
    taxLines: array<struct<rate: double, ratePercentage: double, priceSet: {_MONEY_SET_SCHEMA}>>>"""

_SHOP_ORDER_SCHEMA = f"""struct<
    id: string, name: string, createdAt: timestamp, email: string,
    displayFinancialStatus: string, displayFulfillmentStatus: string,
    currentTotalPriceSet: {_MONEY_SET_SCHEMA}, totalPriceSet: {_MONEY_SET_SCHEMA}, currentSubtotalPriceSet: {_MONEY_SET_SCHEMA},
    totalShippingPriceSet: {_MONEY_SET_SCHEMA}, totalDiscountsSet: {_MONEY_SET_SCHEMA}, totalRefundedSet: {_MONEY_SET_SCHEMA},
    customer: struct<
        id: string, firstName: string, lastName: string, defaultEmailAddress: struct<emailAddress: string>>,
    shippingAddress: {_ADDRESS_SCHEMA},
    fulfillments: array<struct<
        id: string, displayStatus: string, createdAt: timestamp,
        trackingInfo: array<struct<company: string, number: string, url: string>>>>,
    lineItems: struct<edges: array<struct<node: {_SHOP_LINE_SCHEMA}>>>>"""

ORDER_RESPONSES = Table(
    "order_responses",
    f"""response_id bigint, channel string, requested_name string, fetched_at timestamp, fetch_error string,
    body struct<orders: struct<edges: array<struct<node: {_SHOP_ORDER_SCHEMA}>>>>""",
)

REFUND_QUOTES = Table(
    "refund_quotes",
    f"""quote_id bigint, channel string, order_gid string, fetched_at timestamp,
    request array<struct<lineItemId: string, quantity: bigint>>, errors array<struct<message: string>>,
    body struct<order: struct<suggestedRefund: struct<
        amountSet: {_MONEY_SET_SCHEMA}, subtotalSet: {_MONEY_SET_SCHEMA},
        totalTaxSet: {_MONEY_SET_SCHEMA}, maximumRefundableSet: {_MONEY_SET_SCHEMA}>>>""",
)

HELPDESK_TICKETS = Table(
    "helpdesk_tickets",
    """ticket_id bigint, email string, subject string, ticket_type string, status_code int,
    created_at timestamp, updated_at timestamp, fetched_at timestamp""",
)

HELPDESK_MESSAGES = Table(
    "helpdesk_messages",
    "ticket_id bigint, turn bigint, role string, text string, sent_at timestamp",
)

CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

JOB_LOGS = Table(
    "job_logs",
    """log_id bigint, ts timestamp, resource_type string, job_name string, run_id string,
    severity string, message string""",
)

# Returns data, maintained by the jobs and by customer service staff.

RECEIPTS = Table(
    "return_receipts",
    """receipt_id string, source_system string, source_file string, return_number string,
    sender_name string, sender_lines array<string>, country_code string, postal_code string, city string,
    reported_at timestamp, reason_raw string, reason_tokens array<string>, reason_note string,
    order_reference_raw string, package_count bigint, processed_by string,
    summary_qty bigint, items_qty_sum bigint, qty_check_ok boolean, layout_version string, cells_json string,
    source_message_id string, source_received_at timestamp, ingested_at timestamp, goods_received_date date""",
    Partitioning("goods_received_date"),
    append_only=True,
    lookup_key="receipt_id",
    correctable=("summary_qty", "items_qty_sum", "qty_check_ok", "layout_version"),
)

ITEMS = Table(
    "return_receipt_items",
    """receipt_id string, item_index bigint, description string, sku_reported string, storage_bin string,
    quantity bigint, condition_flag string, ingested_at timestamp""",
    _partition_by_month("ingested_month", of="ingested_at"),
    lookup_key="receipt_id",
)

_ORDER_SNAPSHOT_SCHEMA = f"""struct<
    customer_gid: string, first_name: string, last_name: string, buyer_differs: boolean,
    shipping_address: {_ADDRESS_SCHEMA}, financial_status: string, fulfillment_status: string,
    current_total: {MONEY_TYPE}, original_total: {MONEY_TYPE}, current_subtotal: {MONEY_TYPE},
    shipping: {MONEY_TYPE}, discounts: {MONEY_TYPE}, refunded: {MONEY_TYPE},
    lines: array<struct<
        line_gid: string, sku: string, title: string,
        quantity: bigint, current_quantity: bigint, refundable_quantity: bigint,
        unit_price: {MONEY_TYPE}, line_total: {MONEY_TYPE}, discount: {MONEY_TYPE}, estimated_value: {MONEY_TYPE},
        discount_counted_twice: boolean, taxes: array<struct<percent: double, amount: {MONEY_TYPE}>>>>,
    shipments: array<struct<
        fulfillment_no: int, tracking_no: int, carrier: string, tracking_number: string, tracking_url: string,
        shipment_status: string, shipped_at: timestamp>>,
    comparison: struct<
        outcome: string, own_sum: {MONEY_TYPE}, quoted_amount: {MONEY_TYPE}, quoted_subtotal: {MONEY_TYPE},
        quoted_tax: {MONEY_TYPE}, maximum: {MONEY_TYPE}, difference: {MONEY_TYPE}, error: string>>"""

_TICKET_SNAPSHOT_SCHEMA = """struct<
    selection_reason: string, ticket_type: string, subject: string, tickets_found: bigint,
    searched_from: date, searched_email: string, searched_reference: string,
    candidates: array<struct<
        ticket_id: bigint, subject: string, ticket_type: string, status_code: int, label: string,
        created_at: timestamp, updated_at: timestamp, url: string, chosen: boolean>>>"""

_REFUND_OPTIONS_SCHEMA = f"""struct<
    pro_rata: {MONEY_TYPE}, full_amount: {MONEY_TYPE}, maximum: {MONEY_TYPE}, status: string, source: string, note: string,
    whole_packs: struct<line_count: bigint, amount: {MONEY_TYPE}>,
    opened_pack: struct<
        line_sku: string, units: bigint, units_per_pack: bigint, pack_amount: {MONEY_TYPE},
        expected_pack_value: {MONEY_TYPE}, refunded_before: boolean, pack_share: decimal(18,4), amount: {MONEY_TYPE}>>"""

CASES = Table(
    "return_cases",
    f"""receipt_id string, case_type string, channel string, order_reference string, enrichment_status string,
    internal_note string, received_units bigint, quantity_match string, assignee string,
    status string, resolution string, created_at timestamp, updated_at timestamp, updated_by string,
    closed_at timestamp, waiting_since timestamp,
    order_gid string, order_name string, order_created_at timestamp, customer_email string,
    order_total_net {MONEY_TYPE}, order_snapshot {_ORDER_SNAPSHOT_SCHEMA}, enriched_at timestamp,
    order_version struct<fetched_at: timestamp, response_id: bigint>, follows_responses boolean,
    ticket_id bigint, ticket_status string, ticket_updated_at timestamp, ticket_snapshot {_TICKET_SNAPSHOT_SCHEMA},
    ticket_version struct<updated_at: timestamp, fetched_at: timestamp>,
    proposed_refund {MONEY_TYPE}, refund_options {_REFUND_OPTIONS_SCHEMA}""",
    _partition_by_month("created_month", of="created_at", bucket_key="receipt_id"),
    lookup_key="receipt_id",
    other_keys=("ticket_id",),
)

ACTIONS = Table(
    "return_actions",
    """action_id string, receipt_id string, action_type string, request_payload string, external_id string,
    success boolean, executed_by string, executed_at timestamp""",
    _partition_by_month("executed_month", of="executed_at"),
    append_only=True,
    lookup_key="action_id",
    other_keys=("receipt_id",),
)

REASON_MAPPING = Table(
    "reason_mapping",
    """reason_normalized string, cause_category string, condition_hint string,
    first_seen_at timestamp, last_seen_at timestamp, occurrence_count bigint, reviewed boolean""",
    SINGLE_PARTITION,
)

REJECTED_NOTICES = Table(
    "rejected_notices",
    "message_id string, received_at timestamp, stage string, error string, rejected_at timestamp",
    _partition_by_month("rejected_month", of="rejected_at"),
    lookup_key="message_id",
)

SETTLED_MESSAGES = Table(
    "settled_messages",
    "message_id string, outcome string, receipt_id string, settled_at timestamp",
    _partition_by_month("settled_month", of="settled_at"),
    append_only=True,
    lookup_key="message_id",
)

REASON_COUNTS = Table(
    "reason_counts",
    "token string, day date, occurrence_count bigint, first_seen_at timestamp, last_seen_at timestamp",
    SINGLE_PARTITION,
)

# Master data.

STOCK_SNAPSHOT = Table(
    "stock_snapshot",
    """page_no bigint, entry_no int, article_no string, shop_sku string, description string, ean string,
    amount bigint, in_open bigint, in_picking bigint, in_parked bigint, in_partly_shipped bigint,
    open_po_stock bigint, snapshot_date date""",
    Partitioning("snapshot_date"),
)

PRODUCT_SNAPSHOT = Table(
    "product_snapshot",
    f"""page_no bigint, entry_no int, article_id bigint, sku string, title_de string, product_type bigint,
    is_deactivated boolean, cost_price {MONEY_TYPE}, price {MONEY_TYPE},
    bill_of_material array<struct<article_id: bigint, sku: string, amount: double>>, snapshot_date date""",
    Partitioning("snapshot_date"),
)

PACK_COMPONENTS = Table(
    "pack_components",
    """parent_article_id bigint, parent_sku string, child_article_id bigint, child_sku string, amount bigint,
    synced_at timestamp, source string""",
    Partitioning("source"),
)

SKU_MAPPING = Table(
    "sku_mapping",
    """sku_reported string, article_no string, shop_sku string, ean string, product_name string,
    match_method string, match_confidence string, is_ambiguous boolean, resolved_at timestamp""",
    SINGLE_PARTITION,
)

# Rebuilt by every refund run.

ITEM_ALLOCATION = Table(
    "item_allocation",
    f"""receipt_id string, item_index bigint, received_units bigint, shop_sku string, line_gid string,
    line_sku string, ordered_quantity bigint, refundable_quantity bigint, line_value {MONEY_TYPE},
    capacity bigint, units_per_pack bigint, units bigint, kind string""",
    SINGLE_PARTITION,
)

CASE_ALLOCATION = Table(
    "case_allocation",
    """receipt_id string, item_count bigint, matched_items bigint, received_units bigint,
    refundable_units bigint, partial_items bigint, verdict string""",
    SINGLE_PARTITION,
)

OPEN_QUOTE_REQUESTS = Table(
    "open_quote_requests",
    """receipt_id string, request_kind string, channel string, order_gid string, request_key string,
    line_count bigint, last_error string""",
    SINGLE_PARTITION,
)

MANUAL_REFUND_REVIEWS = Table(
    "manual_refund_reviews",
    "receipt_id string, channel string, order_gid string, opened_packs bigint",
    SINGLE_PARTITION,
)

# Extracted from ticket messages.

SUGGESTED_RESOLUTIONS = Table(
    "suggested_resolutions",
    f"""receipt_id string, ticket_id bigint, link string, suggested_resolution string, agreed_amount {MONEY_TYPE},
    evidence string, difference {MONEY_TOTAL_TYPE}, over_maximum boolean""",
    SINGLE_PARTITION,
)

DIALOGUE_TURNS = Table(
    "dialogue_turns",
    "ticket_id bigint, turn bigint, role string, sent_at timestamp",
    _partition_by_month("sent_month", of="sent_at"),
    append_only=True,
    lookup_key="ticket_id",
)

# Derived from the cases table and refreshed incrementally by partition.

SOURCE_VERSIONS = Table(
    "source_versions",
    "source_partition string, version bigint, derived_table string",
    Partitioning("derived_table"),
)

ASSIGNEE_COUNTS = Table(
    "assignee_counts",
    "assignee string, case_count bigint, open_count bigint, case_partition string",
    SINGLE_PARTITION,
)

CUSTOMER_REPLIES = Table(
    "customer_replies",
    """receipt_id string, ticket_id bigint, last_agent_at timestamp, last_customer_at timestamp,
    unanswered bigint, unanswered_since timestamp, replied boolean, contacted_at timestamp, case_partition string""",
    Partitioning("case_partition"),
    lookup_key="ticket_id",
)

# Loaded from directories of files.

WORKBOOK_GRIDS = Table(
    "workbook_grids",
    """file_name string, size_bytes bigint, date_mode int, sheet_count int,
    grid array<array<struct<kind: string, text: string, number: double>>>""",
    SINGLE_PARTITION,
)

REJECTED_WORKBOOKS = Table(
    "rejected_workbooks",
    "file_name string, size_bytes bigint, error string",
    SINGLE_PARTITION,
)

SHOP_ORDERS = Table(
    "shop_orders",
    f"""response_id bigint, edge_no int, channel string, requested_name string, fetched_at timestamp,
    order_gid string, order_name string, order_created_at timestamp, current_total {MONEY_TYPE}, line_count bigint,
    document {_SHOP_ORDER_SCHEMA}""",
    SINGLE_PARTITION,
)

REJECTED_ORDER_LINES = Table(
    "rejected_order_lines", "file_name string, corrupt_line string", SINGLE_PARTITION
)

# Alerting.

JOB_FAILURES = Table(
    "job_failures",
    "log_id bigint, job_name string, ts timestamp",
    _partition_by_month("month", of="ts"),
)

FAILURE_WINDOWS = Table(
    "job_failure_windows",
    """job_name string, window_start timestamp, window_end timestamp, failures bigint,
    first_failure_at timestamp, last_failure_at timestamp""",
    _partition_by_month("month", of="window_start"),
)

INCIDENTS = Table(
    "job_incidents",
    "job_name string, opened_at timestamp, last_failure_at timestamp, closes_at timestamp, failures bigint",
    _partition_by_month("month", of="opened_at"),
)

# Tables with historical or manually maintained data, migrated from an existing system into a new warehouse.
ADOPTED = (
    RECEIPTS,
    ITEMS,
    CASES,
    ACTIONS,
    REASON_MAPPING,
    SKU_MAPPING,
    PACK_COMPONENTS,
)
