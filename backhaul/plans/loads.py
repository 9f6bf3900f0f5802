"""Jobs that load a folder of files into a table and quarantine corrupt input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, isnull

from backhaul.functions import cells
from backhaul.operators.mail import WorkbookDecoder
from backhaul.operators.orders import explode_orders
from backhaul.plans.result import JobResult, report
from backhaul.runtime import materialize, run_concurrently
from backhaul.sources import tables
from backhaul.sources.files import read_order_files, read_workbook_folder
from backhaul.sources.warehouse import Warehouse


def load_workbook_folder(
    warehouse: Warehouse, folder: str, decoder: WorkbookDecoder | None = None
) -> JobResult:
    """Load the first sheet of every workbook in a folder. The result's `changes` describe each file."""
    files = read_workbook_folder(warehouse.spark, folder, decoder)
    grids, rejected, counts = _overwrite_with_quarantine(
        warehouse,
        (tables.WORKBOOK_GRIDS, files.filter("error IS NULL")),
        (tables.REJECTED_WORKBOOKS, files.filter("error IS NOT NULL")),
    )
    inventory = grids.unionByName(rejected, allowMissingColumns=True).select(
        "file_name",
        "size_bytes",
        isnull("error").alias("readable"),
        "date_mode",
        "sheet_count",
        array_size("grid").alias("row_count"),
        cells.count_non_empty_cells("grid").alias("cell_count"),
        "error",
    )
    return report("workbook_load", counts, inventory)


def load_order_files(warehouse: Warehouse, folder: str) -> JobResult:
    """Load every order from a folder of JSON Lines responses. The result's `changes` are the order table."""
    lines = materialize(read_order_files(warehouse.spark, folder))
    orders, _, counts = _overwrite_with_quarantine(
        warehouse,
        (tables.SHOP_ORDERS, explode_orders(lines.filter("corrupt_line IS NULL"))),
        (tables.REJECTED_ORDER_LINES, lines.filter("corrupt_line IS NOT NULL")),
    )
    return report("order_load", counts, orders)


def _overwrite_with_quarantine(
    warehouse: Warehouse,
    valid: tuple[tables.Table, DataFrame],
    rejected: tuple[tables.Table, DataFrame],
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Overwrite a table and its quarantine table, then read both back and return them with their row counts."""
    row_counts = run_concurrently(
        warehouse.spark,
        lambda: warehouse.rebuild(*valid),
        lambda: warehouse.rebuild(*rejected),
    )
    return (
        warehouse.read(valid[0]),
        warehouse.read(rejected[0]),
        dict(zip(("loaded", "rejected"), row_counts)),
    )
