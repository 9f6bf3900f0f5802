"""A workbook decoder for binary .xls files. Requires the optional xlrd package on the executors."""

from __future__ import annotations

try:
    import xlrd
except ImportError as missing:
    raise ImportError(
        "decoding .xls files needs xlrd; install backhaul[xls]"
    ) from missing

_CELL_KINDS = {
    xlrd.XL_CELL_TEXT: "text",
    xlrd.XL_CELL_NUMBER: "number",
    xlrd.XL_CELL_DATE: "date",
}


def decode(content: bytes) -> dict:
    """Decode a workbook into its date mode and sheets. Boolean and error cells are treated as empty."""
    workbook = xlrd.open_workbook(file_contents=content)
    sheets = [
        [[_parse_cell(cell) for cell in row] for row in sheet.get_rows()]
        for sheet in workbook.sheets()
    ]
    return {"date_mode": workbook.datemode, "sheets": sheets}


def _parse_cell(cell: xlrd.sheet.Cell) -> dict | None:
    kind = _CELL_KINDS.get(cell.ctype)
    return kind and {"kind": kind, "text" if kind == "text" else "number": cell.value}
