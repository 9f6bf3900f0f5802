"""Tests for loading workbook and order directories. The corrupt files and records are synthetic."""

import importlib
import json
import sys
from types import SimpleNamespace
from uuid import uuid4

import pytest

from backhaul.plans.loads import load_order_files, load_workbook_folder
from backhaul.sources import tables
from tests.builders import (
    NOW,
    collect_by_key,
    response,
    rows,
    shop_line,
    shop_order,
    workbook,
)


@pytest.fixture(params=["file", "viewfs"])
def store(request, spark, tmp_path):
    """Return the temporary directory as a local path or as a ViewFs URI that only Hadoop can resolve."""
    if request.param == "file":
        return str(tmp_path)
    mount_table = f"store{uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


def test_workbook_load_reports_every_file_and_rejects_corrupt_files(
    warehouse, tmp_path, store
):
    form = workbook([("Oil", 7)], C1=1)
    contents = {
        "a.xls": form,
        "2026/same ü+%.xls": form,
        "cut.xls": form[:-9],
        "no bytes.xls": b"",
    }
    contents |= {
        "_b.xls": form,
        "2026/.c.xls": form[:-9],
        "_old/d e%ü.xls": form,
        "_SUCCESS": b"",
    }
    for name, content in contents.items():
        (tmp_path / "files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "files" / name).write_bytes(content)

    result = load_workbook_folder(warehouse, f"{store}/files")

    assert result.counts == {"loaded": 4, "rejected": 4}
    assert collect_by_key(
        result.changes, "file_name", "readable", "row_count", "cell_count"
    ) == {
        "a.xls": (True, 16, 3),
        "same ü+%.xls": (True, 16, 3),
        "_b.xls": (True, 16, 3),
        "d e%ü.xls": (True, 16, 3),
        "_SUCCESS": (False, None, None),
        ".c.xls": (False, None, None),
        "cut.xls": (False, None, None),
        "no bytes.xls": (False, None, None),
    }
    assert (
        rows(warehouse.read(tables.WORKBOOK_GRIDS), "grid[15][0].text") == ["Oil"] * 4
    )


def test_loads_folder_with_only_success_marker(warehouse, tmp_path, store):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "_SUCCESS").touch()
    loaded = load_workbook_folder(warehouse, f"{store}/files").changes
    assert rows(loaded, "file_name", "size_bytes", "error") == [
        ("_SUCCESS", 0, "the file is empty")
    ]


def test_orders_round_trip_through_json_and_corrupt_lines_keep_raw_text(
    warehouse, tmp_path
):
    created_at = NOW.replace(microsecond=123456)
    order = shop_order(
        "#1 ü\N{GRINNING FACE}", shop_line("a", "1"), createdAt=created_at
    )
    valid_line = json.dumps(
        response(1, "#1", None, order), default=lambda timestamp: timestamp.isoformat()
    )
    corrupt_lines = [
        valid_line[:20],
        valid_line[:-1],
        valid_line + "}",
        '{"response_id": 2, "body": 5}',
        "{}",
    ]
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "orders.json").write_text(
        "\n".join([valid_line, "", *corrupt_lines, valid_line]), encoding="utf-8"
    )

    loaded = load_order_files(warehouse, str(tmp_path / "files")).changes

    assert rows(loaded, "edge_no", "order_name", "order_created_at", "line_count") == [
        (1, None, None, 0),
        (2, order["name"], created_at, 1),
    ]
    assert rows(warehouse.read(tables.REJECTED_ORDER_LINES), "corrupt_line") == sorted(
        corrupt_lines
    )


def test_xls_decoder_maps_cell_types(monkeypatch):
    # The optional xlrd package is stubbed, so this covers the type mapping but not binary parsing.
    cells = [
        SimpleNamespace(ctype=ctype, value=value)
        for ctype, value in enumerate(["", "Oil", 7.0, 46218.5, True])
    ]
    book = SimpleNamespace(
        datemode=1, sheets=lambda: [SimpleNamespace(get_rows=lambda: [cells])]
    )
    xlrd = SimpleNamespace(
        XL_CELL_TEXT=1,
        XL_CELL_NUMBER=2,
        XL_CELL_DATE=3,
        open_workbook=lambda file_contents: book,
    )
    monkeypatch.setitem(sys.modules, "xlrd", xlrd)

    decoded = importlib.import_module("backhaul.sources.xls").decode(b"")

    expected_cells = [
        {"kind": "text", "text": "Oil"},
        {"kind": "number", "number": 7.0},
        {"kind": "date", "number": 46218.5},
    ]
    assert decoded == {"date_mode": 1, "sheets": [[[None, *expected_cells, None]]]}
