"""Tests for return form parsing. All forms are synthetic."""

import json
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from backhaul.config import DEFAULTS, FormLayout
from backhaul.functions import cells
from backhaul.operators import forms, mail
from tests.builders import collect_by_key, cell, make_df, rows, date_cell, workbook


def opened(*contents):
    return mail.open_workbooks(
        make_df("message_id int, content binary", *enumerate(contents))
    )


def parse_form_column(column, *contents, settings=DEFAULTS):
    return list(
        collect_by_key(
            forms.parse_forms(opened(*contents), settings), "message_id", column
        ).values()
    )


def utc(*fields):
    return datetime(*fields, tzinfo=UTC)


def test_cells_are_parsed_as_text_number_and_integer():
    expected = {
        "2,9": ("2,9", 2.9, 2),
        "\N{NO-BREAK SPACE}007\t": ("007", 7.0, 7),
        "-1e2": ("-1e2", -100.0, -100),
        "1.234,5": ("1.234,5", None, None),
        "2d": ("2d", None, None),
        "NaN": ("NaN", None, None),
        " ": (None, None, None),
        30016.0: ("30016", 30016.0, 30016),
        -2.7: ("-2.7", -2.7, -2),
        1e-7: ("0.0000001", 1e-7, 0),
        12345678.5: ("12345678.5", 12345678.5, 12345678),
        2e23: ("2" + "0" * 23, 2e23, None),
        2.0**63: ("9223372036854776000", 2.0**63, None),
    }
    cells_df = forms.list_cells(opened(workbook([tuple(expected)])))
    actual = collect_by_key(
        cells_df, "col_no", "cell_text", "cell_number", "cell_integer"
    )
    assert list(actual.values()) == list(expected.values())


def test_reported_at_is_parsed_as_berlin_local_time():
    expected = [
        ("15.07.2026 14:30:00", utc(2026, 7, 15, 12, 30)),
        (" 15.1.2026 ", utc(2026, 1, 14, 23)),
        ("2026-7-5T4:3:2", utc(2026, 7, 5, 2, 3, 2)),
        ("29.03.2026 02:30:00", utc(2026, 3, 29, 1, 30)),
        ("25.10.2026 02:30:00", utc(2026, 10, 25, 0, 30)),
        (date_cell(46218.5), utc(2026, 7, 15, 10)),
        (date_cell(46320 + 2.5 / 24), utc(2026, 10, 25, 0, 30)),
    ]
    invalid = [
        "31.09.2026",
        "15.07.2026 14:30",
        "15.07.2026 24:00:00",
        "2026-07-15",
        46218.5,
        date_cell(1e300),
        None,
    ]
    expected += [(value, None) for value in invalid]
    assert parse_form_column(
        "reported_at", *[workbook(E4=value) for value, _ in expected]
    ) == [time for _, time in expected]


def test_goods_received_date_is_parsed_from_date_cells_or_german_date_strings():
    workbooks = [
        workbook(B12=value)
        for value in (
            "5.7.2026",
            date_cell(46208.99),
            "2026-07-05",
            "31.02.2026",
            46208,
        )
    ]
    expected = date(2026, 7, 5)
    assert (
        parse_form_column(
            "goods_received_date",
            workbook(date_mode=1, B12=date_cell(44746)),
            *workbooks
        )
        == [expected] * 3 + [None] * 3
    )


def test_item_table_ends_at_first_row_without_description_and_sku():
    item_rows = [
        ("Widget", 30016, "A-01", "2,9", "ok"),
        (None, "030016"),
        (" ", None, "B-02", 5),
        ("Footer", 1),
    ]
    (items,) = parse_form_column("items", workbook(item_rows))
    assert [tuple(entry.values()) for entry in items] == [
        (1, "Widget", "30016", "A-01", 2, "ok"),
        (2, None, "030016", None, None, None),
    ]


def test_quantity_check_fails_without_reported_total():
    item_rows = [("a", 1, None, 3), ("b", 2, None, None), ("c", 3, None, -1)]
    workbooks = (
        workbook(item_rows, E14=2),
        workbook(item_rows, E14=3),
        workbook(),
        workbook(E14=0),
        b'{"sheets": [[]]}',
    )
    assert parse_form_column("qty_check_ok", *workbooks) == [
        True,
        False,
        False,
        True,
        False,
    ]


def test_address_is_parsed_from_last_postal_code_line():
    addresses = make_df(
        "id int, sender_lines array<string>",
        (
            1,
            [
                "AT-1010 Wien",
                " DE-01067\N{NO-BREAK SPACE} Bad Velau ",
                None,
                "",
                "Hinterhaus",
            ],
        ),
        (2, ["de-01234 Velau", "DE-123 Velau", "DE-12345 ", "DE-12345 Velau\nOst"]),
    )
    assert collect_by_key(
        forms.with_place(addresses),
        "id",
        "size(sender_lines)",
        "country_code",
        "postal_code",
        "city",
    ) == {
        1: (3, "DE", "01067", "Bad Velau"),
        2: (4, None, None, None),
    }


def test_reasons_split_into_tokens_and_a_note():
    expected = {
        "Artikel geöffnet: riecht komisch\r\nSonstige": (
            ["artikel geöffnet", "sonstige"],
            "riecht komisch",
        ),
        ": a:b\nX : \nx: c": (["x", "x"], "a:b | c"),
        " Adressfehler \N{EN DASH}\N{NO-BREAK SPACE}\tStraße ": (
            ["adressfehler - straße"],
            None,
        ),
        None: ([], None),
    }
    parsed = forms.with_reasons(
        make_df("reason_raw string", *[(text,) for text in expected])
    )
    assert (
        collect_by_key(parsed, "reason_raw", "reason_tokens", "reason_note") == expected
    )


def test_cells_json_is_padded_to_a_rectangular_grid():
    sheet = [
        [cell(' ["ü"]\n'), cell(3.0), cell(0.25)],
        [],
        None,
        [date_cell(46218.604166666), {"kind": "empty"}],
    ]
    (cells_json,) = parse_form_column(
        "cells_json", json.dumps({"sheets": [sheet]}).encode()
    )
    assert (
        cells_json
        == '[[" [\\"ü\\"]\\n",3,0.25],["","",""],["","",""],["2026-07-15T14:30:00","",""]]'
    )


def test_form_layout_is_configurable():
    settings = replace(
        DEFAULTS, layout=FormLayout(sender_name="A2", first_item_row=15, item_sku="C")
    )
    form = forms.parse_forms(
        opened(workbook([("b", None, "y")], A2="Kim Roth", C15="x")), settings
    )
    assert rows(form, "sender_name", "items.sku_reported") == [("Kim Roth", ["x", "y"])]
    with pytest.raises(ValueError, match="not a cell address"):
        cells.at(col("grid"), "7B")
