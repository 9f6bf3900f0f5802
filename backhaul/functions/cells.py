"""Spreadsheet cell expressions. A cell is a struct of kind, text and number; a grid is an array of rows of cells."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_repeat,
    array_size,
    btrim,
    coalesce,
    concat,
    date_from_unix_date,
    flatten,
    floor,
    forall,
    get,
    isnotnull,
    lit,
    regexp_replace,
    rint,
    schema_of_variant,
    struct,
    timestamp_add,
    timestamp_millis,
    to_json,
    to_utc_timestamp,
    transform,
    when,
)

from backhaul.functions.documents import is_json_number, evaluate_once, parse_object
from backhaul.functions.numbers import (
    entry_count,
    zero_if_null,
    parse_number,
    format_plain_decimal,
    truncate,
)
from backhaul.functions.text import null_if_empty, strip
from backhaul.functions.times import (
    MIN_EPOCH_DAY,
    MAX_EPOCH_DAY,
    SECONDS_PER_DAY,
    UNIX_EPOCH,
)

NON_EMPTY_CELL_KINDS = ("text", "number", "date")

# Day 0 of date serials, for workbooks with date mode 0 and 1.
SERIAL_EPOCHS = (date(1899, 12, 30), date(1904, 1, 1))

_GERMAN_DATE = r"\A(\d{1,2})\.(\d{1,2})\.((?!0000)\d{4})"
_TIME_OF_DAY = r"(\d{1,2}:\d{1,2}:\d{1,2})\z"
_ISO_DATETIME = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}T" + _TIME_OF_DAY


def get_cell(row: Column, column_letters: str) -> Column:
    """Return the row's cell in a column such as "D", or null if the column is out of bounds."""
    if not re.fullmatch("[A-Z]+", column_letters):
        raise ValueError(f"{column_letters!r} is not a spreadsheet column")
    position = sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(column_letters))
    )
    return get(row, position - 1)


def at(grid: Column | str, address: str) -> Column:
    """Return the cell at an address such as "B7", or null if the address is out of bounds."""
    match = re.fullmatch("([A-Z]+)([1-9][0-9]*)", address)
    if not match:
        raise ValueError(f"{address!r} is not a cell address")
    return get_cell(get(grid, int(match[2]) - 1), match[1])


def text(cell: Column) -> Column:
    """Return a cell as trimmed text, or null for blank and date cells.

    Numeric cells are formatted as text because spreadsheets convert SKUs to numbers.
    """
    kind = cell["kind"]
    return when(kind == "text", null_if_empty(strip(cell["text"]))).when(
        kind == "number", format_plain_decimal(cell["number"])
    )


def number(cell: Column) -> Column:
    """Return a cell's number or date serial. Text cells are also parsed because clerks enter quantities as text."""
    return when(cell["kind"].isin("number", "date"), cell["number"]).otherwise(
        parse_number(_get_text_value(cell))
    )


def to_integer(cell: Column) -> Column:
    """Return a cell's number, truncated toward zero."""
    return truncate(number(cell))


def _get_text_value(cell: Column) -> Column:
    return when(cell["kind"] == "text", strip(cell["text"]))


def _serial_to_epoch_ticks(
    cell: Column, date_mode: Column, ticks_per_day: int
) -> Column:
    """Convert a date cell's local time to whole ticks since 1970; null for other cells and out-of-range dates."""
    offset_1900, offset_1904 = ((epoch - UNIX_EPOCH).days for epoch in SERIAL_EPOCHS)
    offset_days = (
        when(date_mode == 1, offset_1904).otherwise(offset_1900).cast("bigint")
    )
    ticks = rint(cell["number"] * ticks_per_day) + offset_days * ticks_per_day
    in_range = ticks.between(
        MIN_EPOCH_DAY * ticks_per_day, (MAX_EPOCH_DAY + 1) * ticks_per_day - 1
    )
    return when((cell["kind"] == "date") & in_range, ticks).cast("bigint")


def timestamp(cell: Column, date_mode: Column, time_zone: str) -> Column:
    """Parse a date cell, or German or ISO text, into a timestamp, treating it as local time in `time_zone`."""
    local_time = timestamp_millis(
        _serial_to_epoch_ticks(cell, date_mode, SECONDS_PER_DAY * 1000)
    )
    iso = regexp_replace(_get_text_value(cell), _GERMAN_DATE + r"\z", "$3-$2-$1T0:0:0")
    iso = regexp_replace(iso, f"{_GERMAN_DATE} {_TIME_OF_DAY}", "$3-$2-$1T$4")
    from_text = when(
        iso.rlike(_ISO_DATETIME), concat(iso, lit(f" {time_zone}"))
    ).try_cast("timestamp_ltz")
    return coalesce(to_utc_timestamp(local_time, time_zone), from_text)


def day(cell: Column, date_mode: Column) -> Column:
    """Parse a date cell, or text such as 5.7.2026, into a date. Invalid dates are null."""
    ms_per_day = SECONDS_PER_DAY * 1000
    from_serial = date_from_unix_date(
        floor(_serial_to_epoch_ticks(cell, date_mode, ms_per_day) / ms_per_day).cast(
            "int"
        )
    )
    date_text = _get_text_value(cell)
    pattern = _GERMAN_DATE + r"\z"
    return coalesce(
        from_serial,
        when(
            date_text.rlike(pattern), regexp_replace(date_text, pattern, "$3-$2-$1")
        ).try_cast("date"),
    )


def get_grid_width(grid: Column | str) -> Column:
    """Return the length of the longest row."""
    return zero_if_null(array_max(transform(grid, entry_count)))


def count_non_empty_cells(grid: Column | str) -> Column:
    """Count the cells that contain text, a number or a date."""
    cells = flatten(array_compact(grid))
    return array_size(
        F.filter(cells, lambda cell: cell["kind"].isin(*NON_EMPTY_CELL_KINDS))
    ).cast("bigint")


def grid_to_json(grid: Column | str, num_columns: Column, date_mode: Column) -> Column:
    """Serialise a raw grid to a compact JSON array of rows, each padded to `num_columns` with empty strings."""
    blank = lit('""')

    def cell_to_json(cell: Column) -> Column:
        kind = cell["kind"]
        text_json = btrim(to_json(array(coalesce(cell["text"], lit("")))), lit("[]"))
        seconds = _serial_to_epoch_ticks(cell, date_mode, SECONDS_PER_DAY)
        local_time = timestamp_add(
            "SECOND", seconds, lit("1970-01-01").cast("timestamp_ntz")
        )
        timestamp_json = regexp_replace(
            local_time.cast("string"), "(.+) (.+)", '"$1T$2"'
        )
        value_json = when(kind == "text", text_json).when(
            kind == "number", format_plain_decimal(cell["number"])
        )
        return coalesce(value_json.otherwise(timestamp_json), blank)

    def to_json_array(values: Column) -> Column:
        return concat(lit("["), array_join(values, ","), lit("]"))

    def row_to_json(row: Column) -> Column:
        values = coalesce(transform(row, cell_to_json), array())
        return to_json_array(
            concat(values, array_repeat(blank, num_columns - entry_count(row)))
        )

    return to_json_array(transform(grid, row_to_json))


def grid_from_json(audit_json: Column | str) -> Column:
    """Parse a JSON audit copy into a grid, reading every string as a text cell.

    Return null unless the JSON is an array of rows containing only strings and numbers.
    """

    def parse_cell(value: Column) -> Column:
        def build_cell(kind: str, text: Column, number: Column) -> Column:
            return struct(
                lit(kind).alias("kind"),
                text.cast("string").alias("text"),
                number.alias("number"),
            )

        text_cell = build_cell("text", value, lit(None).cast("double"))
        number_cell = build_cell("number", lit(None), value.try_cast("double"))
        return when(schema_of_variant(value) == "STRING", text_cell).when(
            is_json_number(value), number_cell
        )

    def null_if_incomplete(grid: Column) -> Column:
        return when(forall(grid, lambda row: forall(row, isnotnull)), grid)

    rows = parse_object(
        concat(lit('{"rows":'), audit_json, lit("}")), "rows array<array<variant>>"
    )["rows"]
    return evaluate_once(
        transform(rows, lambda row: transform(row, parse_cell)), null_if_incomplete
    )
