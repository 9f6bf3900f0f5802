"""Lenient number parsing, plain number formatting and exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bround,
    call_function,
    coalesce,
    col,
    format_string,
    greatest,
    lit,
    replace,
    rint,
    try_divide,
    when,
)

from backhaul.functions.text import strip

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"
EXACT_SHARE_TYPE = "decimal(37,18)"

_DECIMAL_NUMBER = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def clamp_non_negative(number: Column | str) -> Column:
    """Replace null and negative values with 0."""
    return greatest(number, lit(0))


def sum_as_decimal(column: Column | str) -> Column:
    """Sum bigints as a decimal so that extreme quantities entered on a form cannot cause an overflow."""
    return F.sum(
        (col(column) if isinstance(column, str) else column).cast("decimal(28,0)")
    )


def sum_as_bigint(column: Column | str) -> Column:
    """Sum bigints, treating nulls as 0; return null on 64-bit overflow."""
    return zero_if_null(sum_as_decimal(column)).try_cast("bigint")


def entry_count(entries: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return zero_if_null(array_size(entries))


def parse_number(text: Column) -> Column:
    """Parse already stripped text as a double, accepting a decimal comma; return null if invalid.

    The regex rejects values that a plain cast would accept, such as "2d" or "NaN".
    """
    normalized = replace(text, lit(","), lit("."))
    return when(normalized.rlike(_DECIMAL_NUMBER), normalized.try_cast("double"))


def parse_integer(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null on invalid input or 64-bit overflow."""
    stripped = strip(text)
    return when(stripped.rlike(r"\A[+-]?\d+\z"), stripped.try_cast("bigint"))


def truncate(number: Column) -> Column:
    """Truncate a double toward zero to a bigint; return null on 64-bit overflow."""
    return when(number < 2.0**63, number.try_cast("bigint"))


def format_plain_decimal(number: Column) -> Column:
    """Format a double as its shortest decimal string, without an exponent or a trailing ".0"."""
    # Above 2^53 the JVM may print more digits than needed, so use the shortest form that round-trips.
    candidates = [
        format_string(f"%.{precision - 1}e", number) for precision in (15, 16, 17)
    ]
    shortest = coalesce(
        *[when(text.try_cast("double") == number, text) for text in candidates]
    )
    return coalesce(
        when(
            F.abs(number) > 2.0**53, shortest.try_cast("decimal(38,0)").cast("string")
        ).when(number == rint(number), number.try_cast("bigint").cast("string")),
        call_function("format_number", number, lit(_FULL_PRECISION_FORMAT)),
    )


def shop_amount(money_set: Column) -> Column:
    """Extract `shopMoney.amount` from a money set as a decimal; return null if missing or non-numeric."""
    return money_set["shopMoney"]["amount"].try_cast(MONEY_TYPE)


def sum_decimal_array(amounts: Column | str, decimal_type: str = MONEY_TYPE) -> Column:
    """Sum an array of decimals, treating null elements and a null array as 0."""
    zero = lit(0).cast(decimal_type)
    total = aggregate(
        amounts,
        zero,
        lambda acc, amount: (acc + coalesce(amount, zero)).cast(decimal_type),
    )
    return coalesce(total, zero)


def prorate(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Compute amount * numerator / denominator to 18 decimal places; return null if the denominator is 0.

    The casts reserve enough of Spark's 38-digit precision for the fraction to detect half-cent ties.
    """
    scaled = (amount * numerator.cast("decimal(19,0)")).try_cast("decimal(22,2)")
    return try_divide(scaled, denominator.cast("decimal(19,0)")).try_cast(
        EXACT_SHARE_TYPE
    )


def round_to_cents(amount: Column) -> Column:
    """Round a prorated amount, or a sum of them, to cents using half-even rounding.

    The last digits of a sum contain only truncation error from repeating decimals, so they are rounded off
    first. Otherwise, 1/3 + 1/6 of a cent would not be treated as a tie.
    """
    return bround(F.round(amount, 14), 2).try_cast(MONEY_TYPE)
