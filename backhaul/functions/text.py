"""Unicode-aware helpers for cleaning text, comparing names and parsing addresses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    size,
    transform,
    try_element_at,
    when,
)

# Characters with the Unicode White_Space property. By default, Spark's trim removes only ASCII spaces.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

# Captures the country code, postal code and city from an address line such as "DE-01067 Dresden".
LOCALITY_LINE_PATTERN = r"\A([A-Z]{2})-(\d{4,6})\p{IsWhite_Space}++([^\n]+)\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def lookup_value(key: Column, mapping: Mapping[str, str | None]) -> Column:
    """Look up a key in a small config mapping; return null if it is missing or maps to None."""
    branches = [
        when(key == name, value) for name, value in mapping.items() if value is not None
    ]
    return coalesce(*branches, lit(None).cast("string"))


def drop_blank_lines(lines: Column | str) -> Column:
    """Strip each line and drop null or blank ones. A null array is treated as empty."""
    return F.filter(transform(coalesce(lines, array()), strip), lambda line: line != "")


def normalize_email(email: Column | str) -> Column:
    """Strip and lowercase an email address for comparison; return null if blank."""
    return null_if_empty(lower(strip(email)))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the first and last name with a space, skipping null or empty values."""
    return concat_ws(" ", null_if_empty(first_name), null_if_empty(last_name))


def to_word_set(text: Column | str) -> Column:
    """Return the distinct lowercase words of at least two characters, dropping initials and punctuation."""
    lowercased = lower(coalesce(text, lit("")))
    return array_distinct(regexp_extract_all(lowercased, lit(r"[\p{L}\p{N}_]{2,}"), 0))


def is_subset(words: Column | str, other_words: Column | str) -> Column:
    """Check whether `words` is a subset of `other_words`."""
    return size(array_except(words, other_words)) == 0


def is_name_mismatch(words: Column | str, other_words: Column | str) -> Column:
    """Check whether neither name's word set contains the other. An empty name is never a mismatch."""
    return ~is_subset(words, other_words) & ~is_subset(other_words, words)


def find_last_locality_line(lines: Column | str) -> Column:
    """Return the last address line with a country code, postal code and city. Expects stripped lines."""
    return try_element_at(
        F.filter(lines, lambda line: line.rlike(LOCALITY_LINE_PATTERN)), lit(-1)
    )


def parse_locality_line(line: Column | str) -> dict[str, Column]:
    """Parse a locality line into country_code, postal_code and city columns."""
    names = ("country_code", "postal_code", "city")
    return {
        name: regexp_extract(line, LOCALITY_LINE_PATTERN, group)
        for group, name in enumerate(names, 1)
    }
