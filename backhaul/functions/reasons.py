"""Parse the reason field of a return form: one reason per line, each optionally followed by ": note"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from backhaul.functions.text import drop_blank_lines, null_if_empty

# Unicode dashes that clerks enter in place of an ASCII hyphen.
DASHES = "\N{EN DASH}\N{EM DASH}\N{NON-BREAKING HYPHEN}"

_NOTE_PATTERN = r":([^\r\n]*)"


def reason_tokens(reason: Column | str) -> Column:
    """Return the normalized reasons in order, keeping duplicates. Null input yields an empty array."""
    without_notes = regexp_replace(coalesce(reason, lit("")), _NOTE_PATTERN, "")
    lowercased = lower(regexp_replace(without_notes, f"[{DASHES}]", "-"))
    single_spaced = regexp_replace(lowercased, r"[\p{IsWhite_Space}&&[^\r\n]]+", " ")
    return regexp_extract_all(single_spaced, lit(r"\S([^\r\n]*\S)?"), 0)


def reason_note(reason: Column | str) -> Column:
    """Join the free text after each line's first colon with " | "; return null if there is none."""
    return null_if_empty(
        array_join(
            drop_blank_lines(regexp_extract_all(reason, lit(_NOTE_PATTERN), 1)), " | "
        )
    )
