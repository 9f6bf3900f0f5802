"""Strict JSON parsing for input that may be truncated, have trailing content or not be JSON at all."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    concat,
    concat_ws,
    contains,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A token ends before the next opening bracket or after the next closing one. Brackets in strings are ignored.
_TOKEN = (
    r'(?s)\G[ \t\r\n]*+(?!\z)([\[{]?+(?:[^"\[\]{}]++|"(?:[^"\\]+|\\.?+)*+"?+)*+[\]}]?+)'
)
# Safe as a delimiter because this character never appears unescaped in valid JSON.
_SEPARATOR = "\x01"


def evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive expression, evaluating it only once however often `func` references it."""
    return transform(array(value), func)[0]


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse JSON text with a fixed schema. Missing fields and fields of the wrong type are null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one complete JSON object.

    Spark's parser returns partial results and ignores trailing content. To detect both, the text is wrapped
    in an array and followed by a sentinel, which parses as the second element only if the text is valid.
    The sentinel is the hash of the text, so the input can't spoof it.
    """

    def validate_with_sentinel(document: Column) -> Column:
        sentinel = xxhash64(document).cast("string")
        wrapped_json = concat(
            lit("["), document, lit(',{"_end":"'), sentinel, lit('"}]')
        )
        element_checks = transform(
            parse_json(wrapped_json, "array<struct<_end: string>>"),
            lambda entry, pos: when(pos == 0, entry.isNotNull()).otherwise(
                entry["_end"] == sentinel
            ),
        )
        return element_checks.eqNullSafe(lit([True, True]))

    return evaluate_once(text, validate_with_sentinel)


def flatten_object(text: Column | str) -> Column:
    """Flatten a JSON object of any depth into its nodes (objects and arrays), in pre-order; null for other input.

    Each node has a 1-based `depth` and a `text` in which every nested object or array is replaced by its index
    in the result, as in {"a": [1], "b": 5}. Spark's parser fails on deep nesting but can read each of these nodes.

    The text is tokenised at its brackets. A token is one level deeper than the previous one if it starts with
    an opening bracket, and one level shallower otherwise. Its depth can therefore be derived from the number
    of preceding tokens of each kind, and sorting by depth groups the tokens of each node together.
    """

    def is_opening(token: Column) -> Column:
        return token.startswith("{") | token.startswith("[")

    def flatten_tokens(tokens: Column) -> Column:
        def assign_depths(
            opening: bool, depth_fn: Callable[[Column, Column], Column]
        ) -> Column:
            positions = F.filter(
                transform(tokens, lambda _, pos: pos),
                lambda pos: is_opening(get(tokens, pos)) == opening,
            )
            return transform(
                positions,
                lambda pos, rank: struct(
                    depth_fn(pos, rank).alias("depth"), pos.alias("at")
                ),
            )

        openings = assign_depths(True, lambda pos, n: 2 * n + 1 - pos)
        continuations = assign_depths(False, lambda pos, n: pos - 2 * n - 1)
        return evaluate_once(
            sort_array(concat(openings, continuations)),
            lambda sorted_tokens: assemble_nodes(tokens, sorted_tokens),
        )

    def assemble_nodes(tokens: Column, sorted_tokens: Column) -> Column:
        def render_token(token: Column) -> Column:
            token_text = get(tokens, token.at)
            opening_count = shiftright(token.depth + token.at + 1, 1)
            child_ref = concat(lit("["), opening_count.cast("string"), lit("]"))
            precedes_child = is_opening(get(tokens, token.at + 1))
            return concat_ws(
                "",
                when(is_opening(token_text), _SEPARATOR),
                token_text,
                when(precedes_child, child_ref),
            )

        def build_node(start_token: Column, node_text: Column) -> Column:
            return struct(
                start_token.at.alias("at"),
                start_token.depth.alias("depth"),
                node_text.alias("text"),
            )

        def build_nodes_if_valid(node_texts: Column) -> Column:
            start_tokens = F.filter(
                sorted_tokens, lambda token: is_opening(get(tokens, token.at))
            )
            is_valid = is_json_object(
                concat(lit('{"all":['), array_join(node_texts, ","), lit("]}"))
            )
            return when(
                is_valid, sort_array(zip_with(start_tokens, node_texts, build_node))
            )

        has_single_root = (get(sorted_tokens, 0).at == 0) & get(tokens, 0).startswith(
            "{"
        )
        joined_text = array_join(transform(sorted_tokens, render_token), "")
        return when(
            has_single_root,
            evaluate_once(
                array_remove(split(joined_text, _SEPARATOR), ""), build_nodes_if_valid
            ),
        )

    tokens = regexp_extract_all(text, lit(_TOKEN), 1)
    return when(~contains(text, lit(_SEPARATOR)), evaluate_once(tokens, flatten_tokens))


def quote_numeric_fields(text: Column | str, fields: Sequence[str]) -> Column:
    """Quote the numeric values of the given fields in JSON text.

    Unquoted numbers parsed as strings would be rewritten in scientific notation, such as 1.5E7.
    """
    return regexp_replace(
        text, rf'("(?:{"|".join(fields)})"\s*:\s*)(-?\d[\d.eE+-]*)', '$1"$2"'
    )


def parse_object(text: Column | str, schema: str) -> Column:
    """Parse a complete JSON object with a fixed schema; return null for any other text."""
    return when(is_json_object(text), parse_json(text, schema))


def is_json_number(value: Column) -> Column:
    """Check whether a variant is a JSON number. Quoted numbers don't qualify."""
    return schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")


def variant_to_integer(value: Column) -> Column:
    """Cast a numeric variant to bigint, truncating toward zero. Other values, including quoted numbers, are null."""
    return when(is_json_number(value), value.try_cast("bigint"))
