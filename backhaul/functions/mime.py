"""Extract headers, parts and bodies from an email whose MIME tree is stored as JSON.

A `tree` is a flat array of the payload's JSON objects and arrays in pre-order, each with its depth. This
supports arbitrary nesting in parts or any other field, and each object is parsed only once.

Flattening is expensive and unnecessary for typical emails. A `regular` payload is valid JSON whose only nested
fields are bodies, headers and a few levels of parts, so Spark's parser can read it exactly in a single call.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_except,
    array_position,
    array_size,
    concat,
    flatten,
    get,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    unbase64,
    when,
)

from backhaul.functions.documents import flatten_object, evaluate_once, parse_json
from backhaul.functions.text import normalize_email

NODE_SCHEMA = (
    "struct<filename: string, body: struct<attachmentId: string, data: string>>"
)
# Combined fields of nodes, bodies and headers. A nested field holds the tree index of its object or array.
_FIELDS_SCHEMA = """filename string, body array<int>, headers array<int>, parts array<int>,
    attachmentId string, data string, name string, value string"""

# Maximum node depth of a regular payload, including the root. Deeper payloads are parsed as a flattened tree.
MAX_REGULAR_DEPTH = 6

NodePredicate = Callable[[Column], Column]


def parse_regular_payload(payload: Column) -> Column:
    """Parse a regular payload into a root node with `headers` and nested `parts`; return null for other payloads."""
    base_fields = fields = (
        "filename: string, body: struct<attachmentId: string, data: string>"
    )
    for _ in range(MAX_REGULAR_DEPTH - 1):
        fields = f"{base_fields}, parts: array<struct<{fields}>>"
    root_schema = (
        f"struct<headers: array<struct<name: string, value: string>>, {fields}>"
    )
    return when(
        payload.rlike(_build_regular_payload_pattern()),
        parse_json(payload, root_schema),
    )


def parse_tree(payload: Column) -> Column:
    """Flatten a payload into one entry per object or array, with its `depth` and `fields` (null for arrays).

    Return null unless the payload is a single complete JSON object.
    """

    def parse_entry(entry: Column) -> Column:
        fields = when(
            entry.text.startswith("{"), parse_json(entry.text, _FIELDS_SCHEMA)
        )
        return struct(entry.depth.alias("depth"), fields.alias("fields"))

    return transform(flatten_object(payload), parse_entry)


def headers(tree: Column) -> Column:
    """Return the objects in the root's headers array, which ends at the root's next child object or array."""
    headers_index = get(get(tree, 0).fields.headers, 0)

    def extract_headers(remaining: Column) -> Column:
        descendants = F.slice(
            remaining,
            1,
            (array_position(array_append(remaining.depth, 2), 2) - 1).cast("int"),
        )
        return F.filter(descendants, lambda entry: entry.depth == 3).fields

    return when(
        get(tree, headers_index).fields.isNull(),
        evaluate_once(
            F.slice(tree, headers_index + 2, array_size(tree)), extract_headers
        ),
    )


def header(entries: Column, name: str) -> Column:
    """Look up a header value by case-insensitive name, using the last occurrence if it is repeated."""
    matches = F.filter(entries, lambda entry: lower(entry["name"]) == name.lower())
    return try_element_at(matches, lit(-1))["value"]


def extract_email_address(from_header: Column) -> Column:
    """Extract the normalized address from a From header, ignoring display names that look like addresses."""
    return normalize_email(regexp_replace(from_header, r"(?s)\A.*<([^<>]*)>.*\z", "$1"))


def find_first_node(
    tree: Column, is_match: NodePredicate, should_prune: NodePredicate
) -> Column:
    """Return the first matching node in depth-first order, or null. Descendants of pruned nodes are skipped.

    Instead of a stack, the traversal tracks `reach`: the maximum depth at which entries are still nodes or their
    fields. An entry that is neither a node nor a parts array caps `reach` at its own depth, skipping its subtree.
    """
    null_node = lit(None).cast(NODE_SCHEMA)

    def make_state(max_depth: Column, found: Column = null_node) -> Column:
        return struct(max_depth.alias("reach"), found.alias("found"))

    def update_state(state: Column, tag: Column) -> Column:
        entry = get(tree, tag.number)
        depth = entry.depth
        is_array = entry.fields.isNull()
        body = get(tree, get(entry.fields.body, 0)).fields
        body_struct = struct(
            body.attachmentId.alias("attachmentId"), body.data.alias("data")
        )

        def visit_node(node: Column) -> Column:
            return make_state(
                when(should_prune(node), depth).otherwise(depth + 1),
                when(is_match(node), node),
            )

        return (
            when(state.found.isNotNull() | (depth > state.reach), state)
            .when(is_array & tag.is_parts, make_state(depth + 1))
            .when(is_array | (depth % 2 == 0), make_state(depth))
            .otherwise(
                evaluate_once(
                    struct(
                        entry.fields.filename.alias("filename"),
                        body_struct.alias("body"),
                    ),
                    visit_node,
                )
            )
        )

    return aggregate(
        evaluate_once(
            flatten(array_compact(tree.fields.parts)), _make_entry_tagger(tree)
        ),
        make_state(lit(1)),
        update_state,
    ).found


def find_first_regular_node(
    root: Column,
    is_match: NodePredicate,
    should_prune: NodePredicate,
    max_depth: int = MAX_REGULAR_DEPTH,
) -> Column:
    """Run the same search as `find_first_node` on a parsed regular payload."""
    body_struct = struct(
        root.body.attachmentId.alias("attachmentId"), root.body.data.alias("data")
    )
    root_match = when(
        is_match(root),
        struct(root.filename.alias("filename"), body_struct.alias("body")),
    )
    if max_depth == 1:
        return root_match
    child_matches = transform(
        root.parts,
        lambda part: find_first_regular_node(
            part, is_match, should_prune, max_depth - 1
        ),
    )
    return root_match.when(
        root.parts.isNotNull() & ~should_prune(root).eqNullSafe(True),
        get(array_compact(child_matches), 0),
    )


def has_body(node: Column) -> Column:
    """Check whether a node has inline data or an attachment ID."""
    return (node["body"]["attachmentId"] != "") | (node["body"]["data"] != "")


def decode_body(data: Column) -> Column:
    """Decode padded URL-safe base64 to bytes; return null for invalid padding or characters."""
    is_valid = (octet_length(data) % 4 == 0) & data.rlike(
        rf"\A[{ascii_letters}{digits}_-]*={{0,2}}\z"
    )
    standard_base64 = replace(replace(data, lit("-"), lit("+")), lit("_"), lit("/"))
    return when(is_valid, unbase64(standard_base64))


def _build_regular_payload_pattern() -> str:
    """Build a regex that matches regular payloads. Possessive quantifiers keep matching time linear."""
    whitespace = r"[ \t\r\n]*+"

    def build_container(opening: str, entry: str, closing: str) -> str:
        return f"{opening}{whitespace}(?:(?:{entry}){whitespace}(?:,{whitespace}(?!{closing})|(?={closing})))*+{closing}"

    def build_field(name: str, value: str) -> str:
        return f'"{name}"{whitespace}:{whitespace}(?:{value}|null)'

    json_string = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
    scalar_field = build_field(
        r'(?!(?:body|headers|parts)")[\w-]{1,64}+',
        rf"{json_string}|0|[1-9]\d{{0,17}}+|true|false",
    )
    flat_object = build_container(r"\{", scalar_field, r"\}")
    fields = [
        scalar_field,
        build_field("body", flat_object),
        build_field("headers", build_container(r"\[", flat_object, r"\]")),
    ]
    node = build_container(r"\{", "|".join(fields), r"\}")
    for _ in range(MAX_REGULAR_DEPTH - 1):
        node = build_container(
            r"\{",
            "|".join(
                [*fields, build_field("parts", build_container(r"\[", node, r"\]"))]
            ),
            r"\}",
        )
    return rf"\A{whitespace}{node}{whitespace}\z"


def _make_entry_tagger(tree: Column) -> Callable[[Column], Column]:
    """Return a function that, given the indices of parts arrays, tags each entry with `number` and `is_parts`."""

    def tag_indices(indices: Column, is_parts: bool) -> Column:
        return transform(
            indices,
            lambda index: struct(
                index.alias("number"), lit(is_parts).alias("is_parts")
            ),
        )

    indices = sequence(lit(0), array_size(tree) - 1)
    return lambda parts_indices: sort_array(
        concat(
            tag_indices(parts_indices, True),
            tag_indices(array_except(indices, parts_indices), False),
        )
    )
