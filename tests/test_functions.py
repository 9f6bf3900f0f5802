"""Compare column expressions with Python reference implementations on thousands of random synthetic inputs."""

import base64
import json
import re
from decimal import Decimal
from fractions import Fraction
from random import Random

from pyspark.sql.functions import col, sort_array, struct

from backhaul.functions import mime, numbers, reasons, text
from backhaul.functions.documents import is_json_object
from tests.builders import collect_by_key, make_df


def assert_matches_python(ddl, inputs, expression, reference_fn):
    input_df = make_df(
        f"id int, {ddl}", *[(index, *values) for index, values in enumerate(inputs)]
    )
    actual = collect_by_key(
        input_df.withColumn("result", expression), "id", "result"
    ).values()
    assert [
        (values, result)
        for values, result in zip(inputs, actual)
        if result != reference_fn(*values)
    ][:5] == []


def random_texts(alphabet, longest=8, count=4000):
    rng = Random(1)
    return [
        ("".join(rng.choices(alphabet, k=rng.randint(0, longest))),)
        for _ in range(count)
    ]


def test_doubles_are_formatted_as_shortest_plain_decimal():
    rng = Random(2)
    inputs = [
        (float(f"{rng.randint(-10**n, 10**n)}e{rng.randint(-25, 15)}"),)
        for n in list(range(18)) * 400
    ]
    assert_matches_python(
        "x double",
        inputs,
        numbers.format_plain_decimal(col("x")),
        lambda x: f"{Decimal(repr(x)).normalize():f}",
    )


def test_prorated_amounts_round_half_to_even_from_exact_value():
    rng = Random(3)
    inputs = [
        (
            Decimal(rng.randint(-(10**n), 10**n)) / 100,
            rng.randint(0, 50),
            rng.choice([2, 3, 4, 6, 7, 200]),
        )
        for n in list(range(14)) * 300
    ]
    prorated = numbers.round_to_cents(
        numbers.prorate(col("amount"), col("parts"), col("whole"))
    )
    assert_matches_python(
        "amount decimal(18,2), parts bigint, whole bigint",
        inputs,
        prorated,
        lambda amount, numerator, denominator: round(
            Fraction(amount) * numerator / denominator, 2
        ),
    )


def test_reasons_are_split_line_by_line():
    def parse_reason(reason):
        split_lines = [line.partition(":") for line in re.split("[\r\n]", reason)]
        tokens = [
            " ".join(head.replace("\N{EM DASH}", "-").lower().split())
            for head, _, _ in split_lines
        ]
        notes = [tail.strip() for _, _, tail in split_lines if tail.strip()]
        return {
            "tokens": [token for token in tokens if token],
            "note": " | ".join(notes) or None,
        }

    alphabet = [
        *"Aßİ:: \t\r\n\x85",
        "\N{EM DASH}",
        "\N{NO-BREAK SPACE}",
        "\N{LINE SEPARATOR}",
        "\N{GRINNING FACE}",
    ]
    reason_struct = struct(
        reasons.reason_tokens("x").alias("tokens"),
        reasons.reason_note("x").alias("note"),
    )
    assert_matches_python(
        "x string", random_texts(alphabet, longest=14), reason_struct, parse_reason
    )


def test_to_word_set_splits_on_non_word_characters():
    alphabet = [
        *"aÄé7½_-' .李",
        "\N{COMBINING ACUTE ACCENT}",
        "\N{MATHEMATICAL BOLD SMALL A}",
    ]
    word_set = sort_array(text.to_word_set("x"))
    assert_matches_python(
        "x string",
        random_texts(alphabet),
        word_set,
        lambda x: sorted(set(re.findall(r"\w\w+", x.lower()))),
    )


def test_is_json_object_matches_python_json_parser():
    def is_object(document):
        try:
            return isinstance(json.loads(document), dict)
        except ValueError:
            return False

    valid_json = '{"a": [1, {"b": "}"}], "complete": true}'
    edits = ["", *"{}[],:\"' x\n"]
    inputs = [
        (valid_json[:pos] + edit + valid_json[pos + skip :],)
        for pos in range(41)
        for skip in (0, 1, 99)
        for edit in edits
    ]
    inputs += [
        (valid_json + suffix,)
        for suffix in (
            ',"x":1',
            ',"complete":true}',
            valid_json,
            "," + valid_json,
            "],0",
        )
    ]
    inputs += [("null",), ('""',), (f"[{valid_json}]",), ("{}",)]
    inputs += [
        ('{"_end":2,"a":1}',),
        ('{"_end":[]}',),
        ('{"a":1},{"_end":1}] junk',),
        ('{},{"_end":"1"}] junk',),
    ]
    assert_matches_python("x string", inputs, is_json_object(col("x")), is_object)


def test_decode_body_accepts_only_padded_url_safe_base64():
    def decode(data):
        valid = re.fullmatch(r"([\w-]{4})*([\w-]{2}==|[\w-]{3}=)?", data)
        return valid and base64.urlsafe_b64decode(data)

    assert_matches_python(
        "x string",
        random_texts([*"Qz9-_" * 3, *"===+/ \n"]),
        mime.decode_body(col("x")),
        decode,
    )
