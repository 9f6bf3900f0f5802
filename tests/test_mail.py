"""Tests for notice detection and attachment extraction. The messages and corrupt files are synthetic."""

import json
import time
from datetime import UTC, datetime
from random import Random

import pytest

from backhaul.operators import mail
from backhaul.sources.tables import MAIL_MESSAGES
from tests.builders import (
    NOW,
    ago,
    collect_by_key,
    encode_base64,
    file_part,
    make_df,
    message,
    rows,
    workbook,
)

FORM = file_part("RB-1.xls", workbook())
SUBJECT = ("Subject", "Fwd: RETURN BOOKED: 7")


def extract_spreadsheets(*messages):
    return mail.extract_spreadsheets(
        mail.parse_messages(make_df(MAIL_MESSAGES, *messages))
    )


def test_notice_requires_matching_sender_and_subject_and_an_attachment():
    messages = make_df(
        MAIL_MESSAGES,
        message("plain", FORM, headers=[("from", " Notices@Depot.Example\t"), SUBJECT]),
        message("photo", {"parts": [None, {"filename": "a.jpg"}]}),
        message(
            "last header",
            FORM,
            headers=[
                ("From", "x@example.org"),
                ("FROM", "notices@depot.example"),
                SUBJECT,
            ],
        ),
        message(
            "first header",
            FORM,
            headers=[
                ("From", "notices@depot.example"),
                ("From", "x@example.org"),
                SUBJECT,
            ],
        ),
        message(
            "imitation",
            FORM,
            headers=[("From", '"<notices@depot.example>" <x@example.org>'), SUBJECT],
        ),
        message("no subject", FORM, headers=[("From", "notices@depot.example")]),
        message("no attachment", {"filename": ""}),
        message("cut", FORM) | {"payload": message("cut", FORM)["payload"][:-1]},
    )
    assert rows(mail.find_notices(messages), "message_id") == [
        "last header",
        "photo",
        "plain",
    ]


def test_invalid_timestamps_default_to_epoch_and_window_start_is_exclusive():
    invalid_messages = [
        message(str(text), FORM) | {"internal_date": text}
        for text in (None, "soon", "1.5", "9" * 18)
    ]
    boundary_messages = [
        message("edge", FORM, at=ago(days=3)),
        message("inside", FORM, at=ago(days=3, seconds=-1)),
    ]
    notices = mail.find_notices(
        make_df(MAIL_MESSAGES, *invalid_messages, *boundary_messages)
    )
    assert rows(notices, "received_at").count(datetime(1970, 1, 1, tzinfo=UTC)) == 4
    assert rows(notices.filter(mail.received_within(3, NOW)), "message_id") == [
        "inside"
    ]


def test_selects_first_spreadsheet_in_depth_first_order():
    nested_part = file_part("deep.XLSX", b"a")
    for _ in range(200):
        nested_part = {"parts": [{"filename": "note.txt"}, nested_part]}
    empty_body_part = {
        "filename": "template.xls",
        "body": {"attachmentId": ""},
        "parts": [file_part("hidden.xls", b"b")],
    }
    spreadsheets = extract_spreadsheets(
        message("deep", nested_part, file_part("shallow.xls", b"c")),
        message(
            "hollow",
            empty_body_part,
            file_part("a.xls.zip", b"d"),
            file_part("next.xls", b"e"),
        ),
    )
    assert collect_by_key(spreadsheets, "message_id", "file_name", "content") == {
        "deep": ("deep.XLSX", b"a"),
        "hollow": ("next.xls", b"e"),
    }


def make_wrapped_notice(message_id, prefix, suffix=""):
    """Build a notice whose form part is wrapped in a raw JSON prefix and suffix."""
    base_message = message(message_id, FORM)
    return base_message | {
        "payload": base_message["payload"].replace(
            json.dumps(FORM), prefix + json.dumps(FORM) + suffix
        )
    }


def test_finds_form_nested_beyond_json_parser_depth_limit():
    nested_notice = make_wrapped_notice(
        "deep", '{"filename": "", "parts": [' * 2000, "]}" * 2000
    )
    assert rows(extract_spreadsheets(nested_notice), "outcome") == ["ok"]
    assert rows(
        mail.find_notices(make_df(MAIL_MESSAGES, nested_notice)), "message_id"
    ) == ["deep"]


def test_deeply_nested_unknown_fields_are_ignored_but_must_be_valid_json():
    def make_message_with_field(name, anchor, value):
        base_message = message(name, FORM)
        return base_message | {
            "payload": base_message["payload"].replace(
                anchor, f'"x": {value}, {anchor}', 1
            )
        }

    decoy = json.dumps(
        {
            "parts": [file_part("decoy.xls", b"a")],
            "name": "From",
            "value": "x@example.org",
        }
    )
    nested = '[{"parts": ' * 1000 + decoy + "}]" * 1000
    anchors = ['"headers"', '"value"', '"parts"', '"body"', '"data"']
    malformed_values = [
        nested[:-2] + "]}",
        nested.replace(decoy, "nul"),
        nested[:-1],
        nested.replace(decoy, "[1\x012]"),
    ]
    messages = [make_message_with_field(anchor, anchor, nested) for anchor in anchors]
    messages += [
        make_message_with_field(f"flaw {index}", '"parts"', value)
        for index, value in enumerate(malformed_values)
    ]
    assert collect_by_key(
        mail.decode_messages(make_df(MAIL_MESSAGES, *messages)),
        "message_id",
        "outcome",
        "receipt_id",
    ) == {
        **dict.fromkeys(anchors, ("ok", "wh|RB-1")),
        **{
            f"flaw {index}": ("unreadable_payload", None)
            for index in range(len(malformed_values))
        },
    }


def test_decodes_escaped_keys_and_keeps_last_duplicate_key():
    base_payload = message("m", FORM)["payload"]
    escaped = base_payload
    for key in ("headers", "name", "parts", "filename", "body", "data"):
        escaped = escaped.replace(f'"{key}"', rf'"\u{ord(key[0]):04X}{key[1:]}"')
    payloads = {
        "escaped": escaped,
        "last": '{"parts": [], ' + base_payload[1:],
        "first": base_payload[:-1] + ', "parts": []}',
    }
    messages = make_df(
        MAIL_MESSAGES,
        *[message(name) | {"payload": payload} for name, payload in payloads.items()],
    )
    outcomes = collect_by_key(mail.decode_messages(messages), "message_id", "outcome")
    assert outcomes == {"escaped": "ok", "last": "ok", "first": "no_attachment"}


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ('{"filename": "a.txt"}, ', ""),
        ('{"parts": [', "]}"),
        ('{"filename": "a", "parts": [', "]}"),
    ],
)
def test_traversal_time_scales_linearly_with_part_count(before, after):
    def time_extraction(num_parts):
        start = time.perf_counter()
        assert rows(
            extract_spreadsheets(
                make_wrapped_notice("m", before * num_parts, after * num_parts)
            ),
            "file_name",
        ) == ["RB-1.xls"]
        return time.perf_counter() - start

    assert 8 * time_extraction(16_000) > time_extraction(128_000)


def test_traversal_matches_recursive_reference_on_random_and_corrupted_trees():
    rng = Random(3)

    def generate_tree(depth):
        children = range(rng.randint(0, depth))
        fields = {
            "filename": rng.choice(["", None, '"parts": [', f"{rng.random()}.xls"]),
            "body": rng.choice([{}, {}, None, {"data": "QQ==", "parts": [FORM]}]),
            "parts": [
                rng.choice([generate_tree(depth - 1)] * 5 + [None, "]", [FORM]])
                for _ in children
            ],
        }
        return dict(rng.sample(list(fields.items()), rng.randint(2, 3)))

    def find_first_spreadsheet(node):
        if not isinstance(node, dict):
            return None
        if (node.get("filename") or "").endswith(".xls"):
            return node["filename"] if (node.get("body") or {}).get("data") else None
        return next(
            filter(None, map(find_first_spreadsheet, node.get("parts") or [])), None
        )

    def get_expected_file_name(payload):
        try:
            return find_first_spreadsheet(json.loads(payload))
        except ValueError:
            return None

    payloads = [
        json.dumps(generate_tree(3), indent=rng.choice([None, 1])) for _ in range(1500)
    ]
    for payload in [
        payload for payload in payloads if get_expected_file_name(payload)
    ] * 6:
        offset = rng.choice([0, len(payload), *rng.choices(range(len(payload)), k=6)])
        mutation = rng.choice(["", " ", ",{}", *'{}[],"'])
        payloads.append(
            payload[:offset] + mutation + payload[offset + rng.randint(0, 1) :]
        )
    spreadsheets = extract_spreadsheets(
        *[message(payload) | {"payload": payload} for payload in set(payloads)]
    )
    assert collect_by_key(spreadsheets, "message_id", "file_name") == {
        payload: get_expected_file_name(payload) for payload in payloads
    }


def test_attachment_id_takes_precedence_over_inline_data_even_if_body_is_missing():
    part = {
        "filename": "a.xls",
        "body": {"attachmentId": "7", "data": encode_base64(b"inline")},
    }
    spreadsheets = extract_spreadsheets(
        message(
            "fetched",
            part,
            attachments=[
                ("6", encode_base64(b"x")),
                ("7", encode_base64(b"\xfb\xff")),
                ("7", encode_base64(b"y")),
            ],
        ),
        message("lost", part),
        message("no data", part, attachments=[("7", None)]),
        message("none", {"filename": "a.pdf"}),
    )
    assert collect_by_key(spreadsheets, "message_id", "outcome", "content") == {
        "fetched": ("ok", b"\xfb\xff"),
        "lost": ("body_missing", None),
        "no data": ("body_missing", None),
        "none": ("no_spreadsheet", None),
    }


def test_only_padded_url_safe_base64_is_decoded():
    bodies = ["QQ", "QQ=", "Q===", "+/8=", "QU\nI", "QUI\n", "QQ==QQ==", "ÄÄ"]
    spreadsheets = extract_spreadsheets(
        *[
            message(data, {"filename": "a.xls", "body": {"data": data}})
            for data in bodies
        ]
    )
    assert rows(spreadsheets, "outcome") == ["bad_base64"] * len(bodies)


def test_corrupt_workbook_rows_are_retained_with_error():
    valid = workbook()
    corrupt = [
        valid[:-1],
        valid + b"x",
        valid + b"}",
        b"\xff" + valid,
        b'{"sheets": []}',
        b"[" + valid + b"]",
        b"",
        None,
    ]
    files = make_df(
        "name int, content binary",
        *enumerate([valid, b'{"sheets": [null, []]}', *corrupt]),
    )
    assert rows(
        mail.open_workbooks(files), "name", "sheet_count", "size(grid)", "error IS NULL"
    ) == [
        (0, 1, 15, True),
        (1, 2, 0, True),
        *[(index, None, None, False) for index in range(2, 10)],
    ]


def test_uses_custom_decoder_and_records_exceptions_as_errors():
    def decode(content):
        return {
            "date_mode": 1,
            "sheets": [[[{"kind": "number", "number": json.loads(content)}]]],
        }

    workbooks = mail.open_workbooks(
        make_df("name int, content binary", (1, b"2.5"), (2, b"?"), (3, None)), decode
    )
    assert rows(
        workbooks, "name", "grid[0][0].number", "substring_index(error, ':', 1)"
    ) == [
        (1, 2.5, None),
        (2, None, "JSONDecodeError"),
        (3, None, "not a workbook with at least one sheet"),
    ]


def test_receipt_id_strips_only_last_extension_and_messages_are_deduplicated():
    duplicates = [message("m", file_part("RB-1.v2 (1).XLS", workbook()))] * 2
    assert rows(
        mail.get_notice_outcomes(make_df(MAIL_MESSAGES, *duplicates)), "receipt_id"
    ) == ["wh|RB-1.v2 (1)"]


def test_regular_messages_use_fast_path_and_match_tree_parser():
    rng = Random(11)

    def generate_tree(depth):
        file_names = [
            "",
            None,
            "a.pdf",
            7,
            f'{rng.random()}"\\].XLS',
            f"ü{rng.random()}.xlsx",
        ]
        fields = {
            "filename": rng.choice(file_names),
            "body": rng.choice(
                [
                    None,
                    {},
                    {"size": 0},
                    {"attachmentId": "a"},
                    {"data": str(rng.random())},
                ]
            ),
            "parts": (
                [generate_tree(depth - 1) for _ in range(rng.randrange(3))]
                if depth
                else None
            ),
        }
        return dict(rng.sample(list(fields.items()), rng.choice([2, 3, 3])))

    def screen_payloads(payloads):
        messages = [
            {"message_id": str(index), "payload": payload}
            for index, payload in enumerate(payloads)
        ]
        return mail.screen_messages(make_df(MAIL_MESSAGES, *messages))

    headers = json.loads(message("any")["payload"])["headers"]
    valid_payloads = [
        json.dumps(
            generate_tree(n % 9) | {"headers": headers}, indent=rng.choice([None, 1])
        )
        for n in range(400)
    ]
    # Simulate corruption by deleting or replacing one character in each payload.
    mutation_points = [
        (text, rng.randrange(1, len(text))) for text in valid_payloads * 3
    ]
    mutated_payloads = [
        text[:offset] + rng.choice(["", *'{}[],:"\\\n0 ']) + text[offset + 1 :]
        for text, offset in mutation_points
    ]
    default_result = screen_payloads(valid_payloads + mutated_payloads)
    tree_result = screen_payloads(
        ['{"labels": [], ' + text[1:] for text in valid_payloads + mutated_payloads]
    )

    assert rows(
        screen_payloads([message("plain", FORM)["payload"]]),
        "tree IS NULL",
        "passed_over",
    ) == [(True, None)]
    assert (
        default_result.filter("regular IS NOT NULL").count() > 300
        and tree_result.filter("regular IS NOT NULL").isEmpty()
    )
    columns = "message_id", "subject", "passed_over", "spreadsheet"
    assert collect_by_key(default_result, *columns) == collect_by_key(
        tree_result, *columns
    )
