"""Test message decoding against a reference parser. All messages are synthetic, and most are deliberately corrupt."""

import itertools
import json
import random
import re
from datetime import datetime

import pytest

from tests.builders import (
    at,
    make_green_ride_payload,
    to_epoch_millis,
    make_raw_df,
    ride,
)
from tripmill.streaming.messages import GREEN_RIDE_FORMAT, RIDE_FORMAT

DAY = "2025-11-01"

EDGE_CASE_JSON_VALUES = [
    *(
        "null",
        "true",
        "[]",
        "{}",
        '""',
        '"7"',
        "'7'",
        "NaN",
        "",
        "0",
        "-0",
        "01",
        "-",
        "1.",
        ".5",
        "1.0",
        "1e2",
        "+1",
    ),
    *(
        "999999999",
        "2147483647",
        "2147483648",
        "-2147483649",
        "999999999999999",
        "9223372036854775808",
    ),
    *(
        '"a,b"',
        '"a\\"b"',
        '"a\\"',
        '"a\tb"',
        '"\\u00e9"',
        '"é"',
        '"2024-02-29 10:00:00"',
        '"2025-02-29 10:00:00"',
    ),
    *(
        '"2025-04-31 10:00:00"',
        '"2025-12-31 23:59:59"',
        '"2025-12-31 24:00:00"',
        '"2025-12-31 23:59:60"',
    ),
]


@pytest.mark.parametrize(
    ("payload", "strict", "lenient"),
    [
        (ride(DAY), None, None),
        (ride(None, location=None), None, "no_event_time"),
        (ride(DAY, tpep_pickup_datetime=2**63 - 1), None, "no_event_time"),
        (ride(DAY, extra=1), "extra_key", None),
        (ride(DAY).replace("PULocationID", "pulocationid"), "missing_key", None),
        (ride(DAY, location=1.0), "wrong_type", "wrong_type"),
        (ride(DAY, location="1", extra=1), "extra_key", "wrong_type"),
        ("{}", "missing_key", "no_event_time"),
        (ride(DAY) * 2, "not_object", "not_object"),
        (ride(DAY, location="1")[:-1], "not_object", "not_object"),
        (f"[{ride(DAY)}]", "not_object", "not_object"),
        (None, "not_object", "not_object"),
    ],
    ids=itertools.count(),
)
def test_rejection_reasons(spark, payload, strict, lenient):
    messages_df = make_raw_df(spark, "ride_messages", [(1, at(DAY), payload)])
    assert (
        RIDE_FORMAT.decode(messages_df).first().reason,
        RIDE_FORMAT.decode_events(messages_df).first().reason,
    ) == (strict, lenient)


def fuzz_payload(payload):
    """Return `payload`, its compact form, and variants with edge-case values or random single-character edits."""
    value_matches = re.finditer(r'(?<=": )("[^"]*"|[^,}]*)', payload)
    value_mutations = [
        payload[: match.start()] + edge_case + payload[match.end() :]
        for match in value_matches
        for edge_case in EDGE_CASE_JSON_VALUES
    ]
    rng = random.Random(6)
    char_mutations = [
        payload[:position]
        + rng.choice(["", *' \n",:{}[]\\0.-'])
        + payload[position + rng.randrange(2) :]
        for position in rng.choices(range(len(payload) + 1), k=1500)
    ]
    return [
        payload,
        json.dumps(json.loads(payload), separators=(",", ":")),
        *value_mutations,
        *char_mutations,
    ]


def reference_rejection_reason(payload, message_format, exact_keys):
    def reject_constant(constant):
        raise ValueError(constant)

    def matches_type(value, sql_type):
        bits = {"int": 31, "bigint": 63}.get(sql_type)
        if bits:
            return type(value) is int and -(2**bits) <= value < 2**bits
        return type(value) in ((int, float) if sql_type == "double" else (str,))

    try:
        record = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return "not_object"
    if not isinstance(record, dict):
        return "not_object"
    if exact_keys and record.keys() != message_format.fields.keys():
        return (
            "missing_key"
            if message_format.fields.keys() - record.keys()
            else "extra_key"
        )
    if not all(
        record.get(name) is None or matches_type(record[name], sql_type)
        for name, sql_type in message_format.fields.items()
    ):
        return "wrong_type"
    return None


def reference_epoch_millis(event_time):
    if not isinstance(event_time, str):
        return event_time
    try:
        return (
            to_epoch_millis(event_time)
            if str(datetime.strptime(event_time, "%Y-%m-%d %H:%M:%S")) == event_time
            else None
        )
    except ValueError:
        return None


@pytest.mark.parametrize("exact_keys", [True, False], ids=["strict", "events"])
@pytest.mark.parametrize(
    ("message_format", "sample"),
    [
        (RIDE_FORMAT, ride(DAY)),
        (GREEN_RIDE_FORMAT, make_green_ride_payload(f"{DAY} 10:00:00")),
    ],
    ids=["rides", "green rides"],
)
def test_decoding_matches_reference_parser(spark, message_format, sample, exact_keys):
    messages_df = make_raw_df(
        spark,
        "ride_messages",
        [(1, at(DAY), payload) for payload in fuzz_payload(sample)],
    )
    decode = message_format.decode if exact_keys else message_format.decode_events
    for row in decode(messages_df).collect():
        expected_reason = reference_rejection_reason(
            row.payload, message_format, exact_keys
        )
        if expected_reason is None:
            record = json.loads(row.payload)
            assert all(
                row[name.lower()] == record.get(name) for name in message_format.fields
            ), row.payload
            if not exact_keys:
                assert row.event_millis == reference_epoch_millis(
                    record.get(message_format.time_field)
                ), row.payload
                expected_reason = "no_event_time" if row.event_millis is None else None
        assert row.reason == expected_reason, row.payload
