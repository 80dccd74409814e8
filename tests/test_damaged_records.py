"""Fuzz the decoder with synthetic corrupted envelopes and compare with Python's JSON parser."""

import base64
import binascii
import json
import random
from decimal import Decimal

from tests.samples import make_envelope, make_df, image, records
from tributary.hr import EMPLOYEES
from tributary.operators.decode import (
    get_accepted_events,
    get_rejected_records,
    classify_records,
)

VALID_ENVELOPE = make_envelope(
    "u", 17, before=image(41, note=[{"a": 1}]), after=image(42, "Lab"), lsn=5
)
FUZZ_FRAGMENTS = [
    *(bytes([byte]) for byte in b"{}[]\",:\\' \n\t\x00-+.0e/=\xff\xc3"),
    *(
        b"",
        b"",
        b"null",
        b"true",
        b"NaN",
        b"{}",
        b"[]",
        b'""',
        b"9" * 25,
        "é😀".encode(),
    ),
]


def make_corrupted_envelope(rng: random.Random) -> bytes:
    value = VALID_ENVELOPE
    for _ in range(rng.choice([1, 1, 2, 3])):
        start = rng.randrange(len(value) + 1)
        end = start + rng.choice([0, 0, 1, 1, 2, rng.randrange(len(VALID_ENVELOPE))])
        value = value[:start] + rng.choice(FUZZ_FRAGMENTS) + value[end:]
    return value


def not_json(constant: str):
    raise ValueError(constant)


def get_typed_field(obj: object, name: str, expected_type: type):
    value = obj.get(name) if isinstance(obj, dict) else None
    if expected_type is str and value is not None and not isinstance(value, str):
        return json.dumps(value, separators=(",", ":"))
    is_in_range = (
        expected_type is not int or type(value) is not int or -(2**63) <= value < 2**63
    )
    return value if type(value) is expected_type and is_in_range else None


def amount(encoded: str) -> Decimal | None:
    try:
        cents = int.from_bytes(
            base64.b64decode(encoded.encode(), validate=True), signed=True
        )
    except binascii.Error:
        return None
    return Decimal(cents) / 100 if abs(cents) < 10**10 else None


def reference_decode(value: bytes) -> str | tuple:
    """Return the event's (timestamp, key, salary), or the rejection reason if it is invalid."""
    try:
        envelope = json.loads(value.decode(), parse_constant=not_json)
    except ValueError:
        return "bad_json"
    payload = get_typed_field(envelope, "payload", dict)
    images = [get_typed_field(payload, name, dict) for name in ("after", "before")]
    keys = [
        key
        for row in images
        if (key := get_typed_field(row, "emp_id", int)) is not None
    ]
    salaries = [
        amount(encoded)
        for row in images
        if (encoded := get_typed_field(row, "salary", str)) is not None
    ]
    rejection_checks = {
        "bad_json": not isinstance(envelope, dict),
        "no_payload": payload is None,
        "bad_op": get_typed_field(payload, "op", str) not in ("r", "c", "u", "d"),
        "no_time": get_typed_field(payload, "ts_ms", int) is None,
        "no_key": not keys,
        "bad_salary": None in salaries,
    }
    for reason, failed in rejection_checks.items():
        if failed:
            return reason
    return payload["ts_ms"], keys[0], salaries[0] if salaries else None


def test_rejection_reasons_and_decoded_values_match_reference(spark):
    rng = random.Random(0)
    envelopes = [make_corrupted_envelope(rng) for _ in range(20_000)]
    classified_df = classify_records(
        make_df(spark, "emp_topic", records(envelopes)).repartition(8), EMPLOYEES
    )
    events = (
        get_accepted_events(classified_df)
        .select("msg_offset", "cdc_ts_ms", "emp_id", "salary")
        .collect()
    )
    actual = {row[0]: row[1:] for row in events}
    actual |= dict(
        get_rejected_records(classified_df).select("msg_offset", "reason").collect()
    )
    mismatches = [
        (v, actual[n], reference_decode(v))
        for n, v in enumerate(envelopes)
        if actual[n] != reference_decode(v)
    ]
    assert mismatches[:3] == []
    assert len(events) > 1_000
