"""Tests for decoding Kafka records into typed CDC events. Malformed records are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from tests.samples import make_envelope, make_df, image, record, records, values, wire
from tributary import TableSpec
from tributary.hr import EMPLOYEES, PAY_ITEMS
from tributary.operators.decode import (
    get_accepted_events,
    decode_changes,
    get_rejected_records,
    wrap_bare_payloads,
    classify_records,
)
from tributary.operators.inspection import profile_field_types
from tributary.sources.topic import KafkaSettings, kafka_to_records

VALID_ENVELOPE = make_envelope("c", 1, after=image(1))


def topic(spark, *record_values, name="hr.public.emp"):
    return make_df(
        spark, "emp_topic", [row | {"topic": name} for row in records(record_values)]
    )


def test_invalid_records_are_rejected_with_first_error_and_raw_bytes(spark):
    expected_reasons = {
        b"": "bad_json",
        b"[" + VALID_ENVELOPE + b"]": "bad_json",
        VALID_ENVELOPE[:-1]: "bad_json",
        VALID_ENVELOPE + b" x": "bad_json",
        VALID_ENVELOPE + b"," + VALID_ENVELOPE: "bad_json",
        VALID_ENVELOPE + b'],"x":[': "bad_json",
        VALID_ENVELOPE + b'],"x":[1': "bad_json",
        VALID_ENVELOPE + b'],"closed":true} junk': "bad_json",
        VALID_ENVELOPE + b',{"closed":true}],"closed":true} junk': "bad_json",
        b'1],"values":[' + VALID_ENVELOPE: "bad_json",
        VALID_ENVELOPE.replace(b"Sales", b"Sal\xff"): "bad_json",
        VALID_ENVELOPE.replace(b'"', b"'"): "bad_json",
        b'{"op":"c","ts_ms":1,"after":{"emp_id":1}}': "no_payload",
        b'{"payload":"text"}': "no_payload",
        make_envelope("t", None): "bad_op",
        make_envelope("C", 1, after=image(1)): "bad_op",
        make_envelope("c", "1", after=image(None)): "no_time",
        make_envelope("c", 1, after=image("1", salary="%%")): "no_key",
        make_envelope("c", 1, after=image(2**63)): "no_key",
        make_envelope("c", 1, after=image(1, cents=10**10)): "bad_salary",
        make_envelope(
            "u", 1, before=image(1, salary="%%"), after=image(1)
        ): "bad_salary",
    }
    classified_df = classify_records(
        topic(spark, VALID_ENVELOPE, None, *expected_reasons), EMPLOYEES
    )
    assert (
        dict(values(get_rejected_records(classified_df), "msg_value", "reason"))
        == expected_reasons
    )
    assert values(get_accepted_events(classified_df), "msg_offset") == [0]


def test_bare_payload_is_recovered_from_quarantine(spark):
    payload = json.dumps(json.loads(VALID_ENVELOPE)["payload"]).encode()
    quarantined = get_rejected_records(
        classify_records(
            topic(spark, b"{}", payload, payload[:-1], VALID_ENVELOPE), EMPLOYEES
        )
    )
    recovered = decode_changes(wrap_bare_payloads(quarantined), EMPLOYEES)
    assert values(recovered, "msg_offset", "emp_id", "salary") == [(1, 1, 100)]


def test_profiles_json_field_types_regardless_of_nested_content(spark):
    after = rb'{"y":{"a":1,"a":2},"n":1e999,"s":"5","q\":":"{\":","e":[],"b":false,"z":null}'
    double_encoded = rb'{"payload":{"after":"{\"x\":1}"}}'
    malformed = rb'{"payload":{"after":{"x":"\q"}}}'
    records_df = topic(
        spark, b'{"payload":{"after":' + after + b"}}", double_encoded, malformed
    )
    assert dict(
        values(profile_field_types(records_df, EMPLOYEES), "field_name", "json_type")
    ) == {
        "y": "object",
        "n": "number",
        "s": "string",
        'q":': "string",
        "e": "array",
        "b": "boolean",
        "z": "null",
    }


def test_type_mismatch_yields_null_without_affecting_other_fields(spark):
    after = image(
        5_000_000_000,
        hire_date="yesterday",
        status=5,
        email="a@example.test",
        extra=[1],
    )
    events = decode_changes(
        topic(spark, make_envelope("c", 1, after=after, lsn="9")), EMPLOYEES
    )
    assert values(events, "emp_id", "cdc_lsn", "hire_date", "status", "email") == [
        (5_000_000_000, None, None, "5", "a@example.test")
    ]


@pytest.mark.parametrize(
    ("rule", "hired"), [("coalesce", date(1970, 1, 11)), ("op", None)]
)
def test_image_rule_controls_whether_update_can_set_column_to_null(spark, rule, hired):
    update_envelope = make_envelope(
        "u", 1, before=image(1, hire_date=10), after=image(1, hire_date=None)
    )
    delete_envelope = make_envelope("d", 2, before=image(2, hire_date=0))
    events = decode_changes(
        topic(spark, update_envelope, delete_envelope), EMPLOYEES, image=rule
    )
    assert values(events, "emp_id", "hire_date") == [(1, hired), (2, date(1970, 1, 1))]


def test_unknown_image_rule_raises(spark):
    with pytest.raises(ValueError, match="image must be"):
        decode_changes(topic(spark, VALID_ENVELOPE), EMPLOYEES, image="after")


def test_malformed_record_yields_null_row_when_validation_is_disabled(spark):
    events = decode_changes(
        topic(spark, VALID_ENVELOPE[:-1], None, VALID_ENVELOPE),
        EMPLOYEES,
        validate=False,
    )
    assert values(events, "msg_offset", "cdc_op", "emp_id") == [
        (0, None, None),
        (2, "c", 1),
    ]


def test_other_topics_are_ignored(spark):
    assert decode_changes(
        topic(spark, VALID_ENVELOPE, name="hr.archive.emp"), EMPLOYEES
    ).isEmpty()


def test_table_spec_can_limit_decimal_validation_to_selected_value(spark):
    item = {"emp_id": 1, "item_code": "BONUS"}
    invalid_before = make_envelope(
        "u", 1, before=item | {"amount": "?"}, after=item | {"amount": wire(-5)}
    )
    partial_key = make_envelope("c", 1, after={"emp_id": 2})
    events = decode_changes(
        topic(spark, invalid_before, partial_key, name=PAY_ITEMS.topic), PAY_ITEMS
    )
    assert values(events, "emp_id", "amount") == [(1, Decimal("-0.0005"))]


def test_column_names_do_not_collide_with_envelope_fields(spark):
    names = ("key", "topic", "source", "before", "reason", "op", "select")
    spec = TableSpec("hr", "public", "emp", ("key",), dict.fromkeys(names, "string"))
    envelope = make_envelope("c", 1, after={name: name.upper() for name in names})
    events = get_accepted_events(classify_records(topic(spark, envelope), spec))
    assert values(events.select(*names)) == [tuple(name.upper() for name in names)]


def test_converts_kafka_source_rows_to_records(spark):
    expected_df = make_df(spark, "emp_topic", [record(7, VALID_ENVELOPE, partition=3)])
    kafka_columns = (
        "offset",
        "topic",
        "partition",
        "key",
        "value",
        "timestamp",
        "timestampType",
    )
    converted_df = kafka_to_records(
        expected_df.toDF(*kafka_columns).select(*sorted(kafka_columns))
    )
    assert converted_df.schema == expected_df.schema
    assert converted_df.collect() == expected_df.collect()


def test_kafka_reader_starts_at_earliest_offset_and_tolerates_data_loss():
    assert KafkaSettings.from_env({}) is None
    # The broker address and password are dummy values.
    settings = KafkaSettings.from_env(
        {
            "TRIBUTARY_KAFKA_SERVERS": "broker.test:9092",
            "TRIBUTARY_KAFKA_OPTIONS": '{"kafka.ssl.key.password": "made-up"}',
        }
    )
    assert settings.reader_options("hr.public.emp").items() >= {
        ("kafka.bootstrap.servers", "broker.test:9092"),
        ("kafka.ssl.key.password", "made-up"),
        ("subscribe", "hr.public.emp"),
        ("startingOffsets", "earliest"),
        ("failOnDataLoss", "false"),
    }
    assert "maxOffsetsPerTrigger" not in settings.reader_options("hr.public.emp")
    assert "made-up" not in repr(settings)
