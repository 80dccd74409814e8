"""Test wire-format codecs and time bucketing against plain Python equivalents."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.samples import EPOCH, make_df, wire
from tributary.functions.clock import utc_day, utc_hour, utc_week
from tributary.functions.wire import DecimalCodec, get_codec

DECIMAL_TYPES = [
    (1, 0),
    (2, 2),
    (7, 1),
    (10, 2),
    (18, 4),
    (18, 18),
    (19, 0),
    (38, 0),
    (38, 10),
]
MONEY_CODEC = DecimalCodec(10, 2)


def evaluate(spark, sql_type: str, inputs: list, *functions) -> list[list]:
    """Apply column functions to the inputs and return one list per function, in input order."""
    df = make_df(spark, f"value {sql_type}", [{"value": value} for value in inputs])
    exprs = (
        function(F.col("value")).alias(f"f{n}") for n, function in enumerate(functions)
    )
    return [
        column.to_pylist() for column in df.coalesce(1).select(*exprs).toArrow().columns
    ]


@pytest.mark.parametrize(("precision", "scale"), DECIMAL_TYPES)
def test_decimal_codec_is_exact_near_powers_of_two_and_precision_limits(
    spark, precision, scale
):
    boundaries = [0, 10**precision, *(2**bit for bit in range(135))]
    unscaled = [
        sign * boundary + delta
        for boundary in boundaries
        for sign in (1, -1)
        for delta in (-1, 0, 1)
    ]
    amounts = [
        Decimal(f"{n}E-{scale}") if abs(n) < 10**precision else None for n in unscaled
    ]
    codec = DecimalCodec(precision, scale)

    wire_values = [wire(n) for n in unscaled] + [wire(n, length=70) for n in unscaled]
    decoded, undecodable = evaluate(
        spark, "string", wire_values, codec.decode, codec.is_undecodable
    )
    assert decoded == amounts * 2
    assert undecodable == [amount is None for amount in amounts * 2]

    [encoded] = evaluate(spark, codec.sql_type, amounts, codec.encode)
    assert encoded == [wire(n) if abs(n) < 10**precision else None for n in unscaled]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1 - 10**10, 10**10 - 1), min_size=30))
def test_decimal_codec_round_trip(spark, cents):
    amounts = [Decimal(number).scaleb(-2) for number in cents]
    [decoded] = evaluate(
        spark,
        MONEY_CODEC.sql_type,
        amounts,
        lambda v: MONEY_CODEC.decode(MONEY_CODEC.encode(v)),
    )
    assert decoded == amounts


def test_decimal_codec_reports_decode_status(spark):
    malformed = [
        "%%",
        "AA",
        "AA=",
        "A===",
        "====",
        "AA=A",
        "AAA\n",
        "AAAA\n",
        " AAA",
        "-_AA",
        "éé",
    ]
    cases = {
        None: (None, "missing"),
        "": (Decimal(0), "ok"),
        wire(-1, length=30_000): (Decimal("-0.01"), "ok"),
        wire(10**10): (None, "overflow"),
        **dict.fromkeys(malformed, (None, "malformed")),
    }
    results = evaluate(
        spark, "string", list(cases), MONEY_CODEC.decode, MONEY_CODEC.state
    )
    assert list(zip(*results, strict=True)) == list(cases.values())


def test_date_and_timestamp_decoding_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/St_Johns")
    [dates] = evaluate(spark, "int", [-1, 0, 20_000, None], get_codec("date").decode)
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), date(2024, 10, 4), None]

    micros = [-2_000_000_000_000_001, -1, 0, 4_260_000_000_000_003]
    [timestamps] = evaluate(spark, "bigint", micros, get_codec("timestamp").decode)
    assert timestamps == [EPOCH + timedelta(microseconds=us) for us in micros]


def test_time_buckets_round_down_in_utc(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    millis = [
        -86_400_001,
        -86_400_000,
        -1,
        0,
        3_599_999,
        1_744_675_199_999,
        1_744_675_200_000,
    ]
    timestamps = [EPOCH + timedelta(milliseconds=ms) for ms in millis]
    hours, days, weeks = evaluate(spark, "bigint", millis, utc_hour, utc_day, utc_week)
    assert hours == [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert days == [ts.date() for ts in timestamps]
    assert weeks == [ts.date() - timedelta(days=ts.weekday()) for ts in timestamps]
