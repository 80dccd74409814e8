"""Native Spark expressions that encode and decode column values in JSON row images.

Dates are encoded as epoch days and timestamps as epoch microseconds. A decimal is encoded as the
padded base64 of its unscaled value, a variable-length big-endian two's complement integer.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_TYPES = frozenset(
    {"string", "boolean", "smallint", "int", "bigint", "float", "double"}
)
_DECIMAL_TYPE = re.compile(r"decimal\((\d+), ?(\d+)\)")
MAX_PRECISION = 38

# Spark's base conversion is limited to 64 bits, so wider decimals are split into two words.
_WORD_MODULUS = Decimal(2**64)
_HEX_DIGITS_PER_WORD = 16
_ONE_WORD_PRECISION = 18

# Match redundant sign extension: leading hex digits or bytes that only repeat the sign bit.
_SIGN_EXTENSION_DIGITS = r"\A(?:0+(?=[0-7])|F+(?=[89A-F]))"
_SIGN_EXTENSION_BYTES = r"\A(?:(00)+(?=[0-7])|(FF)+(?=[89A-F]))"


def _identity(value: Column) -> Column:
    return value


@dataclass(frozen=True)
class Codec:
    """Codec for a type that is native to JSON or converted by a pair of built-in functions."""

    wire_type: str
    decode: Callable[[Column], Column] = _identity
    encode: Callable[[Column], Column] = _identity


@dataclass(frozen=True)
class DecimalCodec:
    """Lossless conversion between base64 strings and ``decimal(precision, scale)``."""

    precision: int
    scale: int
    wire_type: str = "string"

    @property
    def sql_type(self) -> str:
        return f"decimal({self.precision},{self.scale})"

    def decode(self, encoded: Column) -> Column:
        """Decode to a decimal, or null on malformed input or overflow. An empty string is zero."""
        valid_base64 = F.when(encoded == "", "AA==").when(is_base64(encoded), encoded)
        hex_digits = F.regexp_replace(
            F.hex(F.unbase64(valid_base64)), _SIGN_EXTENSION_DIGITS, ""
        )
        if self.precision <= _ONE_WORD_PRECISION:
            decimal_value = _decode_one_word(hex_digits) * Decimal(1).scaleb(
                -self.scale
            )
        else:
            decimal_value = F.concat(
                _decode_two_words(hex_digits), F.lit(f"E-{self.scale}")
            )
        return decimal_value.try_cast(self.sql_type)

    def is_undecodable(self, encoded: Column) -> Column:
        """Flag non-null values that fail to decode, skipping valid base64 too short to overflow."""
        max_safe_bytes = (10**self.precision - 1).bit_length() // 8
        is_safe = is_base64(encoded, max_digits=math.ceil(8 * max_safe_bytes / 6))
        return encoded.isNotNull() & ~is_safe & self.decode(encoded).isNull()

    def state(self, encoded: Column) -> Column:
        """Return the decode status: 'ok', 'missing', 'malformed' or 'overflow'."""
        return (
            F.when(encoded.isNull(), "missing")
            .when(~self.is_undecodable(encoded), "ok")
            .when(is_base64(encoded), "overflow")
            .otherwise("malformed")
        )

    def encode(self, value: Column) -> Column:
        """Encode a decimal as base64 using the fewest bytes possible (at least one)."""
        decimal_value = value.cast(self.sql_type)
        if self.precision <= _ONE_WORD_PRECISION:
            hex_digits = _pad_to_word(
                F.hex((decimal_value * Decimal(10**self.scale)).cast("bigint"))
            )
        else:
            number_format = "0" * (self.precision - self.scale) + "." + "0" * self.scale
            magnitude = F.translate(
                F.to_char(decimal_value, F.lit(number_format)), ". ", ""
            )
            hex_digits = _encode_two_words(
                magnitude.cast(f"decimal({MAX_PRECISION},0)"), decimal_value < 0
            )
        return F.base64(
            F.unhex(F.regexp_replace(hex_digits, _SIGN_EXTENSION_BYTES, ""))
        )


def get_codec(sql_type: str) -> Codec | DecimalCodec:
    """Return the codec for a Spark SQL type, or raise ``ValueError`` if it is unsupported."""
    if sql_type in _PLAIN_TYPES:
        return Codec(sql_type)
    if sql_type == "date":
        return Codec("int", F.date_from_unix_date, F.unix_date)
    if sql_type == "timestamp":
        return Codec("bigint", F.timestamp_micros, F.unix_micros)
    if decimal_match := _DECIMAL_TYPE.fullmatch(sql_type):
        precision, scale = map(int, decimal_match.groups())
        if max(scale, 1) <= precision <= MAX_PRECISION:
            return DecimalCodec(precision, scale)
    raise ValueError(f"the type {sql_type!r} has no wire encoding")


def is_base64(text: Column, max_digits: int | None = None) -> Column:
    """Check that ``text`` is padded standard base64. Spark's decoder ignores invalid characters."""
    quantifier = "*+" if max_digits is None else f"{{0,{max_digits}}}+"
    return (F.octet_length(text) % 4 == 0) & text.rlike(
        rf"\A[A-Za-z0-9+/]{quantifier}={{0,2}}\z"
    )


def _pad_to_word(hex_digits: Column) -> Column:
    return F.lpad(hex_digits, _HEX_DIGITS_PER_WORD, "0")


def _decode_one_word(hex_digits: Column) -> Column:
    """Left-align the hex digits in a 64-bit word, then shift right to sign-extend the value."""
    left_aligned = F.conv(F.rpad(hex_digits, _HEX_DIGITS_PER_WORD, "0"), 16, -10).cast(
        "bigint"
    )
    padding_bits = 4 * (_HEX_DIGITS_PER_WORD - F.octet_length(hex_digits))
    unscaled = F.call_function(
        "shiftright", left_aligned, F.when(padding_bits >= 0, padding_bits)
    )
    return unscaled.cast("decimal(19,0)")


def _invert_bits_if(is_negative: Column, hex_digits: Column) -> Column:
    """Invert all bits if negative, mapping the two's complement of ``-n`` to ``n - 1`` and back."""
    inverted = F.translate(hex_digits, "0123456789ABCDEF", "FEDCBA9876543210")
    return F.when(is_negative, inverted).otherwise(hex_digits)


def _decode_two_words(hex_digits: Column) -> Column:
    """Decode two's complement hex to a base-10 string, or null if the result exceeds 38 digits."""
    is_negative = hex_digits >= "8"
    padded_hex = F.lpad(
        _invert_bits_if(is_negative, hex_digits), 2 * _HEX_DIGITS_PER_WORD, "0"
    )
    high, low = (
        F.conv(F.substring(padded_hex, start, _HEX_DIGITS_PER_WORD), 16, 10).cast(
            "decimal(20,0)"
        )
        for start in (1, 1 + _HEX_DIGITS_PER_WORD)
    )
    magnitude = F.try_add(
        F.try_multiply(high, F.lit(_WORD_MODULUS)), low + is_negative.cast("int")
    )
    signed = F.concat(F.when(is_negative, "-").otherwise(""), magnitude.cast("string"))
    return F.when(F.octet_length(hex_digits) <= 2 * _HEX_DIGITS_PER_WORD, signed)


def _encode_two_words(magnitude: Column, is_negative: Column) -> Column:
    bits = magnitude - is_negative.cast("int")
    high = F.hex(F.call_function("div", bits, F.lit(_WORD_MODULUS)))
    low = F.conv((bits % _WORD_MODULUS).cast("string"), 10, 16)
    return _invert_bits_if(is_negative, F.concat(_pad_to_word(high), _pad_to_word(low)))
