"""Encode and decode account addresses for the payment network.

An address is the base32 encoding of 35 bytes: a version byte, a 32-byte public key, and a
little-endian CRC-16/XMODEM checksum of both. Keys are represented as uppercase hex strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    conv,
    format_string,
    lit,
    lpad,
    regexp_extract_all,
    shiftleft,
    shiftright,
    substring,
    transform,
    translate,
    when,
)

ACCOUNT_VERSION = "30"

# The RFC 4648 base32 alphabet, and the digits that `conv` uses for the same values.
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RADIX32_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

# A five-byte block encodes to eight base32 digits or ten hex digits.
_DIGITS_PER_BLOCK = {32: 8, 16: 10}


def encode_account_address(public_key: Column) -> Column:
    """Encode a hex public key as an account address."""
    payload = concat(lit(ACCOUNT_VERSION), public_key)
    return translate(
        _convert_base(concat(payload, _checksum(payload)), 16, 32),
        _RADIX32_ALPHABET,
        _BASE32_ALPHABET,
    )


def decode_account_address(address: Column) -> Column:
    """Return an address's public key, or null if its format, version or checksum is invalid."""
    decoded = _convert_base(
        translate(address, _BASE32_ALPHABET, _RADIX32_ALPHABET), 32, 16
    )
    payload = substring(decoded, 1, 66)
    is_valid = (
        address.rlike(r"\A[A-Z2-7]{56}\z")
        & payload.startswith(ACCOUNT_VERSION)
        & decoded.endswith(_checksum(payload))
    )
    return when(is_valid, substring(payload, 3, 64))


def _split_into_blocks(text: Column, block_size: int) -> Column:
    return regexp_extract_all(text, lit(f".{{{block_size}}}"), 0)


def _convert_base(digits: Column, from_base: int, to_base: int) -> Column:
    converted_blocks = transform(
        _split_into_blocks(digits, _DIGITS_PER_BLOCK[from_base]),
        lambda block: lpad(
            conv(block, from_base, to_base), _DIGITS_PER_BLOCK[to_base], "0"
        ),
    )
    return array_join(converted_blocks, "")


def _checksum(payload: Column) -> Column:
    def update_crc(crc: Column, hex_byte: Column) -> Column:
        high_byte = shiftright(crc, 8).bitwiseXOR(conv(hex_byte, 16, 10).cast("int"))
        high_byte = high_byte.bitwiseXOR(shiftright(high_byte, 4))
        poly_term = high_byte.bitwiseXOR(shiftleft(high_byte, 5)).bitwiseXOR(
            shiftleft(high_byte, 12)
        )
        return shiftleft(crc, 8).bitwiseXOR(poly_term).bitwiseAND(0xFFFF)

    def to_little_endian_hex(crc: Column) -> Column:
        return format_string("%02X%02X", crc % 256, shiftright(crc, 8))

    return aggregate(
        _split_into_blocks(payload, 2), lit(0), update_crc, to_little_endian_hex
    )
