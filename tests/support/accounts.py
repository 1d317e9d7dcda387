"""Test account addresses, encoded independently of the library under test."""

from __future__ import annotations

import base64
import binascii
import struct

# Fake public keys with no corresponding secret keys.
KEYS = [bytes(32), bytes([255] * 32), bytes(range(32)), bytes(range(100, 132))]


def address(key: bytes, version: int = 6 << 3) -> str:
    payload = bytes([version]) + key
    return base64.b32encode(
        payload + struct.pack("<H", binascii.crc_hqx(payload, 0))
    ).decode()
