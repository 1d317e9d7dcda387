"""Test address and transaction envelope encoding against a standard library reference encoding."""

from __future__ import annotations

import base64
import struct
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallymill.functions.addresses import encode_account_address, decode_account_address
from tallymill.operators.envelopes import decode_envelopes, encode_envelopes
from tallymill.operators.settlement import PayerAccount
from tallymill.queries.weekly import payment_envelope_files, weekly_payment_batches
from tallymill.sources import schemas
from tests.support.accounts import KEYS, address
from tests.support.compare import collect_sorted_rows
from tests.support.rows import day, payout, registration, write_inputs

AMOUNTS = [Decimal("0.01"), Decimal("2.68"), Decimal("90000000000000.99")]


def batches(spark, count: int = 1, destination=address):
    payments = [
        (index, "app", destination(key), amount, "native")
        for index, (key, amount) in enumerate(zip(KEYS[1:], AMOUNTS, strict=True))
    ]
    rows = [
        (n, address(KEYS[0]), 2**40 + n, 300, 0, 0, None, payments)
        for n in range(count)
    ]
    return spark.createDataFrame(rows, schemas.PAYMENT_BATCHES)


def test_address_and_key_round_trip(spark):
    pairs = sorted((key.hex().upper(), address(key)) for key in KEYS)
    converted_df = spark.createDataFrame(pairs, "key string, address string").select(
        decode_account_address(col("address")).alias("key"),
        encode_account_address(col("key")).alias("address"),
    )
    assert collect_sorted_rows(converted_df) == pairs


def test_invalid_address_decodes_to_null(spark):
    valid = address(KEYS[2])
    invalid = [
        valid[:9] + "7" + valid[10:],
        valid[:-1],
        valid + "\n",
        valid.lower(),
        "",
        None,
    ]
    df = spark.createDataFrame(
        [(a,) for a in [*invalid, address(KEYS[2], 18 << 3)]], "a string"
    )
    assert df.filter(decode_account_address(col("a")).isNotNull()).isEmpty()


def test_encoded_envelope_matches_expected_bytes(spark):
    header = struct.pack(">i32sIqIQQiI", 0, KEYS[0], 300, 2**40, 1, 0, 0, 0, 3)
    payments = [
        struct.pack(">Iii32siq", 0, 1, 0, key, 0, int(amount * 100_000))
        for key, amount in zip(KEYS[1:], AMOUNTS, strict=True)
    ]
    expected = base64.b64encode(b"".join([header, *payments, bytes(8)])).decode()
    assert collect_sorted_rows(encode_envelopes(batches(spark))) == [(0, expected)]


def test_envelope_decodes_to_original_batch(spark):
    decoded = decode_envelopes(encode_envelopes(batches(spark))).first()
    assert (decoded.source, decoded.sequence, decoded.fee) == (
        address(KEYS[0]),
        2**40,
        300,
    )
    assert decoded.operations == list(zip(map(address, KEYS[1:]), AMOUNTS, strict=True))


def test_encoding_raises_on_invalid_destination_address(spark):
    with pytest.raises(Exception, match="not a valid account address: nowhere"):
        encode_envelopes(batches(spark, destination=lambda _: "nowhere")).collect()


def test_envelope_files_match_batches_and_rerun_clears_stale_envelopes(spark, tmp_path):
    apps = [f"app{i:02}" for i in range(51)]
    keys = {app: bytes([i] * 32) for i, app in enumerate(apps)}
    account = PayerAccount("TREASURY", 7, address(KEYS[2]))
    settings = {"run_date": day(21), "account": account, "root": str(tmp_path)}

    def write_payment_inputs(name: str, entries: list[tuple[str, str | None]]) -> str:
        return write_inputs(
            tmp_path / name,
            payout_history=[payout(app, spend=1.25 + i) for i, app in enumerate(apps)],
            developer_wallets=[registration(app, app) for app in apps],
            wallet_addresses=[
                {"entry_id": entry_id, "wallet": wallet, "address": wallet_address}
                for entry_id, (wallet, wallet_address) in enumerate(entries)
            ],
        )

    def read_envelope_payments() -> list[tuple]:
        records = []
        for batch in range(3):
            if raw := base64.b64decode(
                (tmp_path / str(day(21)) / f"xdr{batch}.xdr").read_text()
            ):
                source, fee, sequence = struct.unpack_from(">4x32sIq", raw)
                assert source == KEYS[2]
                payments = struct.iter_unpack(">12x32s4xq", raw[76:-8])
                records += [(batch, sequence, fee, *payment) for payment in payments]
        return records

    corrected_entries = [
        (apps[0], "mistyped"),
        *((app, address(key)) for app, key in keys.items()),
    ]
    input_dir = write_payment_inputs("first", corrected_entries)
    batches_df = weekly_payment_batches(spark, input_dir, **settings)
    expected = collect_sorted_rows(
        batches_df, "batch", "sequence", "fee", "destination", "amount"
    )
    payment_envelope_files(spark, input_dir, **settings)
    assert read_envelope_payments() == [
        (*header, keys[app], amount * 100_000) for *header, app, amount in expected
    ]

    null_address_dir = write_payment_inputs(
        "second", [*corrected_entries, *((app, None) for app in apps[24:50])]
    )
    summary_df = payment_envelope_files(spark, null_address_dir, **settings)
    assert {row[:3] for row in read_envelope_payments()} == {(0, 8, 2_400), (2, 9, 100)}
    assert collect_sorted_rows(summary_df, "batch", "payments", "total_amount") == [
        (0, 24, 306),
        (2, 1, 51.25),
    ]
    assert spark.read.json(str(tmp_path / str(day(21)) / "unaddressed")).count() == 26
