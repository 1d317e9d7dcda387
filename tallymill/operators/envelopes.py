"""Encode and decode payment batches as unsigned transaction envelopes in base64 XDR (RFC 4506).

An envelope consists of the transaction header, its payments, an empty extension and an empty
signature list. Every field is fixed-width, so encoding is concatenation and decoding is slicing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    base64,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    max_by,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    unbase64,
    unhex,
    when,
)

from tallymill.functions.addresses import encode_account_address, decode_account_address
from tallymill.functions.money import round_to_cents
from tallymill.operators.ordering import with_row_number
from tallymill.operators.settlement import PayerAccount, explode_payment_batches
from tallymill.policy import DEFAULT_POLICY, Policy

UNITS_PER_TOKEN = 100_000

# The fields of an envelope in wire order, with their widths in bytes.
HEADER_LAYOUT = {
    "key_type": 4,
    "source": 32,
    "fee": 4,
    "sequence": 8,
    "has_time_bounds": 4,
    "min_time": 8,
    "max_time": 8,
    "memo_type": 4,
    "payments": 4,
}
PAYMENT_LAYOUT = {
    "has_own_source": 4,
    "operation_type": 4,
    "key_type": 4,
    "destination": 32,
    "asset_type": 4,
    "amount": 8,
}
TRAILER_LAYOUT = {"extension": 4, "signatures": 4}

# Constant fields: Ed25519 keys, no memo, plain payments of the native asset, no signatures.
FIXED_FIELD_VALUES = {
    "key_type": 0,
    "has_time_bounds": 1,
    "memo_type": 0,
    "has_own_source": 0,
    "operation_type": 1,
    "asset_type": 0,
    "extension": 0,
    "signatures": 0,
}


def resolve_payment_addresses(batches: DataFrame, addresses: DataFrame) -> DataFrame:
    """Explode `batches` into payments and add each destination's network `address`, null if invalid.

    Only a wallet's latest entry is used, because its owner may no longer control an older address.
    If a wallet has no entry, its name is used as the address.
    """
    latest_addresses = addresses.groupBy(col("wallet").alias("destination")).agg(
        max_by(coalesce("address", lit("")), "entry_id").alias("address")
    )
    address = coalesce("address", "destination")
    payments = explode_payment_batches(batches).join(
        latest_addresses, "destination", "left"
    )
    return payments.withColumn(
        "address", when(decode_account_address(address).isNotNull(), address)
    )


def build_network_batches(
    payments: DataFrame, account: PayerAccount, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Regroup `resolve_payment_addresses` output into batches that use network addresses.

    Payments without an address are dropped, as are batches left empty. Fees are recomputed from
    the remaining payments, and sequence numbers stay consecutive.
    """
    operation = struct("op_index", col("address").alias("destination"), "amount")
    grouped_payments = payments.dropna(subset="address").groupBy(
        "batch", "min_time", "max_time"
    )
    batches = grouped_payments.agg(
        sort_array(collect_list(operation)).alias("operations")
    )
    return with_row_number(batches, "sequence", ["batch"]).withColumns(
        {
            "source": lit(account.address or account.wallet),
            "sequence": col("sequence") + account.sequence,
            "fee": size("operations").cast("long") * policy.fee_per_payment,
        }
    )


def encode_envelopes(batches: DataFrame) -> DataFrame:
    """Encode each batch as an `envelope`. An invalid address fails the job."""

    def encode_payment(operation: Column) -> Column:
        units = (operation["amount"] * UNITS_PER_TOKEN).cast("long")
        return _pack(
            PAYMENT_LAYOUT,
            destination=_decode_address_or_fail(operation["destination"]),
            amount=F.hex(units),
        )

    header_hex = _pack(
        HEADER_LAYOUT,
        source=_decode_address_or_fail(col("source")),
        payments=F.hex(size("operations")),
        **{name: F.hex(name) for name in ("fee", "sequence", "min_time", "max_time")},
    )
    payments_hex = array_join(transform("operations", encode_payment), "")
    envelope_base64 = base64(
        unhex(concat(header_hex, payments_hex, _pack(TRAILER_LAYOUT)))
    )
    return batches.select(
        "batch", translate(envelope_base64, "\r\n", "").alias("envelope")
    )


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add each `envelope`'s decoded source, sequence, fee and operations for review before signing."""
    envelope_hex = F.hex(unbase64("envelope"))
    header = _unpack(HEADER_LAYOUT, envelope_hex)

    def decode_payment(index: Column) -> Column:
        start = index * _hex_length(PAYMENT_LAYOUT) + _hex_length(HEADER_LAYOUT) + 1
        fields = _unpack(
            PAYMENT_LAYOUT, substring(envelope_hex, start, _hex_length(PAYMENT_LAYOUT))
        )
        return struct(
            encode_account_address(fields["destination"]).alias("destination"),
            round_to_cents(
                round_to_cents(_number(fields["amount"])) / UNITS_PER_TOKEN
            ).alias("amount"),
        )

    payment_indexes = sequence(lit(0), _number(header["payments"]).cast("int") - 1)
    return envelopes.select(
        "*",
        encode_account_address(header["source"]).alias("source"),
        _number(header["sequence"]).alias("sequence"),
        _number(header["fee"]).alias("fee"),
        transform(payment_indexes, decode_payment).alias("operations"),
    )


def summarize_envelopes(envelopes: DataFrame) -> DataFrame:
    """Summarize each envelope for the signer: sequence number, fee, payment count and total."""
    total_amount = aggregate(
        "operations.amount", round_to_cents(lit(0)), lambda acc, amount: acc + amount
    )
    return decode_envelopes(envelopes).select(
        "batch",
        "source",
        "sequence",
        "fee",
        size("operations").alias("payments"),
        total_amount.alias("total_amount"),
        "envelope",
    )


def _decode_address_or_fail(address: Column) -> Column:
    error_message = concat_ws(": ", lit("not a valid account address"), address)
    return coalesce(decode_account_address(address), raise_error(error_message))


def _number(hex_string: Column) -> Column:
    return conv(hex_string, 16, 10).cast("long")


def _hex_length(layout: Mapping[str, int]) -> int:
    return 2 * sum(layout.values())


def _pack(layout: Mapping[str, int], **hex_values: Column) -> Column:
    fields = {
        name: lit(f"{FIXED_FIELD_VALUES[name]:X}")
        for name in layout
        if name in FIXED_FIELD_VALUES
    } | hex_values
    return concat(
        *(lpad(fields[name], 2 * width, "0") for name, width in layout.items())
    )


def _unpack(layout: Mapping[str, int], hex_string: Column) -> dict[str, Column]:
    fields, start = {}, 1
    for name, width in layout.items():
        fields[name] = substring(hex_string, start, 2 * width)
        start += 2 * width
    return fields
