"""Schemas for the input tables, date-partitioned tables and exported documents."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallymill.functions.money import CENTS_DECIMAL

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
DOUBLE = DoubleType()
LONG = LongType()
INTEGER = IntegerType()
BOOLEAN = BooleanType()
BINARY = BinaryType()


def schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields`, followed by one nullable field per keyword argument."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


TRANSFERS = schema(
    date=DATE,
    source=STRING,
    destination=STRING,
    amount=DOUBLE,
    memo_text=STRING,
    tx_hash=STRING,
    memo_protocol=STRING,
    digital_service_id=STRING,
    tx_details=STRING,
    time=TIMESTAMP,
    digital_service_name=STRING,
    business_unit=STRING,
    app_wallet_sender=STRING,
    app_wallet_recipient=STRING,
    app_wallet_sender_2=STRING,
    app_wallet_recipient_2=STRING,
    tx_type=STRING,
    user_wallet_id=STRING,
    loaded_at=TIMESTAMP,
)

FEED_LINES = schema(line_id=LONG, file_name=STRING, line_text=STRING)

FEED_RECORD = schema(
    tx_hash=STRING,
    date=DATE,
    time=TIMESTAMP,
    source=STRING,
    destination=STRING,
    amount=DOUBLE,
    tx_type=STRING,
    digital_service_id=STRING,
    digital_service_name=STRING,
    memo_text=STRING,
)

HOLDINGS = schema(
    wallet=STRING,
    date=DATE,
    min_balance=DOUBLE,
    end_of_day_balance=DOUBLE,
    digital_service_name=STRING,
    digital_service_id=STRING,
)

BUY_DEMAND = schema(
    digital_service_id=STRING,
    digital_service_name=STRING,
    earn_minus_spends=DOUBLE,
    total_buy_demand_payouts=DOUBLE,
    min_balance=DOUBLE,
    buy_demand=DOUBLE,
    date=DATE,
)

PAYOUTS = schema(
    digital_service_id=STRING,
    digital_service_name=STRING,
    spend_payout=DOUBLE,
    hold_payout=DOUBLE,
    buy_payout=DOUBLE,
    total_payout=DOUBLE,
    date=DATE,
)

INPUT_SCHEMAS = {
    "transfers": TRANSFERS,
    "transfer_feed": FEED_LINES,
    "developer_wallets": schema(
        digital_service_name=STRING,
        wallet=STRING,
        purpose=STRING,
        digital_service_id=STRING,
    ),
    "opening_holdings": HOLDINGS,
    "payout_history": PAYOUTS,
    "legacy_payouts": schema(digital_service_id=STRING, amount=DOUBLE),
    "app_contacts": schema(digital_service_id=STRING, contact=STRING, email=STRING),
    "payout_deductions": schema(digital_service_id=STRING, amount=CENTS_DECIMAL),
    "wallet_reviews": schema(
        review_id=LONG, wallet=STRING, reviewed_on=DATE, is_fake=BOOLEAN
    ),
    "wallet_addresses": schema(entry_id=LONG, wallet=STRING, address=STRING),
    "track_proportions": schema(
        day=DATE, spend_proportion=DOUBLE, hold_proportion=DOUBLE, buy_proportion=DOUBLE
    ),
    "carryover_additions": schema(date=DATE, amount=DOUBLE),
}

PAYOUT_CSV = schema(
    row_index=LONG,
    digital_service_id=STRING,
    spend_payout=CENTS_DECIMAL,
    hold_payout=CENTS_DECIMAL,
    buy_payout=CENTS_DECIMAL,
    total_payout=CENTS_DECIMAL,
    digital_service_name=STRING,
    wallet=STRING,
    contact=STRING,
    email=STRING,
)

LEADERBOARD_DOCUMENT = schema(
    data=ArrayType(schema(rank=LONG, app=STRING, pay=CENTS_DECIMAL)),
    config=schema(start_date=STRING, end_date=STRING),
)

PAYMENT_BATCHES = schema(
    batch=LONG,
    source=STRING,
    sequence=LONG,
    fee=LONG,
    min_time=LONG,
    max_time=LONG,
    memo=STRING,
    operations=ArrayType(
        schema(
            op_index=INTEGER,
            digital_service_id=STRING,
            destination=STRING,
            amount=CENTS_DECIMAL,
            asset=STRING,
        )
    ),
)


def spender_buckets(tier_columns: list[str]) -> StructType:
    """Build the spender bucket table's schema, with one count column per policy tier."""
    return schema(
        das=LONG,
        **dict.fromkeys(tier_columns, LONG),
        max_payout_feb_onwards=LONG,
        max_payout_jan=LONG,
        digital_service_id=STRING,
        digital_service_name=STRING,
        date=DATE,
    )
