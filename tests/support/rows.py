"""Builders for synthetic input rows. Columns a test doesn't set are null or use safe defaults."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.sources import schemas

DAY = date(2020, 2, 1)


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the UTC timestamp at the given offset from the start of `DAY`."""
    return datetime.combine(DAY, time(), UTC) + timedelta(
        hours=hours, **timedelta_kwargs
    )


def make_transfer(
    tx_type, source, destination, amount, event_time=None, app="A", **overrides
) -> dict:
    event_time = event_time or at(12)
    return {
        "tx_type": tx_type,
        "source": source,
        "destination": destination,
        "amount": amount,
        "date": event_time.date(),
        "time": event_time,
        "loaded_at": event_time,
        "tx_hash": f"tx-{event_time.isoformat()}",
        "digital_service_id": app,
        "digital_service_name": overrides.pop("name", app),
        **overrides,
    }


def payout(app, on=None, spend=0.0, hold=0.0, buy=0.0, **overrides) -> dict:
    return {
        "digital_service_id": app,
        "digital_service_name": overrides.pop("name", app),
        "spend_payout": spend,
        "hold_payout": hold,
        "buy_payout": buy,
        "total_payout": spend + hold + buy,
        "date": on or DAY,
    }


def registration(wallet, app="A", purpose="reward") -> dict:
    return {"wallet": wallet, "digital_service_id": app, "purpose": purpose}


def opening(wallet, balance, app="A", on=None, **overrides) -> dict:
    return {
        "wallet": wallet,
        "date": on or day(-1),
        "min_balance": balance,
        "end_of_day_balance": balance,
        "digital_service_id": app,
        "digital_service_name": overrides.pop("name", app),
    }


def make_track_proportions(on, spend=0.5, hold=0.25, buy=0.25) -> dict:
    return {
        "day": on,
        "spend_proportion": spend,
        "hold_proportion": hold,
        "buy_proportion": buy,
    }


def make_app_amount(app, amount) -> dict:
    """Build a `legacy_payouts` or `payout_deductions` row."""
    return {"digital_service_id": app, "amount": amount}


def to_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schemas.INPUT_SCHEMAS[name])
    )


def frame(spark: SparkSession, name: str, rows: Sequence[dict] = ()) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(name, rows), schemas.INPUT_SCHEMAS[name]
    )


def write_inputs(input_dir: Path, **tables: Sequence[dict]) -> str:
    """Write every input table to `input_dir` as Parquet. Omitted tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in schemas.INPUT_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, ())), input_dir / f"{name}.parquet"
        )
    return str(input_dir)
