"""Streaming jobs that monitor traffic: volume per app, user sessions and earn-spend alerts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from tallymill.functions.dates import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    time_bucket,
    utc_date,
)
from tallymill.functions.ledger import (
    APP_ID_COL,
    DISBURSEMENT_TYPES,
    SPENDING_TYPES,
    all_not_null,
    has_type,
)
from tallymill.functions.money import TOKEN_DECIMAL, token_sum
from tallymill.functions.windows import preceding_rows_window
from tallymill.operators.sets import union_by_name
from tallymill.sources.loads import LoadLog
from tallymill.sources.schemas import LONG, DATE, DOUBLE, STRING, TIMESTAMP, schema
from tallymill.sources.scratch import Scratch
from tallymill.sources.tables import VersionedTable, dates_of
from tallymill.streaming.job import StreamJob
from tallymill.streaming.state import StateTable


class AppVolumeStream(StreamJob):
    """Aggregates app traffic in event-time windows of `window_hours`, sliding by `slide_hours`.

    Each transfer is counted once, in a tumbling window of `slide_hours`. The sliding windows are
    rolled up from those stored aggregates.
    """

    output_mode = "update"
    measures = schema(
        transfer_count=LONG,
        earned=TOKEN_DECIMAL,
        spent=TOKEN_DECIMAL,
        p2p_amount=TOKEN_DECIMAL,
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        window_hours: int = 24,
        slide_hours: int = 6,
    ) -> None:
        super().__init__(spark, root)
        if window_hours % slide_hours:
            raise ValueError("window_hours must be a multiple of step_hours")
        self.window = f"{window_hours} hours"
        self.step = f"{slide_hours} hours"
        volume_schema = schema(
            *self.measures, step_start=TIMESTAMP, digital_service_id=STRING, date=DATE
        )
        self.steps = VersionedTable(spark, root, "app_volume", volume_schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        grouped = stream_df.filter(all_not_null(APP_ID_COL)).groupBy(
            window("time", self.step), APP_ID_COL
        )
        return grouped.agg(
            count("*").alias("transfer_count"),
            token_sum(has_type(*DISBURSEMENT_TYPES)).alias("earned"),
            token_sum(has_type("spend")).alias("spent"),
            token_sum(has_type("p2p")).alias("p2p_amount"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        key_exprs = {
            "step_start": col("window.start"),
            "date": utc_date("window.start"),
        }
        # Materialize the batch even if its revision is already applied, to commit the state store.
        updates_df = scratch.save(batch_df.withColumns(key_exprs).drop("window"))

        def upsert() -> tuple[list[date], DataFrame]:
            dates = dates_of(updates_df)
            unchanged_df = self.steps.read(dates).join(
                updates_df, ["step_start", APP_ID_COL], "left_anti"
            )
            return dates, unchanged_df.unionByName(updates_df)

        self.steps.revise(batch_id, upsert)

    def result(self) -> DataFrame:
        metric_cols = self.measures.names
        return (
            self.steps.read()
            .groupBy(window("step_start", self.window, self.step), APP_ID_COL)
            .agg(*(F.sum(name).alias(name) for name in metric_cols))
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                APP_ID_COL,
                *metric_cols,
            )
        )


class SessionStream(StreamJob):
    """Sessionizes transfers per user and app, splitting on gaps longer than `gap_minutes`.

    Sessions are stored by end date. A late transfer can extend a session or merge two.
    """

    keys = ("user_wallet_id", APP_ID_COL)

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = 30) -> None:
        super().__init__(spark, root)
        self.pause = gap_minutes * MICROS_PER_MINUTE
        session_schema = schema(
            user_wallet_id=STRING,
            digital_service_id=STRING,
            first_time=TIMESTAMP,
            last_time=TIMESTAMP,
            transfer_count=LONG,
            spent=TOKEN_DECIMAL,
            date=DATE,
        )
        key_cols = [*self.keys, "first_time"]
        self.sessions = StateTable(
            spark, f"{root}/sessions", session_schema, "user_wallet_id", key_cols
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(all_not_null(*self.keys)).select(
            *self.keys, "time", "tx_type", "amount"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        # Transfers in the same gap-sized time bucket share a session, so pre-aggregating reduces
        # even the busiest wallet to a few rows per day before sorting.
        partial_sessions_df = batch_df.groupBy(
            *self.keys, time_bucket("time", self.pause).alias("slot")
        ).agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            count("*").alias("transfer_count"),
            token_sum(has_type(*SPENDING_TYPES)).alias("spent"),
            lit(True).alias("changed"),
        )
        partial_sessions_df = scratch.save(partial_sessions_df)
        lookback_date = utc_date(
            timestamp_micros(unix_micros(F.min("first_time")) - self.pause)
        )
        date_filter = (
            col("date")
            >= partial_sessions_df.select(lookback_date.cast("string")).first()[0]
        )
        users_df = partial_sessions_df.select(*self.keys)
        stored_df = scratch.save(
            self.sessions.matching(users_df, batch_id, date_filter)
        )
        merged_df = scratch.save(
            self._merge(union_by_name(stored_df, partial_sessions_df))
        )
        superseded_df = stored_df.join(merged_df, self.sessions.key, "left_anti")
        self.sessions.record(
            batch_id, merged_df.filter("changed"), removed=superseded_df
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("date")

    def _merge(self, intervals_df: DataFrame) -> DataFrame:
        """Merge each user's activity intervals that are separated by at most the session gap."""
        previous_end = F.max("last_time").over(
            preceding_rows_window(self.keys, "first_time")
        )
        is_new_session = (
            unix_micros("first_time") - unix_micros(previous_end) > self.pause
        )
        cumulative_range_window = Window.partitionBy(*self.keys).orderBy("first_time")
        return (
            intervals_df.withColumn("after_pause", is_new_session)
            .withColumn(
                "session", count_if("after_pause").over(cumulative_range_window)
            )
            .groupBy(*self.keys, "session")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.sum("transfer_count").alias("transfer_count"),
                F.sum("spent").alias("spent"),
                bool_or("changed").alias("changed"),
                utc_date(F.max("last_time")).alias("date"),
            )
            .drop("session")
        )


class EarnSpendAlertStream(StreamJob):
    """Emits an alert when a wallet spends an earned amount in the same app within `seconds`.

    The alert is emitted by the micro-batch that completes the pair, regardless of arrival order.
    """

    def __init__(self, spark: SparkSession, root: str, seconds: int = 600) -> None:
        super().__init__(spark, root)
        if not 0 < seconds <= 86_400:
            raise ValueError("seconds must be positive and at most one day")
        self.reach = seconds * MICROS_PER_SECOND
        key_schema = schema(digital_service_id=STRING, wallet=STRING, amount=DOUBLE)
        event_schema = schema(
            *key_schema, tx_type=STRING, tx_hash=STRING, time=TIMESTAMP, date=DATE
        )
        alert_schema = schema(
            *key_schema,
            earn_tx_hash=STRING,
            earn_time=TIMESTAMP,
            spend_tx_hash=STRING,
            spend_time=TIMESTAMP,
            date=DATE,
        )
        self.halves = LoadLog(spark, root, "earns_and_spends", event_schema)
        self.alerts = LoadLog(spark, root, "alerts", alert_schema)
        self.logs = [self.halves, self.alerts]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        user_wallet = when(has_type("earn"), col("destination")).otherwise(
            col("source")
        )
        return (
            stream_df.filter(has_type("earn", "spend") & (col("amount") > 0))
            .select(
                APP_ID_COL,
                user_wallet.alias("wallet"),
                "amount",
                "tx_type",
                "tx_hash",
                "time",
            )
            .filter(all_not_null(APP_ID_COL, "wallet"))
            .withColumn("date", utc_date("time"))
        )

    def absorb(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        self.halves.record(batch_id, batch_df)
        candidates_df = self.halves.read(
            day + timedelta(days=offset)
            for day in self.halves.dates_in(batch_id)
            for offset in (-1, 0, 1)
        )
        new_df = candidates_df.filter(f"load_id = {batch_id}")
        old_df = candidates_df.filter(f"load_id < {batch_id}")
        self.alerts.record(
            batch_id,
            self._pairs(new_df, candidates_df).unionByName(self._pairs(old_df, new_df)),
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("date", "load_id")

    def _pairs(
        self, earn_candidates_df: DataFrame, spend_candidates_df: DataFrame
    ) -> DataFrame:
        """Range join earns to spends, using time buckets to compare only rows close in time."""
        join_keys = [APP_ID_COL, "wallet", "amount"]
        bucket = time_bucket("time", self.reach)
        earns_df = earn_candidates_df.filter(has_type("earn")).select(
            *join_keys,
            col("tx_hash").alias("earn_tx_hash"),
            col("time").alias("earn_time"),
            explode(array(bucket, bucket + 1)).alias("slot"),
        )
        spends_df = spend_candidates_df.filter(has_type("spend")).select(
            *join_keys,
            col("tx_hash").alias("spend_tx_hash"),
            col("time").alias("spend_time"),
            "date",
            bucket.alias("slot"),
        )
        elapsed_micros = unix_micros("spend_time") - unix_micros("earn_time")
        return earns_df.join(spends_df, [*join_keys, "slot"]).filter(
            elapsed_micros.between(0, self.reach)
        )
