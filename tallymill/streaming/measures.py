"""Streaming jobs that update the metrics of the three payout tracks between daily runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from tallymill.functions.dates import time_bucket
from tallymill.functions.ledger import (
    APP_ID_COL,
    APP_NAME_COL,
    all_not_null,
    is_eligible,
    is_spending,
    spend_tier,
)
from tallymill.functions.money import (
    TOKEN_DECIMAL,
    cast_amounts_to_double,
    zero_if_null,
    tokens,
)
from tallymill.operators import accounts, balances
from tallymill.operators.activity import signed_flow
from tallymill.operators.demand import uncovered_demand
from tallymill.operators.sets import union_by_name
from tallymill.operators.spenders import compute_spender_totals, count_spenders_by_tier
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.session import run_in_parallel
from tallymill.sources import schemas
from tallymill.sources.schemas import (
    LONG,
    DATE,
    BOOLEAN,
    DOUBLE,
    STRING,
    TIMESTAMP,
    schema,
)
from tallymill.sources.scratch import Scratch
from tallymill.sources.tables import read_table, overwrite_table
from tallymill.streaming.job import StreamJob
from tallymill.streaming.state import StateTable


class SpenderBucketStream(StreamJob):
    """Maintains daily spender tiers and claims per app, updating tiers as spend totals grow."""

    def __init__(
        self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        super().__init__(spark, root)
        self.policy = policy
        key_schema = schema(date=DATE, digital_service_id=STRING)
        count_fields = [
            f
            for f in schemas.spender_buckets(policy.tier_columns)
            if f.dataType == LONG
        ]
        self.counts = [field.name for field in count_fields]
        totals_schema = schema(*key_schema, source=STRING, total=TOKEN_DECIMAL)
        self.totals = StateTable(
            spark,
            f"{root}/totals",
            totals_schema,
            "source",
            [*key_schema.names, "source"],
        )
        self.buckets = StateTable(
            spark,
            f"{root}/buckets",
            schema(*key_schema, *count_fields),
            APP_ID_COL,
            key_schema.names,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        spending_df = stream_df.filter(is_spending(self.policy))
        return spending_df.select(
            "date", APP_ID_COL, APP_NAME_COL, "tx_type", "source", "amount"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        """Subtract the batch's spenders from their old tier counts and add them to the new ones."""
        batch_totals_df = scratch.save(compute_spender_totals(batch_df, self.policy))
        old_totals_df = scratch.save(
            self.totals.matching(batch_totals_df.select(self.totals.key), batch_id)
        )
        new_totals_df = (
            union_by_name(old_totals_df, batch_totals_df)
            .groupBy(self.totals.key)
            .agg(F.sum("total").alias("total"))
        )

        def count_by_tier(totals_df: DataFrame) -> DataFrame:
            tiered_df = totals_df.withColumn(
                "tier", spend_tier(col("total"), self.policy)
            )
            return count_spenders_by_tier(tiered_df, self.policy)

        partial_counts_df = union_by_name(
            self.buckets.matching(
                batch_totals_df.select(self.buckets.key).distinct(), batch_id
            ),
            count_by_tier(old_totals_df).withColumns(
                {name: -col(name) for name in self.counts}
            ),
            count_by_tier(new_totals_df),
        )
        sum_exprs = (F.sum(name).alias(name) for name in self.counts)
        self.totals.record(batch_id, new_totals_df)
        self.buckets.record(
            batch_id, partial_counts_df.groupBy(self.buckets.key).agg(*sum_exprs)
        )

    def result(self) -> DataFrame:
        return self.buckets.read()


class WalletBalanceStream(StreamJob):
    """Maintains each tracked wallet's minimum and closing balance for dates with activity.

    A late transfer only requires re-sorting the legs in its own wallet and time bucket. Its date
    is then recomputed from the stored bucket aggregates, and the wallet's later dates from their
    stored daily movements.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        registry_df: DataFrame,
        opening_balances_df: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(spark, root)
        self.registry = registry_df
        self.openings = opening_balances_df
        self.policy = policy
        daily_key = schema(wallet=STRING, date=DATE)
        bucket_key = schema(wallet=STRING, date=DATE, slot=LONG)
        movement_fields = schema(
            legs=LONG,
            inflow=TOKEN_DECIMAL,
            net_change=TOKEN_DECIMAL,
            lowest_change=TOKEN_DECIMAL,
        )
        leg_fields = schema(
            time=TIMESTAMP, tx_hash=STRING, incoming=BOOLEAN, amount=TOKEN_DECIMAL
        )
        balance_fields = schema(
            digital_service_id=STRING, min_balance=DOUBLE, end_of_day_balance=DOUBLE
        )
        totals_schema = schema(wallet=STRING, net_change=TOKEN_DECIMAL)
        create_table = partial(StateTable, spark, spread_by="wallet")
        self.legs = create_table(f"{root}/legs", schema(*bucket_key, *leg_fields))
        self.slots = create_table(
            f"{root}/slots", schema(*bucket_key, *movement_fields), key=bucket_key.names
        )
        self.balances = create_table(
            f"{root}/balances",
            schema(*daily_key, *movement_fields, *balance_fields),
            key=daily_key.names,
        )
        self.totals = create_table(f"{root}/totals", totals_schema, key=["wallet"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "date", "time", "tx_hash", "source", "destination", "amount"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        legs_df = balances.get_tracked_legs(batch_df, self.registry, self.policy)
        legs_df = scratch.save(
            legs_df.withColumn("slot", time_bucket("time", balances.TIME_BUCKET_MICROS))
        )
        stored_legs_df = self.legs.matching(
            legs_df.select(self.slots.key).distinct(), batch_id
        )
        buckets_df = scratch.save(
            balances.aggregate_bucket_movements(legs_df.unionByName(stored_legs_df))
        )
        stored_buckets_df = self.slots.matching(
            buckets_df.select(self.balances.key), batch_id
        )
        daily_df = balances.roll_up_bucket_movements(
            _upsert(stored_buckets_df, buckets_df, self.slots.key)
        )
        opening_dates_df = self.openings.select(
            "wallet", col("date").alias("opened_on")
        )
        updates_df = scratch.save(
            daily_df.join(opening_dates_df, "wallet").filter("date > opened_on")
        )

        balances_df, totals_df = self._corrected(updates_df, batch_id, scratch)
        tables = (self.legs, self.slots, self.balances, self.totals)
        table_updates = zip(
            tables, (legs_df, buckets_df, balances_df, totals_df), strict=True
        )
        run_in_parallel(
            self.spark,
            [partial(table.record, batch_id, df) for table, df in table_updates],
        )

    def result(self) -> DataFrame:
        return self.balances.read().selectExpr(
            "wallet",
            "date",
            APP_ID_COL,
            "legs AS moves",
            "min_balance",
            "end_of_day_balance",
        )

    def _corrected(
        self, updates_df: DataFrame, batch_id: int, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Recompute each updated wallet's total net change and balances from its first changed date.

        The starting balance is derived from the stored total minus the net changes on or after
        that date, which avoids reading earlier dates.
        """
        first_dates_df = updates_df.groupBy("wallet").agg(F.min("date").alias("since"))
        date_filter = (
            col("date") >= updates_df.select(F.min("date").cast("string")).first()[0]
        )
        stored_df = self.balances.matching(
            updates_df.select("wallet"), batch_id, date_filter
        )
        stale_df = scratch.save(
            stored_df.join(first_dates_df, "wallet")
            .filter("date >= since")
            .drop(APP_ID_COL)
        )
        prior_changes_df = union_by_name(
            self.totals.matching(updates_df.select("wallet"), batch_id),
            stale_df.selectExpr("wallet", "-net_change AS net_change"),
            first_dates_df.select("wallet"),
        )
        movements_df = _upsert(stale_df, updates_df, self.balances.key)

        def sum_by_wallet(changes_df: DataFrame) -> DataFrame:
            return changes_df.groupBy("wallet").agg(
                zero_if_null(F.sum("net_change")).alias("net_change")
            )

        starting_balances_df = self.openings.join(
            sum_by_wallet(prior_changes_df), "wallet"
        ).withColumn(
            "end_of_day_balance", tokens("end_of_day_balance") + col("net_change")
        )
        totals_df = sum_by_wallet(union_by_name(prior_changes_df, movements_df))
        return (
            balances.compute_movement_balances(starting_balances_df, movements_df),
            totals_df,
        )


def _upsert(
    target_df: DataFrame, updates_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    return union_by_name(target_df.join(updates_df, key_cols, "left_anti"), updates_df)


class BuyDemandStream(StreamJob):
    """Maintains each eligible app's uncovered buy demand from a running total per app."""

    output_mode = "complete"
    columns = schema(
        digital_service_id=STRING,
        last_date=DATE,
        earn_minus_spends=DOUBLE,
        total_buy_demand_payouts=DOUBLE,
        buy_demand=DOUBLE,
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        payouts: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(spark, root)
        self.payouts, self.policy = payouts, policy
        self.path = f"{root}/buy_demand"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        flows_df = stream_df.filter(all_not_null(APP_ID_COL)).withColumn(
            "flow", signed_flow()
        )
        return flows_df.groupBy(APP_ID_COL).agg(
            bool_or(is_eligible(self.policy)).alias("eligible"),
            F.max(when(all_not_null("flow"), col("date"))).alias("last_date"),
            F.sum("flow").alias("earn_minus_spends"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        payout_totals_df = (
            accounts.to_account_entries(self.payouts)
            .groupBy(APP_ID_COL)
            .agg(*accounts.account_aggregates())
        )
        demand_df = (
            batch_df.filter(col("eligible") & all_not_null("last_date"))
            .join(payout_totals_df, APP_ID_COL, "left")
            .withColumn("total_buy_demand_payouts", zero_if_null("buy_paid"))
            .withColumn("buy_demand", uncovered_demand())
        )
        overwrite_table(
            cast_amounts_to_double(demand_df.select(self.columns.names)), self.path
        )

    def result(self) -> DataFrame:
        return read_table(self.spark, self.path, self.columns)
