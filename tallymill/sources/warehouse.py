"""Tables maintained by the daily job, and the run status of each date."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.dates import DateRange, date_partition_filter
from tallymill.functions.money import TOKEN_DECIMAL
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.sources import schemas
from tallymill.sources.files import Location
from tallymill.sources.tables import DatePartitionedTable

CARRY_FORWARD_SCHEMA = schemas.schema(
    wallet=schemas.STRING,
    opened_on=schemas.DATE,
    digital_service_id=schemas.STRING,
    amount=TOKEN_DECIMAL,
    flows=schemas.LONG,
    transfers=schemas.LONG,
    date=schemas.DATE,
)


class IncompleteDatesError(ValueError):
    """Raised when an interrupted run left incomplete dates that later payouts depend on."""


class Warehouse:
    """The five daily tables under `root`, plus carry-forward totals that let runs skip old dates.

    Parquet has no multi-table transactions. Instead, a date is marked finished after its last
    write, and marked open again before any of its partitions are modified.
    """

    def __init__(
        self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self.spark = spark
        self.root = root
        bucket_schema = schemas.spender_buckets(policy.tier_columns)
        self.spender_buckets = DatePartitionedTable(
            spark, root, "spender_buckets", bucket_schema
        )
        self.holdings = DatePartitionedTable(spark, root, "holdings", schemas.HOLDINGS)
        self.buy_demand = DatePartitionedTable(
            spark, root, "buy_demand", schemas.BUY_DEMAND
        )
        self.merged_payouts = DatePartitionedTable(
            spark, root, "merged_payouts", schemas.PAYOUTS
        )
        self.payouts = DatePartitionedTable(spark, root, "payouts", schemas.PAYOUTS)
        self.carries = DatePartitionedTable(
            spark, root, "carries", CARRY_FORWARD_SCHEMA
        )

    def import_payouts(self, payouts_df: DataFrame) -> None:
        """Import externally booked payouts, skipping dates that already have a partition."""
        self.payouts.overwrite(
            payouts_df.filter(~date_partition_filter(self.payouts.folders()))
        )

    def reopen(self, dates: DateRange) -> None:
        """Mark `dates` open and clear their partitions in each daily table, final payouts first."""
        for day in dates:
            self._run_record(day).write_text("open")
        for table in (
            self.payouts,
            self.merged_payouts,
            self.buy_demand,
            self.holdings,
            self.spender_buckets,
        ):
            table.clear(dates)

    def finish(self, day: date) -> None:
        """Mark `day` finished, meaning that every table holds its final rows for that date."""
        self._run_record(day).write_text("finished")

    def unfinished(self, dates: Iterable[date]) -> list[date]:
        """Return the given dates that no run has completed, in ascending order."""
        recorded_dates = set(Location(self.spark, f"{self.root}/runs").children())
        return [
            day
            for day in sorted(dates)
            if day.isoformat() not in recorded_dates
            or self._run_record(day).read_text() != "finished"
        ]

    def is_booked(self, day: date) -> bool:
        """Return whether the payouts for `day` are complete, from a finished run or an import."""
        if self._run_record(day).exists():
            return not self.unfinished([day])
        return not self.payouts.read([day]).isEmpty()

    def require_closed_before(self, day: date) -> None:
        """Raise if a date before `day` is still open. Dates that were never run are allowed."""
        recorded_dates = map(
            date.fromisoformat, Location(self.spark, f"{self.root}/runs").children()
        )
        if open_dates := self.unfinished(
            run_date for run_date in recorded_dates if run_date < day
        ):
            raise IncompleteDatesError(
                f"repeat the stopped run of {', '.join(map(str, open_dates))} first"
            )

    def _run_record(self, day: date) -> Location:
        return Location(self.spark, f"{self.root}/runs/{day.isoformat()}")
