"""Reward programme rules, defined as an immutable configuration object passed to every job."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields
from datetime import date, timedelta

from tallymill.functions.dates import DateRange

TRACKS = ("spend", "hold", "buy")


@dataclass(frozen=True)
class Tier:
    """A bucket of daily spend per wallet, ranging from `floor` up to the next tier's floor."""

    column: str
    floor: int
    reward: int


@dataclass(frozen=True)
class Policy:
    """Eligibility, reward, budget and settlement settings."""

    # Internal and unattributed traffic, excluded from spend and buy rewards.
    excluded_ids: tuple[str, ...] = ("own1", "own2", "own3", "other")
    excluded_names: tuple[str, ...] = ("HouseApp", "other", "anonymous", "TestApp")

    # Reward per daily spender: flat before `tiered_from`, tiered from that date on.
    flat_reward: int = 15_000
    tiered_from: date = date(2020, 2, 1)
    tiers: tuple[Tier, ...] = (
        Tier("s1_9", 1, 3_000),
        Tier("s10_99", 10, 6_000),
        Tier("s100_999", 100, 12_000),
        Tier("s1000", 1_000, 30_000),
    )

    # Daily interest rate on holdings (about 50% a year) and the wallet purposes it applies to.
    hold_rate: float = 0.00136986301
    tracked_purposes: tuple[str, ...] = ("hold", "reward")

    # The budget accrues daily after `accrual_anchor`; unpaid budget is spread until `horizon`.
    daily_budget: float = 500_000_000.0
    accrual_anchor: date = date(2019, 12, 31)
    horizon: date = date(2021, 1, 1)

    # A track's top app has its share reduced above the threshold; a sole earner gets the ceiling.
    monopoly_threshold: float = 1 / 2
    monopoly_ceiling: float = 2 / 3

    # A date is processed at noon on the next day, and reported three weeks after its week began.
    processing_delay_hours: int = 36
    report_lag_days: int = 21
    report_days: int = 7

    # Settings for weekly settlement on the payment network.
    treasury_wallet: str = "TREASURY"
    payout_purpose: str = "reward"
    batch_size: int = 25
    fee_per_payment: int = 100

    def __post_init__(self) -> None:
        floors = [tier.floor for tier in self.tiers]
        if not floors or floors != sorted(set(floors)):
            raise ValueError("tiers must have strictly increasing floors")
        if not 0 < self.monopoly_threshold < self.monopoly_ceiling <= 1:
            raise ValueError("expected 0 < monopoly_threshold < monopoly_ceiling <= 1")
        if self.batch_size < 1 or self.report_days < 1:
            raise ValueError("batch_size and report_days must be at least 1")

    @classmethod
    def from_toml(cls, path: str) -> Policy:
        """Load a policy from TOML, with defaults for omitted fields. Tiers are an array of tables."""
        with open(path, "rb") as file:
            settings = tomllib.load(file)
        if unknown_fields := sorted(
            settings.keys() - {field.name for field in fields(cls)}
        ):
            raise ValueError(
                f"unknown policy fields in {path}: {', '.join(unknown_fields)}"
            )
        if "tiers" in settings:
            settings["tiers"] = [Tier(**tier) for tier in settings["tiers"]]
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in settings.items()}
        )

    @property
    def tier_columns(self) -> list[str]:
        """Names of the per-tier spender count columns."""
        return [tier.column for tier in self.tiers]

    @property
    def first_date(self) -> date:
        """The first date eligible for payouts."""
        return self.accrual_anchor + timedelta(days=1)

    def report_week(self, run_date: date) -> DateRange:
        """Return the date range that a weekly run on `run_date` reports and settles."""
        start_date = run_date - timedelta(days=self.report_lag_days)
        return DateRange(start_date, start_date + timedelta(days=self.report_days - 1))

    def require_before_horizon(self, day: date) -> None:
        """Raise if `day` is on or after the horizon, when no days remain to allocate carryover."""
        if day >= self.horizon:
            raise ValueError(
                f"{day} is not before the programme's horizon, {self.horizon}"
            )


DEFAULT_POLICY = Policy()
