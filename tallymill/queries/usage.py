"""Dashboard queries for app usage and user engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics import engagement, overlap, sketches
from tallymill.functions.money import cast_amounts_to_double
from tallymill.sources.inputs import Inputs
from tallymill.sources.scratch import resolve_output_root


def volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up transfers, transactions, users and volume by date, business unit, app and type."""
    return cast_amounts_to_double(
        engagement.volume_rollup(Inputs(spark, folder).transfers)
    )


def rolling_active_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """Count each app's distinct spenders over rolling 1-, 7- and 30-day windows."""
    return engagement.rolling_active_spenders(Inputs(spark, folder).transfers)


def spender_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention for each cohort of new spenders."""
    return engagement.spender_retention(Inputs(spark, folder).transfers)


def tier_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count each app's tier transitions between a spender's successive active days."""
    return engagement.tier_transitions(Inputs(spark, folder).transfers)


def top_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten spenders per app and week."""
    return cast_amounts_to_double(
        engagement.top_spenders(Inputs(spark, folder).transfers)
    )


def activation_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the new wallets that earn and then spend within their first week."""
    return engagement.activation_funnel(Inputs(spark, folder).transfers)


def shared_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairs of apps that have spenders in common."""
    return overlap.shared_spenders(Inputs(spark, folder).transfers)


def approx_active_spenders(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Store a sketch per date and app, and merge them into daily, weekly and all-time counts."""
    sketch_store = sketches.SpenderSketches(spark, resolve_output_root(spark, root))
    sketch_store.update(Inputs(spark, folder).transfers)
    return sketch_store.estimates()


def approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each app's quantiles of daily spend per wallet, for evaluating tier thresholds."""
    return sketches.compute_spend_quantiles(Inputs(spark, folder).transfers)


def approx_busiest_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """Find wallets with more than 0.2% of all journal legs and flag the registered ones."""
    inputs = Inputs(spark, folder)
    return sketches.find_heavy_hitter_wallets(
        inputs.transfers, inputs.developer_wallets
    )
