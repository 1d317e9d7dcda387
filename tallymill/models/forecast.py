"""Forecast each app's daily active spenders for the next week."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from tallymill.functions.ledger import APP_ID_COL
from tallymill.functions.money import zero_if_null
from tallymill.operators.spenders import compute_spender_counts
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.sources.scratch import materialize

LOOKBACK_WEEKS = 4

# Baseline forecasts used as regression features. `past` holds the daily spender counts up to the
# forecast origin, newest first: four weeks of them, or fewer near the start of the ledger.
# `season` is the seasonality weight of the target weekday across all apps.
BASELINE_FORECAST_EXPRS = (
    "season * aggregate(slice(past, 1, 7), 0D, (total, das) -> total + das) / 7",
    "season * aggregate(past, 0D, (total, das) -> total + das) / size(past)",
    "season * array_sort(slice(past, 1, 15))[CAST(least(size(past), 15) / 2 AS INT)]",
    "aggregate(same_weekday, 0D, (total, das) -> total + das) / size(same_weekday)",
)


def forecast_spenders(
    transfers: DataFrame, cutoff: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each known app's `forecast_das` and `last_week_das` for the 7 days after `cutoff`.

    A single regression over all apps and weekly origins learns how to blend the baselines. The
    forecast is the median of a Poisson count with that mean, which minimises the absolute error.
    Low-activity apps get 0, so the sum over apps is biased low. Data after `cutoff` is not read.
    """
    counts = compute_spender_counts(transfers.filter(col("date") <= cutoff), policy)
    series = materialize(
        counts.select(APP_ID_COL, datediff(lit(cutoff), "date").alias("age"), "das")
    )
    examples = _build_forecast_examples(series, _compute_weekday_weights(series))
    train_df = examples.filter("weeks_back > 0 AND level > 0")
    inference_df = examples.filter("weeks_back = 0")
    if train_df.filter("label > 0").isEmpty():
        predictions = inference_df.withColumn("prediction", col("level"))
    else:
        # A count's variance grows with its mean, so large apps are down-weighted.
        regression = LinearRegression(
            solver="normal", fitIntercept=False, regParam=1e-3, weightCol="weight"
        )
        weighted_df = train_df.withColumn("weight", 1 / (1 + col("level")))
        predictions = regression.fit(weighted_df).transform(inference_df)
    median = floor(greatest("prediction", lit(0)) + 1 / 3)
    return predictions.select(
        APP_ID_COL,
        date_add(lit(cutoff), "ahead").alias("date"),
        expr("past[7 - ahead]").alias("last_week_das"),
        median.cast("double").alias("forecast_das"),
    )


def _compute_weekday_weights(series: DataFrame) -> list[float]:
    """Return the relative spender count per weekday across all apps, indexed by `age` modulo 7."""
    totals = dict(series.groupBy(col("age") % 7).sum("das").collect())
    smoothed = [totals.get(weekday, 0) + 1 for weekday in range(7)]
    return [7 * total / sum(smoothed) for total in smoothed]


def _build_forecast_examples(
    series: DataFrame, weekday_weights: list[float]
) -> DataFrame:
    """Build one row per app, origin (`weeks_back`) and horizon (`ahead`), labelled where known."""
    # Each date is a label for the preceding origin and in the lookback window of the next four.
    week = floor(col("age") / 7).cast("int")
    origins = sequence(greatest(week - LOOKBACK_WEEKS + 1, lit(0)), week + 1)
    exploded = series.withColumn("weeks_back", explode(array_union(origins, lit([0]))))
    days_back = col("age") - 7 * col("weeks_back")
    map_entry = when(days_back < 7 * LOOKBACK_WEEKS, struct(days_back, "das"))
    known_days = series.select(F.max("age")).scalar() + 1 - 7 * col("weeks_back")
    lookback_days = greatest(least("known_days", lit(7 * LOOKBACK_WEEKS)), lit(7))

    def das_at_lag(lag: Column) -> Column:
        return zero_if_null(try_element_at("by_days_back", lag))

    return (
        exploded.groupBy(APP_ID_COL, "weeks_back")
        .agg(map_from_entries(collect_list(map_entry)).alias("by_days_back"))
        .withColumn("known_days", known_days)
        .filter("known_days >= 7 OR weeks_back = 0")
        .withColumn("past", transform(sequence(lit(0), lookback_days - 1), das_at_lag))
        .withColumn("ahead", explode(sequence(lit(1), lit(7))))
        .withColumn("season", lit(weekday_weights)[7 - col("ahead")])
        .withColumn(
            "same_weekday", expr("filter(past, (das, back) -> back % 7 = 7 - ahead)")
        )
        .withColumns(
            {
                "features": array_to_vector(array(*map(expr, BASELINE_FORECAST_EXPRS))),
                "level": expr(BASELINE_FORECAST_EXPRS[1]),
                "label": das_at_lag(-col("ahead")).cast("double"),
            }
        )
    )
