"""Forecast weekly demand per product, using the ledger's last weeks as a holdout set.

The forecast blends a SKU's long-run mean with its recent, exponentially smoothed level. All SKUs share
one blend weight, since most are too sparse to fit individually. The weight is fitted by least squares
on rolling-origin backtests, so it stays near zero when recent demand is just noise.
The same backtests select the smoothing factor.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    date_add,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
)

from tallyhouse.analytics.demand import weekly_demand
from tallyhouse.analytics.ledger import first_movement_date, last_movement_date
from tallyhouse.functions.measures import is_issue, safe_ratio, sum_if
from tallyhouse.functions.times import week_of, weeks_between
from tallyhouse.scratch import materialize

# Weeks between backtest origins, and the minimum weeks of history each origin needs.
BACKTEST_STRIDE = 2
MIN_BACKTEST_HISTORY = 8

SMOOTHING_FACTORS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def demand_forecast(
    movements: DataFrame, weeks: int = 4, hold_out: bool = True
) -> DataFrame:
    """Return a weekly ``forecast_qty`` over a horizon of ``weeks`` weeks for each previously issued SKU.

    With ``hold_out``, the horizon is the ledger's last weeks, which are excluded from training and whose demand
    is returned as ``actual_qty``. Otherwise the horizon starts after the ledger ends, and ``actual_qty`` is null.
    """
    forecast_start = date_add(week_of(col("today")), 7 * (1 - weeks if hold_out else 1))
    weekly = materialize(
        weekly_demand(movements.filter(is_issue()))
        .withColumns(
            {
                "today": last_movement_date(movements),
                "first_day": first_movement_date(movements),
            }
        )
        .select(
            "sku",
            "week",
            "demand",
            forecast_start.alias("start"),
            weeks_between(col("week"), forecast_start).alias("weeks_ago"),
            weeks_between(week_of(col("first_day")), forecast_start).alias(
                "known_weeks"
            ),
        )
    )
    levels = materialize(_levels(weekly.filter(col("weeks_ago") > 0), weeks))

    smoothing_index, weight = _select_smoothing_params(levels)
    forecast = greatest(col("mean") + weight * col("drifts")[smoothing_index], lit(0.0))
    actual = coalesce("demand", lit(0 if hold_out else None))
    return (
        levels.filter(col("origin") == 0)
        .withColumn("forecast_qty", forecast)
        .withColumn(
            "week",
            explode(array(*[date_add("start", 7 * week) for week in range(weeks)])),
        )
        .join(
            weekly.filter(col("weeks_ago") <= 0).select("sku", "week", "demand"),
            ["sku", "week"],
            "left",
        )
        .select(
            "sku",
            col("week").alias("week_start"),
            actual.alias("actual_qty"),
            "forecast_qty",
        )
    )


def _levels(train_df: DataFrame, weeks: int) -> DataFrame:
    """Compute demand statistics per SKU and ``origin`` (weeks before the forecast start).

    ``mean`` is the mean demand before the origin. ``drifts`` (one smoothed level per smoothing factor) and
    ``outcome`` (mean demand over the next ``weeks`` weeks) are expressed as deviations from it.
    """
    backtest_origins = sequence(
        lit(weeks), greatest("known_weeks", lit(weeks)), lit(BACKTEST_STRIDE)
    )
    lag = col("weeks_ago") - col("origin")
    history_weeks = col("history")
    mean = sum_if(lag > 0, col("demand")) / history_weeks

    def compute_drift(alpha: float) -> Column:
        weighted_sum = sum_if(lag > 0, col("demand") * F.pow(1 - alpha, lag - 1))
        return weighted_sum * alpha / (1 - F.pow(1 - alpha, history_weeks)) - mean

    return (
        train_df.withColumn("origin", explode(array_prepend(backtest_origins, 0)))
        .withColumn("history", col("known_weeks") - col("origin"))
        .filter((col("origin") == 0) | (history_weeks >= MIN_BACKTEST_HISTORY))
        .groupBy("sku", "start", "origin", "history")
        .agg(
            mean.alias("mean"),
            array(*map(compute_drift, SMOOTHING_FACTORS)).alias("drifts"),
            (sum_if(lag.between(1 - weeks, 0), col("demand")) / weeks - mean).alias(
                "outcome"
            ),
        )
    )


def _select_smoothing_params(levels: DataFrame) -> tuple[int, float]:
    """Return the index into ``SMOOTHING_FACTORS`` that minimizes backtest error, and its fitted blend weight.

    Errors are scaled by volume so that the best-selling SKU does not dominate the fit.
    """
    backtests = levels.filter((col("origin") > 0) & (col("mean") > 0))
    scaled_drift = col("drift") / (col("mean") + 1)
    sum_xy = F.sum(scaled_drift * col("outcome"))
    sum_xx = F.sum(scaled_drift * col("drift"))
    weight = F.round(least(greatest(safe_ratio(sum_xy, sum_xx), lit(0.0)), lit(1.0)), 6)
    fits = (
        backtests.select(
            "mean", "outcome", posexplode("drifts").alias("choice", "drift")
        )
        .groupBy("choice")
        .agg(
            weight.alias("weight"),
            (weight * (2 * sum_xy - weight * sum_xx)).alias("gain"),
        )
    )
    return fits.orderBy(desc("gain"), "choice").select("choice", "weight").first() or (
        0,
        0.0,
    )
