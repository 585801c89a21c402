"""Forecast daily watch time per country."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    lead,
    lit,
    log,
    median,
    percentile,
    sequence,
    try_divide,
    weekday,
    zeroifnull,
)

from playtally.functions.numbers import total
from playtally.functions.times import with_event_date
from playtally.sources.scratch import checkpoint, materialize

# Half-lives of the recency weights: one for the level, one for all slowly changing components.
_LEVEL_HALF_LIFE_DAYS = 10
_SEASONALITY_HALF_LIFE_DAYS = 28
_WEIGHT_SCALE = 10**6
_GROWTH_LAG_WEEKS = (1, 2, 3, 4)


def forecast_watch_time(
    playbacks: DataFrame, cutoff: date, horizon_days: int = 7, damping: float = 0.98
) -> DataFrame:
    """Return forecast and actual watch time per country for the ``horizon_days`` after ``cutoff``.

    The forecast is the service-wide level extrapolated with a damped trend, multiplied by the
    weekday factor and the country's share. Each day's growth is the previous day's multiplied by
    ``damping``, which must be below 1. Level, trend and factors are recency-weighted medians over
    all days with playbacks, so they are robust to a missing or double-counted day.
    """
    daily_by_country = materialize(
        with_event_date(playbacks.filter(isnotnull("country")))
        .groupBy("country", "event_date")
        .agg(total("watched_seconds").alias("actual_seconds"))
    )
    history = daily_by_country.filter(col("event_date") <= cutoff)
    last_date = history.agg(F.max("event_date")).first()[0] or cutoff
    age_days = datediff(lit(last_date), "event_date")
    seconds = greatest("actual_seconds", lit(0)).cast("double")
    daily_totals = checkpoint(
        history.groupBy(
            age_days.alias("age"), weekday("event_date").alias("weekday")
        ).agg(F.sum(seconds).alias("seconds"))
    )
    # Growth, weekday factors and level are in log space, so they are additive.
    growth = _estimate_daily_growth(daily_totals)
    daily_totals = daily_totals.withColumn(
        "as_of_last_day", log("seconds") + growth * col("age")
    )
    weekday_factors = _compute_weekday_factors(daily_totals)
    level, weighted_total = (
        daily_totals.join(weekday_factors, "weekday")
        .agg(
            _recency_weighted_median(
                col("as_of_last_day") - col("factor"), _LEVEL_HALF_LIFE_DAYS
            ),
            F.sum(
                col("seconds") * _decay_weight(col("age"), _SEASONALITY_HALF_LIFE_DAYS)
            ),
        )
        .first()
    )

    share = try_divide(
        F.sum(seconds * _decay_weight(age_days, _SEASONALITY_HALF_LIFE_DAYS)),
        lit(weighted_total or 0.0),
    )
    forecast_dates = sequence(
        lit(cutoff + timedelta(1)), lit(cutoff + timedelta(horizon_days))
    )
    trend = growth * damping * (1 - F.pow(lit(damping), -age_days)) / (1 - damping)
    forecast = exp((level or 0.0) + trend + zeroifnull("factor")) * col("share")
    return (
        history.groupBy("country")
        .agg(zeroifnull(share).alias("share"))
        .withColumn("event_date", explode(forecast_dates))
        .join(daily_by_country, ["country", "event_date"], "left")
        .join(weekday_factors, weekday("event_date") == col("weekday"), "left")
        .fillna(0, "actual_seconds")
        .select(
            "country",
            "event_date",
            "actual_seconds",
            forecast.alias("forecast_seconds"),
        )
    )


def _decay_weight(age_days: Column, half_life_days: int) -> Column:
    return F.pow(lit(0.5), age_days / half_life_days)


def _recency_weighted_median(value: Column | str, half_life_days: int) -> Column:
    """Return a median aggregate whose weights decay with age but never reach zero."""
    return percentile(
        value, 0.5, floor(_decay_weight(col("age"), half_life_days) * _WEIGHT_SCALE) + 1
    )


def _compute_weekday_factors(daily_totals: DataFrame) -> DataFrame:
    """Estimate each weekday's seasonal factor as its typical log ratio to the weekly median."""
    weekly_median = median("as_of_last_day").over(
        Window.partitionBy(floor(col("age") / 7))
    )
    log_ratios = daily_totals.withColumn("ratio", col("as_of_last_day") - weekly_median)
    return log_ratios.groupBy("weekday").agg(
        _recency_weighted_median("ratio", _SEASONALITY_HALF_LIFE_DAYS).alias("factor")
    )


def _estimate_daily_growth(daily_totals: DataFrame) -> float:
    """Estimate median daily log growth, comparing each day with the same weekday in prior weeks."""
    weekday_window = Window.partitionBy("weekday").orderBy("age")

    def growth_rate(lag_weeks: int) -> Column:
        prior_seconds, prior_age = (
            lead(name, lag_weeks).over(weekday_window) for name in ("seconds", "age")
        )
        return (log("seconds") - log(prior_seconds)) / (prior_age - col("age"))

    rates = daily_totals.withColumn(
        "rates", array(*map(growth_rate, _GROWTH_LAG_WEEKS))
    )
    rates = rates.select("age", explode("rates").alias("rate"))
    return (
        rates.agg(
            _recency_weighted_median("rate", _SEASONALITY_HALF_LIFE_DAYS)
        ).first()[0]
        or 0.0
    )
