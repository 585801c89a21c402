"""Churn prediction for recently active clients."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, log1p, when

from playtally.functions.numbers import total
from playtally.functions.times import with_event_date
from playtally.models.classifier import with_predicted_probability
from playtally.operators.plays import filter_known_clients
from playtally.sources.scratch import materialize

_RECENT_DAYS = 28


def predict_churn(
    playbacks: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Predict the churn probability of each client active in the 28 days up to ``cutoff``.

    Churn means no plays in the ``horizon_days`` after the cutoff. The model is trained on a
    snapshot taken one horizon earlier, whose labels are known by the cutoff. A client's tenure and
    average gap between active days use its full history. Playbacks after the cutoff are used only
    to populate ``churned`` for evaluation.
    """
    daily_plays = materialize(
        with_event_date(filter_known_clients(playbacks))
        .groupBy("client_id", "event_date")
        .agg(count("*").alias("plays"))
    )
    train_df = _build_activity_features(
        daily_plays, cutoff - timedelta(horizon_days), horizon_days
    )
    avg_gap_days = (col("days_known") - col("days_idle") + 7) / col("days_played")
    features = [
        *map(log1p, ["recent_plays", "active_days", "last_week", "last_fortnight"]),
        col("days_idle"),
        log1p("days_known"),
        log1p(col("days_idle") / avg_gap_days),
    ]
    predictions = with_predicted_probability(
        _build_activity_features(daily_plays, cutoff, horizon_days),
        train_df,
        features,
        "churned",
    )
    return predictions.select("client_id", "recent_plays", "churned", "probability")


def _build_activity_features(
    daily_plays: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build activity features and the churn label for recently active clients as of ``cutoff``."""
    age_days = datediff(lit(cutoff), "event_date")
    plays = col("plays")
    lookback_days = when(age_days >= 0, age_days)
    return (
        daily_plays.filter(age_days >= -horizon_days)
        .groupBy("client_id")
        .agg(
            total(when(lookback_days < _RECENT_DAYS, plays)).alias("recent_plays"),
            total(when(lookback_days < 7, plays)).alias("last_week"),
            total(when(lookback_days < 14, plays)).alias("last_fortnight"),
            count_if(lookback_days < _RECENT_DAYS).alias("active_days"),
            count(lookback_days).alias("days_played"),
            F.min(lookback_days).alias("days_idle"),
            F.max(lookback_days).alias("days_known"),
            (F.min(age_days) >= 0).alias("churned"),
        )
        .filter(col("recent_plays") > 0)
    )
