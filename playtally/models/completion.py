"""Predict at the start of a playback whether it will be watched to completion."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from playtally.functions.numbers import watched_tenths
from playtally.functions.times import with_event_date
from playtally.models.classifier import with_predicted_probability
from playtally.scaling.joins import skew_safe_join
from playtally.sources.scratch import materialize

_START_KEY = ("event_time", "client_id", "content_id", "device")
_COMPLETION_RATE_KEYS = ("client_id", "content_id", "device", "series_title")

# Smoothing pseudo-count that shrinks rates based on few starts toward the overall rate.
_PRIOR_STARTS = 10


def predict_completion(
    playbacks: DataFrame, cutoff: date, holdout_modulus: int = 4
) -> DataFrame:
    """Predict the probability that each playback started after ``cutoff`` is at least 90% watched.

    The features are the duration and the historical completion rates of the client, content,
    device and series. One in ``holdout_modulus`` historical starts is held out for training and
    excluded from the rates used in training, to avoid target leakage.
    """
    is_after_cutoff = col("event_date") > cutoff
    is_holdout = pmod(xxhash64(*_START_KEY), lit(holdout_modulus)) == 0
    starts = materialize(
        with_event_date(
            playbacks.filter(col("duration_seconds") > 0).filter(
                isnotnull("watched_seconds")
            )
        )
        .groupBy(*_START_KEY, is_after_cutoff.alias("is_later"))
        .agg(
            F.max(watched_tenths() >= 9).alias("completed"),
            F.min("duration_seconds").alias("duration_seconds"),
            F.min(xxhash64("series_title")).alias("series_title"),
        )
        .withColumn("held_out", is_holdout & ~col("is_later"))
    )
    history = starts.filter(~col("is_later"))
    (overall_rate,) = history.agg(
        (count_if("completed") + 1) / (count("*") + 2)
    ).first()

    features_df = starts.filter(col("is_later") | col("held_out"))
    features = [log("duration_seconds")]
    for key in _COMPLETION_RATE_KEYS:
        target_encodings = history.groupBy(key).agg(
            _relative_log_odds(lit(True), overall_rate).alias(f"{key}_all"),
            _relative_log_odds(~col("held_out"), overall_rate).alias(f"{key}_rest"),
        )
        features_df = skew_safe_join(
            features_df, target_encodings, key, match_nulls=True
        )
        log_odds = when(col("is_later"), col(f"{key}_all")).otherwise(
            col(f"{key}_rest")
        )
        features.append(zeroifnull(log_odds))
    features_df = materialize(features_df)
    scoring_df = features_df.filter(col("is_later"))
    train_df = features_df.filter(col("held_out"))
    predictions = with_predicted_probability(
        scoring_df, train_df, features, "completed"
    )
    return predictions.select(*_START_KEY, "completed", "probability")


def _relative_log_odds(condition: Column, overall_rate: float) -> Column:
    """Aggregate starts matching ``condition`` into a smoothed log odds ratio vs. ``overall_rate``."""
    completed = count_if(condition & col("completed")) + _PRIOR_STARTS * overall_rate
    abandoned = count_if(condition & ~col("completed")) + _PRIOR_STARTS * (
        1 - overall_rate
    )
    return log(completed / abandoned * (1 - overall_rate) / overall_rate)
