"""Entry points that run each model on a snapshot folder.

The default cutoffs hold out later days for evaluation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.models import communities, players
from playtally.models.churn import predict_churn
from playtally.models.completion import predict_completion
from playtally.models.forecast import forecast_watch_time
from playtally.models.genres import predict_genres
from playtally.models.recommendations import recommend
from playtally.models.tastes import cluster_by_taste
from playtally.sources.snapshot import Snapshot

DEFAULT_CUTOFF = date(2024, 2, 18)
DEFAULT_CHURN_CUTOFF = date(2024, 2, 11)


def content_recommendations(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten unseen content items for each client."""
    return recommend(Snapshot(spark, folder).playbacks, cutoff)


def churn_prediction(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CHURN_CUTOFF
) -> DataFrame:
    """Predict each recently active client's probability of no playback in the next two weeks."""
    return predict_churn(Snapshot(spark, folder).playbacks, cutoff)


def completion_prediction(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the completion probability of each playback started after ``cutoff``."""
    return predict_completion(Snapshot(spark, folder).playbacks, cutoff)


def watch_time_forecast(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast daily watch time per country one week ahead, for delivery capacity planning."""
    return forecast_watch_time(Snapshot(spark, folder).playbacks, cutoff)


def viewer_taste_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster clients into eight audience groups by their share of watch time per genre."""
    return cluster_by_taste(Snapshot(spark, folder).playbacks)


def genre_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's genre, to fill in missing genres and flag likely mislabels."""
    return predict_genres(Snapshot(spark, folder).objects)


def content_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Group content by audience overlap, to build collections that span genres and channels."""
    return communities.detect_content_communities(Snapshot(spark, folder).playbacks)


def abnormal_player_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score manifest ids by deviation from human viewing, to detect scrapers and restreams."""
    snapshot = Snapshot(spark, folder)
    return players.score_abnormal_players(snapshot.manifests, snapshot.segments)
