"""Reports that detect shared accounts and shared manifest IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    struct,
    when,
)

from playtally.functions.ids import is_non_empty, strip_prefix
from playtally.functions.times import DAY, floor_to_interval, to_timestamp
from playtally.operators.plays import filter_known_clients, to_playback_intervals
from playtally.scaling.graphs import connected_components
from playtally.scaling.joins import skew_safe_join, with_key_count
from playtally.scaling.ordered import max_preceding, with_running_aggregates
from playtally.sources.scratch import checkpoint


def account_sharing(playbacks: DataFrame) -> DataFrame:
    """Find clients that start a play while another of their plays is active in another country.

    Avoids a self-join by comparing each start only with the preceding play that ends last. If
    their countries differ, they overlap until the earlier of the two end times. A start counts
    as a clash if any such overlap extends past it.
    """
    second = col("second")
    day = floor_to_interval(col("second"), DAY)
    plays = (
        to_playback_intervals(
            filter_known_clients(playbacks).filter(is_non_empty("country"))
        )
        .select("client_id", "country", "second", "end", "watched_seconds")
        .distinct()
    )
    multi_country_clients = (
        plays.groupBy("client_id")
        .agg(count_distinct("country").alias("countries"))
        .filter(col("countries") > 1)
    )
    starts = checkpoint(
        skew_safe_join(plays, multi_country_clients, "client_id", "inner")
        .groupBy("client_id", "countries", "second", "country")
        .agg(count("*").alias("plays"), F.max("end").alias("end"))
    )

    latest_ending = max_preceding(struct("end", "country"))
    overlap_end = when(
        col("rival.country") != col("country"), least("end", "rival.end")
    )
    overlaps = checkpoint(
        with_running_aggregates(
            starts, ["client_id"], ["second", "country"], day, rival=latest_ending
        )
        .groupBy("client_id", "countries", "second")
        .agg(F.sum("plays").alias("plays"), F.max(overlap_end).alias("overlap_end"))
    )
    is_clash = greatest("overlap_end", "earlier_end") > second
    return (
        with_running_aggregates(
            overlaps,
            ["client_id"],
            ["second"],
            day,
            earlier_end=max_preceding("overlap_end"),
        )
        .groupBy("client_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.max("countries").alias("countries"),
            F.sum(when(is_clash, col("plays"))).alias("clashes"),
            to_timestamp(F.min(when(is_clash, second))).alias("first_clash"),
        )
        .filter(col("clashes") > 0)
    )


def linked_clients(manifests: DataFrame) -> DataFrame:
    """Find rings (connected components) of two or more clients linked by shared manifest IDs.

    Each client of a manifest is linked only to that manifest's minimum client ID, which yields
    the same components as linking every pair.
    """
    manifest_clients = (
        manifests.select("manifest_id", strip_prefix("client_raw").alias("source"))
        .filter(is_non_empty("manifest_id") & is_non_empty("source"))
        .distinct()
    )
    shared_ids = (
        manifest_clients.groupBy("manifest_id")
        .agg(F.min("source").alias("target"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = skew_safe_join(manifest_clients, shared_ids, "manifest_id", "inner")
    members = connected_components(edges).toDF("client_id", "ring_id")
    return with_key_count(members, "ring_id", "ring_size")
