"""Entry points for running each audit and report against a snapshot folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.times import run_dates
from playtally.reports import (
    audience,
    bundles,
    catalog_audits,
    content,
    delivery,
    habits,
    log_audits,
    neighbours,
    reach,
    sharing,
    similarity,
    usage,
)
from playtally.sources.scratch import create_scratch_folder
from playtally.sources.snapshot import DEFAULT_DAY, DEFAULT_RUN_DATE, Snapshot
from playtally.sources.warehouse import Warehouse


def manifest_segment_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile both logs by manifest id to find unplayed manifests and unmatched segments."""
    snapshot = Snapshot(spark, folder)
    return log_audits.reconcile(snapshot.manifests, snapshot.segments)


def late_manifest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find manifests that arrived after their day was rolled up and never became playbacks."""
    snapshot = Snapshot(spark, folder)
    return log_audits.late_manifests(snapshot.manifests, snapshot.playbacks)


def watch_time_inflation(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Measure how much of each operator's watch time on ``day`` comes from duplicate rows."""
    snapshot = Snapshot(spark, folder)
    return log_audits.watch_time_inflation(
        snapshot.manifests_of(day), snapshot.segments, snapshot.catalog, day
    )


def runaway_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Find stuck or shared players: manifests watched for over twice their content's duration."""
    snapshot = Snapshot(spark, folder)
    return log_audits.runaway_manifests(
        snapshot.manifests, snapshot.segments, snapshot.catalog
    )


def watch_time_by_segment_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sum watch time by manifest day and segment day, to tune the run schedule and retention."""
    snapshot = Snapshot(spark, folder)
    return log_audits.watch_time_by_segment_day(snapshot.manifests, snapshot.segments)


def retention_loss_preview(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List days not yet rolled up that would lose watch time to the run's retention purge."""
    snapshot = Snapshot(spark, folder)
    tables = snapshot.manifests, snapshot.segments, snapshot.catalog, snapshot.playbacks
    return log_audits.retention_loss(*tables, run_dates(run_date).purge_date)


def manifest_feed_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each day's manifests against the previous week to catch silent upstream changes."""
    return log_audits.feed_drift(Snapshot(spark, folder).manifests)


def missing_content_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """List requested content missing from the catalog, with its document location and demand."""
    snapshot = Snapshot(spark, folder)
    return catalog_audits.missing_content_worklist(
        snapshot.manifests, snapshot.catalog, snapshot.routes
    )


def catalog_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate catalog entries, which multiply or split a content item's watch time."""
    snapshot = Snapshot(spark, folder)
    return catalog_audits.duplicate_listings(snapshot.catalog, snapshot.manifests)


def stale_playback_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Report plays and watch time recorded with metadata that suppliers have since revised."""
    snapshot = Snapshot(spark, folder)
    return catalog_audits.stale_playbacks(
        snapshot.playbacks, snapshot.routes, snapshot.store
    )


def object_store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each stored object by whether a catalog load can find it and whether it is used."""
    snapshot = Snapshot(spark, folder)
    return catalog_audits.object_store_audit(
        snapshot.objects, snapshot.routes, snapshot.catalog, snapshot.manifests
    )


def duration_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each duration string in the documents into seconds and flag those that needed repair."""
    return catalog_audits.duration_texts(Snapshot(spark, folder).objects)


def failed_start_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of manifests with no segment requests, by day, operator and device."""
    snapshot = Snapshot(spark, folder)
    return delivery.failed_start_rates(snapshot.manifests, snapshot.segments)


def startup_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentiles of the time to first segment, by operator and device."""
    snapshot = Snapshot(spark, folder)
    return delivery.startup_delay(snapshot.manifests, snapshot.segments)


def playback_stalls(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stalls and pauses in each playback."""
    snapshot = Snapshot(spark, folder)
    return delivery.playback_stalls(snapshot.manifests, snapshot.segments)


def approx_heavy_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Find the manifest ids that dominate each day's segment traffic, with estimated counts."""
    return delivery.heavy_manifests(Snapshot(spark, folder).segments)


def watch_time_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily plays, viewers and watch time, with country, operator and device subtotals."""
    return usage.watch_time_rollup(Snapshot(spark, folder).playbacks)


def peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peak concurrent playbacks per country and day, for capacity planning."""
    return usage.peak_concurrency(Snapshot(spark, folder).playbacks)


def hour_of_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate watch time by country, weekday and hour of day, to identify prime time."""
    return usage.hour_of_week_profile(Snapshot(spark, folder).playbacks)


def operator_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which an operator's share of plays suggests an outage or a missing feed."""
    return usage.operator_volume_anomalies(Snapshot(spark, folder).playbacks)


def approx_watch_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of watch time per channel and device."""
    return usage.watch_quantiles(Snapshot(spark, folder).playbacks)


def top_shows_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's weekly top ten series and movies by watch time."""
    return content.top_shows_weekly(Snapshot(spark, folder).playbacks)


def trending_content(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty content items that gained the most viewers in each week."""
    return content.trending_content(Snapshot(spark, folder).playbacks)


def content_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute completion rates and viewer drop-off for each content item."""
    return content.content_completion(Snapshot(spark, folder).playbacks)


def episode_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute episode-to-episode audience retention for each season."""
    return content.episode_funnel(Snapshot(spark, folder).playbacks)


def catalog_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the catalog by watch time, including content that is never played."""
    snapshot = Snapshot(spark, folder)
    return content.catalog_concentration(snapshot.catalog, snapshot.playbacks)


def content_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank content by PageRank over viewers' transitions from one item to the next."""
    return content.content_flow_rank(Snapshot(spark, folder).playbacks)


def active_clients_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily, 7-day and 28-day active clients, and new clients, for every date."""
    return audience.active_clients_rolling(Snapshot(spark, folder).playbacks)


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the clients in each weekly cohort who return in each later week."""
    return audience.retention_cohorts(Snapshot(spark, folder).playbacks)


def viewer_acquisition(spark: SparkSession, folder: str) -> DataFrame:
    """Report which content acquires or reactivates clients, and how many of them are retained."""
    return audience.viewer_acquisition(Snapshot(spark, folder).playbacks)


def channel_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the viewers shared by each pair of channels per month."""
    return audience.channel_audience_overlap(Snapshot(spark, folder).playbacks)


def client_panel_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible 10% sample of clients, stratified by operator, with weights."""
    return audience.client_panel(Snapshot(spark, folder).playbacks, seed=seed)


def approx_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate viewers per channel by day, week, month and all time, from stored sketches."""
    table = reach.reach_table(Warehouse(spark, create_scratch_folder(spark)))
    reach.store_daily_reach(table, Snapshot(spark, folder).playbacks)
    return reach.reach_by_period(table.read())


def viewing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each client's plays with a 30-minute inactivity timeout."""
    return habits.viewing_sessions(Snapshot(spark, folder).playbacks)


def binge_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of three or more consecutive episodes played back to back."""
    return habits.binge_runs(Snapshot(spark, folder).playbacks)


def continue_watching(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's five most recently started content items that are unfinished."""
    return habits.continue_watching(Snapshot(spark, folder).playbacks)


def account_sharing(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts with concurrent playbacks in two countries."""
    return sharing.account_sharing(Snapshot(spark, folder).playbacks)


def linked_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Find clusters of accounts that share manifest ids and so are credited with the same segments."""
    return sharing.linked_clients(Snapshot(spark, folder).manifests)


def also_watched(spark: SparkSession, folder: str) -> DataFrame:
    """Return each content item's five nearest neighbours by audience similarity."""
    return neighbours.also_watched(Snapshot(spark, folder).playbacks)


def approx_similar_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Find content pairs whose audiences have a Jaccard similarity of at least 0.5."""
    return similarity.similar_audiences(Snapshot(spark, folder).playbacks)


def frequent_show_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of shows watched by the same clients, as candidates for packages."""
    return bundles.frequent_show_bundles(Snapshot(spark, folder).playbacks)
