"""Content reports: rankings, completion rates, episode funnels and catalog concentration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    element_at,
    first,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from playtally.functions.ids import count_distinct_viewers
from playtally.functions.numbers import total, watched_tenths
from playtally.functions.times import with_event_date, with_event_second, week_start
from playtally.operators.catalog import EPISODE, MOVIE
from playtally.operators.plays import (
    filter_known_client_and_content,
    filter_numbered_episodes,
    count_transitions,
)
from playtally.scaling.graphs import page_rank
from playtally.scaling.ordered import (
    sum_preceding,
    sum_over_key,
    top_k_per_key,
    with_global_running_aggregates,
)
from playtally.scaling.quantiles import median, with_ranks
from playtally.sources.scratch import checkpoint, materialize


def top_shows_weekly(playbacks: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` series and movies by watch time for each country and week."""
    content_type = col("content_type")
    show_name = when(content_type == EPISODE, col("series_title")).when(
        content_type == MOVIE, col("title")
    )
    ranking_keys = ["week_start", "country"]
    show_keys = ["content_type", "show_name"]
    show_totals = (
        with_event_date(
            playbacks.withColumn("show_name", show_name).filter(isnotnull("show_name"))
        )
        .withColumn("week_start", week_start("event_date"))
        .groupBy(*ranking_keys, *show_keys)
        .agg(
            total("watched_seconds").alias("watched_seconds"),
            count_distinct_viewers().alias("viewers"),
        )
    )
    ranked = top_k_per_key(
        show_totals, ranking_keys, [desc("watched_seconds"), *show_keys], k
    )
    return ranked.select(
        *ranking_keys, "place", *show_keys, "watched_seconds", "viewers"
    )


def trending_content(playbacks: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` content items by week-over-week viewer gain, skipping the first week."""
    week = col("week_start")
    content_window = Window.partitionBy("content_id").orderBy(week)
    previous_viewers = when(
        lag(week).over(content_window) == date_sub(week, 7),
        lag("viewers").over(content_window),
    )
    gains = (
        with_event_date(filter_known_client_and_content(playbacks))
        .groupBy("content_id", week_start("event_date").alias("week_start"))
        .agg(count_distinct("client_id").alias("viewers"))
        .withColumn("previous_viewers", previous_viewers.otherwise(0))
        .withColumn("gain", col("viewers") - col("previous_viewers"))
        .filter(col("gain") > 0)
    )
    # Every gain in the first week is positive, so that week is always the minimum filtered out below.
    ranked = checkpoint(
        top_k_per_key(gains, ["week_start"], [desc("gain"), "content_id"], k)
    )
    return ranked.filter(week > ranked.agg(F.min(week)).scalar()).select(
        "week_start", "place", "content_id", "viewers", "previous_viewers", "gain"
    )


def content_completion(playbacks: DataFrame) -> DataFrame:
    """Compute each content item's watched fraction and the number of plays reaching each tenth."""
    watched = col("watched_seconds")
    duration = col("duration_seconds")
    play_count = col("count")
    watched_fraction = least(watched / duration, lit(1.0))
    histogram = (
        playbacks.filter(
            col("content_id").isNotNull() & (duration > 0) & (watched >= 0)
        )
        .groupBy(
            "content_id",
            watched_fraction.alias("share"),
            watched_tenths().alias("tenths"),
        )
        .count()
    )
    reached_counts = [
        total(when(col("tenths") >= tenth, play_count)) for tenth in range(1, 11)
    ]
    return (
        with_ranks(histogram, ["content_id"], "share", "count")
        .groupBy("content_id")
        .agg(
            F.sum(play_count).alias("plays"),
            (F.sum(col("share") * play_count) / F.sum(play_count)).alias("mean_share"),
            median("share").alias("median_share"),
            array(*reached_counts).alias("reached"),
        )
        .withColumn("completion_rate", element_at("reached", 9) / col("plays"))
    )


def episode_funnel(playbacks: DataFrame) -> DataFrame:
    """Count viewers per episode, those who also played the next, and the ratio to the first episode.

    A client played both an episode and the season's next one if and only if that is also the
    client's next episode in episode order, so there is no need to intersect audiences.
    """
    season_keys = ["series_title", "season"]
    client_window = Window.partitionBy(*season_keys, "client_id").orderBy("episode")
    season_window = Window.partitionBy(*season_keys).orderBy("episode")
    transition = when(col("then").isNotNull(), struct("then", "count"))
    next_episode = col("next_episode")
    nearest_transition = col("nearest")
    continued_viewers = when(
        next_episode == nearest_transition["then"], nearest_transition["count"]
    )
    return (
        filter_numbered_episodes(playbacks)
        .select(*season_keys, "episode", "client_id")
        .distinct()
        .withColumn("then", lead("episode").over(client_window))
        .groupBy(*season_keys, "episode", "then")
        .count()
        .groupBy(*season_keys, "episode")
        .agg(F.sum("count").alias("viewers"), F.min(transition).alias("nearest"))
        .withColumn("next_episode", lead("episode").over(season_window))
        .withColumn("continued", continued_viewers.when(next_episode.isNotNull(), 0))
        .withColumn(
            "share_of_first", col("viewers") / first("viewers").over(season_window)
        )
        .drop("nearest")
    )


def catalog_concentration(catalog: DataFrame, playbacks: DataFrame) -> DataFrame:
    """Rank the whole catalog by watch time and compute the cumulative share at each rank."""
    watched = col("watched_seconds")
    content_totals = playbacks.groupBy("content_id").agg(
        count("*").alias("plays"),
        F.sum(when(watched > 0, watched)).alias("watched_seconds"),
    )
    catalog_ids = catalog.select("content_id").dropna().distinct()
    ranked = with_global_running_aggregates(
        catalog_ids.join(content_totals, "content_id", "left").fillna(0),
        [watched.desc(), "content_id"],
        contents_before=sum_preceding(lit(1)),
        seconds_before=sum_preceding(watched),
        all_seconds=sum_over_key(watched),
    )
    return ranked.select(
        "content_id",
        "plays",
        "watched_seconds",
        (col("contents_before") + 1).alias("place"),
        try_divide(col("seconds_before") + watched, "all_seconds").alias(
            "cumulative_share"
        ),
    )


def content_flow_rank(
    playbacks: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the graph of client transitions between content items."""
    edges = materialize(count_transitions(playbacks))
    played_content = with_event_second(
        filter_known_client_and_content(playbacks)
    ).select(col("content_id").alias("target"))
    nodes = materialize(
        edges.unionByName(played_content, allowMissingColumns=True)
        .groupBy(col("target").alias("node"))
        .agg(total("weight").alias("inflow"))
    )
    return page_rank(nodes, edges, iterations, damping).withColumnRenamed(
        "node", "content_id"
    )
