"""Audience reports: active clients, retention, acquisition, channel overlap and sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from playtally.functions.numbers import jaccard_similarity, total
from playtally.functions.times import (
    with_event_date,
    year_month,
    with_event_second,
    to_day,
    week_start,
)
from playtally.operators.plays import filter_known_clients
from playtally.scaling.ordered import (
    sum_preceding,
    sum_over_key,
    with_running_aggregates,
)
from playtally.sources.scratch import checkpoint


def active_clients_rolling(
    playbacks: DataFrame, window_sizes: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Return exact rolling active client counts (default 1, 7 and 28 days) and new clients by date.

    Each active day is forward-filled until the client's next one, so a client appears at most
    once per date and the distinct counts reduce to sums.
    """
    day, age = col("event_date"), col("age")
    client_window = Window.partitionBy("client_id").orderBy(day)
    fill_days = least(
        datediff(lead(day).over(client_window), day), lit(max(window_sizes))
    )
    activity = checkpoint(
        with_event_date(filter_known_clients(playbacks))
        .select("client_id", day)
        .distinct()
        .select(
            day,
            fill_days.alias("lasts"),
            lag(day).over(client_window).isNull().alias("is_new"),
        )
        .groupBy(day, "lasts")
        .agg(count("*").alias("clients"), count_if("is_new").alias("new"))
    )
    active_aggs = [
        total(when(age < n, col("clients"))).alias(f"active_{n}d") for n in window_sizes
    ]
    daily_counts = (
        activity.withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
        .groupBy(date_add(day, age).alias("event_date"))
        .agg(*active_aggs, total(when(age == 0, col("new"))).alias("new_clients"))
    )
    dates = activity.agg(sequence(F.min(day), F.max(day)).alias("dates"))
    date_spine = dates.select(explode("dates").alias("event_date"))
    return date_spine.join(daily_counts, "event_date", "left").fillna(0)


def retention_cohorts(playbacks: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of clients grouped by their first active week."""
    cohort, week = col("cohort_week"), col("week")
    active_counts = checkpoint(
        with_event_date(filter_known_clients(playbacks))
        .select("client_id", week_start("event_date").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min(week).over(Window.partitionBy("client_id")))
        .groupBy(cohort, week)
        .agg(count("*").alias("active"))
    )
    weeks = sequence(cohort, col("last_week"), expr("INTERVAL 7 DAYS"))
    return (
        active_counts.filter(week == cohort)
        .withColumn("last_week", active_counts.agg(F.max(week)).scalar())
        .select(
            cohort, explode(weeks).alias("week"), col("active").alias("cohort_size")
        )
        .join(active_counts, ["cohort_week", "week"], "left")
        .fillna(0)
        .select(
            cohort,
            (datediff(week, cohort) / 7).cast("int").alias("weeks_since"),
            "cohort_size",
            "active",
            (col("active") / col("cohort_size")).alias("retention"),
        )
    )


def viewer_acquisition(playbacks: DataFrame, inactivity_days: int = 14) -> DataFrame:
    """Count new, reactivated and retained clients by the first content they played on arrival.

    An arrival is an active day with no viewing in the previous ``inactivity_days``. The client
    is retained (``stayed``) if it watches again within that many days. Arrivals closer than that
    to either end of the history are excluded because their observation window is incomplete.
    """
    day = col("day")
    first_content_id = F.min(
        struct("second", isnull("content_id"), "content_id")
    ).content_id
    active_days = checkpoint(
        with_event_second(
            filter_known_clients(playbacks).filter(col("watched_seconds") > 0)
        )
        .groupBy("client_id", unix_date(to_day(col("second"))).alias("day"))
        .agg(first_content_id.alias("content_id"))
    )
    start_day, end_day = active_days.agg(
        F.min(day) + inactivity_days, F.max(day) - inactivity_days
    ).first()
    client_window = Window.partitionBy("client_id").orderBy(day)
    gap_columns = {
        "away": day - lag(day).over(client_window),
        "back_in": lead(day).over(client_window) - day,
    }
    return (
        active_days.withColumns(gap_columns)
        .filter(
            day.between(start_day, end_day)
            & (isnull("away") | (col("away") > inactivity_days))
        )
        .groupBy("content_id")
        .agg(
            count_if(isnull("away")).alias("new_clients"),
            count("away").alias("comebacks"),
            count_if(col("back_in") <= inactivity_days).alias("stayed"),
        )
    )


def channel_audience_overlap(playbacks: DataFrame) -> DataFrame:
    """Compute monthly viewer overlap for every channel pair, including pairs with no overlap.

    Clients are pre-aggregated by their set of channels, so pairs are generated once per set
    rather than once per client.
    """
    channel_a = col("channel_a")
    channel_b = col("channel_b")
    overlap_counts = checkpoint(
        with_event_date(filter_known_clients(playbacks).filter(isnotnull("channel")))
        .groupBy(trunc("event_date", "month").alias("month"), "client_id")
        .agg(sort_array(collect_set("channel")).alias("mix"))
        .groupBy("month", "mix")
        .count()
        .withColumn("channel_a", explode("mix"))
        .withColumn("channel_b", explode("mix"))
        .filter(channel_a <= channel_b)
        .groupBy(year_month(col("month")).alias("month"), channel_a, channel_b)
        .agg(F.sum("count").alias("shared"))
    )
    audience_sizes = overlap_counts.filter(channel_a == channel_b).drop("channel_b")
    return (
        audience_sizes.toDF("month", "channel_a", "viewers_a")
        .join(audience_sizes.toDF("month", "channel_b", "viewers_b"), "month")
        .filter(channel_a < channel_b)
        .join(overlap_counts, ["month", "channel_a", "channel_b"], "left")
        .fillna(0)
        .withColumn("jaccard", jaccard_similarity("shared", "viewers_a", "viewers_b"))
    )


def client_panel(
    playbacks: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample one in ``downsample_factor`` clients, stratified by operator, with sampling weights.

    Clients with the lowest seeded hashes are selected, so the sample is deterministic per seed.
    """
    clients = checkpoint(
        filter_known_clients(playbacks)
        .groupBy("client_id")
        .agg(F.min("mso").alias("mso"), count("*").alias("plays"))
        .withColumn("lot", xxhash64(lit(seed), "client_id"))
    )
    ranked_clients = with_running_aggregates(
        clients,
        ["mso"],
        ["lot", "client_id"],
        shiftright("lot", 52),
        ahead=sum_preceding(lit(1)),
        stratum=sum_over_key(lit(1)),
    )
    sample_size = ceil(col("stratum") / downsample_factor)
    return ranked_clients.filter(col("ahead") < sample_size).select(
        "client_id", "mso", (col("stratum") / sample_size).alias("weight"), "plays"
    )
