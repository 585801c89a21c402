"""Usage reports on watch time, concurrency and play volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    grouping_id,
    inline,
    isnotnull,
    lit,
    median,
    percentile_approx,
    pmod,
    sequence,
    struct,
    when,
)

from playtally.functions.ids import count_distinct_viewers
from playtally.functions.numbers import total
from playtally.functions.times import (
    DAY,
    HOUR,
    WEEK,
    with_event_date,
    floor_to_interval,
    to_day,
    to_timestamp,
)
from playtally.operators.plays import to_playback_intervals
from playtally.scaling.ordered import sum_preceding, with_running_aggregates
from playtally.sources.scratch import checkpoint

_HOURS_PER_WEEK = WEEK // HOUR
_MONDAY_TO_EPOCH_SECONDS = 3 * DAY


def watch_time_rollup(playbacks: DataFrame) -> DataFrame:
    """Roll up plays, viewers and watch time at four levels: date, country, operator and device."""
    levels = ["event_date", "country", "mso", "device"]
    depth = len(levels) - 1 - bit_count(grouping_id())
    return (
        with_event_date(playbacks)
        .groupingSets([levels[: i + 1] for i in range(len(levels))], *levels)
        .agg(
            depth.alias("depth"),
            count("*").alias("plays"),
            count_distinct_viewers().alias("viewers"),
            total("watched_seconds").alias("watched_seconds"),
        )
        .select(
            "event_date", "depth", *levels[1:], "plays", "viewers", "watched_seconds"
        )
    )


def peak_concurrency(playbacks: DataFrame) -> DataFrame:
    """Return peak concurrent plays per country and day, and the time the peak was first reached.

    Uses a sweep line: each play emits +1 at its start and -1 at its end, and concurrency is the
    running sum.
    """
    events = array(
        struct(col("second"), lit(1).alias("change")),
        struct(col("end").alias("second"), lit(-1).alias("change")),
    )
    second = col("second")
    deltas = checkpoint(
        to_playback_intervals(playbacks)
        .select("country", inline(events))
        .groupBy("country", "second")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
    )
    running_totals = with_running_aggregates(
        deltas,
        ["country"],
        ["second"],
        floor_to_interval(second, DAY),
        before=sum_preceding("change"),
    )
    concurrency = col("before") + col("change")
    peak = F.max(struct(concurrency.alias("load"), (-second).alias("earliness")))
    return (
        running_totals.filter(col("starts") > 0)
        .groupBy("country", to_day(second).alias("event_date"))
        .agg(
            F.sum("starts").alias("plays"),
            peak["load"].alias("peak"),
            to_timestamp(-peak["earliness"]).alias("peak_time"),
        )
    )


def _integer_divide(seconds: Column, divisor: int) -> Column:
    return call_function("div", seconds, lit(divisor))


def hour_of_week_profile(playbacks: DataFrame) -> DataFrame:
    """Return watch time per country and hour of the week, splitting plays at hour boundaries.

    Plays with the same start and end hours are aggregated before the explode, and whole weeks
    are allocated arithmetically, so no play is exploded individually, however long it is.
    """
    watched = col("watched_seconds")
    start = pmod(col("second") + _MONDAY_TO_EPOCH_SECONDS, lit(WEEK))
    end = start + watched % WEEK
    hour_ranges = (
        to_playback_intervals(playbacks)
        .groupBy(
            "country",
            _integer_divide(start, HOUR).alias("first"),
            _integer_divide(end, HOUR).alias("last"),
        )
        .agg(
            count("*").alias("plays"),
            F.sum(start % HOUR).alias("before_start"),
            F.sum(end % HOUR).alias("into_last"),
            F.sum(_integer_divide(watched, WEEK)).alias("weeks"),
        )
    )

    hour = col("hour")
    first_hour = col("first")
    last_hour = col("last")
    week_end = first_hour + _HOURS_PER_WEEK - 1
    hours = sequence(first_hour, greatest(last_hour, when(col("weeks") > 0, week_end)))
    seconds = (
        total(when(hour < last_hour, col("plays") * HOUR))
        - total(when(hour == first_hour, col("before_start")))
        + total(when(hour == last_hour, col("into_last")))
        + total(when(hour <= week_end, col("weeks") * HOUR))
    )
    weekday = (_integer_divide(hour, 24) % 7 + 1).cast("int")
    return (
        hour_ranges.withColumn("hour", explode(hours))
        .groupBy(
            "country",
            weekday.alias("weekday"),
            (hour % 24).cast("int").alias("hour_of_day"),
        )
        .agg(
            total(when(hour == first_hour, col("plays"))).alias("starts"),
            seconds.alias("watched_seconds"),
        )
        .filter(watched > 0)
    )


def operator_volume_anomalies(
    playbacks: DataFrame, mad_threshold: float = 5.0
) -> DataFrame:
    """Return each operator's share of daily plays, with outliers flagged.

    An outlier is more than ``mad_threshold`` median absolute deviations (MAD) from the operator's
    median share. Days on which an operator has no plays are included, as they can indicate an
    outage.
    """
    plays = checkpoint(
        with_event_date(playbacks.filter(isnotnull("mso")))
        .groupBy("mso", "event_date")
        .agg(count("*").alias("plays"))
    )
    daily_totals = plays.groupBy("event_date").agg(F.sum("plays").alias("day_plays"))
    calendar = daily_totals.agg(
        collect_list(struct("event_date", "day_plays"))
    ).scalar()
    grid = plays.select("mso").distinct().withColumn("days", calendar)

    operator_window = Window.partitionBy("mso")
    deviation = F.abs(col("share") - col("usual_share"))
    mad = col("spread")
    return (
        grid.select("mso", inline("days"))
        .join(plays, ["mso", "event_date"], "left")
        .fillna(0, "plays")
        .withColumn("share", col("plays") / col("day_plays"))
        .withColumn("usual_share", median("share").over(operator_window))
        .withColumn("spread", median(deviation).over(operator_window))
        .withColumn("anomalous", (mad > 0) & (deviation > mad_threshold * mad))
        .drop("day_plays", "spread")
    )


def watch_quantiles(playbacks: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Return approximate p50, p90 and p99 watch time per channel and device.

    The relative rank error is at most 1/``accuracy``.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("watched_seconds", list(quantiles.values()), accuracy)
    return (
        playbacks.filter(isnotnull("watched_seconds"))
        .groupBy("channel", "device")
        .agg(
            count("*").alias("plays"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
