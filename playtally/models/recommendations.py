"""Top-k content recommendations for each client."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    count,
    datediff,
    desc,
    explode,
    floor,
    isnull,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from playtally.functions.times import with_event_date
from playtally.operators.plays import filter_known_client_and_content, count_transitions
from playtally.scaling.joins import skew_safe_join
from playtally.scaling.ordered import (
    sum_preceding,
    sum_over_key,
    top_k_per_key,
    with_running_aggregates,
    with_global_running_aggregates,
)
from playtally.scaling.sizing import estimate_task_count
from playtally.sources.scratch import materialize

# Smoothing term added to each item's outgoing transition count, so that a single observation
# doesn't get probability 1.
_PRIOR_TRANSITIONS = 3
_HALF_LIFE_DAYS = 7
_CONTENTS_PER_LANE = 10_000


def recommend(playbacks: DataFrame, cutoff: date, k: int = 10) -> DataFrame:
    """Recommend ``k`` unseen content items per client, trained on the days through ``cutoff``.

    The model is a Markov chain over all viewers' transitions. An item's score is its highest
    recency-weighted transition probability from an item the client played, with its share of all
    views as a popularity fallback.

    Each item's transitions are ranked and split into pages of doubling size. The first pages give
    each client a score threshold, and later pages are joined only if their best transition exceeds
    it. This pruning gives the same scores as joining all transitions, at a fraction of the cost.
    """
    history = with_event_date(filter_known_client_and_content(playbacks)).filter(
        col("event_date") <= cutoff
    )
    age_days = datediff(lit(cutoff), F.max("event_date"))
    seen = materialize(
        history.groupBy("client_id", "content_id").agg(
            F.pow(lit(0.5), age_days / _HALF_LIFE_DAYS).alias("recency")
        )
    )
    transitions = _rank_transitions(history, k)
    baskets = materialize(seen.groupBy("client_id").agg(count("*").alias("basket")))
    seen_count = seen.count()

    def rank_candidates(
        pages: DataFrame, extra_candidates: DataFrame, size: int
    ) -> DataFrame:
        next_items = skew_safe_join(
            pages, transitions, ["content_id", "page"], "inner"
        ).select(
            "client_id",
            col("target").alias("content_id"),
            (col("recency") * col("chance")).alias("score"),
        )
        exclusions = seen.select("client_id", "content_id", lit(None).alias("score"))
        candidates = next_items.unionByName(
            extra_candidates.select(next_items.columns)
        ).unionByName(exclusions)
        return _top_k_unseen(candidates, size + seen_count, baskets, k)

    popular = materialize(_popular_unseen_candidates(seen, baskets, k))
    first_pages = seen.withColumn("page", lit(0))
    shortlist = materialize(
        rank_candidates(first_pages, popular, seen_count * k + popular.count())
    )
    thresholds = shortlist.filter(col("place") == k).select("client_id", "score")
    page_stats = (
        transitions.filter("page > 0")
        .groupBy("content_id", "page")
        .agg(F.max("chance").alias("peak"), count("*").alias("moves"))
    )
    extra_pages = materialize(
        skew_safe_join(
            skew_safe_join(seen, thresholds, "client_id", "inner"),
            page_stats,
            "content_id",
            "inner",
        )
        .filter(col("recency") * col("peak") > col("score"))
        .drop("peak", "score")
    )
    extra_transition_count = extra_pages.agg(F.sum("moves")).first()[0] or 0
    return rank_candidates(
        extra_pages, shortlist, extra_transition_count + shortlist.count()
    )


def _top_k_unseen(
    candidates: DataFrame, size: int, baskets: DataFrame, k: int
) -> DataFrame:
    """Return each client's top ``k`` candidates. A null score excludes the item for that client.

    ``size`` is the approximate candidate count. Candidates are repartitioned before deduplication,
    into enough partitions to keep each task small. The few clients with very large histories are
    salted (``lane``), and their candidates are ranked within each salt bucket first.
    """
    num_salts = ceil(col("basket") / _CONTENTS_PER_LANE).alias("lanes")
    skewed_clients = baskets.select("client_id", num_salts).filter("lanes > 1")
    num_partitions = estimate_task_count(
        size, candidates.sparkSession.sparkContext.defaultParallelism
    )
    unseen = (
        candidates.join(broadcast(skewed_clients), "client_id", "left")
        .withColumn("lane", zeroifnull(pmod(xxhash64("content_id"), "lanes")))
        .repartition(num_partitions, "client_id", "lane")
        .groupBy("client_id", "lane", "content_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("was_seen"))
        .filter(~col("was_seen"))
    )
    order = [desc("score"), "content_id"]
    partial_top_k = top_k_per_key(unseen, ["client_id", "lane"], order, k).repartition(
        num_partitions, "client_id"
    )
    ranked = top_k_per_key(partial_top_k, ["client_id"], order, k)
    return ranked.select("client_id", "place", "content_id", "score")


def _rank_transitions(history: DataFrame, first_page_size: int) -> DataFrame:
    """Return each item's transition probability (``chance``) and rank ``page`` per ``target``."""
    transitions = count_transitions(history).withColumnRenamed("source", "content_id")
    target_hash = xxhash64("target")
    weight = col("weight")
    ranked = with_running_aggregates(
        materialize(transitions),
        ["content_id"],
        [target_hash, "target"],
        struct(-weight, shiftright(target_hash, 60)),
        rank=sum_preceding(lit(1)),
        outflow=sum_over_key(weight),
    )
    page = floor(log2(col("rank") / first_page_size + 1)).cast("int")
    probability = weight / (col("outflow") + _PRIOR_TRANSITIONS)
    return materialize(
        ranked.select(
            "content_id", page.alias("page"), "target", probability.alias("chance")
        )
    )


def _popular_unseen_candidates(
    seen: DataFrame, baskets: DataFrame, k: int
) -> DataFrame:
    """Return scored candidates that include each client's ``k`` most popular unseen items.

    Each such item is within ``k`` positions of the top of the popularity ranking or of an item the
    client has seen, and ranks no lower than ``k`` plus the number of items seen. The result may
    contain duplicates.
    """
    viewer_count = col("count")
    popularity = materialize(
        with_global_running_aggregates(
            seen.groupBy("content_id").count(),
            [viewer_count.desc(), "content_id"],
            position=sum_preceding(lit(1)),
            views=sum_over_key(viewer_count),
        ).select("content_id", "position", (viewer_count / col("views")).alias("score"))
    )
    position = col("position")
    candidate_positions = (
        skew_safe_join(
            skew_safe_join(seen, popularity, "content_id", "inner"),
            baskets,
            "client_id",
            "inner",
        )
        .filter(position < col("basket") + k)
        .select("client_id", position)
        .unionByName(baskets.select("client_id", lit(-1).alias("position")))
        .withColumn("position", explode(sequence(position + 1, position + k)))
    )
    return skew_safe_join(candidate_positions, popularity, "position", "inner").drop(
        "position"
    )
