"""Set similarity join that finds content with similar audiences without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    shiftright,
    struct,
    xxhash64,
)

from playtally.functions.numbers import jaccard_similarity
from playtally.operators.plays import distinct_content_viewers
from playtally.scaling.joins import skew_safe_join, with_key_count
from playtally.scaling.ordered import sum_preceding, with_running_aggregates
from playtally.sources.scratch import materialize

# Tolerance so that floating-point error does not reject values exactly at a threshold.
_EPSILON = 1e-9


def similar_audiences(
    playbacks: DataFrame, min_jaccard: float = 0.5, min_audience: int = 5
) -> DataFrame:
    """Return content pairs whose audiences have a Jaccard similarity of at least ``min_jaccard``.

    Candidates come from the prefix, length and position filters of Xiao et al. (2008), which
    have no false negatives. The exact similarity is then computed for each candidate.
    """
    views = with_key_count(distinct_content_viewers(playbacks), "content_id", "size")
    views = materialize(
        views.filter(col("size") >= min_audience).select(
            struct("size", "content_id").alias("content"), "client_id"
        )
    )
    candidates = _generate_candidate_pairs(views, min_jaccard)
    return _count_shared_clients(candidates, views).filter(
        col("jaccard") >= min_jaccard
    )


def _generate_candidate_pairs(views: DataFrame, min_jaccard: float) -> DataFrame:
    """Return a superset of the qualifying pairs ``(a, b)``, with the smaller audience as ``a``.

    Each audience is sorted by ascending client activity. Enough clients must follow a pair's
    first shared client to reach the required overlap, so the most active clients, which sort
    last, fall outside the prefix and generate no candidates.
    """
    with_activity = with_key_count(views, "client_id", "activity").withColumn(
        "lot", xxhash64("client_id")
    )
    ordered = with_running_aggregates(
        materialize(with_activity),
        ["content"],
        ["lot", "client_id"],
        struct(floor(log2("activity") * 4), shiftright("lot", 58)),
        position=sum_preceding(lit(1)),
    ).select(
        "client_id", "content", (col("content.size") - col("position")).alias("rest")
    )
    remaining_fraction = col("rest") / col("content.size") + _EPSILON
    prefixes = materialize(ordered.filter(remaining_fraction >= min_jaccard))
    short_prefixes = prefixes.filter(
        remaining_fraction >= 2 * min_jaccard / (1 + min_jaccard)
    )
    min_overlap = (col("a.size") + col("b.size")) * (
        min_jaccard / (1 + min_jaccard) - _EPSILON
    )
    pairs = skew_safe_join(
        short_prefixes.toDF("client_id", "a", "rest_a"),
        prefixes.toDF("client_id", "b", "rest_b"),
        "client_id",
        "inner",
    )
    can_reach_overlap = least("rest_a", "rest_b") >= min_overlap
    return (
        pairs.filter((col("a") < col("b")) & can_reach_overlap)
        .select("a", "b")
        .distinct()
    )


def _count_shared_clients(candidates: DataFrame, views: DataFrame) -> DataFrame:
    a_viewers = skew_safe_join(views.toDF("a", "client_id"), candidates, "a", "inner")
    return (
        skew_safe_join(
            a_viewers, views.toDF("b", "client_id"), ["b", "client_id"], "left_semi"
        )
        .groupBy("a", "b")
        .agg(count("*").alias("shared"))
        .select(
            least("a.content_id", "b.content_id").alias("content_a"),
            greatest("a.content_id", "b.content_id").alias("content_b"),
            "shared",
            jaccard_similarity("shared", "a.size", "b.size").alias("jaccard"),
        )
    )
