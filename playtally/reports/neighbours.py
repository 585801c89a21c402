"""Exact nearest neighbours of each content item by audience, robust to skew from heavy clients.

A client who played everything must be counted without generating every content pair. Clients are
therefore bucketed into *tiers* by basket size (distinct content items played): up to
``ordinary_basket``, up to four times that, and so on. For each tier, content items with the same
clients in that tier and all higher tiers form an equivalence *class*, and the tier's overlaps are
counted between classes. The heaviest client's basket thus collapses to a single class. Within a
class, the items with the smallest audiences score highest, so only those are candidates, unless a
lower tier contributes others.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from playtally.functions.numbers import jaccard_similarity
from playtally.operators.plays import distinct_content_viewers
from playtally.scaling.joins import skew_safe_join, with_key_count
from playtally.scaling.ordered import top_k_per_key
from playtally.sources.scratch import materialize

_TIER_GROWTH_FACTOR = 4.0

# Approximate maximum classes per tile. Tiling spreads a client's classes across tasks.
_TILE = 512


def also_watched(
    playbacks: DataFrame, k: int = 5, min_shared: int = 2, ordinary_basket: int = 512
) -> DataFrame:
    """Return each content item's top ``k`` neighbours by Jaccard similarity of their audiences."""
    tier = greatest(
        ceil(log(_TIER_GROWTH_FACTOR, col("basket") / ordinary_basket)), lit(0)
    )
    views = with_key_count(distinct_content_viewers(playbacks), "content_id", "viewers")
    views = materialize(views.filter(col("viewers") >= min_shared).drop("viewers"))
    views = with_key_count(views, "client_id", "basket")
    views = materialize(views.withColumn("tier", tier))
    tiers = sorted(row.tier for row in views.select("tier").distinct().collect()) or [0]
    content_classes = _assign_audience_classes(views, tiers)
    overlaps = _count_class_overlaps(views, content_classes, tiers)

    sort_order = [desc("jaccard"), "other_id"]
    candidates_by_tier = [
        top_k_per_key(
            _generate_candidate_pairs(
                content_classes, overlaps, tiers[index:], k, min_shared
            ),
            ["content_id"],
            sort_order,
            k,
        )
        for index in range(len(tiers))
    ]
    # Take the max: a pair's lowest tier counts all shared clients, but higher tiers may undercount.
    pair_scores = (
        reduce(DataFrame.unionByName, candidates_by_tier)
        .groupBy("content_id", "other_id")
        .agg(F.max("shared").alias("shared"), F.max("jaccard").alias("jaccard"))
    )
    ranked = top_k_per_key(pair_scores, ["content_id"], sort_order, k)
    return ranked.select("content_id", "place", "other_id", "shared", "jaccard")


def _assign_audience_classes(views: DataFrame, tiers: list[int]) -> DataFrame:
    """Compute each content item's audience ``size`` and its class per tier, a hash of its clients."""
    class_hashes = [
        bit_xor(when(col("tier") >= tier, xxhash64("client_id"))).alias(f"class_{tier}")
        for tier in tiers
    ]
    return materialize(
        views.groupBy("content_id").agg(count("*").alias("size"), *class_hashes)
    )


def _count_class_overlaps(
    views: DataFrame, content_classes: DataFrame, tiers: list[int]
) -> DataFrame:
    """Count the ``clients`` in each ``tier`` that played both class ``a`` and class ``b``."""
    tier_class = coalesce(*(when(col("tier") == t, col(f"class_{t}")) for t in tiers))
    tile_count = ceil(col("basket") / _TILE)
    tiles = (
        skew_safe_join(views, content_classes, "content_id", "inner")
        .groupBy(
            "tier", "client_id", "basket", pmod(tier_class, tile_count).alias("tile")
        )
        .agg(sort_array(collect_set(tier_class)).alias("classes"))
    )
    # Each pair of a client's tiles has its own join key and is joined exactly once.
    join_keys = ["tier", "client_id", "low", "high"]
    num_partitions = int(views.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build_join_side(side: str, other_side: str, partner_tiles: Column) -> DataFrame:
        side_tiles = tiles.withColumnRenamed("classes", f"{side}_classes").withColumn(
            side, col("tile")
        )
        side_tiles = side_tiles.withColumn(other_side, explode(partner_tiles)).select(
            *join_keys, f"{side}_classes"
        )
        return side_tiles.repartition(num_partitions, *join_keys)

    low_tiles = build_join_side("low", "high", sequence("tile", tile_count - 1))
    high_tiles = build_join_side("high", "low", sequence(lit(0), "tile"))
    offset = when(col("low") == col("high"), col("index")).otherwise(0)
    other_classes = F.slice("high_classes", offset + 1, size("high_classes"))
    a, b = col("a"), col("b")
    symmetric_pairs = array_distinct(
        array(struct(a, b), struct(b.alias("a"), a.alias("b")))
    )
    overlaps = (
        low_tiles.join(high_tiles, join_keys)
        .select("*", posexplode("low_classes").alias("index", "one"))
        .withColumn("other", explode(other_classes))
        .groupBy(
            "tier",
            least("one", "other").alias("a"),
            greatest("one", "other").alias("b"),
        )
        .agg(count("*").alias("clients"))
        .select("tier", inline(symmetric_pairs), "clients")
    )
    return materialize(overlaps) if len(tiers) > 1 else overlaps


def _generate_candidate_pairs(
    content_classes: DataFrame,
    overlaps: DataFrame,
    tiers: list[int],
    k: int,
    min_shared: int,
) -> DataFrame:
    """Generate pairs that co-occur in the first of ``tiers``, scored by clients in all ``tiers``."""

    def get_tier_overlaps(tier: int) -> DataFrame:
        tier_overlaps = overlaps.filter(col("tier") == tier).drop("tier")
        return tier_overlaps.toDF(
            f"class_{tier}", f"other_class_{tier}", f"clients_{tier}"
        )

    base_tier, *higher_tiers = tiers
    smallest_per_class = top_k_per_key(
        content_classes, [f"class_{base_tier}"], ["size", "content_id"], k + 1
    ).drop("place")
    candidates = smallest_per_class.toDF(
        *(f"other_{name}" for name in smallest_per_class.columns)
    )
    pairs = skew_safe_join(
        get_tier_overlaps(base_tier), candidates, f"other_class_{base_tier}", "inner"
    )
    pairs = skew_safe_join(pairs, content_classes, f"class_{base_tier}", "inner")
    shared_count = col(f"clients_{base_tier}")
    for tier in higher_tiers:
        pairs = skew_safe_join(
            pairs, get_tier_overlaps(tier), [f"class_{tier}", f"other_class_{tier}"]
        )
        shared_count += zeroifnull(f"clients_{tier}")
    return (
        pairs.withColumnRenamed("other_content_id", "other_id")
        .withColumn("shared", shared_count)
        .filter((col("content_id") != col("other_id")) & (col("shared") >= min_shared))
        .withColumn("jaccard", jaccard_similarity("shared", "size", "other_size"))
        .select("content_id", "other_id", "shared", "jaccard")
    )
