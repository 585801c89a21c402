"""Frequent itemset mining of series and movies watched by the same clients."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, concat, lit, size, sort_array, when
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

from playtally.operators.catalog import EPISODE, MOVIE
from playtally.operators.plays import filter_known_clients
from playtally.scaling.joins import skew_safe_join
from playtally.schemas import build_schema
from playtally.sources.scratch import materialize
from playtally.sources.tables import empty_dataframe

BUNDLES = build_schema(
    shows=ArrayType(StringType()), baskets=LongType(), support=DoubleType()
)


def frequent_show_bundles(
    playbacks: DataFrame, min_baskets: int = 20, support_denominator: int = 100
) -> DataFrame:
    """Find frequent itemsets of two or more shows using FP-growth.

    A client's basket is the distinct shows it played. An itemset must appear in at least
    ``min_baskets`` baskets and have a support of at least ``1 / support_denominator``.

    Infrequent shows cannot be in a frequent itemset and are pruned first. This caps every basket
    at ``support_denominator`` times the mean basket size, however much its client played.
    """
    content_type = col("content_type")
    show = when(content_type == EPISODE, concat(lit("series:"), "series_title")).when(
        content_type == MOVIE, concat(lit("movie:"), "content_id")
    )
    client_shows = filter_known_clients(playbacks).select(
        "client_id", show.alias("show")
    )
    client_shows = materialize(client_shows.dropna().distinct())
    client_count = client_shows.select("client_id").distinct().count()
    min_support_count = max(min_baskets, -(-client_count // support_denominator))

    frequent_shows = (
        client_shows.groupBy("show").count().filter(col("count") >= min_support_count)
    )
    baskets = materialize(
        skew_safe_join(client_shows, frequent_shows, "show", "left_semi")
        .groupBy("client_id")
        .agg(collect_list("show").alias("items"))
        .filter(size("items") > 1)
        .select("items")
    )
    basket_count = baskets.count()
    if basket_count < min_support_count:
        return empty_dataframe(playbacks.sparkSession, BUNDLES)

    # FPGrowth converts minSupport back to a count; subtracting 0.5 avoids a rounding error there.
    fp_growth = FPGrowth(
        minSupport=(min_support_count - 0.5) / basket_count,
        numPartitions=playbacks.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(size("items") > 1)
        .select(
            sort_array("items").alias("shows"),
            col("freq").alias("baskets"),
            (col("freq") / client_count).alias("support"),
        )
    )
