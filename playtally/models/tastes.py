"""K-means clustering of clients by their share of watch time per genre."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from playtally.operators.plays import filter_known_clients
from playtally.scaling.joins import skew_safe_join
from playtally.scaling.ordered import (
    sum_preceding,
    sum_over_key,
    with_global_running_aggregates,
)
from playtally.session import run_concurrently
from playtally.sources.scratch import materialize


def cluster_by_taste(
    playbacks: DataFrame, k: int = 8, restarts: int = 3, seed: int = 0
) -> DataFrame:
    """Return each client's k-means cluster and its distance from the cluster centroid.

    A client's features are each genre's share of its watch time. The best of ``restarts`` fits is
    kept, because a single fit can converge to a local optimum that merges two distinct groups.
    """
    genre_seconds = (
        filter_known_clients(playbacks)
        .filter(col("genre").isNotNull() & (col("watched_seconds") > 0))
        .groupBy("client_id", "genre")
        .agg(F.sum("watched_seconds").alias("seconds"))
    )
    totals = genre_seconds.groupBy("client_id").agg(
        F.sum("seconds").alias("watched_seconds")
    )
    share = col("seconds") / col("watched_seconds")
    shares = materialize(
        skew_safe_join(genre_seconds, totals, "client_id", "inner").withColumn(
            "share", share
        )
    )
    clustered = skew_safe_join(
        shares, _assign_clusters(shares, k, restarts, seed), "client_id", "inner"
    )
    return _with_centroid_distances(materialize(clustered))


def _to_sparse_vector(size: Column, entries: Column) -> Column:
    """Build a sparse vector from sorted ``dimension`` and ``share`` entries via JSON."""
    fields = {
        "type": lit(0),
        "size": size,
        "indices": entries.dimension,
        "values": entries.share,
    }
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(
        to_json(struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def _assign_clusters(shares: DataFrame, k: int, restarts: int, seed: int) -> DataFrame:
    """Assign a ``cluster_id`` to each client, using one feature dimension per genre."""
    if shares.isEmpty():
        return shares.select("client_id", lit(0).alias("cluster_id"))
    genres = shares.select("genre").distinct()
    one = lit(1)
    genre_index = with_global_running_aggregates(
        genres, ["genre"], dimension=sum_preceding(one), size=sum_over_key(one)
    )
    entries = sort_array(collect_list(struct("dimension", "share")))
    features = materialize(
        skew_safe_join(shares, genre_index, "genre", "inner")
        .groupBy("client_id")
        .agg(_to_sparse_vector(F.max("size"), entries).alias("features"))
    )
    estimators = [
        KMeans(
            k=k, seed=seed + attempt, maxIter=40, tol=1e-3, predictionCol="cluster_id"
        )
        for attempt in range(restarts)
    ]
    models = run_concurrently(
        shares.sparkSession, *(partial(kmeans.fit, features) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select("client_id", "cluster_id")


def _with_centroid_distances(clustered: DataFrame) -> DataFrame:
    """Compute each client's exact Euclidean distance from its centroid over all genres.

    For client vector p and centroid m, |p - m|^2 = |m|^2 + sum(p * (p - 2m)), where the sum only
    needs the genres present in p.
    """
    share, mean = col("share"), col("mean")
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        count_distinct("client_id").alias("size")
    )
    share_sums = clustered.groupBy("cluster_id", "genre").agg(
        F.sum(share).alias("summed")
    )
    centroids = materialize(
        skew_safe_join(share_sums, cluster_sizes, "cluster_id").withColumn(
            "mean", col("summed") / col("size")
        )
    )
    squared_norms = centroids.groupBy("cluster_id").agg(
        F.sum(mean * mean).alias("norm")
    )
    squared_distance = F.max("norm") + F.sum(share * (share - 2 * mean))
    return (
        skew_safe_join(
            clustered,
            skew_safe_join(centroids, squared_norms, "cluster_id"),
            ["cluster_id", "genre"],
        )
        .groupBy("client_id", "watched_seconds", "cluster_id")
        .agg(sqrt(greatest(squared_distance, lit(0.0))).alias("distance"))
    )
