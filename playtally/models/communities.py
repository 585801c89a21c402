"""Community detection for content with shared audiences, regardless of genre or channel.

Clients and content items are co-clustered to maximize bipartite modularity (Barber, 2007): the
number of views within communities minus the number expected by chance. Working directly on the
bipartite graph avoids generating content pairs, and the null model keeps popular content and
heavy viewers from merging all content into one community.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, struct, xxhash64

from playtally.operators.plays import distinct_content_viewers
from playtally.scaling.joins import skew_safe_join, with_key_count
from playtally.sources.scratch import checkpoint, materialize

# Communities are seeded from content played by roughly this fraction of all clients. More popular
# content appeals to several audiences and would merge them.
_SEED_AUDIENCE_FRACTION = 0.03
# Compare gains as exact integers, since rounding errors could make labels oscillate forever.
_EXACT_DECIMAL_TYPE = "decimal(16,0)"


def detect_content_communities(
    playbacks: DataFrame, max_steps: int = 1000
) -> DataFrame:
    """Return each played content item's ``community_id``, ``community_size`` and ``viewers``.

    ``fit`` is the fraction of those viewers in the same community, and can be used to rank a
    shelf. A community's id is its minimum content id. Label propagation alternates between content
    and clients until no content label changes. Each change either increases modularity or breaks a
    tie in favor of a greater label, so convergence is guaranteed. If it takes more than
    ``max_steps``, the job fails instead of returning unconverged communities.
    """
    views = with_key_count(
        distinct_content_viewers(playbacks), "client_id", "client_id_views"
    )
    views = materialize(with_key_count(views, "content_id", "content_id_views"))
    total_views = views.count()
    content_labels = _choose_best_labels(
        views, _seed_clients(views), "client_id", "content_id", total_views
    )
    for _ in range(max_steps):
        client_labels = _choose_best_labels(
            views, content_labels, "content_id", "client_id", total_views
        )
        previous_labels = content_labels
        content_labels = _choose_best_labels(
            views, client_labels, "client_id", "content_id", total_views
        )
        if content_labels.join(
            previous_labels, ["content_id", "label"], "left_anti"
        ).isEmpty():
            break
    else:
        raise RuntimeError(f"the communities did not settle in {max_steps} steps")

    communities = content_labels.groupBy("label").agg(
        F.min("content_id").alias("community_id"), count("*").alias("community_size")
    )
    return skew_safe_join(content_labels, communities, "label", "inner").select(
        "content_id",
        "community_id",
        "community_size",
        col("views").alias("viewers"),
        (col("inside") / col("views")).alias("fit"),
    )


def _seed_clients(views: DataFrame) -> DataFrame:
    """Label each client by the content it played whose audience is closest to the seed size."""
    seed_size = _SEED_AUDIENCE_FRACTION * max(
        views.select("client_id").distinct().count(), 1
    )
    log_distance = F.abs(log(col("content_id_views") / seed_size))
    nearest_seed = F.min(struct(log_distance, xxhash64("content_id").alias("label")))
    return materialize(
        views.groupBy("client_id").agg(
            count("*").alias("views"), nearest_seed["label"].alias("label")
        )
    )


def _choose_best_labels(
    views: DataFrame,
    source_labels: DataFrame,
    source_col: str,
    target_col: str,
    total_views: int,
) -> DataFrame:
    """Assign each ``target_col`` id the neighboring ``label`` with the highest modularity gain."""
    label_weights = source_labels.groupBy("label").agg(
        F.sum("views").cast(_EXACT_DECIMAL_TYPE).alias("weight")
    )
    neighbor_counts = (
        skew_safe_join(
            views, source_labels.select(source_col, "label"), source_col, "inner"
        )
        .groupBy(target_col, col(f"{target_col}_views").alias("views"), "label")
        .agg(count("*").alias("inside"))
    )
    gain = col("inside").cast(_EXACT_DECIMAL_TYPE) * total_views - col("views") * col(
        "weight"
    )
    return checkpoint(
        skew_safe_join(neighbor_counts, label_weights, "label", "inner")
        .groupBy(target_col, "views")
        .agg(F.max(struct(gain.alias("gain"), "label", "inside")).alias("best"))
        .select(target_col, "views", "best.*")
    )
