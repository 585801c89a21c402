"""Graph algorithms as iterative joins and aggregations. No task holds a full adjacency list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from playtally.scaling.joins import skew_safe_join
from playtally.sources.scratch import checkpoint, materialize

_STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another by ``edges(source, target)``.

    A component is identified by its minimum node. Uses the alternating large-star/small-star
    algorithm of Kiveris et al. (2014), which takes O(log^2 n) rounds regardless of graph diameter.
    """
    endpoints = [
        greatest("source", "target").alias("node"),
        least("source", "target").alias("root"),
    ]
    links = materialize(
        edges.select(endpoints).filter(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    roots = links.select(col("root").alias("node"), "root").distinct()
    return links.unionByName(roots).withColumnRenamed("root", "component")


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node to the minimum node that its root is linked to."""
    min_roots = _min_root_per_node(links).withColumnRenamed("node", "root")
    root = coalesce("least", "root").alias("root")
    return skew_safe_join(links, min_roots, "root").select("node", root).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node, and all of its other roots, to its minimum root."""
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    relinked = skew_safe_join(links, _min_root_per_node(links), "node", "inner")
    return relinked.select(node.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    occurrences = links.select("node").union(links.select("root").distinct())
    return occurrences.groupBy("node").count().filter(col("count") > 1).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a PageRank ``score`` to ``nodes(node)``, using ``edges(source, target, weight)``.

    Scores start uniform, and dangling nodes distribute their score evenly to all nodes. The score
    common to all nodes is stored in a virtual node with a null ID, whose outgoing weights are the
    sums over all nodes. Each iteration is then one join and one aggregation, with no global total
    to collect in between.
    """
    uniform_score = 1 / max(nodes.count(), 1)
    virtual_node = lit(None).cast(nodes.schema["node"].dataType)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    edge_transitions = skew_safe_join(edges, out_weights, "source").select(
        "source", "target", (damping * col("weight") / col("outflow")).alias("part")
    )
    teleport_prob = when(col("outflow").isNull(), 1.0).otherwise(1 - damping)
    teleports = skew_safe_join(
        nodes.select(col("node").alias("source")), out_weights, "source"
    ).select(
        "source",
        virtual_node.alias("target"),
        (teleport_prob * uniform_score).alias("part"),
    )
    transitions = materialize(
        edge_transitions.unionByName(teleports)
        .withColumn("source", explode(array("source", virtual_node)))
        .groupBy(col("source").alias("node"), "target")
        .agg(F.sum("part").alias("part"))
    )

    scores = nodes.sparkSession.range(1).select(
        virtual_node.alias("node"), lit(uniform_score).alias("score")
    )
    for iteration in range(iterations):
        if iteration % _STEPS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
        scores = (
            skew_safe_join(transitions, scores, "node", "inner", match_nulls=True)
            .groupBy(col("target").alias("node"))
            .agg(F.sum(col("part") * col("score")).alias("score"))
        )
    scores = checkpoint(scores)
    base_score = scores.filter(col("node").isNull()).select("score").scalar()
    return skew_safe_join(nodes, scores, "node").withColumn(
        "score", zeroifnull("score") + base_score
    )
