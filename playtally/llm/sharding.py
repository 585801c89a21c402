"""Sharding by balanced label propagation, implemented in pure Spark SQL.

Based on Ugander and Backstrom (2013). Linked documents start in arbitrary shards, and each
iteration proposes moves to the shards that hold their neighbours. Quotas accept as many moves as
shard capacities allow. Documents are linked by shared keys, and neighbours are counted per key and
shard, so a hot key with millions of documents is never expanded into pairs. Only per-shard counts
are collected to the driver.
"""

import logging
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    map_entries,
    map_from_entries,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from playtally.llm.columns import (
    document_key,
    deduplicate_by_document_key,
    shuffled_order,
)
from playtally.scaling.joins import skew_safe_join
from playtally.scaling.ordered import sum_preceding, with_running_aggregates
from playtally.sources.scratch import checkpoint, materialize

_log = logging.getLogger(__name__)


def exact_duplicate_link_keys() -> Column:
    """Return link keys that connect documents with identical text. Null texts never match."""
    return array(document_key().text_hash)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    links: Column | None = None,
    order: Column | None = None,
    max_steps: int = 20,
) -> DataFrame:
    """Assign each document in ``docs(doc_id, text)`` a ``shard`` and a 0-based ``slot`` within it.

    Shard sizes differ by at most one row, and linked documents are co-located where propagation
    finds capacity. ``links`` is an array of keys per document and defaults to
    :func:`exact_duplicate_link_keys`; two documents that share a key have an edge between them.
    Documents without neighbours don't affect the edge cut, so they fill the remaining capacity in
    ``order`` (by default :func:`shuffled_order`). Propagation stops when no move is accepted, or
    with a warning after ``max_steps``. Shards are balanced after every step.

    Returns each document's ``key`` (see :func:`document_key`), ``doc_id``, ``shard`` and ``slot``.
    Rows are deduplicated by id and text. Null ids and null, empty or long texts are assigned
    normally, and ties in the order are broken by key. A group larger than a shard is split. Other
    columns are ignored, and empty input produces an empty result.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    links = exact_duplicate_link_keys() if links is None else links
    nodes = docs.select(
        document_key().alias("key"),
        array_distinct(array_compact(links)).alias("links"),
        (shuffled_order(docs) if order is None else order).alias("order"),
    )
    nodes = checkpoint(
        nodes.groupBy("key").agg(
            F.max("links").alias("links"), F.min("order").alias("order")
        )
    )
    capacities = _even_shard_sizes(nodes.count(), num_shards)
    labels, free_slots = _propagate_labels(nodes, capacities, max_steps)
    return _assign_slots(nodes.drop("links"), labels, free_slots).select(
        "key", "key.doc_id", "shard", "slot"
    )


def with_shards(
    docs: DataFrame, num_shards: int, order: Column | None = None
) -> DataFrame:
    """Deduplicate ``docs`` and add the ``shard`` and ``slot`` from :func:`assign_shards`.

    Existing columns with those names are replaced and all others are preserved. Each partition is
    sorted by slot and holds at most one shard, so a plain write produces separate files per shard.
    Shards are split evenly across partitions when there are more shuffle partitions than shards.
    """
    assignments = materialize(assign_shards(docs, num_shards, order=order))
    unique_docs = deduplicate_by_document_key(docs.drop("shard", "slot"))
    partitions_per_shard = ceil(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) / num_shards
    )
    rows_per_partition = assignments.count() // (num_shards * partitions_per_shard) + 1
    partition_id = col("shard") * partitions_per_shard + floor(
        col("slot") / rows_per_partition
    )
    return (
        unique_docs.join(assignments, "key")
        .repartitionById(num_shards * partitions_per_shard, partition_id.cast("int"))
        .sortWithinPartitions("slot")
        .select("row.*", "shard", "slot")
    )


def _even_shard_sizes(num_rows: int, num_shards: int) -> list[int]:
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _lookup_by_shard(values: list[int], shard: Column) -> Column:
    return get(expr(f"array({', '.join(f'{value}L' for value in values)})"), shard)


def _with_row_number(df: DataFrame, *keys: str) -> DataFrame:
    """Add ``number``, a 0-based row number partitioned by ``keys`` and sorted by ``order``."""
    row_number = sum_preceding(lit(1))
    return with_running_aggregates(
        df, keys, ["order.rank", "key"], col("order.block"), number=row_number
    )


def _propagate_labels(
    nodes: DataFrame, capacities: list[int], max_steps: int
) -> tuple[DataFrame, list[int]]:
    """Return the ``shard`` of each ``key`` that has neighbours, and the free slots per shard."""
    members = nodes.select("key", "order", explode("links").alias("link"))
    shared_links = members.groupBy("link").count().filter(col("count") > 1)
    members = skew_safe_join(members, shared_links, "link", "left_semi")
    linked_nodes = checkpoint(
        members.groupBy("key", "order").agg(collect_list("link").alias("links"))
    )
    loads = _even_shard_sizes(linked_nodes.count(), len(capacities))
    free_slots = [
        capacity - load for capacity, load in zip(capacities, loads, strict=True)
    ]
    round_robin_shard = (col("number") % len(capacities)).cast("int").alias("shard")
    labels = checkpoint(
        _with_row_number(linked_nodes).select(*linked_nodes.columns, round_robin_shard)
    )

    for step in range(max_steps):
        proposals = checkpoint(_propose_moves(labels, free_slots, capacities[0], step))
        moves = _accept_moves(proposals, free_slots, step)
        slot_deltas = expr("stack(2, shard, 1, target, -1) AS (shard, freed)")
        net_freed = dict(
            moves.select(slot_deltas).groupBy("shard").sum("freed").collect()
        )
        if not net_freed:
            break
        free_slots = [
            count + net_freed.get(shard, 0) for shard, count in enumerate(free_slots)
        ]
        with_targets = labels.join(moves.select("key", "target"), "key", "left")
        labels = checkpoint(
            with_targets.withColumn("shard", coalesce("target", "shard")).drop("target")
        )
    else:
        _log.warning(
            "documents were still moving after %d steps; shards are even", max_steps
        )
    return labels.select("key", "shard"), free_slots


def _choose_target_shards(
    members: DataFrame, free_slots: list[int], capacity: int, step: int
) -> DataFrame:
    """Return each link's document count per shard (``tally``) and its target shards (``homes``).

    Shards are ranked by how many of the link's documents they could hold, then by how many they
    already hold. A link too large for one shard gets several targets. All of a link's documents
    use the same targets, which prevents neighbours from swapping shards with each other.
    """
    link_counts = (
        members.groupBy("link", "shard")
        .count()
        .groupBy("link")
        .agg(
            F.sum("count").alias("size"),
            map_from_entries(collect_list(struct("shard", "count"))).alias("tally"),
        )
    )

    def shard_sort_key(entry: Column) -> Column:
        return struct(
            least("size", entry.value + _lookup_by_shard(free_slots, entry.key)).alias(
                "reach"
            ),
            entry.value.alias("present"),
            xxhash64("link", entry.key, lit(step)).alias("lot"),
            entry.key.alias("shard"),
        )

    ranked = sort_array(transform(map_entries("tally"), shard_sort_key), asc=False)
    num_targets = F.ceil(
        col("size") / greatest(ranked[0].reach, lit(capacity // 2 + 1))
    )
    return link_counts.select(
        "link", "tally", F.slice(ranked, 1, num_targets.cast("int")).alias("homes")
    )


def _propose_moves(
    labels: DataFrame, free_slots: list[int], capacity: int, step: int
) -> DataFrame:
    """Return the documents that would have more neighbours in a ``target`` shard, with the ``gain``."""
    members = labels.select("key", "order", "shard", explode("links").alias("link"))
    target = get("homes", pmod(F.hash("key", lit(step)), size("homes")))
    is_misplaced = ~array_contains("homes.shard", col("shard"))
    votes = skew_safe_join(
        members,
        _choose_target_shards(members, free_slots, capacity, step),
        "link",
        "inner",
    ).select(
        "key",
        "order",
        "shard",
        target.shard.alias("target"),
        when(is_misplaced, greatest(target.present, target.reach - 1))
        .otherwise(0)
        .alias("won"),
        (col("tally")[col("shard")] - 1).alias("lost"),
    )
    best_move = F.max(struct("won", "target"))
    return (
        votes.repartition("key")
        .groupBy("key", "order", "shard", "target")
        .agg(F.sum("won").alias("won"), F.sum("lost").alias("lost"))
        .groupBy("key", "order", "shard")
        .agg(
            best_move.target.alias("target"),
            (best_move.won - F.sum("lost")).alias("gain"),
        )
        .filter(col("gain") > 0)
    )


def _accept_moves(proposals: DataFrame, free_slots: list[int], step: int) -> DataFrame:
    """Accept proposed moves up to the quota for each pair of shards, prioritizing higher gains.

    Moves in opposite directions cancel out and need no free slots. The remaining moves share the
    target shard's free slots.
    """
    demand = proposals.groupBy("target").count().collect()
    if all(count <= free_slots[target] for target, count in demand):
        return proposals
    pair_window = Window.partitionBy(
        least("shard", "target"), greatest("shard", "target")
    )
    swaps = least("count", F.sum("count").over(pair_window) - col("count"))
    target_window = Window.partitionBy("target").orderBy(
        F.hash("shard", lit(step)), "shard"
    )
    net_moves = col("count") - col("swaps")
    remaining_slots = (
        _lookup_by_shard(free_slots, col("target"))
        - F.sum(net_moves).over(target_window)
        + net_moves
    )
    quotas = (
        proposals.groupBy("shard", "target")
        .count()
        .withColumn("swaps", swaps)
        .select(
            "shard",
            "target",
            (col("swaps") + greatest(remaining_slots, lit(0))).alias("quota"),
        )
    )
    gain_order = struct((-floor(log2("gain"))).alias("grade"), "order.block")
    prioritized = proposals.withColumn(
        "order", col("order").withField("block", gain_order)
    )
    ranked = skew_safe_join(
        _with_row_number(prioritized, "shard", "target"),
        quotas,
        ["shard", "target"],
        "inner",
    )
    return checkpoint(ranked.filter("number < quota").select("key", "shard", "target"))


def _assign_slots(
    nodes: DataFrame, labels: DataFrame, free_slots: list[int]
) -> DataFrame:
    """Assign each shard's first slots to its linked documents and fill the rest with unlinked ones."""
    numbered = _with_row_number(checkpoint(nodes.join(labels, "key", "left")), "shard")
    capacities = _even_shard_sizes(nodes.count(), len(free_slots))
    bucket_size = max(*free_slots, 1)

    def to_bucket(row_number: Column) -> Column:
        return floor(row_number / bucket_size)

    # Bucketed range join: a shard's free slots map to row numbers spanning at most two buckets.
    shard = col("id").cast("int")
    end = _lookup_by_shard(list(accumulate(free_slots)), shard)
    start = end - _lookup_by_shard(free_slots, shard)
    free_ranges = nodes.sparkSession.range(0, len(free_slots), 1, 1).select(
        shard.alias("vacant"),
        start.alias("first"),
        end.alias("end"),
        (_lookup_by_shard(capacities, shard) - end).alias("shift"),
        explode(sequence(to_bucket(start), to_bucket(end))).alias("stretch"),
    )
    row_number = col("number")
    join_condition = (
        col("shard").isNull() & (row_number >= col("first")) & (row_number < col("end"))
    )
    join_condition &= to_bucket(row_number) == col("stretch")
    return numbered.join(broadcast(free_ranges), join_condition, "left").select(
        "key",
        coalesce("shard", "vacant").alias("shard"),
        (row_number + zeroifnull("shift")).alias("slot"),
    )
