"""Interleave sources by target weight using proportionate-fair scheduling in pure Spark SQL.

Follows Baruah, Cohen, Plaxton and Varvel (1996): block ``j`` of a source with share ``w`` is
released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Assigning each slot to
the released block with the earliest deadline meets all deadlines, so after any number of slots
each source is less than one block from its target share.
"""

from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_repeat,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from playtally.functions.numbers import total
from playtally.llm.columns import shuffled_order
from playtally.scaling.joins import skew_safe_join
from playtally.scaling.ordered import sum_preceding, with_running_aggregates
from playtally.sources.scratch import materialize

BLOCK_ROWS = 4
MAX_PERIOD = 1 << 15


class MixTargets(NamedTuple):
    """Target source weights and size limits for a data mix."""

    weights: DataFrame
    """Each ``source`` with its integer ``weight``. Weights sum to at most ``MAX_PERIOD``."""
    length: int
    """The number of slots, each holding one block."""
    pool_weight: int = 0
    """The combined weight of all unweighted sources, which are scheduled as a single pool."""
    max_blocks: int | None = None
    """The maximum number of blocks taken from each individually weighted source."""


def compute_capped_targets(
    docs: DataFrame, cap: float = 2.0, block_rows: int = BLOCK_ROWS, parts: int = 2048
) -> MixTargets:
    """Compute targets that cap each source at ``cap`` times the typical source size.

    Only blocks over the cap are excluded. Weights affect only ordering: they are scaled to sum to
    about ``parts`` and rounded up, so a source may be exhausted early but always fits in the mix.
    Sources smaller than one unit of weight are pooled and kept in full, however many there are.
    """
    sizes = materialize(
        docs.groupBy("source").agg((count("*") / block_rows).alias("blocks"))
    )
    max_blocks = ceil(cap * _typical_source_size(sizes, parts))
    quota = least("blocks", lit(max_blocks))
    num_periods = sizes.agg(F.ceil(F.sum(quota) / parts)).first()[0] or 1
    weight = when(col("blocks") >= num_periods, F.ceil(quota / num_periods))
    pool_weight_expr = F.ceil(total(when(weight.isNull(), col("blocks"))) / num_periods)
    unpooled_weight, pool_weight = sizes.agg(total(weight), pool_weight_expr).first()
    weights = sizes.select("source", weight.alias("weight"))
    return MixTargets(
        weights, num_periods * (unpooled_weight + pool_weight), pool_weight, max_blocks
    )


def _typical_source_size(sizes: DataFrame, parts: int) -> float:
    """Return the typical source size in ``blocks``: the larger of two means robust to a long tail.

    The first is the mean per source, counting all sources below ``1 / parts`` of the total as one.
    The second is the size-weighted mean, so small sources contribute only in proportion to their
    rows. It excludes the largest source, which would otherwise determine its own cap.
    """
    blocks = col("blocks")
    total_blocks, sum_squares, largest = sizes.agg(
        total(blocks), total(blocks**2), F.max(blocks)
    ).first()
    if not total_blocks or total_blocks == largest:
        return total_blocks
    is_tiny = blocks * parts < total_blocks
    num_sources = sizes.agg(count_if(~is_tiny) + bool_or(is_tiny).cast("int")).first()[
        0
    ]
    return max(
        total_blocks / num_sources,
        (sum_squares - largest**2) / (total_blocks - largest),
    )


def mix_sources(
    docs: DataFrame, targets: MixTargets, block_rows: int = BLOCK_ROWS, seed: int = 0
) -> DataFrame:
    """Assign each row of ``docs(doc_id, source)`` a position in the mix.

    Each source is shuffled by ``seed`` and split into blocks of ``block_rows``. Returns ``doc_id``,
    ``source``, its target ``share``, the ``block`` with its ``release`` and ``deadline``, the
    block's assigned ``slot``, the document's ``position`` in the stream, and ``in_mix``: whether
    it is within the targets' ``length`` and ``max_blocks``. Excess rows are also scheduled.
    Rows are never repeated, so an exhausted source leaves its slots empty.

    Null is treated as a regular source. A source without a positive weight is ``pooled``, and gets
    no slot if the pool has no weight either. Duplicate weight entries are summed. Rows are
    deduplicated by id and source, including null ids. Deadline ties go to the source that sorts
    first. Text and other columns are not read, and empty input gives an empty result.
    """
    schedule = _build_edf_schedule(targets)
    lane_docs = _with_lane(docs.select("doc_id", "source").distinct(), schedule)
    lane_docs = lane_docs.withColumn("order", shuffled_order(lane_docs, seed))
    order_cols = ["order", "doc_id", "source"]
    numbered = with_running_aggregates(
        lane_docs, ["lane"], order_cols, col("order.block"), row=sum_preceding(lit(1))
    ).withColumn("block", _int_div(col("row"), lit(block_rows)))

    block = col("block")
    weight = col("weight")
    period = col("period")
    slot = _int_div(block, weight) * period + get("slots", (block % weight).cast("int"))
    in_mix = slot < targets.length
    if targets.max_blocks is not None:
        in_mix &= col("lane.pooled") | (block < targets.max_blocks)
    return numbered.join(broadcast(schedule), "lane", "left").select(
        "doc_id",
        "source",
        "lane.pooled",
        (weight / period).alias("share"),
        "block",
        _release_slot(block, weight, period).alias("release"),
        _deadline_slot(block, weight, period).alias("deadline"),
        slot.alias("slot"),
        (slot * block_rows + col("row") % block_rows).alias("position"),
        coalesce(in_mix, lit(False)).alias("in_mix"),
    )


def build_mixed_dataset(
    docs: DataFrame, targets: MixTargets, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the rows selected by :func:`mix_sources`, in mix order and with all columns.

    Rows with the same id and source are all kept and are adjacent. A lane's shuffled order matches
    its stream order, so a row's rank determines its output partition (``stretch``). Rows are routed
    there and then matched to their positions, so text is shuffled once and excess rows not at all.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = _int_div(
        col("position"), lit(targets.length * block_rows // num_partitions + 1)
    )
    positions = materialize(
        mix_sources(docs, targets, block_rows)
        .filter("in_mix")
        .select(
            "doc_id",
            "source",
            "pooled",
            "position",
            partition_id.cast("int").alias("stretch"),
        )
    )
    routed = _join_rank_ranges(
        docs.select("doc_id", "source", struct("*").alias("row")), positions
    )
    position = F.max("position").over(Window.partitionBy("stretch", "doc_id", "source"))
    return (
        routed.unionByName(positions.drop("pooled"), allowMissingColumns=True)
        .repartitionById(num_partitions, "stretch")
        .withColumn("position", position)
        .filter(isnotnull("row") & isnotnull("position"))
        .sortWithinPartitions("position")
        .select("row.*")
    )


def _join_rank_ranges(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Range-join each row to the partitions (``stretch``) that cover its rank within its lane.

    Ranges are binned by the sort key blocks they overlap, so each row is compared with only a few,
    regardless of the partition count. Only a tied rank can match two ranges.
    """
    order = shuffled_order(df)
    lane = when(col("pooled"), _lane_key()).otherwise(_lane_key(col("source")))
    ranges = materialize(
        positions.groupBy(lane.alias("lane"), "stretch")
        .agg(
            F.min(order.rank).alias("first"),
            F.max(order.rank).alias("last"),
            sequence(F.min(order.block), F.max(order.block)).alias("block"),
        )
        .withColumn("block", explode("block"))
    )
    return (
        _with_lane(df, ranges)
        .withColumn("block", order.block)
        .join(ranges, ["lane", "block"])
        .filter(order.rank.between(col("first"), col("last")))
        .select("stretch", *df.columns)
    )


def _with_lane(df: DataFrame, scheduled_lanes: DataFrame) -> DataFrame:
    """Look up each source's ``lane`` (at most ``MAX_PERIOD`` exist), defaulting to the pool."""
    source_lanes = (
        scheduled_lanes.filter("NOT lane.pooled")
        .select("lane.source", "lane")
        .distinct()
    )
    joined = skew_safe_join(df, broadcast(source_lanes), "source", match_nulls=True)
    return joined.withColumn("lane", coalesce("lane", _lane_key()))


def _lane_key(source: Column | None = None) -> Column:
    """Return the scheduling key (lane) for ``source``, or for the pool if it is omitted."""
    return struct(lit(source is None).alias("pooled"), lit(source).alias("source"))


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend.cast("long"), divisor.cast("long"))


def _release_slot(block: Column, weight: Column, period: Column) -> Column:
    return _int_div(block * period, weight)


def _deadline_slot(block: Column, weight: Column, period: Column) -> Column:
    return _int_div((block + 1) * period + weight - 1, weight)


def _build_edf_schedule(targets: MixTargets) -> DataFrame:
    """Compute each lane's ``slots`` in the first ``period`` using earliest deadline first (EDF).

    The period is the sum of the weights. Every source is exactly on target after one period, so the
    schedule repeats and the cost of this sequential step depends on the weights, not corpus size.
    """
    source_weights = targets.weights.select(
        _lane_key(col("source")).alias("lane"), "weight"
    )
    pool = source_weights.sparkSession.range(0, 1, 1, 1).select(
        _lane_key(), lit(targets.pool_weight)
    )
    weights = (
        source_weights.union(pool).groupBy("lane").agg(F.sum("weight").alias("weight"))
    )
    weights = weights.filter("weight > 0")
    total_weight, has_fractional = weights.agg(
        F.sum("weight"), bool_or(col("weight") % 1 != 0)
    ).first()
    if has_fractional or (total_weight or 0) > MAX_PERIOD:
        raise ValueError(
            f"weights must be whole numbers that sum to at most {MAX_PERIOD}"
        )
    period = lit(int(total_weight or 1))

    def assign_slot(state: Column, slot: Column) -> Column:
        def priority_if_released(next_block: Column, index: Column) -> Column:
            weight = col("lanes")[index].weight
            priority = struct(
                _deadline_slot(next_block, weight, period).alias("deadline"),
                index.alias("at"),
            )
            return when(_release_slot(next_block, weight, period) <= slot, priority)

        def update_state(_: Column, selected: Column) -> Column:
            block_counts = transform(
                state.served, lambda n, index: n + (index == selected).cast("int")
            )
            return struct(
                block_counts.alias("served"),
                array_append(state.log, selected).alias("log"),
            )

        # A one-element aggregate binds the selected lane, so it is computed once, not per lane.
        return aggregate(
            array(array_min(transform(state.served, priority_if_released)).at),
            state,
            update_state,
        )

    lane_weights = collect_list(
        struct("lane", col("weight").cast("long").alias("weight"))
    )
    initial_state = struct(array_repeat(lit(0), size("lanes")), array())
    initial_state = initial_state.cast("struct<served: array<int>, log: array<int>>")
    lane_indices = aggregate(
        sequence(lit(0), period - 1), initial_state, assign_slot
    ).log
    slot_lanes = transform(lane_indices, lambda index: get("lanes", index))
    return materialize(
        weights.agg(sort_array(lane_weights).alias("lanes"))
        .select(posexplode(slot_lanes).alias("slot", "turn"))
        .groupBy("turn.lane", "turn.weight")
        .agg(sort_array(collect_list("slot")).alias("slots"), period.alias("period"))
    )
