"""Ordered window operations that avoid sending all rows of a key to one task.

The caller splits the sort order into *blocks*, such as the days of a timeline, using an
expression that is non-null and non-decreasing in that order. Rows are windowed within their
block, and only one or two rows per block enter the per-key window that carries values across
blocks.

The key and order columns must uniquely identify a row, so that task retries are deterministic.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from playtally.sources.scratch import checkpoint

PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
ALL_ROWS_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over a window frame within each key."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    frame: tuple[int, int]
    combine: Callable[[Column, Column], Column]
    """Merges the aggregate across blocks with the aggregate within the row's own block."""


def sum_preceding(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over all preceding rows. The first row gets 0."""
    return RunningAggregate(
        value,
        F.sum,
        PRECEDING_ROWS_FRAME,
        lambda carry, local: zeroifnull(carry) + zeroifnull(local),
    )


def max_preceding(value: Column | str) -> RunningAggregate:
    """Take the maximum ``value`` over all preceding rows. The first row gets null."""
    return RunningAggregate(value, F.max, PRECEDING_ROWS_FRAME, greatest)


def sum_over_key(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over all rows of the key."""
    return RunningAggregate(value, F.sum, ALL_ROWS_FRAME, lambda carry, _: carry)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` and sorted by ``order``.

    Block totals are computed separately and joined back, so the rows are shuffled only once.
    However, ``df`` is read twice: materialize it first if it is expensive to compute.
    """
    df = df.withColumn("_block", block)
    block_key = struct(*keys, "_block").alias("_cell")
    key_window = Window.partitionBy(*keys).orderBy("_block")
    block_window = Window.partitionBy("_cell").orderBy(*order)

    block_totals = []
    carry_exprs = []
    result_exprs = {}
    for name, (value, aggregate, frame, combine) in columns.items():
        carry_col = f"_carry_{name}"
        block_totals.append(aggregate(value).alias(carry_col))
        carry_exprs.append(
            aggregate(carry_col).over(key_window.rowsBetween(*frame)).alias(carry_col)
        )
        result_exprs[name] = combine(
            col(carry_col), aggregate(value).over(block_window.rowsBetween(*frame))
        )
    carry_df = (
        df.groupBy(*keys, "_block").agg(*block_totals).select(block_key, *carry_exprs)
    )
    result_df = (
        df.select("*", block_key).join(carry_df, "_cell").withColumns(result_exprs)
    )
    return result_df.drop("_block", *carry_df.columns)


def with_global_running_aggregates(
    df: DataFrame, order: Sequence[Column | str], **columns: RunningAggregate
) -> DataFrame:
    """Apply :func:`with_running_aggregates` to a whole table, using range partitions as blocks.

    Range boundaries are sampled, so the partitions are checkpointed to be the same on every read.
    """
    partitioned_df = df.repartitionByRange(*order).withColumn(
        "_block", spark_partition_id()
    )
    return with_running_aggregates(
        checkpoint(partitioned_df), [], order, col("_block"), **columns
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column
) -> DataFrame:
    """Add ``previous``, a struct of the ``order`` columns of the key's preceding row, or null."""
    sort_key = struct(*order)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    is_interior = col("previous").isNotNull() & ~col("_last")
    boundary_window = Window.partitionBy(
        *keys, when(is_interior, col("_block"))
    ).orderBy(*order)
    return (
        df.withColumn("_block", block)
        .withColumns(
            {
                "previous": lag(sort_key).over(block_window),
                "_last": lead(sort_key).over(block_window).isNull(),
            }
        )
        .withColumn(
            "previous", coalesce("previous", lag(sort_key).over(boundary_window))
        )
        .drop("_block", "_last")
    )


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, with their 1-based row number as ``place``.

    For ``k`` up to 1,000, Spark also applies the limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)
