"""Exact quantiles from a histogram. Spark's ``percentile`` buffers a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log2, when

from playtally.scaling.ordered import (
    sum_preceding,
    sum_over_key,
    with_running_aggregates,
)
from playtally.sources.scratch import checkpoint

_BLOCKS_PER_DOUBLING = 16


def with_ranks(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add each key's inclusive cumulative weight as ``rank`` and its total weight as ``size``.

    Values must not be negative or null.
    """
    block = coalesce(floor(log2(value_col) * _BLOCKS_PER_DOUBLING), lit(-(2**31)))
    order = [value_col, *histogram.drop(*keys, value_col, weight_col).columns]
    return with_running_aggregates(
        checkpoint(histogram),
        keys,
        order,
        block,
        rank=sum_preceding(weight_col),
        size=sum_over_key(weight_col),
    ).withColumn("rank", col("rank") + col(weight_col))


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate :func:`with_ranks` output to the nearest-rank percentile for ``percent``."""
    return F.min(when(col("rank") * 100 >= col("size") * percent, col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate :func:`with_ranks` output to the middle value, or the mean of the middle two."""
    upper_median = F.min(when(col("rank") * 2 > col("size"), col(value_col)))
    return (percentile(value_col, 50) + upper_median) / 2
