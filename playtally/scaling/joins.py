"""Joins between a large, possibly skewed DataFrame and one with few rows per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_BIT_FILTER_WORDS = 1 << 22


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``left`` to ``right`` so that hot keys in ``left`` are split across tasks.

    Spark broadcasts ``right`` if it is small enough. Otherwise adaptive query execution (AQE)
    splits the skewed partitions of ``left``, but only if both sides read directly from a shuffle,
    which an aggregate joined on its own grouping key does not. Null-safe equality hash-partitions
    on different expressions than any grouping does, which forces that shuffle on both sides.

    Null keys never match unless ``match_nulls`` is set.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_table_{key}" for key in keys}
    for key in [] if match_nulls else keys:
        right = right.filter(isnotnull(key))
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_key_count(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the row count per ``key`` as ``output_col``, dropping rows with a null key.

    Uses a join because a window would send all rows of a key to one task.
    """
    return skew_safe_join(
        df, df.groupBy(key).agg(count("*").alias(output_col)), key, "inner"
    )


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the ``incoming`` rows whose key is not in the much larger ``existing``.

    ``incoming`` must be unique on ``on``. Keys are compared with null-safe equality.

    An anti join can't broadcast its left side. Finding the matching keys first lets Spark
    broadcast a small ``incoming`` and scan ``existing`` without shuffling it.
    """
    matched_keys = skew_safe_join(
        existing.select(*on), incoming.select(*on), on, "left_semi", match_nulls=True
    )
    return skew_safe_join(incoming, matched_keys, on, "left_anti", match_nulls=True)


def semi_join_on_date(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the ``left`` rows whose ``event_date`` occurs in ``right``.

    Four-digit years span under 3.7 million days, so the distinct dates can always be broadcast.
    """
    dates = right.select("event_date").distinct()
    return left.join(broadcast(dates), "event_date", "left_semi")


def filter_possible_matches(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the ``left`` rows whose ``key`` may occur in ``right``, without shuffling ``left``.

    Uses a single-hash Bloom filter, so there can be false positives but no false negatives. Each
    key in ``right`` sets one of 2^28 bits. The filter is at most 2^22 rows of two longs, so it
    can always be broadcast; more keys only raise the false positive rate.
    """
    return _join_bit_filter(left, right, key, "left_semi")


def filter_definite_non_matches(
    left: DataFrame, right: DataFrame, key: str
) -> DataFrame:
    """Return the rows that :func:`filter_possible_matches` drops, without shuffling ``left``."""
    return _join_bit_filter(left, right, key, "left_anti")


def _join_bit_filter(
    left: DataFrame, right: DataFrame, key: str, how: str
) -> DataFrame:
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), lit(_BIT_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bit_filter = right.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return left.join(broadcast(bit_filter), is_set, how)
