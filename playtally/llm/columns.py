"""Column expressions shared by the corpus operators."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    floor,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
    zip_with,
)


def document_key() -> Column:
    """Return a composite document key: a struct of ``doc_id`` and a hash of ``text``.

    The struct is never null, so a plain equi-join works even with null or duplicate ids. The hash
    field is nullable to match a persisted key; casting between the two would add a join shuffle.
    """
    text_hash = when(col("text").isNotNull(), xxhash64("text"))
    return struct(col("doc_id").alias("doc_id"), text_hash.alias("text_hash"))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, replacing null with an empty value."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def deduplicate_by_document_key(docs: DataFrame) -> DataFrame:
    """Return one row per document ``key``, with columns nested in ``row`` to avoid name clashes."""
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return keyed_docs.dropDuplicates(["key"])


def shuffled_order(docs: DataFrame, seed: int = 0) -> Column:
    """Return a deterministic pseudorandom sort key, as a struct of ``block`` and ``rank``.

    Blocks split the ranks into one range per shuffle partition. Their count doesn't affect order.
    """
    num_blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rank = xxhash64(lit(seed), "doc_id")
    block = shiftright(shiftright(rank, 32) * num_blocks, 32)
    return struct(block.alias("block"), rank.alias("rank"))


def stored_order(docs: DataFrame, block_rows: int = 4096) -> Column:
    """Return a sort key for Parquet row order, or :func:`shuffled_order` without file metadata."""
    try:
        metadata = docs.metadataColumn("_metadata")
        block = struct(
            metadata.file_path, floor(metadata.row_index / block_rows).alias("stretch")
        )
        order = struct(block.alias("block"), metadata.row_index.alias("rank"))
        docs.select(order)
    except AnalysisException:
        return shuffled_order(docs)
    return order


def common_prefix_length(left: Column | str, right: Column | str) -> Column:
    """Return the length of the common prefix of two arrays."""
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False) - 1
