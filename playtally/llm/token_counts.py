"""Compute document lengths in unindexed flat token files by scanning for the separator.

These files contain only fixed-width token ids, with an end-of-document id after each document.
Blocks are scanned independently, so even a single large file is read in parallel.
"""

from functools import partial
from urllib.parse import quote

import numpy as np
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    zip_with,
)

from playtally.llm.batches import map_values
from playtally.scaling.ordered import (
    max_preceding,
    sum_preceding,
    with_running_aggregates,
)
from playtally.sources.scratch import materialize

_BLOCKS_PER_SCAN_GROUP = 256


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the ``path`` and byte ``length`` of files under ``directory`` without reading them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return (
        reader.option("pathGlobFilter", pattern)
        .load(directory)
        .select("path", "length")
    )


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(
        quote(location, safe="/:@") if ":/" in location else location
    )


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Count the tokens of each document in ``files(path, length)``, reading ids as NumPy ``dtype``.

    Tasks find the separators in blocks of ``block_tokens``. A prefix scan then gives each block
    the number of documents that ended before it and the start of its first document, which may be
    in any earlier block. Returns one row per document: ``path``, the zero-based ``document`` index
    and ``start`` offset in that file, ``n_tokens`` excluding the separator, and ``terminated``,
    which is true if the document ends with a separator.

    Consecutive separators delimit an empty document. Tokens after the last separator form an
    unterminated document, and a trailing partial token is ignored. Empty files and rows with a
    null path or length produce no documents. A file listed twice is read once, up to the greater
    length. Other columns are ignored.
    """
    if block_tokens < 1 or not 0 <= separator <= np.iinfo(dtype).max:
        raise ValueError(
            "block_tokens must be positive, and the separator must fit the id type"
        )
    num_tokens = call_function("div", F.max("length"), lit(np.dtype(dtype).itemsize))
    offsets = sequence(lit(0), col("tokens") - 1, lit(block_tokens))
    # Each row is a few bytes but reads megabytes, so input size must not set the partition count.
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (
        files.groupBy("path")
        .agg(num_tokens.alias("tokens"))
        .filter(col("path").isNotNull() & (col("tokens") > 0))
        .withColumn("offset", explode(offsets))
        .repartition(num_partitions, "path", "offset")
        .withColumn("block", struct("path", "tokens", "offset"))
    )
    scan_block = partial(
        _find_document_ends, separator=separator, dtype=dtype, block_tokens=block_tokens
    )
    scanned_blocks = materialize(
        map_values(blocks, ["block"], scan_block, "ends array<long>")
    )
    indexed_blocks = with_running_aggregates(
        scanned_blocks,
        ["path"],
        ["offset"],
        floor(col("offset") / (block_tokens * _BLOCKS_PER_SCAN_GROUP)),
        ended_before=sum_preceding(size("ends")),
        last_end=max_preceding(array_max("ends")),
    )

    def make_span(previous_end: Column, end: Column) -> Column:
        return struct((previous_end + 1).alias("start"), end.alias("end"))

    previous_ends = array_prepend("ends", coalesce("last_end", lit(-1)))
    spans = F.slice(zip_with(previous_ends, "ends", make_span), 1, size("ends"))
    return indexed_blocks.select("*", posexplode(spans).alias("nth", "span")).select(
        "path",
        (col("ended_before") + col("nth")).alias("document"),
        "span.start",
        (col("span.end") - col("span.start")).alias("n_tokens"),
        (col("span.end") < col("tokens")).alias("terminated"),
    )


def _find_document_ends(
    block: dict, separator: int, dtype: str, block_tokens: int
) -> tuple:
    """Return the file offsets of a block's separators, plus EOF if it ends an unterminated file."""
    bytes_per_token = np.dtype(dtype).itemsize
    offset = block["offset"]
    num_tokens = min(block_tokens, block["tokens"] - offset)
    filesystem, path = resolve_filesystem(block["path"])
    with filesystem.open_input_file(path) as file:
        token_ids = np.frombuffer(
            file.read_at(num_tokens * bytes_per_token, offset * bytes_per_token),
            dtype,
            num_tokens,
        )
    ends = np.flatnonzero(token_ids == separator) + offset
    is_unterminated = (
        offset + num_tokens == block["tokens"] and token_ids[-1] != separator
    )
    return (np.append(ends, block["tokens"]) if is_unterminated else ends,)
