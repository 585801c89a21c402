"""Checksums of formatted conversations, for verifying a training set against its source data."""

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    isnull,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from playtally.llm.batches import split_batch
from playtally.sources.scratch import materialize

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens")
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "loss_text"}


def compute_conversation_digests(parts: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests per conversation from ``ChatFormatter.read_back`` output.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline, and
    ``loss_sha256`` covers all text selected by the loss mask. Digests must be computed
    sequentially, so the parts of a long conversation are streamed in order through a single task
    and hashed one at a time.
    """

    def format_turn(turn: Column) -> Column:
        return concat(turn.role, lit("\n"), turn.text, lit("\n"))

    is_unsplit = isnull("part")
    text_cols = _DIGEST_SOURCE_COLUMNS.values()
    part_stats = materialize(
        parts.withColumn(
            "transcript", array_join(transform("turns", format_turn), "")
        ).select(
            "conv_id",
            size("turns").cast("long").alias("n_turns"),
            sha2("transcript", 256).alias("turns_sha256"),
            length("loss_text").cast("long").alias("loss_chars"),
            sha2("loss_text", 256).alias("loss_sha256"),
            *parts.drop("conv_id", "turns", "loss_text").columns,
            *(when(~is_unsplit, col(name)).alias(name) for name in text_cols),
        )
    )
    unsplit_df = part_stats.where(is_unsplit).drop("part", *text_cols)
    arrow_schema = to_arrow_schema(unsplit_df.schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for batch_slice in split_batch(batch)
            for row in batch_slice.to_pylist()
        )
        digests = (
            _digest_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(digests, 4096):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    split_df = part_stats.where(~is_unsplit).repartition("conv_id")
    split_df = split_df.sortWithinPartitions("conv_id", "part")
    return unsplit_df.union(split_df.mapInArrow(digest_partition, unsplit_df.schema))


def _digest_conversation(conv_id: object, parts: Iterable[dict]) -> dict:
    hashers = {name: sha256() for name in _DIGEST_SOURCE_COLUMNS}
    counts = Counter()
    for part in parts:
        counts.update({name: part[name] for name in _COUNT_COLUMNS})
        for name, source_col in _DIGEST_SOURCE_COLUMNS.items():
            hashers[name].update(part[source_col].encode())
    return {"conv_id": conv_id, **counts} | {
        name: hasher.hexdigest() for name, hasher in hashers.items()
    }
