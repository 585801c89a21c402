"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

Fingerprints follow Charikar (2002) and bit masks follow Pagh (2016): for any small enough set of
bit positions, some mask clears them all. Two fingerprints within the Hamming radius are therefore
guaranteed to share a bucket under that mask, whereas random masks would allow false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    min_by,
    struct,
)
from xxhash import xxh64_intdigest

from playtally.llm.batches import map_values
from playtally.llm.columns import document_key, deduplicate_by_document_key, text_bytes
from playtally.scaling.graphs import connected_components
from playtally.scaling.joins import skew_safe_join
from playtally.sources.scratch import materialize

MAX_DISTANCE_LIMIT = 7

_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    skew_threshold: int = 8192,
) -> DataFrame:
    """Group ``docs(doc_id, text)`` whose fingerprints differ in at most ``max_distance`` bits.

    Text is split on ASCII whitespace and A-Z are lowercased. A fingerprint bit is set if it is
    set in over half of the XXH64 hashes of the text's shingles. A text shorter than a shingle is
    treated as a single shingle. Returns one row per input row: ``doc_id``, ``fingerprint`` as a
    signed long, and ``component_id``, the minimum id in the connected component.
    ``skew_threshold`` affects only performance; see :func:`link_fingerprints`.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Long texts
    are not truncated, and a tied bit is 0. Duplicate rows each get the same result. A null id is
    never chosen as a group's id, so a group with only null ids has a null ``component_id``. Other
    columns are ignored, and empty input gives an empty result.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, skew_threshold)
    return groups.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    skew_threshold: int = 8192,
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the minimum id is kept. Null ids sort last, and ties are broken by text hash.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, skew_threshold)
    canonical_keys = materialize(
        groups.filter(col("key") == col("first")).select("key")
    )
    return (
        deduplicate_by_document_key(docs)
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def build_covering_masks(max_distance: int, fixed_bits: int = 0) -> list[int]:
    """Build signed 64-bit covering masks that all keep ``fixed_bits``.

    For any ``max_distance`` other bits, at least one mask clears them all. Each other bit is
    assigned a non-zero vector of ``max_distance + 1`` bits, and mask ``v`` keeps the bit if their
    inner product is odd. ``max_distance`` vectors cannot span the space, so some ``v`` is
    orthogonal to all of them.
    """
    num_masks = 2 ** (max_distance + 1) - 1
    all_bits = [*(1 << position for position in range(63)), -(1 << 63)]
    free_bits = [bit for bit in all_bits if not fixed_bits & bit]
    return [
        fixed_bits
        | sum(
            bit
            for i, bit in enumerate(free_bits)
            if (v & (i % num_masks + 1)).bit_count() % 2
        )
        for v in range(1, num_masks + 1)
    ]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, skew_threshold: int
) -> DataFrame:
    """Return ``(source, target)`` edges with the same connectivity as all near-duplicate pairs.

    The ``fingerprint`` values are deduplicated first, and each bucket emits a spanning forest
    instead of all pairs. A bucket larger than ``skew_threshold`` is split with a second covering
    of the bits its mask cleared. This loses no matches and leaves about 16 free bits, which bounds
    the bucket size for any corpus.
    """
    if not 0 <= max_distance <= MAX_DISTANCE_LIMIT:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE_LIMIT}")
    masks = build_covering_masks(max_distance)
    refined_masks = pa.table(
        {"mask": masks, "finer": [build_covering_masks(max_distance, m) for m in masks]}
    )
    bucket = col("fingerprint").bitwiseAND(col("mask"))
    # Each fingerprint explodes into many rows, so input size must not set the partition count.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    entries = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(num_partitions, F.hash("fingerprint"))
        .withColumn("mask", explode(lit(np.array(masks, np.int64))))
        .withColumn("bucket", bucket)
    )
    skewed_buckets = (
        entries.groupBy("mask", "bucket").count().filter(col("count") > skew_threshold)
    )
    skewed_buckets = skewed_buckets.join(
        broadcast(fingerprints.sparkSession.createDataFrame(refined_masks)), "mask"
    )
    return (
        skew_safe_join(entries, materialize(skewed_buckets), ["mask", "bucket"])
        .select("fingerprint", explode(coalesce("finer", array("mask"))).alias("mask"))
        .repartition(bucket, "mask")
        .sortWithinPartitions(bucket, "mask", "fingerprint")
        .mapInArrow(
            partial(_link_buckets, max_distance=max_distance),
            "source long, target long",
        )
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, skew_threshold: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and its group's canonical key as ``first``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    texts = docs.select(document_key().alias("key"), text_bytes())
    simhash_fn = partial(_compute_simhash, shingle_words=shingle_words)
    fingerprints = materialize(
        map_values(texts, ["text"], simhash_fn, "fingerprint long")
    )
    components = connected_components(
        link_fingerprints(fingerprints, max_distance, skew_threshold)
    )
    members = skew_safe_join(
        fingerprints, components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    canonical_key = min_by("key", struct(isnull("key.doc_id"), "key")).alias("first")
    return skew_safe_join(
        members, members.groupBy("component").agg(canonical_key), "component", "inner"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> tuple[int]:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return (int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]),)


def _link_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    edges = (
        edge
        for bucket in _iter_buckets(batches)
        for edge in _spanning_forest_edges(bucket, max_distance)
    )
    while chunk := set(islice(edges, 1 << 16)):
        columns = [
            pa.array(endpoints, pa.int64()) for endpoints in zip(*chunk, strict=True)
        ]
        yield pa.record_batch(columns, names=["source", "target"])


def _iter_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield each bucket's fingerprints from sorted batches, skipping most singleton buckets."""
    fingerprints = masks = np.empty(0, np.int64)
    for batch in batches:
        fingerprints = np.append(fingerprints, batch["fingerprint"].to_numpy())
        masks = np.append(masks, batch["mask"].to_numpy())
        starts = np.append(
            0, np.flatnonzero(np.diff(fingerprints & masks) | np.diff(masks)) + 1
        )
        for i in np.flatnonzero(np.diff(starts) > 1):
            yield fingerprints[starts[i] : starts[i + 1]]
        fingerprints = fingerprints[starts[-1] :]
        masks = masks[starts[-1] :]
    yield fingerprints


def _spanning_forest_edges(
    unvisited: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield edges from a bucket's sorted fingerprints to the minimum of their local component."""
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbor = (
                np.bitwise_count((unvisited ^ frontier.pop()).view(np.uint64))
                <= max_distance
            )
            if neighbors := unvisited[is_neighbor].tolist():
                unvisited = unvisited[~is_neighbor]
                frontier += neighbors
                yield from zip(neighbors, repeat(root))
