"""Detect benchmark contamination in training documents using winnowing.

Both sides keep only the minimum word k-gram hash in each window (Schleimer, Wilkerson and Aiken,
2003). A shared window has the same minimum on both sides, so joining on these fingerprints has
no false negatives. Comparing the words around each hit then removes the false positives.
"""

from collections.abc import Callable, Iterable
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    shiftright,
    sort_array,
    struct,
    zeroifnull,
)

from playtally.llm.batches import map_columns
from playtally.llm.columns import common_prefix_length, document_key, text_bytes
from playtally.llm.words import TokenizedTexts
from playtally.scaling.joins import skew_safe_join
from playtally.sources.scratch import materialize

# Words are runs of ASCII letters, digits and non-ASCII bytes. Only A-Z are lowercased.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_WINNOW_SCHEMA = """n_words long, anchors array<struct<
    fingerprint long, window int, position long, behind array<binary>, ahead array<binary>>>"""
_FILTER_BITS_PER_FINGERPRINT = 4096
_MAX_FILTER_BITS = 1 << 27


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 8,
    min_percent: int = 5,
) -> DataFrame:
    """Find windows of ``benchmark(item_id, text)`` that occur in ``docs(doc_id, text)``.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter.
    ``gram`` is the fingerprint length in words and affects only performance. Returns one row per
    input row: ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), the matched
    ``item_ids``, the matched word ``spans`` (zero-based, ``end`` exclusive, possibly overlapping),
    and ``contaminated``, which is true if matches cover at least ``min_percent`` of the words.

    Null and empty texts have no words on either side, and long texts are not truncated. Duplicate
    documents each get the same result, and null ids are preserved. Item ids are deduplicated; an
    item with a null id still matches but isn't listed. An empty benchmark matches nothing. Other
    columns are ignored.
    """
    results = _compute_contamination(docs, benchmark, window, gram, min_percent)
    return results.select("key.doc_id", *results.drop("key").columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 8,
    min_percent: int = 5,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, keeping all columns."""
    results = _compute_contamination(docs, benchmark, window, gram, min_percent)
    contaminated_keys = materialize(results.filter("contaminated").select("key"))
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return skew_safe_join(keyed_docs, contaminated_keys, "key", "left_anti").select(
        "row.*"
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int, min_percent: int
) -> DataFrame:
    """Compute contamination in one scan, shuffling only the words around candidate hits."""
    if min(window, gram) < 1:
        raise ValueError("window and gram must be positive")
    winnow_items = partial(_winnow_items, window=window, gram=gram)
    items = benchmark.select("item_id", text_bytes())
    items = map_columns(items, ["text"], winnow_items, _WINNOW_SCHEMA)
    items = materialize(items.select("item_id", inline("anchors")))
    counts_by_window = dict(items.groupBy("window").count().collect())
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, sum(counts_by_window.values()))
    )

    def winnow_documents(texts: list[bytes]) -> tuple:
        words = TokenizedTexts(texts, _NORMALIZATION_TABLE)
        return _winnow(
            words,
            counts_by_window,
            gram,
            lambda _, __, hashes: _might_contain(bloom_filter.value, hashes),
        )

    texts = docs.select(document_key().alias("key"), text_bytes())
    winnowed = materialize(
        map_columns(texts, ["text"], winnow_documents, _WINNOW_SCHEMA)
    )
    hits = _extend_hits(winnowed.select("key", inline("anchors")), items)
    n_hit = zeroifnull(_count_covered_words(col("spans")))
    return skew_safe_join(winnowed, hits, "key").select(
        "key",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
        ((n_hit > 0) & (n_hit * 100 >= col("n_words") * min_percent)).alias(
            "contaminated"
        ),
    )


def _winnow_items(texts: list[bytes], window: int, gram: int) -> tuple:
    words = TokenizedTexts(texts, _NORMALIZATION_TABLE)
    window_sizes = np.minimum(words.counts, window)
    return _winnow(
        words,
        set(window_sizes.tolist()) - {0},
        gram,
        lambda size, text_indices, _: window_sizes[text_indices] == size,
    )


def _winnow(
    words: TokenizedTexts, window_sizes: Iterable[int], gram: int, predicate: Callable
) -> tuple:
    """Return each text's word count and the fingerprints passing ``predicate``, with context."""
    anchors = [[] for _ in words.counts]
    for window in window_sizes:
        gram_size = min(gram, window)
        positions, hashes = _find_window_minima(words, window, gram_size)
        mask = predicate(window, words.owners[positions], hashes)
        for position, fingerprint in zip(
            positions[mask].tolist(), hashes[mask].tolist(), strict=True
        ):
            text_index = words.owners[position]
            start, end = words.first_words[text_index : text_index + 2].tolist()
            left_context = words.between(
                max(start, position + gram_size - window), position
            )[::-1]
            right_context = words.between(position, min(end, position + window))
            anchors[text_index].append(
                (fingerprint, window, position - start, left_context, right_context)
            )
    return words.counts, anchors


def _find_window_minima(
    words: TokenizedTexts, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of each window's minimum k-grams, including ties."""
    hashes = (words.gram_hashes(gram) >> np.uint64(1)).view(np.int64)
    num_windows = max(len(words.owners) - window + 1, 0)
    shifted = [
        hashes[offset : offset + num_windows] for offset in range(window - gram + 1)
    ]
    in_same_text = words.owners[:num_windows] == words.owners[window - 1 :]
    minima = np.where(in_same_text, reduce(np.minimum, shifted), -1)
    is_minimum = np.zeros(len(hashes), bool)
    for offset, values in enumerate(shifted):
        is_minimum[offset : offset + num_windows] |= values == minima
    positions = np.flatnonzero(is_minimum)
    return positions, hashes[positions]


def _build_bloom_filter(items: DataFrame, num_fingerprints: int) -> np.ndarray:
    """Build a single-hash Bloom filter of at most 16 MB. Saturation only adds false positives."""
    num_cells = (
        min(num_fingerprints * _FILTER_BITS_PER_FINGERPRINT, _MAX_FILTER_BITS) // 64 + 1
    )
    cells = items.groupBy((shiftright("fingerprint", 6) % num_cells).alias("cell")).agg(
        expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits")
    )
    nonzero_cells = cells.toArrow()
    bits = np.zeros(num_cells, np.int64)
    bits[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bits


def _might_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (bits[(hashes >> 6) % len(bits)] >> (hashes & 63)) & 1 == 1


def _extend_hits(anchors: DataFrame, items: DataFrame) -> DataFrame:
    """Join on fingerprint, extend each hit both ways, and keep those spanning a full window."""
    passages = items.groupBy(
        "fingerprint",
        "window",
        col("behind").alias("item_behind"),
        col("ahead").alias("item_ahead"),
    ).agg(sort_array(collect_set("item_id")).alias("item_ids"))
    span = struct(
        (col("position") - common_prefix_length("behind", "item_behind")).alias(
            "start"
        ),
        (col("position") + common_prefix_length("ahead", "item_ahead")).alias("end"),
    )
    return (
        skew_safe_join(anchors, passages, ["fingerprint", "window"], "inner")
        .withColumn("span", span)
        .filter(col("span.end") - col("span.start") >= col("window"))
        .groupBy("key")
        .agg(
            sort_array(collect_set("span")).alias("spans"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of the sorted spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        added_words = max_end - greatest(acc.reach, span.start)
        return struct((acc.words + added_words).alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(
        spans, struct(zero.alias("words"), zero.alias("reach")), merge_span
    ).words
