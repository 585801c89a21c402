"""Deduplicate runs of lines across a corpus using winnowing, keeping the first occurrence.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps only the minimum hash in each window, so
two texts that share a full window also share a fingerprint.
"""

from bisect import bisect_left
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count_distinct,
    flatten,
    greatest,
    inline,
    least,
    lit,
    md5,
    sequence,
    size,
    struct,
    substring,
    transform,
    unhex,
)
from xxhash import xxh3_128_digest

from playtally.llm.batches import map_values
from playtally.llm.columns import document_key, text_bytes
from playtally.scaling.joins import skew_safe_join
from playtally.sources.scratch import materialize

_DIGEST_BYTES = 16
_FINGERPRINT_BYTES = 8
_WINNOW_SCHEMA = (
    "numbers array<int>, digests binary, window_ends array<int>, minima array<int>"
)
_CLEANED_SCHEMA = "text binary, n_lines long, n_removed long, removed array<struct<first int, last int>>"


def dedup_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    min_documents: int | None = None,
) -> DataFrame:
    """Remove from ``docs(doc_id, text)`` every long run of lines that duplicates an earlier one.

    A run is long if it has at least ``min_lines`` lines or ``min_words`` words. An earlier run is
    in a document with a smaller id, or starts on an earlier line of the same document. Lines are
    compared by 128-bit digest after stripping surrounding whitespace. Blank lines are ignored in
    comparisons and removed only when they fall inside a removed run.

    If ``min_documents`` is set, a single line that appears in at least that many documents also
    counts as a run, regardless of length. Only its first occurrence is kept.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_lines``,
    ``n_removed``, and the ``removed`` runs as zero-based ``first`` and ``last`` line numbers.

    Null and empty texts are unchanged and have no lines. Long texts are not truncated. Null ids
    sort first, and ties on id are broken by text hash. Rows with the same id and text count as one
    document: they get the same result and are not deduplicated against each other. Other columns
    are ignored.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("min_lines and min_words must be positive")
    key = document_key().alias("key")
    winnow = partial(_winnow_lines, min_lines=min_lines, min_words=min_words)
    winnowed = materialize(
        map_values(docs.select(key, text_bytes()), ["text"], winnow, _WINNOW_SCHEMA)
    )
    runs = _extend_matches(winnowed, _find_matching_positions(winnowed), min_lines)
    if min_documents is not None:
        runs = runs.unionByName(_find_frequent_lines(winnowed, min_documents))
    runs = materialize(runs)
    texts = docs.select(key, col("text").cast("binary").alias("text"))
    texts_with_runs = skew_safe_join(texts, _find_duplicate_runs(runs), "key").select(
        "key.doc_id", "text", "runs"
    )
    cleaned = map_values(
        texts_with_runs, ["text", "runs"], _delete_runs, _CLEANED_SCHEMA
    )
    return cleaned.withColumn("text", col("text").cast("string"))


def _winnow_lines(text: bytes, min_lines: int, min_words: int) -> tuple:
    """Winnow a text's lines. Each window is the shortest long run starting at a given line."""
    lines = {
        n: line for n, line in enumerate(map(bytes.strip, text.split(b"\n"))) if line
    }
    digests = [xxh3_128_digest(line) for line in lines.values()]
    cumulative_words = [
        0,
        *accumulate(len(line.split(None, min_words)) for line in lines.values()),
    ]
    window_ends, minima = [], set()
    for start in range(len(lines)):
        end = min(
            start + min_lines,
            bisect_left(cumulative_words, cumulative_words[start] + min_words),
        )
        if end > len(lines):
            break
        window_ends.append(end)
        minima.add(min(range(start, end), key=digests.__getitem__))
    return list(lines), b"".join(digests), window_ends, sorted(minima)


def _slice_digests(line_index: Column, length: Column | int) -> Column:
    return substring("digests", line_index * _DIGEST_BYTES + 1, length)


def _find_matching_positions(winnowed: DataFrame) -> DataFrame:
    """Return each document's ``matches``: window minima whose fingerprint is selected elsewhere."""

    def with_fingerprint(line_index: Column) -> Column:
        fingerprint = _slice_digests(line_index, _FINGERPRINT_BYTES)
        return struct(line_index.alias("line"), fingerprint.alias("fingerprint"))

    positions = winnowed.select("key", inline(transform("minima", with_fingerprint)))
    duplicate_fingerprints = (
        positions.groupBy("fingerprint").count().filter(col("count") > 1)
    )
    matches = skew_safe_join(
        positions, duplicate_fingerprints, "fingerprint", "left_semi"
    )
    return matches.groupBy("key").agg(collect_set("line").alias("matches"))


def _extend_matches(
    winnowed: DataFrame, matches: DataFrame, min_lines: int
) -> DataFrame:
    """Expand each match into the surrounding long runs of at most ``min_lines`` lines.

    Identical runs get the same ``run`` digest and can be grouped, which avoids a pairwise
    self-join on frequent fingerprints. Longer duplicates are chains of overlapping runs.
    """

    def candidate_starts(line_index: Column) -> Column:
        return sequence(greatest(line_index - min_lines + 1, lit(0)), line_index)

    def runs_starting_at(start: Column) -> Column:
        max_end = least(start + min_lines, size("numbers"))
        return transform(
            sequence(col("window_ends")[start], max_end),
            lambda end: struct(
                unhex(md5(_slice_digests(start, (end - start) * _DIGEST_BYTES))).alias(
                    "run"
                ),
                col("numbers")[start].alias("first"),
                col("numbers")[end - 1].alias("last"),
            ),
        )

    starts = array_distinct(flatten(transform("matches", candidate_starts)))
    starts = F.filter(starts, lambda start: start < size("window_ends"))
    runs = flatten(transform(starts, runs_starting_at))
    return skew_safe_join(winnowed, matches, "key", "inner").select("key", inline(runs))


def _find_frequent_lines(winnowed: DataFrame, min_documents: int) -> DataFrame:
    """Return a one-line run per occurrence of a line in at least ``min_documents`` documents."""

    def to_run(line_number: Column, line_index: Column) -> Column:
        digest = _slice_digests(line_index, _DIGEST_BYTES)
        return struct(
            digest.alias("run"), line_number.alias("first"), line_number.alias("last")
        )

    lines = winnowed.select("key", inline(transform("numbers", to_run)))
    doc_counts = lines.groupBy("run").agg(count_distinct("key").alias("documents"))
    return skew_safe_join(
        lines, doc_counts.filter(col("documents") >= min_documents), "run", "left_semi"
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Return each document's duplicate ``runs``, excluding first occurrences."""
    position = struct("key", "first")
    first_occurrences = runs.groupBy("run").agg(F.min(position).alias("original"))
    duplicates = skew_safe_join(runs, first_occurrences, "run", "inner").filter(
        position > col("original")
    )
    return duplicates.groupBy("key").agg(
        collect_set(array("first", "last")).alias("runs")
    )


def _delete_runs(text: bytes | None, runs: list[list[int]] | None) -> tuple:
    if not runs:
        return text, text.count(b"\n") + 1 if text else 0, 0, []
    lines = text.split(b"\n")
    kept_lines = []
    removed_runs = []
    cursor = 0
    for first, last in sorted(runs):
        kept_lines += lines[cursor:first]
        start = removed_runs.pop()[0] if removed_runs and first <= cursor else first
        cursor = max(cursor, last + 1)
        removed_runs.append((start, cursor - 1))
    kept_lines += lines[cursor:]
    return (
        b"\n".join(kept_lines),
        len(lines),
        len(lines) - len(kept_lines),
        removed_runs,
    )
