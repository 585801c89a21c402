"""Tests that collision-counting search achieves high recall while verifying few candidates."""

from math import inf, nan

import numpy as np
import pytest

from playtally.llm import bitmaps, queries
from playtally.llm.nearest import (
    CollisionCountingParams,
    QueryState,
    SortedProjectionIndex,
    find_nearest_neighbours,
)
from tests.llm.corpus import make_documents_df
from tests.support import assert_rows_equal, read_records

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def exact_nearest_neighbours(vectors, query_id, k=10):
    distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
    return [i for i in np.argsort(distances, kind="stable") if i != query_id][:k]


def search(index, *args, **kwargs):
    query = QueryState(*args, **kwargs)
    index.search([query])
    return query.ids, query.distances, query.verified


@pytest.mark.parametrize("addends", [1, 2, 3, 8, 127, 128])
def test_bitmap_counts_match_numpy_sums(addends):
    flags = np.random.default_rng(addends).random((addends + 1, 5, 192)) < 0.8
    flags[0, 0] = False
    mask, *input_bitmaps = np.packbits(flags, axis=2, bitorder="little").view("<u8")
    counts = bitmaps.tally(input_bitmaps)
    sums = flags[1:].sum(axis=0)
    assert (
        bitmaps.max_counts(counts, mask).tolist()
        == (sums * flags[0]).max(axis=1).tolist()
    )
    for threshold in range(2 * addends + 1):
        actual = map(
            bitmaps.members, bitmaps.rows_meeting_threshold(counts, threshold, mask)
        )
        assert all(
            map(
                np.array_equal,
                actual,
                map(np.flatnonzero, (sums >= threshold) & flags[0]),
            )
        )


def test_batched_queries_match_individual_queries():
    vectors = (
        np.random.default_rng(2).standard_normal((1001, 16)) * np.arange(1001)[:, None]
    )
    index = SortedProjectionIndex(np.arange(1001), vectors, CollisionCountingParams())
    query_args = [
        (i, vectors[i], 10, (4.0 * i, 0) if i % 3 else None) for i in range(0, 1001, 25)
    ]
    batch = [QueryState(*args) for args in query_args]
    index.search(batch)
    for query, args in zip(batch, query_args, strict=True):
        assert query.ids.tolist() == search(index, *args)[0].tolist()


@pytest.mark.parametrize(
    ("dimensions", "scale"), [(1, 1), (3, 1e-20), (64, 1), (300, 1e20)]
)
def test_recall_is_high_without_verifying_all_vectors(dimensions, scale):
    vectors = np.random.default_rng(0).standard_normal((3000, dimensions)) * scale
    index = SortedProjectionIndex(np.arange(3000), vectors, CollisionCountingParams())
    results = [search(index, query_id, vectors[query_id], 10) for query_id in range(30)]
    recalls = [
        np.isin(exact_nearest_neighbours(vectors, query_id), ids).mean()
        for query_id, (ids, *_) in enumerate(results)
    ]
    assert np.mean(recalls) >= 0.95
    assert np.mean([verified for *_, verified in results]) < 0.7 * len(vectors)


def test_query_has_exact_scores_and_high_recall(spark, large):
    records = sorted(read_records(large, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in records], np.float64)
    rows = queries.vector_search(spark, large).collect()
    assert len(rows) == len(vectors) // 10
    for row in rows:
        distance = np.linalg.norm(vectors[row.query_id] - vectors[row.vec_id])
        assert row.score == pytest.approx(distance, rel=1e-12)
    assert (
        np.mean(
            [
                row.vec_id in exact_nearest_neighbours(vectors, row.query_id)
                for row in rows
            ]
        )
        >= 0.95
    )


def test_returns_only_neighbours_within_pruning_bound():
    vectors = np.repeat([[1.0, 1.0], [1.0, 2.0], [1.0, 9.0]], 400, axis=0)
    index = SortedProjectionIndex(np.arange(1200), vectors, CollisionCountingParams())
    assert search(index, 0, vectors[0], 10, to_beat=(0.0, 4))[0].tolist() == [1, 2, 3]
    assert search(index, -1, np.array([1.0, 3.0]), 10, to_beat=(1.0, 402))[
        0
    ].tolist() == [400, 401]
    assert (
        search(index, -1, np.array([1.0, 5.0]), 10, to_beat=(2.5, 9999))[0].tolist()
        == []
    )


def test_recall_is_high_across_search_rounds_with_one_third_duplicates(spark):
    vectors = np.random.default_rng(1).standard_normal((12_000, 32)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = make_documents_df(spark, list(enumerate(vectors)), VECTORS_SCHEMA)
    rows = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0"), shard_rows=300
    ).collect()
    ground_truth = {
        query_id: exact_nearest_neighbours(vectors.astype(float), query_id)
        for query_id in range(0, 12_000, 100)
    }
    assert len(rows) == 10 * len(ground_truth)
    assert (
        np.mean(
            [
                row.vec_id in ground_truth[row.query_id]
                for row in rows
                if row.query_id % 3
            ]
        )
        >= 0.95
    )
    duplicate_query_rows = [row for row in rows if row.query_id % 3 == 0]
    assert all(
        row.vec_id == ground_truth[row.query_id][row.rank - 1]
        for row in duplicate_query_rows
    )


def test_handles_edge_case_rows_across_shards_and_query_batches(spark):
    duplicates = [(n, [1.0, 1.0]) for n in range(100, 160)]
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [-inf, 1.0]]
    edge_cases = [
        (None, [1.0, 1.0]),
        (101, [1.0, 1.0]),
        (20, [3.0]),
        (21, [7.0]),
        (21, [9.0]),
    ]
    vectors_df = make_documents_df(
        spark, [*duplicates, *enumerate(invalid_vectors), *edge_cases], VECTORS_SCHEMA
    )
    queries_df = vectors_df.filter("vec_id <= 20 OR vec_id IN (100, 159)")
    result_df = find_nearest_neighbours(
        vectors_df, queries_df, k=2, shard_rows=16, query_rows=3
    )
    expected = [
        (100, 1, 101, 0.0),
        (100, 2, 102, 0.0),
        (159, 1, 100, 0.0),
        (159, 2, 101, 0.0),
    ]
    assert_rows_equal(result_df, [*expected, (20, 1, 21, 4.0)])


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [], VECTORS_SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df).collect() == []
