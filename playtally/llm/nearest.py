"""Approximate nearest neighbour search by collision counting with query-centred windows.

Based on Gan et al. (2012) and Huang et al. (2015). Each hash function is a random projection,
stored as a sorted array. A vector collides with a query when its projection falls in a window
around the query's projection. Widening the windows replaces rehashing at a larger radius, and
exact distances are computed only for vectors that collide in enough projections.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, compress, repeat
from math import ceil, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playtally.llm import bitmaps
from playtally.scaling.joins import skew_safe_join
from playtally.scaling.ordered import top_k_per_key
from playtally.sources.scratch import materialize
from playtally.sources.tables import empty_dataframe

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_LEAST_GROWTH, _MOST_GROWTH = 1.1, 32.0
_BATCH_GROWTH_FACTOR = 16
_PAGES, _FIRST_REACH_PAGES = 256, 16
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class CollisionCountingParams:
    """Parameters that trade recall against search cost."""

    projections: int = 128
    half_width: float = 1.4
    """Half-width of a collision window, as a multiple of the search radius."""
    margin: float = 1.5
    """Standard deviations by which the threshold is below the expected collisions at the radius."""
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The minimum collision count at which a vector's exact distance is computed."""
        probability = erf(self.half_width / sqrt(2))
        expected = self.projections * probability
        return max(1, int(expected - self.margin * sqrt(expected * (1 - probability))))

    def directions(self, dimensions: int) -> np.ndarray:
        """Generate random directions in orthogonal sets, to reduce collision count variance."""
        rng = np.random.default_rng(self.seed)
        set_size = min(dimensions, self.projections)
        matrices = rng.standard_normal(
            (ceil(self.projections / set_size), dimensions, set_size)
        )
        return np.hstack(np.linalg.qr(matrices).Q).T[: self.projections] * sqrt(
            dimensions
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    method: CollisionCountingParams | None = None,
    shard_rows: int = 8192,
    query_rows: int = 16384,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each row of ``queries``.

    Both inputs have columns ``(vec_id, embedding)``. All vectors are indexed, hash-partitioned by
    id into shards of about ``shard_rows`` so that duplicate vectors are spread evenly. Queries run
    against every shard in blocks of about ``query_rows``. Shards are searched in batches of
    increasing size, and each query carries its current ``k``-th best result into the next batch.
    That bound sets the initial radius and only better results are shuffled, which is about
    ``15 * k`` rows per query and batch, regardless of the number of shards in the batch.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance
    in double precision. Ties are broken by the smaller id, and a query never matches its own id.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a
    null or non-finite component. Only vectors of the same dimension are compared. A query with
    fewer than ``k`` candidates returns all of them. Duplicate ids count once, at their minimum
    distance. Other columns are ignored, and the result is empty if either input is empty.
    """
    if min(k, shard_rows, query_rows) < 1:
        raise ValueError("k, shard_rows and query_rows must be positive")
    method = method or CollisionCountingParams()
    num_shards = max(1, ceil(vectors.count() / shard_rows))
    num_blocks = max(1, ceil(queries.count() / query_rows))

    def hash_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")

    def explode_range(start: int, end: int) -> Column:
        return explode(sequence(lit(start), lit(end - 1)))

    # Each group is small but CPU-heavy, so the partition count must not depend on data size.
    group_keys = ["dimensions", "shard", "block"]
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vector_shards = _filter_valid_vectors(vectors).withColumn(
        "shard", hash_bucket(num_shards)
    )
    query_blocks = _filter_valid_vectors(queries).withColumn(
        "block", hash_bucket(num_blocks)
    )
    search_fn = partial(_search_shard, k=k, method=method)
    schema = from_arrow_schema(_RESULT_SCHEMA)

    def update_top_k(top_k: DataFrame, start: int, end: int) -> DataFrame:
        bounds = top_k.where(col("rank") == k).select(
            col("query_id").alias("vec_id"), struct("score", "vec_id").alias("to_beat")
        )
        in_batch = col("shard").between(start, end - 1)
        inputs = (
            vector_shards.where(in_batch).withColumn(
                "block", explode_range(0, num_blocks)
            ),
            skew_safe_join(query_blocks, bounds, "vec_id").withColumn(
                "shard", explode_range(start, end)
            ),
        )
        vector_groups, query_groups = (
            df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
            for df in inputs
        )
        candidates = vector_groups.cogroup(query_groups).applyInArrow(search_fn, schema)
        return _rank_top_k(candidates.unionByName(top_k.drop("rank")), k)

    top_k, num_searched = (
        update_top_k(
            _rank_top_k(empty_dataframe(vectors.sparkSession, schema), k), 0, 1
        ),
        1,
    )
    while num_searched < num_shards:
        start, num_searched = num_searched, min(
            num_searched * _BATCH_GROWTH_FACTOR, num_shards
        )
        top_k = update_top_k(materialize(top_k), start, num_searched)
    return top_k


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    pairs = candidates.repartition("query_id").groupBy("query_id", "vec_id")
    ranked = top_k_per_key(
        pairs.agg(F.min("score").alias("score")), ["query_id"], ["score", "vec_id"], k
    )
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, method: CollisionCountingParams
) -> pa.Table:
    if not len(shard) or not len(block):
        return _RESULT_SCHEMA.empty_table()
    # Input order is nondeterministic. Sort so that a retried task builds the same index pages.
    index = SortedProjectionIndex(*_to_numpy_arrays(shard.sort_by("vec_id")), method)
    query_ids, points = _to_numpy_arrays(block)
    bounds = [
        bound and (bound["score"], bound["vec_id"])
        for bound in block["to_beat"].to_pylist()
    ]
    queries = list(map(QueryState, query_ids, points, repeat(k), bounds))
    for batch in batched(queries, _QUERY_BATCH_SIZE):
        index.search(batch)
    ids = [query.ids for query in queries]
    scores = [query.distances for query in queries]
    repeated_query_ids = np.repeat(query_ids, list(map(len, ids)))
    return pa.table(
        [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)],
        _RESULT_SCHEMA,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return df.where(col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").alias("vector"),
        size("embedding").alias("dimensions"),
    )


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = table["vector"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.astype(np.float64).reshape(
        len(table), -1
    )


class QueryState:
    """A query point, with the ``ids`` and ``distances`` of its ``k`` nearest neighbours so far.

    ``to_beat`` is an optional exclusive upper bound on the ``(distance, id)`` of a result.
    """

    def __init__(
        self,
        query_id: int,
        point: np.ndarray,
        k: int,
        to_beat: tuple[float, int] | None = None,
    ) -> None:
        self._own_id = query_id
        self.point = point
        self._k = k
        self.limit, self._limit_id = to_beat or (np.inf, np.inf)
        self.ids = np.empty(0, np.int64)
        self.distances = np.empty(0)
        self.verified = 0

    def verify(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Update the top ``k`` by exact distance, and tighten ``limit`` once ``k`` are found."""
        self.verified += len(ids)
        diffs = vectors - self.point
        distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
        if distances.min() > self.limit:
            return
        is_better = (distances < self.limit) | (
            (distances == self.limit) & (ids < self._limit_id)
        )
        is_better &= ids != self._own_id
        self.ids, self.distances = _select_k_nearest(
            np.append(self.ids, ids[is_better]),
            np.append(self.distances, distances[is_better]),
            self._k,
        )
        if len(self.ids) == self._k:
            self.limit, self._limit_id = self.distances[-1], self.ids[-1]


class SortedProjectionIndex:
    """An index over one shard, with rows sorted by each projection and split into equal pages.

    Windows are expanded to page boundaries, which can only add collisions. Each page has a prefix
    bitmap of the rows before it, so any window is the difference of two bitmaps. The bitmaps take
    a total of 32 bytes per row and projection.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, method: CollisionCountingParams
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._method = method
        self._directions = method.directions(vectors.shape[1])
        projected = self._directions @ vectors.T
        order = np.argsort(projected, axis=1)
        page_size = ceil(len(ids) / _PAGES)
        self._before = bitmaps.build_prefix_bitmaps(order, page_size)
        self._openers = np.take_along_axis(projected, order[:, ::page_size], axis=1)

    def search(self, queries: Sequence[QueryState]) -> None:
        """Update each query in place by verifying the vectors that meet the collision threshold.

        A query's radius starts at its limit, if it has one. Otherwise the radius grows until it
        contains ``k`` verified vectors or no unverified vectors remain.
        """
        threshold = self._method.threshold
        centres = self._directions @ np.column_stack([query.point for query in queries])
        limits = np.array([query.limit for query in queries])
        rounding_error = np.maximum(
            1e-12 * np.abs(centres).max(axis=0), np.finfo(float).tiny
        )
        if np.isinf(limits).any():
            limits = np.where(np.isinf(limits), self._first_radii(centres), limits)
        radii = np.maximum(limits, rounding_error)
        unverified = np.tile(self._before[0, -1], (len(queries), 1))
        while queries:
            collisions = bitmaps.tally(
                self._windows(centres, radii * self._method.half_width)
            )
            meets_threshold = bitmaps.rows_meeting_threshold(
                collisions, threshold, unverified
            )
            candidates = np.where(
                np.isfinite(radii)[:, None], meets_threshold, unverified
            )
            unverified ^= candidates
            for query, bitmap in compress(
                zip(queries, candidates, strict=True), candidates.any(axis=1)
            ):
                rows = bitmaps.members(bitmap)
                query.verify(self._ids[rows], self._vectors.take(rows, axis=0))
            limits = np.array([query.limit for query in queries])
            is_active = (limits > radii) & unverified.any(axis=1)
            # Collisions grow at most linearly with the radius, so this step skips no neighbours.
            growth_factor = threshold / np.maximum(
                bitmaps.max_counts(collisions, unverified), 1
            )
            radii = np.minimum(
                radii * growth_factor.clip(_LEAST_GROWTH, _MOST_GROWTH), limits
            )
            queries = list(compress(queries, is_active))
            centres = centres[:, is_active]
            radii = radii[is_active]
            unverified = unverified[is_active]

    def _pages(self, values: np.ndarray, side: str) -> np.ndarray:
        """Return the leftmost or rightmost page that could contain each value, per projection."""
        positions = list(
            map(np.ndarray.searchsorted, self._openers, values, repeat(side))
        )
        return np.maximum(np.array(positions) - 1, 0)

    def _first_radii(self, centres: np.ndarray) -> np.ndarray:
        """Return an initial radius per query, at which most windows span a few pages each way."""
        pages = self._pages(centres, "left")
        last_page = self._openers.shape[1] - 1
        below, above = (
            np.take_along_axis(
                self._openers, (pages + offset).clip(0, last_page), axis=1
            )
            - centres
            for offset in (-_FIRST_REACH_PAGES, _FIRST_REACH_PAGES)
        )
        return (
            np.median(np.minimum(abs(below), abs(above)), axis=0)
            / self._method.half_width
        )

    def _windows(
        self, centres: np.ndarray, half_widths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each projection, yield bitmaps of the rows in each query's window."""
        starts = self._pages(centres - half_widths, "left")
        ends = self._pages(centres + half_widths, "right") + 1
        for prefix_bitmaps, start, end in zip(self._before, starts, ends, strict=True):
            yield prefix_bitmaps.take(end, axis=0) ^ prefix_bitmaps.take(start, axis=0)


def _select_k_nearest(
    ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` nearest distinct ids and their distances, nearest first."""
    order = np.lexsort((ids, distances))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], distances[top_indices]
