"""Test that label propagation co-locates linked documents and keeps shards balanced."""

from collections import defaultdict
from itertools import combinations

from pyspark.sql.functions import col

from playtally.llm.sharding import assign_shards
from tests.llm.corpus import make_documents_df
from tests.support import get_physical_plan


def verify_shard_assignments(assignments, num_shards):
    """Assert that slots are contiguous and shards are balanced, then return each ID's shard."""
    slots_by_shard = [
        sorted(row.slot for row in assignments if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(assignments)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )
    return {row.doc_id: row.shard for row in assignments}


def test_colocates_duplicate_texts_despite_skew(spark):
    texts = (
        ["hot"] * 330
        + [f"group {n % 30}" for n in range(100)]
        + list(map(str, range(566)))
    )
    edge_cases = [
        (0, "hot"),
        (None, "no id"),
        (-1, None),
        (-2, None),
        (-3, ""),
        (-4, "long " * 200_000),
    ]
    assignments = assign_shards(
        make_documents_df(spark, [*enumerate(texts), *edge_cases]), 10
    )
    assert "Python" not in get_physical_plan(
        assignments
    ) and "Arrow" not in get_physical_plan(assignments)
    assignments = assignments.collect()
    shard_by_id = verify_shard_assignments(assignments, 10)
    shards_by_text = defaultdict(set)
    for doc_id, text in enumerate(texts):
        shards_by_text[text].add(shard_by_id[doc_id])
    assert len(assignments) == len(shard_by_id) == 1001
    assert len(shards_by_text.pop("hot")) <= 5
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_swaps_reduce_edge_cut_when_shards_are_full(spark):
    edges = [
        pair
        for start in range(0, 60, 5)
        for pair in combinations(range(start, start + 5), 2)
    ]
    records = [
        (n, "", [edge_id for edge_id, edge in enumerate(edges) if n in edge])
        for n in range(60)
    ]
    docs_df = make_documents_df(
        spark, records, "doc_id long, text string, edges array<int>"
    )

    def count_cut_edges(max_steps):
        assignments = assign_shards(
            docs_df, 3, col("edges"), max_steps=max_steps
        ).collect()
        shard_by_id = verify_shard_assignments(assignments, 3)
        return sum(shard_by_id[src] != shard_by_id[dst] for src, dst in edges)

    assert count_cut_edges(5) < 0.6 * count_cut_edges(0)


def test_handles_fewer_documents_than_shards_and_empty_input(spark):
    assert (
        len(
            verify_shard_assignments(
                assign_shards(
                    make_documents_df(spark, [(1, "a"), (2, "a")]), 5
                ).collect(),
                5,
            )
        )
        == 2
    )
    assert assign_shards(make_documents_df(spark, []), 5).collect() == []
