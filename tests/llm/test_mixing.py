"""Tests that source mixing is earliest-deadline-first and stays less than one block from target."""

import re
from collections import Counter

import pytest

from playtally.llm.mixing import (
    MAX_PERIOD,
    MixTargets,
    compute_capped_targets,
    mix_sources,
    build_mixed_dataset,
)
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df
from tests.support import assert_rows_equal, make_df, get_physical_plan

SOURCES_SCHEMA = "doc_id long, source string"


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_documents_df(spark, list(enumerate(sources)), SOURCES_SCHEMA)


def make_targets(spark, weights, length):
    return MixTargets(
        make_df(spark, list(weights.items()), "source string, weight long"), length
    )


def test_schedule_is_earliest_deadline_first_within_one_block_of_target(spark):
    # If ordered by deadline alone, "web" would run several blocks ahead before any tie occurs.
    weights = {"web": 20, "code": 7, "law": 1, "news": 1, "wiki": 1, None: 1}
    docs_df = make_corpus(
        spark, {source: 2 * 4 * weight for source, weight in weights.items()}
    )
    mix_df = mix_sources(docs_df, make_targets(spark, weights, 93), block_rows=2)
    assert "Python" not in get_physical_plan(
        mix_df
    ) and "Arrow" not in get_physical_plan(mix_df)
    rows = sorted(mix_df.collect(), key=lambda row: row.position)

    assert [row.position for row in rows] == list(range(248))
    assert [row.in_mix for row in rows] == [True] * 186 + [False] * 62
    assert all(row.release <= row.slot < row.deadline for row in rows)
    schedule = [row.source for row in rows[::2]]
    assert schedule == brute_force.earliest_deadline_first(weights, 124)
    for num_slots in range(125):
        slot_counts = Counter(schedule[:num_slots])
        assert all(
            abs(slot_counts[source] - num_slots * weights[source] / 31) < 1
            for source in weights
        )


def test_capped_targets_downsample_only_the_dominant_source(spark):
    docs_df = make_corpus(spark, {"hot": 900, "a": 40, "b": 40, "c": 19, None: 1})
    rows = mix_sources(
        docs_df, compute_capped_targets(docs_df, block_rows=1, parts=300), block_rows=1
    ).collect()
    selected_counts = Counter(row.source for row in rows if row.in_mix)
    assert len(rows) == 1000 and selected_counts == {
        "hot": 400,
        "a": 40,
        "b": 40,
        "c": 19,
        None: 1,
    }


def test_equal_sources_with_weight_just_under_two_keep_all_documents(spark):
    docs_df = spark.range(1_100_000).selectExpr(
        "id AS doc_id", "string(id % 1100) AS source"
    )
    assert (
        build_mixed_dataset(docs_df, compute_capped_targets(docs_df)).count()
        == 1_100_000
    )


@pytest.mark.parametrize(
    ("big", "small", "small_rows"),
    [(20, 1000, 1), (20, 100, 10), (3, 30, 10), (1, 20, 1)],
)
def test_long_tail_does_not_downsample_regular_sources(spark, big, small, small_rows):
    sizes = {f"big {n}": 6000 // big for n in range(big)}
    sizes |= {f"small {n}": small_rows for n in range(small)}
    docs_df = make_corpus(spark, sizes)
    selected_df = mix_sources(docs_df, compute_capped_targets(docs_df)).filter("in_mix")
    assert_rows_equal(selected_df.groupBy("source").count(), sizes.items())


def test_downsamples_dominant_source_when_long_tail_is_present(spark):
    sizes = {f"big {n}": 400 for n in range(18)} | {f"small {n}": 1 for n in range(800)}
    docs_df = make_corpus(spark, sizes | {"hot": 4000})
    selected_df = mix_sources(docs_df, compute_capped_targets(docs_df)).filter("in_mix")
    # The cap is twice the mean size: 12,000 rows over 19 sources plus the pooled long tail.
    assert_rows_equal(
        selected_df.groupBy("source").count(), (sizes | {"hot": 1200}).items()
    )


@pytest.mark.parametrize("settings", [{}, {"cap": MAX_PERIOD}])
def test_pools_small_sources_when_their_count_exceeds_max_period(spark, settings):
    source_expr = "if(id % 4 = 0, 'big', string(id)) AS source"
    docs_df = spark.range(2 * MAX_PERIOD).selectExpr("id AS doc_id", source_expr)
    mix_df = mix_sources(docs_df, compute_capped_targets(docs_df, **settings))
    expected = [
        (False, 0.25, True, MAX_PERIOD // 2),
        (True, 0.75, True, MAX_PERIOD * 3 // 2),
    ]
    assert_rows_equal(mix_df.groupBy("pooled", "share", "in_mix").count(), expected)


def test_mixed_dataset_follows_mix_order_with_single_row_shuffle(spark):
    docs_df = make_corpus(
        spark, {"web": 700, None: 90, "dry": 3, "pooled": 40, "too": 50}
    )
    targets = make_targets(spark, {"web": 4, None: 1, "dry": 1}, 100)._replace(
        pool_weight=1
    )
    expected = (
        mix_sources(docs_df, targets).filter("in_mix").orderBy("position").collect()
    )
    dataset_df = build_mixed_dataset(docs_df, targets)
    assert (
        len(
            re.findall(
                r"Exchange\nInput .* row#\d+, position#", get_physical_plan(dataset_df)
            )
        )
        == 1
    )
    assert [row.doc_id for row in dataset_df.collect()] == [
        row.doc_id for row in expected
    ]


def test_mixed_dataset_keeps_rows_with_tied_ranks_across_ranges(spark):
    records = [(doc_id, f"pooled {n}") for doc_id in (None, 1, 2) for n in range(60)]
    docs_df = make_documents_df(spark, [*records, records[0]], SOURCES_SCHEMA)
    dataset_df = build_mixed_dataset(
        docs_df, make_targets(spark, {}, 45)._replace(pool_weight=1)
    )
    assert_rows_equal(dataset_df.select("doc_id", "source"), [*records, records[0]])


def test_handles_edge_case_rows(spark):
    records = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (2, "unweighted"),
        (3, "zero"),
        (4, "b"),
    ]
    targets = make_targets(
        spark, {"a": 1, "absent": 1, "b": 1, "zero": 0, "unset": None}, 10
    )
    rows = mix_sources(
        make_documents_df(spark, records, SOURCES_SCHEMA), targets, block_rows=1
    ).collect()
    assert Counter((row.source, row.slot, row.in_mix) for row in rows) == {
        ("a", 0, True): 1,
        ("b", 2, True): 1,
        ("a", 3, True): 1,
        ("unweighted", None, False): 1,
        ("zero", None, False): 1,
    }


def test_empty_table(spark):
    docs_df = make_corpus(spark, {})
    assert mix_sources(docs_df, compute_capped_targets(docs_df)).collect() == []


def test_rejects_weights_exceeding_max_period(spark):
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(
            make_corpus(spark, {"a": 1}), make_targets(spark, {"a": MAX_PERIOD + 1}, 1)
        )
