"""Test that the scaling helpers match naive implementations and spread hot keys across tasks."""

import re
from collections import defaultdict
from contextlib import contextmanager
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lag,
    lit,
    spark_partition_id,
    zeroifnull,
)

from playtally import schemas
from playtally.operators.playbacks import join_segments
from playtally.reports import neighbours
from playtally.reports.neighbours import also_watched
from playtally.reports.similarity import similar_audiences
from playtally.scaling.copies import repeat_rows
from playtally.scaling.graphs import connected_components
from playtally.scaling.joins import skew_safe_join, filter_possible_matches
from playtally.scaling.ordered import (
    ALL_ROWS_FRAME,
    PRECEDING_ROWS_FRAME,
    max_preceding,
    sum_preceding,
    sum_over_key,
    top_k_per_key,
    with_previous_row,
    with_running_aggregates,
    with_global_running_aggregates,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan, rows


@contextmanager
def as_if_large(spark):
    """Temporarily lower Spark's size thresholds so small tables get the same plans as large ones."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@pytest.fixture(scope="module")
def series(spark):
    rng = Random(0)
    records = [
        (
            rng.choice(["hot", "hot", "a", "b", None]),
            step,
            rng.choice([None, -3, 1, step]),
        )
        for step in range(400)
    ]
    return make_df(spark, records, "key string, step long, value long")


def test_skew_safe_join_matches_null_keys_only_when_enabled(spark):
    lookup_df = make_df(spark, [("a", 1), (None, 2)], "key string, value int")
    keys = lookup_df.select("key")
    assert_rows_equal(skew_safe_join(keys, lookup_df, "key"), [("a", 1), (None, None)])
    assert_rows_equal(
        skew_safe_join(keys, lookup_df, "key", match_nulls=True), lookup_df
    )


def test_join_segments_uses_skew_join_for_hot_manifest_id(spark):
    requests = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS manifest_id", "md5(string(id)) AS event_time"
    )
    with as_if_large(spark):
        joined = join_segments(requests, requests)
        assert sum(row[-1] for row in rows(joined)) == 20_000**2 + 40_000
        assert "skew=true" in get_physical_plan(joined)


def test_filter_possible_matches_has_no_false_negatives_and_few_false_positives(spark):
    candidates = set(
        rows(
            filter_possible_matches(
                spark.range(200_000), spark.range(0, 200_000, 4), "id"
            )
        )
    )
    assert (
        candidates >= {(key,) for key in range(0, 200_000, 4)}
        and len(candidates) < 50_200
    )


def test_running_aggregates_match_window_functions(series):
    window = Window.partitionBy("key").orderBy("step")
    expected = series.select(
        "*",
        zeroifnull(F.sum("value").over(window.rowsBetween(*PRECEDING_ROWS_FRAME))),
        F.max("value").over(window.rowsBetween(*PRECEDING_ROWS_FRAME)),
        F.sum("value").over(window.rowsBetween(*ALL_ROWS_FRAME)),
    )
    aggregates = {
        "a": sum_preceding("value"),
        "b": max_preceding("value"),
        "c": sum_over_key("value"),
    }
    block = floor(col("step") / 7)
    assert_rows_equal(
        with_running_aggregates(series, ["key"], ["step"], block, **aggregates),
        expected,
    )


def test_running_sums_avoid_intermediate_overflow(spark):
    df = make_df(spark, [(step, 2**60) for step in range(7)], "step long, value long")
    summed = with_running_aggregates(
        df, [], ["step"], col("step") > 4, total=sum_over_key("value")
    )
    assert_rows_equal(summed.select("total"), [(7 * 2**60,)] * 7)


def test_with_previous_row_matches_lag(series):
    expected = series.select(
        "step", lag("step").over(Window.partitionBy("key").orderBy("step"))
    )
    actual = with_previous_row(series, ["key"], ["step"], floor(col("step") / 7))
    assert_rows_equal(actual.select("step", "previous.step"), expected)


def test_global_ranking_shuffles_only_block_totals_to_single_partition(spark, series):
    with as_if_large(spark):
        ranked = with_global_running_aggregates(
            series, [desc("step")], ahead=sum_preceding(lit(1))
        )
        assert_rows_equal(
            ranked.select("step", "ahead"), [(step, 399 - step) for step in range(400)]
        )
        exchange_inputs = re.findall(
            r"Input \[\d+\]: (.*)\nArguments: SinglePartition",
            get_physical_plan(ranked),
        )
        assert set(re.findall(r"(\w+)#", "".join(exchange_inputs))) == {
            "_cell",
            "_block",
            "_carry_ahead",
        }


def test_top_k_applies_partial_limit_before_shuffle(series):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_k_per_key(series, ["key"], ["step"], 3)
    )


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    copy_counts = make_df(
        spark, [("many", 1003), ("one", 1), ("none", 0)], "name string, copies long"
    )
    repeated = repeat_rows(copy_counts, col("copies"), chunk=10)
    assert_rows_equal(repeated.groupBy("name").count(), [("many", 1003), ("one", 1)])
    assert (
        max(size for _, size in rows(repeated.groupBy(spark_partition_id()).count()))
        < 1000
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(200, 400)),
    ]
    components = connected_components(
        make_df(spark, [*edges, (900, 900)], "source long, target long")
    )
    expected = [(node, 0) for node in chain] + [
        (node, 200) for node in [500, *range(200, 400)]
    ]
    assert_rows_equal(components, expected)


def test_also_watched_matches_brute_force_across_basket_size_tiers(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_TILE", 4)
    rng, audiences = Random(0), defaultdict(set)
    for client, basket_size in enumerate(
        [120, 120, 70, 30, 28, 20, *[7] * 6, *[2] * 40]
    ):
        for content in rng.sample(range(120), basket_size):
            audiences[f"c{content}"].add(f"u{client}")
    candidates_by_content = defaultdict(list)
    for (content, viewers), (other, other_viewers) in permutations(
        audiences.items(), 2
    ):
        if len(viewers & other_viewers) >= 2:
            candidates_by_content[content].append(
                (
                    -len(viewers & other_viewers) / len(viewers | other_viewers),
                    other,
                    viewers & other_viewers,
                )
            )
    expected = [
        (content, rank, other, len(shared), -neg_jaccard)
        for content, candidates in candidates_by_content.items()
        for rank, (neg_jaccard, other, shared) in enumerate(sorted(candidates)[:5], 1)
    ]
    records = [
        {"content_id": c, "client_id": u}
        for c, viewers in audiences.items()
        for u in viewers
    ]
    assert_rows_equal(
        also_watched(make_df(spark, records, schemas.PLAYBACKS), ordinary_basket=2),
        expected,
    )


def test_also_watched_avoids_pair_explosion_for_heavy_clients(spark):
    # A naive self-join would produce five billion rows.
    playbacks = spark.range(100_000).selectExpr(
        "string(id % 2) AS client_id", "format_string('%05d', id div 2) AS content_id"
    )
    neighbour_counts = (
        also_watched(playbacks).groupBy("other_id", "shared", "jaccard").count()
    )
    expected = [(f"0000{n}", 2, 1.0, 49_999) for n in range(5)] + [("00005", 2, 1.0, 5)]
    assert_rows_equal(neighbour_counts, expected)


def test_similar_audiences_prefix_filter_finds_all_pairs(spark):
    rng = Random(0)
    audiences = {f"c{n:02}": set(rng.sample(range(14), 5 + n % 6)) for n in range(40)}
    expected = [
        (
            a,
            b,
            len(viewers_a & viewers_b),
            len(viewers_a & viewers_b) / len(viewers_a | viewers_b),
        )
        for (a, viewers_a), (b, viewers_b) in combinations(audiences.items(), 2)
        if 2 * len(viewers_a & viewers_b) >= len(viewers_a | viewers_b)
    ]
    records = [
        {"content_id": c, "client_id": str(u)}
        for c, viewers in audiences.items()
        for u in viewers
    ]
    assert_rows_equal(
        similar_audiences(make_df(spark, records, schemas.PLAYBACKS)), expected
    )


def test_similar_audiences_avoids_candidate_explosion_for_heavy_clients(spark):
    # Each content ID has the three heavy clients, one unique client, and one client shared only
    # with its paired content ID.
    playbacks = spark.range(20_000).selectExpr(
        "format_string('%05d', id) AS content_id",
        "explode(array('x', 'y', 'z', 'own' || id, 'twins' || (id div 2))) AS client_id",
    )
    expected = [(f"{n:05}", f"{n + 1:05}", 4, 4 / 6) for n in range(0, 20_000, 2)]
    assert_rows_equal(similar_audiences(playbacks), expected)
