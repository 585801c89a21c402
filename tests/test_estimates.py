"""Test approximate reports against their error bounds and itemsets against brute force."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import ceil

import pytest

from playtally.reports import queries
from playtally.reports.audience import client_panel
from playtally.reports.bundles import frequent_show_bundles
from playtally.reports.delivery import heavy_manifests
from playtally.reports.reach import reach_by_period, reach_table, store_daily_reach
from playtally.sources.snapshot import Snapshot
from tests.support import assert_rows_equal, rows, fetch_sql_rows


@pytest.fixture(params=["awkward", "large"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_reach_is_within_five_percent(spark, folder):
    exact_rows = fetch_sql_rows(
        folder,
        """
        SELECT
            channel, grain, date_trunc(nullif(grain, 'all'), event_date)::DATE,
            count(*), count(DISTINCT client_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM history)
        WHERE event_date IS NOT NULL AND client_id <> ''
        GROUP BY ALL
        """,
    )
    estimates = {row[:-1]: row[-1] for row in rows(queries.approx_reach(spark, folder))}
    assert estimates == {
        row[:-1]: pytest.approx(row[-1], rel=0.05, abs=2) for row in exact_rows
    }


def test_storing_daily_reach_is_idempotent(spark, warehouse, awkward):
    playbacks_df = Snapshot(spark, awkward).playbacks
    table = reach_table(warehouse)
    playbacks_df = playbacks_df.filter("event_time LIKE '2024-01-0%'")
    store_daily_reach(table, playbacks_df)
    initial_rows = rows(reach_by_period(table.read()))
    store_daily_reach(table, playbacks_df.filter("event_time LIKE '2024-01-02%'"))
    assert_rows_equal(reach_by_period(table.read()), initial_rows)


def test_watch_quantile_rank_error_is_within_half_a_percent(spark, folder):
    groups = fetch_sql_rows(
        folder,
        """
        SELECT channel, device, list(watched_seconds ORDER BY watched_seconds)
        FROM playback_history WHERE watched_seconds IS NOT NULL GROUP BY ALL
        """,
    )
    results = {
        row[:2]: row[2:] for row in rows(queries.approx_watch_quantiles(spark, folder))
    }
    assert len(results) == len(groups)
    for channel, device, values in groups:
        plays, *estimates = results[channel, device]
        assert plays == len(values) and set(estimates) <= set(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert bisect_left(values, estimate) <= (quantile + 0.005) * plays + 1
            assert bisect_right(values, estimate) >= (quantile - 0.005) * plays - 1


def assert_heavy_hitters(result_df, exact_counts):
    daily_totals = Counter()
    for (day, _), count in exact_counts.items():
        daily_totals[day] += count
    heavy_hitters = {row[:2]: row[2:] for row in rows(result_df)}
    assert {
        key for key, n in exact_counts.items() if 1000 * n >= daily_totals[key[0]]
    } <= set(heavy_hitters)
    for key, (requests, day_requests) in heavy_hitters.items():
        assert day_requests == daily_totals[key[0]] <= 2000 * exact_counts[key]
        assert 2000 * abs(requests - exact_counts[key]) <= day_requests


def test_heavy_manifests_include_every_id_above_threshold(spark, folder):
    exact_counts = fetch_sql_rows(
        folder,
        """
        SELECT (event_date, manifest_id), count(*) FROM segment_log
        WHERE event_date IS NOT NULL AND manifest_id IS NOT NULL GROUP BY event_date, manifest_id
        """,
    )
    assert_heavy_hitters(
        queries.approx_heavy_manifests(spark, folder), dict(exact_counts)
    )


def test_heavy_manifests_when_cardinality_exceeds_sketch_capacity(spark):
    # One hot key, 333 IDs right at the threshold, and 100,000 that occur once.
    manifest_id_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 999 ELSE id END"
    segments_df = spark.range(300_000).selectExpr(
        f"string({manifest_id_expr}) AS manifest_id", "'2024-03-01' AS event_time"
    )
    exact_counts = rows(
        segments_df.groupBy(segments_df.event_time.cast("date"), "manifest_id").count()
    )
    assert_heavy_hitters(
        heavy_manifests(segments_df), {row[:2]: row[2] for row in exact_counts}
    )


def test_similar_audiences_have_exact_scores_and_high_recall(spark, folder):
    expected_pairs = fetch_sql_rows(
        folder,
        """
        WITH views AS (
            SELECT *, count(*) OVER (PARTITION BY content_id) AS n
            FROM (SELECT DISTINCT content_id, client_id FROM playback_history WHERE client_id <> '')
            QUALIFY n >= 5
        )
        SELECT a.content_id, b.content_id, count(*), count(*) / (a.n + b.n - count(*)) AS jaccard
        FROM views AS a JOIN views AS b ON a.client_id = b.client_id AND a.content_id < b.content_id
        GROUP BY a.content_id, b.content_id, a.n, b.n
        HAVING jaccard >= 0.5
        """,
    )
    actual_pairs = rows(queries.approx_similar_audiences(spark, folder))
    assert (
        expected_pairs
        and len(actual_pairs) == len(set(actual_pairs))
        and set(actual_pairs) <= set(expected_pairs)
    )
    assert len(expected_pairs) - len(actual_pairs) <= ceil(len(expected_pairs) / 10)


def find_frequent_itemsets(folder, min_baskets):
    client_shows = fetch_sql_rows(
        folder,
        """
        SELECT DISTINCT client_id, CASE content_type
            WHEN 'episode' THEN 'series:' || series_title WHEN 'movie' THEN 'movie:' || content_id
        END AS pick
        FROM playback_history WHERE client_id <> '' AND pick IS NOT NULL
        """,
    )
    clients_by_show = defaultdict(set)
    for client, show in client_shows:
        clients_by_show[show].add(client)
    clients = {client for client, _ in client_shows}
    min_support_count = max(min_baskets, ceil(len(clients) / 100))

    def extend_itemset(itemset, supporting_clients, candidates):
        if len(itemset) > 1:
            yield itemset, len(supporting_clients), len(supporting_clients) / len(
                clients
            )
        candidates = [
            show
            for show in candidates
            if len(supporting_clients & clients_by_show[show]) >= min_support_count
        ]
        for index, show in enumerate(candidates):
            yield from extend_itemset(
                (*itemset, show),
                supporting_clients & clients_by_show[show],
                candidates[index + 1 :],
            )

    return list(extend_itemset((), clients, sorted(clients_by_show)))


def test_bundles_match_brute_force(spark, medium, awkward):
    assert_rows_equal(
        queries.frequent_show_bundles(spark, medium), find_frequent_itemsets(medium, 20)
    )
    expected = find_frequent_itemsets(awkward, 6)
    assert max(len(shows) for shows, *_ in expected) > 2
    assert_rows_equal(
        frequent_show_bundles(Snapshot(spark, awkward).playbacks, min_baskets=6),
        expected,
    )


def test_panel_samples_ten_percent_per_operator_deterministically(spark, folder):
    clients = fetch_sql_rows(
        folder,
        "SELECT client_id, min(mso), count(*) FROM history WHERE client_id <> '' GROUP BY ALL",
    )
    stratum_sizes = Counter(mso for _, mso, _ in clients)
    panel = rows(queries.client_panel_sample(spark, folder))
    assert Counter(row[1] for row in panel) == {
        mso: ceil(n / 10) for mso, n in stratum_sizes.items()
    }
    assert {(client, mso, plays) for client, mso, _, plays in panel} <= set(clients)
    assert sum(weight for _, _, weight, _ in panel) == pytest.approx(len(clients))
    if len(clients) >= 5000:
        weighted_plays = sum(weight * plays for _, _, weight, plays in panel)
        assert weighted_plays == pytest.approx(
            sum(plays for *_, plays in clients), rel=0.3
        )

    repartitioned_df = Snapshot(spark, folder).playbacks.repartition(5, "content_id")
    assert_rows_equal(client_panel(repartitioned_df), panel)
    assert set(rows(client_panel(repartitioned_df, seed=1))) != set(panel)
