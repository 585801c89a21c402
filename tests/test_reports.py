"""Test reports against hand-computed results for boundary cases."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playtally import schemas
from playtally.operators.cleanup import purge_segments
from playtally.operators.playbacks import daily_playbacks
from playtally.reports import (
    audience,
    catalog_audits,
    content,
    delivery,
    habits,
    log_audits,
    queries,
    sharing,
    usage,
)
from tests.support import assert_rows_equal, make_df, write_snapshot

MONDAY = datetime(2024, 1, 1)
HOUR, DAY = 3600, 86_400


def at(second):
    return MONDAY + timedelta(seconds=second)


def date_at_offset(day):
    return at(day * DAY).date()


def make_records(columns, *values, **defaults):
    """Build records with the given columns. ``second`` is the offset from the first Monday of 2024."""
    records = [
        defaults | dict(zip(columns.split(), row, strict=True)) for row in values
    ]
    return [{"event_time": str(at(row.get("second", 0)))} | row for row in records]


@pytest.fixture
def plays(spark):
    def make(columns, *values, **defaults):
        defaults = {"client_id": "u", "watched_seconds": 1} | defaults
        return make_df(
            spark, make_records(columns, *values, **defaults), schemas.PLAYBACKS
        )

    return make


@pytest.fixture
def starts(spark):
    def make(*values, columns="manifest_id second"):
        defaults = {"mso": "cable", "content_raw": "i=A", "segment_seconds": "10"}
        return make_df(
            spark, make_records(columns, *values, **defaults), schemas.MANIFESTS
        )

    return make


@pytest.fixture
def chunks(spark):
    def make(**offsets_by_id):
        requests = [
            (key, str(at(second)))
            for key, offsets in offsets_by_id.items()
            for second in offsets
        ]
        return make_df(spark, requests, schemas.SEGMENTS)

    return make


@pytest.fixture
def listed(spark):
    def make(*values):
        return make_df(
            spark, make_records("content_id duration_seconds", *values), schemas.CATALOG
        )

    return make


def test_session_allows_1800_idle_seconds_after_latest_end_time(plays):
    history = [(0, 1000, "a"), (10, 5, "a"), (2800, 100, None), (4701, 9, None)]
    sessions = habits.viewing_sessions(
        plays("second watched_seconds content_id", *history)
    )
    assert_rows_equal(
        sessions,
        [("u", at(0), at(2900), 3, 1, 1105), ("u", at(4701), at(4710), 1, 0, 9)],
    )


def test_binge_run_allows_7200_second_gap_and_spans_midnight(plays):
    history = [(DAY - 7200, "1"), (DAY, "02"), (DAY + 7200, "3"), (DAY + 14_401, "4")]
    series = {"content_type": "episode", "series_title": "S", "season": "1"}
    runs = habits.binge_runs(plays("second episode", *history, **series))
    assert_rows_equal(runs, [("u", "S", 1, at(DAY - 7200), 1, at(DAY + 7200), 3)])


def test_continue_watching_treats_latest_playback_at_90_percent_as_finished(plays):
    history = [("a", 0, 10), ("a", 1, 90), ("b", 0, 100), ("b", 1, 89), ("c", 2, 0)]
    playbacks = plays(
        "content_id second watched_seconds", *history, duration_seconds=100
    )
    assert_rows_equal(
        habits.continue_watching(playbacks), [("u", 1, "b", at(1), 89, 100)]
    )


def test_back_to_back_playbacks_are_not_concurrent(plays):
    history = [
        (0, "XA"),
        (10, "XB"),
        (19, "XA"),
        (29, "XA"),
        (DAY - 1, "XB"),
        (DAY, "XB"),
    ]
    playbacks = plays("second country", *history, watched_seconds=10)
    assert_rows_equal(sharing.account_sharing(playbacks), [("u", 6, 2, 1, at(19))])
    peaks = [
        ("XA", date_at_offset(0), 3, 1, at(0)),
        ("XB", date_at_offset(0), 2, 1, at(10)),
        ("XB", date_at_offset(1), 1, 2, at(DAY)),
    ]
    assert_rows_equal(usage.peak_concurrency(playbacks), peaks)


def test_hour_of_week_profile_splits_playbacks_by_hour_and_wraps_at_week_end(plays):
    profile = usage.hour_of_week_profile(
        plays("second watched_seconds", (7 * DAY - 5, HOUR + 5))
    )
    assert_rows_equal(profile, [(None, 7, 23, 1, 5), (None, 1, 0, 0, HOUR)])


def test_rollup_distinguishes_null_country_from_subtotal(plays):
    playbacks = plays(
        "country client_id watched_seconds", (None, "u", 5), ("XA", "", None)
    )
    rollup = usage.watch_time_rollup(playbacks).drop("event_date", "mso", "device")
    expected = [(0, None, 2, 1, 5), (1, None, 1, 1, 5), (1, "XA", 1, 0, 0)]
    assert_rows_equal(rollup.filter("depth < 2"), expected)


def test_gap_is_stall_above_twice_segment_length_and_pause_above_120_seconds(
    starts, chunks
):
    stalls = delivery.playback_stalls(
        starts(("m", 0)), chunks(m=[0, 0, 20, 41, 161, 282])
    )
    assert_rows_equal(stalls, [("m", 5, 2, 11 + 110, 1, 121)])


def test_startup_delay_uses_first_segment_at_or_after_manifest(starts, chunks):
    manifests = starts(("a", 59), ("b", 59), ("c", 59), ("d", 59))
    delays = delivery.startup_delay(
        manifests, chunks(a=[58, 59], b=[58, 60], c=[DAY + 59], d=[58])
    )
    assert_rows_equal(delays, [("cable", None, 3, 1, DAY, DAY)])


def test_failed_start_rates_exclude_days_without_segments(starts, chunks):
    manifests = starts(("a", 0), ("b", 0), ("b", 0), ("late", 0), (None, 0), ("c", -1))
    rates = delivery.failed_start_rates(manifests, chunks(a=[5], late=[9 * DAY]))
    assert_rows_equal(rates, [(date_at_offset(0), "cable", None, 4, 2, 0.5)])


def test_runaway_manifests_exceed_twice_the_max_duration(starts, chunks, listed):
    manifests = starts(("a", 0), ("b", 0), ("b", 0))
    segments = chunks(a=range(4), b=range(5))
    runaways = log_audits.runaway_manifests(
        manifests, segments, listed(("A", 20), ("A", 5))
    )
    assert_rows_equal(runaways, [("b", "A", 5, 50, 20, 2.5)])


def test_log_audits_handle_duplicate_and_unmatched_rows(starts, chunks, listed):
    manifests = starts(("a", 0), ("a", 0), ("b", 0))
    segments = chunks(a=[1, 1, DAY], c=[2])
    assert_rows_equal(
        log_audits.reconcile(manifests, segments),
        [
            ("a", "matched", 2, 3, 2, date_at_offset(0), date_at_offset(1)),
            ("b", "orphan", 1, 0, 0, None, None),
            ("c", "stray", 0, 1, 1, date_at_offset(0), date_at_offset(0)),
        ],
    )
    inflation = log_audits.watch_time_inflation(
        manifests, segments, listed(*[("A", 1)] * 2), date_at_offset(0)
    )
    assert_rows_equal(inflation, [("cable", 120, 20, 100)])
    by_day = log_audits.watch_time_by_segment_day(manifests, segments)
    assert_rows_equal(
        by_day,
        [
            (date_at_offset(0), date_at_offset(0), 1, 2, 20),
            (date_at_offset(0), date_at_offset(1), 1, 1, 10),
        ],
    )


def test_late_manifests_only_include_rolled_up_days(starts, plays):
    manifests = starts(("covered", 0), ("late", 1), ("late", 1), ("open", DAY))
    playbacks = plays("second mso content_id client_id", (0, "cable", "A", None))
    late = log_audits.late_manifests(manifests, playbacks)
    assert_rows_equal(late.select("manifest_id", "copies"), [("late", 2)])


def test_retention_loss_equals_watch_time_removed_by_purge(
    starts, chunks, listed, plays
):
    manifests = starts(("a", 0), ("a", 0), ("b", 9))
    segments = chunks(a=[1, 2, DAY], b=[DAY])
    catalog = listed(("A", 60), ("A", 60), ("A", 90))
    before, after = (
        daily_playbacks(manifests, log, catalog, date_at_offset(0))
        .agg(F.sum("watched_seconds"))
        .first()[0]
        for log in (segments, purge_segments(segments, date_at_offset(3)))
    )
    loss = log_audits.retention_loss(
        manifests, segments, catalog, plays("second"), date_at_offset(0)
    )
    assert_rows_equal(loss, [(date_at_offset(0), 2, before, before - after)])
    assert (before, after) == (210, 90)


def test_feed_drift_uses_seven_day_baseline(starts):
    events = [
        (0, "old"),
        (DAY, "XA"),
        (8 * DAY, "XA"),
        *((8 * DAY, c) for c in ("old", "new", None)),
    ]
    drift = log_audits.feed_drift(
        starts(*events, (16 * DAY, "XA"), columns="second country")
    )
    assert_rows_equal(
        drift.filter("field_name = 'country'").drop("field_name"),
        [
            (date_at_offset(0), 1, 0, 1, 1, None),
            (date_at_offset(1), 1, 0, 1, 1, 1.0),
            (date_at_offset(8), 4, 1, 3, 1, 0.75),
            (date_at_offset(16), 1, 0, 1, 0, None),
        ],
    )


def test_viewer_acquisition_uses_14_day_inactivity_and_retention_windows(plays):
    active_days = {
        "first": [0, 14, 29, 44],
        "new": [14, 28],
        "early": [13],
        "last": [47, 60],
    }
    history = [
        (client, day * DAY, client)
        for client, days in active_days.items()
        for day in days
    ]
    playbacks = plays("client_id second content_id", *history, ("new", 14 * DAY, None))
    assert_rows_equal(
        audience.viewer_acquisition(playbacks), [("first", 0, 2, 0), ("new", 1, 0, 1)]
    )


def test_active_clients_use_7_and_28_day_windows_and_returning_clients_keep_cohort(
    plays,
):
    playbacks = plays("client_id second", ("a", 0), ("b", 7 * DAY - 1), ("b", 28 * DAY))
    active = audience.active_clients_rolling(playbacks)
    boundary_days = active.filter(
        col("event_date").isin(
            date_at_offset(6), date_at_offset(7), date_at_offset(27), date_at_offset(28)
        )
    ).drop("event_date")
    assert_rows_equal(
        boundary_days, [(1, 2, 2, 1), (0, 1, 2, 0), (0, 0, 2, 0), (1, 1, 1, 0)]
    )
    cohorts = [
        (date_at_offset(0), week, 2, n, n / 2) for week, n in enumerate([2, 0, 0, 0, 1])
    ]
    assert_rows_equal(audience.retention_cohorts(playbacks), cohorts)


def test_channel_overlap_includes_pairs_without_shared_viewers(plays):
    playbacks = plays(
        "client_id channel", ("u", "a"), ("u", "b"), ("v", "b"), ("w", "c")
    )
    overlap = audience.channel_audience_overlap(playbacks)
    pairs = overlap.select("channel_a", "channel_b", "jaccard")
    assert_rows_equal(pairs, [("a", "b", 0.5), ("a", "c", 0.0), ("b", "c", 0.0)])


def test_concentration_ranks_unplayed_content_and_ignores_ids_not_in_catalog(
    plays, listed
):
    playbacks = plays(
        "content_id watched_seconds", ("b", 3), ("a", 1), ("a", -5), ("x", 9)
    )
    ranked = content.catalog_concentration(listed(*((c, 1) for c in "abbc")), playbacks)
    assert_rows_equal(
        ranked, [("b", 1, 3, 1, 0.75), ("a", 2, 1, 2, 1.0), ("c", 0, 0, 3, 1.0)]
    )


def test_clients_are_linked_transitively_by_shared_manifest_ids(starts):
    requests = [
        ("1", "c=c"),
        ("1", "c=b"),
        ("2", "x=b"),
        ("2", "c=a"),
        ("", "c=a"),
        ("", "c=z"),
    ]
    rings = sharing.linked_clients(starts(*requests, columns="manifest_id client_raw"))
    assert_rows_equal(
        rings.select("client_id", "ring_id", "ring_size"), [(c, "a", 3) for c in "abc"]
    )


def test_content_reports_across_week_boundary(spark, tmp_path):
    history = make_records(
        "client_id second content_id episode watched_seconds",
        ("u", 7 * DAY - 1, "e1", "1", 90),
        ("u", 7 * DAY, "e3", "03", 250),
        ("v", 7 * DAY, "e1", "1", 89),
        content_type="episode",
        series_title="S",
        season="1",
        duration_seconds=100,
    )
    snapshot_dir = write_snapshot(tmp_path, playback_history=history)
    weeks = [(date(2024, 1, 1), 90, 1), (date(2024, 1, 8), 339, 2)]
    charts = [(week, None, 1, "episode", "S", *metrics) for week, *metrics in weeks]
    assert_rows_equal(queries.top_shows_weekly(spark, snapshot_dir), charts)
    assert_rows_equal(
        queries.trending_content(spark, snapshot_dir),
        [(date_at_offset(7), 1, "e3", 1, 0, 1)],
    )
    funnel = [("S", 1, 1, 2, 3, 1, 1.0), ("S", 1, 3, 1, None, None, 0.5)]
    assert_rows_equal(queries.episode_funnel(spark, snapshot_dir), funnel)
    curves = [
        ("e1", 2, 0.895, 0.895, [2] * 8 + [1, 0], 0.5),
        ("e3", 1, 1.0, 1.0, [1] * 10, 1.0),
    ]
    assert_rows_equal(queries.content_completion(spark, snapshot_dir), curves)


def test_duplicate_listings_distinguish_exact_duplicates_from_conflicts(spark, starts):
    listings = [("A", "One", "Drama")] * 3 + [("B", "Two", "Drama"), ("B", "two", None)]
    listings += [("C", "Alone", None), (None, "No id", None), (None, "No id", None)]
    catalog = make_df(
        spark, make_records("content_id title genre", *listings), schemas.CATALOG
    )
    requests = starts(
        ("i=A",), ("i=A",), ("éxA",), ("i=b",), (None,), columns="content_raw"
    )
    duplicates = catalog_audits.duplicate_listings(catalog, requests)
    assert_rows_equal(
        duplicates, [("A", 3, 1, [], 3), ("B", 2, 2, ["title", "genre"], 0)]
    )


def test_object_store_audit_assigns_first_matching_status(spark, starts, listed):
    def make_audit_row(content_id, status, bucket="films", folder="hd"):
        return bucket, f"{folder}/{content_id}/{content_id}.xml", content_id, 3, status

    expected = [
        make_audit_row("VODAAA11a", "listed"),
        make_audit_row("VODAAA11b", "wanted"),
        make_audit_row("VODAAA11c", "unused"),
        make_audit_row("VODAAA11a", "misplaced", bucket="shows"),
        make_audit_row("VODAAA11a", "misplaced", folder="hd/old"),
        make_audit_row("VODAAA12a", "unroutable"),
        ("films", "hd/VODAAA11a/VODAAA11a.XML", None, 3, "not_document"),
        ("films", "hd/VODAAA11a/VODAAA11b.xml", None, 3, "not_document"),
        ("films", "/VODAAA11a/VODAAA11a.xml", None, 3, "not_document"),
    ]
    objects = make_df(spark, [(*row[:2], b"abc") for row in expected], schemas.OBJECTS)
    routes = make_df(spark, [("11", "films", "hd")], schemas.ROUTES)
    catalog = listed(("VODAAA11a", 1), ("VODAAA11a", 2), ("VODAAA12a", 1))
    requests = starts(
        ("i=VODAAA11a",), ("i=VODAAA11b",), ("i=VODAAA11b",), columns="content_raw"
    )
    assert_rows_equal(
        catalog_audits.object_store_audit(objects, routes, catalog, requests), expected
    )


def test_worklist_includes_short_and_null_ids_and_uses_earliest_valid_date(
    spark, starts, listed
):
    requests = starts(
        ("i=VODAAA11a", "2024-01-01 00:00:00"),
        ("i=VODAAA11b", "2024-01-03 00:00:00 resent 2024-01-01"),
        ("i=VODAAA11b", "2023-02-30 00:00:00"),
        ("i=VODAAA1", "2024-01-02 00:00:00"),
        ("i", "-"),
        (None, None),
        columns="content_raw event_time",
    )
    routes = make_df(spark, [("11", "films", "hd")], schemas.ROUTES)
    catalog = listed(("VODAAA11a", 1), (None, 1))
    expected = [
        (
            "VODAAA11b",
            "11",
            "films",
            "hd/VODAAA11b/VODAAA11b.xml",
            2,
            date_at_offset(2),
        ),
        ("VODAAA1", "1", None, None, 1, date_at_offset(1)),
        ("", "", None, None, 1, None),
        (None, None, None, None, 1, None),
    ]
    assert_rows_equal(
        catalog_audits.missing_content_worklist(requests, catalog, routes), expected
    )


def test_operator_day_without_playbacks_is_flagged_as_anomaly(plays):
    # Cable has a median of 19.5 out of 50 daily playbacks and a median absolute deviation (MAD)
    # of 1.5, so the 5 * MAD threshold is 7.5.
    cable_counts = [20, 21, 19, 21, 13, 0]
    counts_by_mso = {
        "cable": cable_counts,
        "dish": [40 - count for count in cable_counts],
        "steady": [10] * 6,
    }
    daily_counts = [
        (mso, *day_count)
        for mso, counts in counts_by_mso.items()
        for day_count in enumerate(counts)
    ]
    history = [
        (mso, day * DAY) for mso, day, count in daily_counts for _ in range(count)
    ]
    median_share = {"cable": 0.39, "dish": 0.41, "steady": 0.2}
    expected = [
        (
            mso,
            date_at_offset(day),
            count,
            count / 50,
            median_share[mso],
            day == 5 and mso != "steady",
        )
        for mso, day, count in daily_counts
    ]
    actual = usage.operator_volume_anomalies(
        plays("mso second", *history, (None, 9 * DAY))
    )
    assert_rows_equal(actual, expected)


def test_flow_rank_uses_edge_weights_and_redistributes_dangling_node_rank(plays):
    # Transitions: a -> b twice (once via a timestamp tie) and a -> c once. b and c are dangling
    # nodes, so their rank is distributed evenly across all nodes.
    history = [
        ("u", 0, "b"),
        ("u", 0, "a"),
        ("v", 0, "a"),
        ("v", 0, "a"),
        ("v", DAY, "b"),
    ]
    history += [
        ("w", 0, "a"),
        ("w", 1, "a"),
        ("w", 2, "c"),
        ("", 0, "d"),
        ("w", 3, None),
    ]
    a = b = c = 1 / 3
    for _ in range(20):
        base = 0.05 + 0.85 * (b + c) / 3
        a, b, c = base, base + 0.85 * a * 2 / 3, base + 0.85 * a / 3
    ranks = content.content_flow_rank(plays("client_id second content_id", *history))
    assert_rows_equal(ranks, [("a", 0, a), ("b", 2, b), ("c", 1, c)])
