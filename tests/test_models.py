"""Tests that models beat their baselines on held-out days, with no leakage past the cutoff."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from playtally import schemas
from playtally.functions.times import date_range, event_day
from playtally.models import queries, recommendations
from playtally.models.churn import predict_churn
from playtally.models.communities import detect_content_communities
from playtally.models.completion import predict_completion
from playtally.models.forecast import forecast_watch_time
from playtally.models.genres import predict_genres
from playtally.models.players import score_abnormal_players
from playtally.models.queries import DEFAULT_CHURN_CUTOFF, DEFAULT_CUTOFF
from playtally.models.recommendations import recommend
from playtally.models.tastes import cluster_by_taste
from playtally.scaling import sizing
from playtally.sources.snapshot import Snapshot
from tests.awkward import make_document
from tests.brute_force import ReferenceService, parse_document
from tests.support import assert_rows_equal, make_df, rows, fetch_sql_rows


@pytest.fixture(params=["awkward", "medium"])
def folder(request):
    return request.getfixturevalue(request.param)


def area_under_roc(results):
    """Compute ROC AUC from rows whose last two fields are the label and predicted probability."""
    labels = np.array([row[-2] for row in results])
    ranks = pd.Series([row[-1] for row in results]).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def make_playbacks_df(spark, columns, records):
    row_dicts = [dict(zip(columns.split(), record, strict=True)) for record in records]
    return make_df(spark, row_dicts, schemas.PLAYBACKS)


def get_contents_by_client(folder, date_filter):
    source_sql = f"FROM history WHERE client_id <> '' AND content_id IS NOT NULL AND event_date {date_filter}"
    client_contents = fetch_sql_rows(
        folder, f"SELECT client_id, list(content_id) {source_sql} GROUP BY ALL"
    )
    return {client: set(contents) for client, contents in client_contents}


def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, folder
):
    train = get_contents_by_client(folder, f"<= '{DEFAULT_CUTOFF}'")
    holdout = get_contents_by_client(folder, f"> '{DEFAULT_CUTOFF}'")
    by_popularity = [
        item
        for item, _ in Counter(c for seen in train.values() for c in seen).most_common()
    ]
    recs_by_client = defaultdict(list)
    for client, *rec in sorted(rows(queries.content_recommendations(spark, folder))):
        recs_by_client[client].append(rec)

    assert set(recs_by_client) <= set(train)
    hits = Counter()
    for client, seen in train.items():
        candidates = [content for content in by_popularity if content not in seen]
        ranks, contents, scores = (
            [rec[n] for rec in recs_by_client[client]] for n in range(3)
        )
        assert ranks == list(range(1, min(10, len(candidates)) + 1))
        assert len(set(contents) & set(candidates)) == len(ranks)
        assert scores == sorted(scores, reverse=True)
        hits["model"] += bool(holdout.get(client, set()) & set(contents))
        hits["chart"] += bool(holdout.get(client, set()) & set(candidates[:10]))
    assert len(holdout) < 300 or hits["model"] > hits["chart"]


def test_recommendations_ignore_playbacks_after_cutoff(spark, awkward):
    playbacks_df = Snapshot(spark, awkward).playbacks
    train_df = playbacks_df.where(event_day() <= DEFAULT_CUTOFF).repartition(3)
    assert_rows_equal(
        recommend(train_df, DEFAULT_CUTOFF), recommend(playbacks_df, DEFAULT_CUTOFF)
    )


def test_rare_transition_is_recommended_when_likelier_targets_are_already_seen(spark):
    likely_targets = [f"likely{n}" for n in range(30)]
    sequences = [["hub", target] for target in [*likely_targets * 3, "rare"]] + [
        ["popular"]
    ] * 2
    sequences.append([*likely_targets, "hub"])
    records = [
        (str(client), content, f"{DEFAULT_CUTOFF} 10:{minute:02}:00")
        for client, sequence in enumerate(sequences)
        for minute, content in enumerate(sequence)
    ]
    playbacks_df = make_playbacks_df(spark, "client_id content_id event_time", records)
    recs_df = recommend(playbacks_df, DEFAULT_CUTOFF, k=1)
    assert_rows_equal(recs_df.where("client_id = '93'"), [("93", 1, "rare", 1 / 94)])


def test_recommendations_are_unchanged_by_finer_partitioning(spark, monkeypatch):
    rng = Random(0)
    sequences = [rng.sample(range(50), size) for size in [40] + [5] * 100]
    records = [
        (str(client), f"c{content}", f"{DEFAULT_CUTOFF} 10:{minute:02}:00")
        for client, sequence in enumerate(sequences)
        for minute, content in enumerate(sequence)
    ]
    playbacks_df = make_playbacks_df(spark, "client_id content_id event_time", records)
    expected = rows(recommend(playbacks_df, DEFAULT_CUTOFF, k=3))
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(recommendations, "_CONTENTS_PER_LANE", 8)
    partitioned = rows(
        recommend(playbacks_df, DEFAULT_CUTOFF, k=3).select("*", spark_partition_id())
    )
    assert len(expected) == 3 * len(sequences)
    assert max(Counter(row[-1] for row in partitioned).values()) <= 50
    assert_rows_equal([row[:-1] for row in partitioned], expected)


def test_churn_is_predicted_for_every_recent_client(spark, folder):
    results = rows(queries.churn_prediction(spark, folder))
    expected_sql = f"""
        SELECT
            client_id, count(*) FILTER (age BETWEEN 0 AND 27) AS recent,
            count(*) FILTER (age BETWEEN -14 AND -1) = 0
        FROM (SELECT *, DATE '{DEFAULT_CHURN_CUTOFF}' - event_date AS age FROM history)
        WHERE client_id <> '' GROUP BY client_id HAVING recent > 0
    """
    assert_rows_equal(
        [row[:-1] for row in results], fetch_sql_rows(folder, expected_sql)
    )
    assert all(0 <= row[-1] <= 1 for row in results)
    assert len(results) < 400 or area_under_roc(results) >= 0.75


def test_churn_probability_ignores_playbacks_after_cutoff(spark, small):
    playbacks_df = Snapshot(spark, small).playbacks
    train_df = playbacks_df.where(event_day() <= DEFAULT_CHURN_CUTOFF)
    assert_rows_equal(
        predict_churn(train_df, DEFAULT_CHURN_CUTOFF).drop("churned"),
        predict_churn(playbacks_df, DEFAULT_CHURN_CUTOFF).drop("churned"),
    )


def test_churn_model_uses_long_term_history(spark):
    # Recent activity is alike. Of the clients last active 20 days ago, only long-tenured ones returned.
    days_ago_by_cohort = {
        "loyal": [200, 20, 1],
        "brief": [20],
        "old": [186, 6],
        "young": [6],
    }
    records = [
        (f"{cohort}{n}", str(DEFAULT_CHURN_CUTOFF - timedelta(days_ago)))
        for cohort, day_offsets in days_ago_by_cohort.items()
        for days_ago in day_offsets
        for n in range(10)
    ]
    churn_df = predict_churn(
        make_playbacks_df(spark, "client_id event_time", records), DEFAULT_CHURN_CUTOFF
    )
    probabilities = dict(rows(churn_df.select("client_id", "probability")))
    assert probabilities["old0"] < 0.2 and probabilities["young0"] > 0.8


def test_completion_is_predicted_for_every_playback_start_after_cutoff(spark, folder):
    results = rows(queries.completion_prediction(spark, folder))
    expected_sql = f"""
        SELECT
            event_time, client_id, content_id, device,
            bool_or(10 * watched_seconds::HUGEINT >= 9 * duration_seconds::HUGEINT)
        FROM history
        WHERE event_date > '{DEFAULT_CUTOFF}' AND duration_seconds > 0
            AND watched_seconds IS NOT NULL
        GROUP BY ALL
    """
    assert_rows_equal(
        [row[:-1] for row in results], fetch_sql_rows(folder, expected_sql)
    )
    assert all(0 <= row[-1] <= 1 for row in results)
    assert len(results) < 1000 or area_under_roc(results) >= 0.64


def test_completion_probability_ignores_watch_time_after_cutoff(spark, small):
    playbacks_df = Snapshot(spark, small).playbacks
    masked_seconds = when(event_day() > DEFAULT_CUTOFF, 0).otherwise(1) * col(
        "watched_seconds"
    )
    masked_df = playbacks_df.withColumn("watched_seconds", masked_seconds)
    assert_rows_equal(
        predict_completion(masked_df, DEFAULT_CUTOFF).drop("completed"),
        predict_completion(playbacks_df, DEFAULT_CUTOFF).drop("completed"),
    )


def test_taste_clusters_are_compact_with_exact_centroid_distances(spark, folder):
    genre_totals = fetch_sql_rows(
        folder,
        """
        SELECT client_id, genre, sum(watched_seconds) FROM playback_history
        WHERE client_id <> '' AND genre IS NOT NULL AND watched_seconds > 0 GROUP BY ALL
        """,
    )
    seconds = pd.DataFrame(genre_totals).pivot(index=0, columns=1, values=2).fillna(0)
    profiles = seconds.div(seconds.sum(axis=1), axis=0)
    result = queries.viewer_taste_clusters(spark, folder).toArrow().to_pandas()
    assert sorted(result.client_id) == sorted(profiles.index)
    result = result.set_index("client_id").loc[profiles.index]
    assert (result.watched_seconds == seconds.sum(axis=1)).all()
    assert set(result.cluster_id) <= set(range(8))

    centroids = profiles.groupby(result.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(result)), centroids.index.get_indexer(result.cluster_id)
    ]
    assert result.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-6)
    if len(result) >= 500:
        assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
        assert (
            np.sum(assigned_distances**2)
            <= ((profiles - profiles.mean()) ** 2).to_numpy().sum() / 2
        )


def test_clustering_uses_the_least_watched_of_70_genres(spark):
    records = [("omnivore", f"heavy{n}", 10**6) for n in range(64)]
    records += [
        (f"{taste}-{n}", f"light{taste}", 60) for taste in range(6) for n in range(20)
    ]
    clusters_df = cluster_by_taste(
        make_playbacks_df(spark, "client_id genre watched_seconds", records), k=7
    )
    assert clusters_df.select("cluster_id").distinct().count() == 7
    assert clusters_df.agg(F.max("distance")).first()[0] < 1e-6


def test_forecast_beats_historical_mean_baseline(spark, large):
    daily_totals = fetch_sql_rows(
        large,
        "SELECT country, event_date, coalesce(sum(watched_seconds), 0) FROM history"
        " WHERE country IS NOT NULL GROUP BY ALL",
    )
    train_rows = [row for row in daily_totals if row[1] <= DEFAULT_CUTOFF]
    baseline = Counter()
    for country, _, seconds in train_rows:
        baseline[country] += seconds / len({row[1] for row in train_rows})
    actual = {row[:2]: row[2] for row in daily_totals}
    forecast_days = date_range(
        DEFAULT_CUTOFF + timedelta(1), DEFAULT_CUTOFF + timedelta(7)
    )

    results = rows(queries.watch_time_forecast(spark, large))
    expected = [
        (c, day, actual.get((c, day), 0)) for c in baseline for day in forecast_days
    ]
    assert_rows_equal([row[:3] for row in results], expected)
    total_abs_error = sum(
        abs(seconds - forecast) for _, _, seconds, forecast in results
    )
    assert total_abs_error < sum(
        abs(seconds - baseline[country]) for country, _, seconds, _ in results
    )


def test_forecast_ignores_missing_duplicated_and_future_days(spark):
    def typical_seconds(day):
        return 300 if day.weekday() >= 5 else 100

    days = date_range(date(2024, 1, 8), DEFAULT_CUTOFF) + [date(2024, 2, 14)]
    days.remove(date(2024, 2, 16))
    playbacks = [(day, typical_seconds(day)) for day in days] + [
        (DEFAULT_CUTOFF + timedelta(1), 10**6)
    ]
    records = [
        {"event_time": str(d), "country": "XA", "watched_seconds": s}
        for d, s in playbacks
    ]
    forecast = rows(
        forecast_watch_time(make_df(spark, records, schemas.PLAYBACKS), DEFAULT_CUTOFF)
    )
    assert [row[3] for row in forecast] == pytest.approx(
        [typical_seconds(row[1]) for row in forecast]
    )
    assert len(forecast) == 7


def test_forecast_tracks_exponential_growth_and_uses_old_history(spark):
    def trend_seconds(day):
        return round(10**9 * 1.05 ** (day - DEFAULT_CUTOFF).days)

    days = date_range(DEFAULT_CUTOFF - timedelta(99), DEFAULT_CUTOFF)
    records = [
        (str(day), "XA" if n else "XB", trend_seconds(day))
        for n, day in enumerate(days)
    ]
    playbacks_df = make_playbacks_df(
        spark, "event_time country watched_seconds", records
    )
    for country, day, _, forecast in rows(
        forecast_watch_time(playbacks_df, DEFAULT_CUTOFF)
    ):
        assert forecast > 0
        assert country == "XB" or forecast == pytest.approx(
            trend_seconds(day), rel=0.03
        )


def test_genre_prediction_beats_majority_class_baseline(spark, folder):
    documents = {
        location: parse_document(body)
        for location, body in ReferenceService(folder).objects.items()
    }
    expected = [
        (*location, values.get("genre"))
        for location, (status, values) in documents.items()
        if status == "ok" and location[1].endswith(".xml")
    ]
    results = rows(queries.genre_prediction(spark, folder))
    assert_rows_equal([row[:3] for row in results], expected)
    label_counts = Counter(genre for *_, genre in expected if genre)
    assert {row[3] for row in results} <= set(label_counts)
    num_correct = sum(genre == predicted for *_, genre, predicted in results)
    assert (
        label_counts.total() < 500
        or num_correct - max(label_counts.values()) >= 0.15 * label_counts.total()
    )


def test_rare_terms_distinguish_300_genres_despite_40_000_more_frequent_terms(spark):
    def make_object(key, genre, title):
        return (
            "b",
            f"{key}.xml",
            f"<a><genre>{genre}</genre><title>{title}</title></a>".encode(),
        )

    frequent_terms = " ".join(f"w{n}" for n in range(40_000))
    objects = [
        make_object(f"epic{n}", "epic", f"{frequent_terms} e{n}") for n in range(10)
    ]
    objects += [
        make_object(n, f"g{n % 300}", f"only{n % 300} own{n}") for n in range(300 * 8)
    ]
    predictions_df = predict_genres(make_df(spark, objects, schemas.OBJECTS))
    assert predictions_df.where("genre = predicted_genre").count() == len(objects)


def test_genre_prediction_does_not_leak_own_label(spark):
    objects = [
        ("b", f"{genre}.xml", make_document("same", genre=genre))
        for genre in ("Kids", "Crime")
    ]
    predictions_df = predict_genres(make_df(spark, objects, schemas.OBJECTS))
    assert_rows_equal(
        predictions_df.drop("bucket", "object_key"),
        [("Kids", "Crime"), ("Crime", "Kids")],
    )


def test_detects_planted_communities_despite_high_degree_content_and_client(spark):
    rng = Random(0)
    groups = [[f"{prefix}{number:02}" for number in range(14)] for prefix in "abc"]
    views = [("omnivore", content) for group in groups for content in group] + [
        ("loner", "rare")
    ]
    for client in range(150):
        watched = ["hit", *rng.sample(groups[client % 3], 8)]
        views += [(f"u{client}", content) for content in watched]
    records = [
        {"client_id": client, "content_id": content} for client, content in views
    ]
    records += [{"client_id": "u1"}, {"client_id": "", "content_id": "anonymous"}]
    communities_df = detect_content_communities(
        make_df(spark, records, schemas.PLAYBACKS)
    )
    community_by_content = {
        content: community_id for content, community_id, *_ in rows(communities_df)
    }
    assert community_by_content.pop("hit") in {group[0] for group in groups}
    assert community_by_content == {"rare": "rare"} | {
        item: group[0] for group in groups for item in group
    }


def test_community_detection_raises_if_not_converged(spark, small):
    with pytest.raises(RuntimeError, match="did not settle"):
        detect_content_communities(Snapshot(spark, small).playbacks, max_steps=1)


def test_bots_have_higher_anomaly_scores_than_all_viewers(spark):
    rng, start = Random(0), datetime(2024, 3, 1)
    offsets_by_player = {
        f"viewer{n}": range(0, rng.randrange(60, 2400), 10) for n in range(60)
    }
    offsets_by_player["restream"] = range(0, 3 * 86_400, 10)
    offsets_by_player["scraper"] = range(600)
    offsets_by_player["stuck"] = [0, 10, 20] * 50
    segments = [
        (player, str(start + timedelta(seconds=offset)))
        for player, offsets in offsets_by_player.items()
        for offset in offsets
    ]
    manifests = [
        {"manifest_id": player, "segment_seconds": "10"} for player in offsets_by_player
    ]
    scores_df = score_abnormal_players(
        make_df(spark, manifests, schemas.MANIFESTS),
        make_df(spark, [*segments, (None, None), ("viewer1", "-")], schemas.SEGMENTS),
    )
    ranked = sorted(rows(scores_df), key=lambda row: -row[1])
    signals = {player: signal for player, _, signal, *_ in ranked[:3]}
    assert len(ranked) == len(offsets_by_player)
    assert signals == {"restream": "endurance", "scraper": "pace", "stuck": "repeats"}
