"""End-to-end CLI tests covering the lifecycle of a deployment."""

import json
from datetime import date

import pytest

from playtally.cli import main
from playtally.definitions import get_sql_definition
from playtally.reports.queries import top_shows_weekly
from playtally.streaming.queries import stream_segment_load
from playtally.streaming.segment_load import segment_load
from tests.brute_force import ReferenceService
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture
def run(warehouse, capsys):
    """Return a function that runs a CLI command on the warehouse and parses its JSON lines."""

    def run_command(command):
        main([*command.split(), "--warehouse", warehouse.root])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_ingest_nightly_run_and_maintenance(spark, run, small, tmp_path):
    service = ReferenceService(small)
    service.catalog.clear()
    service.playbacks_per_day.clear()
    for (bucket, key), body in service.objects.items():
        (tmp_path / bucket / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / bucket / key).write_bytes(body)
    catalog_args = f"--table catalog={tmp_path}/elsewhere"
    document_args = (
        f"--routes {small}/routes.parquet --object-root {tmp_path} {catalog_args}"
    )

    run(
        f"ingest --manifests {small}/manifests.parquet --segments {small}/segments.parquet"
    )
    (report,) = run(f"nightly --run-date 2024-03-02 {document_args}")
    expected_report = json.loads(json.dumps(service.run(date(2024, 3, 2)), default=str))
    assert report.items() <= expected_report.items() and report["content_loaded"]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/elsewhere/rows"), service.catalog)

    (audit,) = run(f"catch-up --first 2024-03-02 --last 2024-03-02 {document_args}")
    assert audit.items() <= expected_report.items()
    assert run("expire-segments --run-date 2024-03-02") == [{"segments_deleted": 0}]
    assert run("delete-orphans --day 2024-03-01")[0]["manifests_deleted"] == 0
    assert run(f"refresh-catalog {document_args}")[0]["loaded"] == 0
    assert run(f"upsert-catalog {document_args}") == [
        {"unchanged": len(service.catalog)}
    ]
    assert run(f"repair-metadata {catalog_args}") == [{"repaired": 0}]
    assert run("repair-reruns") == []
    (backfill_report,) = run(
        f"backfill --first 2024-03-01 --last 2024-03-01 {catalog_args}"
    )
    assert backfill_report["watched_seconds"] == expected_report["watched_seconds"]
    assert [run("merge-totals --day 2024-03-01")[0]["merged"] for _ in range(2)] == [
        True,
        False,
    ]
    (validation_counts,) = run(f"validate --routes {small}/routes.parquet")
    assert sum(validation_counts.values()) == len(service.manifests)
    run(f"export-statements --output {tmp_path}/export")
    assert list(tmp_path.glob("export/*/for_month=2024-03/*.csv"))

    assert all(run("archive --run-date 2024-03-04")[0].values())
    run(f"rebuild-day --day 2024-03-01 --output {tmp_path}/day {catalog_args}")
    correct_day_command = "correct-day --day 2024-03-01"
    assert run(f"{correct_day_command} --playbacks {tmp_path}/day") == [
        {"totals_changed": False}
    ]
    assert run(correct_day_command) == [{"totals_changed": True}]
    assert run(f"{correct_day_command} --playbacks {tmp_path}/day") == [
        {"totals_changed": True}
    ]
    (erased_counts,) = run(f"erase-clients --clients {tmp_path}/day")
    assert erased_counts["playback_history"] > 0 and erased_counts["client_totals"] > 0
    assert run(correct_day_command) == [{"totals_changed": False}]


def test_stream(run, warehouse, small):
    run(
        f"stream load --manifests {small}/manifests.parquet --segments {small}/segments.parquet"
    )
    assert_matches_sql(
        segment_load(warehouse).read(), get_sql_definition(stream_segment_load), small
    )


def test_query(spark, small, tmp_path):
    main(
        [
            "query",
            "top_shows_weekly",
            "--snapshot",
            small,
            "--output",
            f"{tmp_path}/chart",
        ]
    )
    top_shows_df = spark.read.parquet(f"{tmp_path}/chart")
    assert_matches_sql(top_shows_df, get_sql_definition(top_shows_weekly), small)
