"""Test document parsing and catalog loading against a row-by-row reference implementation."""

from collections import Counter
from functools import cache

import pytest

from playtally import schemas
from playtally.operators import queries as steps
from playtally.operators.documents import fetch_objects, parse_documents
from playtally.plans import queries as jobs
from playtally.plans.bootstrap import create_scratch_warehouse
from playtally.plans.catalog_load import (
    OnError,
    load_content,
    refresh_catalog,
    upsert_catalog,
)
from playtally.reports.queries import duration_repair, stale_playback_metadata
from playtally.sources.objects import ObjectFolder, ObjectTable
from playtally.sources.snapshot import Snapshot
from tests.awkward import ROUTES, make_document
from tests.brute_force import (
    CHILD_ELEMENTS,
    EPISODE_ELEMENTS,
    NESTED_ELEMENTS,
    ReferenceService,
    parse_document,
    parse_duration_seconds,
)
from tests.support import assert_rows_equal, make_df, read_records, rows


@pytest.fixture(params=["awkward", "medium"])
def folder(request):
    return request.getfixturevalue(request.param)


def parse_snapshot_documents(folder):
    objects = ReferenceService(folder).objects
    return {
        location: parse_document(body)
        for location, body in objects.items()
        if location[1].endswith(".xml")
    }


def test_field_extraction_distinguishes_missing_from_empty(spark, folder):
    expected = []
    for location, (status, values) in parse_snapshot_documents(folder).items():
        missing_fields = [
            name for name in CHILD_ELEMENTS + NESTED_ELEMENTS if name not in values
        ]
        fields = map(values.get, CHILD_ELEMENTS + NESTED_ELEMENTS)
        expected.append(
            (*location, status, *fields, missing_fields if status == "ok" else None)
        )
    assert_rows_equal(steps.xml_field_extract(spark, folder), expected)


def test_per_document_steps_match_reference(spark, awkward):
    documents = parse_snapshot_documents(awkward)
    valid_documents = {
        location: values
        for location, (status, values) in documents.items()
        if status == "ok"
    }
    for query, names in [
        (steps.xml_child_fields, CHILD_ELEMENTS),
        (steps.xml_first_fields, NESTED_ELEMENTS),
    ]:
        expected = [
            (*location, *map(values.get, names))
            for location, values in valid_documents.items()
        ]
        assert_rows_equal(query(spark, awkward), expected)

    expected_types, expected_durations = [], []
    for location, (_, values) in documents.items():
        content_type = values.get("contentType")
        duration = values.get("duration")
        fields_by_type = {
            "movie": ["na"] * 3,
            "episode": map(values.get, EPISODE_ELEMENTS),
        }
        expected_types.append(
            (*location, content_type, *fields_by_type.get(content_type, [None] * 3))
        )
        expected_durations.append(
            (*location, duration, parse_duration_seconds(duration))
        )
    assert_rows_equal(steps.apply_content_type(spark, awkward), expected_types)
    assert_rows_equal(steps.duration_seconds(spark, awkward), expected_durations)


def test_rejects_malicious_documents_without_failing_job(spark, tmp_path):
    # Synthetic attacks: an entity expansion bomb, XXE, UTF-16 without a BOM, and deep nesting.
    secret_path = tmp_path / "secret.txt"
    secret_path.write_text("secret")
    entities = "".join(f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(9))
    bodies = {
        "bomb": f'<!DOCTYPE a [<!ENTITY e0 "ha">{entities}]><a>&e9;</a>'.encode(),
        "external": f'<!DOCTYPE a [<!ENTITY e SYSTEM "{secret_path}">]><title>&e;</title>'.encode(),
        "wide": "<title>x</title>".encode("utf-16-le"),
        "deep": b"<a>" * 20_000 + b"<title>found</title>" + b"</a>" * 20_000,
        "declared": '<?xml version="1.0" encoding="x-unknown"?><title>é</title>'.encode(),
    }
    parsed_df = parse_documents(
        make_df(spark, bodies.items(), "name string, body binary"), "genre"
    )
    assert_rows_equal(
        parsed_df.select("name", "status", "title"),
        [
            *((name, "malformed_xml", None) for name in ("bomb", "external", "wide")),
            ("deep", "ok", "found"),
            ("declared", "ok", "é"),
        ],
    )


def test_classifies_durations_as_clean_repaired_or_invalid(spark, folder):
    docs_with_duration = [
        values
        for _, values in parse_snapshot_documents(folder).values()
        if "duration" in values
    ]
    expected = []
    for text, doc_count in Counter(
        values["duration"] for values in docs_with_duration
    ).items():
        status = "repaired" if "" in (text or "").split(":") else "clean"
        seconds = parse_duration_seconds(text)
        expected.append(
            (text, seconds, "invalid" if seconds is None else status, doc_count)
        )
    assert_rows_equal(duration_repair(spark, folder), expected)


def test_missing_content_is_either_loaded_or_rejected(spark, folder):
    service = ReferenceService(folder)
    assert_rows_equal(jobs.catalog_refresh(spark, folder), service.loadable())
    assert_rows_equal(
        jobs.catalog_refresh_rejects(spark, folder), service.rejects(service.missing())
    )


def test_append_preserves_existing_rows(spark, awkward):
    service = ReferenceService(awkward)
    assert_rows_equal(
        jobs.append_catalog(spark, awkward), service.catalog + service.loadable()
    )


def test_refresh_is_idempotent(spark, awkward):
    snapshot = Snapshot(spark, awkward)
    service = ReferenceService(awkward)
    warehouse = create_scratch_warehouse(snapshot, "catalog")
    inputs = (warehouse, snapshot.manifests, snapshot.routes, snapshot.store)
    first_run = refresh_catalog(*inputs)
    second_run = refresh_catalog(*inputs)
    assert len(first_run.rejects) == 8, "the snapshot should show every reason"
    assert (first_run.loaded, second_run.loaded) == (len(service.loadable()), 0)
    assert_rows_equal(warehouse.catalog.read(), service.catalog + service.loadable())
    assert_rows_equal(warehouse.quarantine.read(), service.rejects(service.missing()))


def test_abort_mode_loads_nothing_until_all_documents_are_valid(spark, warehouse):
    bodies = {
        "AAAAAA13a": make_document("AAAAAA13a"),
        "AAAAAA13b": make_document("other"),
        "AAAAAA13c": b"",
    }
    ids_df = make_df(
        spark, [(content_id,) for content_id in bodies], "content_id string"
    )

    def load_batch():
        objects = [
            ("bucket-a", f"R&D/{content_id}/{content_id}.xml", body)
            for content_id, body in bodies.items()
        ]
        store = ObjectTable(make_df(spark, objects, schemas.OBJECTS))
        routes_df = make_df(spark, ROUTES, schemas.ROUTES)
        return load_content(warehouse, ids_df, routes_df, store, OnError.ABORT)

    aborted_load = load_batch()
    assert (aborted_load.loaded, aborted_load.error) == (
        0,
        "batch discarded: 1 malformed_xml",
    )
    assert (
        warehouse.catalog.read().isEmpty() and warehouse.quarantine.read().count() == 1
    )

    bodies["AAAAAA13c"] = make_document("AAAAAA13c")
    assert_rows_equal(load_batch().loaded_ids, ids_df)
    stored_ids_df = warehouse.catalog.read().select("content_id")
    assert_rows_equal(stored_ids_df, [("AAAAAA13a",), ("other",), ("AAAAAA13c",)])
    assert warehouse.quarantine.read().isEmpty()


def test_upsert_leaves_one_row_per_accepted_id(spark, folder):
    service = ReferenceService(folder)
    candidate_ids = (service.requested() | {row[0] for row in service.catalog}) - {None}
    accepted_by_id = {
        row[0]: row for reason, row in map(service.verdict, candidate_ids) if not reason
    }
    expected = [
        (*row, "kept") for row in service.catalog if row[0] not in accepted_by_id
    ]
    for content_id, row in accepted_by_id.items():
        existing_rows = [
            existing for existing in service.catalog if existing[0] == content_id
        ]
        action = "unchanged" if existing_rows == [row] else "updated"
        expected.append((*row, action if existing_rows else "inserted"))
    assert len({row[-1] for row in expected}) == 4
    assert_rows_equal(jobs.catalog_upsert(spark, folder), expected)


def test_upsert_is_idempotent(spark, awkward):
    snapshot = Snapshot(spark, awkward)
    warehouse = create_scratch_warehouse(snapshot, "catalog")
    inputs = (warehouse, snapshot.manifests, snapshot.routes, snapshot.store)
    upsert_catalog(*inputs)
    merged_rows = rows(warehouse.catalog.read())
    assert rows(upsert_catalog(*inputs).select("action").distinct()) == [("unchanged",)]
    assert_rows_equal(warehouse.catalog.read(), merged_rows)


def test_counts_playbacks_with_stale_metadata(spark, folder):
    service = ReferenceService(folder)
    play_counts = Counter()
    watched_seconds = Counter()
    validate_content = cache(service.verdict)
    for playback in read_records(folder, "playback_history"):
        reason, row = validate_content(playback["content_id"])
        if not reason and any(
            playback[name] is not None for name in schemas.METADATA_COLUMNS
        ):
            current_metadata = zip(schemas.CATALOG.names, row, strict=True)
            key = row[0], tuple(
                name for name, value in current_metadata if playback[name] != value
            )
            play_counts[key] += 1
            watched_seconds[key] += playback["watched_seconds"] or 0
    expected = [
        (*key, play_counts[key], watched_seconds[key]) for key in play_counts if key[1]
    ]
    assert expected
    assert_rows_equal(stale_playback_metadata(spark, folder), expected)


def test_fetch_requires_exact_key_and_blocks_path_traversal(spark, tmp_path):
    files = {
        "R&D x/%20[1].xml": "\ufeff<a>é\r\n".encode(),
        "latin.xml": "é".encode("latin-1"),
        "empty.xml": b"",
        "folder.xml/inner.xml": b"<a/>",
        "../outside.xml": b"<a/>",
    }
    for key, body in files.items():
        (tmp_path / "bucket" / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "bucket" / key).write_bytes(body)
    missing_keys = ["LATIN.xml", "folder.xml", "../outside.xml", "latin.xml/below.xml"]
    missing_keys += [
        "no/such/folder.xml",
        "folder.xml//inner.xml",
        "x" * 5000,
        "nul\0.xml",
    ]
    expected = [
        ("R&D x/%20[1].xml", "ok", "\ufeff<a>é\r\n"),
        ("latin.xml", "bad_encoding", None),
        ("empty.xml", "ok", ""),
        *((key, "missing_object", None) for key in missing_keys),
    ]
    fetch_requests = [(key, "bucket", key, None) for key, *_ in expected] + [
        ("unrouted", None, None, None)
    ]
    fetched_df = fetch_objects(
        make_df(spark, fetch_requests, schemas.REJECTS), ObjectFolder(str(tmp_path))
    )
    assert_rows_equal(fetched_df.select("object_key", "status", "xml"), expected)
