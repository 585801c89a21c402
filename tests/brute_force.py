"""Row-by-row reference implementations of jobs SQL can't express, using a separate DOM parser."""

import re
from collections import Counter
from datetime import date, timedelta
from itertools import takewhile
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support import read_records

CHILD_ELEMENTS = [
    "externalId",
    "contentType",
    "channel",
    "release",
    "season",
    "episode",
    "duration",
]
NESTED_ELEMENTS = ["title", "seriesTitle", "genre", "rating"]
EPISODE_ELEMENTS = ["seriesTitle", "season", "episode"]


def parse_document(body: bytes) -> tuple[str, dict[str, str | None]]:
    """Return the parse status and the text of each metadata element that is present."""
    try:
        tree = minidom.parseString(body.decode("utf-8"))
    except UnicodeDecodeError:
        return "bad_encoding", {}
    except ExpatError:
        return "malformed_xml", {}
    values = {}
    for node in tree.getElementsByTagName("*"):
        is_child = (
            node.tagName in CHILD_ELEMENTS and node.parentNode is tree.documentElement
        )
        if not node.namespaceURI and (is_child or node.tagName in NESTED_ELEMENTS):
            leading_nodes = takewhile(
                lambda child: not isinstance(child, minidom.Element), node.childNodes
            )
            text = "".join(
                child.data for child in leading_nodes if isinstance(child, minidom.Text)
            )
            values.setdefault(node.tagName, text or None)
    return "ok", values


def parse_duration_seconds(text: str | None) -> int | None:
    tokens = [token for token in (text or "").split(":") if token]
    if len(tokens) != 3 or not all(
        re.fullmatch(r"\s*[+-]?[0-9]+\s*", token) for token in tokens
    ):
        return None
    seconds = sum(
        int(token) * unit for token, unit in zip(tokens, (3600, 60, 1), strict=True)
    )
    return seconds if -(2**63) <= seconds < 2**63 else None


def parse_int32(text: str | None) -> int | None:
    is_integer = text is not None and re.fullmatch(r" *[+-]?[0-9]+ *", text)
    return int(text) if is_integer and -(2**31) <= int(text) < 2**31 else None


def _strip_prefix(raw_id: str | None) -> str | None:
    return raw_id and raw_id[2:]


def _extract_first_date(text: str) -> str | None:
    match = re.search(r"\d{4}-\d\d-\d\d", text)
    return match and match.group()


def _matches_day(row: tuple, day: date) -> bool:
    return day.isoformat() in (row[1] or "")


class ReferenceService:
    """In-memory model of a snapshot's tables as lists of tuples, updated in place by each run."""

    def __init__(self, folder: str) -> None:
        def read_table(name: str) -> list[tuple]:
            return [tuple(record.values()) for record in read_records(folder, name)]

        self.manifests = read_table("manifests")
        self.segments = read_table("segments")
        self.catalog = read_table("content_catalog")
        self.playbacks_per_day = Counter(
            _extract_first_date(row[0]) for row in read_table("playback_history")
        )
        self.routes = {code: location for code, *location in read_table("routes")}
        self.objects = {
            (bucket, key): body for bucket, key, body in read_table("xml_objects")
        }

    def requested(self) -> set[str | None]:
        return {_strip_prefix(manifest[6]) for manifest in self.manifests}

    def missing(self) -> set[str | None]:
        return self.requested() - {row[0] for row in self.catalog if row[0] is not None}

    def locate(self, content_id: str | None) -> tuple:
        if (content_id or "")[6:8] not in self.routes:
            return None, None
        bucket, folder = self.routes[content_id[6:8]]
        return bucket, f"{folder}/{content_id}/{content_id}.xml"

    def verdict(self, content_id: str | None) -> tuple[str | None, tuple | None]:
        """Return an id's rejection reason and parsed catalog row, either of which may be None."""
        location = self.locate(content_id)
        if location not in self.objects:
            return "missing_object" if location[0] else "unroutable", None
        status, values = parse_document(self.objects[location])
        content_type = values.get("contentType")
        required = set(CHILD_ELEMENTS + NESTED_ELEMENTS) - set(
            [] if content_type == "episode" else EPISODE_ELEMENTS
        )
        failures = {
            status: status != "ok",
            "missing_field": not required <= set(values),
            "unknown_type": content_type not in ("movie", "episode"),
            "bad_duration": parse_duration_seconds(values.get("duration")) is None,
        }
        if any(failures.values()):
            return next(reason for reason, failed in failures.items() if failed), None
        if content_type == "movie":
            values |= dict.fromkeys(EPISODE_ELEMENTS, "na")
        field_order = [
            *CHILD_ELEMENTS[:3],
            *NESTED_ELEMENTS[:2],
            *CHILD_ELEMENTS[3:6],
            *NESTED_ELEMENTS[2:],
        ]
        row = (
            *(values[name] for name in field_order),
            parse_duration_seconds(values["duration"]),
        )
        return None if row[0] == content_id else "id_mismatch", row

    def loadable(self) -> list[tuple]:
        return [row for reason, row in map(self.verdict, self.missing()) if not reason]

    def rejects(self, content_ids: set[str | None]) -> list[tuple]:
        reasons = {
            content_id: self.verdict(content_id)[0] for content_id in content_ids
        }
        return [
            (content_id, *self.locate(content_id), reason)
            for content_id, reason in reasons.items()
            if reason
        ]

    def playbacks(self, day: date) -> list[tuple]:
        segment_counts = Counter(row[0] for row in self.segments if row[0] is not None)
        group_counts = Counter()
        for manifest in (row for row in self.manifests if _matches_day(row, day)):
            content_id = _strip_prefix(manifest[6])
            catalog_matches = [
                row[1:] for row in self.catalog if row[0] == content_id is not None
            ]
            for metadata in catalog_matches or [(None,) * 10]:
                group_counts[manifest[1:], metadata] += segment_counts[manifest[0]]
        rows = []
        for (
            (*request_fields, raw_client_id, raw_content_id, segment_length),
            metadata,
        ), count in group_counts.items():
            watched_seconds = (
                None
                if parse_int32(segment_length) is None
                else count * parse_int32(segment_length)
            )
            rows.append(
                (
                    *request_fields,
                    _strip_prefix(raw_client_id),
                    _strip_prefix(raw_content_id),
                    *metadata,
                    watched_seconds,
                )
            )
        return rows

    def run(self, run_date: date, strict: bool = False) -> dict:
        """Simulate one nightly run. Return its metrics, with the playback rows under ``written``."""
        target_date = run_date - timedelta(1)
        purge_date = run_date - timedelta(3)
        segments_before = len(self.segments)
        manifests_before = len(self.manifests)
        self.segments = [
            row for row in self.segments if not _matches_day(row, purge_date)
        ]
        manifests_found = sum(_matches_day(row, target_date) for row in self.manifests)
        retained_ids = {row[0] for row in self.segments} | {None}
        self.manifests = [
            row
            for row in self.manifests
            if row[0] in retained_ids or not _matches_day(row, target_date)
        ]

        results = {
            content_id: self.verdict(content_id) for content_id in self.missing()
        }
        loaded = {
            content_id: row
            for content_id, (reason, row) in results.items()
            if not reason
        }
        if strict:
            parsed_rows = {content_id: row for content_id, (_, row) in results.items()}
            loaded = parsed_rows if all(parsed_rows.values()) else {}
        self.catalog += loaded.values()
        written = self.playbacks(target_date)
        existing_count = (
            self.playbacks_per_day[target_date.isoformat()] if strict else 0
        )
        self.playbacks_per_day[target_date.isoformat()] = existing_count + len(written)
        return {
            "run_date": run_date,
            "target_date": target_date,
            "purge_date": purge_date,
            "segments_deleted": segments_before - len(self.segments),
            "manifests_found": manifests_found,
            "manifests_deleted": manifests_before - len(self.manifests),
            "content_missing": len(results),
            "content_loaded": len(loaded),
            "content_rejected": len(results) - len(loaded),
            "loaded_ids": sorted(loaded),
            "playbacks_written": len(written),
            "watched_seconds": sum(row[-1] or 0 for row in written),
            "segment_rows": len(self.segments),
            "manifest_rows": len(self.manifests),
            "catalog_rows": len(self.catalog),
            "playback_rows": self.playbacks_per_day.total(),
            "written": written,
        }
