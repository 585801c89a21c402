"""A small synthetic snapshot dense in nulls, ties, duplicates, boundary values and invalid data."""

from datetime import datetime, timedelta
from random import Random

from playtally import schemas

ROUTES = [
    ("13", "bucket-a", "R&D"),
    ("24", "bucket-a", "Kids Club"),
    ("72", "bucket-b", "Films"),
    ("73", "bucket-b", "Films/Classic"),
    ("90", "bucket-b", "Retired"),
]

EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    "Zebra",
    "zebra",
    "Ñandú",
    "\U0001f3ac clip",
    "￭ square",
    'say "cut", twice',
    "two\nlines",
    "carriage\r\nreturn\r",
    "\\N",
    "#hash\\",
    "007",
    "a/b=c%20",
]

_SEGMENT_LENGTHS = ["6", "6", "6", "10", "2", " 4 ", "+6", "06", "0", "-2", "70", None]
_INVALID_SEGMENT_LENGTHS = ["6.0", "6s", "", "\t6", "6\n", "2147483648", "٦"]
_GAP_SECONDS = [0, 0, 1, 6, 6, 6, 12, 13, 59, 60, 61, 120, 121, 900]


def make_document(content_id: str, **overrides: str | None) -> bytes:
    """Build valid episode metadata XML. Overrides replace an element's content; None omits it."""
    elements = {
        "externalId": content_id,
        "contentType": "episode",
        "channel": "Main",
        "release": "2020",
        "season": "1",
        "episode": "2",
        "duration": "00:30:00",
        "title": f"Title of {content_id}",
        "seriesTitle": "Series",
        "genre": "Drama",
        "rating": "7+",
    } | overrides
    inner_xml = "".join(
        f"<{tag}>{text}</{tag}>" for tag, text in elements.items() if text is not None
    )
    return f"<asset>{inner_xml}</asset>".encode()


def _make_document_bodies(content_id: str) -> list[bytes | None]:
    """Return valid XML documents followed by deliberately corrupted ones."""
    valid_xml = make_document(content_id)
    return [
        valid_xml,
        make_document(
            content_id, contentType="movie", season=None, episode=None, seriesTitle=None
        ),
        make_document(content_id, contentType="movie", duration=":1::30: 5 :"),
        b"\xef\xbb\xbf"
        + make_document(content_id, title=" a<!-- note -->b<i>c</i>d", genre=""),
        make_document(
            content_id, title="<![CDATA[<R&D>]]> &#233;&amp;", duration="-1:90:+00"
        ),
        valid_xml.replace(
            b"<asset>", b'<asset><x><title xmlns="urn:x">no</title><title/></x>'
        ),
        None,
        b"",
        valid_xml[:-3],
        valid_xml + b"<more/>",
        make_document(content_id, title="é").decode().encode("latin-1"),
        valid_xml.decode().encode("utf-16"),
        valid_xml.replace(b"<asset>", b'<asset xmlns="urn:x">'),
        make_document(content_id, release=None, extra="<release>1900</release>"),
        make_document(content_id, seriesTitle=None),
        make_document(content_id, contentType="Movie", season=None),
        make_document(content_id, contentType=""),
        make_document(content_id, duration="30:00"),
        make_document(content_id, duration=""),
        make_document(content_id, duration=None),
        make_document(content_id, duration="9223372036854775807:0:0"),
        make_document(content_id, externalId=content_id.lower()),
        make_document(content_id, externalId=""),
    ]


def _random_timestamp_string(rng: Random, timestamp: datetime) -> str | None:
    canonical = f"{timestamp:%Y-%m-%d %H:%M:%S}"
    variants = [
        f"{timestamp:%Y-%m-%dT%H:%M:%S}.000Z",
        f"[{canonical}]",
        f"[{timestamp:%Y-%m-%dT%H:%M}]",
        f"{canonical} resent {timestamp + timedelta(1):%Y-%m-%d}",
        f"0000-00-00 resent {canonical}",
        f"{timestamp:%Y-%m-%d} 24:00:00",
        f"{timestamp:%d/%m/%Y %H:%M:%S}",
        "2024-02-30 10:00:00",
        "-",
        None,
    ]
    return canonical if rng.random() < 0.8 else rng.choice(variants)


def _random_timestamp(rng: Random, days: list[datetime]) -> datetime:
    second_of_day = rng.choice(
        [0, 30, 3590, 9000, 43200, 86340, 86399, rng.randrange(86400)]
    )
    return rng.choice(days) + timedelta(seconds=second_of_day)


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_logs(
    rng: Random, content_ids: list[str]
) -> tuple[list[tuple], list[tuple]]:
    days = [
        datetime(2024, 2, 24) + timedelta(offset)
        for offset in (0, 1, 2, 3, 4, 5, 6, 6, 6, 7)
    ]
    manifests = []
    segments = [(None, None), ("stray", "2024-02-12 08:00:00")]
    for i in range(320):
        reused_id = f"m{rng.randrange(i + 1)}"
        manifest_id = rng.choice(
            [f"m{i}"] * 10 + [reused_id, reused_id, "hot", "", None]
        )
        timestamp = _random_timestamp(rng, days)
        raw_time = _random_timestamp_string(rng, timestamp)
        lengths = (
            _SEGMENT_LENGTHS
            if raw_time and "2024-03-01" in raw_time
            else _SEGMENT_LENGTHS + _INVALID_SEGMENT_LENGTHS
        )
        client_id = rng.choice([f"u{rng.randrange(300)}"] * 9 + EDGE_CASE_STRINGS[1:8])
        raw_content_id = rng.choice(["i=", "i=", "í:"]) + rng.choice(content_ids)
        malformed_ids = [
            raw_content_id.lower(),
            f"{raw_content_id} ",
            "i=abcdef1",
            "i",
            None,
        ]
        request = (
            raw_time,
            rng.choice(["XA", "XB", None]),
            rng.choice(["cable", "cable", "Cable ", None]),
            rng.choice(["tv", "", None]),
            rng.choice([f"c={client_id}"] * 8 + [f"x={client_id}", "c", None]),
            rng.choice([raw_content_id] * 12 + malformed_ids),
            rng.choice(lengths),
        )
        manifests.append((manifest_id, *request))
        if rng.random() < 0.1:
            manifests.append((reused_id, *request))
        if timestamp >= days[2] and rng.random() < 0.85:
            timestamp -= timedelta(seconds=rng.choice([0, 0, 0, 7, 500]))
            for _ in range(rng.randrange(1, 14)):
                timestamp += timedelta(seconds=rng.choice(_GAP_SECONDS))
                segments.append((manifest_id, _random_timestamp_string(rng, timestamp)))
    return _with_duplicates(rng, manifests), _with_duplicates(rng, segments)


def _generate_metadata(rng: Random, index: int) -> tuple:
    return (
        rng.choice(["movie", "episode", "episode", "Episode", None]),
        rng.choice(EDGE_CASE_STRINGS[:4] + EDGE_CASE_STRINGS[-3:] + ["Ñandú" * 60]),
        rng.choice(EDGE_CASE_STRINGS),
        rng.choice(["Saga", "Saga", "saga", None]),
        rng.choice(["2020", "2019-06-15", None]),
        rng.choice(["1", "01", "2", "na", "1234567890"]),
        rng.choice([str(index % 9)] * 5 + ["3b", "4\n", None]),
        rng.choice(["Drama", "drama", "Kids", None]),
        rng.choice(["7+", None]),
        rng.choice([10, 20, 1000, 1000, 3600, 0, -5, 2**63 - 1, None]),
    )


def _generate_playback_history(
    rng: Random, catalog: dict[str, tuple], manifests: list[tuple]
) -> list[tuple]:
    offsets = (0, 1, 2, 6, 7, 8, 22, 30, 31, 36, 54, 55, 60, 69)
    days = [datetime(2024, 1, 1) + timedelta(offset) for offset in offsets]
    null_metadata = (None,) * len(schemas.METADATA_COLUMNS)
    season_metadata = ("episode", "Main", "t", "Saga", "2020", "1")
    rows = []
    for _ in range(260):
        client_id = rng.choice(
            ["hot"] * 6 + [f"u{rng.randrange(40)}"] * 10 + EDGE_CASE_STRINGS[:8]
        )
        timestamp = _random_timestamp(rng, days)
        episode = rng.randrange(4)
        is_binge = rng.random() < 0.4
        for _ in range(rng.randrange(1, 7)):
            content_id = rng.choice([*catalog, "", None])
            metadata = (
                catalog.get(content_id, null_metadata)
                if rng.random() < 0.85
                else null_metadata
            )
            if is_binge:
                episode += rng.choice([1, 1, 1, 1, 1, 0, 2])
                metadata = (*season_metadata, str(episode), None, None, 1000)
            country = rng.choice(["XA", "XA", "XB", "XC", "", None])
            mso = rng.choice(["cable"] * 8 + EDGE_CASE_STRINGS[:4])
            watched_seconds = rng.choice(
                [None, 0, -6, 1, 100, 899, 900, 1800, 3600, 5400]
            )
            if rng.random() < 0.01:
                watched_seconds = rng.choice([90_000, 604_800, 1_300_000])
            raw_time = _random_timestamp_string(rng, timestamp) or "-"
            rows.append(
                (
                    raw_time,
                    country,
                    mso,
                    "tv",
                    client_id,
                    content_id,
                    *metadata,
                    watched_seconds,
                )
            )
            timestamp += timedelta(
                seconds=rng.choice([0, 900, 1800, 2700, 2701, 3600, 7200, 7201])
            )
    for (
        _,
        raw_time,
        country,
        mso,
        device,
        raw_client_id,
        raw_content_id,
        _,
    ) in manifests[::2]:
        if raw_time and "2024-02-24" in raw_time:
            ids = (raw_id and raw_id[2:] for raw_id in (raw_client_id, raw_content_id))
            rows.append((raw_time, country, mso, device, *ids, *null_metadata, 6))
    rows = _with_duplicates(rng, rows)
    return rows + 2 * [
        row for row in rows if row[0].lstrip("[").startswith("2024-01-08")
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of all six tables, keyed by table name."""
    rng = Random(seed)
    routes = [*ROUTES[:4], ("99", "bucket-a", "Inbox")]
    locations = {
        f"VODÑBC{routes[n % 5][0]}{n:03}": routes[n % 5][1:] for n in range(72)
    }
    content_ids = list(locations)

    objects = [
        ("bucket-a", "notes.xml", b"<title>root</title>"),
        ("bucket-a", "/a/a.xml", b"<a/>"),
    ]
    for i, (content_id, (bucket, folder)) in enumerate(locations.items()):
        bodies = _make_document_bodies(content_id)
        body = bodies[i % len(bodies)]
        key = f"{folder}/{content_id}/{content_id}.xml"
        if body is not None:
            objects.append((bucket, key, body))
        if i % 7 == 0:
            objects.append(("bucket-c", key, bodies[0]))
            objects.append((bucket, f"Old/{key}", bodies[0]))
            objects.append((bucket, key.replace(".xml", ".XML"), bodies[0]))

    metadata_by_id = {
        content_id: _generate_metadata(rng, n)
        for n, content_id in enumerate(content_ids[:30])
    }
    catalog = [
        (content_id, *metadata) for content_id, metadata in metadata_by_id.items()
    ]
    catalog += [
        (content_id, *_generate_metadata(rng, 0))
        for content_id in (*content_ids[:4], None, "")
    ]
    xml_metadata = (
        "episode",
        "Main",
        f"Title of {content_ids[46]}",
        "Series",
        "2020",
        "1",
        "2",
    )
    catalog.append((content_ids[46], *xml_metadata, "Drama", "7+", 1800))

    manifests, segments = _generate_logs(rng, content_ids[:-2])
    segments += [("hot", "0001-01-01 00:00:00"), ("hot", "9999-12-31 23:59:59")]
    return {
        "manifests": manifests,
        "segments": segments,
        "content_catalog": _with_duplicates(rng, catalog),
        "routes": ROUTES,
        "xml_objects": objects,
        "playback_history": _generate_playback_history(rng, metadata_by_id, manifests),
    }
