"""Main text extraction by diffing each web page against the page with the most similar URL.

Pages with adjacent URLs on a site use the same template, so lines that appear in both in the
same order are treated as boilerplate.
"""

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    spark_partition_id,
    split,
    struct,
)
from xxhash import xxh3_64_digest

from playtally.llm.alignment import find_lcs_positions
from playtally.llm.batches import map_values
from playtally.llm.columns import common_prefix_length
from playtally.llm.html_lines import PROSE, UNMARKED, page_lines
from playtally.scaling.joins import skew_safe_join
from playtally.scaling.ordered import with_previous_row

_HOST_AND_PATH_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)([^#]*)"
)
_LINE_METADATA_DTYPE = np.dtype([("zone", "u1"), ("style", "<u8")])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from ``pages(page_id, url, html)``.

    Each page is paired with a partner: of the two pages on the same host that are adjacent to it
    when sorted by path and query string, the one with the longer common prefix. Their lines are
    aligned by longest common subsequence and the shared lines are removed. Further rules, mostly
    based on the markup, handle cases that a two-page diff misses:

    - Adverts, comments and menus that vary between pages are also removed, as is all text outside
      the article or main element, if the page has one.
    - Shared paragraphs inside such an element are kept, as two articles may quote the same passage.
    - A page with no unique content is treated as a duplicate of its partner and keeps its text.

    Returns one row per input row: ``page_id``, ``url``, ``text`` with one line per block,
    ``n_chars``, and ``n_shared``, the number of lines aligned with the partner.

    Null or empty HTML produces empty text. Long pages are not truncated. A page that has no host,
    or is the only page on its host, has no partner and is extracted using markup alone. Pages with
    the same path, such as duplicate rows, are never paired with each other, and the one with the
    smallest id represents that path. Ties in prefix length go to the earlier path. Null ids are
    passed through, and other columns are ignored.
    """
    key = struct("page_id", "url").alias("key")
    pages = pages.select(key, make_valid_utf8("html").alias("html"))
    # Both sides of the join read the parsed pages. Packing each page into one column stops column
    # pruning from making the branches differ, so they reuse this shuffle and the HTML is scanned
    # and parsed only once.
    parsed = map_values(pages, ["html"], _pack_page, "page array<binary>").repartition(
        "key"
    )
    paired = parsed.join(
        _get_partner_hashes(pages.select("key").distinct(), parsed), "key", "left"
    )
    texts = map_values(
        paired,
        ["page", "partner_hashes"],
        _remove_boilerplate,
        "text string, n_shared long",
    )
    return texts.select(
        "key.*", "text", length("text").cast("long").alias("n_chars"), "n_shared"
    )


def find_partner_paths(urls: DataFrame) -> DataFrame:
    """Find the ``partner`` path for each distinct ``host`` and ``path``.

    Hosts with a single path are omitted. Paths are range-partitioned, so a host that has most of
    the pages is spread across most of the tasks.
    """
    partitioned = (
        urls.select("host", "path")
        .dropna()
        .distinct()
        .repartitionByRange("host", "path")
    )
    adjacent = with_previous_row(partitioned, ["host"], ["path"], spark_partition_id())
    current_path = col("path")
    previous_path = col("previous.path")
    distance = -common_prefix_length(split(current_path, ""), split(previous_path, ""))
    symmetric_pairs = array(
        struct(current_path.alias("path"), previous_path.alias("partner")),
        struct(previous_path.alias("path"), current_path.alias("partner")),
    )
    return (
        adjacent.filter(previous_path.isNotNull())
        .select("host", distance.alias("distance"), inline(symmetric_pairs))
        .groupBy("host", "path")
        .agg(F.min(struct("distance", "partner")).partner.alias("partner"))
    )


def _parse_host_and_path() -> list[Column]:
    host, path = (
        regexp_extract("key.url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return [nullif(lower(host), lit("")).alias("host"), path.alias("path")]


def _get_partner_hashes(keys: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the partner's line hashes, ``partner_hashes``, for each ``key`` that has a partner."""
    urls = keys.select("key", *_parse_host_and_path())
    hashes_by_path = (
        parsed.select("key", *_parse_host_and_path(), get("page", 0).alias("hashes"))
        .groupBy("host", col("path").alias("partner"))
        .agg(F.min(struct("key.page_id", "hashes")).hashes.alias("partner_hashes"))
    )
    partners = skew_safe_join(
        find_partner_paths(urls), hashes_by_path, ["host", "partner"], match_nulls=True
    )
    return skew_safe_join(urls, partners, ["host", "path"], "inner").select(
        "key", "partner_hashes"
    )


def _pack_page(html: str | None) -> tuple:
    """Serialize a page's lines as hashes, ``_LINE_METADATA_DTYPE`` records and compressed text."""
    lines = page_lines(html)
    texts = [line.text.encode() for line in lines]
    metadata = np.array(
        [(line.zone, line.style) for line in lines], _LINE_METADATA_DTYPE
    ).tobytes()
    return (
        [
            b"".join(map(xxh3_64_digest, texts)),
            metadata,
            zlib.compress(b"\n".join(texts), 1),
        ],
    )


def _remove_boilerplate(page: list[bytes], partner_hashes: bytes | None) -> tuple:
    """Return a packed page's main text and the number of lines aligned with its partner."""
    hashes, metadata, compressed = page
    hash_lists = (
        np.frombuffer(buffer, np.int64).tolist()
        for buffer in (hashes, partner_hashes or b"")
    )
    shared_indices = find_lcs_positions(*hash_lists)
    texts = zlib.decompress(compressed).split(b"\n")
    main_indices = _select_main_lines(
        np.frombuffer(metadata, _LINE_METADATA_DTYPE), shared_indices
    )
    return b"\n".join(texts[i] for i in main_indices), len(shared_indices)


def _select_main_lines(metadata: np.ndarray, shared_indices: set[int]) -> list[int]:
    zones = metadata["zone"].tolist()
    styles = metadata["style"].tolist()
    main_zone = max([UNMARKED, *zones])
    body_indices = [i for i, zone in enumerate(zones) if zone == main_zone]
    main_indices = [i for i in body_indices if i not in shared_indices]
    if main_indices and main_zone != UNMARKED:
        text_styles = {PROSE, *(styles[i] for i in main_indices)}
        main_indices = [i for i in body_indices if styles[i] in text_styles]
    return main_indices or body_indices
