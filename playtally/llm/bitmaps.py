"""Bit-sliced counting over sets of rows, packed 64 rows per machine word.

A bitmap is an array of words, and the functions operate on a matrix with one bitmap per query.
Per-row counts are stored as a list of bit planes, least significant first.
"""

from collections.abc import Iterable
from itertools import zip_longest

import numpy as np


def build_prefix_bitmaps(orderings: np.ndarray, page_size: int) -> np.ndarray:
    """Build a bitmap of the rows in the first k pages, for each row ordering and each k from 0."""
    num_orderings, num_rows = orderings.shape
    prefixes = np.zeros(
        (num_orderings, (num_rows - 1) // page_size + 2, (num_rows - 1) // 64 + 1),
        "<u8",
    )
    page_offsets = (np.arange(num_rows) // page_size + 1) * prefixes.shape[2]
    for ordering, pages in zip(orderings, prefixes, strict=True):
        np.add.at(
            pages.ravel(),
            page_offsets + (ordering >> 6),
            1 << (ordering & 63).astype(np.uint64),
        )
    for page in range(2, prefixes.shape[1]):
        prefixes[:, page] |= prefixes[:, page - 1]
    return prefixes


def members(bitmap: np.ndarray) -> np.ndarray:
    """Return the row indices set in a single bitmap."""
    return (
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool).nonzero()[0]
    )


def tally(bitmaps: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Count how many of ``bitmaps`` contain each row, using carry-save addition."""
    bit_planes, addends = [], iter(bitmaps)
    while (plane := next(addends, None)) is not None:
        carries = []
        for left, right in zip_longest(addends, addends, fillvalue=0):
            partial_sum = left ^ right
            carries.append(left & right | partial_sum & plane)
            plane = plane ^ partial_sum
        bit_planes.append(plane)
        addends = iter(carries)
    return bit_planes


def rows_meeting_threshold(
    counts: list[np.ndarray], threshold: int, candidates: np.ndarray
) -> np.ndarray:
    """Return bitmaps of the rows in ``candidates`` whose count is at least ``threshold``."""
    if threshold.bit_length() > len(counts):
        return np.zeros_like(candidates)
    matches = candidates
    for bit_index, plane in enumerate(counts):
        matches = matches & plane if threshold >> bit_index & 1 else matches | plane
    return matches & candidates


def max_counts(counts: list[np.ndarray], candidates: np.ndarray) -> np.ndarray:
    """Return the maximum count over the rows of each ``candidates`` bitmap, or 0 if it is empty."""
    maxima = np.zeros(len(candidates), np.int64)
    for plane in reversed(counts):
        rows_with_bit = candidates & plane
        is_set = rows_with_bit.any(axis=1)
        maxima = 2 * maxima + is_set
        candidates = np.where(is_set[:, None], rows_with_bit, candidates)
    return maxima
