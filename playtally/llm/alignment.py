"""Longest common subsequence (LCS) in linear memory, using Hirschberg's algorithm (1975)."""

from collections.abc import Sequence
from itertools import takewhile
from operator import eq

import numpy as np


def find_lcs_positions(left: Sequence[int], right: Sequence[int]) -> set[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``.

    The subsequence always includes the common prefix and suffix.
    """
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    left_end = len(left) - suffix_len
    right_middle = right[prefix_len : len(right) - suffix_len]
    common = set(left[prefix_len:left_end]).intersection(right_middle)
    positions = [i for i in range(prefix_len, left_end) if left[i] in common]
    matches = _align(
        [left[i] for i in positions],
        [value for value in right_middle if value in common],
    )
    return {
        *range(prefix_len),
        *(positions[i] for i in matches),
        *range(left_end, len(left)),
    }


def _common_prefix_length(left: Sequence[int], right: Sequence[int]) -> int:
    return sum(takewhile(bool, map(eq, left, right)))


def _align(left: list[int], right: list[int]) -> Sequence[int]:
    remaining = iter(right)
    if all(value in remaining for value in left):
        return range(len(left))
    if len(left) == 1 or not right:
        return []
    mid = len(left) // 2
    first_half, second_half = left[:mid], left[mid:]
    split = int(
        np.argmax(
            _lengths(first_half, right) + _lengths(second_half[::-1], right[::-1])[::-1]
        )
    )
    return [
        *_align(first_half, right[:split]),
        *(mid + i for i in _align(second_half, right[split:])),
    ]


def _lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    right_values = np.array(right, np.int64)
    dp_row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right_values == value)),
            out=dp_row[1:],
        )
    return dp_row
