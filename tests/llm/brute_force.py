"""Brute-force reference implementations of the corpus operators."""

import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from math import ceil, floor

from xxhash import xxh64_intdigest


def _ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def remove_repeated_spans(docs: list[tuple], min_lines: int, min_words: int) -> dict:
    """Remove long, previously seen spans of lines from each text by checking every possible span."""
    seen, cleaned = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda doc: (doc[0] is not None, doc[0])):
        lines = (text or "").split("\n")
        non_blank = [(i, line.strip()) for i, line in enumerate(lines) if line.strip()]
        removed_indices = set()
        for start, end in combinations(range(len(non_blank) + 1), 2):
            span = tuple(line for _, line in non_blank[start:end])
            if span in seen and (
                len(span) >= min_lines or len(" ".join(span).split()) >= min_words
            ):
                removed_indices.update(
                    range(non_blank[start][0], non_blank[end - 1][0] + 1)
                )
            seen.add(span)
        retained_lines = (
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        cleaned[doc_id] = text and "\n".join(retained_lines)
    return cleaned


def earliest_deadline_first(weights: dict, num_slots: int) -> list:
    """Return the source assigned to each slot, scheduling one slot at a time."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    slot_counts = dict.fromkeys(
        sorted(weights, key=lambda source: (source is not None, source)), 0
    )
    schedule = []
    for slot in range(num_slots):
        released = [
            source
            for source in slot_counts
            if floor(slot_counts[source] / shares[source]) <= slot
        ]
        schedule.append(
            min(
                released,
                key=lambda source: ceil((slot_counts[source] + 1) / shares[source]),
            )
        )
        slot_counts[schedule[-1]] += 1
    return schedule


def contamination(
    docs: list[tuple], items: list[tuple], window: int = 13
) -> list[tuple]:
    """Check every position of each document for n-grams from the benchmark items.

    Returns (doc id, word count, matched word count, item ids, is contaminated) per document.
    """

    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(len(words) - window, 0) + 1):
                item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_ids),
                is_contaminated,
            )
        )
    return results


def simhash(text: str | None, shingle_size: int = 4) -> int:
    """Compute the unsigned SimHash fingerprint one bit at a time."""
    words = re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text))
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + shingle_size]).encode(), 42)
        for start in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def connected_components(fingerprints: set[int], radius: int) -> dict[int, frozenset]:
    """Map each fingerprint to its connected component using all-pairs Hamming distances."""
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and right not in components[
            left
        ]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
