"""Test that covering masks miss no near-duplicates, so groups match an all-pairs comparison."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playtally.llm import queries
from playtally.llm.simhash import (
    build_covering_masks,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, words
from tests.support import assert_rows_equal, make_df, read_records


def expected_groups(docs):
    fingerprints = [brute_force.simhash(text) for _, text in docs]
    components = brute_force.connected_components(set(fingerprints), 4)
    min_doc_ids = {}
    for (doc_id, _), fingerprint in zip(docs, fingerprints, strict=True):
        if doc_id is not None:
            min_doc_ids[components[fingerprint]] = min(
                doc_id, min_doc_ids.get(components[fingerprint], doc_id)
            )
    return [
        (doc[0], fingerprint, min_doc_ids.get(components[fingerprint]))
        for doc, fingerprint in zip(docs, fingerprints, strict=True)
    ]


@given(st.sets(st.integers(0, 63), max_size=5))
def test_masks_cover_any_difference_within_radius_at_both_levels(bits):
    difference = sum(1 << bit for bit in bits)
    matching_masks = [
        mask for mask in build_covering_masks(len(bits)) if not mask & difference
    ]
    assert any(
        not fine_mask & difference
        for fine_mask in build_covering_masks(len(bits), matching_masks[0])
    )


def test_second_level_bucket_has_at_most_16_free_bits():
    fine_masks = [
        mask
        for coarse_mask in build_covering_masks(4)
        for mask in build_covering_masks(4, coarse_mask)
    ]
    assert min((mask % 2**64).bit_count() for mask in fine_masks) >= 48


@pytest.mark.parametrize("crowded_above", [3, 8192])
def test_connected_components_match_all_pairs_comparison(spark, crowded_above):
    rng = Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < 900:
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = {value - 2**63 for value in fingerprints}
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    components = {value: frozenset([value]) for value in fingerprints}
    for source, target in set(
        link_fingerprints(fingerprints_df, 4, crowded_above).collect()
    ):
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    assert components == brute_force.connected_components(fingerprints, 4)


def test_handles_edge_case_rows(spark):
    long_doc_words = words(Random(2), 70_000)
    docs = [
        (5, None),
        (4, ""),
        (6, " \t\v\f\r\n"),
        (7, "Two words É"),
        (8, "two words\nÉ"),
        (9, "two words é"),
        (10, "two shingles tie many bits"),
        (10, "two shingles tie many bits"),
        (None, "two shingles tie many bits"),
        (None, "no id at all"),
        (12, " ".join(long_doc_words)),
        (11, " ".join(long_doc_words[3:])),
    ]
    actual = find_near_duplicate_groups(make_documents_df(spark, docs)).collect()
    expected = expected_groups(docs)
    assert [row[2] for row in expected] == [4, 4, 4, 7, 7, 9, 10, 10, 10, None, 11, 11]
    assert_rows_equal(
        [(doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual],
        expected,
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium):
    docs = [(row["doc_id"], row["text"]) for row in read_records(medium, "documents")]
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected_groups(docs)
    ]
    assert_rows_equal(queries.simhash_dedup(spark, medium), expected)
