"""Tests that winnowing-based decontamination exactly matches a brute-force search."""

from hashlib import sha256
from random import Random

import pytest

from playtally.llm import queries
from playtally.llm.decontamination import find_contamination
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df
from tests.support import assert_rows_equal, read_records

ITEMS_SCHEMA = "item_id long, text string"


def assert_matches_brute_force(spark, docs, items, window=13, gram=8):
    result_df = find_contamination(
        make_documents_df(spark, docs),
        make_documents_df(spark, items, ITEMS_SCHEMA),
        window,
        gram,
    )
    expected = brute_force.contamination(docs, items, window)
    assert_rows_equal(result_df.drop("spans"), expected)
    return expected


@pytest.mark.parametrize(("window", "gram"), [(13, 8), (7, 1)])
def test_matches_brute_force_with_frequent_hash_ties(spark, window, gram):
    rng = Random(window)

    def random_text(size):
        return " ".join(rng.choices(["a", "B", "é"], [6, 3, 1], k=size))

    docs = [(n, random_text(rng.randint(0, 120))) for n in range(150)]
    items = [
        (n, random_text(size)) for n, size in enumerate([5, 8, 9, 12, 13, 14, 30, 60])
    ]
    assert {
        row[-1] for row in assert_matches_brute_force(spark, docs, items, window, gram)
    } == {True, False}


def test_handles_edge_case_rows(spark):
    item_words = [f"w{n}" for n in range(20)]
    window_text = " ".join(item_words[3:16])
    # These words collide: they differ only in the middle, which the word hash ignores.
    word = "aaaaaaaaXbbbbbbbb"
    colliding_word = "aaaaaaaaYbbbbbbbb"
    items = [
        (10, " ".join(item_words)),
        (9, window_text),
        (9, window_text),
        (None, "Lone-word"),
        (3, word),
    ]
    docs = [
        (1, window_text.upper().replace(" ", "_,\n")),
        (2, " ".join(item_words[:12])),
        (3, f"{window_text} {'pad ' * 247}"),
        (4, f"{window_text} {'pad ' * 248}"),
        (5, "x " * 300_000 + " ".join(item_words)),
        (6, f"lone word {word}"),
        (6, f"lone word {word}"),
        (6, colliding_word),
        (None, window_text),
        (8, None),
        (9, ""),
    ]
    expected = assert_matches_brute_force(spark, docs, [*items, (1, None), (2, "?!")])
    assert [row[2] for row in expected] == [13, 0, 13, 13, 20, 3, 3, 0, 13, 0, 0]
    assert [row[4] for row in expected[2:4]] == [True, False]


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "some words")])
    assert_matches_brute_force(spark, [(1, "some words")], [])


def test_query_matches_brute_force(spark, medium):
    docs = [(row["doc_id"], row["text"]) for row in read_records(medium, "documents")]
    items = [(row["item_id"], row["text"]) for row in read_records(medium, "benchmark")]
    expected = [
        (
            *leading_fields,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for *leading_fields, item_ids, is_contaminated in brute_force.contamination(
            docs, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.decontamination(spark, medium), expected)
