"""Tests that winnowing-based line deduplication exactly matches a brute-force search."""

from random import Random

import pytest

from playtally.llm.line_dedup import dedup_lines
from playtally.llm.queries import line_dedup
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, words
from tests.support import assert_rows_equal


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 12), (5, 1000)])
def test_matches_brute_force(spark, min_lines, min_words):
    rng = Random(min_lines)
    line_pool = [" ".join(words(rng, size)) for size in (1, 2, 3, 5, 8, 12)] + [
        "",
        " \r",
    ]
    texts = (
        "\n".join(rng.choices(line_pool, k=rng.randint(0, 25))) for _ in range(150)
    )
    docs = list(enumerate(texts))
    deduped_df = dedup_lines(make_documents_df(spark, docs), min_lines, min_words)
    expected = brute_force.remove_repeated_spans(docs, min_lines, min_words)
    assert expected != dict(docs)
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected.items())


def test_handles_edge_case_rows(spark):
    passage = " ".join(f"w{n}" for n in range(50))
    short_passage = passage.rpartition(" ")[0]
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    docs = [
        (None, "a\nb\nc"),
        (1, "top\n a \n\nb\r\nc\nend"),
        (2, None),
        (3, ""),
        (4, f"{passage}\nfour\n{short_passage}"),
        (4, f"{passage}\nfour\n{short_passage}"),
        (5, f"{short_passage}\nfive\n{passage}"),
        (6, "x\nx\nx\nx\nx"),
        (7, long_text),
        (8, f"{long_text}\nown"),
    ]
    expected = [
        (None, "a\nb\nc", 3, 0, []),
        (1, "top\nend", 6, 4, [(1, 4)]),
        (2, None, 0, 0, []),
        (3, "", 0, 0, []),
        (*docs[4], 3, 0, []),
        (*docs[4], 3, 0, []),
        (5, f"{short_passage}\nfive", 3, 1, [(2, 2)]),
        (6, "x", 5, 4, [(1, 4)]),
        (7, long_text, 30_000, 0, []),
        (8, "own", 30_001, 30_000, [(0, 29_999)]),
    ]
    assert_rows_equal(dedup_lines(make_documents_df(spark, docs)).collect(), expected)


def test_keeps_duplicate_short_line_only_in_first_document(spark, tmp_path):
    docs = [(None, "a\nfooter"), (1, " footer \n\nb"), (2, "a\nfooter"), (3, None)]
    docs += [(4, "c\nd\nc")] * 2
    make_documents_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    deduped_df = line_dedup(spark, str(tmp_path))
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [docs[0], (1, "\nb"), (2, ""), *docs[3:]]
    )


def test_short_lines_are_counted_once_per_document(spark):
    docs = [
        (1, "two\nthree\ntwo"),
        (2, "two\nb\nthree"),
        (2, "two\nb\nthree"),
        (3, "three"),
    ]
    deduped_df = dedup_lines(make_documents_df(spark, docs), min_documents=3)
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [docs[0], (2, "two\nb"), (2, "two\nb"), (3, "")],
    )


def test_empty_table(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
