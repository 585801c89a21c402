"""Test that scanning flat token files recovers each document's offset and length."""

from itertools import accumulate

import numpy as np
import pytest

from playtally.llm.token_counts import count_tokens, list_token_files
from tests.llm.corpus import make_documents_df
from tests.support import assert_rows_equal

FILES_SCHEMA = "path string, length long"


def write(path, lengths, separator, dtype, tail=0):
    """Write documents of the given lengths plus an unterminated tail; return the expected rows."""
    token_ids = [
        token for length in lengths for token in [7] * length + [separator]
    ] + [7] * tail
    path.write_bytes(np.array(token_ids, dtype).tobytes())
    sizes = [*lengths, tail] if tail else lengths
    offsets = accumulate((size + 1 for size in sizes), initial=0)
    return [
        (path.name, doc_index, offset, size, doc_index < len(lengths))
        for doc_index, (size, offset) in enumerate(zip(sizes, offsets, strict=False))
    ]


def collect_with_file_names(counts_df):
    return [(row.path.rpartition("/")[2], *row[1:]) for row in counts_df.collect()]


@pytest.mark.parametrize(
    ("dtype", "separator", "block"), [("<u2", 0, 4), (">u4", 70_000, 1000)]
)
def test_counts_documents_spanning_multiple_blocks(
    spark, tmp_path, dtype, separator, block
):
    lengths = [
        0,
        3,
        0,
        0,
        4,
        5_000,
        1,
        *np.random.default_rng(1).integers(0, 12, 300).tolist(),
    ]
    expected = write(tmp_path / "a b%20.bin", lengths, separator, dtype)
    expected += write(tmp_path / "cut.bin", [2], separator, dtype, tail=9)
    expected += write(tmp_path / "endless.bin", [], separator, dtype, tail=8)
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), separator, dtype, block
    )
    assert_rows_equal(collect_with_file_names(counts_df), expected)


def test_handles_edge_case_rows(spark, tmp_path):
    path = tmp_path / "odd.bin"
    expected = write(path, [1, 2], 9, "<u2")
    path.write_bytes(path.read_bytes() + b"\x09")
    files = [
        (str(path), 11),
        (str(path), 11),
        (None, 4),
        ("/absent", None),
        ("/empty", 0),
    ]
    assert_rows_equal(
        collect_with_file_names(
            count_tokens(make_documents_df(spark, files, FILES_SCHEMA), 9)
        ),
        expected,
    )


def test_no_files(spark):
    assert count_tokens(make_documents_df(spark, [], FILES_SCHEMA), 0).collect() == []
