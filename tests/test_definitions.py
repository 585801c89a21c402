"""Test that every query with a SQL definition returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playtally.definitions import get_snapshot_queries, get_sql_definition
from tests.support import assert_matches_sql

QUERIES = get_snapshot_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]

# Queries that eagerly collect aggregates or fit models while building their DataFrame.
EAGER_QUERIES = [
    name for name, query in QUERIES.items() if ".models." in query.__module__
] + [
    "also_watched",
    "channel_monthly_statements",
    "client_erasure",
    "content_flow_rank",
    "frequent_show_bundles",
    "log_archive",
    "playback_rerun_repair",
    "viewer_acquisition",
]


def check(spark, name, folder):
    assert_matches_sql(
        QUERIES[name](spark, folder), get_sql_definition(QUERIES[name]), folder
    )


@pytest.fixture(scope="module")
def checks(request, spark, awkward):
    """Yield a future per selected check. They run concurrently, as one leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if "checks" in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check, spark, name, awkward) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition_on_edge_case_rows(checks, name):
    checks[name].result()


def test_daily_playbacks_match_sql_definition_on_large_snapshot(spark, large):
    check(spark, "daily_playbacks", large)


def test_empty_tables_return_empty_results(spark, empty):
    with ThreadPoolExecutor(4) as pool:
        row_counts = pool.map(
            lambda name: (name, QUERIES[name](spark, empty).count()), EAGER_QUERIES
        )
    assert dict(row_counts) == dict.fromkeys(EAGER_QUERIES, 0)
