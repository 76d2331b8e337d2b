"""Test each query against its reference SQL, if it has one, and run all queries on empty tables."""

import pytest

from dealtally.cli import discover_queries
from dealtally.definitions import get_definition_names
from dealtally.sources.layouts import FEEDS
from tests.support import assert_same_rows, run_sql

QUERIES = discover_queries()
EMPTY_INPUT_ROW_COUNTS = {
    "bookings_control_totals": 6,
    "feed_column_profile": 40,
    "project_quarter_end": 20,
}


def assert_matches_reference_sql(result, data, name):
    expected_columns, expected_rows = run_sql(data, f"SELECT * FROM {name}")
    assert expected_rows
    assert result.columns == expected_columns
    assert_same_rows(result, expected_rows)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_cleaned_feed_matches_reference_sql(data, feed):
    assert_matches_reference_sql(data.cleaned(feed), data, f"clean_{feed.name}")


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & get_definition_names()))
def test_query_matches_reference_sql(data, name):
    assert_matches_reference_sql(QUERIES[name](data.spark, data.path), data, name)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(empty, name):
    assert len(
        QUERIES[name](empty.spark, empty.path).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
