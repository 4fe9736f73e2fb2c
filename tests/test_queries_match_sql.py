"""Tests that each query with reference SQL matches the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyrail.plans import expected_sql
from tallyrail.plans.catalog import QUERIES
from tests.helpers import assert_matches_sql

# Session settings per dataset fixture. The edge-case dataset exercises the large-data code paths.
TABLE_SETS = {
    "sample_dir": {},
    "odd_dir": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    },
    "empty_dir": {},
}


def compare(spark, settings, query, data_dir):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    assert_matches_sql(query(session, data_dir), expected_sql(query), data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    futures, pool = {}, ThreadPoolExecutor(4)
    for case in cases:
        name, tables = case["name"], case["tables"]
        arguments = (TABLE_SETS[tables], QUERIES[name], request.getfixturevalue(tables))
        futures[name, tables] = pool.submit(compare, spark, *arguments)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if expected_sql(query)]
)
@pytest.mark.parametrize("tables", TABLE_SETS)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
