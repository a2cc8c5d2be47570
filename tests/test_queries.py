"""Check that every query with a reference SQL statement returns exactly the same rows."""

import pytest

from tests.comparison import (
    LARGE_DATA_CONF,
    compare_queries_concurrently,
    iter_queries_with_sql,
)

SQL_BY_QUERY = dict(iter_queries_with_sql())


@pytest.fixture(
    scope="module", params=["sample tables", "awkward rows without broadcasts"]
)
def checks(request, spark, data_root, awkward_dir):
    if request.param == "sample tables":
        return compare_queries_concurrently(request, spark, str(data_root / "sf0.001"))
    session = spark.newSession()
    for key, value in {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "3"}.items():
        session.conf.set(key, value)
    return compare_queries_concurrently(request, session, awkward_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(checks, query):
    checks[query].result()
