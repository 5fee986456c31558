"""Test that every query with a SQL definition returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerflow.catalog import named_queries, sql_definition
from ledgerflow.operators.skew import HOT_KEY_SETTING
from ledgerflow.scratch import scratch_scope
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_matches_sql
from tests.rows import write_tables

QUERIES_WITH_SQL = [
    query for query in named_queries().values() if sql_definition(query)
]
QUERIES_WITHOUT_SQL = [
    query for query in named_queries().values() if not sql_definition(query)
]


def compare(spark, query, data_dir):
    with scratch_scope():
        assert_matches_sql(query(spark, data_dir), sql_definition(query), data_dir)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, data_root, tmp_path_factory):
    """Run the selected comparisons on one dataset concurrently, since each one leaves most cores idle.

    The edge-case ("awkward") dataset exercises the large-data code paths: hot key handling and non-broadcast joins.
    """
    dataset = request.param
    session = spark.newSession()
    if dataset == "sample":
        data_dir = str(data_root / "sf0.001")
    else:
        data_dir = write_tables(
            tmp_path_factory.mktemp(dataset),
            generate_edge_case_tables(seed=1) if dataset == "awkward" else {},
        )
    if dataset == "awkward":
        session.conf.set(HOT_KEY_SETTING, 12)
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    queries = [
        params["query"]
        for params in selected_params
        if params["comparisons"] == dataset
    ]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(compare, session, query, data_dir) for query in queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(comparisons, query):
    comparisons[query].result()


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path, {})).collect() == []
