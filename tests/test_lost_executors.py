"""Jobs give the same result when executors lose their shuffle output and cached data between steps."""

import pytest

from ledgerflow.catalog import named_queries, sql_definition
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_matches_sql
from tests.rows import write_tables


@pytest.mark.parametrize(
    "name",
    ["cleanse_transactions", "assign_surrogate_ids", "refund_matching", "trace_funds"],
)
def test_result_matches_sql_after_executor_loss(
    spark, tmp_path, hot_keys, losses, name
):
    query = named_queries()[name]
    data_dir = write_tables(tmp_path, generate_edge_case_tables(seed=6))
    assert_matches_sql(query(spark, data_dir), sql_definition(query), data_dir)
    assert losses
