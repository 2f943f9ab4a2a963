"""Compare each named query with its plain SQL equivalent on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketloom.cli.named_queries import QUERIES
from marketloom.clickstream.privacy import MASK_SECRET_ENV_VAR
from marketloom.plain_sql import plain_sql
from marketloom.warehouse.facts import FACT_TABLES
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if plain_sql(query)]
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def uses_catalog(name: str) -> bool:
    return QUERIES[name].__module__ == "marketloom.plans.queries" or name in FACT_TABLES


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Yield futures for each selected case's plan and rows. Cases run concurrently unless they share catalog names."""

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return (
            result_df._jdf.queryExecution().executedPlan().toString(),
            result_df.toArrow(),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pools = {True: ThreadPoolExecutor(1), False: ThreadPoolExecutor(3)}
    futures = {}
    for case in cases:
        name, data = case["name"], case["data"]
        futures[name, data] = pools[uses_catalog(name)].submit(
            run_query, name, request.getfixturevalue(data)
        )
    yield futures
    for pool in pools.values():
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_plain_sql(outcomes, request, name, data):
    plan, arrow_table = outcomes[name, data].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert arrow_table.num_rows or data == "empty_data"
    assert_matches_sql(arrow_table, QUERIES[name], request.getfixturevalue(data))


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - {*QUERIES_WITH_SQL, "column_profile"})
)
def test_estimates_and_models_return_no_rows_for_empty_input(
    spark, empty_data, monkeypatch, name
):
    # Dummy secret for testing only.
    monkeypatch.setenv(MASK_SECRET_ENV_VAR, "not-a-real-secret")
    assert QUERIES[name](spark, empty_data).collect() == []
