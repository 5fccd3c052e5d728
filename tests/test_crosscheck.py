"""Tests that every query with a reference SQL implementation matches its results."""

from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from repcadence.catalogue import QUERIES
from repcadence.crosscheck import load_crosscheck_sql
from repcadence.reports.kpis import KPI_REPORTS
from tests.comparing import assert_matches_sql, run_checks_concurrently

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_crosscheck_sql(query)
]
ORDERED_QUERIES = {report.__name__ for report in KPI_REPORTS}
# Queries that use a different plan when their inputs are too large to broadcast.
SIZE_DEPENDENT_QUERIES = [
    "full_refresh",
    "event_consistency_audit",
    "drill_through_rows",
    "coaching_list",
    "rep_peer_ranking",
    "booking_quote_attribution",
    "entitled_scorecards",
    "departed_rep_accounts",
    "account_teams",
    "entitled_rows",
    "open_quote_outlook",
    "quote_velocity",
    "rep_month_tiers",
    "margin_leakage",
    "entitled_reports",
]


def assert_no_slow_operators(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan


def check(name, tables):
    query = QUERIES[name]
    result = query(tables.spark, tables.folder)
    assert_matches_sql(
        result,
        load_crosscheck_sql(query),
        tables.folder,
        ordered=name in ORDERED_QUERIES,
    )
    assert_no_slow_operators(result)


@pytest.fixture(scope="module")
def on_generated(request, generated):
    """Run the checks and also inspect each write's plan, since a materialised result's plan is just a scan."""
    original_write = DataFrameWriter.parquet

    def write_with_plan_check(writer, *args, **kwargs):
        assert_no_slow_operators(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        return run_checks_concurrently(request, partial(check, tables=generated))


@pytest.fixture(scope="module")
def on_awkward(request, awkward):
    return run_checks_concurrently(request, partial(check, tables=awkward))


@pytest.fixture(scope="module")
def on_empty(request, empty):
    return run_checks_concurrently(request, partial(check, tables=empty))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_generated_tables(name, on_generated):
    on_generated[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(name, on_awkward):
    on_awkward[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(name, on_empty):
    on_empty[name].result()
