"""Tests that the scheduled refresh is idempotent, resumable and configurable."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from repcadence.functions.periods import DateRange
from repcadence.operators.conform import SchemaMismatchError
from repcadence.plans import refresh as jobs
from repcadence.schemas import (
    DAILY_FACT,
    BOOKED_LINES_WITH_ENTRY_TIMES,
    MONTHLY_FACT,
    QUOTES,
    ROSTER,
    SOURCE_TABLES,
    UNTIERED_MONTHLY_FACT,
)
from repcadence.settings import Settings
from repcadence.sources.tables import FrameTables
from repcadence.sources.warehouse import StoredTable
from tests.comparing import assert_dataframes_equal, to_sorted_tuples

SPRING_SETTINGS = Settings(DateRange.parse("2025-03-15..2025-05-10"))


def with_transformed_table(tables, table, transform):
    dfs = {spec.name: tables.delivered(spec) for spec in SOURCE_TABLES}
    return FrameTables(tables.spark, dfs | {table.name: transform(dfs[table.name])})


def test_refresh_is_independent_of_input_order_and_existing_data(
    worked_example, awkward, warehouse, rebuilt
):
    jobs.refresh(
        worked_example, warehouse, Settings(DateRange.parse("2024-12-01..2026-06-30"))
    )
    shuffled_tables = with_transformed_table(
        awkward, QUOTES, lambda df: df.repartition(5).sortWithinPartitions("rep_id")
    )
    jobs.refresh(shuffled_tables, warehouse)
    for fact in (DAILY_FACT, MONTHLY_FACT):
        assert_dataframes_equal(warehouse.delivered(fact), rebuilt.delivered(fact))


def test_failed_run_leaves_monthly_fact_unchanged_and_resumes_after_daily_stage(
    worked_example, warehouse, monkeypatch
):
    def simulate_failure(*_):
        raise ConnectionError("executors lost")

    first_result = to_sorted_tuples(
        jobs.refresh(worked_example, warehouse, SPRING_SETTINGS)
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(jobs, "finished_months", simulate_failure)
        jobs.refresh(worked_example, warehouse, run_id="tonight")
    assert to_sorted_tuples(warehouse.delivered(MONTHLY_FACT)) == first_result

    daily_version = warehouse.table(DAILY_FACT).version()
    assert jobs.refresh(worked_example, warehouse, run_id="tonight").count() == 105
    assert warehouse.table(DAILY_FACT).version() == daily_version


def test_calendar_can_start_and_end_mid_month(worked_example, warehouse):
    monthly_df = jobs.refresh_monthly(
        worked_example, warehouse, SPRING_SETTINGS, from_daily=False
    )
    assert to_sorted_tuples(
        monthly_df, "rep_id", "month_start_date", "booked_sales_dollars"
    ) == [
        (3, date(2025, 3, 1), 0),
        (3, date(2025, 4, 1), 8000),
        (3, date(2025, 5, 1), 0),
    ]


def test_refresh_rejects_schema_mismatch_before_writing(worked_example, warehouse):
    invalid_tables = with_transformed_table(
        worked_example, QUOTES, lambda df: df.withColumn("quote_amount", F.lit(1.5))
    )
    with pytest.raises(SchemaMismatchError, match="quote_amount"):
        jobs.refresh(invalid_tables, warehouse)
    assert not warehouse.table(DAILY_FACT).exists()


def test_refresh_fails_on_decimal_overflow(tables_of, warehouse):
    lines = "\n".join(f"{n},1,1,1,1,1,2025-01-02,9999999999.99" for n in range(101))
    with pytest.raises(Exception, match="booked_sales_dollars does not fit"):
        jobs.refresh_daily(tables_of({BOOKED_LINES_WITH_ENTRY_TIMES: lines}), warehouse)


def test_refresh_tiers_applies_roster_change_without_changing_metrics(
    worked_example, warehouse
):
    before_df = jobs.refresh(worked_example, warehouse)
    assert_dataframes_equal(jobs.refresh_tiers(worked_example, warehouse), before_df)

    termination_date = F.when(F.col("rep_id") == 1, date(2026, 2, 28))
    updated_tables = with_transformed_table(
        worked_example,
        ROSTER,
        lambda df: df.withColumn("termination_date", termination_date),
    )
    after_df = jobs.refresh_tiers(updated_tables, warehouse)
    suppressed_df = after_df.where("termination_repress = 1")[
        "rep_id", "month_start_date", "budget_tier"
    ]
    assert to_sorted_tuples(suppressed_df) == [(1, date(2026, 3, 1), None)]
    assert after_df.where("rep_id = 2 AND budget_tier IS NULL").isEmpty()
    untiered_cols = list(UNTIERED_MONTHLY_FACT.columns)
    assert_dataframes_equal(after_df[untiered_cols], before_df[untiered_cols])


def test_weekly_refresh_uses_configured_week_start_and_trailing_windows(
    tables_of, warehouse
):
    weekend_lines = "1,1,1,1,1,1,2025-01-04,10.00\n2,1,1,1,1,1,2025-01-05,1.00"
    settings = Settings(
        DateRange.parse("2025-01-01..2025-01-31"), "sunday", trailing_weeks=(2, 3)
    )
    jobs.refresh_daily(
        tables_of({BOOKED_LINES_WITH_ENTRY_TIMES: weekend_lines}), warehouse
    )
    suffixes = "", "_prior_week", "_last2weeks", "_last3weeks"
    metric_cols = [f"booked_sales_dollars{suffix}" for suffix in suffixes]
    assert to_sorted_tuples(
        jobs.refresh_weekly(warehouse, settings), "week_start_date", *metric_cols
    ) == [
        (date(2024, 12, 29), 10, 0, 0, 0),
        (date(2025, 1, 5), 1, 10, 10, 10),
        (date(2025, 1, 12), 0, 1, 11, 11),
        (date(2025, 1, 19), 0, 0, 1, 11),
        (date(2025, 1, 26), 0, 0, 0, 1),
    ]


@pytest.mark.parametrize("size", ["small", "large"])
def test_dense_rows_are_built_once_and_not_shuffled_before_write(
    request, size, worked_example, warehouse, monkeypatch
):
    plans, original_replace = {}, StoredTable.replace

    def capture_plan_and_replace(table, rows, marks):
        plans[table.spec] = rows._jdf.queryExecution().executedPlan().toString()
        original_replace(table, rows, marks)

    if size == "large":
        request.getfixturevalue("at_scale")
    monkeypatch.setattr(StoredTable, "replace", capture_plan_and_replace)
    jobs.refresh(worked_example, warehouse)
    downstream_plan, *densify_subplans = plans[MONTHLY_FACT].split(
        "explode(sequence(_since"
    )
    assert len(densify_subplans) == 1 and "Exchange" not in downstream_plan
