"""Tests that large jobs shuffle once into fixed-size partitions without changing results."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from repcadence.functions.periods import MONTH, DateRange
from repcadence.model import StoredModel
from repcadence.operators import slicing
from repcadence.operators.constraints import duplicate_keys
from repcadence.operators.joins import (
    null_safe_join,
    apply_bloom_filter,
    bloom_filter_join,
)
from repcadence.operators.slicing import PARTITION_ID_COLUMN, estimate_partition_count
from repcadence.plans import refresh as jobs
from repcadence.plans.dense import aggregate_by_period
from repcadence.plans.publishing import publish_star_schema
from repcadence.plans.rep_months import REP_MONTH_STATUS
from repcadence.plans.tiering import finished_months
from repcadence.reports import entitlement
from repcadence.schemas import (
    BOOKED_LINES,
    DAILY_FACT,
    MONTHLY_FACT,
    QUOTES,
)
from repcadence.settings import Settings
from repcadence.streaming.facts import maintain_facts
from repcadence.streaming.runtime import read_landing_stream
from tests.comparing import assert_dataframes_equal

WEEKLY_FACT = Settings().weekly_layout.table
THROUGH_FEBRUARY_SETTINGS = Settings(DateRange.parse("2025-01-01..2026-02-28"))
END_OF_MARCH = date(2026, 3, 31)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan):
    return plan.count("- Exchange ")


def assert_no_shuffle_after_gap_fill(plan):
    plan_after_gap_fill, _ = plan.split("explode(sequence(_since")
    assert (
        not count_shuffles(plan_after_gap_fill)
        and PARTITION_ID_COLUMN in plan_after_gap_fill
    )


@pytest.fixture
def last_write(monkeypatch):
    """Return a function that looks up the executed plan of a table's latest write."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans[path.split("/")[-3]] = get_executed_plan(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return lambda table: plans[table.name]


def test_partition_count_scales_linearly_with_input_size(spark):
    assert [
        estimate_partition_count(spark, gigabytes << 30) for gigabytes in (2, 12)
    ] == [256, 1536]
    assert [
        estimate_partition_count(spark, 0),
        estimate_partition_count(spark, 1 << 30, growth=4),
    ] == [1, 512]


@pytest.mark.parametrize("words", [1, 1000], ids=["full sieve", "roomy sieve"])
@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_bloom_filter_join_matches_null_safe_join(
    spark, at_scale, monkeypatch, how, words
):
    monkeypatch.setattr("repcadence.operators.joins.MOST_SIEVE_WORDS", words)
    df = spark.range(5000).selectExpr(
        "nullif(id % 2000, 7) AS a", "nullif(id % 2, 1) AS b", "id"
    )
    keys_df = spark.range(300).selectExpr(
        "int(nullif(id, 7)) AS a", "nullif(id % 2, 1) AS b"
    )
    assert_dataframes_equal(
        bloom_filter_join(df, keys_df, how),
        null_safe_join(df, keys_df, ["a", "b"], how),
    )


def test_bloom_filter_has_low_false_positive_rate(spark, at_scale):
    assert (
        1000
        <= apply_bloom_filter(spark.range(100_000), spark.range(1000)).count()
        < 10_000
    )


def stream_in_overlapping_batches(sources, warehouse, landing_dir, fact):
    for step in (2, 1):
        streams = []
        for spec in (QUOTES, BOOKED_LINES):
            batch_df = sources.delivered(spec).where(F.col(spec.key[0]) % step == 0)
            batch_df.write.parquet(f"{landing_dir}/{spec.name}", mode="append")
            streams.append(
                read_landing_stream(sources.spark, f"{landing_dir}/{spec.name}", spec)
            )
        maintain_facts(*streams, sources, warehouse, facts=[fact]).awaitTermination()


def test_tier_labels_are_joined_after_sort(rebuilt, at_scale):
    calendar = Settings().calendar
    totals_df = aggregate_by_period(rebuilt.delivered(DAILY_FACT), MONTH, calendar)
    monthly_df = finished_months(
        totals_df, rebuilt.delivered(REP_MONTH_STATUS), calendar
    )
    _, plan_below_sort = get_executed_plan(monthly_df).split("Sort ", maxsplit=1)
    assert "budget_tier" not in plan_below_sort.split("LocalTableScan [outcome")[0]
    assert_dataframes_equal(
        monthly_df.select(*MONTHLY_FACT.columns), rebuilt.delivered(MONTHLY_FACT)
    )


def test_publish_star_schema_repartitions_each_fact_once(
    awkward, rebuilt, warehouse, last_write
):
    publish_star_schema(rebuilt, warehouse, awkward)
    for fact in (DAILY_FACT, MONTHLY_FACT):
        assert count_shuffles(
            last_write(fact)
        ) == 1 and PARTITION_ID_COLUMN in last_write(fact)
    assert_dataframes_equal(
        warehouse.delivered(MONTHLY_FACT), rebuilt.delivered(MONTHLY_FACT)
    )


def test_per_login_aggregation_partition_count_scales_with_input_size(
    awkward, rebuilt, monkeypatch
):
    def count_quotes_per_rep():
        entitled_model = entitlement.EntitledModel(StoredModel(rebuilt, awkward))
        return entitled_model.monthly(["rep_id"], ["issued_quote_count"])

    expected_df = count_quotes_per_rep()
    monkeypatch.setattr(slicing, "BYTES_PER_SLICE", 1)
    monkeypatch.setattr(slicing, "MOST_SLICES", 40)
    actual_df = count_quotes_per_rep()
    assert actual_df.rdd.getNumPartitions() == 40
    assert actual_df.columns == [
        "login_name",
        "rep_id",
        "month_start_date",
        "issued_quote_count",
    ]
    assert_dataframes_equal(actual_df, expected_df)


def test_login_rep_pairs_are_not_broadcast_above_threshold(
    awkward, rebuilt, monkeypatch
):
    entitled_model = entitlement.EntitledModel(StoredModel(rebuilt, awkward))
    expected_df = entitled_model.budget_tiers()
    monkeypatch.setattr(entitlement, "MOST_BROADCAST_PAIRS", 0)
    actual_df = entitled_model.budget_tiers()
    assert "SortMergeJoin" in get_executed_plan(
        actual_df
    ) and "SortMergeJoin" not in get_executed_plan(expected_df)
    assert_dataframes_equal(actual_df, expected_df)
