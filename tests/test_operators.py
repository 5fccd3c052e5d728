"""Tests for the generic operators against brute-force implementations on random data."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repcadence.functions.periods import MONTH, DateRange, month_start
from repcadence.operators.asof import asof_join
from repcadence.operators.conform import (
    SchemaMismatchError,
    validate_schema,
    conform_to_schema,
)
from repcadence.operators.graphs import find_ancestors, connected_components
from repcadence.operators.joins import lookup_join
from repcadence.operators.ranking import (
    latest_per_key,
    top_n_per_group,
    with_preceding_row_count,
)
from repcadence.operators.timeseries import densify, build_panel
from repcadence.schemas import GOALS, TrailingComparison
from repcadence.session import create_local_df
from tests.comparing import assert_dataframes_equal, to_sorted_tuples

MONTHS = [month_start(date(2024, 11, 1), n) for n in range(7)]
SEVEN_MONTHS = DateRange(date(2024, 11, 20), date(2025, 5, 3))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from(MONTHS)),
        st.decimals(-1000, 1000, places=2),
    )
)
def test_densify_fills_gaps_and_computes_trailing_sums(spark, cells):
    rows = [(*cell, amount) for cell, amount in cells.items()]
    sparse_df = create_local_df(
        spark, rows, "id int, month_start_date date, amount decimal(18,2)"
    )
    window_sizes = (1, 3, 12)
    comparisons = [TrailingComparison(f"last{n}", "amount", n) for n in window_sizes]

    def sum_amounts(key, months):
        return sum((cells.get((key, month), 0) for month in months), Decimal(0))

    expected = [
        (
            key,
            month,
            sum_amounts(key, [month]),
            *(sum_amounts(key, MONTHS[:i][-n:]) for n in window_sizes),
        )
        for key in {key for key, _ in cells}
        for i, month in enumerate(MONTHS)
    ]
    actual = to_sorted_tuples(
        densify(sparse_df, ["id"], MONTH, SEVEN_MONTHS, comparisons)
    )
    assert len(actual) == len(expected) and set(actual) == set(expected)


def test_panel_keeps_inactive_members_and_drops_unmatched_keys(spark):
    members_df = create_local_df(
        spark, [(1, "busy"), (2, "idle")], "id int, label string"
    )
    rows = [(1, MONTHS[2], 5), (3, MONTHS[2], 9)]
    sparse_df = create_local_df(spark, rows, "id int, month_start_date date, n long")
    panel_df = build_panel(members_df, sparse_df, "id", MONTH, SEVEN_MONTHS)
    totals_df = panel_df.groupBy("label").agg(
        F.count("n").alias("rows"), F.sum("n").alias("total")
    )
    assert to_sorted_tuples(totals_df) == [("busy", 7, 5), ("idle", 7, 0)]


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (50% key 0, 10% null keys) and a lookup table missing some keys."""
    skewed_df = spark.range(400).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 10, 9)) AS key"
    )
    bounds = [(0, 10), (0, 300), (1, 0), (None, 0), (8, 0)]
    lookup_df = create_local_df(spark, bounds, "key long, low long")
    return skewed_df, lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_matches_plain_join(skewed, at_scale, how, null_safe):
    skewed_df, lookup_df = skewed
    condition = F.col("id") >= F.col("low")
    keys_match = (
        skewed_df.key.eqNullSafe(lookup_df.key)
        if null_safe
        else skewed_df.key == lookup_df.key
    )
    salted_df = lookup_join(
        skewed_df, lookup_df, ["key"], ["id"], how, condition, null_safe=null_safe
    )
    assert_dataframes_equal(
        salted_df,
        skewed_df.join(lookup_df, keys_match & condition, how).drop(lookup_df.key),
    )


def test_hot_key_is_distributed_across_all_partitions(skewed, at_scale):
    joined_df = lookup_join(*skewed, ["key"], ["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in joined_df.collect() if row.key == 0}) == 8


def test_small_lookup_uses_broadcast_join(skewed):
    plan = (
        lookup_join(*skewed, ["key"], ["id"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("within_days", [0, 7, 200])
def test_asof_join_finds_latest_event_within_lookback(spark, at_scale, within_days):
    rng = random.Random(within_days)

    def sample_key_and_day():
        day = date(1969, 9, 1) + timedelta(rng.randrange(300))
        return rng.choice([1, 1, 1, 2, None]), rng.choice([day] * 20 + [None])

    events = {sample_key_and_day() for _ in range(60)}
    rows = [(n, *sample_key_and_day()) for n in range(300)]

    def find_latest_event_day(key, day):
        candidates = [
            event_day
            for k, event_day in events
            if k == key and None not in (key, day, event_day)
        ]
        return max(
            (
                event_day
                for event_day in candidates
                if 0 <= (day - event_day).days <= within_days
            ),
            default=None,
        )

    joined_df = asof_join(
        create_local_df(spark, rows, "id int, key int, day date"),
        create_local_df(spark, events, "key int, event_day date"),
        ["key"],
        "day",
        "event_day",
        within_days,
        spread_by=["id"],
    )
    assert to_sorted_tuples(joined_df) == [
        (n, key, day, find_latest_event_day(key, day)) for n, key, day in rows
    ]


def test_counts_preceding_rows_across_partitions(spark, at_scale):
    rng = random.Random(3)
    groups = [1, 1, 1, 2, None]
    rows = [
        (n, rng.choice(groups), rng.randrange(4), rng.randrange(3)) for n in range(200)
    ]
    df = create_local_df(spark, rows, "id int, team int, score int, weight int")
    counts_df = with_preceding_row_count(
        df, ["team"], [F.desc("score"), "id"], "weight"
    )

    def compute_expected(n, team, score):
        team_rows = [row for row in rows if row[1] == team]
        preceding_weight = sum(
            row[3] for row in team_rows if (-row[2], row[0]) < (-score, n)
        )
        return n, preceding_weight, sum(row[3] for row in team_rows)

    assert to_sorted_tuples(counts_df, "id", "rows_ahead", "group_rows") == [
        compute_expected(*row[:3]) for row in rows
    ]


def test_latest_per_key_preserves_nulls(spark):
    versions = [(1, 1, "old"), (1, 2, None), (2, 1, "only")]
    df = create_local_df(spark, versions, "id int, at int, v string")
    assert to_sorted_tuples(latest_per_key(df, ["id"], "at")) == [
        (1, 2, None),
        (2, 1, "only"),
    ]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(20).selectExpr("id", "id % 2 AS team")
    top_df = top_n_per_group(df, ["team"], [F.desc("id")], 2, "place")
    assert to_sorted_tuples(top_df) == [(16, 0, 2), (17, 1, 2), (18, 0, 1), (19, 1, 1)]
    assert "2, Partial" in top_df._jdf.queryExecution().executedPlan().toString()


def test_find_ancestors_handles_deep_chains_cycles_and_unknown_parents(spark):
    parents = {n: n + 1 for n in range(40)}
    parents |= {40: None, 50: 51, 51: 52, 52: 50, 53: 50, 60: 99, 70: 70}

    def get_expected_ancestors(node):
        seen = []
        while node in parents and node not in seen:
            seen.append(node)
            node = parents[node]
        return seen

    ancestors_df = find_ancestors(
        create_local_df(spark, parents.items(), "id long, parent long"), "id", "parent"
    )
    assert to_sorted_tuples(ancestors_df) == sorted(
        (node, ancestor)
        for node in parents
        for ancestor in get_expected_ancestors(node)
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(n, -1) for n in range(1000, 1100)] * 2
    edges_df = create_local_df(
        spark, [*chain, *star, (7000, 7000), (8000, 8001)], "a long, b long"
    )
    components_df = (
        connected_components(edges_df).groupBy("component").agg(F.collect_list("node"))
    )
    assert sorted(sorted(nodes) for _, nodes in components_df.collect()) == [
        [-1, *range(1000, 1100)],
        list(range(301)),
        [8000, 8001],
    ]


def test_validate_schema_allows_lossless_casts_and_reports_all_mismatches(spark):
    narrower_ddl = (
        "goal_amount decimal(9,1), rep_id int, month_start_date date, note string"
    )
    validate_schema(StructType.fromDDL(narrower_ddl), GOALS)
    with pytest.raises(
        SchemaMismatchError, match="month_start_date is missing; goal_amount is double"
    ):
        validate_schema(StructType.fromDDL("rep_id long, goal_amount double"), GOALS)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conform_fails_on_overflow(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    exprs = "id AS rep_id", "NULL AS month_start_date", "id + 1e10bd AS goal_amount"
    df = spark.range(1).selectExpr(*exprs)
    with pytest.raises(Exception, match="fact_rep_goals.goal_amount does not fit"):
        conform_to_schema(df, GOALS).collect()
