"""Approximate counts and quantiles stay within their error bounds relative to the exact values."""

import pytest

from repcadence.reports import queries
from tests.comparing import fetch_sql_rows


@pytest.fixture(params=["awkward", "empty", "largest"])
def folder(request, data_root):
    if request.param == "largest":
        return f"{data_root}/sf0.1"
    return request.getfixturevalue(request.param).folder


def assert_near_quantile(estimate, values, probability):
    assert estimate in values
    assert sum(value <= estimate for value in values) >= (probability - 0.005) * len(
        values
    )
    assert sum(value < estimate for value in values) <= (probability + 0.005) * len(
        values
    )


def index_by_key(rows, key_length):
    rows = [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]
    rows_by_key = {row[:key_length]: row[key_length:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_customer_reach(spark, folder):
    sql = """
        WITH contacts AS (
            SELECT *, unnest(['month', 'quarter', 'all']) AS grain,
                   unnest([month_start_date, quarter_start_date, DATE '2025-01-01']) AS period_start
            FROM calendar_events WHERE kind <> 'acceptance' AND customer_id IS NOT NULL
        )
        SELECT if(grouping(home_branch_id) = 0, 'branch', 'company'), home_branch_id, grain,
               period_start, count(DISTINCT customer_id) FILTER (kind = 'issue'),
               count(DISTINCT customer_id) FILTER (kind = 'booking'), count(DISTINCT customer_id)
        FROM contacts GROUP BY grain, period_start, ROLLUP (home_branch_id)
    """
    exact = index_by_key(fetch_sql_rows(sql, folder), 4)
    estimated = index_by_key(queries.approx_customer_reach(spark, folder).collect(), 4)
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        for estimate, count in zip(estimated[key], counts, strict=True):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_quote_size_percentiles(spark, folder):
    sql = """
        SELECT month_start_date, building_type, list(quote_amount)
        FROM calendar_quotes LEFT JOIN dim_project_type USING (project_type_id)
        WHERE quote_amount IS NOT NULL GROUP BY ALL
    """
    exact = index_by_key(fetch_sql_rows(sql, folder), 2)
    estimated = index_by_key(
        queries.approx_quote_size_percentiles(spark, folder).collect(), 2
    )
    assert estimated.keys() == exact.keys()
    for key, (amounts,) in exact.items():
        count, *quantiles = estimated[key]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_near_quantile(estimate, amounts, probability)


def test_tier_cutoffs(spark, folder):
    sql = """
        SELECT month_start_date, list(booked_last3) FROM outside_activity
        WHERE month_start_date >= DATE '2025-04-01' AND fixed_tier IS NULL AND NOT has_left
        GROUP BY ALL
    """
    exact = index_by_key(fetch_sql_rows(sql, folder), 1)
    estimated = index_by_key(queries.approx_tier_cutoffs(spark, folder).collect(), 1)
    assert estimated.keys() == exact.keys()
    for key, (bookings,) in exact.items():
        *counts, lower, upper = estimated[key]
        assert counts == [
            len(bookings),
            *(sum(b < limit for b in bookings) for limit in (45000, 90000)),
        ]
        assert_near_quantile(lower, bookings, 1 / 3)
        assert_near_quantile(upper, bookings, 2 / 3)
