"""Tests for model accuracy on holdout data, temporal leakage, and reuse of saved models."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from repcadence.functions.periods import DateRange, month_start
from repcadence.learning import fitting, queries, rep_models
from repcadence.learning.discovery import discover_indicators
from repcadence.learning.quote_acceptance import train_quote_acceptance
from repcadence.learning.scoring import score
from repcadence.learning.segments import (
    SEGMENT_FEATURES,
    fit_segments,
    build_segment_features,
)
from repcadence.model import LiveModel
from repcadence.schemas import (
    BOOKED_LINES,
    BOOKED_LINES_WITH_ENTRY_TIMES,
    GOALS,
    OUTSIDE_SALES,
    QUOTES,
    ROSTER,
    SOURCE_TABLES,
)
from repcadence.sources.tables import FrameTables, ParquetFolder
from tests.comparing import fetch_sql_rows, to_sorted_tuples

NEW_YEARS_DAY = date(2026, 1, 1)
TWO_MONTHS = DateRange(NEW_YEARS_DAY, date(2026, 2, 28))


@pytest.fixture(scope="module")
def largest(spark, data_root):
    return ParquetFolder(spark, f"{data_root}/sf0.1")


def roc_auc(labels, scores):
    positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def assert_features_match_sql(scored_df, sql, tables):
    """Assert that all columns except the last (the prediction) match the SQL result."""
    expected = sorted(tuple(row.values()) for row in fetch_sql_rows(sql, tables.folder))
    assert to_sorted_tuples(scored_df, *scored_df.columns[:-1]) == expected


def assert_classifier_quality(scored_df, warehouse, model_name, min_auc):
    scored_pdf = scored_df.toPandas()
    labels = scored_pdf.iloc[:, -2]
    scores = scored_pdf.iloc[:, -1]
    assert scores.between(0, 1).all()
    assert roc_auc(labels, scores) >= min_auc
    metrics = warehouse.stored_table("model", model_name).read().first()
    assert metrics.cases == len(labels)
    assert metrics.roc_auc == pytest.approx(roc_auc(labels, scores), abs=1e-3)
    assert metrics.predicted_rate == pytest.approx(scores.mean())
    return metrics


def test_goal_miss(largest, warehouse):
    scored_df = rep_models.train_goal_miss(largest, warehouse, NEW_YEARS_DAY)
    expected_sql = """
        SELECT rep_id, month_start_date, goal_amount, (booked < goal_amount)::INT
        FROM roster_activity
        WHERE goal_amount > 0 AND NOT has_left AND year(month_start_date) = 2026
    """
    assert_features_match_sql(scored_df, expected_sql, largest)
    assert_classifier_quality(scored_df, warehouse, "goal_miss", 0.66)

    rescored = to_sorted_tuples(
        score(
            "goal_miss", largest, warehouse, DateRange(NEW_YEARS_DAY, date(2026, 4, 1))
        )
    )
    assert [row for row in rescored if row[1].month < 4] == to_sorted_tuples(
        scored_df.drop("missed")
    )
    assert {row[1].month for row in rescored} == {1, 2, 3, 4}


def test_departure_risk(largest, warehouse):
    scored_df = rep_models.train_departure_risk(largest, warehouse, NEW_YEARS_DAY)
    expected_sql = """
        SELECT rep_id, ((termination_date <= DATE '2026-03-31') IS TRUE)::INT FROM dim_sales_rep
        WHERE (hire_date >= DATE '2026-01-01' OR termination_date < DATE '2026-01-01') IS NOT TRUE
    """
    assert_features_match_sql(scored_df, expected_sql, largest)
    assert_classifier_quality(scored_df, warehouse, "departure_risk", 0.58)


def test_quote_acceptance(generated, warehouse):
    scored_df = train_quote_acceptance(generated, warehouse, TWO_MONTHS)
    expected_sql = """
        SELECT quote_id, ((accepted_date - issued_date BETWEEN 0 AND 30) IS TRUE)::INT FROM quotes
        WHERE issued_date BETWEEN DATE '2026-01-01' AND DATE '2026-02-28'
    """
    assert_features_match_sql(scored_df, expected_sql, generated)
    metrics = assert_classifier_quality(scored_df, warehouse, "quote_acceptance", 0.62)
    assert abs(metrics.predicted_rate - metrics.observed_rate) <= 0.05


def test_booking_forecast(generated, warehouse):
    scored_df = rep_models.train_booking_forecast(generated, warehouse, NEW_YEARS_DAY)
    expected_sql = """
        SELECT rep_id, month_start_date, booked, booked_last3::DOUBLE / 3 FROM outside_activity
        WHERE year(month_start_date) = 2026 AND NOT has_left AND (days_since_hire <= 0) IS NOT TRUE
    """
    assert_features_match_sql(scored_df, expected_sql, generated)
    scored_pdf = scored_df.toPandas().astype({"actual_dollars": float})
    forecast_mae, baseline_mae = (
        (scored_pdf[column] - scored_pdf.actual_dollars).abs().mean()
        for column in ("forecast_dollars", "baseline_dollars")
    )
    assert (
        np.isfinite(scored_pdf.forecast_dollars).all()
        and forecast_mae <= 0.95 * baseline_mae
    )
    metrics = warehouse.stored_table("model", "booking_forecast").read().first()
    assert metrics[1:] == pytest.approx((forecast_mae, baseline_mae))


def get_tables_as_of(tables, cutoff):
    """Return a snapshot of the tables before ``cutoff``, plus the quotes issued on that date."""

    def mask_future_dates(df, column):
        return df.withColumn(column, F.when(F.col(column) < cutoff, F.col(column)))

    dfs = {table.name: tables.delivered(table) for table in SOURCE_TABLES}
    issued_df = dfs[QUOTES.name].where(
        F.isnull("issued_date") | (F.col("issued_date") <= cutoff)
    )
    dfs[QUOTES.name] = mask_future_dates(issued_df, "accepted_date")
    dfs[BOOKED_LINES.name] = dfs[BOOKED_LINES.name].where(F.col("booked_date") < cutoff)
    dfs[ROSTER.name] = mask_future_dates(dfs[ROSTER.name], "termination_date")
    return FrameTables(tables.spark, dfs)


@pytest.mark.parametrize(
    ("train", "held_out"),
    [
        (rep_models.train_goal_miss, NEW_YEARS_DAY),
        (rep_models.train_booking_forecast, NEW_YEARS_DAY),
        (rep_models.train_departure_risk, NEW_YEARS_DAY),
        (train_quote_acceptance, DateRange(date(2026, 1, 2), date(2026, 1, 2))),
    ],
)
def test_predictions_have_no_temporal_leakage(generated, warehouse, train, held_out):
    def train_and_predict(tables):
        scored_df = train(tables, warehouse, held_out)
        if "month_start_date" in scored_df.columns:
            scored_df = scored_df.where(F.col("month_start_date") == NEW_YEARS_DAY)
        return {row[0]: row[-1] for row in scored_df.collect()}

    as_of_predictions = train_and_predict(
        get_tables_as_of(generated, getattr(held_out, "start", held_out))
    )
    assert as_of_predictions and as_of_predictions == pytest.approx(
        train_and_predict(generated), rel=1e-9
    )


@pytest.mark.parametrize("tables", ["empty", "awkward"])
@pytest.mark.parametrize(
    "query",
    [
        queries.goal_miss_model,
        queries.rep_booking_forecast,
        queries.departure_risk_model,
        queries.quote_acceptance_model,
        queries.rep_behaviour_segments,
    ],
)
def test_predictions_are_finite_with_sparse_or_dirty_history(
    request, spark, query, tables
):
    folder = request.getfixturevalue(tables).folder
    predictions = [row[-1] for row in query(spark, folder).collect()]
    assert np.isfinite(predictions).all()
    assert bool(predictions) == (tables == "awkward")


@pytest.mark.parametrize(
    ("train", "options", "months", "cases"),
    [
        (rep_models.train_goal_miss, {}, (1, 6), 6),
        (rep_models.train_goal_miss, {"warm_up_months": 2}, (3, 6), 4),
        (rep_models.train_booking_forecast, {}, (1, 12), 12 * 3 + 6 + 9),
        (rep_models.train_departure_risk, {}, (1, 10), 10 * 4 + 6 + 7),
    ],
)
def test_training_set_has_expected_date_range_and_size(
    worked_example, warehouse, monkeypatch, train, options, months, cases
):
    training_months = []

    def capture_months_and_abort(_, train_df):
        training_months.extend(
            month for (month,) in to_sorted_tuples(train_df, "month_start_date")
        )
        raise InterruptedError

    monkeypatch.setattr(fitting.Pipeline, "fit", capture_months_and_abort)
    with pytest.raises(InterruptedError):
        train(worked_example, warehouse, date(2026, 1, 1), **options)
    assert [training_months[0], training_months[-1]] == [
        date(2025, month, 1) for month in months
    ]
    assert len(training_months) == cases


def test_first_month_baseline_uses_history_before_calendar_start(worked_example):
    cases_df = rep_models.booking_forecast_cases(worked_example).rows
    assert (
        to_sorted_tuples(cases_df, "rep_id", "month_start_date", "baseline_dollars")[0][
            -1
        ]
        == 33000
    )


def test_roc_auc_is_exact_for_close_scores_and_ties(spark):
    scored_df = spark.sql(
        "VALUES (0, 0.5D), (1, 0.50000001D), (0, 0.7D), (1, 0.7D) t(label, score)"
    )
    assert (
        fitting.evaluate_classifier(scored_df, "label", "score").first().roc_auc
        == 2.5 / 4
    )


def test_segments_are_compact_and_stored(generated, warehouse):
    segments_df = fit_segments(build_segment_features(generated), warehouse)
    expected_sql = """
        SELECT rep_id, count(*), count(accepted_date) / count(*),
               sum(quote_amount)::DOUBLE / count(*),
               coalesce(sum(quote_direct_margin), 0)::DOUBLE / sum(quote_amount)::DOUBLE
        FROM calendar_quotes SEMI JOIN outside_reps USING (rep_id)
        GROUP BY ALL HAVING sum(quote_amount) > 0
    """
    assert_features_match_sql(segments_df, expected_sql, generated)

    reps_pdf = segments_df.toPandas()
    points = reps_pdf[list(SEGMENT_FEATURES)].pipe(
        lambda values: (values - values.mean()) / values.std(ddof=0)
    )
    centroids = points.groupby(reps_pdf.segment).mean()
    distances = centroids.T.apply(
        lambda centroid: ((points - centroid) ** 2).sum(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.idxmin(axis=1) == reps_pdf.segment).mean() >= 0.97
    assert (
        distances.to_numpy()[reps_pdf.index, reps_pdf.segment].sum()
        <= 0.65 * (points**2).sum().sum()
    )

    sizes = to_sorted_tuples(
        warehouse.stored_table("model", "rep_segments").read(), "segment", "rep_count"
    )
    assert dict(sizes) == reps_pdf.segment.value_counts().to_dict()


@pytest.mark.parametrize("tables", ["generated", "awkward"])
def test_regression_matches_least_squares_on_all_rows(request, spark, tables):
    folder = request.getfixturevalue(tables).folder
    sql = """
        SELECT 1, a.issued, a.quoted, a.accepted, a.booked, b.booked AS target
        FROM outside_activity a JOIN outside_activity b USING (rep_id)
        WHERE b.month_start_date = a.month_start_date + INTERVAL 1 MONTH
          AND (a.days_since_hire < 0 OR a.termination_date < last_day(b.month_start_date))
              IS NOT TRUE
    """
    rows = pd.DataFrame(fetch_sql_rows(sql, folder)).to_numpy(float)
    design_matrix, target = rows[:, :-1], rows[:, -1]
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, target)
    fitted = queries.leading_indicator_regression(spark, folder).collect()
    assert [row.coefficient for row in fitted] == pytest.approx(coefficients, rel=1e-7)
    assert fitted[0][2:] == (
        len(rows),
        pytest.approx(1 - rss / target.var() / len(rows)),
    )


def test_regression_returns_nulls_for_collinear_features(spark, tables_of):
    same_price_quotes = (
        "1,1,1,1,1,1,2025-01-05,2025-02-05,0.10\n2,1,1,1,1,1,2025-06-05,,0.10"
    )
    tables = tables_of(
        {
            ROSTER: "1,A,Outside Sales",
            QUOTES: same_price_quotes,
            BOOKED_LINES_WITH_ENTRY_TIMES: "1,1,1,1,1,1,2025-03-05,7",
        }
    )
    fitted = queries.leading_indicator_regression(spark, tables.folder).collect()
    assert [row[1:] for row in fitted] == [(None, 14, None)] * 5


def test_discovery_finds_synthetic_indicator(tables_of):
    """Use synthetic data where the margin quoted three weeks before a month determines its bookings."""
    rng = np.random.default_rng(5)
    quotes, lines, goals = [], [], []
    for rep in range(12):
        series_key = (rep, 1, 1, 1, 1)
        for month in (month_start(date(2025, 2, 1), n) for n in range(14)):
            margins = rng.integers(1, 50, size=3).tolist()
            for offset, margin in zip((-18, -2, 1), margins):
                quotes.append(
                    (
                        len(quotes),
                        *series_key,
                        month + timedelta(offset),
                        None,
                        100,
                        margin,
                    )
                )
            lines.append(
                (len(lines), *series_key, month + timedelta(20), Decimal(margins[0]))
            )
            goals.append((rep, month, Decimal(30)))
    roster = [(rep, "Rep", OUTSIDE_SALES) for rep in range(12)]
    tables = tables_of(
        {
            QUOTES: quotes,
            BOOKED_LINES_WITH_ENTRY_TIMES: lines,
            GOALS: goals,
            ROSTER: roster,
        }
    )

    best, *others = discover_indicators(LiveModel(tables), NEW_YEARS_DAY).collect()
    assert (best.behaviour, best.span) == ("quoted_margin_rate", "third_week_before")
    assert best.confirmed
    assert (best.cases, best.held_out_cases) == (12 * 11, 12 * 3)
    assert best.correlation > 0.99 and best.mean_before_strong > best.mean_before_weak
    assert not any(row.confirmed for row in others if row.span.startswith("first"))
