"""Rep-level models: goal miss, next-month bookings and attrition.

Each model has a dataset builder that works for any months, so that a published model can score new
data, and a training job that fits on earlier months and scores the holdout months.

By default, training uses every calendar month before the holdout period. If the source data starts
with the calendar, the first months have no history; use ``warm_up_months`` to exclude them from a
classifier's training set.
"""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import clipped_log1p, coalesce_zero, ratio
from repcadence.functions.periods import MONTH, month_start
from repcadence.functions.roster import hired_after, is_new_hire, terminated_before
from repcadence.learning.fitting import (
    ModelDataset,
    fit,
    publish_model,
    train_classifier,
)
from repcadence.learning.rep_history import (
    leading_dollar_features,
    monthly_average,
    build_rep_history,
)
from repcadence.reports.goals import filter_valid_goals
from repcadence.schemas import REP_MONTH_KEY
from repcadence.settings import Settings
from repcadence.sources.tables import SourceTables
from repcadence.sources.warehouse import Warehouse

ATTRITION_HORIZON_MONTHS = 3
_LOW_BOOKINGS_DOLLARS = 1000


def _month_column() -> Column:
    return F.col(MONTH.column)


def _hired_before_month() -> Column:
    return ~hired_after(F.date_sub(_month_column(), 1))


def _in_training_period(
    settings: Settings, warm_up_months: int, cutoff: date
) -> Column:
    return (_month_column() >= month_start(settings.calendar.start, warm_up_months)) & (
        _month_column() < cutoff
    )


def goal_miss_cases(
    sources: SourceTables, settings: Settings = Settings()
) -> ModelDataset:
    """Build one row per valid goal of an active rep, with dollar features scaled by the goal."""
    goals_df = filter_valid_goals(sources.goals(), settings.calendar)
    dollar_features = leading_dollar_features()
    features = {
        **{
            name: clipped_log1p(ratio(dollar_features[name], "goal_amount"))
            for name in dollar_features
        },
        "lines_per_month": clipped_log1p(monthly_average("lines", 12)),
        "new_hire": is_new_hire(_month_column(), settings.tiers.new_hire_days),
        "outside_sales": F.col("is_outside"),
    }
    missed = (F.col("booked") < F.col("goal_amount")).cast("int").alias("missed")
    history_df = build_rep_history(sources, settings.calendar).join(
        goals_df, list(REP_MONTH_KEY)
    )
    return ModelDataset.of(
        history_df, [*REP_MONTH_KEY, "goal_amount", missed], features, label="missed"
    )


def train_goal_miss(
    sources: SourceTables,
    warehouse: Warehouse,
    held_out_from: date,
    settings: Settings = Settings(),
    warm_up_months: int = 0,
) -> DataFrame:
    """Train the goal-miss classifier on earlier goals and score those from ``held_out_from`` on."""
    return train_classifier(
        warehouse,
        "goal_miss",
        goal_miss_cases(sources, settings),
        training=_in_training_period(
            settings, warm_up_months, month_start(held_out_from)
        ),
        held_out=_month_column() >= held_out_from,
        probability="miss_probability",
    )


def booking_forecast_cases(
    sources: SourceTables, settings: Settings = Settings()
) -> ModelDataset:
    """Build monthly rows, with a trailing-average baseline, for outside reps employed at month start."""
    history_df = build_rep_history(sources, settings.calendar).where(
        F.col("is_outside") & _hired_before_month()
    )
    actual = F.col("booked").alias("actual_dollars")
    baseline = ratio("booked_3", F.lit(3)).alias("baseline_dollars")
    return ModelDataset.of(
        history_df,
        [*REP_MONTH_KEY, actual, baseline],
        leading_dollar_features(),
        label="actual_dollars",
    )


def train_booking_forecast(
    sources: SourceTables,
    warehouse: Warehouse,
    held_out_from: date,
    settings: Settings = Settings(),
) -> DataFrame:
    """Regress bookings on recent dollar features and forecast from ``held_out_from`` on.

    Variance grows with sales volume, so each row is weighted inversely to its feature magnitude;
    otherwise a few national accounts would dominate the coefficients.
    """
    dataset = booking_forecast_cases(sources, settings).materialized()
    magnitude = sum(F.abs(name) for name in dataset.features) / len(dataset.features)
    estimator = GeneralizedLinearRegression(
        labelCol=dataset.label,
        predictionCol="forecast_dollars",
        weightCol="weight",
        fitIntercept=False,
        regParam=1e-3,
    )
    train_set = dataset.where(_month_column() < month_start(held_out_from))
    label_mean = F.avg(dataset.label)
    model = fit(
        estimator,
        train_set,
        coalesce_zero(label_mean),
        weight=1 / (magnitude + _LOW_BOOKINGS_DOLLARS),
    )
    scored_df = dataset.where(_month_column() >= held_out_from).scored(model)
    mae_cols = [
        F.avg(F.abs(F.col(f"{name}_dollars") - F.col(dataset.label))).alias(
            f"{name}_mean_error"
        )
        for name in ("forecast", "baseline")
    ]
    metrics_df = scored_df.select(F.count("*").alias("cases"), *mae_cols)
    publish_model(warehouse, "booking_forecast", model, metrics_df)
    return scored_df


def departure_cases(
    sources: SourceTables, settings: Settings = Settings()
) -> ModelDataset:
    """Build monthly rows for reps employed at month start, with activity relative to baseline."""

    def log_change_from_baseline(metric: str, months: int) -> Column:
        return clipped_log1p(monthly_average(metric, months)) - clipped_log1p(
            monthly_average(metric, 12)
        )

    features = {
        "quoting_change_1": log_change_from_baseline("quotes", 1),
        "quoting_change_3": log_change_from_baseline("quotes", 3),
        "booking_change_1": log_change_from_baseline("lines", 1),
        "quotes_per_month": clipped_log1p(monthly_average("quotes", 12)),
        "years_served": clipped_log1p(F.datediff(_month_column(), "hire_date") / 365),
        "new_hire": is_new_hire(_month_column(), settings.tiers.new_hire_days),
    }
    departed = (
        terminated_before(F.add_months(_month_column(), ATTRITION_HORIZON_MONTHS))
        .cast("int")
        .alias("departed")
    )
    history_df = build_rep_history(sources, settings.calendar).where(
        _hired_before_month()
    )
    return ModelDataset.of(
        history_df, [*REP_MONTH_KEY, departed], features, label="departed"
    )


def train_departure_risk(
    sources: SourceTables,
    warehouse: Warehouse,
    as_of: date,
    settings: Settings = Settings(),
    warm_up_months: int = 0,
) -> DataFrame:
    """Predict each rep's probability of leaving in the quarter starting with the month of ``as_of``.

    Trains only on quarters that had ended by then, to avoid label leakage.
    """
    scored_df = train_classifier(
        warehouse,
        "departure_risk",
        departure_cases(sources, settings),
        training=_in_training_period(
            settings, warm_up_months, month_start(as_of, 1 - ATTRITION_HORIZON_MONTHS)
        ),
        held_out=_month_column() == month_start(as_of),
        probability="departure_probability",
    )
    return scored_df.drop(MONTH.column)
