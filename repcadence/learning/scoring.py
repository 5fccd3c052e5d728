"""Batch scoring of new data with a published model, without retraining."""

from dataclasses import replace

from pyspark.sql import DataFrame

from repcadence.functions.periods import DateRange
from repcadence.learning.fitting import load_model
from repcadence.learning.quote_acceptance import acceptance_cases
from repcadence.learning.rep_models import (
    booking_forecast_cases,
    departure_cases,
    goal_miss_cases,
)
from repcadence.settings import Settings
from repcadence.sources.tables import SourceTables
from repcadence.sources.warehouse import Warehouse

# Maps each model name to its dataset builder and date column.
PREDICTORS = {
    "goal_miss": (goal_miss_cases, "month_start_date"),
    "booking_forecast": (booking_forecast_cases, "month_start_date"),
    "departure_risk": (departure_cases, "month_start_date"),
    "quote_acceptance": (acceptance_cases, "issued_date"),
}


def score(
    model_name: str,
    sources: SourceTables,
    warehouse: Warehouse,
    date_range: DateRange,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return predictions for the rows in ``date_range``, which may fall outside the calendar."""
    build_dataset, date_col = PREDICTORS[model_name]
    calendar = DateRange.spanning([settings.calendar, date_range])
    dataset = build_dataset(sources, replace(settings, calendar=calendar))
    return (
        dataset.where(date_range.holds(date_col))
        .scored(load_model(warehouse, model_name))
        .drop(dataset.label)
    )
