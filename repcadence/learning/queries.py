"""Entry points for running the analyses and models on a folder of Parquet source tables.

The calendar's last quarter is the holdout period. Each model is published to a new scratch
warehouse in the shared folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from repcadence.functions.periods import DateRange
from repcadence.learning import (
    discovery,
    indicators,
    quote_acceptance,
    rep_models,
    segments,
)
from repcadence.model import LiveModel
from repcadence.sources.tables import ParquetFolder
from repcadence.sources.warehouse import Warehouse

HOLDOUT_START_DATE = date(2026, 1, 1)


def _open_source_and_warehouse(
    spark: SparkSession, folder: str
) -> tuple[ParquetFolder, Warehouse]:
    return ParquetFolder(spark, folder), Warehouse.scratch(spark)


def leading_indicator_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each monthly activity metric with bookings one to three months later."""
    return indicators.lead_correlations(LiveModel.from_folder(spark, folder))


def leading_indicator_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress monthly bookings on the previous month's activity metrics."""
    return indicators.booking_regression(LiveModel.from_folder(spark, folder))


def leading_indicator_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Rank daily and weekly behaviours by how well they predict goal attainment."""
    return discovery.discover_indicators(
        LiveModel.from_folder(spark, folder), HOLDOUT_START_DATE
    )


def goal_miss_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of missing each holdout goal, as of the first of the month."""
    return rep_models.train_goal_miss(
        *_open_source_and_warehouse(spark, folder), HOLDOUT_START_DATE
    )


def rep_booking_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each outside-sales rep's bookings a month ahead, with a trailing-average baseline."""
    return rep_models.train_booking_forecast(
        *_open_source_and_warehouse(spark, folder), HOLDOUT_START_DATE
    )


def departure_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each rep's probability of leaving in the holdout quarter."""
    return rep_models.train_departure_risk(
        *_open_source_and_warehouse(spark, folder), HOLDOUT_START_DATE
    )


def quote_acceptance_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the 30-day acceptance probability of each holdout quote with a known outcome."""
    holdout_range = DateRange(HOLDOUT_START_DATE, date(2026, 2, 28))
    return quote_acceptance.train_quote_acceptance(
        *_open_source_and_warehouse(spark, folder), holdout_range
    )


def rep_behaviour_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster outside-sales reps into four segments by quoting behaviour."""
    sources, warehouse = _open_source_and_warehouse(spark, folder)
    return segments.fit_segments(segments.build_segment_features(sources), warehouse)
