"""Scorecard queries that run on a folder of Parquet source tables with the default settings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from repcadence.functions.periods import DateRange
from repcadence.measures import library, scorecards
from repcadence.measures.evaluation import evaluate
from repcadence.model import LiveModel, StoredModel
from repcadence.plans.refresh import refresh
from repcadence.schemas import OUTSIDE_SALES, TRACT
from repcadence.sources.tables import ParquetFolder
from repcadence.sources.warehouse import Warehouse


def booked_measures_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Return current, prior-month and trailing bookings by branch and month."""
    model = LiveModel.from_folder(spark, folder)
    return scorecards.booked_measures(model, ["home_branch_id", "month_start_date"])


def booked_measures_by_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return tract bookings by region for five date selections, three resolving to one month."""
    selections = {
        "month": DateRange.parse("2026-02-01..2026-02-28"),
        "part_month": DateRange.parse("2026-02-09..2026-02-13"),
        "two_months": DateRange.parse("2026-01-15..2026-02-15"),
        "edge": DateRange.parse("2024-12-01..2025-01-31"),
        "outside": DateRange.parse("2026-04-01..2026-04-30"),
    }
    model = LiveModel.from_folder(spark, folder)
    return scorecards.booked_measures(
        model, ["region"], {"building_type": TRACT}, selections
    )


def ratio_measure_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return closed and margin rates cubed by region, building type, segment and month."""
    return scorecards.ratio_cube(LiveModel.from_folder(spark, folder))


def quotes_per_rep_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return each branch's quotes per rep per business day, by month and by quarter."""
    return scorecards.quotes_per_rep_per_day(LiveModel.from_folder(spark, folder))


def weekly_booked_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return bookings per business day by branch and week."""
    return scorecards.weekly_booked_per_day(LiveModel.from_folder(spark, folder))


def drill_through_booked(
    spark: SparkSession,
    folder: str,
    month: DateRange = DateRange.parse("2026-03-01..2026-03-31"),
    week: DateRange = DateRange.parse("2026-03-09..2026-03-15"),
) -> DataFrame:
    """Return each rep's booked-dollars card value for the four scorecard pages."""
    return scorecards.drill_through_card(
        LiveModel.from_folder(spark, folder), month, week
    )


def drill_through_rows(
    spark: SparkSession,
    folder: str,
    month: date = date(2026, 2, 1),
    region: str = "Amber Coast",
    building_type: str = TRACT,
) -> DataFrame:
    """Return the fact rows and dimension labels for one month, region and building type."""
    filters = {"region": region, "building_type": building_type}
    return scorecards.drill_through_rows(
        LiveModel.from_folder(spark, folder), month, filters
    )


def period_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily, weekly, monthly and quarterly scorecard for each branch."""
    return scorecards.period_scorecard(LiveModel.from_folder(spark, folder))


def ad_hoc_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compare budget tiers within each region using an ad hoc query on the stored facts.

    Combines library measures with a custom one, for outside sales in the last three months.
    """
    sources = ParquetFolder(spark, folder)
    warehouse = Warehouse.scratch(spark)
    refresh(sources, warehouse)
    model = StoredModel(warehouse, sources)
    measures = {
        "rep_count": library.REP_COUNT,
        "booked": library.BOOKED,
        "booked_vs_prior_month": library.BOOKED_VS_PRIOR_MONTH,
        "closed_rate": library.CLOSED_RATE,
        "direct_margin_rate": library.DIRECT_MARGIN_RATE,
        "quotes_per_rep_per_day": library.QUOTES_PER_REP_PER_DAY,
        "average_quote": library.AVERAGE_QUOTE,
        "booked_vs_trailing_average": library.BOOKED
        / library.BOOKED_LAST_3_MONTHS_AVERAGE
        - 1,
    }
    return evaluate(
        model,
        measures,
        by=["region", "budget_tier", "month_start_date"],
        where={"job_family_grouping": OUTSIDE_SALES, "termination_repress": 0},
        dates=DateRange.parse("2026-01-01..2026-03-31"),
    )
