"""Entry points that run the warehouse jobs ad hoc on a folder of Parquet source tables.

Each run writes to a new warehouse in the shared folder, using the default settings.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repcadence.functions.numbers import money_sum_or_zero
from repcadence.functions.periods import ONE_DAY, DateRange
from repcadence.operators.joins import union_all
from repcadence.plans.publishing import compute_member_totals, publish_star_schema
from repcadence.plans.refresh import (
    refresh,
    refresh_calendar,
    refresh_daily,
    refresh_monthly,
    refresh_tiers,
    refresh_weekly,
)
from repcadence.plans.rep_months import REP_MONTH_STATUS
from repcadence.plans.staffing import update_roster_and_goals
from repcadence.schemas import (
    BOOKED_LINES,
    BOOKED_LINES_WITH_ENTRY_TIMES,
    GOALS,
    HOLIDAYS,
    MONTHLY_FACT,
    ORDER_FILE_LINES,
    QUOTE_CHANGES,
    QUOTES,
    ROSTER,
    SOURCES_WITH_ENTRY_TIMES,
    TIER_COLUMNS,
    UNTIERED_MONTHLY_FACT,
    TableSpec,
)
from repcadence.settings import Settings
from repcadence.sources.tables import (
    FilteredTables,
    ParquetFolder,
    TablesAsOf,
    entered_before,
)
from repcadence.sources.warehouse import Warehouse


def _open_sources_and_warehouse(
    spark: SparkSession, folder: str
) -> tuple[ParquetFolder, Warehouse]:
    return ParquetFolder(spark, folder), Warehouse.scratch(spark)


def _prior_month_settings(settings: Settings) -> Settings:
    return Settings(
        DateRange(settings.calendar.start, settings.latest_month.start - ONE_DAY)
    )


def business_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Write the date dimension, excluding company holidays from the working days."""
    sources, warehouse = _open_sources_and_warehouse(spark, folder)
    return refresh_calendar(warehouse, Settings().calendar, sources.delivered(HOLIDAYS))


def daily_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sparse fact of quotes, acceptances and bookings per series and day."""
    return refresh_daily(*_open_sources_and_warehouse(spark, folder))


def monthly_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dense monthly fact with its prior-month and trailing sums and goal flag."""
    sources, warehouse = _open_sources_and_warehouse(spark, folder)
    refresh_daily(sources, warehouse)
    return refresh_monthly(sources, warehouse).select(*UNTIERED_MONTHLY_FACT.columns)


def weekly_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dense weekly fact with its prior-week and trailing sums."""
    sources, warehouse = _open_sources_and_warehouse(spark, folder)
    refresh_daily(sources, warehouse)
    return refresh_weekly(warehouse)


def repress_and_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Write the untiered monthly fact, then flag terminated reps and assign tiers."""
    sources, warehouse = _open_sources_and_warehouse(spark, folder)
    refresh_monthly(sources, warehouse, from_daily=False)
    return refresh_tiers(sources, warehouse).select(
        *MONTHLY_FACT.key, "booked_sales_dollars", "termination_repress", *TIER_COLUMNS
    )


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled refresh and return the final monthly fact."""
    return refresh(*_open_sources_and_warehouse(spark, folder))


def refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate an interrupted refresh and summarize what readers see before and after restart."""
    sources, warehouse = _open_sources_and_warehouse(spark, folder)

    def summarize_monthly_fact(phase: str) -> DataFrame:
        monthly_df = warehouse.delivered(MONTHLY_FACT).withColumn("phase", F.lit(phase))
        return monthly_df.groupBy("phase", "month_start_date").agg(
            F.count("*").alias("row_count"),
            F.sum("termination_repress").alias("repressed_rows"),
            F.count("budget_tier").alias("tiered_rows"),
            F.sum("issued_quote_count").alias("issued_quote_count"),
            money_sum_or_zero("booked_sales_dollars").alias("booked_sales_dollars"),
        )

    refresh(sources, warehouse, _prior_month_settings(Settings()), run_id="last month")
    refresh(sources, warehouse, run_id="this month", stop_after="daily")
    stopped_df = summarize_monthly_fact("stopped")
    refresh(sources, warehouse, run_id="this month")
    return stopped_df.unionByName(summarize_monthly_fact("restarted"))


def star_schema_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh, publish the star schema with inferred members, and return fact totals per member."""
    (sources, warehouse), star_warehouse = _open_sources_and_warehouse(
        spark, folder
    ), Warehouse.scratch(spark)
    refresh(sources, warehouse)
    publish_star_schema(warehouse, star_warehouse, sources)
    return compute_member_totals(star_warehouse)
