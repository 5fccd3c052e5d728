"""The date dimension and the working-day counts used as denominators for per-day rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repcadence.functions.periods import (
    MONTH,
    WEEK,
    DateRange,
    is_business_day,
    weekly_grain,
)


def build_calendar(
    spark: SparkSession, date_range: DateRange, holidays_df: DataFrame | None = None
) -> DataFrame:
    """Build one row per day. Business days are Monday to Friday; working days exclude holidays."""
    offsets_df = spark.range(
        0, (date_range.end - date_range.start).days + 1, numPartitions=1
    )
    days_df = offsets_df.select(
        F.date_add(F.lit(date_range.start), F.col("id").cast("int")).alias("date")
    )
    is_working_day = is_business_day("date")
    if holidays_df is not None:
        holiday_dates_df = holidays_df.select("holiday_date").distinct()
        days_df = days_df.join(
            holiday_dates_df, F.col("date") == F.col("holiday_date"), "left"
        )
        is_working_day &= F.col("holiday_date").isNull()
    return days_df.select(
        "date",
        (F.dayofweek("date") - 1).alias("day_of_week_num"),
        is_business_day("date").cast("int").alias("is_business_day"),
        WEEK.start("date").alias("week_start_date"),
        MONTH.start("date").alias("month_start_date"),
        F.last_day("date").alias("month_end_date"),
        F.date_format("date", "yyyy-MM").alias("year_month"),
        weekly_grain("sunday").start("date").alias("sunday_week_start_date"),
        is_working_day.cast("int").alias("is_working_day"),
    )


def count_trailing_working_days(
    calendar_df: DataFrame, flag_column: str, months: int = 3
) -> DataFrame:
    """For each month, count the days with ``flag_column`` set in the preceding ``months`` months.

    The count is named ``working_days_last<months>months``. The calendar's first month has no row.
    """
    exploded_df = calendar_df.withColumn(
        "later", F.explode(F.sequence(F.lit(1), F.lit(months)))
    )
    return exploded_df.groupBy(
        F.add_months("month_start_date", "later").alias("month_start_date")
    ).agg(F.sum(flag_column).cast("int").alias(f"working_days_last{months}months"))
