"""Build the tables for the scorecard pages and their drill-through views."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import coalesce_zero, ratio
from repcadence.functions.periods import DAY, MONTH, QUARTER, DateRange, Grain
from repcadence.measures import library
from repcadence.measures.evaluation import SELECTION, evaluate
from repcadence.measures.star import (
    Filters,
    required_fact_columns,
    join_dimension_attributes,
    apply_filters,
)
from repcadence.model import SalesModel
from repcadence.operators.timeseries import roll_up, sum_aggregates
from repcadence.schemas import METRIC_TYPES, METRICS, SERIES_KEY

BOOKED_MEASURES = {
    "booked_sales_dollars": library.BOOKED,
    "booked_prior_month": library.BOOKED_PRIOR_MONTH,
    "vs_prior_month": library.BOOKED_VS_PRIOR_MONTH,
    "booked_last3months": library.BOOKED_LAST_3_MONTHS,
    "last3months_avg": library.BOOKED_LAST_3_MONTHS_AVERAGE,
}
_RATE_INPUT_COLUMNS = (
    "issued_quote_count",
    "accepted_quote_count",
    "booked_sales_dollars",
    "booked_sales_direct_margin",
)
_DETAIL_LABEL_COLUMNS = (
    "rep_name",
    "home_branch_name",
    "operational_branch_name",
    "project_type",
    "customer_name",
)


def _with_rates(totals_df: DataFrame) -> DataFrame:
    """Add the closed and direct margin rates from each row's sums, or 0 if the denominator is 0."""
    closed_rate = coalesce_zero(ratio("accepted_quote_count", "issued_quote_count"))
    margin_rate = coalesce_zero(
        ratio("booked_sales_direct_margin", "booked_sales_dollars")
    )
    return totals_df.withColumns(
        {"closed_rate": closed_rate, "direct_margin_rate": margin_rate}
    )


def _explode_periods(date_col: str, *grains: Grain) -> Column:
    """Explode each row into one row per grain, with ``grain`` and ``period_start`` columns."""
    periods = (
        F.struct(
            F.lit(grain.name).alias("grain"),
            grain.start(date_col).alias("period_start"),
        )
        for grain in grains
    )
    return F.inline(F.array(*periods))


def booked_measures(
    model: SalesModel,
    by: Sequence[str],
    where: Filters | None = None,
    dates: DateRange | Mapping[str, DateRange] | None = None,
) -> DataFrame:
    """Return current, prior-month and trailing bookings, null unless a group falls in one month."""
    return evaluate(model, BOOKED_MEASURES, by, where, dates)


def quotes_per_rep_per_day(
    model: SalesModel, by: Sequence[str] = ("home_branch_id",)
) -> DataFrame:
    """Return quotes per rep per working day, by month and by quarter.

    The rep count includes every rep id that ever appeared in the group. It is therefore the same in
    every month, so quarters can be rolled up from the monthly results.
    """
    measures = ["issued_quote_count", "rep_count", "working_days"]
    rep_days = F.col("rep_count") * F.col("working_days")
    return (
        evaluate(model, measures, [*by, MONTH.column])
        .select("*", _explode_periods(MONTH.column, MONTH, QUARTER))
        .groupBy(*by, "grain", "period_start")
        .agg(
            F.sum("issued_quote_count").alias("issued_quote_count"),
            F.max("rep_count").alias("rep_count"),
            F.sum("working_days").cast("int").alias("working_days"),
        )
        .withColumn(
            "quotes_per_rep_per_day",
            coalesce_zero(ratio("issued_quote_count", rep_days)),
        )
    )


def weekly_booked_per_day(
    model: SalesModel, by: Sequence[str] = ("home_branch_id",)
) -> DataFrame:
    """Divide each week's bookings, including weekends, by its business days within the calendar."""
    measures = {
        "booked_sales_dollars": library.BOOKED_IN_WEEK,
        "business_days": library.WORKING_DAYS,
        "booked_per_day": library.BOOKED_WEEKLY_PER_DAY,
    }
    return evaluate(model, measures, [*by, "week_start_date"])


def drill_through_card(
    model: SalesModel,
    month: DateRange,
    week: DateRange,
    by: Sequence[str] = ("rep_id",),
) -> DataFrame:
    """Return the booked-dollars card value for each scorecard page, null for the daily page."""
    page_dates = {"Monthly": month, "Quarterly": month, "Weekly": week, "Daily": week}
    cards_df = evaluate(
        model, {"booked_value": library.DRILL_THROUGH_BOOKED}, by, dates=page_dates
    )
    return cards_df.select(*by, F.col(SELECTION).alias("origin_page"), "booked_value")


def get_series_rows(model: SalesModel, dates: DateRange | None = None) -> DataFrame:
    """Return the monthly fact's key and seven metrics, cast to the fact's column types."""
    df = model.monthly(SERIES_KEY, METRICS, dates)
    return df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in METRIC_TYPES.items()}
    )


def drill_through_rows(model: SalesModel, month: date, where: Filters) -> DataFrame:
    """Return the series for one scorecard cell with dimension labels, including inactive series."""
    df = apply_filters(model, get_series_rows(model, DateRange.month_of(month)), where)
    return join_dimension_attributes(model, df, _DETAIL_LABEL_COLUMNS).select(
        *SERIES_KEY, *_DETAIL_LABEL_COLUMNS, *METRICS
    )


def period_scorecard(
    model: SalesModel, by: Sequence[str] = ("home_branch_id",)
) -> DataFrame:
    """Compute metrics and rates by day, week, month and quarter in one pass over daily activity."""
    grains = DAY, model.settings.week, MONTH, QUARTER
    daily_df = join_dimension_attributes(
        model, model.activity(required_fact_columns(by), METRICS, DAY), by
    )
    exploded_df = daily_df.select("*", _explode_periods(DAY.column, *grains))
    return _with_rates(roll_up(exploded_df, ["grain", "period_start", *by], METRICS))


def ratio_cube(
    model: SalesModel,
    attributes: Sequence[str] = ("region", "building_type", "customer_segment"),
) -> DataFrame:
    """Compute closed and direct margin rates for every grouping set of the attributes and month.

    ``rolled_up`` is the grouping id: one bit per grouping column, set when that column is rolled
    up, with month as the lowest bit. The input is pre-aggregated to the finest grain so that the
    cube expands only the aggregated rows.
    """
    group_cols = [*attributes, MONTH.column]
    df = join_dimension_attributes(
        model,
        model.activity(required_fact_columns(attributes), _RATE_INPUT_COLUMNS),
        attributes,
    )
    agg_df = roll_up(df, group_cols, _RATE_INPUT_COLUMNS)
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    cube_df = agg_df.cube(*group_cols).agg(
        grouping_id, *sum_aggregates(agg_df, _RATE_INPUT_COLUMNS)
    )
    return _with_rates(cube_df.select("rolled_up", *group_cols, *_RATE_INPUT_COLUMNS))
