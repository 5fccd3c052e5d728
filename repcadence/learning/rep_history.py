"""Point-in-time features for each rep as of the first day of each month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcadence.functions.periods import MONTH, DateRange, month_start
from repcadence.functions.roster import is_outside_sales, terminated_before
from repcadence.operators.joins import union_all
from repcadence.operators.timeseries import get_date_range, build_panel, roll_up
from repcadence.schemas import TrailingComparison
from repcadence.session import materialized
from repcadence.sources.tables import SourceTables

_HISTORY_METRICS = (
    "quotes",
    "quoted",
    "left_open",
    "accepted",
    "accepted_late",
    "lines",
    "booked",
)
_LOOKBACK_MONTHS = (1, 3, 12)
_DAYS_PER_MONTH = 30.4


def _build_point_in_time_metrics(sources: SourceTables) -> DataFrame:
    """Return event-level metrics, each dated by when all the events it depends on had occurred."""
    quotes_df = sources.quotes("rep_id", "issued_date", "accepted_date", "quote_amount")
    amount = F.col("quote_amount")
    accepted_date = F.col("accepted_date")
    is_issue = F.col("is_issue")
    effective_accepted_date = F.when(
        accepted_date.isNotNull(), F.greatest(accepted_date, "issued_date")
    )
    is_open_at_month_end = accepted_date.isNull() | (
        accepted_date > F.last_day("issued_date")
    )
    quote_events_df = quotes_df.withColumn(
        "is_issue", F.explode(F.lit([True, False]))
    ).select(
        "rep_id",
        F.when(is_issue, F.col("issued_date"))
        .otherwise(effective_accepted_date)
        .alias("day"),
        is_issue.cast("int").alias("quotes"),
        F.when(is_issue, amount).alias("quoted"),
        F.when(is_issue & is_open_at_month_end, amount).alias("left_open"),
        F.when(~is_issue, amount).alias("accepted"),
        F.when(~is_issue & (F.dayofmonth(effective_accepted_date) > 15), amount).alias(
            "accepted_late"
        ),
    )
    bookings_df = sources.booked_lines(
        "rep_id", "booked_date", "revenue_amt"
    ).selectExpr("rep_id", "booked_date AS day", "1 AS lines", "revenue_amt AS booked")
    return union_all([quote_events_df, bookings_df])


def build_rep_history(sources: SourceTables, date_range: DateRange) -> DataFrame:
    """Every rostered rep in each month of ``dates`` up to the termination month.

    ``<figure>_<n>`` sums a figure over the 1, 3 or 12 months before, and is safe to predict from.
    The plain figures, such as ``booked``, and ``termination_date`` are outcomes. Events from before
    ``dates`` supply the history of the first months, as far back as there are any.
    """
    lookback_range = DateRange(
        month_start(date_range.start, -max(_LOOKBACK_MONTHS)), date_range.end
    )
    events_df = _build_point_in_time_metrics(sources).where(lookback_range.holds("day"))
    group_cols = ["rep_id", MONTH.start("day").alias(MONTH.column)]
    monthly_df = materialized(roll_up(events_df, group_cols, _HISTORY_METRICS))
    panel_range = DateRange.spanning(
        [get_date_range(monthly_df, MONTH.column) or date_range, date_range]
    )
    is_outside = is_outside_sales().eqNullSafe(True).alias("is_outside")
    reps_df = sources.roster().select(
        "rep_id", "hire_date", "termination_date", is_outside
    )
    trailing_sums = [
        TrailingComparison(f"{name}_{n}", name, n)
        for name in _HISTORY_METRICS
        for n in _LOOKBACK_MONTHS
    ]
    observed_since = F.greatest("hire_date", F.lit(panel_range.start))
    return (
        build_panel(reps_df, monthly_df, "rep_id", MONTH, panel_range, trailing_sums)
        .where(MONTH.touches(date_range) & ~terminated_before(MONTH.column))
        .withColumn(
            "months_observed",
            F.datediff(MONTH.column, observed_since) / _DAYS_PER_MONTH,
        )
    )


def monthly_average(metric: str, months: int) -> Column:
    """Average a metric over the trailing ``months``, or over the rep's observed months if fewer."""
    observed_months = F.least(
        F.greatest("months_observed", F.lit(1.0)), F.lit(float(months))
    )
    return F.col(f"{metric}_{months}").cast("double") / observed_months


def leading_dollar_features() -> dict[str, Column]:
    """Return the dollar features that predict monthly bookings: baselines and recent quoting."""
    baseline_windows = [("booked", 3), ("booked", 12), ("quoted", 12)]
    recent_windows = [
        (metric, 1) for metric in ("quoted", "left_open", "accepted", "accepted_late")
    ]
    return {
        f"{metric}_per_month_{months}": monthly_average(metric, months)
        for metric, months in (*baseline_windows, *recent_windows)
    }
