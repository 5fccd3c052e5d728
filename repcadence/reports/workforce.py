"""Reports on sales headcount, new-hire ramp-up and branch assignment history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repcadence.functions.numbers import ratio
from repcadence.functions.periods import MONTH, QUARTER
from repcadence.functions.roster import employed_in_month, is_new_hire
from repcadence.model import SalesModel
from repcadence.operators.ranking import top_n_per_group
from repcadence.operators.timeseries import cross_join_periods, sum_aggregates
from repcadence.schemas import REP_MONTH_KEY


def active_headcount(model: SalesModel) -> DataFrame:
    """Count active reps per month, including how many are new, leaving or idle (no events).

    As in the monthly fact, only reps with at least one event in the calendar range are included.
    """
    month = F.col("month_start_date")
    new_hire_days = model.settings.tiers.new_hire_days
    activity_months = (
        model.activity(["rep_id"], metrics=())
        .groupBy("rep_id")
        .agg(F.collect_list(month).alias("busy_months"))
    )
    reps = model.sources.outside_reps().join(activity_months, "rep_id")
    counts = (
        cross_join_periods(reps, MONTH, model.settings.calendar)
        .where(employed_in_month(month))
        .groupBy(month)
        .agg(
            F.count("*").alias("active_reps"),
            F.count_if(is_new_hire(month, new_hire_days)).alias("new_hire_reps"),
            F.count_if(MONTH.start("termination_date") == month).alias("leaving_reps"),
            F.count_if(~F.array_contains("busy_months", month)).alias("idle_reps"),
        )
    )
    return model.months().join(counts, "month_start_date", "left").fillna(0)


def new_hire_ramp(model: SalesModel) -> DataFrame:
    """Return quotes and bookings per rep by months since hire for each calendar-quarter cohort."""
    metrics = ["issued_quote_count", "booked_sales_dollars"]
    hires = model.sources.outside_reps().where(
        model.settings.calendar.holds("hire_date")
    )
    panel = model.rep_panel(
        hires.select("rep_id", "hire_date", "termination_date"), metrics
    )
    cohort = QUARTER.start("hire_date")
    tenure = MONTH.number("month_start_date") - MONTH.number("hire_date")
    return (
        panel.where(employed_in_month("month_start_date"))
        .groupBy(cohort.alias("hire_quarter"), tenure.alias("months_since_hire"))
        .agg(F.count("*").alias("rep_count"), *sum_aggregates(panel, metrics))
        .withColumn("quotes_per_rep", ratio("issued_quote_count", "rep_count"))
        .withColumn("booked_per_rep", ratio("booked_sales_dollars", "rep_count"))
    )


def branch_history(model: SalesModel) -> DataFrame:
    """Reconstruct each rostered rep's branch history (SCD Type 2) from events.

    The roster only stores current state, so each month is assigned to the branch with the most
    quotes and booked lines for that rep. An assignment is valid until the next one starts, and the
    latest is open-ended.
    """
    count_cols = ["issued_quote_count", "booked_sales_count"]
    branch = F.col("home_branch_id")
    rep_window = Window.partitionBy("rep_id").orderBy("month_start_date")
    order_by = [sum(map(F.col, count_cols)).desc(), branch]
    branch_activity = model.activity(["rep_id", "home_branch_id"], count_cols).where(
        branch.isNotNull()
    )
    roster = model.sources.roster().select("rep_id", branch.alias("roster_branch_id"))
    return (
        top_n_per_group(branch_activity, REP_MONTH_KEY, order_by, 1, "place")
        .withColumn("stayed", F.lag(branch).over(rep_window).eqNullSafe(branch))
        .where(~F.col("stayed"))
        .withColumn(
            "valid_to", F.date_sub(F.lead("month_start_date").over(rep_window), 1)
        )
        .join(roster, "rep_id")
        .select(
            "rep_id",
            branch,
            F.col("month_start_date").alias("valid_from"),
            "valid_to",
            branch.eqNullSafe(F.col("roster_branch_id")).alias("is_roster_branch"),
        )
    )
