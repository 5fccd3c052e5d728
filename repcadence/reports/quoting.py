"""Reports on leading indicators of bookings: quote velocity, conversion, size and backlog."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import count_sum_or_zero, money_sum_or_zero, ratio
from repcadence.functions.periods import MONTH
from repcadence.functions.roster import employed_in_month, terminated_before
from repcadence.model import SalesModel
from repcadence.operators.joins import lookup_join
from repcadence.plans.calendar import count_trailing_working_days
from repcadence.schemas import HOLIDAYS, PROJECT_TYPES, QUOTES, TrailingComparison

RECENT_WEEKS, BASELINE_WEEKS = 4, 13


def holiday_quote_velocity(model: SalesModel) -> DataFrame:
    """Return each outside-sales rep's quotes per non-holiday working day over the prior 3 months."""
    quotes_col = "issued_quotes_last3months"
    days_col = "working_days_last3months"
    reps = model.sources.outside_reps().select(
        "rep_id", "hire_date", "termination_date"
    )
    calendar = model.calendar(model.sources.delivered(HOLIDAYS))
    working_days_by_month = count_trailing_working_days(calendar, "is_working_day")
    return (
        model.rep_panel(
            reps,
            ["issued_quote_count"],
            [TrailingComparison(quotes_col, "issued_quote_count", 3)],
        )
        .where(employed_in_month("month_start_date"))
        .join(F.broadcast(working_days_by_month), "month_start_date")
        .select("rep_id", "month_start_date", quotes_col, days_col)
        .withColumn("quotes_per_working_day", ratio(quotes_col, days_col))
    )


def slowdown_alerts(
    model: SalesModel, min_baseline: int = 13, below_pace: Decimal = Decimal("0.5")
) -> DataFrame:
    """Return weeks that start with a rep's quote rate under ``below_pace`` times their baseline.

    Compares the last four weeks with the preceding thirteen, which must contain at least
    ``min_baseline`` quotes. Only weeks whose full lookback window is in the calendar are checked.
    """
    grain = model.settings.week
    lookback_weeks = RECENT_WEEKS + BASELINE_WEEKS
    week = F.col(grain.column)
    recent = F.col("recent_quotes")
    baseline = F.col("baseline_quotes")
    comparisons = [
        TrailingComparison("recent_quotes", "issued_quote_count", RECENT_WEEKS),
        TrailingComparison("all_quotes", "issued_quote_count", lookback_weeks),
    ]
    reps = model.sources.outside_reps().select("rep_id", "termination_date")
    scaled_recent = recent * BASELINE_WEEKS
    scaled_baseline = baseline * RECENT_WEEKS
    return (
        model.rep_panel(reps, ["issued_quote_count"], comparisons, grain)
        .withColumn("baseline_quotes", F.col("all_quotes") - recent)
        .where(F.date_sub(week, 7 * lookback_weeks) >= model.settings.calendar.start)
        .where(~terminated_before(week))
        .where(
            (baseline >= min_baseline)
            & (scaled_recent < scaled_baseline * Decimal(str(below_pace)))
        )
        .select(
            "rep_id",
            week,
            recent,
            baseline,
            ratio(scaled_recent, scaled_baseline).alias("pace_ratio"),
        )
    )


def get_quotes_with_building_type(model: SalesModel, *columns: str) -> DataFrame:
    """Return quotes issued in the calendar range with their ``building_type``, null if unmatched."""
    quotes = model.sources.quotes("project_type_id", "issued_date", *columns)
    quotes = quotes.where(model.settings.calendar.holds("issued_date"))
    project_types = model.sources.delivered(PROJECT_TYPES).drop("project_type")
    return lookup_join(quotes, project_types, PROJECT_TYPES.key, QUOTES.key)


def cohort_conversion(model: SalesModel) -> DataFrame:
    """Return quote conversion and time to acceptance by issue month and building type.

    The exact median stores one counter per distinct day count, regardless of quote volume.
    """
    days_to_accept = F.datediff("accepted_date", "issued_date")
    is_won = days_to_accept >= 0
    return (
        get_quotes_with_building_type(model, "accepted_date", "quote_amount")
        .groupBy(MONTH.start("issued_date").alias("issue_month"), "building_type")
        .agg(
            F.count("*").alias("quote_count"),
            F.count_if(is_won).alias("won_count"),
            F.count_if(days_to_accept.between(0, 30)).alias("won_within_30_days"),
            money_sum_or_zero("quote_amount", is_won).alias("won_dollars"),
            ratio(F.count_if(is_won), F.count("*")).alias("conversion_rate"),
            F.median(F.when(is_won, days_to_accept)).alias("median_wait_days"),
        )
    )


def quote_size_percentiles(model: SalesModel, accuracy: int = 2_000) -> DataFrame:
    """Return approximate quote amount percentiles by issue month and building type.

    The relative rank error is at most 1 / ``accuracy``.
    """
    percentiles = F.percentile_approx("quote_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        get_quotes_with_building_type(model, "quote_amount")
        .where(F.isnotnull("quote_amount"))
        .groupBy(MONTH.start("issued_date").alias("month_start_date"), "building_type")
        .agg(
            F.count("*").alias("quote_count"),
            *(
                percentiles[i].alias(name)
                for i, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def open_backlog(model: SalesModel) -> DataFrame:
    """Return each rep's issued but unaccepted quotes at each month end, with dollars by age bucket.

    Quotes are pre-aggregated by rep, issue date and last open month. This bounds the row count per
    rep, so the data can be repartitioned by rep before it is exploded by month.
    """
    calendar = model.settings.calendar
    first_month = F.greatest(
        MONTH.number("issued_date"), MONTH.number(F.lit(calendar.start))
    )
    last_month = F.least(
        MONTH.number("accepted_date") - 1, MONTH.number(F.lit(calendar.end))
    )
    aggregated_quotes = (
        model.sources.quotes("rep_id", "issued_date", "accepted_date", "quote_amount")
        .where(F.isnotnull("issued_date") & (first_month <= last_month))
        .groupBy("rep_id", "issued_date", last_month.alias("last_open"))
        .agg(
            F.count("*").alias("quotes"),
            money_sum_or_zero("quote_amount").alias("dollars"),
        )
    )
    age_days = F.datediff("month_end_date", "issued_date")
    return (
        aggregated_quotes.repartition("rep_id")
        .withColumn("month", F.explode(F.sequence(first_month, "last_open")))
        .withColumn("month_end_date", F.last_day(MONTH.first_day("month")))
        .groupBy("rep_id", "month_end_date")
        .agg(
            count_sum_or_zero("quotes").alias("open_quotes"),
            money_sum_or_zero("dollars").alias("open_dollars"),
            money_sum_or_zero("dollars", age_days <= 30).alias("dollars_0_30"),
            money_sum_or_zero("dollars", age_days.between(31, 90)).alias(
                "dollars_31_90"
            ),
            money_sum_or_zero("dollars", age_days > 90).alias("dollars_over_90"),
        )
    )
