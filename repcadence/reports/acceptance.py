"""Time-to-acceptance analysis and the expected value of open quotes.

Recent quotes have had little time to be accepted, so treating them as lost would understate
conversion. The Kaplan-Meier estimator right-censors them, counting each quote only for the days it
was observed open. All results are as of the calendar's end date.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from repcadence.functions.numbers import (
    count_sum_or_zero,
    money_sum_or_zero,
    coalesce_zero,
    ratio,
)
from repcadence.model import SalesModel
from repcadence.operators.joins import lookup_join
from repcadence.reports.quoting import get_quotes_with_building_type
from repcadence.session import materialized

_COHORT_KEY = ["building_type", "age_days"]


def _count_quote_outcomes(model: SalesModel, *group_columns: str) -> DataFrame:
    """Count quotes by building type and age at acceptance, or current age if still open.

    Quotes with an acceptance date before their issue date have no valid age and are excluded.
    """
    as_of_date = F.lit(model.settings.calendar.end)
    is_accepted = (F.col("accepted_date") <= as_of_date).eqNullSafe(True)
    return (
        get_quotes_with_building_type(
            model, *group_columns, "accepted_date", "quote_amount"
        )
        .withColumn(
            "age_days", F.datediff(F.least("accepted_date", as_of_date), "issued_date")
        )
        .where(F.col("age_days") >= 0)
        .groupBy(*group_columns, *_COHORT_KEY)
        .agg(
            F.count_if(is_accepted).alias("accepted_quotes"),
            F.count_if(~is_accepted).alias("open_quotes"),
            money_sum_or_zero("quote_amount", ~is_accepted).alias("open_dollars"),
        )
    )


def _age_window() -> WindowSpec:
    """Return an age-ordered window per building type, with at most one row per calendar day."""
    return Window.partitionBy("building_type").orderBy("age_days")


def _build_life_table(outcomes: DataFrame) -> DataFrame:
    """Count the quotes at risk and the quotes accepted for each building type and age."""
    at_risk_window = _age_window().rangeBetween(0, Window.unboundedFollowing)
    quote_count = F.col("accepted_quotes") + F.col("open_quotes")
    return (
        outcomes.groupBy(*_COHORT_KEY)
        .agg(
            *(
                count_sum_or_zero(name).alias(name)
                for name in ("accepted_quotes", "open_quotes")
            )
        )
        .withColumn("quotes_at_risk", F.sum(quote_count).over(at_risk_window))
    )


def _acceptance_probability(window: WindowSpec) -> Column:
    """Return the probability that a quote open at the start of ``window`` is accepted within it."""
    survival_probability = 1 - ratio("accepted_quotes", "quotes_at_risk")
    return coalesce_zero(1 - F.product(survival_probability).over(window))


def acceptance_curve(model: SalesModel) -> DataFrame:
    """Return the cumulative acceptance rate for each building type at each observed age."""
    accepted_share = _acceptance_probability(_age_window()).alias("accepted_share")
    life_table = _build_life_table(_count_quote_outcomes(model))
    return life_table.select(
        *_COHORT_KEY, "quotes_at_risk", "accepted_quotes", accepted_share
    )


def open_quote_outlook(model: SalesModel, days: int = 30) -> DataFrame:
    """Sum each rep's open quotes, weighted by acceptance probability in the next ``days`` days."""
    outcomes = materialized(_count_quote_outcomes(model, "rep_id"))
    probability = _acceptance_probability(_age_window().rangeBetween(1, days)).alias(
        "chance"
    )
    probabilities = _build_life_table(outcomes).select(*_COHORT_KEY, probability)
    open_cohorts = outcomes.where(F.col("open_quotes") > 0)
    return (
        lookup_join(
            open_cohorts, probabilities, _COHORT_KEY, ["rep_id"], null_safe=True
        )
        .groupBy("rep_id")
        .agg(
            count_sum_or_zero("open_quotes").alias("open_quotes"),
            money_sum_or_zero("open_dollars").alias("open_dollars"),
            F.sum(F.col("open_quotes") * F.col("chance")).alias("expected_acceptances"),
            F.sum(F.col("open_dollars") * F.col("chance")).alias("expected_dollars"),
        )
    )
