"""Margin reports: mix/rate variance analysis and leakage between quoted and realized margin."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import from_cents, money_sum_or_zero, ratio, to_cents
from repcadence.functions.periods import MONTH
from repcadence.model import SalesModel
from repcadence.reports.follow_through import DEAL_KEY, with_matched_quote
from repcadence.schemas import PROJECT_TYPES, TOTAL_AMOUNT_TYPE, TRACT

_RATE_COLUMNS = ("tract_share", "tract_margin_rate", "other_margin_rate")


def tract_mix_margin_bridge(model: SalesModel) -> DataFrame:
    """Split each month's change in margin rate into a mix effect and a rate effect.

    The mix effect values the shift toward tract work at the prior month's margin rates. The rate
    effect weights the changes in tract and non-tract margin rates by the current month's mix.
    """
    dollars = "booked_sales_dollars"
    margin = "booked_sales_direct_margin"
    is_tract = F.col("building_type").eqNullSafe(TRACT)
    rates = (
        model.activity(["project_type_id"], [dollars, margin])
        .join(model.sources.delivered(PROJECT_TYPES), "project_type_id", "left")
        .groupBy("month_start_date")
        .agg(
            ratio(money_sum_or_zero(dollars, is_tract), money_sum_or_zero(dollars)),
            ratio(
                money_sum_or_zero(margin, is_tract),
                money_sum_or_zero(dollars, is_tract),
            ),
            ratio(
                money_sum_or_zero(margin, ~is_tract),
                money_sum_or_zero(dollars, ~is_tract),
            ),
        )
        .toDF("month_start_date", *_RATE_COLUMNS)
    )
    prior_month_rates = rates.select(
        F.add_months("month_start_date", 1).alias("month_start_date"),
        F.struct(*_RATE_COLUMNS).alias("prior"),
    )
    share = F.col("tract_share")
    prior = F.col("prior")
    share_change, tract_change, other_change = (
        F.col(name) - prior[name] for name in _RATE_COLUMNS
    )
    mix_effect = share_change * (
        prior["tract_margin_rate"] - prior["other_margin_rate"]
    )
    rate_effect = share * tract_change + (1 - share) * other_change
    return rates.join(prior_month_rates, "month_start_date", "left").select(
        *rates.columns, mix_effect.alias("mix_effect"), rate_effect.alias("rate_effect")
    )


def _margin_at_quoted_rate() -> Column:
    """Multiply revenue by the quoted margin rate, rounding exactly to cents (half away from zero)."""
    product = to_cents("revenue_amt").cast("decimal(18,0)") * to_cents(
        "quote_direct_margin"
    )
    quote_cents = to_cents("quote_amount")
    abs_margin_cents = F.call_function(
        "div", 2 * F.abs(product) + quote_cents, 2 * quote_cents
    )
    return from_cents(
        F.when(product < 0, -abs_margin_cents).otherwise(abs_margin_cents)
    )


def margin_leakage(model: SalesModel) -> DataFrame:
    """Compute margin at the quoted rate minus realized margin per outside-sales rep and month.

    Only *covered* lines are compared: those with non-null revenue and margin whose matched quote
    has a non-null margin and a positive amount. Credits are treated like any other line.
    """
    revenue = "revenue_amt"
    margin = "direct_margin_amt"
    lines = model.sources.booked_lines(*DEAL_KEY, "booked_date", revenue, margin)
    has_amounts = (
        F.col("quote_direct_margin") + F.col(revenue) + F.col(margin)
    ).isNotNull()
    is_covered = has_amounts & (F.col("quote_amount") > 0)
    leakage = F.col("estimated_margin") - F.col("realized_margin")
    return model.outside_only(
        with_matched_quote(
            model, lines.where(model.settings.calendar.holds("booked_date"))
        )
        .groupBy("rep_id", MONTH.start("booked_date").alias(MONTH.column))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_covered).alias("covered_lines"),
            money_sum_or_zero(revenue, is_covered).alias("covered_dollars"),
            money_sum_or_zero(_margin_at_quoted_rate(), is_covered).alias(
                "estimated_margin"
            ),
            money_sum_or_zero(margin, is_covered).alias("realized_margin"),
        )
        .withColumn("leakage_dollars", leakage.cast(TOTAL_AMOUNT_TYPE))
    )
