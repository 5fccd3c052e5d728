"""Reports on rep tier transitions and the sensitivity of tiers to rule changes."""

from collections.abc import Mapping
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repcadence.functions.numbers import money_sum_or_zero, ratio
from repcadence.functions.periods import DateRange
from repcadence.functions.tiers import ATTAINMENT_TIERS, HIGH_FOCUS
from repcadence.model import SalesModel
from repcadence.operators.joins import any_of
from repcadence.plans.tiering import (
    TRAILING_BOOKED_COLUMNS,
    TRAILING_TIERS,
    build_tier_columns,
    trailing_rollup,
    with_goal_and_tenure,
)
from repcadence.schemas import REP_MONTH_KEY
from repcadence.session import create_local_df
from repcadence.settings import TRAILING_ROLLUPS, TierRules

DEPARTED = "Departed"
_TIER_COLUMN_BY_KIND = {
    "budget": "budget_tier",
    "three_month": "three_month_booked_tier",
    "twelve_month": "twelve_month_booked_tier",
}


def _next_month_tier(tier_col: str) -> Column:
    """Return the rep's tier in the next month. ``lead`` is safe because rep-months have no gaps."""
    return F.lead(tier_col).over(
        Window.partitionBy("rep_id").orderBy("month_start_date")
    )


def _get_rep_months_with_rollups(
    model: SalesModel, date_range: DateRange | None = None
) -> DataFrame:
    """Return tiered rep-months with ``max_<metric>`` and ``sum_<metric>`` per trailing metric."""
    trailing_aggs = [
        trailing_rollup(name, rollup).alias(f"{rollup}_{name}")
        for name in TRAILING_BOOKED_COLUMNS
        for rollup in TRAILING_ROLLUPS
    ]
    totals = (
        model.whole_books()
        .rostered_series(["booked_sales_dollars", *TRAILING_BOOKED_COLUMNS], date_range)
        .groupBy(*REP_MONTH_KEY)
        .agg(
            money_sum_or_zero("booked_sales_dollars").alias("booked_sales_dollars"),
            *trailing_aggs,
        )
    )
    return with_goal_and_tenure(totals, model.sources).where("is_tiered")


def _scenario_tier_columns(rules: TierRules) -> dict[str, Column]:
    return build_tier_columns(rules, trailing_prefix=f"{rules.trailing_rollup}_")


def summed_trailing_tiers(model: SalesModel) -> DataFrame:
    """Compute trailing tiers from each rep's total bookings, flagging where the max rollup differs."""
    max_tiers = _scenario_tier_columns(
        replace(model.settings.tiers, trailing_rollup="max")
    )
    sum_tiers = _scenario_tier_columns(
        replace(model.settings.tiers, trailing_rollup="sum")
    )
    tiers_differ = any_of(
        sum_tiers[tier_col] != max_tiers[tier_col] for tier_col in TRAILING_TIERS
    )
    return _get_rep_months_with_rollups(model).select(
        *REP_MONTH_KEY,
        *(F.col(f"sum_{name}").alias(name) for name in TRAILING_BOOKED_COLUMNS),
        *(sum_tiers[tier_col].alias(tier_col) for tier_col in TRAILING_TIERS),
        tiers_differ.alias("differs_from_default"),
    )


def compare_tier_scenarios(
    model: SalesModel, scenarios: Mapping[str, TierRules]
) -> DataFrame:
    """Count the latest month's outside-sales reps by scenario and tier in a single pass.

    ``moved_in`` counts reps who are in a different tier under the model's current rules.
    """
    current_tiers = _scenario_tier_columns(model.settings.tiers)

    def to_tier_map(tiers: Mapping[str, Column]) -> Column:
        return F.map_from_arrays(
            F.lit(list(_TIER_COLUMN_BY_KIND)), F.array(*tiers.values())
        )

    scenario_cols = [
        to_tier_map(_scenario_tier_columns(rules)).alias(name)
        for name, rules in scenarios.items()
    ]
    return (
        model.outside_only(
            _get_rep_months_with_rollups(model, model.settings.latest_month)
        )
        .unpivot(
            [to_tier_map(current_tiers).alias("now")],
            scenario_cols,
            "scenario",
            "tiers",
        )
        .select("scenario", "now", F.explode("tiers").alias("tier_kind", "tier"))
        .groupBy("scenario", "tier_kind", "tier")
        .agg(
            F.count("*").alias("rep_count"),
            F.count_if(F.col("tier") != F.col("now")[F.col("tier_kind")]).alias(
                "moved_in"
            ),
        )
    )


def tier_transitions(model: SalesModel) -> DataFrame:
    """Count tier transitions for outside-sales reps, dated by the destination month."""
    group_cols = ["tier_kind", "month_start_date", "from_tier"]
    group_total = F.sum("rep_count").over(Window.partitionBy(*group_cols))
    transitions = [
        F.struct(
            F.lit(kind).alias("tier_kind"),
            F.col(tier_col).alias("from_tier"),
            F.coalesce(_next_month_tier(tier_col), F.lit(DEPARTED)).alias("to_tier"),
        )
        for kind, tier_col in _TIER_COLUMN_BY_KIND.items()
    ]
    return (
        model.outside_only(model.rep_tiers())
        .withColumn("moves", F.array(*transitions))
        .where(F.col("month_start_date") < model.settings.latest_month.start)
        .select(
            F.add_months("month_start_date", 1).alias("month_start_date"),
            F.inline("moves"),
        )
        .groupBy(*group_cols, "to_tier")
        .agg(F.count("*").alias("rep_count"))
        .withColumn("share", ratio("rep_count", group_total))
    )


def high_focus_streaks(model: SalesModel, min_months: int = 2) -> DataFrame:
    """Find streaks of consecutive months in the lowest budget tier, and the tier following each."""
    rep_window = Window.partitionBy("rep_id").orderBy("month_start_date")
    is_high_focus = F.col("budget_tier") == HIGH_FOCUS
    return (
        model.outside_only(model.budget_tiers())
        .withColumns(
            {
                "streak": F.count_if(~is_high_focus).over(rep_window),
                "then": _next_month_tier("budget_tier"),
            }
        )
        .where(is_high_focus)
        .groupBy("rep_id", "streak")
        .agg(
            F.min("month_start_date").alias("first_month"),
            F.max("month_start_date").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            money_sum_or_zero(
                F.col("goal_amount") - F.col("booked_sales_dollars")
            ).alias("shortfall"),
            F.max_by("then", "month_start_date").alias("next_tier"),
        )
        .where(F.col("month_count") >= min_months)
        .drop("streak")
    )


def tier_outlook(model: SalesModel, horizon: int = 12) -> DataFrame:
    """Forecast attainment tier probabilities up to ``horizon`` months ahead with a Markov chain.

    Transitions for all outside-sales reps are aggregated in Spark; only the 4 x 4 count matrix is
    collected to the driver.
    """
    tiers = ATTAINMENT_TIERS
    transition_counts = (
        model.outside_only(model.budget_tiers())
        .withColumn("to_tier", _next_month_tier("budget_tier"))
        .where(F.col("budget_tier").isin(*tiers) & F.col("to_tier").isin(*tiers))
        .groupBy("budget_tier", "to_tier")
        .count()
    )
    count_matrix = np.zeros((len(tiers), len(tiers)))
    for from_tier, to_tier, count in transition_counts.collect():
        count_matrix[tiers.index(from_tier), tiers.index(to_tier)] = count
    count_matrix += np.diag(count_matrix.sum(axis=1) == 0)
    transition_matrix = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    rows = [
        (tiers[from_idx], tiers[to_idx], months, probability)
        for months in range(1, horizon + 1)
        for (from_idx, to_idx), probability in np.ndenumerate(
            np.linalg.matrix_power(transition_matrix, months)
        )
    ]
    return create_local_df(
        model.spark,
        rows,
        "from_tier string, to_tier string, months_ahead int, probability double",
    )
