"""Coaching priority and peer ranking reports for sales reps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import coalesce_zero
from repcadence.functions.periods import DateRange, month_start
from repcadence.functions.roster import is_new_hire, terminated_before
from repcadence.functions.tiers import HIGH_FOCUS
from repcadence.model import SalesModel
from repcadence.operators.joins import lookup_join, null_safe_join
from repcadence.operators.ranking import with_preceding_row_count
from repcadence.schemas import (
    BRANCHES,
    REP_MONTH_KEY,
    TIER_COLUMNS,
    TOTAL_AMOUNT_TYPE,
    TrailingComparison,
)
from repcadence.session import materialized

_TRAILING_COMPARISON = TrailingComparison(
    "booked_last3months", "booked_sales_dollars", 3
)


def coaching_list(model: SalesModel) -> DataFrame:
    """Rank each branch's outside-sales reps that have a high-focus tier in the latest month.

    Priority is by number of high-focus tiers, then by monthly goal shortfall, both descending.
    """
    return model.ranked_company_wide(_build_coaching_list)


def _build_coaching_list(model: SalesModel) -> DataFrame:
    latest_month = model.settings.latest_month
    reps = model.sources.outside_reps().select("rep_id", "home_branch_id")
    prior_months = DateRange.months_before(latest_month.start, 3)
    quote_counts = model.totals(["rep_id"], ["issued_quote_count"], prior_months)
    high_focus_count = sum(
        (F.col(tier) == HIGH_FOCUS).cast("int") for tier in TIER_COLUMNS
    )
    shortfall = F.greatest(
        F.col("goal_amount") - F.col("booked_sales_dollars"), F.lit(0)
    )
    candidates = (
        model.rep_tiers(latest_month)
        .join(reps, "rep_id")
        .join(quote_counts, "rep_id", "left")
        .select(
            *reps.columns,
            *TIER_COLUMNS,
            high_focus_count.alias("high_focus_signals"),
            shortfall.cast(TOTAL_AMOUNT_TYPE).alias("shortfall"),
            coalesce_zero("issued_quote_count").alias("issued_quotes_last3months"),
        )
        .where(F.col("high_focus_signals") > 0)
    )
    priority_order = [F.desc("high_focus_signals"), F.desc("shortfall"), "rep_id"]
    ranked_df = with_preceding_row_count(candidates, ["home_branch_id"], priority_order)
    return ranked_df.select(
        *candidates.columns, (F.col("rows_ahead") + 1).alias("priority")
    )


def _get_established_reps(model: SalesModel) -> DataFrame:
    """Return active outside-sales reps, excluding new hires, per month with three months of history."""
    reps = model.sources.outside_reps().drop("rep_name", "job_family_grouping")
    month = F.col("month_start_date")
    return model.rep_panel(
        reps, [_TRAILING_COMPARISON.metric], [_TRAILING_COMPARISON]
    ).where(
        (
            month
            >= month_start(model.settings.calendar.start, _TRAILING_COMPARISON.periods)
        )
        & ~is_new_hire(month, model.settings.tiers.new_hire_days)
        & ~terminated_before(month)
    )


def peer_ranking(model: SalesModel) -> DataFrame:
    """Rank established reps by trailing bookings within each region and add the exact median.

    Tied reps are aggregated to one row per value before ranking, which avoids task skew from a
    very large region or from many reps with zero bookings.
    """
    return model.ranked_company_wide(_rank_against_peers)


def _rank_against_peers(model: SalesModel) -> DataFrame:
    booked_column = _TRAILING_COMPARISON.name
    group_columns = ["month_start_date", "region"]
    regions = model.sources.delivered(BRANCHES).selectExpr(
        "branch_id AS home_branch_id", "region"
    )
    reps_with_region = lookup_join(
        _get_established_reps(model), regions, ["home_branch_id"], REP_MONTH_KEY
    )
    peers = materialized(
        reps_with_region.select(*REP_MONTH_KEY, "region", booked_column)
    )

    value_counts = peers.groupBy(*group_columns, booked_column).agg(
        F.count("*").alias("tied")
    )
    value_counts = with_preceding_row_count(
        value_counts, group_columns, [F.desc(booked_column)], weight="tied"
    )
    midpoint = F.col("group_rows") / 2
    rows_ahead = F.col("rows_ahead")
    spans_midpoint = (rows_ahead <= midpoint) & (midpoint <= rows_ahead + F.col("tied"))
    medians = (
        value_counts.where(spans_midpoint)
        .groupBy(*group_columns)
        .agg(F.avg(booked_column).cast("double").alias("peer_median"))
    )
    rankings = null_safe_join(value_counts, medians, group_columns, "inner").select(
        *group_columns,
        booked_column,
        F.col("group_rows").alias("peer_count"),
        (rows_ahead + 1).alias("peer_rank"),
        "peer_median",
    )
    return lookup_join(
        peers,
        rankings,
        [*group_columns, booked_column],
        ["rep_id"],
        "inner",
        null_safe=True,
    )


def tier_cutoffs(model: SalesModel, accuracy: int = 10_000) -> DataFrame:
    """Count established reps below each trailing threshold and compute tertile cutoffs.

    The cutoffs are approximate quantiles with a relative rank error of at most 1 / ``accuracy``.
    """
    rules = model.settings.tiers
    bookings = F.col(_TRAILING_COMPARISON.name)
    months = _TRAILING_COMPARISON.periods
    tertiles = F.percentile_approx(bookings, [1 / 3, 2 / 3], accuracy)
    return (
        _get_established_reps(model.whole_books())
        .groupBy("month_start_date")
        .agg(
            F.count("*").alias("rep_count"),
            F.count_if(bookings < rules.medium_focus_average * months).alias(
                "reps_below_medium"
            ),
            F.count_if(bookings < rules.low_focus_average * months).alias(
                "reps_below_low"
            ),
            tertiles[0].alias("lower_cutoff"),
            tertiles[1].alias("upper_cutoff"),
        )
    )
