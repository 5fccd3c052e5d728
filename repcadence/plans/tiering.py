"""Flag the months after a rep's termination and assign tiers to the remaining months.

A rep has one tier of each kind per month, so the monthly fact is first aggregated to rep-month
grain. The rules run on that small table, and a single join applies the result to every series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import money_sum
from repcadence.functions.periods import MONTH, DateRange
from repcadence.functions.roster import terminated_before
from repcadence.functions.tiers import budget_tier, trailing_tier
from repcadence.operators.joins import fits_broadcast, lookup_join, null_safe_join
from repcadence.operators.slicing import Slices, copartitioned_left_join
from repcadence.plans.dense import densify_series
from repcadence.schemas import (
    MONTHLY_LAYOUT,
    REP_MONTH_KEY,
    SERIES_KEY,
    TIER_COLUMNS,
    TOTAL_AMOUNT_TYPE,
)
from repcadence.session import materialized, create_local_df
from repcadence.settings import TierRules
from repcadence.sources.tables import SourceTables

# Maps each trailing tier to its metric column and window length in months.
TRAILING_TIERS = {
    "three_month_booked_tier": ("booked_sales_dollars_last3months", 3),
    "twelve_month_booked_tier": ("booked_sales_dollars_last12months", 12),
}
TRAILING_BOOKED_COLUMNS = tuple(metric for metric, _ in TRAILING_TIERS.values())
_FLAG_COLUMNS = ["has_monthly_goal_flag", "termination_repress"]
STATUS_COLUMNS = (*_FLAG_COLUMNS, *TIER_COLUMNS)


def trailing_rollup(metric: str, method: str) -> Column:
    """Aggregate a rep's trailing bookings across series using ``"max"`` or ``"sum"``."""
    return (
        F.max(metric).cast(TOTAL_AMOUNT_TYPE) if method == "max" else money_sum(metric)
    )


def aggregate_rep_months(
    monthly_df: DataFrame, rules: TierRules, carry: Sequence[str] = ()
) -> DataFrame:
    """Aggregate series-level monthly rows to the rep-month bookings used for tiering.

    ``carry`` lists extra columns to keep, which must be constant across a rep's series.
    """
    return monthly_df.groupBy(*REP_MONTH_KEY, *carry).agg(
        money_sum("booked_sales_dollars").alias("booked_sales_dollars"),
        *(
            trailing_rollup(name, rules.trailing_rollup).alias(name)
            for name in TRAILING_BOOKED_COLUMNS
        ),
    )


def with_goal_and_tenure(rep_months: DataFrame, sources: SourceTables) -> DataFrame:
    """Left join goal and roster attributes to each rep-month, preserving all rows.

    ``is_tiered`` flags rows eligible for tiering: rostered reps through their termination month.
    """
    roster = sources.roster().select(
        "rep_id", "hire_date", "termination_date", F.lit(True).alias("rostered")
    )
    goals = sources.goals().withColumn("has_goal", F.lit(True))
    with_goals = copartitioned_left_join(rep_months, goals, REP_MONTH_KEY)
    joined_df = copartitioned_left_join(with_goals, roster, ["rep_id"])
    return joined_df.withColumns(
        {
            "has_monthly_goal_flag": F.col("has_goal").isNotNull().cast("int"),
            "days_since_hire": F.datediff("month_start_date", "hire_date"),
            "termination_repress": terminated_before("month_start_date").cast("int"),
            "is_tiered": F.col("rostered").isNotNull()
            & ~terminated_before("month_start_date"),
        }
    ).drop("rostered", "has_goal")


def build_tier_columns(
    rules: TierRules, trailing_prefix: str = ""
) -> dict[str, Column]:
    """Build the three tier expressions for rep-month totals with goal and tenure columns.

    ``trailing_prefix`` is prepended to the names of the two trailing metric columns.
    """
    trailing_tiers = {
        tier: trailing_tier(trailing_prefix + metric, months, rules)
        for tier, (metric, months) in TRAILING_TIERS.items()
    }
    return {
        "budget_tier": budget_tier("booked_sales_dollars", "goal_amount", rules),
        **trailing_tiers,
    }


def with_status(
    rep_months: DataFrame,
    sources: SourceTables,
    rules: TierRules,
    trailing_prefix: str = "",
) -> DataFrame:
    """Add flags and tiers to rep-month totals. See ``build_tier_columns`` for the prefix."""
    tiers = build_tier_columns(rules, trailing_prefix)
    conditional_tiers = {
        name: F.when(F.col("is_tiered"), tier) for name, tier in tiers.items()
    }
    return with_goal_and_tenure(rep_months, sources).withColumns(conditional_tiers)


def _encode_status_combinations(status: DataFrame) -> DataFrame:
    """Assign an integer code, ``outcome``, to each distinct combination of flags and tiers.

    Tiers have low cardinality, so the collected result is small regardless of the number of reps.
    """
    combinations = status.select(*STATUS_COLUMNS).distinct()
    encoded_rows = [(code, *row) for code, row in enumerate(combinations.collect())]
    return create_local_df(
        status.sparkSession,
        encoded_rows,
        f"outcome short, {combinations.schema.toDDL()}",
    )


def finished_months(
    totals: DataFrame, status: DataFrame, calendar: DateRange
) -> DataFrame:
    """Build monthly fact rows from sparse ``totals`` and the stored rep-month ``status``.

    The wide, dense rows are built once and never shuffled. If ``status`` is too large to broadcast,
    it is joined to the sparse totals instead, as one map per rep. The map is repeated on every
    sparse row, so it stores integer status codes rather than labels.
    """
    status = status.select(*REP_MONTH_KEY, *STATUS_COLUMNS)
    if fits_broadcast(status):
        dense_df = densify_series(totals, MONTHLY_LAYOUT, calendar)
        return dense_df.join(F.broadcast(status), list(REP_MONTH_KEY), "left").fillna(
            0, _FLAG_COLUMNS
        )
    status_codes = F.broadcast(_encode_status_combinations(status))
    codes_by_month = F.map_from_entries(
        F.collect_list(F.struct(MONTH.number(MONTH.column), "outcome"))
    )
    encoded_status = null_safe_join(status, status_codes, STATUS_COLUMNS, "inner")
    rep_status_maps = materialized(
        encoded_status.groupBy("rep_id").agg(codes_by_month.alias("outcome"))
    )
    sparse_df = lookup_join(totals, rep_status_maps, ["rep_id"], SERIES_KEY)
    if (partitioner := Slices.behind(totals)) and not fits_broadcast(rep_status_maps):
        sparse_df = partitioner.of(sparse_df)
    dense_df = densify_series(
        sparse_df, MONTHLY_LAYOUT, calendar, per_period=["outcome"]
    )
    return (
        dense_df.join(status_codes, "outcome", "left")
        .drop("outcome")
        .fillna(0, _FLAG_COLUMNS)
    )


def join_rep_status(
    monthly_df: DataFrame, status: DataFrame, rep_ids: DataFrame | None = None
) -> DataFrame:
    """Join the rep-month ``status`` to monthly rows.

    If given, ``rep_ids`` is used instead of ``monthly_df`` to detect skew (reps with many series).
    """
    monthly_df = monthly_df.drop(*STATUS_COLUMNS)
    status = status.select(*REP_MONTH_KEY, *STATUS_COLUMNS)
    return lookup_join(
        monthly_df, status, REP_MONTH_KEY, SERIES_KEY, key_rows=rep_ids
    ).fillna(0, _FLAG_COLUMNS)


def with_rep_status(
    monthly_df: DataFrame,
    sources: SourceTables,
    rules: TierRules,
    rep_ids: DataFrame | None = None,
) -> DataFrame:
    """Set flags and tiers on monthly rows that are already dense.

    ``monthly_df`` must contain all series for each of its rep-months. Post-termination rows and
    unrostered reps keep their amounts and get null tiers. See ``join_rep_status`` for ``rep_ids``.
    """
    status = with_status(aggregate_rep_months(monthly_df, rules), sources, rules)
    return join_rep_status(monthly_df, status, rep_ids)


def reset_rep_status(monthly_df: DataFrame) -> DataFrame:
    """Reset monthly rows to their untiered state: termination flag cleared and tiers null."""
    null_tiers = dict.fromkeys(TIER_COLUMNS, F.lit(None).cast("string"))
    return monthly_df.withColumns({"termination_repress": F.lit(0), **null_tiers})


def build_untiered_status(goals: DataFrame, calendar: DateRange) -> DataFrame:
    """Build the untiered status for rep-months with a goal dated on the first of the month."""
    is_valid_month = MONTH.touches(calendar) & (
        F.col(MONTH.column) == MONTH.start(MONTH.column)
    )
    goal_flag = F.lit(1).alias("has_monthly_goal_flag")
    return reset_rep_status(
        goals.where(is_valid_month).select(*REP_MONTH_KEY, goal_flag)
    )
