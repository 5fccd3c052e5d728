"""Customer reports: reach, concentration, and accounts shared between reps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import money_sum_or_zero, coalesce_zero, ratio
from repcadence.functions.periods import MONTH, ONE_DAY, QUARTER, DateRange, Grain
from repcadence.model import SalesModel
from repcadence.operators.asof import sum_forward_window
from repcadence.operators.graphs import connected_components
from repcadence.operators.joins import lookup_join, union_all
from repcadence.operators.ranking import top_n_per_group
from repcadence.operators.timeseries import with_prior_period
from repcadence.plans.activity import BOOKING_EVENT, ISSUE_EVENT
from repcadence.schemas import HOUSE_ACCOUNT_ID, TOTAL_AMOUNT_TYPE
from repcadence.session import materialized

_BOOKED_COLUMN = "booked_sales_dollars"
_ACCOUNT_KEY = ["rep_id", "customer_id"]
_HANDOVER_KEY = ["customer_id", "termination_date"]


def top_customers(model: SalesModel, count: int = 3) -> DataFrame:
    """Return each outside-sales rep's top customers for the 12 months before the latest month.

    Customers without positive net bookings are excluded from both the ranking and the rep's total.
    """
    trailing_year = DateRange.months_before(model.settings.latest_month.start, 12)
    accounts = model.totals(_ACCOUNT_KEY, [_BOOKED_COLUMN], trailing_year).where(
        F.isnotnull("rep_id") & F.isnotnull("customer_id") & (F.col(_BOOKED_COLUMN) > 0)
    )
    rep_totals = accounts.groupBy("rep_id").agg(
        F.count("*").alias("customer_count"),
        money_sum_or_zero(_BOOKED_COLUMN).alias("book"),
    )
    sort_order = [F.desc(_BOOKED_COLUMN), "customer_id"]
    top_accounts = top_n_per_group(
        accounts, ["rep_id"], sort_order, count, "customer_rank"
    )
    outside_rep_ids = model.sources.outside_reps().select("rep_id")
    return (
        top_accounts.join(rep_totals, "rep_id")
        .join(outside_rep_ids, "rep_id")
        .withColumn("share", ratio(_BOOKED_COLUMN, "book"))
        .select(
            "rep_id",
            "customer_rank",
            "customer_id",
            _BOOKED_COLUMN,
            "customer_count",
            "share",
        )
    )


def booking_bridge(model: SalesModel, grain: Grain = QUARTER) -> DataFrame:
    """Break down the period-over-period change in each outside-sales rep's bookings.

    The change is split into won, lost, grown and shrunk customers. A customer is active while its
    net bookings are positive. Lines with a null customer ID are treated as a single customer.
    """
    calendar = model.settings.calendar
    accounts = model.activity(_ACCOUNT_KEY, [_BOOKED_COLUMN], grain)
    prior = F.col("prior_dollars")
    current = F.col(_BOOKED_COLUMN)
    movement = (
        F.when((prior <= 0) & (current > 0), "won")
        .when((prior > 0) & (current <= 0), "lost")
        .when(current > prior, "grown")
        .otherwise("shrunk")
    )
    bridge = (
        with_prior_period(
            accounts, _ACCOUNT_KEY, grain, _BOOKED_COLUMN, "prior_dollars"
        )
        .where(F.col(grain.column).between(calendar.start + ONE_DAY, calendar.end))
        .withColumns({"movement": movement, "change": current - prior})
        .groupBy("rep_id", grain.column)
        .agg(
            money_sum_or_zero(prior).alias("prior_dollars"),
            *(
                money_sum_or_zero("change", F.col("movement") == name).alias(
                    f"{name}_dollars"
                )
                for name in ("won", "grown", "shrunk", "lost")
            ),
            money_sum_or_zero(current).alias(_BOOKED_COLUMN),
        )
    )
    return model.outside_only(bridge)


def _get_post_handover_bookings(
    daily: DataFrame, handovers: DataFrame, days: int
) -> DataFrame:
    """Return total subsequent bookings and the top two reps per customer and termination date."""
    customers = materialized(handovers.select("customer_id").distinct())
    daily = lookup_join(daily, customers, ["customer_id"], ["rep_id"], "left_semi")

    def sum_after_handover(*group_columns: str) -> DataFrame:
        bookings = daily.select("customer_id", *group_columns, "booked_date", "dollars")
        return sum_forward_window(
            handovers, bookings, days, key_rows=daily.select("customer_id")
        )

    per_rep = sum_after_handover("rep_id")
    top_reps = (
        top_n_per_group(
            per_rep, _HANDOVER_KEY, [F.desc("dollars"), "rep_id"], 2, "place"
        )
        .groupBy(*_HANDOVER_KEY)
        .agg(
            F.max(F.when(F.col("place") == 1, F.col("rep_id"))).alias("leader"),
            F.max(F.when(F.col("place") == 2, F.col("rep_id"))).alias("runner_up"),
        )
    )
    return (
        sum_after_handover()
        .withColumnRenamed("dollars", "all_after")
        .join(top_reps, _HANDOVER_KEY)
    )


def departed_rep_accounts(model: SalesModel, days: int = 90) -> DataFrame:
    """Return departed reps' accounts with bookings before and after termination, and a successor.

    Each window spans ``days`` days. Subsequent bookings are aggregated once per customer and
    termination date, then the departed rep's own bookings are subtracted. This avoids a
    many-to-many join between a national account's departed reps and all its other reps.
    """
    calendar = model.settings.calendar
    departed_reps = model.sources.roster().select("rep_id", "termination_date")
    departed_reps = departed_reps.where(calendar.holds("termination_date"))
    daily = materialized(
        model.sources.booked_lines(*_ACCOUNT_KEY, "booked_date", "revenue_amt")
        .where(calendar.starting_earlier(days).ending_later(days).holds("booked_date"))
        .dropna(subset=_ACCOUNT_KEY)
        .groupBy(*_ACCOUNT_KEY, "booked_date")
        .agg(money_sum_or_zero("revenue_amt").alias("dollars"))
    )
    day_offset = F.datediff("booked_date", "termination_date")
    is_before = day_offset.between(1 - days, 0)
    is_after = day_offset.between(1, days)
    accounts = materialized(
        lookup_join(
            daily,
            departed_reps,
            ["rep_id"],
            ["customer_id"],
            "inner",
            where=is_before | is_after,
        )
        .groupBy("rep_id", *_HANDOVER_KEY)
        .agg(
            F.bool_or(is_before).alias("was_customer"),
            money_sum_or_zero("dollars", is_before).alias("dollars_before"),
            money_sum_or_zero("dollars", is_after).alias("own_after"),
        )
        .where("was_customer")
    )
    post_handover = _get_post_handover_bookings(
        daily, materialized(accounts.select(*_HANDOVER_KEY).distinct()), days
    )
    successor = F.coalesce(F.nullif("leader", "rep_id"), "runner_up")
    return lookup_join(accounts, post_handover, _HANDOVER_KEY, ["rep_id"]).select(
        *_ACCOUNT_KEY,
        "dollars_before",
        (coalesce_zero("all_after") - F.col("own_after"))
        .cast(TOTAL_AMOUNT_TYPE)
        .alias("dollars_after"),
        successor.alias("successor_rep_id"),
    )


def account_teams(model: SalesModel) -> DataFrame:
    """Group rostered reps into the connected components of the shared-customer graph.

    Each of a customer's reps gets one edge, to that customer's lowest rep ID. This yields the same
    components as adding an edge for every pair.
    """
    rostered = (
        model.sources.roster()
        .select("rep_id")
        .where(F.col("rep_id") != HOUSE_ACCOUNT_ID)
    )
    bookings = model.totals(_ACCOUNT_KEY, [_BOOKED_COLUMN])
    accounts = materialized(
        lookup_join(bookings, rostered, ["rep_id"], ["customer_id"], "inner")
    )
    min_rep_ids = accounts.groupBy("customer_id").agg(
        F.min("rep_id").alias("first_rep")
    )
    edges = lookup_join(accounts, min_rep_ids, ["customer_id"], ["rep_id"], "inner")
    components = connected_components(edges.select("rep_id", "first_rep"))

    members = (
        accounts.groupBy("rep_id")
        .agg(money_sum_or_zero(_BOOKED_COLUMN).alias(_BOOKED_COLUMN))
        .join(components.withColumnRenamed("node", "rep_id"), "rep_id", "left")
        .withColumn("component", F.coalesce("component", "rep_id"))
    )
    teams = members.groupBy("component").agg(
        F.min("rep_id").alias("team_id"),
        F.count("*").alias("team_size"),
        money_sum_or_zero(_BOOKED_COLUMN).alias("team_booked_dollars"),
    )
    key_rows = components.select("component")
    assignments = lookup_join(
        members, teams, ["component"], ["rep_id"], key_rows=key_rows
    )
    return assignments.drop("component", _BOOKED_COLUMN)


def customer_reach(model: SalesModel, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct customers per branch and company-wide, by month, quarter and overall.

    A single scan builds HyperLogLog sketches per branch and month, which are merged for coarser
    grains. At 14 bits the standard error is 0.8%. Duplicate rows do not affect the sketches.
    """
    calendar = model.settings.calendar
    customer_events = union_all(
        model.sources.delivered(event.table)
        .where(calendar.holds(event.date) & F.isnotnull("customer_id"))
        .select(
            "home_branch_id",
            MONTH.start(event.date).alias("month"),
            F.col("customer_id").alias(name),
        )
        for name, event in (("quoted", ISSUE_EVENT), ("booked", BOOKING_EVENT))
    )
    sketches = customer_events.groupBy("home_branch_id", "month").agg(
        *(
            F.hll_sketch_agg(name, precision_bits).alias(name)
            for name in ("quoted", "booked")
        )
    )
    org_levels = F.create_map(
        F.lit("branch"), "home_branch_id", F.lit("company"), F.lit(None)
    )
    exploded_levels = F.explode(org_levels).alias("org_level", "home_branch_id")
    periods = F.create_map(
        *(F.lit("month"), "month"),
        *(F.lit("quarter"), QUARTER.start("month")),
        *(F.lit("all"), F.lit(calendar.start)),
    )
    quoted_hll = F.hll_union_agg("quoted")
    booked_hll = F.hll_union_agg("booked")
    return (
        sketches.select("month", "quoted", "booked", exploded_levels)
        .select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("org_level", "home_branch_id", "grain", "period_start")
        .agg(
            F.hll_sketch_estimate(quoted_hll).alias("quoted_customers"),
            F.hll_sketch_estimate(booked_hll).alias("booked_customers"),
            F.hll_sketch_estimate(F.hll_union(quoted_hll, booked_hll)).alias(
                "active_customers"
            ),
        )
    )
