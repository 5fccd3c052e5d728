"""Branch reports and rollups over the organisation hierarchy."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repcadence.functions.numbers import money_sum_or_zero, coalesce_zero, ratio
from repcadence.functions.periods import MONTH
from repcadence.functions.roster import is_outside_sales, terminated_before
from repcadence.measures.star import required_fact_columns, join_dimension_attributes
from repcadence.model import SalesModel
from repcadence.operators.graphs import find_ancestors
from repcadence.operators.timeseries import cross_join_periods, roll_up, sum_aggregates
from repcadence.schemas import HOUSE_ACCOUNT_ID, METRICS, ORG_UNITS, TOTAL_AMOUNT_TYPE

# Hierarchy levels below the company, from the top down, mapped to their grouping attributes.
BRANCH_HIERARCHY = {"region": "region", "branch": "home_branch_id"}


def hierarchy_rollup(
    model: SalesModel, levels: Mapping[str, str] = BRANCH_HIERARCHY
) -> DataFrame:
    """Roll up monthly metrics with a subtotal at each hierarchy level and a company total."""
    attributes = list(levels.values())
    activity = join_dimension_attributes(
        model, model.activity(required_fact_columns(attributes)), attributes
    )
    grouping_sets = [
        [MONTH.column, *attributes[:depth]] for depth in range(len(attributes) + 1)
    ]
    level = F.coalesce(
        *(
            F.when(F.grouping(attribute) == 0, name)
            for name, attribute in reversed(levels.items())
        ),
        F.lit("company"),
    )
    return (
        activity.groupingSets(grouping_sets, MONTH.column, *attributes)
        .agg(level.alias("org_level"), *sum_aggregates(activity, METRICS))
        .select("org_level", *attributes, MONTH.column, *METRICS)
    )


def resolve_unit_branches(units: DataFrame) -> DataFrame:
    """Map each ``unit_id`` to every distinct ``branch_id`` at or below it in the hierarchy."""
    branches = units.select(F.col("unit_id").alias("node"), "branch_id").dropna()
    ancestors = find_ancestors(units, "unit_id", "parent_unit_id")
    return (
        ancestors.join(branches, "node")
        .selectExpr("ancestor AS unit_id", "branch_id")
        .distinct()
    )


def aggregate_by_owner(
    model: SalesModel, owners: DataFrame, owner_branches: DataFrame, metrics: list[str]
) -> DataFrame:
    """Return one row per owner and month, with ``branch_count`` and the summed branch metrics.

    ``owners`` has a single ID column. ``owner_branches`` maps it to ``branch_id`` and must not
    contain duplicate pairs.
    """
    (owner_key,) = owners.columns
    per_branch = model.activity(["home_branch_id"], metrics)
    owner_activity = owner_branches.join(
        per_branch, F.col("branch_id") == F.col("home_branch_id")
    )
    branch_counts = owner_branches.groupBy(owner_key).agg(
        F.count("*").alias("branch_count")
    )
    return (
        cross_join_periods(
            owners.join(branch_counts, owner_key, "left"),
            MONTH,
            model.settings.calendar,
        )
        .join(
            roll_up(owner_activity, [owner_key, MONTH.column], metrics),
            [owner_key, MONTH.column],
            "left",
        )
        .withColumns({name: coalesce_zero(name) for name in ("branch_count", *metrics)})
    )


def ladder_rollup(model: SalesModel) -> DataFrame:
    """Roll up monthly quotes and bookings to each unit in the reporting hierarchy, at any depth."""
    units = model.sources.delivered(ORG_UNITS)
    metrics = ["issued_quote_count", "accepted_quote_count", "booked_sales_dollars"]
    return aggregate_by_owner(
        model, units.select("unit_id"), resolve_unit_branches(units), metrics
    )


def house_account_share(model: SalesModel) -> DataFrame:
    """Split monthly branch bookings by owner type to reconcile rep reports with branch totals."""
    branch_month_key = ["home_branch_id", "month_start_date"]
    roster = (
        model.sources.roster()
        .drop("home_branch_id")
        .withColumn("rostered", F.lit(True))
    )
    owner_kind = (
        F.when(F.col("rep_id") == HOUSE_ACCOUNT_ID, "house")
        .when(F.isnull("rostered"), "unknown")
        .when(terminated_before("month_start_date"), "departed")
        .when(is_outside_sales(), "outside")
        .otherwise("other")
    )
    branch_total = F.sum("booked_sales_dollars").over(
        Window.partitionBy(*branch_month_key)
    )
    return (
        model.activity(
            ["rep_id", "home_branch_id"], ["booked_sales_count", "booked_sales_dollars"]
        )
        .join(roster, "rep_id", "left")
        .groupBy(*branch_month_key, owner_kind.alias("owner_kind"))
        .agg(
            F.sum("booked_sales_count").alias("line_count"),
            money_sum_or_zero("booked_sales_dollars").alias("booked_sales_dollars"),
        )
        .withColumn("share", ratio("booked_sales_dollars", branch_total))
    )


def cross_branch_bookings(model: SalesModel) -> DataFrame:
    """Sum monthly bookings each branch sold and served itself, sent to others, or received."""
    home = F.col("home_branch_id")
    serving = F.col("operational_branch_id")

    def build_entry(role: Column, branch: Column, partner: Column) -> Column:
        return F.struct(
            role.alias("role"), branch.alias("branch_id"), partner.alias("partner")
        )

    def sum_dollars(role: str) -> Column:
        return money_sum_or_zero("booked_sales_dollars", F.col("role") == role)

    net_received = (sum_dollars("received") - sum_dollars("sent")).cast(
        TOTAL_AMOUNT_TYPE
    )
    entries = F.when(
        home == serving, F.array(build_entry(F.lit("own"), home, F.lit(None)))
    ).otherwise(
        F.array(
            build_entry(F.lit("sent"), home, serving),
            build_entry(F.lit("received"), serving, home),
        )
    )
    return (
        model.activity(
            ["home_branch_id", "operational_branch_id"], ["booked_sales_dollars"]
        )
        .where(home.isNotNull() & serving.isNotNull())
        .select("*", F.inline(entries))
        .groupBy("branch_id", "month_start_date")
        .agg(
            *(
                sum_dollars(role).alias(f"{role}_dollars")
                for role in ("own", "sent", "received")
            ),
            net_received.alias("net_received_dollars"),
            F.count_distinct("partner").alias("partner_branches"),
        )
    )
