"""Row-level access filters by login and home branch. These do not perform authentication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import coalesce_zero
from repcadence.measures.star import Filters
from repcadence.model import SalesModel
from repcadence.operators.joins import filter_by_ids, lookup_join
from repcadence.reports.organisation import aggregate_by_owner, resolve_unit_branches
from repcadence.schemas import ACCESS_GRANTS, ORG_UNITS
from repcadence.session import materialized
from repcadence.sources.tables import SourceTables


def entitled_rows(df: DataFrame, grants: DataFrame, login: str) -> DataFrame:
    """Return rows whose ``home_branch_id`` is granted to ``login`` (matched exactly).

    Pass the grants table for direct grants only, or ``resolve_branch_grants`` output to include inherited ones.
    """
    login_grants = grants.where(F.col("login_name") == login)
    return filter_by_ids(
        df, login_grants.select(F.col("branch_id").alias("home_branch_id"))
    )


def resolve_branch_grants(grants: DataFrame, org_units: DataFrame) -> DataFrame:
    """Return distinct (``login_name``, ``branch_id``) pairs granted directly or via an org unit."""
    columns = ["login_name", "branch_id"]
    inherited_grants = grants.drop("branch_id").join(
        resolve_unit_branches(org_units), "unit_id"
    )
    return (
        grants.select(*columns)
        .union(inherited_grants.select(*columns))
        .dropna()
        .distinct()
    )


def build_login_filter(sources: SourceTables, login: str) -> Filters:
    """Build a filter that restricts any measure to a login's direct and inherited branch grants."""
    branch_grants = resolve_branch_grants(
        sources.delivered(ACCESS_GRANTS), sources.delivered(ORG_UNITS)
    )
    return {
        "home_branch_id": branch_grants.where(F.col("login_name") == login).select(
            "branch_id"
        )
    }


def _count_booking_customers(model: SalesModel, branch_grants: DataFrame) -> DataFrame:
    """Return exact monthly distinct counts of booking customers across each login's branches.

    Customers are pre-aggregated by the set of granted branches they book at. Only those sets are
    joined to logins, so a login with company-wide access does not fan out to one row per customer.
    """
    bookings = (
        model.activity(["home_branch_id", "customer_id"], ["booked_sales_dollars"])
        .where(F.isnotnull("customer_id"))
        .join(branch_grants, F.col("home_branch_id") == F.col("branch_id"), "left_semi")
    )
    branch_sets = (
        bookings.groupBy("month_start_date", "customer_id")
        .agg(F.sort_array(F.collect_list("home_branch_id")).alias("branches"))
        .groupBy("month_start_date", "branches")
        .agg(F.count("*").alias("customers"))
        .withColumn("branch_id", F.explode("branches"))
    )
    login_branch_sets = lookup_join(
        branch_sets, branch_grants, ["branch_id"], ["branches"], "inner"
    )
    return (
        login_branch_sets.drop("branch_id")
        .distinct()
        .groupBy("login_name", "month_start_date")
        .agg(F.sum("customers").alias("booking_customers"))
    )


def entitled_scorecards(model: SalesModel) -> DataFrame:
    """Return monthly totals for each login's branches without double-counting overlapping grants."""
    grants = model.sources.delivered(ACCESS_GRANTS)
    branch_grants = materialized(
        resolve_branch_grants(grants, model.sources.delivered(ORG_UNITS))
    )
    logins = grants.select("login_name").dropna().distinct()
    return (
        aggregate_by_owner(
            model, logins, branch_grants, ["issued_quote_count", "booked_sales_dollars"]
        )
        .join(
            _count_booking_customers(model, branch_grants),
            ["login_name", "month_start_date"],
            "left",
        )
        .withColumn("booking_customers", coalesce_zero("booking_customers"))
    )
