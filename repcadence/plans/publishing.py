"""Publish the star schema for BI tools, with a dimension row for every ID used in the facts.

BI tools inner-join facts to dimensions, which would drop the amounts of the house account and of
IDs missing from the source dimensions. The published dimensions therefore get an extra member for
each of these. IDs are aggregated before joining, so a hot key contributes only one row.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import money_sum_or_zero
from repcadence.operators.constraints import orphan_keys
from repcadence.operators.joins import union_all
from repcadence.operators.timeseries import roll_up
from repcadence.plans.calendar import build_calendar
from repcadence.plans.marks import lineage_metadata, is_built, get_published_settings
from repcadence.schemas import (
    BRANCHES,
    CALENDAR,
    CUSTOMERS,
    DAILY_FACT,
    DIMENSIONS,
    HOUSE_ACCOUNT_ID,
    MONTHLY_FACT,
    PROJECT_TYPES,
    ROSTER,
    TableSpec,
)
from repcadence.session import estimate_input_bytes, run_concurrently, staged
from repcadence.sources.tables import SourceTables
from repcadence.sources.warehouse import Markers, StoredTable, Warehouse

LISTED = "listed"
HOUSE = "house"
INFERRED = "inferred"
BLANK = "blank"
# Maps each foreign key of the facts to its dimension and that dimension's member name column.
DIMENSION_ROLES = {
    "rep_id": (ROSTER, "rep_name"),
    "home_branch_id": (BRANCHES, "branch_name"),
    "operational_branch_id": (BRANCHES, "branch_name"),
    "project_type_id": (PROJECT_TYPES, "project_type"),
    "customer_id": (CUSTOMERS, "customer_name"),
}
_MEMBER_KEY = ["id_column", "member_id"]
_USAGE_COLUMNS = ["daily_rows", "monthly_rows", "booked_sales_dollars"]


class StarIntegrityError(ValueError):
    """Raised when a fact-to-dimension join would drop or duplicate rows."""


def completed(dimension: TableSpec) -> TableSpec:
    """Return the dimension's published table spec, which adds ``member_kind``."""
    return dimension.extended(member_kind="string")


STAR_TABLES = (CALENDAR, *map(completed, DIMENSIONS), DAILY_FACT, MONTHLY_FACT)


def _compute_member_usage(daily_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Compute both facts' row counts and the booked dollars per ``id_column`` and ``member_id``."""
    daily_usage_df = daily_df.groupBy(*DIMENSION_ROLES).agg(
        F.count("*").alias("daily_rows")
    )
    booked_dollars = money_sum_or_zero("booked_sales_dollars").alias(
        "booked_sales_dollars"
    )
    monthly_usage_df = monthly_df.groupBy(*DIMENSION_ROLES).agg(
        F.count("*").alias("monthly_rows"), booked_dollars
    )
    unpivoted_df = union_all([daily_usage_df, monthly_usage_df]).unpivot(
        _USAGE_COLUMNS, list(DIMENSION_ROLES), *_MEMBER_KEY
    )
    return roll_up(unpivoted_df, _MEMBER_KEY, _USAGE_COLUMNS)


def _add_inferred_members(
    dimension_df: DataFrame, dimension: TableSpec, usage_df: DataFrame
) -> DataFrame:
    """Append a row with null attributes for each referenced ID missing from the dimension."""
    (key,) = dimension.key
    roles = [
        role for role, (target, _) in DIMENSION_ROLES.items() if target is dimension
    ]
    referenced_ids_df = usage_df.where(F.col("id_column").isin(roles)).select(
        F.col("member_id").alias(key)
    )
    is_house_account = F.lit(dimension is ROSTER) & (F.col(key) == HOUSE_ACCOUNT_ID)
    inferred_df = (
        referenced_ids_df.dropna().distinct().join(dimension_df, key, "left_anti")
    )
    inferred_df = inferred_df.withColumn(
        "member_kind", F.when(is_house_account, HOUSE).otherwise(INFERRED)
    )
    return union_all(
        [dimension_df.withColumn("member_kind", F.lit(LISTED)), inferred_df]
    )


def _validate_star(tables: dict[str, DataFrame], usage_df: DataFrame) -> None:
    """Raise ``StarIntegrityError`` on null or duplicate dimension keys, or orphan foreign keys."""

    def format_violations(df: DataFrame, message: str, value_column: str) -> DataFrame:
        return df.select(
            F.format_string(f"{message} %s", F.col(value_column).cast("string"))
        ).toDF("fault")

    violations = []
    for dimension in (CALENDAR, *DIMENSIONS):
        (key,) = dimension.key
        key_counts_df = tables[dimension.name].groupBy(key).count()
        invalid_keys_df = key_counts_df.where(F.isnull(key) | (F.col("count") > 1))
        violations.append(
            format_violations(
                invalid_keys_df, f"{dimension.name} has the null or repeated key", key
            )
        )
    for role, (dimension, _) in DIMENSION_ROLES.items():
        ids_df = usage_df.where(F.col("id_column") == role).select("member_id")
        orphans_df = orphan_keys(
            ids_df, {"member_id": tables[dimension.name].select(*dimension.key)}
        )
        violations.append(
            format_violations(
                orphans_df, f"{dimension.name} lacks the {role}", "missing_id"
            )
        )
    for fact in (DAILY_FACT, MONTHLY_FACT):
        orphans_df = orphan_keys(
            tables[fact.name], {fact.month_of: tables[CALENDAR.name][["date"]]}
        )
        violations.append(
            format_violations(orphans_df, f"{CALENDAR.name} lacks", "missing_id")
        )
    if sample_violations := union_all(violations).take(10):
        raise StarIntegrityError("; ".join(row.fault for row in sample_violations))


def _write_table(df: DataFrame, table: StoredTable, metadata: Markers) -> None:
    table.replace(
        table.slices(estimate_input_bytes(df)).of(df) if table.is_bucketed else df,
        metadata,
    )


def publish_star_schema(
    warehouse: Warehouse,
    output: Warehouse,
    sources: SourceTables | None = None,
    holidays_df: DataFrame | None = None,
) -> None:
    """Overwrite the star schema in ``output`` from a refreshed ``warehouse``, which is only read.

    The star schema consists of the calendar, the daily fact filtered to it, the monthly fact and
    the four dimensions, read from the warehouse by default. Each member has a ``member_kind``:
    listed, house or inferred. Null IDs get no member. Keys are validated before any write, so a
    ``StarIntegrityError`` leaves the previous publication intact. The tables are then published
    individually with a shared publication ID; ``compute_member_totals`` rejects a partially
    published star schema.
    """
    daily_table = warehouse.table(DAILY_FACT)
    monthly_table = warehouse.table(MONTHLY_FACT)
    calendar = get_published_settings(monthly_table).calendar
    if output.root == warehouse.root:
        raise ValueError("publish the star to another folder than its warehouse")
    if not is_built(daily_table) or lineage_metadata(daily_table) != lineage_metadata(
        monthly_table
    ):
        raise ValueError(
            "the daily and monthly facts are out of step; finish the job or refresh"
        )

    tables = {
        CALENDAR.name: build_calendar(
            warehouse.spark, calendar.whole_months, holidays_df
        ),
        DAILY_FACT.name: daily_table.read(calendar).where(
            calendar.holds(DAILY_FACT.month_of)
        ),
        MONTHLY_FACT.name: monthly_table.read(),
    }
    metadata = {"publication": uuid.uuid4().hex}
    with staged(
        _compute_member_usage(tables[DAILY_FACT.name], tables[MONTHLY_FACT.name])[
            _MEMBER_KEY
        ]
    ) as usage_df:
        for dimension in DIMENSIONS:
            dimension_df = (sources or warehouse).once(dimension)
            tables[dimension.name] = _add_inferred_members(
                dimension_df, dimension, usage_df
            )
        _validate_star(tables, usage_df)
        run_concurrently(
            output.spark,
            lambda spec: _write_table(tables[spec.name], output.table(spec), metadata),
            STAR_TABLES,
        )


def compute_member_totals(star_warehouse: Warehouse) -> DataFrame:
    """Return fact row counts and booked dollars per member and role of a published star schema.

    Unreferenced members have zero totals, and a blank member represents a role's null IDs, if any.
    The totals for each role therefore reconcile with the facts.
    """
    if (
        len(
            {
                star_warehouse.table(table).marks().get("publication")
                for table in STAR_TABLES
            }
        )
        != 1
    ):
        raise StarIntegrityError(
            "the last publication did not finish; publish the star again"
        )

    def get_role_members(role: str) -> DataFrame:
        dimension, name_column = DIMENSION_ROLES[role]
        dimension_df = star_warehouse.delivered(completed(dimension))
        role_members_df = dimension_df.select(
            F.lit(role), *dimension.key, "member_kind", name_column
        )
        return role_members_df.toDF(*_MEMBER_KEY, "member_kind", "member_name")

    usage_df = _compute_member_usage(
        star_warehouse.delivered(DAILY_FACT), star_warehouse.delivered(MONTHLY_FACT)
    )
    members_df = union_all(map(get_role_members, DIMENSION_ROLES)).join(
        usage_df, _MEMBER_KEY, "full"
    )
    return members_df.fillna(BLANK, ["member_kind"]).fillna(0, _USAGE_COLUMNS)
