"""The published star schema preserves totals under inner joins and fully replaces the previous one."""

import pytest
from pyspark.sql import functions as F

from repcadence.functions.periods import DateRange
from repcadence.plans.publishing import (
    DIMENSION_ROLES,
    StarIntegrityError,
    completed,
    compute_member_totals,
    publish_star_schema,
)
from repcadence.plans.refresh import refresh, refresh_daily
from repcadence.schemas import (
    BRANCHES,
    CALENDAR,
    DAILY_FACT,
    BOOKED_LINES_WITH_ENTRY_TIMES,
    MONTHLY_FACT,
    ROSTER,
)
from repcadence.settings import Settings
from repcadence.sources.warehouse import Warehouse
from tests.comparing import assert_dataframes_equal, to_sorted_tuples

SMALL_TABLES = {
    ROSTER: "1,Rep A\n2,Idle Rep",
    BRANCHES: "1,North",
    BOOKED_LINES_WITH_ENTRY_TIMES: """
        1,1,1,9,,-3,2025-02-20,100
        2,-3,9,1,,-3,2025-03-03,20
        3,55,1,1,,-3,2025-02-03,3
    """,
}


def test_inner_joins_preserve_rows_and_republishing_removes_stale_data(
    spark, awkward, rebuilt, tables_of, warehouse
):
    star = Warehouse.scratch(spark)
    versions = [t.version() for t in rebuilt.stored_tables()]
    publish_star_schema(rebuilt, star, awkward)
    assert [table.version() for table in rebuilt.stored_tables()] == versions
    assert_dataframes_equal(
        star.delivered(MONTHLY_FACT), rebuilt.delivered(MONTHLY_FACT)
    )
    non_null_keys_df = joined_df = star.delivered(DAILY_FACT).dropna(
        subset=list(DIMENSION_ROLES)
    )
    for role, (dimension, _) in (
        DIMENSION_ROLES | {"activity_date": (CALENDAR, "")}
    ).items():
        joined_df = joined_df.join(
            star.delivered(dimension).select(*dimension.key).toDF(role), role
        )
    assert joined_df.count() == non_null_keys_df.count() > 0

    small_tables = tables_of(SMALL_TABLES)
    refresh(
        small_tables, warehouse, Settings(DateRange.parse("2025-02-10..2025-03-31"))
    )
    publish_star_schema(warehouse, star, small_tables)
    assert to_sorted_tuples(
        star.delivered(completed(ROSTER)), "rep_id", "member_kind"
    ) == [
        (-3, "house"),
        (1, "listed"),
        (2, "listed"),
    ]
    assert to_sorted_tuples(
        compute_member_totals(star).where(~F.col("id_column").startswith("operational"))
    ) == [
        ("customer_id", -3, "inferred", None, 2, 4, 120),
        ("home_branch_id", 1, "listed", "North", 1, 2, 100),
        ("home_branch_id", 9, "inferred", None, 1, 2, 20),
        ("project_type_id", None, "blank", None, 2, 4, 120),
        ("rep_id", -3, "house", None, 1, 2, 20),
        ("rep_id", 1, "listed", "Rep A", 1, 2, 100),
        ("rep_id", 2, "listed", "Idle Rep", 0, 0, 0),
    ]

    star.table(DAILY_FACT).clear({"publication": "stopped halfway"})
    with pytest.raises(StarIntegrityError, match="did not finish"):
        compute_member_totals(star)


def test_publish_writes_nothing_when_validation_fails(spark, tables_of, warehouse):
    invalid_tables = tables_of(
        SMALL_TABLES | {BRANCHES: "1,North\n1,South", ROSTER: ",Nobody"}
    )
    star = Warehouse.scratch(spark)
    refresh(invalid_tables, warehouse)
    with pytest.raises(
        StarIntegrityError, match="dim_branch.* 1; dim_sales_rep.* null"
    ):
        publish_star_schema(warehouse, star, invalid_tables)
    with pytest.raises(ValueError, match="another folder"):
        publish_star_schema(warehouse, warehouse, invalid_tables)
    refresh_daily(invalid_tables, warehouse)
    with pytest.raises(ValueError, match="out of step"):
        publish_star_schema(warehouse, star, invalid_tables)
    assert not star.stored_tables()
