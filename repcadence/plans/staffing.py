"""Apply roster and goal updates without reading quotes or booked lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcadence.operators.constraints import duplicate_keys
from repcadence.plans.loading import KeyConflict
from repcadence.plans.marks import is_tiered
from repcadence.plans.restating import DenseFact
from repcadence.plans.tiering import STATUS_COLUMNS
from repcadence.schemas import GOALS, MONTHLY_FACT, REP_MONTH_KEY, ROSTER
from repcadence.session import staged
from repcadence.sources.tables import FrameTables
from repcadence.sources.warehouse import Warehouse


def update_roster_and_goals(
    warehouse: Warehouse, roster: DataFrame, goals: DataFrame
) -> DataFrame:
    """Overwrite the stored roster and goals, and update the tiered monthly fact to match.

    Returns each rep-month whose flags or tiers changed, with its ``fact_rows``, previous status
    (the ``*_before`` columns) and new status. The rules run on the rep-month status table, and only
    the affected months of the fact are read. Exact duplicates are dropped, but conflicting rows
    for the same rep or goal raise ``KeyConflict`` before anything is written.

    The fact is published before the roster and goals, so an interrupted run is safe to retry.
    """
    if not is_tiered(warehouse.table(MONTHLY_FACT)):
        raise ValueError(
            "the warehouse has no tiered monthly fact; run a refresh first"
        )
    inputs = FrameTables(warehouse.spark, {ROSTER.name: roster, GOALS.name: goals})
    inputs.check_schemas(ROSTER, GOALS)
    with staged(inputs.once(ROSTER)) as staged_roster, staged(
        inputs.once(GOALS)
    ) as staged_goals:
        tables = {ROSTER: staged_roster, GOALS: staged_goals}
        for table, df in tables.items():
            if conflict := duplicate_keys(
                df.dropna(subset=table.key), table.key
            ).first():
                raise KeyConflict(
                    f"{table.name} has different rows for one key: {conflict}"
                )
        sources = FrameTables(
            warehouse.spark, {table.name: df for table, df in tables.items()}
        )
        status_changes = DenseFact.monthly(warehouse, sources).restamp()
        for table, df in tables.items():
            stored_table = warehouse.table(table)
            stored_table.replace(df, stored_table.marks())
    previous_status = (
        F.col("before")[name].alias(f"{name}_before") for name in STATUS_COLUMNS
    )
    return status_changes.select(
        *REP_MONTH_KEY, "fact_rows", *previous_status, *STATUS_COLUMNS
    )
