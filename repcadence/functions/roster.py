"""Predicates on roster columns. A null hire or termination date never excludes a rep."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from repcadence.functions.numbers import column
from repcadence.schemas import OUTSIDE_SALES


def _coalesce_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def is_outside_sales() -> Column:
    return F.col("job_family_grouping") == OUTSIDE_SALES


def hired_after(day: Column | str) -> Column:
    return _coalesce_false(F.col("hire_date") > column(day))


def terminated_before(day: Column | str) -> Column:
    return _coalesce_false(F.col("termination_date") < column(day))


def is_new_hire(day: Column | str, new_hire_days: int) -> Column:
    """Check whether tenure on ``day`` is under ``new_hire_days``. Future hires also match."""
    return _coalesce_false(F.datediff(day, "hire_date") < new_hire_days)


def employed_in_month(month: Column | str) -> Column:
    """Whether the rep is on staff for part of the month; hire and termination months count."""
    return ~hired_after(F.last_day(month)) & ~terminated_before(month)


def employed_throughout(start: Column | str, end: Column | str) -> Column:
    return ~hired_after(start) & ~terminated_before(end)
