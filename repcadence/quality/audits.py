"""Read-only data quality audits of the source tables."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcadence.operators import constraints
from repcadence.operators.joins import any_of, fits_broadcast, lookup_join, union_all
from repcadence.schemas import (
    BOOKED_LINES,
    BRANCHES,
    DIMENSIONS,
    HOUSE_ACCOUNT_ID,
    QUOTES,
    SOURCE_TABLES,
    TableSpec,
)
from repcadence.sources.tables import SourceTables

_BRANCH_ID_COLUMNS = ("home_branch_id", "operational_branch_id")


def _audit_tables(
    audit: Callable[[TableSpec], DataFrame], tables: Iterable[TableSpec]
) -> DataFrame:
    return union_all(
        audit(table).select(F.lit(table.name).alias("table_name"), "*")
        for table in tables
    )


def duplicate_keys(sources: SourceTables) -> DataFrame:
    """Find duplicate primary keys in the raw source rows. Only goals have a ``key_month``."""

    def audit(table: TableSpec) -> DataFrame:
        duplicates = constraints.duplicate_keys(sources.delivered(table), table.key)
        return duplicates.withColumnsRenamed(
            dict(zip(table.key, ("key_id", "key_month")))
        )

    return _audit_tables(audit, SOURCE_TABLES).select(
        "table_name", "key_id", "key_month", "row_count"
    )


def orphan_keys(sources: SourceTables) -> DataFrame:
    """Find IDs that violate a declared foreign key, with the distinct row count for each."""

    def audit(table: TableSpec) -> DataFrame:
        parent_keys = {
            name: sources.delivered(parent).select(*parent.key)
            for name, parent in table.parents.items()
        }
        return constraints.orphan_keys(sources.once(table, *parent_keys), parent_keys)

    return _audit_tables(audit, [table for table in SOURCE_TABLES if table.parents])


def missing_values(sources: SourceTables) -> DataFrame:
    """Count nulls in each required column of the raw source rows."""
    return _audit_tables(
        lambda table: constraints.count_nulls(sources.delivered(table), table.required),
        SOURCE_TABLES,
    )


def overlong_text(sources: SourceTables) -> DataFrame:
    """Find dimension values that exceed their column's maximum length."""

    def audit(table: TableSpec) -> DataFrame:
        return constraints.find_length_violations(
            sources.delivered(table), *table.key, table.max_lengths
        )

    return _audit_tables(audit, DIMENSIONS)


def _is_unknown_id(id_column: str) -> Column:
    return F.isnotnull(id_column) & F.isnull(f"found_{id_column}")


def _build_event_rules(date_column: str, **extra_rules: Column) -> Mapping[str, Column]:
    return {
        "unknown_rep": _is_unknown_id("rep_id") & (F.col("rep_id") != HOUSE_ACCOUNT_ID),
        "unknown_branch": any_of(map(_is_unknown_id, _BRANCH_ID_COLUMNS)),
        "before_hire": F.col(date_column) < F.col("hire_date"),
        "after_termination": F.col(date_column) > F.col("termination_date"),
        **extra_rules,
    }


def inconsistent_events(sources: SourceTables) -> DataFrame:
    """Find quotes and booked lines that pass all constraints but distort a rep's metrics.

    Returns one row per event and violated rule. If the lookups can be broadcast, deduplication runs
    last and shuffles only violations. Otherwise it runs first, as salting cannot spread duplicates.
    """
    reported_margin = F.col("direct_margin_amt")
    expected_margin = F.col("revenue_amt") - F.col("cost_amt")
    accepted_before_issue = F.col("accepted_date") < F.col("issued_date")
    rules = {
        QUOTES: _build_event_rules(
            "issued_date", accepted_before_issue=accepted_before_issue
        ),
        BOOKED_LINES: _build_event_rules(
            "booked_date", margin_mismatch=reported_margin != expected_margin
        ),
    }
    branch_ids = sources.delivered(BRANCHES).select("branch_id")
    dimensions = {
        "rep_id": sources.roster().select("rep_id", "hire_date", "termination_date"),
        **{id_column: branch_ids.toDF(id_column) for id_column in _BRANCH_ID_COLUMNS},
    }
    lookups = {
        key: ids.withColumn(f"found_{key}", F.lit(True))
        for key, ids in dimensions.items()
    }

    def audit(table: TableSpec) -> DataFrame:
        raw_events = sources.delivered(table)
        events = (
            raw_events
            if all(map(fits_broadcast, lookups.values()))
            else sources.once(table)
        )
        for key, lookup in lookups.items():
            events = lookup_join(
                events, lookup, [key], table.key, key_rows=raw_events.select(key)
            )
        violated_rules = F.array(
            *(F.when(condition, name) for name, condition in rules[table].items())
        )
        violations = events.select(*table.key, F.explode(violated_rules)).toDF(
            "row_id", "rule_name"
        )
        return violations.where(F.isnotnull("rule_name")).distinct()

    return _audit_tables(audit, rules)
