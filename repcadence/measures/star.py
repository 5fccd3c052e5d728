"""Star schema helpers for joining dimension attributes to fact rows and filtering on them."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcadence.model import SalesModel
from repcadence.operators.joins import filter_by_ids, lookup_join
from repcadence.schemas import BRANCHES, CUSTOMERS, PROJECT_TYPES, ROSTER, TableSpec

# Maps each attribute to an allowed value, a list of values, or a predicate on its column.
# Series id columns also accept a single-column DataFrame of allowed ids.
Filters = Mapping[str, Any]


class DimensionAttribute(NamedTuple):
    """A dimension column and the fact's foreign key used to look it up."""

    id_column: str
    dimension: TableSpec
    column: str


ATTRIBUTES = {
    "rep_name": DimensionAttribute("rep_id", ROSTER, "rep_name"),
    "job_family_grouping": DimensionAttribute("rep_id", ROSTER, "job_family_grouping"),
    "hire_date": DimensionAttribute("rep_id", ROSTER, "hire_date"),
    "termination_date": DimensionAttribute("rep_id", ROSTER, "termination_date"),
    "home_branch_name": DimensionAttribute("home_branch_id", BRANCHES, "branch_name"),
    "region": DimensionAttribute("home_branch_id", BRANCHES, "region"),
    "operational_branch_name": DimensionAttribute(
        "operational_branch_id", BRANCHES, "branch_name"
    ),
    "operational_region": DimensionAttribute(
        "operational_branch_id", BRANCHES, "region"
    ),
    "project_type": DimensionAttribute(
        "project_type_id", PROJECT_TYPES, "project_type"
    ),
    "building_type": DimensionAttribute(
        "project_type_id", PROJECT_TYPES, "building_type"
    ),
    "customer_name": DimensionAttribute("customer_id", CUSTOMERS, "customer_name"),
    "customer_segment": DimensionAttribute(
        "customer_id", CUSTOMERS, "customer_segment"
    ),
}


def required_fact_columns(names: Iterable[str]) -> list[str]:
    """Return the fact columns needed to group or filter by the given attributes or fact columns."""
    return list(
        dict.fromkeys(ATTRIBUTES[n].id_column if n in ATTRIBUTES else n for n in names)
    )


def _build_dimension_lookup(model: SalesModel, names: Sequence[str]) -> DataFrame:
    """Build a lookup of attributes that share a foreign key, using the fact's name for that key."""
    id_column, dimension, _ = ATTRIBUTES[names[0]]
    columns = [*dimension.key, *(ATTRIBUTES[name].column for name in names)]
    return model.sources.delivered(dimension).select(*columns).toDF(id_column, *names)


def join_dimension_attributes(
    model: SalesModel, df: DataFrame, names: Iterable[str]
) -> DataFrame:
    """Join the dimension attributes in ``names``. Null or unmatched ids get null attributes."""
    missing = [name for name in names if name in ATTRIBUTES and name not in df.columns]
    salt_cols = [name for name in df.columns if name.endswith("_id")]
    for id_column in required_fact_columns(missing):
        lookup_df = _build_dimension_lookup(
            model, [n for n in missing if ATTRIBUTES[n].id_column == id_column]
        )
        key_rows = model.key_rows(id_column)
        df = lookup_join(df, lookup_df, [id_column], salt_cols, key_rows=key_rows)
    return df


def _normalize_filter_values(allowed: Any) -> list[Any]:
    return (
        list(allowed)
        if isinstance(allowed, (list, tuple, set, frozenset))
        else [allowed]
    )


def condition(name: str, allowed: Any) -> Column:
    """Convert one ``Filters`` entry to a predicate. A ``None`` value matches nulls."""
    if callable(allowed):
        return allowed(F.col(name))
    values = _normalize_filter_values(allowed)
    is_allowed = F.col(name).isin([value for value in values if value is not None])
    return is_allowed | F.isnull(name) if None in values else is_allowed


def apply_filters(model: SalesModel, df: DataFrame, where: Filters) -> DataFrame:
    """Return the rows that match every filter.

    An attribute filter that cannot match an unknown id is pushed down to the dimension and applied
    as an id filter, which avoids joining the attribute to the fact.
    """
    columns = df.columns
    for name, allowed in where.items():
        if isinstance(allowed, DataFrame):
            df = filter_by_ids(df, allowed.toDF(name))
        elif (
            name in ATTRIBUTES
            and not callable(allowed)
            and None not in _normalize_filter_values(allowed)
        ):
            df = filter_by_ids(
                df,
                _build_dimension_lookup(model, [name])
                .where(condition(name, allowed))
                .drop(name),
            )
        else:
            df = (
                join_dimension_attributes(model, df, [name])
                .where(condition(name, allowed))
                .select(*columns)
            )
    return df
