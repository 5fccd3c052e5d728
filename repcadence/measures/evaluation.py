"""Evaluate measures for all cells of a report at once.

Each fact table and the calendar are aggregated separately and combined only afterwards, because
joining days to a monthly fact would fan out its rows and inflate the sums.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repcadence.functions.numbers import coalesce_zero
from repcadence.functions.periods import DAY, MONTH, QUARTER, DateRange
from repcadence.measures.library import (
    DAILY,
    DATES,
    MONTHLY,
    NAMED_MEASURES,
    SELECTED,
    WEEKLY,
    Aggregate,
    Measure,
)
from repcadence.measures.star import (
    Filters,
    condition,
    required_fact_columns,
    join_dimension_attributes,
    apply_filters,
)
from repcadence.model import SalesModel
from repcadence.operators.joins import all_of, lookup_join, union_all
from repcadence.operators.timeseries import sum_aggregates
from repcadence.schemas import (
    CALENDAR,
    METRICS,
    MONTHLY_FACT,
    MONTHLY_LAYOUT,
    REP_MONTH_KEY,
    SERIES_KEY,
)

SELECTION = "selection"
DATE_ATTRIBUTES = (*CALENDAR.columns, QUARTER.column, SELECTION)
_MONTH_LEVEL_ATTRIBUTES = {
    MONTH.column,
    "month_end_date",
    "year_month",
    QUARTER.column,
    SELECTION,
}
_REP_STATUS_COLUMNS = [
    name for name in MONTHLY_FACT.columns if name not in MONTHLY_LAYOUT.table.columns
]


def evaluate(
    model: SalesModel,
    measures: Mapping[str, Measure] | Sequence[str],
    by: Sequence[str] = (),
    where: Filters | None = None,
    dates: DateRange | Mapping[str, DateRange] | None = None,
    holidays: DataFrame | None = None,
) -> DataFrame:
    """Return one row per combination of ``by``, with one column per measure.

    ``measures`` is a list of library measure names or a mapping from output names to measures.
    ``by`` and ``where`` accept series ids, dimension attributes, calendar columns and the monthly
    fact's flags and tiers. ``dates`` is a date range or a mapping of named ranges; named ranges are
    evaluated in one pass and add a ``selection`` column. ``holidays`` are excluded from the working
    days.

    Metrics and rates cover exactly the selected days. When they are grouped by day or week, only
    groups with at least one event are returned.
    """
    if not isinstance(measures, Mapping):
        if unknown := sorted(set(measures) - set(NAMED_MEASURES)):
            raise ValueError(
                f"unknown measures {unknown}; choose from {sorted(NAMED_MEASURES)}"
            )
        measures = {name: NAMED_MEASURES[name] for name in measures}
    aggregates = sorted(
        {agg for measure in measures.values() for agg in measure.aggregates}
    )
    has_named_dates = isinstance(dates, Mapping)
    selections, out_of_range = _clip_to_calendar(
        dates if has_named_dates else {"": dates}, model.settings.calendar
    )
    date_filters = {k: v for k, v in (where or {}).items() if k in DATE_ATTRIBUTES}
    fact_filters = {k: v for k, v in (where or {}).items() if k not in DATE_ATTRIBUTES}

    group_cols = [SELECTION, *by]
    date_cols = [name for name in group_cols if name in DATE_ATTRIBUTES]
    days_df = _get_selected_days(model, selections, date_filters, holidays)
    date_range = DateRange.spanning(selections.values())

    has_sub_month_grain = not set(date_cols) <= _MONTH_LEVEL_ATTRIBUTES
    needs_daily_fact = has_sub_month_grain or _selects_partial_month(
        selections, date_filters, model
    )

    def resolve_fact_table(agg: Aggregate) -> str:
        return (
            (DAILY if needs_daily_fact else MONTHLY)
            if agg.table == SELECTED
            else agg.table
        )

    def aggregate_fact(table: str) -> DataFrame:
        table_aggs = [agg for agg in aggregates if resolve_fact_table(agg) == table]
        attributes = [name for name in group_cols if name not in date_cols]
        attributes += [agg.column for agg in table_aggs if agg.distinct]
        value_cols = list(
            dict.fromkeys(agg.column for agg in table_aggs if not agg.distinct)
        )
        df, period_col = _get_fact_rows(
            model, table, [*attributes, *fact_filters], value_cols, date_range
        )
        df = join_dimension_attributes(
            model, apply_filters(model, df, fact_filters), attributes
        )
        periods_df = days_df.select(*dict.fromkeys([period_col, *date_cols])).distinct()
        return _aggregate_cells(
            df.join(F.broadcast(periods_df), period_col), group_cols, table_aggs
        )

    fact_tables = set(map(resolve_fact_table, aggregates)) - {DATES}
    zero_filled_cols = {
        agg.name: coalesce_zero(agg.name) for agg in aggregates if agg.table == SELECTED
    }
    if not fact_tables or zero_filled_cols and not has_sub_month_grain:
        fact_tables.add(MONTHLY)
    agg_df = _merge_fact_aggregates(
        [aggregate_fact(table) for table in sorted(fact_tables)], group_cols
    )
    agg_df = agg_df.withColumns(zero_filled_cols)
    if date_aggs := [agg for agg in aggregates if agg.table == DATES]:
        agg_df = agg_df.join(
            F.broadcast(_aggregate_cells(days_df, date_cols, date_aggs)), date_cols
        )
    if out_of_range:
        in_range = ~F.col(SELECTION).isin(out_of_range)
        agg_df = agg_df.withColumns(
            {agg.name: F.when(in_range, F.col(agg.name)) for agg in aggregates}
        )
    measure_cols = [measure.formula().alias(name) for name, measure in measures.items()]
    return agg_df.select(*(group_cols if has_named_dates else by), *measure_cols)


def _clip_to_calendar(
    selections: Mapping[str, DateRange | None], calendar: DateRange
) -> tuple[dict[str, DateRange], list[str]]:
    """Return the selections clipped to the calendar, and the names of those entirely outside it.

    Out-of-range selections still produce rows, with null aggregates. They get a one-day placeholder
    range solely to generate those rows.
    """
    clipped = {
        name: (dates or calendar).overlap(calendar)
        for name, dates in selections.items()
    }
    placeholder = next(filter(None, clipped.values()), calendar).end
    out_of_range = [name for name, dates in clipped.items() if dates is None]
    return (
        clipped | dict.fromkeys(out_of_range, DateRange(placeholder, placeholder)),
        out_of_range,
    )


def _selects_partial_month(
    selections: Mapping[str, DateRange], where: Filters, model: SalesModel
) -> bool:
    calendar = model.settings.calendar
    month_aligned = all(
        dates == dates.whole_months.overlap(calendar) for dates in selections.values()
    )
    return not (month_aligned and set(where) <= _MONTH_LEVEL_ATTRIBUTES)


def _get_selected_days(
    model: SalesModel,
    selections: Mapping[str, DateRange],
    where: Filters,
    holidays: DataFrame | None,
) -> DataFrame:
    """Return one row per calendar day and selection containing it, small enough to broadcast."""
    matches = F.array(
        *(F.when(dates.holds("date"), name) for name, dates in selections.items())
    )
    grains = (DAY, model.settings.week, QUARTER)
    week_window = Window.partitionBy(model.settings.week.column)
    return (
        model.calendar(holidays)
        .withColumns({grain.column: grain.start("date") for grain in grains})
        .withColumn("working_days_of_week", F.sum("is_working_day").over(week_window))
        .withColumn(SELECTION, F.explode(matches))
        .where(F.isnotnull(SELECTION) & all_of(map(condition, where, where.values())))
    )


def _get_fact_rows(
    model: SalesModel,
    table: str,
    attributes: Sequence[str],
    value_cols: Sequence[str],
    date_range: DateRange,
) -> tuple[DataFrame, str]:
    """Return a fact at the coarsest grain that supports ``attributes``, and its period column."""
    keys = required_fact_columns(attributes)
    valid_keys = SERIES_KEY if table == WEEKLY else (*SERIES_KEY, *_REP_STATUS_COLUMNS)
    if unknown := [name for name in keys if name not in valid_keys]:
        raise ValueError(f"the {table} fact cannot be grouped or filtered by {unknown}")
    layout = model.settings.weekly_layout if table == WEEKLY else MONTHLY_LAYOUT
    if unknown := sorted(
        set(value_cols) - set(METRICS if table == DAILY else layout.figures)
    ):
        raise ValueError(f"the {table} fact has no figure {unknown}")
    if table == DAILY:
        return _get_daily_rows(model, keys, value_cols, date_range), DAY.column
    return model.dense(layout, keys, value_cols, date_range), layout.grain.column


def _get_daily_rows(
    model: SalesModel,
    keys: Sequence[str],
    metrics: Sequence[str],
    date_range: DateRange,
) -> DataFrame:
    """Return daily activity, joining any flags and tiers in ``keys`` on rep and month."""
    status_cols = [name for name in keys if name in _REP_STATUS_COLUMNS]
    if not status_cols:
        return model.activity(keys, metrics, DAY, date_range)
    id_cols = [name for name in SERIES_KEY if name in ("rep_id", *keys)]
    daily_df = model.activity(id_cols, metrics, DAY, date_range)
    rep_ids = model.key_rows("rep_id")
    daily_df = daily_df.withColumn(MONTH.column, MONTH.start(DAY.column))
    status_df = model.monthly(["rep_id", *status_cols], [], date_range)
    joined_df = lookup_join(
        daily_df, status_df, REP_MONTH_KEY, id_cols, key_rows=rep_ids, null_safe=True
    )
    return joined_df.drop(MONTH.column)


def _aggregate_cells(
    df: DataFrame, group_cols: Sequence[str], aggregates: Sequence[Aggregate]
) -> DataFrame:
    def build_agg_expr(agg: Aggregate) -> Column:
        if agg.distinct:
            return F.count_distinct(F.struct(agg.column))
        return sum_aggregates(df, [agg.column])[0]

    if not aggregates:
        return df.select(*group_cols).distinct()
    return df.groupBy(*group_cols).agg(
        *(build_agg_expr(agg).alias(agg.name) for agg in aggregates)
    )


def _merge_fact_aggregates(
    fact_dfs: Sequence[DataFrame], group_cols: Sequence[str]
) -> DataFrame:
    """Merge per-fact aggregates on ``group_cols``, keeping groups that appear in any fact."""
    if len(fact_dfs) == 1:
        return fact_dfs[0]
    union_df = union_all(fact_dfs)
    agg_exprs = [
        F.max(name).alias(name) for name in union_df.columns if name not in group_cols
    ]
    return union_df.groupBy(*group_cols).agg(*agg_exprs)
