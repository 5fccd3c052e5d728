"""Every report as a login may see it. The grants are applied once, in the model.

A login sees the quotes and booked lines whose own home branch is granted to it, and the reps who
have such events or are rostered there. Those reps are still judged on all their events and ranked
among all reps, so a tier or a priority is the same whoever looks.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcadence.functions.periods import DateRange
from repcadence.model import SalesModel, StoredModel
from repcadence.operators.joins import lookup_join, union_all
from repcadence.operators.slicing import (
    PARTITION_ID_COLUMN,
    Slices,
    estimate_partition_count,
    include_partition_column,
)
from repcadence.operators.timeseries import roll_up
from repcadence.plans.dense import TOTALS_GROWTH_FACTOR
from repcadence.reports import coaching, kpis
from repcadence.reports.access import resolve_branch_grants
from repcadence.schemas import (
    ACCESS_GRANTS,
    GOALS,
    ORG_UNITS,
    ROSTER,
    TOTAL_AMOUNT_TYPE,
    DenseLayout,
    TableSpec,
)
from repcadence.session import (
    estimate_input_bytes,
    materialized,
    run_concurrently,
    create_local_df,
)
from repcadence.sources.tables import FilteredTables
from repcadence.sources.warehouse import Warehouse

Report = Callable[[SalesModel], DataFrame]

# The reports that are published for each login, with their main figure and the column naming a row.
PUBLISHED_REPORTS: dict[Report, tuple[str, str | None]] = {
    kpis.booked_trend: ("booked_sales_dollars", None),
    kpis.closed_rate_by_month: ("accepted_quote_count", None),
    kpis.margin_by_month: ("booked_sales_direct_margin", None),
    kpis.quote_velocity: ("issued_quotes_last3months", "branch_name"),
    kpis.tier_distribution: ("rep_count", "budget_tier"),
    kpis.quote_mix: ("issued_quote_dollars", "building_type"),
    coaching.coaching_list: ("priority", "budget_tier"),
}
_NAMESPACE = "entitled"
# The series ids of which a larger company has ever more.
_HIGH_CARDINALITY_COLUMNS = {"rep_id", "customer_id"}
# Pairs of a view and an id compress to almost nothing, so their number decides on a broadcast.
MOST_BROADCAST_PAIRS = 500_000


def _join_allowed_ids(
    rows: DataFrame, allowed: DataFrame, key_rows: DataFrame | None = None
) -> DataFrame:
    """The rows whose id is in the last column of ``allowed``, once for each of its views."""
    *scope, id_column = allowed.columns
    are_few = not scope or allowed.count() <= MOST_BROADCAST_PAIRS
    joined = lookup_join(
        rows,
        allowed,
        [id_column],
        rows.columns,
        "inner",
        key_rows=key_rows,
        may_broadcast=are_few,
    )
    return joined.select(*scope, *rows.columns)


class _PartialModel(SalesModel):
    """The part of a model that has certain values of one series id."""

    def __init__(self, company: SalesModel, allowed: DataFrame):
        super().__init__(
            FilteredTables(company.sources, self._source_rows), company.settings
        )
        self._company, self._allowed = company, allowed
        self.scope = tuple(allowed.columns[:-1])
        self._id = allowed.columns[-1]

    def dense(
        self,
        layout: DenseLayout,
        by: Sequence[str],
        figures: Sequence[str],
        dates: DateRange | None = None,
    ) -> DataFrame:
        """Each row is repeated for its views after the shuffle, so the slices allow for that."""
        rows = self._company.dense(layout, self._with_id(by), figures, dates)
        group = [*by, layout.grain.column]
        if _HIGH_CARDINALITY_COLUMNS.intersection(by):
            count = estimate_partition_count(
                self.spark,
                estimate_input_bytes(rows),
                TOTALS_GROWTH_FACTOR * self._most_views,
            )
            rows = Slices.by(group, count).of(rows)
        totals = roll_up(
            self._visible(rows),
            include_partition_column(rows, [*self.scope, *group]),
            figures,
        )
        return totals.drop(PARTITION_ID_COLUMN)

    def dated_rows(
        self,
        by: Sequence[str],
        metrics: Sequence[str],
        dates: DateRange | None,
        by_day: bool,
    ) -> DataFrame:
        return self._visible(
            self._company.dated_rows(self._with_id(by), metrics, dates, by_day)
        )

    def rep_tiers(self, dates: DateRange | None = None) -> DataFrame:
        return _join_allowed_ids(self._company.rep_tiers(dates), self._active_reps)

    def budget_tiers(self, dates: DateRange | None = None) -> DataFrame:
        return _join_allowed_ids(self._company.budget_tiers(dates), self._active_reps)

    def key_rows(self, id_column: str) -> DataFrame:
        return self._company.key_rows(id_column)

    @cached_property
    def _most_views(self) -> int:
        """The most views that show any one row."""
        if not self.scope:
            return 1
        return (
            self._allowed.groupBy(self._id).count().select(F.max("count")).first()[0]
            or 1
        )

    @cached_property
    def _active_reps(self) -> DataFrame:
        """The reps with a visible event; any one month of the gap-free fact lists them all."""
        reps = self.monthly(["rep_id"], [], self.settings.latest_month)
        return materialized(reps.select(*self.scope, "rep_id"))

    def _with_id(self, by: Sequence[str]) -> list[str]:
        return list(dict.fromkeys([*by, self._id]))

    def _visible(self, rows: DataFrame) -> DataFrame:
        return _join_allowed_ids(rows, self._allowed, self.key_rows(self._id))

    def _source_rows(self, table: TableSpec, rows: DataFrame) -> DataFrame:
        return self._visible(rows) if self._id in table.columns else rows


class EntitledModel(_PartialModel):
    """What one ``login`` may see, for any report; or else what each may, for the published ones."""

    def __init__(self, company: SalesModel, login: str | None = None):
        self._grants = company.sources.delivered(ACCESS_GRANTS)
        if login is not None:
            self._grants = self._grants.where(F.col("login_name") == login)
        granted = resolve_branch_grants(
            self._grants, company.sources.delivered(ORG_UNITS)
        )
        granted = granted.toDF("login_name", "home_branch_id")
        allowed = granted if login is None else granted.drop("login_name")
        super().__init__(company, materialized(allowed))

    def answer(self, report: Report) -> DataFrame:
        """The report, without even its rows of zeros if nothing is granted."""
        rows = report(self)
        return rows.limit(0) if self._allowed.isEmpty() else rows

    def whole_books(self) -> SalesModel:
        return _PartialModel(self._company, self._known_reps)

    def at_own_branches(self, reps: DataFrame) -> DataFrame:
        return self._visible(reps)

    def ranked_company_wide(self, ranking: Report) -> DataFrame:
        return _join_allowed_ids(
            ranking(self._company), materialized(self._rostered_reps())
        )

    def _rostered_reps(self) -> DataFrame:
        return self._visible(self._company.sources.roster()).select(
            *self.scope, "rep_id"
        )

    @cached_property
    def _known_reps(self) -> DataFrame:
        return materialized(self._active_reps.union(self._rostered_reps()).distinct())

    def _source_rows(self, table: TableSpec, rows: DataFrame) -> DataFrame:
        """The views of several logins share the dimensions, and differ in their facts alone."""
        if self.scope:
            if table.namespace != "dim":
                raise ValueError(f"name a login for a report that reads {table.name}")
            return rows
        if table in (ROSTER, GOALS):
            return _join_allowed_ids(rows, self._known_reps)
        return (
            self._grants
            if table is ACCESS_GRANTS
            else super()._source_rows(table, rows)
        )


def publish_entitled_reports(model: StoredModel, login: str | None = None) -> None:
    """Store the ``PUBLISHED`` reports for every login in one pass, or renew those of one."""
    entitled = EntitledModel(model, login)
    warehouse = model.warehouse

    def publish(report: Report) -> None:
        rows = report(entitled)
        rows = (
            rows
            if login is None
            else rows.select(F.lit(login).alias("login_name"), "*")
        )
        spec = TableSpec(
            _NAMESPACE, report.__name__, dict(rows.dtypes), ("login_name",)
        )
        table = warehouse.table(spec)
        if login is None or not table.exists():
            table.replace(rows)
        else:
            table.merge(
                create_local_df(model.spark, [(login,)], "login_name string"),
                lambda _: rows,
            )

    run_concurrently(model.spark, publish, PUBLISHED_REPORTS)


def read_published_report(
    warehouse: Warehouse, report: Report, login: str | None = None
) -> DataFrame:
    """A stored report with all its columns, for one login or for all."""
    rows = warehouse.stored_table(_NAMESPACE, report.__name__).read()
    return rows if login is None else rows.where(F.col("login_name") == login)


def read_published_metrics(warehouse: Warehouse, login: str | None = None) -> DataFrame:
    """One line for each row of every published report, with its main figure."""

    def figures(report: Report) -> DataFrame:
        rows, (figure, label) = (
            read_published_report(warehouse, report, login),
            PUBLISHED_REPORTS[report],
        )
        return rows.select(
            "*",
            F.lit(report.__name__).alias("report_name"),
            (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
            F.col(figure).cast(TOTAL_AMOUNT_TYPE).alias("figure"),
        )

    columns = (
        "login_name",
        "report_name",
        "month_start_date",
        "rep_id",
        "label",
        "figure",
    )
    return union_all(map(figures, PUBLISHED_REPORTS)).select(*columns)
