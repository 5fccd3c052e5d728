"""The end-to-end pipeline, from CSV files to stored facts, audits and reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import coalesce_zero
from repcadence.model import StoredModel
from repcadence.operators.joins import union_all
from repcadence.plans.loading import load_sources
from repcadence.plans.refresh import refresh, refresh_calendar
from repcadence.quality import audits
from repcadence.reports.kpis import KPI_REPORTS
from repcadence.schemas import DAILY_FACT
from repcadence.session import run_concurrently
from repcadence.settings import Settings
from repcadence.sources.csv_files import CsvFolder
from repcadence.sources.tables import SourceTables
from repcadence.sources.warehouse import Warehouse

# The column summed as the control total for reconciling each stored output.
_CONTROL_TOTAL_COLUMNS = {
    "daily_fact": "booked_sales_dollars",
    "monthly_fact": "booked_sales_dollars_last12months",
    "booked_trend": "booked_sales_dollars",
    "closed_rate_by_month": "accepted_quote_count",
    "margin_by_month": "booked_sales_direct_margin",
    "quote_velocity": "issued_quotes_last3months",
    "tier_distribution": "rep_count",
    "quote_mix": "issued_quote_dollars",
}


def _write_results(
    warehouse: Warehouse, namespace: str, results: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    def write_result(name: str) -> DataFrame:
        return warehouse.save_result(namespace, name, results[name])

    return dict(zip(results, run_concurrently(warehouse.spark, write_result, results)))


def publish_audits(
    raw_sources: SourceTables, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Write a load's constraint violations to the ``audit`` namespace.

    Only the duplicate key check runs on the raw sources, because loading deduplicates them.
    """
    violations = {
        "duplicate_keys": audits.duplicate_keys(raw_sources),
        "orphan_keys": audits.orphan_keys(warehouse),
        "missing_values": audits.missing_values(warehouse),
        "overlong_text": audits.overlong_text(warehouse),
    }
    return _write_results(warehouse, "audit", violations)


def publish_kpis(model: StoredModel) -> dict[str, DataFrame]:
    """Compute the six KPI reports from the monthly fact and write them under ``report``."""
    reports = {report.__name__: report(model) for report in KPI_REPORTS}
    return _write_results(model.warehouse, "report", reports)


def build_warehouse(
    csv_folder: str, warehouse: Warehouse, settings: Settings = Settings()
) -> DataFrame:
    """Load the seven CSV inputs, audit them, refresh the facts and write the KPI reports.

    Rows that violate a constraint are reported but not dropped. Returns the row count and a
    control total for each stored fact and report.
    """
    csv_sources = CsvFolder(warehouse.spark, csv_folder)
    load_sources(csv_sources, warehouse)
    publish_audits(csv_sources, warehouse)
    refresh_calendar(warehouse, settings.calendar)
    monthly_df = refresh(warehouse, warehouse, settings)
    outputs = {
        "daily_fact": warehouse.delivered(DAILY_FACT),
        "monthly_fact": monthly_df,
        **publish_kpis(StoredModel(warehouse)),
    }
    return union_all(
        outputs[name].select(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            coalesce_zero(F.sum(control_column))
            .cast("decimal(38,2)")
            .alias("control_total"),
        )
        for name, control_column in _CONTROL_TOTAL_COLUMNS.items()
    )
