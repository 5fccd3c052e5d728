"""Entry points for running the audits on a folder of Parquet source tables."""

from pyspark.sql import DataFrame, SparkSession

from repcadence.plans.dense import build_dense_fact
from repcadence.plans.refresh import refresh_daily
from repcadence.quality import audits
from repcadence.schemas import MONTHLY_LAYOUT
from repcadence.settings import Settings
from repcadence.sources.tables import ParquetFolder
from repcadence.sources.warehouse import Warehouse


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate primary keys in each source table."""
    return audits.duplicate_keys(ParquetFolder(spark, folder))


def orphan_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys with no matching dimension row."""
    return audits.orphan_keys(ParquetFolder(spark, folder))


def required_column_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each required source column."""
    return audits.missing_values(ParquetFolder(spark, folder))


def text_length_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find dimension text that exceeds its declared length."""
    return audits.overlong_text(ParquetFolder(spark, folder))


def event_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find otherwise valid events that conflict with the roster or are internally inconsistent."""
    return audits.inconsistent_events(ParquetFolder(spark, folder))
