"""Storage-independent access to the source tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repcadence.functions.roster import is_outside_sales
from repcadence.operators.conform import validate_schema, conform_to_schema
from repcadence.operators.joins import bloom_filter_join, union_all
from repcadence.schemas import (
    BOOKED_LINES,
    BOOKED_LINES_WITH_ENTRY_TIMES,
    GOALS,
    QUOTES,
    ROSTER,
    TableSpec,
)

# Repartitions a DataFrame to co-locate duplicates, with a partitioning that later steps can reuse.
Repartitioner = Callable[[DataFrame], DataFrame]


class SourceTables(ABC):
    """Base class for the input tables of jobs and reports.

    Source systems deliver overlapping exports, so rows that share a key are duplicates.
    ``delivered`` keeps the duplicates; the other readers deduplicate.
    """

    # If set, booked lines entered at or after this time are excluded.
    cutoff: datetime | None = None
    # Whether ``delivered`` may return duplicate rows.
    has_copies = True

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def delivered(self, table: TableSpec) -> DataFrame:
        """Return the table's raw rows with its declared schema."""

    def _found_schema(self, table: TableSpec) -> StructType:
        return self.delivered(table).schema

    def edition(self) -> str | None:
        """Return a version ID for the fact tables' source data, or None if changes are not tracked."""
        return None

    def check_schemas(self, *tables: TableSpec) -> None:
        """Validate that each table has its declared columns, with types that cast losslessly."""
        for table in tables:
            validate_schema(self._found_schema(table), table)

    def once(
        self, table: TableSpec, *columns: str, gather: Repartitioner | None = None
    ) -> DataFrame:
        """Return deduplicated rows with the key and ``columns`` (all columns by default).

        Only these columns are shuffled, and later filters on them are still pushed down to the scan.
        """
        df = self._keyed(table, columns)
        return self._without_copies(gather(df) if gather else df)

    def stacked(
        self, columns_by_table: Mapping[TableSpec, Sequence[str]], gather: Repartitioner
    ) -> DataFrame:
        """Union several tables and deduplicate as in ``once``; ``source`` is the 0-based table index."""
        dfs = (
            self._keyed(table, columns).withColumn("source", F.lit(index))
            for index, (table, columns) in enumerate(columns_by_table.items())
        )
        return self._without_copies(gather(union_all(dfs)))

    def _keyed(self, table: TableSpec, columns: Sequence[str]) -> DataFrame:
        selected_cols = dict.fromkeys(
            (*table.key, *columns) if columns else table.columns
        )
        return self.delivered(table).select(*selected_cols)

    def _without_copies(self, df: DataFrame) -> DataFrame:
        return df.distinct() if self.has_copies else df

    def quotes(self, *columns: str) -> DataFrame:
        return self.once(QUOTES, *columns)

    def booked_lines(self, *columns: str) -> DataFrame:
        return self.once(BOOKED_LINES, *columns)

    def event_ids(self, id_column: str) -> DataFrame:
        """Return ``id_column`` from every quote and booked line, for cheap hot key detection."""
        quotes = self.delivered(QUOTES)
        lines = self.delivered(BOOKED_LINES)
        return quotes.select(id_column).union(lines.select(id_column))

    def goals(self) -> DataFrame:
        """Return one row per rep and goal date, so that joins to goals never fan out."""
        goals = self.delivered(GOALS)
        return goals.groupBy(*GOALS.key).agg(F.max("goal_amount").alias("goal_amount"))

    def roster(self) -> DataFrame:
        return self.delivered(ROSTER)

    def outside_reps(self) -> DataFrame:
        """Return the roster rows for outside sales reps, whose individual productivity is measured."""
        return self.roster().where(is_outside_sales())


class ParquetFolder(SourceTables):
    """Tables stored at ``<folder>/<table name>.parquet``, each a file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table: TableSpec) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def delivered(self, table: TableSpec) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def _found_schema(self, table: TableSpec) -> StructType:
        return self.spark.read.parquet(self.path(table)).schema


class FrameTables(SourceTables):
    """Tables backed by DataFrames keyed by table name, such as catalog or JDBC tables."""

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame]):
        super().__init__(spark)
        self._frames = frames

    def delivered(self, table: TableSpec) -> DataFrame:
        return conform_to_schema(self._frames[table.name], table)

    def _found_schema(self, table: TableSpec) -> StructType:
        return self._frames[table.name].schema


def entered_before(cutoff: datetime) -> Column:
    """Return a predicate for booked lines entered before ``cutoff``, in the order system's local time.

    Lines with a null entry time, such as those from order files, always match. A cutoff of
    ``datetime.max`` matches every line.
    """
    if cutoff == datetime.max:
        return F.lit(True)
    entered_at = F.col("entered_at")
    return entered_at.isNull() | (
        entered_at < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    )


class TablesAsOf(SourceTables):
    """A view of source tables that excludes booked lines entered at or after a cutoff.

    ``allowed_line_ids`` optionally lists the ``order_line_id`` of late lines to include anyway. It
    must not contain duplicates.
    """

    def __init__(
        self,
        tables: SourceTables,
        cutoff: datetime,
        allowed_line_ids: DataFrame | None = None,
    ):
        super().__init__(tables.spark)
        self._tables = tables
        self.has_copies = tables.has_copies
        self._admitted = allowed_line_ids
        self.cutoff = cutoff

    def delivered(self, table: TableSpec) -> DataFrame:
        if table.name != BOOKED_LINES.name:
            return self._tables.delivered(table)
        lines = self._tables.delivered(BOOKED_LINES_WITH_ENTRY_TIMES).where(
            entered_before(self.cutoff)
        )
        if self._admitted is not None:
            late_lines = self._tables.once(BOOKED_LINES_WITH_ENTRY_TIMES).where(
                ~entered_before(self.cutoff)
            )
            lines = lines.unionByName(
                late_lines.join(self._admitted, "order_line_id", "left_semi")
            )
        return lines.select(*table.columns)

    def edition(self) -> str | None:
        return self._tables.edition()

    def check_schemas(self, *tables: TableSpec) -> None:
        self._tables.check_schemas(*tables, BOOKED_LINES_WITH_ENTRY_TIMES)


class FilteredTables(SourceTables):
    """A view of source tables with only the rows returned by ``keep(table, df)``."""

    def __init__(
        self, tables: SourceTables, keep: Callable[[TableSpec, DataFrame], DataFrame]
    ):
        super().__init__(tables.spark)
        self._tables = tables
        self.has_copies = tables.has_copies
        self._keep = keep

    def delivered(self, table: TableSpec) -> DataFrame:
        return self._keep(table, self._tables.delivered(table))

    def check_schemas(self, *tables: TableSpec) -> None:
        self._tables.check_schemas(*tables)


class RevisedTables(SourceTables):
    """A view of source tables with pending upserts and deletes applied.

    ``changes`` maps a table to a DataFrame with one row per changed key, containing the table's
    columns and ``is_delete``.
    """

    def __init__(self, tables: SourceTables, changes: Mapping[TableSpec, DataFrame]):
        super().__init__(tables.spark)
        self._tables = tables
        self.has_copies = tables.has_copies
        self._changes = changes

    @property
    def changed_tables(self) -> list[TableSpec]:
        return list(self._changes)

    def withdrawn(self, table: TableSpec) -> DataFrame:
        """Return the existing rows that the changes delete or replace."""
        return self._joined_to_changes(table, "left_semi")

    def replacements(self, table: TableSpec) -> DataFrame:
        """Return the rows to upsert: inserts and the new values of updated rows."""
        return self._changes[table].where(~F.col("is_delete")).select(*table.columns)

    def delivered(self, table: TableSpec) -> DataFrame:
        if table not in self._changes:
            return self._tables.delivered(table)
        return self._joined_to_changes(table, "left_anti").unionByName(
            self.replacements(table)
        )

    def _joined_to_changes(self, table: TableSpec, how: str) -> DataFrame:
        """Join the table to its changed keys.

        Rows are deduplicated before a shuffle join, which would send all duplicates of a row to
        one task.
        """
        changed_keys = self._changes[table].select(*table.key).dropna()
        return bloom_filter_join(
            self._tables.delivered(table), changed_keys, how, self._without_copies
        )
