"""Read landing files as streams and apply each micro-batch to the warehouse exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from repcadence.operators.slicing import PARTITION_ID_COLUMN, exceeds_single_task_size
from repcadence.plans.marks import has_metadata
from repcadence.schemas import TableSpec
from repcadence.session import cached, estimate_input_bytes, staged
from repcadence.sources.warehouse import (
    Markers,
    DataFrameTransform,
    StoredTable,
    Warehouse,
)

# Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "10 minutes"}``.
Trigger = Mapping[str, Any]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def read_landing_stream(
    spark: SparkSession, landing_dir: str, spec: TableSpec, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files in ``landing_dir`` as a stream with the table's declared schema."""
    reader = spark.readStream.schema(spec.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(landing_dir))


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, which Spark replays if the job stops before the batch completes.

    Upserting totals is idempotent. Additive writes must check ``is_new_to`` and commit the batch's
    metadata (``marks``) together with its rows, as ``append`` and ``accumulate`` do.
    """

    job: str
    number: int
    rows: DataFrame

    @property
    def marks(self) -> Markers:
        return {f"last_batch_of_{self.job}": self.number}

    def is_new_to(self, table: StoredTable) -> bool:
        return not has_metadata(table, self.marks)

    def rows_of(self, spec: TableSpec) -> DataFrame:
        """Select one table's rows from a batch that unions several feeds."""
        return self.rows.dropna(subset=list(spec.key)).select(*spec.columns)

    def append(self, table: StoredTable, rows: DataFrame) -> None:
        if self.is_new_to(table):
            table.append(rows, self.marks)

    def accumulate(
        self, table: StoredTable, rows: DataFrame, aggregate: DataFrameTransform
    ) -> None:
        if self.is_new_to(table):
            table.accumulate(rows, aggregate, self.marks)


def get_or_create_table(warehouse: Warehouse, spec: TableSpec) -> StoredTable:
    """Return the stored table, creating an empty one if it does not exist."""
    table = warehouse.table(spec)
    if not table.exists():
        table.clear()
    return table


def get_processed_ids_table(
    warehouse: Warehouse, job_name: str, feed: TableSpec
) -> StoredTable:
    """Return the table that tracks which of a feed's keys the job has processed."""
    key_schema = {name: feed.columns[name] for name in feed.key}
    return warehouse.table(
        TableSpec("feed", f"counted_by_{job_name}", key_schema, feed.key)
    )


@contextmanager
def first_seen(rows: DataFrame, seen: StoredTable) -> Iterator[DataFrame]:
    """Yield the deduplicated rows not yet in ``seen``, however late a duplicate arrives.

    They are appended to ``seen`` only if the block succeeds, so a retried batch yields them again.
    """
    with cached(
        seen.lacking(rows, sliced=exceeds_single_task_size(estimate_input_bytes(rows)))
    ) as new_rows:
        yield new_rows.drop(PARTITION_ID_COLUMN)
        seen.append(new_rows)


def start(
    job_name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[MicroBatch], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    The checkpoint is stored in the warehouse, alongside the tables it tracks. Each batch is staged
    first, so that Spark knows its size and ``process_batch`` can cheaply read it several times.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, warehouse.spark) as staged_df:
            process_batch(MicroBatch(job_name, batch_id, staged_df))

    writer = stream.writeStream.foreachBatch(on_batch).trigger(**trigger)
    return writer.start(checkpointLocation=f"{warehouse.root}/_streams/{job_name}")
