"""Spark session setup and helpers for storing intermediate results in a shared directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repcadence.sources.folders import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Listing a table's partitions on the driver is faster than launching a job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An update runs many short jobs with similar plans. Reuse generated code across jobs and
    # streaming micro-batches, and skip the verbose plan description on each AQE replan.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}
# Default ``extraJavaOptions`` for deployments that do not set their own. Batch jobs need throughput
# rather than short GC pauses, and on Linux huge pages avoid most page faults as the heap grows.
BATCH_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("repcadence")
    builder = builder.config(map={**SESSION_SETTINGS, **(extra_conf or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="repcadence-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _scratch_prefix(spark: SparkSession, purpose: str) -> str:
    return f"{get_shared_dir(spark).rstrip('/')}/repcadence/{purpose}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{_scratch_prefix(spark, purpose)}-{uuid.uuid4().hex}"


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. The checkpoint survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _materialize_to_parquet(
    rows: DataFrame, path: str, spark: SparkSession
) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialized(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back.

    Unlike a checkpoint, this gives Spark accurate size statistics, so it can broadcast a small
    change set and avoid shuffling the large side of the join. The files are deleted when the
    application exits.
    """
    spark = rows.sparkSession
    folder = Folder.until_exit(spark, _scratch_prefix(spark, "rows"))
    return _materialize_to_parquet(rows, f"{folder.path}/rows", spark)


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Stage ``rows`` like ``materialized``, but delete the files when the context exits.

    The files are read with ``spark``, which defaults to the DataFrame's own session.
    """
    spark = spark or rows.sparkSession
    with Folder.temporary(spark, _scratch_prefix(spark, "staged")) as folder:
        yield _materialize_to_parquet(rows, f"{folder.path}/rows", spark)


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context, and unpersist on exit.

    With ``eager``, the cache is populated first so the planner knows its size and partitioning.
    """
    rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def estimate_input_bytes(rows: DataFrame, *other_dfs: DataFrame) -> int | None:
    """Estimate total input bytes from plan statistics without running a job; ``None`` if unknown."""
    sizes = []
    for df in (rows, *other_dfs):
        leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
        sizes += [
            int(str(leaves.apply(i).stats().sizeInBytes()))
            for i in range(leaves.size())
        ]
    unknown_size = rows.sparkSession._jconf.defaultSizeInBytes()
    return None if unknown_size in sizes else sum(sizes)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it does not require a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
