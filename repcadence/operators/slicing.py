"""Hash-partition rows once into fixed-size partitions that later per-key operations reuse.

Adaptive query execution sizes a task by the compressed bytes it reads, regardless of how many rows
they expand to. Here the partition count scales with the input size instead: more data means more
tasks, not larger ones. Partitioned rows carry ``PARTITION_ID_COLUMN``, and an aggregation or window
that includes it needs no shuffle. Each partition falls within one bucket of a stored table, so
writing it needs no shuffle either.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repcadence.operators.joins import ROWS_PER_TASK
from repcadence.session import estimate_input_bytes

PARTITION_ID_COLUMN = "_slice"
# Target stored bytes per partition: about half a million rows, which take 100 MB to sort.
BYTES_PER_SLICE = 8 << 20
# Small inputs are still spread across the cores, in partitions of at least this size.
MIN_BYTES_PER_PARTITION = 512 << 10
# Each partition writes its own files. Only ``spark.sql.shuffle.partitions`` can raise this cap.
MOST_SLICES = 2_000
# Maximum partition size as a multiple of the mean, and the sample fraction used to detect skew.
MOST_UNEVEN, SAMPLED = 4, 0.01


def estimate_partition_count(
    spark: SparkSession, size: int | None, growth: float = 1
) -> int:
    """Estimate the partition count for ``size`` stored bytes, scaling memory use by ``growth``."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if size is None:
        return shuffle_partitions
    size = math.ceil(size * growth)
    count_for_memory = min(
        math.ceil(size / BYTES_PER_SLICE), max(MOST_SLICES, shuffle_partitions)
    )
    count_for_cores = min(
        size // MIN_BYTES_PER_PARTITION, spark.sparkContext.defaultParallelism
    )
    return max(count_for_memory, count_for_cores, 1)


def exceeds_single_task_size(size: int | None) -> bool:
    """Return whether ``size``, in stored bytes, is unknown or too large for a single task."""
    return size is None or size > MOST_UNEVEN * BYTES_PER_SLICE


def include_partition_column(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Return ``names``, plus ``PARTITION_ID_COLUMN`` if ``rows`` has that column."""
    return (
        [*names, PARTITION_ID_COLUMN]
        if PARTITION_ID_COLUMN in rows.columns
        else list(names)
    )


@dataclass(frozen=True)
class Slices:
    """Assigns rows to ``count`` partitions by the SQL hash expression ``hashed``.

    ``count`` must be a multiple of ``buckets``.
    """

    hashed: str
    count: int
    buckets: int = 1

    @classmethod
    def by(cls, columns: Iterable[str], count: int) -> Slices:
        """Create a partitioner that co-locates rows with equal values in ``columns``."""
        return cls(f"xxhash64({', '.join(f'`{name}`' for name in columns)})", count)

    @classmethod
    def behind(cls, rows: DataFrame) -> Slices | None:
        """Return the partitioner recorded in the column metadata of ``rows``, if any.

        Callers must drop ``PARTITION_ID_COLUMN`` when rows move out of their partitions.
        """
        metadata = (
            PARTITION_ID_COLUMN in rows.columns
            and rows.schema[PARTITION_ID_COLUMN].metadata
        )
        return cls(**metadata) if metadata else None

    def of(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows``, assuming there are no hot keys."""
        partition_id = self._number.alias(PARTITION_ID_COLUMN, metadata=asdict(self))
        return (
            rows.drop(PARTITION_ID_COLUMN)
            .select("*", partition_id)
            .repartitionById(self.count, PARTITION_ID_COLUMN)
        )

    def if_even(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows``, which must be cheap to scan twice, unless a hot key causes skew.

        Skewed input is returned unchanged so that it can be partially aggregated before a shuffle.
        """
        return rows if self._crowded(rows) else self.of(rows)

    def thinned(
        self, rows: DataFrame, pre_aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Repartition ``rows``, which must be cheap to rescan, even if some keys are hot.

        Rows in skewed partitions are first reduced to one per key by ``pre_aggregate``.
        """
        if skewed_partitions := self._crowded(rows):
            is_skewed = self._number.isin(skewed_partitions)
            rows = rows.where(~is_skewed).unionByName(
                pre_aggregate(rows.where(is_skewed))
            )
        return self.of(rows)

    def _crowded(self, rows: DataFrame) -> list[int]:
        """Return the ids of partitions that would be skewed, estimated from a sample."""
        if not exceeds_single_task_size(estimate_input_bytes(rows)):
            return []
        sample_df = rows.select(self._number.alias(PARTITION_ID_COLUMN)).sample(
            SAMPLED, 0
        )
        row_counts = dict(sample_df.groupBy(PARTITION_ID_COLUMN).count().collect())
        skew_threshold = MOST_UNEVEN * max(
            sum(row_counts.values()) / self.count, ROWS_PER_TASK * SAMPLED
        )
        return [
            partition_id
            for partition_id, row_count in row_counts.items()
            if row_count > skew_threshold
        ]

    @property
    def _number(self) -> Column:
        return F.expr(f"CAST(pmod({self.hashed}, {self.count}) AS int)")


def copartitioned_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join without reshuffling partitioned ``rows``. ``keys`` must determine the partition.

    The lookup is co-partitioned instead of broadcast: a broadcast would give every task the whole
    table, and a file of a few megabytes can hold millions of narrow rows.
    """
    if partitioner := Slices.behind(rows):
        return rows.join(
            partitioner.of(lookup).hint("merge"), [PARTITION_ID_COLUMN, *keys], "left"
        )
    return rows.join(lookup, list(keys), "left")
