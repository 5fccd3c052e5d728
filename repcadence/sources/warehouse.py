"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Spark cannot overwrite a folder atomically, or overwrite one that the same job reads. Every write
therefore goes to a new folder and is committed by creating the table's next version file, a
manifest of the table's data folders. A job that fails before committing leaves the table unchanged.
Tables with a date column are partitioned by month and by a hash bucket of the key, and updates
rewrite only the affected partitions.
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repcadence.functions.periods import MONTH, DateRange
from repcadence.operators.conform import conform_to_schema
from repcadence.operators.joins import lookup_join, bloom_filter_join, union_all
from repcadence.operators.slicing import (
    PARTITION_ID_COLUMN,
    Slices,
    exceeds_single_task_size,
    estimate_partition_count,
)
from repcadence.schemas import BOOKED_LINES, GOALS, QUOTES, ROSTER, TableSpec
from repcadence.session import estimate_input_bytes, new_scratch_path, create_local_df
from repcadence.sources.catalog import MONTH_PARTITION_COLUMN, register_table
from repcadence.sources.folders import Folder
from repcadence.sources.tables import SourceTables

log = logging.getLogger(__name__)

# A job's progress markers, committed atomically with the data they describe.
Markers = Mapping[str, Any]
DataFrameTransform = Callable[[DataFrame], DataFrame]

# Typos put a few dates decades out of range. Those rows share the null-month partition with undated
# rows; otherwise every task would write a small file to each of their months.
VALID_DATE_RANGE = DateRange(date(2000, 1, 1), date(2049, 12, 31))
# Spark's folder name for a null partition value.
NULL_MONTH_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Up to this many changed rows, broadcast their keys to avoid shuffling the existing rows.
SMALL_CHANGE_ROWS = 100_000
# Session config that sets the buckets per month. Takes effect the next time a table is replaced.
BUCKETS_CONF_KEY = "spark.repcadence.buckets"
# If unset, the bucket count is derived from the table size. Opening a bucket's folders costs about
# as much as rewriting BUCKET_OVERHEAD_BYTES, and a table that starts empty is expected to grow.
BUCKET_OVERHEAD_BYTES = 1 << 20
MOST_BUCKETS = 256
BUCKETS_IF_UNSIZED = 4
BUCKET_PARTITION_COLUMN = "stored_bucket"
# When a partition exceeds this many folders, all but the oldest are compacted.
MAX_DATA_FOLDERS = 8


def _get_partition_path(folder: str) -> str:
    """Return a data folder's path relative to the output folder of its write."""
    return folder.partition("/")[2]


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. ``folders`` maps each data folder to its month."""

    number: int = 0
    folders: Mapping[str, str] = field(default_factory=dict)
    marks: Markers = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)
    month_of: str | None = None
    buckets: int = 1
    key: Sequence[str] = ()

    def where(self, predicate: Callable[[str], bool]) -> Version:
        return replace(
            self,
            folders={f: month for f, month in self.folders.items() if predicate(f)},
        )

    def only(self, partitions: Collection[str]) -> Version:
        return self.where(lambda folder: _get_partition_path(folder) in partitions)

    def without(self, partitions: Collection[str]) -> Version:
        return self.where(lambda folder: _get_partition_path(folder) not in partitions)


def new_edition_marker() -> Markers:
    """Return a new edition marker for raw rows written without updating the fact tables."""
    return {"edition": uuid.uuid4().hex}


def compute_bucket_count(size_bytes: int | None) -> int:
    """Return the number of buckets per month for a table built from ``size_bytes`` of input.

    More buckets add overhead to full reads and writes but make small updates cheaper. The bucket
    count that minimizes the combined cost scales with the square root of the size.
    """
    if not size_bytes:
        return BUCKETS_IF_UNSIZED
    return min(
        max(round(math.sqrt(size_bytes / BUCKET_OVERHEAD_BYTES)), 1), MOST_BUCKETS
    )


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"


class StoredTable:
    """A warehouse table. Supports concurrent readers, but only one writer at a time.

    Declared columns that were never written are read as null, and updates preserve existing columns
    that are missing from the spec.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.spec = spec
        self.warehouse = warehouse
        self._spark = warehouse.spark
        self._home = f"{warehouse.root}/{spec.namespace}/{spec.name}"
        self._versions = Folder(self._spark, f"{self._home}/_versions")

    def version(self) -> Version:
        """Return the current version, or version 0 if nothing has been committed.

        Version numbers are contiguous, so binary search finds the latest without listing the many
        thousands of version files that a streaming job creates.
        """

        def has_no_successor(number: int) -> bool:
            return not self._versions.has(_version_file_name(number + 1))

        upper_bound = 1
        while not has_no_successor(upper_bound):
            upper_bound *= 2
        number = bisect_left(range(upper_bound), True, key=has_no_successor)
        version_json = (
            self._versions.read_text(_version_file_name(number)) if number else "{}"
        )
        return Version(**json.loads(version_json))

    def exists(self) -> bool:
        return self._versions.has(_version_file_name(1))

    def marks(self) -> Markers:
        return self.version().marks

    def read(self, months: DateRange | None = None) -> DataFrame:
        """Read a snapshot of the current version, which stays readable after later writes.

        If ``months`` is given, read only the whole months that overlap that range.
        """
        return self._read(self.version(), months)

    def matching(self, keys: DataFrame, months: DateRange | None = None) -> DataFrame:
        """Return the rows of ``read(months)`` that match ``keys``, which must have no duplicates."""
        return self._join(self.near(keys, months), keys, "left_semi")

    def share_holding(self, keys: DataFrame) -> float:
        """Return the fraction of partitions that a ``merge`` on ``keys`` would rewrite."""
        base = self.version()
        partitions = set(map(_get_partition_path, base.folders))
        return len(partitions.intersection(self._partitions_holding(keys, base))) / max(
            len(partitions), 1
        )

    def near(self, keys: DataFrame, months: DateRange | None = None) -> DataFrame:
        """Return ``read(months)`` pruned to the buckets that may contain ``keys``."""
        version = self.version()
        if (
            version.buckets > 1
            and version.folders
            and set(self._bucketed_by) <= set(keys.columns)
        ):
            buckets = keys.select(self._bucket(version)).distinct().collect()
            suffixes = tuple(f"={bucket}" for (bucket,) in buckets)
            version = version.where(lambda folder: folder.endswith(suffixes))
        return self._read(version, months)

    def lacking(
        self, rows: DataFrame, may_repeat: bool = True, sliced: bool = False
    ) -> DataFrame:
        """Deduplicate ``rows`` and drop those whose ID already exists in any month of the table.

        IDs increase over time, so filtering on their range lets the scan skip most old files. With
        ``sliced``, the result may be partitioned by the table's partitioner (see ``slices``), which
        lets ``append`` write it without a shuffle.
        """
        (key,) = self.spec.key
        version = self.version()
        existing_id_dfs = [self._known_ids(rows, version)] if version.folders else []
        if sliced and self.is_bucketed:
            combined_df = union_all(
                [rows.withColumn("_is_new", F.lit(True)), *existing_id_dfs]
            )
            combined_df = self.slices(
                estimate_input_bytes(combined_df), buckets=version.buckets
            ).if_even(combined_df)
            if PARTITION_ID_COLUMN in combined_df.columns:
                dedup_window = Window.partitionBy(key, PARTITION_ID_COLUMN).orderBy(
                    F.asc_nulls_first("_is_new")
                )
                ranked_df = combined_df.withColumn(
                    "_rank", F.row_number().over(dedup_window)
                )
                return ranked_df.where("_is_new AND _rank = 1").drop("_is_new", "_rank")
        deduped_df = rows.dropDuplicates([key]) if may_repeat else rows
        return (
            deduped_df.join(existing_id_dfs[0], key, "left_anti")
            if existing_id_dfs
            else deduped_df
        )

    def _known_ids(self, rows: DataFrame, version: Version) -> DataFrame:
        (key,) = self.spec.key
        row_count, min_id, max_id = rows.select(
            F.count("*"), F.min(key), F.max(key)
        ).first()
        existing_ids = (
            self._scan(version).select(key).where(F.col(key).between(min_id, max_id))
        )
        if row_count <= SMALL_CHANGE_ROWS:
            existing_ids = existing_ids.join(
                F.broadcast(rows.select(key)), key, "left_semi"
            )
        return existing_ids

    def slices(
        self,
        size_bytes: int | None,
        growth_factor: float = 1,
        buckets: int | None = None,
    ) -> Slices:
        """Return a partitioner for ``size_bytes`` of input that avoids another shuffle on write.

        The default bucket count suits ``replace``; for an update, pass the current version's
        ``buckets``. ``growth_factor`` is passed to ``estimate_partition_count``.
        """
        buckets = buckets or self._buckets_for(size_bytes)
        partitions_per_bucket = math.ceil(
            estimate_partition_count(self._spark, size_bytes, growth_factor) / buckets
        )
        return Slices(self._hashed, buckets * partitions_per_bucket, buckets)

    def replace(self, rows: DataFrame, marks: Markers | None = None) -> None:
        """Overwrite the table with ``rows``, discarding existing rows and markers."""
        self._publish(self._emptied(rows), rows, marks)

    def clear(self, marks: Markers | None = None) -> None:
        """Truncate the table by committing an empty version."""
        empty_version = self._emptied()
        self._commit(
            replace(empty_version, number=empty_version.number + 1, marks=marks or {})
        )

    def append(self, rows: DataFrame, marks: Markers | None = None) -> DataFrame:
        """Append ``rows`` and return them as read back from storage."""
        return self._scan(self._publish(self.version(), rows, marks)).select(
            *self.spec.columns
        )

    def merge(
        self,
        keys: DataFrame,
        transform: DataFrameTransform,
        marks: Markers | None = None,
    ) -> None:
        """Replace the rows in ``matching(keys)`` with the result of applying ``transform`` to them.

        ``keys`` is evaluated more than once, so stage or materialize it first.
        """
        base = self.version()
        partitions = self._partitions_holding(keys, base)
        existing_df = self._scan(base.only(partitions))
        partitioner = self._slices_over(
            partitions, base, estimate_input_bytes(existing_df, keys)
        )
        if partitioner and set(self._bucketed_by) <= set(keys.columns):
            merged_df = self._rewritten_in(partitioner, existing_df, keys, transform)
        else:
            merged_df = self._rewritten(existing_df, keys, transform)
        self._publish(base.without(partitions), merged_df, marks)

    def upsert(
        self,
        changes: DataFrame,
        deleted: Column | None = None,
        marks: Markers | None = None,
    ) -> None:
        """Upsert one row per key; changes matching the ``deleted`` predicate delete their key."""
        upserts_df = changes if deleted is None else changes.where(~deleted)
        self.merge(changes.select(*self.spec.key), lambda _: upserts_df, marks)

    def accumulate(
        self,
        rows: DataFrame,
        aggregate: DataFrameTransform,
        marks: Markers | None = None,
        sliced: bool = False,
    ) -> None:
        """Merge ``rows`` into the table. ``aggregate`` reduces existing and new rows to one per key.

        A large change re-aggregates the affected partitions in full, with one shuffle and no join.
        If ``aggregate`` groups using ``include_partition_column``, set ``sliced`` so that the write
        reuses that shuffle.
        """

        def aggregate_with_new_rows(existing_df: DataFrame) -> DataFrame:
            return aggregate(union_all([existing_df, rows]))

        base = self.version()
        row_counts = self._rows_per_partition(rows, base) if base.folders else {}
        existing_df = self._scan(base.only(row_counts))
        if 0 < sum(row_counts.values()) <= SMALL_CHANGE_ROWS:
            keys = F.broadcast(rows.select(*self.spec.key))
            aggregated_df = self._rewritten(existing_df, keys, aggregate_with_new_rows)
        elif sliced and (
            partitioner := self._slices_over(
                row_counts, base, estimate_input_bytes(existing_df, rows)
            )
        ):
            aggregated_df = aggregate(
                partitioner.if_even(union_all([existing_df, rows]))
            )
        else:
            aggregated_df = aggregate_with_new_rows(existing_df)
        self._publish(base.without(row_counts), aggregated_df, marks)

    def compact(self) -> None:
        """Rewrite the table with one folder per partition, recomputing the bucket count."""
        base = self.version()
        df = self._scan(base)
        self._publish(replace(base, folders={}, buckets=self._buckets(df)), df, None)

    def superseded_folders(self) -> list[str]:
        """List data folders not referenced by the current version, for a retention job to delete.

        Call this only while no job is writing to the table, because uncommitted writes are also
        unreferenced.
        """
        write_ids = Folder(self._spark, f"{self._home}/data").names()
        all_folders = [
            folder for write_id in write_ids for folder in self._folders_of(write_id)
        ]
        current_folders = self.version().folders
        return [
            self._path(folder)
            for folder in all_folders
            if folder not in current_folders
        ]

    def _path(self, folder: str) -> str:
        return f"{self._home}/data/{folder}"

    @property
    def is_bucketed(self) -> bool:
        return bool(self.spec.month_of and self._bucketed_by)

    def _buckets(self, rows: DataFrame | None) -> int:
        if rows is None:
            return self._buckets_for(None)
        partitioner = self._own_slices(rows)
        return (
            partitioner.buckets
            if partitioner
            else self._buckets_for(estimate_input_bytes(rows))
        )

    def _buckets_for(self, size_bytes: int | None) -> int:
        if not self.is_bucketed:
            return 1
        if configured_buckets := self._spark.conf.get(BUCKETS_CONF_KEY, None):
            return int(configured_buckets)
        return compute_bucket_count(size_bytes)

    def _own_slices(self, rows: DataFrame) -> Slices | None:
        partitioner = Slices.behind(rows)
        return (
            partitioner if partitioner and partitioner.hashed == self._hashed else None
        )

    def _slices_over(
        self, partitions: Collection[str], base: Version, size_bytes: int | None
    ) -> Slices | None:
        """Return a partitioner if the update is large and would use most of its shuffle partitions."""
        affected_buckets = {partition.partition("/")[2] for partition in partitions}
        spans_most_buckets = (
            2 * len(affected_buckets) > base.buckets or not base.folders
        )
        if (
            self.is_bucketed
            and exceeds_single_task_size(size_bytes)
            and spans_most_buckets
        ):
            return self.slices(size_bytes, buckets=base.buckets)
        return None

    def _emptied(self, incoming_df: DataFrame | None = None) -> Version:
        return Version(
            self.version().number,
            columns=self.spec.columns,
            month_of=self.spec.month_of,
            buckets=self._buckets(incoming_df),
            key=self.spec.key,
        )

    def _read(self, version: Version, months: DateRange | None) -> DataFrame:
        if not version.number:
            raise FileNotFoundError(f"{self._home} has not been published")
        if months is None:
            return self._scan(version).select(*self.spec.columns)
        months = months.whole_months
        selected_months = {
            m
            for m in version.folders.values()
            if str(months.start) <= m <= str(months.end)
        }
        if months.overlap(VALID_DATE_RANGE) != months:
            selected_months.add(NULL_MONTH_PARTITION)
        df = self._scan(
            version.where(lambda folder: version.folders[folder] in selected_months)
        )
        return df.select(*self.spec.columns).where(months.holds(self.spec.month_of))

    def _scan(self, version: Version) -> DataFrame:
        ddl = self.spec.extended(**version.columns).ddl
        if not version.folders:
            return create_local_df(self._spark, [], ddl)
        return self._spark.read.schema(ddl).parquet(*map(self._path, version.folders))

    def _join(self, existing_df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """Null-safe join to ``keys``. A partial key missing more than the date may match very many rows."""
        if set(self._bucketed_by) <= set(keys.columns):
            return bloom_filter_join(existing_df, keys, how)
        return lookup_join(
            existing_df, keys, keys.columns, self.spec.key, how, null_safe=True
        )

    def _replacements(
        self, existing_df: DataFrame, keys: DataFrame, transform: DataFrameTransform
    ) -> DataFrame:
        matched_df = self._join(existing_df, keys, "left_semi").select(
            *self.spec.columns
        )
        return conform_to_schema(transform(matched_df), self.spec)

    def _rewritten(
        self, existing_df: DataFrame, keys: DataFrame, transform: DataFrameTransform
    ) -> DataFrame:
        unmatched_df = self._join(existing_df, keys, "left_anti")
        return union_all(
            [unmatched_df, self._replacements(existing_df, keys, transform)]
        )

    def _rewritten_in(
        self,
        partitioner: Slices,
        existing_df: DataFrame,
        keys: DataFrame,
        transform: DataFrameTransform,
    ) -> DataFrame:
        """Like ``_rewritten``, but use a single shuffle for both key matching and the write."""
        dfs = [
            existing_df.withColumn("_is_new", F.lit(False)),
            self._replacements(existing_df, keys, transform).withColumn(
                "_is_new", F.lit(True)
            ),
            keys,
        ]
        is_matched = F.bool_or(F.isnull("_is_new")).over(
            Window.partitionBy(*keys.columns, PARTITION_ID_COLUMN)
        )
        flagged_df = partitioner.of(union_all(dfs)).withColumn(
            "_is_kept", F.col("_is_new") | ~is_matched
        )
        return flagged_df.where("_is_kept").drop("_is_new", "_is_kept")

    @property
    def _bucketed_by(self) -> list[str]:
        """The key columns excluding the date, so that all periods of a series share a bucket."""
        return [name for name in self.spec.key if name != self.spec.month_of]

    @property
    def _hashed(self) -> str:
        cast_exprs = (
            f"CAST(`{name}` AS {self.spec.columns[name]})" for name in self._bucketed_by
        )
        return f"xxhash64({', '.join(cast_exprs)})"

    def _bucket(self, version: Version) -> Column:
        return F.pmod(F.expr(self._hashed), F.lit(version.buckets))

    def _partitioning(self, version: Version) -> dict[str, Column]:
        """Return the partition column expressions. Null or out-of-range dates get a null month."""
        if not (date_col := self.spec.month_of):
            return {}
        month_partitioning = {
            MONTH_PARTITION_COLUMN: F.when(
                VALID_DATE_RANGE.holds(date_col), MONTH.start(date_col)
            )
        }
        return month_partitioning | (
            {BUCKET_PARTITION_COLUMN: self._bucket(version)}
            if version.buckets > 1
            else {}
        )

    def _rows_per_partition(self, rows: DataFrame, version: Version) -> dict[str, int]:
        """Count rows per partition. The collect is bounded by the number of valid months and buckets."""
        path_segments = (
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(value.cast("string"), F.lit(NULL_MONTH_PARTITION)),
            )
            for name, value in self._partitioning(version).items()
        )
        return dict(rows.groupBy(F.concat_ws("/", *path_segments)).count().collect())

    def _partitions_holding(self, keys: DataFrame, base: Version) -> Collection[str]:
        """Return the partitions that may contain rows matching ``keys``."""
        if not (self.spec.month_of and base.folders):
            return set(map(_get_partition_path, base.folders))
        has_partition_keys = {self.spec.month_of, *self._bucketed_by} <= set(
            keys.columns
        )
        return self._rows_per_partition(
            keys if has_partition_keys else self.matching(keys), base
        )

    def _folders_of(self, write_id: str) -> dict[str, str]:
        def list_partition_folders(folder: str, partition_col: str) -> list[str]:
            names = Folder(self._spark, self._path(folder)).names()
            return [
                f"{folder}/{name}" for name in names if name.startswith(partition_col)
            ]

        if not self.spec.month_of:
            return {write_id: NULL_MONTH_PARTITION}
        return {
            folder: month_folder.rpartition("=")[2]
            for month_folder in list_partition_folders(write_id, MONTH_PARTITION_COLUMN)
            for folder in list_partition_folders(month_folder, BUCKET_PARTITION_COLUMN)
            or [month_folder]
        }

    def _publish(
        self, base: Version, rows: DataFrame, marks: Markers | None
    ) -> Version:
        """Commit ``rows`` on top of ``base``; return the new version with only the added folders.

        Rows are first rebalanced by partition so that every task does not write a file to every
        partition. Spark still splits a large partition across several tasks. Rows already
        partitioned by the table's partitioner (see ``slices``) skip the shuffle and are sorted by
        key, which gives the best compression.
        """
        partitioner = self._own_slices(rows)
        number = base.number + 1
        spec = self.spec.extended(**base.columns)
        undeclared_cols = [
            name for name in base.columns if name not in self.spec.columns
        ]
        null_cols = {
            name: F.lit(None) for name in undeclared_cols if name not in rows.columns
        }
        rows = conform_to_schema(rows.withColumns(null_cols), spec)
        if partitioning := self._partitioning(base):
            rows = rows.withColumns(partitioning)
            if partitioner and partitioner.buckets == base.buckets:
                rows = rows.sortWithinPartitions(*partitioning, *self.spec.key)
            else:
                rows = rows.hint("rebalance", *partitioning)
        write_id = f"v{number}-{uuid.uuid4().hex}"
        rows.write.parquet(self._path(write_id), partitionBy=list(partitioning))

        marks = {**base.marks, **(marks or {})}
        folders = self._folders_of(write_id)
        added = replace(
            base, number=number, folders=folders, marks=marks, columns=spec.columns
        )
        new_version = replace(added, folders={**base.folders, **folders})
        self._commit(new_version)
        self._merge_crowded(new_version)
        return added

    def _merge_crowded(self, version: Version) -> None:
        """Compact fragmented partitions so the folder count stays bounded under streaming appends."""
        folder_counts = Counter(map(_get_partition_path, version.folders))
        oldest_folders = {
            _get_partition_path(folder): folder for folder in reversed(version.folders)
        }

        def needs_compaction(folder: str) -> bool:
            partition = _get_partition_path(folder)
            return (
                folder_counts[partition] > MAX_DATA_FOLDERS
                and folder != oldest_folders[partition]
            )

        if (to_compact := version.where(needs_compaction)).folders:
            base = version.where(lambda folder: not needs_compaction(folder))
            self._publish(base, self._scan(to_compact), None)

    def _commit(self, version: Version) -> None:
        self._versions.create_text(
            _version_file_name(version.number), json.dumps(asdict(version))
        )
        log.info("published version %d of %s", version.number, self.spec.full_name)
        if prefix := self.warehouse.catalog_prefix:
            folders = {
                self._path(folder): month for folder, month in version.folders.items()
            }
            register_table(self._spark, prefix, self.spec, self.warehouse.root, folders)


class Warehouse(SourceTables):
    """A collection of tables stored under one root folder.

    With a ``catalog_prefix`` such as ``"sales"``, every published table is also registered in the
    Spark catalog, in the namespaces ``sales_dim``, ``sales_fact`` and so on.
    """

    # Rows are deduplicated on load, so reads need no deduplication shuffle.
    has_copies = False

    def __init__(
        self, spark: SparkSession, root: str, catalog_prefix: str | None = None
    ):
        super().__init__(spark)
        self.root = Folder(spark, str(root)).path
        self.catalog_prefix = catalog_prefix

    @classmethod
    def scratch(
        cls, spark: SparkSession, catalog_prefix: str | None = None
    ) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder for a one-off run."""
        return cls(spark, new_scratch_path(spark, "warehouse"), catalog_prefix)

    def table(self, spec: TableSpec) -> StoredTable:
        return StoredTable(self, spec)

    def delivered(self, table: TableSpec) -> DataFrame:
        return self.table(table).read()

    def edition(self) -> str | None:
        tables = map(self.table, (QUOTES, BOOKED_LINES, GOALS, ROSTER))
        editions = [
            table.marks().get("edition") if table.exists() else "-" for table in tables
        ]
        return "/".join(editions) if all(editions) else None

    def _found_schema(self, table: TableSpec) -> StructType:
        stored_table = self.table(table)
        written_cols = stored_table.version().columns
        return StructType(
            [
                column
                for column in stored_table.read().schema
                if column.name in written_cols
            ]
        )

    def save_result(
        self, namespace: str, name: str, rows: DataFrame, marks: Markers | None = None
    ) -> DataFrame:
        """Overwrite a table with ``rows``, using their schema, and read it back from storage."""
        table = self.table(TableSpec(namespace, name, dict(rows.dtypes)))
        table.replace(rows, marks)
        return table.read()

    def stored_table(self, namespace: str, name: str) -> StoredTable:
        """Look up any published table by name, such as a report, audit or model quality table."""
        version = self.table(TableSpec(namespace, name, {})).version()
        if not version.number:
            raise FileNotFoundError(f"{self.root} holds no table {namespace}.{name}")
        spec_args = version.columns, tuple(version.key), version.month_of
        return self.table(TableSpec(namespace, name, *spec_args))

    def stored_tables(self) -> list[StoredTable]:
        return [
            self.stored_table(namespace, name)
            for namespace in Folder(self.spark, self.root).names()
            for name in Folder(self.spark, f"{self.root}/{namespace}").names()
            if self.table(TableSpec(namespace, name, {})).exists()
        ]
