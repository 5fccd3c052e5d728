"""Tests for publishing and updating stored tables and registering them in the catalog."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from repcadence.functions.periods import DateRange
from repcadence.schemas import TableSpec
from repcadence.session import (
    estimate_input_bytes,
    get_shared_dir,
    create_local_df,
    staged,
)
from repcadence.sources.warehouse import (
    BUCKETS_CONF_KEY,
    MAX_DATA_FOLDERS,
    Warehouse,
    compute_bucket_count,
)
from tests.comparing import to_sorted_tuples

NOTES_SPEC = TableSpec(
    "fact",
    "notes",
    {"id": "bigint", "day": "date", "text": "string"},
    key=("id",),
    month_of="day",
)
JANUARY, FEBRUARY, MARCH = (date(2025, month, 9) for month in (1, 2, 3))
SAMPLE_ROWS = [
    (1, JANUARY, "a"),
    (2, FEBRUARY, "b"),
    (3, FEBRUARY, "c"),
    (4, None, "d"),
]


@pytest.fixture
def notes(spark, set_conf):
    set_conf(BUCKETS_CONF_KEY, "1")
    return lambda *rows: create_local_df(spark, rows, NOTES_SPEC.ddl)


@pytest.fixture
def table(warehouse, notes):
    stored_table = warehouse.table(NOTES_SPEC)
    stored_table.replace(notes(*SAMPLE_ROWS), {"loaded_by": "test"})
    return stored_table


def test_reading_unpublished_table_raises(warehouse):
    assert not warehouse.table(NOTES_SPEC).exists()
    with pytest.raises(FileNotFoundError):
        warehouse.delivered(NOTES_SPEC)


def test_replace_supersedes_all_partitions_and_preserves_reader_snapshots(table, notes):
    snapshot_df = table.read()
    table.replace(notes((9, MARCH, "z")))
    assert (to_sorted_tuples(table.read()), table.marks()) == ([(9, MARCH, "z")], {})
    assert to_sorted_tuples(snapshot_df) == SAMPLE_ROWS
    assert len(table.superseded_folders()) == 3


def test_failed_write_leaves_table_unchanged(table, notes):
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            table.read().withColumn(
                "text", F.raise_error("disk on fire").cast("string")
            )
        )
    assert (to_sorted_tuples(table.read()), table.marks()) == (
        SAMPLE_ROWS,
        {"loaded_by": "test"},
    )


def test_upsert_rewrites_only_affected_partitions(table, notes):
    january = DateRange.month_of(JANUARY)
    files_before = table.read(january).inputFiles()
    changes_df = notes(
        (2, MARCH, "moved"), (4, None, None), (5, None, "new"), (6, MARCH, None)
    )
    table.upsert(changes_df, deleted=F.isnull("text"), marks={"step": 2})
    assert to_sorted_tuples(table.read()) == [
        SAMPLE_ROWS[0],
        (2, MARCH, "moved"),
        SAMPLE_ROWS[2],
        (5, None, "new"),
    ]
    assert table.read(january).inputFiles() == files_before
    assert table.marks() == {"loaded_by": "test", "step": 2}


@pytest.mark.parametrize("size", ["small", "large"])
def test_accumulate_rewrites_only_affected_partitions(request, size, table, notes):
    def concat_texts(df):
        return df.groupBy("id", "day").agg(
            F.concat(F.min("text"), F.max("text")).alias("text")
        )

    if size == "large":
        request.getfixturevalue("at_scale")
    february = DateRange.month_of(FEBRUARY)
    files_before = table.read(february).inputFiles()
    incoming_df = notes(
        (1, JANUARY, "z"), (4, None, "y"), (5, MARCH, "e"), (5, MARCH, "e")
    )
    assert to_sorted_tuples(table.lacking(incoming_df)) == [(5, MARCH, "e")]
    table.accumulate(incoming_df, concat_texts)
    assert to_sorted_tuples(table.read(), "text") == [
        ("az",),
        ("b",),
        ("c",),
        ("dy",),
        ("ee",),
    ]
    assert table.read(february).inputFiles() == files_before


def test_outlier_dates_share_one_partition_and_remain_queryable(table, notes):
    outlier_rows = [(5, date(1970, 1, 1), "e"), (6, date(2052, 2, 29), "f")]
    table.replace(notes(*SAMPLE_ROWS, *outlier_rows))
    assert len(table.version().folders) == 3
    assert to_sorted_tuples(table.read(DateRange(FEBRUARY, date(2052, 2, 1)))) == [
        *SAMPLE_ROWS[1:3],
        outlier_rows[1],
    ]


def test_updates_preserve_columns_missing_from_writer_schema(warehouse, notes):
    extended_table = warehouse.table(NOTES_SPEC.extended(author="string"))
    extended_table.replace(
        notes(*SAMPLE_ROWS[1:3]).withColumn("author", F.lit("someone"))
    )
    warehouse.table(NOTES_SPEC).upsert(notes((2, FEBRUARY, "changed")))
    warehouse.table(NOTES_SPEC).compact()
    assert to_sorted_tuples(extended_table.read(), "id", "author") == [
        (2, None),
        (3, "someone"),
    ]


def test_concurrent_write_conflict_fails_second_commit(table, notes):
    def rewrite_with_concurrent_commit(existing_df):
        table.append(notes((7, MARCH, "first")))
        return existing_df

    with pytest.raises(FileExistsError):
        table.merge(notes(*SAMPLE_ROWS).select("id"), rewrite_with_concurrent_commit)
    assert to_sorted_tuples(table.read()) == [*SAMPLE_ROWS, (7, MARCH, "first")]


def test_compaction_preserves_rows_and_metadata(table, notes):
    table.append(notes((5, JANUARY, "e")))
    table.compact()
    assert to_sorted_tuples(table.read()) == [*SAMPLE_ROWS, (5, JANUARY, "e")]
    assert len(table.read().inputFiles()) == 3
    assert table.marks() == {"loaded_by": "test"}


def test_upsert_rewrites_one_bucket_and_compaction_applies_new_bucket_count(
    table, notes, set_conf
):
    set_conf(BUCKETS_CONF_KEY, "4")
    table.replace(notes(*((n, JANUARY, "old") for n in range(40))))
    folders_before = table.version().folders.keys()
    set_conf(BUCKETS_CONF_KEY, "3")
    table.upsert(notes((7, JANUARY, "new")).withColumn("id", F.col("id").cast("int")))
    assert len(folders_before & table.version().folders.keys()) == 3
    table.warehouse.stored_table("fact", "notes").compact()
    table.upsert(notes((8, JANUARY, "new")))
    assert len(table.version().folders) == 3
    assert to_sorted_tuples(table.read().groupBy("text").count()) == [
        ("new", 2),
        ("old", 38),
    ]


def test_bucket_count_scales_with_square_root_of_size():
    sizes = None, 0, 1, 2**20, 2**24, 2**30, 2**47
    assert [compute_bucket_count(size) for size in sizes] == [4, 4, 1, 1, 4, 32, 256]


def test_estimate_input_bytes_sums_join_inputs_and_returns_none_if_unknown(spark):
    assert estimate_input_bytes(spark.range(100).join(spark.range(50), "id")) == 150 * 8
    assert (
        estimate_input_bytes(
            spark.range(100).union(spark.createDataFrame([(1,)], "id long"))
        )
        is None
    )


def test_default_bucket_count_is_derived_from_size_and_fixed_until_compaction(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.unset(BUCKETS_CONF_KEY)
    table = Warehouse(session, str(tmp_path)).table(NOTES_SPEC)
    nine_mb_df = session.range(9 * 2**17).withColumns(
        {"day": F.lit(JANUARY), "text": F.lit("a")}
    )
    table.replace(nine_mb_df.where("id < 40"))
    table.upsert(create_local_df(session, [(7, JANUARY, "b")], NOTES_SPEC.ddl))
    assert len(table.version().folders) == 3
    table.compact()
    assert len(table.version().folders) == 1
    assert to_sorted_tuples(table.read().groupBy("text").count()) == [
        ("a", 39),
        ("b", 1),
    ]


def test_file_count_is_independent_of_input_partition_count(table, notes):
    table.replace(
        notes(*((n, JANUARY if n % 2 else MARCH, "") for n in range(99))).repartition(
            20
        )
    )
    assert len(table.read().inputFiles()) == 2


def test_repeated_appends_keep_folder_count_bounded(table, notes):
    initial_folders = table.version().folders.keys()
    new_rows = [(10 + n, JANUARY, "more") for n in range(2 * MAX_DATA_FOLDERS + 1)]
    for row in new_rows:
        assert to_sorted_tuples(table.append(notes(row), {"last": row[0]})) == [row]
        assert len(table.version().folders) < len(initial_folders) + MAX_DATA_FOLDERS
    assert (
        to_sorted_tuples(table.read()) == SAMPLE_ROWS + new_rows
        and table.marks()["last"] == new_rows[-1][0]
    )
    assert initial_folders <= table.version().folders.keys()


def test_version_returns_latest_commit(warehouse):
    table = warehouse.table(NOTES_SPEC)
    for number in range(1, 20):
        table.clear({"number": number})
        assert table.version().number == table.marks()["number"] == number


def test_catalog_tracks_latest_version(spark, tmp_path, notes):
    table = Warehouse(spark, str(tmp_path / "it's here"), catalog_prefix="demo").table(
        NOTES_SPEC
    )
    table.clear()
    assert spark.table("demo_fact.notes").count() == 0
    table.replace(notes(*SAMPLE_ROWS))
    table.append(notes((5, JANUARY, "e")))
    assert to_sorted_tuples(spark.table("demo_fact.notes"), *NOTES_SPEC.columns) == [
        *SAMPLE_ROWS,
        (5, JANUARY, "e"),
    ]
    assert (
        spark.table("demo_fact.notes").where("stored_month = '2025-01-01'").count() == 2
    )


def test_managed_table_with_same_name_is_not_dropped(spark, tmp_path, notes):
    spark.sql("CREATE DATABASE theirs_fact")
    notes(*SAMPLE_ROWS).write.saveAsTable("theirs_fact.notes")
    with pytest.raises(ValueError, match="not an external table"):
        Warehouse(spark, str(tmp_path), catalog_prefix="theirs").table(
            NOTES_SPEC
        ).clear()
    assert to_sorted_tuples(spark.table("theirs_fact.notes")) == SAMPLE_ROWS


def test_staged_writes_to_shared_dir_and_cleans_up_on_exit(spark, notes):
    with staged(notes(*SAMPLE_ROWS)) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert get_shared_dir(spark).removeprefix("file:") in str(file)
        assert to_sorted_tuples(staged_df) == SAMPLE_ROWS
    assert not file.exists()


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
