"""Tests for reading CSV and order files and loading with constraints. Malformed rows are synthetic."""

from datetime import date

import pytest

from repcadence.plans.end_to_end import build_warehouse
from repcadence.schemas import (
    BRANCHES,
    CALENDAR,
    GOALS,
    MONTHLY_FACT,
    SOURCE_TABLES,
)
from repcadence.session import create_local_df
from repcadence.sources.csv_files import CsvFolder, read_csv, write_csv
from tests.comparing import assert_dataframes_equal, to_sorted_tuples

EDGE_CASE_STRINGS = [
    "  outer spaces\t",
    " ",
    'comma, "quotes" and ""doubles""',
    '"',
    '""',
    'backslash \\" \\',
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nkinds\n\n",
    "\n",
    "# no comment",
    "null",
    "﻿mark, nul \x00, é and \U0001f3e0",
]


@pytest.fixture(scope="module")
def csv_files(spark, awkward, tmp_path_factory):
    csv_folder = CsvFolder(spark, tmp_path_factory.mktemp("csv"))
    for table in SOURCE_TABLES:
        write_csv(awkward.delivered(table), csv_folder.path(table))
    return csv_folder


def test_csv_round_trip_preserves_text_and_reads_empty_strings_as_null(spark, tmp_path):
    rows = [(n, text, text) for n, text in enumerate([*EDGE_CASE_STRINGS, None, ""])]
    write_csv(create_local_df(spark, rows, BRANCHES.ddl), str(tmp_path / "out"))
    expected = [(n, text or None, text or None) for n, text, _ in rows]
    assert (
        to_sorted_tuples(read_csv(spark, str(tmp_path / "out"), BRANCHES)) == expected
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_columns_by_position_ignoring_header(spark, tmp_path, line_end):
    lines = [
        "region,whatever,branch_id",
        '7,"North, upper",Hills',
        '8,,"Shore"',
        "9,South,",
        "",
    ]
    (tmp_path / "in.csv").write_bytes(line_end.join(lines).encode())
    assert to_sorted_tuples(read_csv(spark, str(tmp_path / "in.csv"), BRANCHES)) == [
        (7, "North, upper", "Hills"),
        (8, None, "Shore"),
        (9, "South", None),
    ]


@pytest.mark.parametrize(
    "line",
    [
        "one,2025-01-01,5",
        "1.5,2025-01-01,5",
        "1,2025-02-30,5",
        "1,2025-01,5",
        "1,2025-01-01,12345678901",
        '1,2025-01-01,"1,5"',
        "1,2025-01-01",
        "1,2025-01-01,5,6",
    ],
)
def test_load_fails_on_malformed_record(spark, tmp_path, line):
    (tmp_path / "in.csv").write_text(f"a,b,c\n{line}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|does not fit"):
        read_csv(spark, str(tmp_path / "in.csv"), GOALS).collect()


def test_builds_warehouse_from_csv_end_to_end(csv_files, warehouse, rebuilt):
    outputs_df = build_warehouse(csv_files.folder, warehouse)
    totals = {row.output_name: row for row in outputs_df.collect()}
    assert len(totals) == 8
    assert_dataframes_equal(
        warehouse.delivered(MONTHLY_FACT), rebuilt.delivered(MONTHLY_FACT)
    )
    assert warehouse.delivered(CALENDAR).count() == 455
    trend = warehouse.stored_table("report", "booked_trend").read().collect()
    assert totals["booked_trend"][1:] == (
        15,
        sum(row.booked_sales_dollars for row in trend),
    )
    for audit in ("duplicate_keys", "orphan_keys", "missing_values", "overlong_text"):
        assert not warehouse.stored_table("audit", audit).read().isEmpty()
