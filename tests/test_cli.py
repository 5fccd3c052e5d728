"""Tests that the CLI runs the same jobs as the library API."""

import json
import shutil

import pytest

from repcadence.catalogue import QUERIES
from repcadence.cli import main
from repcadence.plans.refresh import refresh_daily
from repcadence.schemas import (
    BOOKED_LINES,
    DAILY_FACT,
    ORDER_FILE_LINES,
    QUOTE_CHANGES,
    QUOTES,
)
from repcadence.streaming.bookings import GOAL_PROGRESS
from tests.comparing import to_sorted_tuples


@pytest.fixture
def run(spark, warehouse, tmp_path_factory):
    """Run a CLI command against the test warehouse; with ``output``, return the rows it wrote."""

    def run_command(*args, output=False):
        path = str(tmp_path_factory.mktemp("cli") / "result")
        main(
            [
                *args,
                "--warehouse",
                warehouse.root,
                *(["--output", path] if output else []),
            ]
        )
        return spark.read.parquet(path) if output else None

    return run_command


def test_queries_are_listed_and_printed(worked_example, capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["query", "tier_distribution", worked_example.folder])
    assert "6-No Monthly Goal" in capsys.readouterr().out


def test_load_to_report_end_to_end(run, worked_example, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"calendar": "2025-01-01..2025-02-28"}))
    assert run("create", "--sources", worked_example.folder, output=True).count() == 38
    run("load", "--sources", worked_example.folder, "--entry-times")
    run("refresh", "--settings", str(settings_path))
    run("roll-forward", "2025-03-31")
    assert run("reconcile", output=True).count() == 4
    assert to_sorted_tuples(run("report", "tier_distribution", output=True)) == [
        ("3-Medium Focus", 1)
    ]

    settings_path.write_text(json.dumps({"tiers": {"medium_focus_share": "0.6"}}))
    run("retier", "--settings", str(settings_path))
    measure_args = (
        "measure",
        "booked",
        "--by",
        "budget_tier",
        "--where",
        "rep_id=1",
        "region=Hills",
    )
    measure_df = run(*measure_args, "--dates", "2025-03-01..2025-03-31", output=True)
    assert to_sorted_tuples(measure_df) == [("2-High Focus", 20000)]

    month_close_df = run("close-month", "2025-04-30", output=True).where(
        "layer = 'monthly'"
    )
    assert (
        to_sorted_tuples(month_close_df, "period_start", "booked_sales_dollars")[-1][-1]
        == 8000
    )
    unauthorised_args = "--login", "stranger", "--sources", worked_example.folder
    assert run("report", "active_headcount", *unauthorised_args, output=True).isEmpty()


def test_updates_roster_and_publishes_star_schema(run, worked_example, empty, tmp_path):
    source_args = "--sources", worked_example.folder
    run("refresh", *source_args)
    assert run("update-roster", *source_args, output=True).isEmpty()
    dropped_df = run("update-roster", "--sources", empty.folder, output=True)
    assert to_sorted_tuples(dropped_df[["rep_id", "budget_tier"]].distinct()) == [
        (n, None) for n in range(1, 6)
    ]
    members_df = run("publish-star", str(tmp_path / "star"), *source_args, output=True)
    assert to_sorted_tuples(
        members_df.where("member_kind = 'house'"), "booked_sales_dollars"
    ) == [(20000,)]


def test_feeds_are_merged_into_stored_tables(run, warehouse, tables_of):
    tables = tables_of(
        {
            QUOTE_CHANGES: "1,8,insert,2026-04-20,1,1,1,1,1,2025-01-02,,5.00,1.00",
            ORDER_FILE_LINES: [(1, "orders.csv", 2, "9,1,1,1,1,1,2025-01-03,7,4,3")],
        }
    )
    for table in (QUOTES, BOOKED_LINES):
        warehouse.table(table).clear()
    refresh_daily(warehouse, warehouse)
    run("correct", "--quote-changes", tables.path(QUOTE_CHANGES))
    run("correct", "--order-lines", tables.path(ORDER_FILE_LINES))
    measure_columns = "issued_quote_dollars", "booked_sales_dollars"
    assert to_sorted_tuples(warehouse.delivered(DAILY_FACT), *measure_columns) == [
        (0, 7),
        (5, 0),
    ]
    assert to_sorted_tuples(warehouse.delivered(BOOKED_LINES), "order_line_id") == [
        (9,)
    ]


def test_stream_train_and_score_commands(run, warehouse, worked_example, tmp_path):
    source_args = "--sources", worked_example.folder
    (tmp_path / BOOKED_LINES.name).mkdir()
    shutil.copy(worked_example.path(BOOKED_LINES), tmp_path / BOOKED_LINES.name)
    run("stream", "goals", str(tmp_path), *source_args)
    assert (
        warehouse.delivered(GOAL_PROGRESS).where("reached_on IS NOT NULL").count() == 2
    )
    assert run("train", "goal_miss", *source_args, output=True).count() == 1
    assert (
        run(
            "score", "goal_miss", "2025-06-01..2025-06-30", *source_args, output=True
        ).count()
        == 1
    )


def test_stored_tables_can_be_listed_and_compacted(run, awkward, capsys):
    findings = run("audit", "overlong_text", "--sources", awkward.folder, output=True)
    assert not findings.isEmpty()
    run("compact", "audit.overlong_text")
    run("status")
    run("superseded")
    status, superseded = capsys.readouterr().out.splitlines()
    assert status.split() == ["audit.overlong_text", "v2", "{}"]
    assert "/audit/overlong_text/data/v1-" in superseded
