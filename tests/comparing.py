"""Comparing a query's result with that of its SQL statement on DuckDB."""

import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from repcadence.crosscheck import with_shared_ctes


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as database:
        for path in Path(folder).glob("*.parquet"):
            database.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return database.sql(statement).to_arrow_table()


def fetch_sql_rows(statement: str, folder: str) -> list[dict]:
    """The rows of a statement that may use the shared terms."""
    return run_sql(with_shared_ctes(statement), folder).to_pylist()


def _sort_table(table: pa.Table) -> pa.Table:
    exact_first = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in exact_first])


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_tables_equal(
    found: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Names, types and values must agree; doubles to nine digits."""
    assert found.schema.names == expected.schema.names, (
        found.schema.names,
        expected.schema.names,
    )
    for ours, theirs in zip(found.schema, expected.schema):
        assert (
            ours.type == theirs.type
        ), f"{ours.name} is {ours.type}, not {theirs.type}"
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows, not {expected.num_rows}"
    if not ordered:
        found = _sort_table(found)
        expected = _sort_table(expected)
    for name in found.schema.names:
        if found[name].equals(expected[name]):
            continue
        for row, pair in enumerate(
            zip(found[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(*pair), (
                f"{name} differs: {found.slice(row, 1).to_pylist()}"
                f" instead of {expected.slice(row, 1).to_pylist()}"
            )


def assert_dataframes_equal(found: DataFrame, expected: DataFrame) -> None:
    assert_tables_equal(found.toArrow(), expected.toArrow())


def assert_matches_sql(
    result: DataFrame, statement: str, folder: str, ordered: bool = False
) -> None:
    assert_tables_equal(result.toArrow(), run_sql(statement, folder), ordered)


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """The rows, or these columns of them, as tuples in ascending order."""
    rows = rows.select(*columns) if columns else rows
    return [tuple(row) for row in rows.orderBy(*rows.columns).collect()]


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> dict[str, Future]:
    """Run ``check(name)`` for every selected test that uses the requesting fixture.

    One small query leaves most cores idle. Each test then asks its own future for the outcome.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        names = [test.callspec.params["name"] for test in tests]
        return {name: pool.submit(check, name) for name in names}
