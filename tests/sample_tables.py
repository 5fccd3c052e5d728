"""Small source tables for tests. All names, logins and figures are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from repcadence.functions.periods import month_start
from repcadence.schemas import (
    ACCESS_GRANTS,
    AMOUNT_TYPE,
    BRANCHES,
    CUSTOMERS,
    DIMENSIONS,
    BOOKED_LINES_WITH_ENTRY_TIMES,
    GOALS,
    HOLIDAYS,
    HOUSE_ACCOUNT_ID,
    ORDER_FILE_LINES,
    ORG_UNITS,
    OUTSIDE_SALES,
    PROJECT_TYPES,
    QUOTE_CHANGES,
    QUOTES,
    ROSTER,
    TRACT,
    TableSpec,
)

ALL_TABLES = (
    *DIMENSIONS,
    QUOTES,
    BOOKED_LINES_WITH_ENTRY_TIMES,
    GOALS,
    QUOTE_CHANGES,
    ORDER_FILE_LINES,
    HOLIDAYS,
    ORG_UNITS,
    ACCESS_GRANTS,
)
_TYPES = {
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "string": (pa.string(), str),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    AMOUNT_TYPE: (pa.decimal128(12, 2), Decimal),
}


def parse(table: TableSpec, text: str) -> list[tuple]:
    """Parse comma-separated lines into typed rows. Empty fields become null."""
    converters = [_TYPES[sql_type][1] for sql_type in table.columns.values()]
    lines = [line.strip().split(",") for line in text.strip().splitlines()]
    return [
        tuple(
            convert(field) if field else None
            for convert, field in zip(converters, fields)
        )
        for fields in lines
    ]


def make_arrow_table(table: TableSpec, rows: str | list[tuple]) -> pa.Table:
    """Build an Arrow table with the spec's schema from text or tuples. Missing trailing fields are null."""
    rows = parse(table, rows) if isinstance(rows, str) else rows
    schema = pa.schema(
        (name, _TYPES[sql_type][0]) for name, sql_type in table.columns.items()
    )
    return pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema)


def write_all_tables(folder: Path, rows_by_table: dict) -> None:
    for table in ALL_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")


# Small enough to verify every result by hand, with reps exactly on the tier boundaries.
WORKED_EXAMPLE = {
    BRANCHES: "1,North,Hills\n2,South,Shore",
    CUSTOMERS: "1,First Builder,Builder\n2,Second Builder,Remodeler",
    PROJECT_TYPES: "1,Subdivision,Tract/Production\n2,Villa,Custom",
    ROSTER: """
        1,Rep A,Outside Sales,1,2020-01-01,
        2,Rep B,Outside Sales,1,2020-01-01,2025-06-15
        3,Rep C,Outside Sales,2,2025-03-05,
        4,Rep D,Inside Sales,2,2020-01-01,
        5,Rep E,Outside Sales,2,2020-01-01,
        6,Rep F,Outside Sales,1,2020-01-01,
    """,
    QUOTES: """
        1,1,1,1,1,1,2025-01-31,2025-02-03,1000.00,200.00
        2,1,1,1,1,1,2025-01-31,,3000.00,600.00
        3,1,1,1,1,1,2025-12-10,2026-01-05,2000.00,400.00
        4,1,1,1,1,1,2026-01-05,2026-01-05,4000.00,800.00
        5,4,2,2,2,2,2026-01-12,,500.00,100.00
        6,5,2,2,2,2,2026-02-02,,7000.00,1400.00
        7,1,1,1,1,1,2026-03-02,2026-04-02,6000.00,1200.00
    """,
    BOOKED_LINES_WITH_ENTRY_TIMES: """
        1,1,1,1,1,1,2025-01-31,40000.00,30000.00,10000.00,2025-01-31
        2,1,1,1,1,1,2025-02-14,30000.00,22500.00,7500.00,2025-02-14
        3,1,1,1,1,1,2025-03-14,20000.00,15000.00,5000.00,2025-03-14
        4,1,1,1,1,1,2025-05-15,19999.99,15000.00,4999.99,2025-05-15
        5,1,1,1,1,1,2025-06-16,5000.00,4000.00,1000.00,2025-06-16
        6,2,1,2,1,2,2025-06-10,10000.00,8000.00,2000.00,2025-06-10
        7,2,1,2,1,2,2025-07-01,1000.00,1200.00,-200.00,2025-07-01
        8,3,2,2,2,1,2025-04-01,8000.00,6000.00,2000.00,2025-04-01
        9,5,2,2,1,1,2026-02-10,50000.00,40000.00,10000.00,2026-02-10
        10,5,2,2,2,2,2026-02-11,50000.00,35000.00,15000.00,2026-02-11
        11,-3,1,1,1,1,2025-02-20,20000.00,17500.00,2500.00,2025-02-20
        12,1,1,1,1,1,2024-12-31,99000.00,90000.00,9000.00,2024-12-31
    """,
    GOALS: """
        1,2025-01-01,40000.00
        1,2025-02-01,40000.00
        1,2025-03-01,40000.00
        1,2025-04-01,40000.00
        1,2025-05-01,40000.00
        1,2025-06-01,0.00
        2,2025-06-01,10000.00
        6,2026-03-01,10000.00
    """,
}


class _EdgeCaseGenerator:
    """Generates rows with nulls, duplicates, ties, unknown ids, extreme dates and one skewed series key."""

    EDGE_DAYS = (
        *(date(1970, 1, 1), date(2024, 12, 31), date(2025, 1, 1), date(2025, 12, 31)),
        *(date(2026, 2, 28), date(2026, 3, 1), date(2026, 3, 31), date(2026, 4, 1)),
        date(2052, 2, 29),
    )
    ODD_TEXT = (
        *(None, "", " padded ", 'comma, "quote" \\', "two\nlines"),
        *("é\U0001f3e0" * 60, "x" * 100),
    )

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.usual_series = [self.any_series() for _ in range(30)]

    def rarely(self, edge_values, default):
        return self.pick(edge_values) if self.random.random() < 0.15 else default

    def day(self):
        typical_date = date(2024, 12, 1) + timedelta(self.random.randrange(500))
        return self.rarely((None, *self.EDGE_DAYS), typical_date)

    def amount(self):
        return self.rarely(
            (None, Decimal(0), Decimal(-15000), Decimal("0.01"), Decimal("-0.01")),
            Decimal(self.pick((2500, 7500, 15000, 45000))),
        )

    def id_up_to(self, max_id):
        return self.rarely((None, 99), self.random.randint(1, max_id))

    def any_series(self):
        rep_id = self.rarely([HOUSE_ACCOUNT_ID], self.id_up_to(16))
        return (
            rep_id,
            self.id_up_to(5),
            self.id_up_to(5),
            self.id_up_to(4),
            self.id_up_to(40),
        )

    def series(self):
        if self.random.random() < 1 / 3:
            return 1, 1, 1, 1, 1
        return self.rarely([self.any_series()], self.pick(self.usual_series))

    def quote_values(self):
        issued_date = self.day()
        days_to_accept = self.pick((None, None, None, -2, 0, 5, 30, 31, 100))
        accepted_date = (
            None
            if days_to_accept is None
            else (issued_date or date(2025, 6, 1)) + timedelta(days_to_accept)
        )
        return *self.series(), issued_date, accepted_date, self.amount(), self.amount()

    def line_values(self):
        return *self.series(), self.day(), self.amount(), self.amount(), self.amount()

    def line(self, line_id):
        values = self.line_values()
        booked_date = min(values[5] or date(2026, 3, 16), date(2026, 4, 1))
        delay = timedelta(self.pick((0, 0, 0.5, 1, 20, 200)))
        return (
            line_id,
            *values,
            datetime(booked_date.year, booked_date.month, booked_date.day) + delay,
        )

    def change(self, change_id):
        operation = self.pick(("insert", "update", "update", "delete", "DELETE"))
        values = () if operation == "delete" else self.quote_values()
        return (
            change_id,
            self.random.randint(560, 620),
            operation,
            datetime(2026, 4, 20),
            *values,
        )

    def file_line(self, line_id):
        fields = [
            self.rarely([None], self.random.randint(580, 620)),
            *self.line_values(),
        ]
        quote_char = self.rarely('"', "")
        text = ",".join(
            f"{quote_char}{'' if field is None else field}{quote_char}"
            for field in fields
        )
        malformed = (
            None,
            "",
            text + ",",
            " " + text,
            text.replace("-", "/"),
            text + "\n",
        )
        return (
            line_id,
            f"orders_{line_id // 40}.csv",
            line_id % 40 + 1,
            self.rarely(malformed, text),
        )

    def rep(self, rep_id):
        job_family = self.rarely(
            (None, "Inside Sales", "outside sales "), OUTSIDE_SALES
        )
        hire_date = self.pick(
            (date(2020, 1, 1), date(2020, 1, 1), None, self.day(), self.day())
        )
        termination_date = self.pick((None, None, self.day()))
        return (
            rep_id,
            self.rarely(self.ODD_TEXT, "Rep"),
            job_family,
            self.id_up_to(5),
            hire_date,
            termination_date,
        )

    def with_copies(self, rows):
        rows = rows + self.random.sample(rows, len(rows) // 10) + [rows[0]] * 12
        return self.random.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 1) -> dict[TableSpec, list[tuple]]:
    """Generate rows for every source table that violate constraints the source systems don't enforce."""
    gen = _EdgeCaseGenerator(seed)
    months = [month_start(date(2024, 12, 1), n) for n in range(17)] + [
        date(2025, 6, 15)
    ]
    goals = [
        (rep_id, month, gen.amount())
        for rep_id in (*range(1, 19), 99)
        for month in months
    ]
    segments = ("Builder", "Remodeler")
    return {
        QUOTES: gen.with_copies([(n, *gen.quote_values()) for n in range(600)]),
        BOOKED_LINES_WITH_ENTRY_TIMES: gen.with_copies(
            [gen.line(n) for n in range(600)]
        ),
        GOALS: gen.with_copies(gen.random.sample(goals, len(goals) * 4 // 5)),
        QUOTE_CHANGES: gen.with_copies([gen.change(n) for n in range(120)]),
        ORDER_FILE_LINES: [gen.file_line(n) for n in range(121)],
        ROSTER: [
            (1, "Rep", OUTSIDE_SALES, 1, date(2020, 1, 1)),
            *map(gen.rep, range(2, 19)),
        ],
        CUSTOMERS: [
            (
                n,
                gen.rarely(gen.ODD_TEXT, "Firm"),
                gen.rarely(gen.ODD_TEXT, gen.pick(segments)),
            )
            for n in range(1, 41)
        ],
        BRANCHES: [
            (1, "Harbour", "Amber Coast"),
            (2, "Harbour", "Amber Coast"),
            (3, None, "amber coast "),
            (4, "", None),
            (5, "Summit", "y" * 51),
        ],
        PROJECT_TYPES: [
            (1, "Phase", TRACT),
            (2, "z" * 101, TRACT),
            (3, "Deck", "Refit"),
            (4, "Odd"),
        ],
        HOLIDAYS: parse(
            HOLIDAYS, "2025-07-04,A\n2025-07-04,B\n2025-07-05,C\n2024-01-01,\n,D"
        ),
        ORG_UNITS: parse(
            ORG_UNITS,
            """
            1,,Top,company,
            2,1,Coast,region,
            3,2,Area,area,
            4,3,Harbour,branch,1
            5,3,Harbour,branch,2
            6,1,Harbour again,branch,2
            7,77,Adrift,branch,3
            8,9,Retired,area,4
            9,8,,region,
            10,10,Own parent,area,99
            11,2,Planned,area,
            """,
        ),
        ACCESS_GRANTS: parse(
            ACCESS_GRANTS,
            """
            analyst_01,1,
            analyst_01,1,9
            analyst_01,99,
            Analyst_01,2,
            director,2,1
            nobody,,
            stranger,,77
            ,1,
            """,
        ),
    }
