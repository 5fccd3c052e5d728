"""Read and write UTF-8 CSV files with a header row and quotes escaped by doubling."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repcadence.schemas import AMOUNT_TYPE, TableSpec
from repcadence.sources.tables import SourceTables

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _parse_exact_amount(table: TableSpec, name: str) -> Column:
    """Parse an amount losslessly or raise. Spark's CSV reader would parse 1,5 as 15 and round 0.125."""
    amount = F.col(name).try_cast(AMOUNT_TYPE)
    is_valid = F.isnull(name) | (amount == F.col(name).try_cast("decimal(38,20)"))
    error_message = F.concat(
        F.lit(f"{table.name}.{name}: "), name, F.lit(f" does not fit {AMOUNT_TYPE}")
    )
    return F.when(is_valid, amount).otherwise(F.raise_error(error_message))


def read_csv(spark: SparkSession, path: str, table: TableSpec) -> DataFrame:
    """Read CSV columns by position, ignoring header names; fail on values invalid for their type.

    Empty fields are read as null. Only string columns can contain line breaks, so ``multiLine`` is
    disabled for tables without them. Those are the large tables, and this keeps their files
    splittable across tasks.
    """
    string_cols = [
        name for name, sql_type in table.columns.items() if sql_type == "string"
    ]
    amount_cols = [
        name for name, sql_type in table.columns.items() if sql_type == AMOUNT_TYPE
    ]
    read_spec = replace(
        table, columns={**table.columns, **dict.fromkeys(amount_cols, "string")}
    )
    return (
        spark.read.csv(
            path,
            schema=read_spec.ddl,
            mode="FAILFAST",
            multiLine=bool(string_cols),
            **_CSV_OPTIONS,
        )
        .withColumns(
            {name: F.nullif(name, F.lit("")) for name in (*string_cols, *amount_cols)}
        )
        .withColumns({name: _parse_exact_amount(table, name) for name in amount_cols})
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new folder, in a format ``read_csv`` and spreadsheets read losslessly."""
    df.write.csv(path, **_CSV_OPTIONS)


class CsvFolder(SourceTables):
    """Tables stored at ``<folder>/<table name>.csv``, each a file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table: TableSpec) -> str:
        return f"{self.folder}/{table.name}.csv"

    def delivered(self, table: TableSpec) -> DataFrame:
        return read_csv(self.spark, self.path(table), table)
