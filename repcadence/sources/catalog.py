"""Register published tables in the Spark catalog so they can be queried with SQL."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from repcadence.schemas import TableSpec

MONTH_PARTITION_COLUMN = "stored_month"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(
    spark: SparkSession,
    prefix: str,
    table: TableSpec,
    root: str,
    folders: Mapping[str, str],
) -> None:
    """Drop and recreate ``<prefix>_<namespace>.<name>`` as an external table over ``folders``.

    ``folders`` maps each path to its month. A table that spans several folders gets one partition
    per folder, using the extra partition columns ``stored_month`` and ``stored_part``. Dropping an
    external table deletes no files. A managed table with the same name raises an error instead,
    because dropping it would delete its data.
    """
    if not prefix.isidentifier():
        raise ValueError(f"not a valid catalog prefix: {prefix!r}")
    namespace = f"{prefix}_{table.namespace}"
    table_name = f"{namespace}.{table.name}"
    empty_location = _sql_string_literal(f"{root}/_catalog/{namespace}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {empty_location}")
    if spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(f"{table_name} exists and is not an external table")
        spark.sql(f"DROP TABLE {table_name}")

    create_sql = f"CREATE TABLE {table_name} ({table.ddl}) USING parquet"
    if len(folders) <= 1 and not table.month_of:
        spark.sql(
            f"{create_sql} LOCATION {next(map(_sql_string_literal, folders), empty_location)}"
        )
        return
    partition_clause = (
        f"PARTITIONED BY ({MONTH_PARTITION_COLUMN} string, stored_part int)"
    )
    spark.sql(f"{create_sql} {partition_clause} LOCATION {empty_location}")
    partition_specs = [
        f"PARTITION ({MONTH_PARTITION_COLUMN} = {_sql_string_literal(month)}, stored_part = {index})"
        f" LOCATION {_sql_string_literal(path)}"
        for index, (path, month) in enumerate(folders.items())
    ]
    if partition_specs:
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
