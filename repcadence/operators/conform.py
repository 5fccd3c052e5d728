"""Validate DataFrames against a table's declared schema and cast them to it."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from repcadence.schemas import TableSpec

_INTEGER_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]
_TIMESTAMP_TYPES = [TimestampType(), TimestampNTZType()]


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def _is_lossless_cast(source: DataType, target: DataType) -> bool:
    if source in _INTEGER_TYPES and target in _INTEGER_TYPES:
        return _INTEGER_TYPES.index(source) <= _INTEGER_TYPES.index(target)
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        integer_digits_fit = (
            source.precision - source.scale <= target.precision - target.scale
        )
        return integer_digits_fit and source.scale <= target.scale
    return source == target or (
        source in _TIMESTAMP_TYPES and target in _TIMESTAMP_TYPES
    )


def validate_schema(schema: StructType, table: TableSpec) -> None:
    """Raise ``SchemaMismatchError`` listing every invalid column. Extra columns are allowed."""
    errors = []
    for field in StructType.fromDDL(table.ddl):
        if field.name not in schema.names:
            errors.append(f"{field.name} is missing")
        elif not _is_lossless_cast(schema[field.name].dataType, field.dataType):
            actual_type = schema[field.name].dataType.simpleString()
            errors.append(
                f"{field.name} is {actual_type}, not {table.columns[field.name]}"
            )
    if errors:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(errors)}")


def cast_to_declared_types(df: DataFrame, table: TableSpec) -> DataFrame:
    """Cast the table's columns to their declared types, leaving other columns unchanged.

    A value that cannot be cast fails the job, whether or not ANSI mode is enabled.
    """

    def build_cast_expr(name: str, actual_type: str) -> str:
        declared_type = table.columns.get(name, actual_type)
        if declared_type == actual_type:
            return f"`{name}`"
        error_expr = f"raise_error('a value of {table.name}.{name} does not fit {declared_type}')"
        cast_expr = f"try_cast(`{name}` AS {declared_type})"
        return f"coalesce({cast_expr}, if(`{name}` IS NULL, NULL, {error_expr})) AS `{name}`"

    return df.selectExpr(
        *(build_cast_expr(name, actual_type) for name, actual_type in df.dtypes)
    )


def conform_to_schema(df: DataFrame, table: TableSpec) -> DataFrame:
    """Select exactly the table's columns, in schema order and cast to their declared types."""
    return cast_to_declared_types(
        df.selectExpr(*(f"`{name}`" for name in table.columns)), table
    )
