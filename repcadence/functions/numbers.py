"""Column expressions for exact money sums, ratios and report rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def to_cents(amount: Column | str) -> Column:
    return (column(amount) * 100).cast("long")


def from_cents(cents: Column) -> Column:
    return (cents.cast("decimal(18,0)") * F.expr("0.01")).cast("decimal(18,2)")


def money_sum(amount: Column | str) -> Column:
    """Sum dollar amounts exactly, returning null if every amount is null.

    Amounts are summed as integer cents. A decimal sum needs more than 18 digits of precision, so
    Spark would allocate a BigDecimal for every row.
    """
    return from_cents(F.sum(to_cents(amount)))


def money_sum_or_zero(amount: Column | str, where: Column | None = None) -> Column:
    """Sum dollar amounts over the rows matching ``where``, defaulting to zero."""
    return coalesce_zero(
        money_sum(amount if where is None else F.when(where, column(amount)))
    )


def count_sum_or_zero(count: Column | str, where: Column | None = None) -> Column:
    """Sum counts over the rows matching ``where``, defaulting to zero."""
    return coalesce_zero(
        F.sum(count if where is None else F.when(where, column(count)))
    )


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or null if the denominator is zero."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def round_half_away_from_zero(value: Column, digits: int) -> Column:
    """Round half away from zero, based on the double's binary value.

    Spark's built-in ``round`` uses the decimal representation instead, so it returns 0.58 for
    23 / 40 whereas SQL warehouses that compute in doubles return 0.57.
    """
    scale = 10.0**digits
    return F.signum(value) * F.floor(F.abs(value) * scale + 0.5) / scale + 0.0


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage rounded to one decimal place, or null if the denominator is zero."""
    return round_half_away_from_zero(ratio(numerator, denominator) * 100, 1)


def clipped_log1p(value: Column | str) -> Column:
    """Return log(1 + value) to compress heavy tails. Negative and null values map to zero."""
    return F.log1p(F.greatest(column(value).cast("double"), F.lit(0.0)))


def correlation(left: Column | str, right: Column | str) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if either column is constant."""
    has_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    return F.when(
        has_variance,
        ratio(F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)),
    )
