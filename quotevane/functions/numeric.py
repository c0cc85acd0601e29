"""Safe arithmetic that returns null for undefined results instead of an error, NaN or infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison excludes NaN, +inf and -inf.
    return F.when(F.abs(value) < math.inf, as_column(value))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null if the denominator is zero or the result is not finite."""
    return finite_or_null(F.try_divide(numerator, denominator))


def log_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the natural log of the ratio, or null if the ratio is not positive."""
    return F.log(ratio(numerator, denominator))


def fast_round(value: ColumnOrName, decimals: int) -> Column:
    """Round to ``decimals`` decimal places so that floating-point noise does not break ties.

    ``F.round`` converts every value through a decimal string and is many times slower.
    """
    return F.rint(as_column(value) * 10.0**decimals) / 10.0**decimals


def square(value: ColumnOrName) -> Column:
    """Return the square of the value."""
    return F.pow(value, 2)


def median_of_sorted(values: ColumnOrName) -> Column:
    """Return the median of a sorted array, averaging the two middle values for an even length."""
    n = F.size(values)
    return (
        F.get(values, F.shiftright(n - 1, 1)) + F.get(values, F.shiftright(n, 1))
    ) / 2


def root_sum_squares(value: ColumnOrName) -> Column:
    """Aggregate non-null values into their root sum of squares, or null if there are none."""
    return F.sqrt(F.sum(square(value)))


def realized_volatility(log_return: ColumnOrName) -> Column:
    """Aggregate log returns into their root sum of squares, or 0 if there are none.

    The returns are not demeaned, averaged or annualised (Andersen, Bollerslev, Diebold and
    Labys, "Modeling and Forecasting Realized Volatility", 2003).
    """
    return F.coalesce(root_sum_squares(log_return), F.lit(0.0))
