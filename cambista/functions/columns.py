"""Small helpers for writing column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def has_text(column: ColumnOrName) -> Column:
    """Check that a string is neither null nor empty. Never returns null."""
    column = as_column(column)
    return column.isNotNull() & (column != "")


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum doubles, optionally filtered by `where`. Return 0 if there are no values to sum."""
    value = as_column(value)
    return F.coalesce(
        F.sum(value if where is None else F.when(where, value)), F.lit(0.0)
    )


def deterministic_sum(value: ColumnOrName) -> Column:
    """Sum doubles deterministically, regardless of row order.

    Integer parts add up exactly as doubles while the sum is below 2**53. Fractional parts are
    summed as fixed-point integers in units of 2**-62.
    """
    value, unit = as_column(value), 2.0**-62
    int_part = F.rint(value)
    fraction = (
        F.nanvl((value - int_part) / unit, F.lit(0.0))
        .cast("long")
        .cast("decimal(20, 0)")
    )
    return F.sum(int_part) + F.sum(fraction).cast("double") * unit


def repeatable_mean(value: ColumnOrName) -> Column:
    """Compute the mean using `deterministic_sum`."""
    return F.try_divide(deterministic_sum(value), F.count(value))
