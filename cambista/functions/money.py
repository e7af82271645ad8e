"""Column expressions for validating amounts and rates and for currency conversion."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cambista.functions.columns import ColumnOrName, as_column


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither NaN nor infinite. Spark sorts NaN above infinity."""
    return F.abs(number) < math.inf


def is_finite_positive(number: ColumnOrName) -> Column:
    """Check that an amount or rate is finite and positive. Never returns null.

    Uses only simple comparisons so Spark can push the predicate down to a Parquet scan.
    """
    number = as_column(number)
    return number.isNotNull() & (number > 0) & (number < math.inf)


def convert_amount(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Convert pesos to dollars at a pesos-per-dollar rate, unrounded. A zero rate returns null."""
    return F.try_divide(amount, rate)
