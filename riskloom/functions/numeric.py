"""Column expressions for numeric values that may be null, NaN or infinite."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.sql_text import is_finite_sql, quoted

# Doubles at or above this magnitude have no fractional part.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite. Spark orders NaN above infinity."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def is_missing(value: Column) -> Column:
    """Return true if the value is null or NaN."""
    return value.isNull() | F.isnan(value)


def is_binary(value: Column) -> Column:
    """Return true if the value is a binary class label (0 or 1)."""
    return value.isin(0.0, 1.0)


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(F.abs(value) < math.inf, value)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when((value > 0) & (value < math.inf), value)


def floor_as_double(value: Column) -> Column:
    """Return the floor as a double without overflowing, or null if the value is not finite."""
    floored = F.floor(value).cast("double")
    return F.when(F.abs(value) < _INTEGRAL_DOUBLE_THRESHOLD, floored).otherwise(
        finite_or_null(value)
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def all_finite(columns: Sequence[str]) -> Column:
    """Return true where all the given columns are finite. The result is never null.

    Each column gets its own predicate. A single predicate over all columns would make Spark's
    constraint inference exponential in the column count once they are renamed or cast.
    """
    predicates = (f"coalesce({is_finite_sql(quoted(name))}, false)" for name in columns)
    return F.expr(" AND ".join(predicates))


def missing_count(columns: Sequence[str]) -> Column:
    """Count the null or NaN values across the given columns in each row."""
    flags = (
        f"CAST({name} IS NULL OR isnan({name}) AS INT)" for name in map(quoted, columns)
    )
    return F.expr(" + ".join(flags))
