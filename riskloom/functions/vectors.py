"""Expressions that combine feature columns into an array or explode them into rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.sql_text import literal, quoted


def feature_array(columns: Sequence[str]) -> Column:
    """Combine the given columns into an ``array<double>``, preserving their order."""
    cast_exprs = ", ".join(f"CAST({quoted(name)} AS DOUBLE)" for name in columns)
    return F.expr(f"array({cast_exprs})")


def posexplode_features(columns: Sequence[str]) -> Column:
    """Explode the given columns into one ``(slot, value)`` row per column.

    Grouping by slot computes a statistic for all columns in one scan. Unlike one aggregate per
    column, this stays within whole-stage codegen regardless of table width.
    """
    return F.posexplode(feature_array(columns)).alias("slot", "value")


def column_names(columns: Sequence[str]) -> Column:
    """Return the column names as an ``array<string>`` literal."""
    return F.expr(f"array({', '.join(map(literal, columns))})")


def feature_name_at(columns: Sequence[str], index_col: str = "slot") -> Column:
    """Look up the column name at the index in ``index_col``, aliased as ``feature``."""
    return F.get(column_names(columns), index_col).alias("feature")
