"""Column validation and row filtering for classifier training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskloom.functions.numeric import all_finite, is_binary, missing_count
from riskloom.functions.sql_text import quoted


def require_numeric(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise a single ``ValueError`` listing all missing or non-numeric columns."""
    types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for name in columns:
        dtype = types.get(name.lower())
        if dtype is None:
            errors.append(f"column '{name}' is absent")
        elif not isinstance(dtype, NumericType):
            errors.append(f"column '{name}' is {dtype.simpleString()}, not numeric")
    if errors:
        raise ValueError("Cannot build features: " + "; ".join(errors))


def drop_incomplete(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN feature. Infinite values and all other columns are preserved."""
    require_numeric(df, features)
    return df.na.drop(subset=[quoted(name) for name in features])


def select_features(
    df: DataFrame, features: Sequence[str], label: str, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Select the ``passthrough`` columns, then the target (as ``label``) and features as doubles."""
    require_numeric(df, [label, *features])
    double_columns = {quoted(name) for name, dtype in df.dtypes if dtype == "double"}
    feature_exprs = [
        name if name in double_columns else f"CAST({name} AS DOUBLE) AS {name}"
        for name in map(quoted, features)
    ]
    label_expr = f"CAST({quoted(label)} AS DOUBLE) AS label"
    return df.selectExpr(*map(quoted, passthrough), label_expr, *feature_exprs)


def select_valid_rows(
    df: DataFrame, features: Sequence[str], label: str, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Apply ``select_features`` and keep rows with all-finite features and a label of 0 or 1."""
    selected = select_features(df, features, label, passthrough)
    return selected.filter(is_binary(F.col("label")) & all_finite(features))


def count_rows_by_validity(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Count rows by status: ``usable``, or the first validation check they fail."""
    status = (
        F.when(missing_count(features) > 0, "missing_feature")
        .when(~all_finite(features), "infinite_feature")
        .when(is_binary(F.col("label")), "usable")
        .otherwise("bad_label")
    )
    selected = select_features(df, features, label)
    return selected.groupBy(status.alias("status")).agg(F.count("*").alias("n_rows"))
