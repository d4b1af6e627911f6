"""Standardization of feature columns."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.sql_text import literal, quoted
from riskloom.operators.profiling import slot_moments


@dataclass(frozen=True)
class Scaling:
    """The mean and sample standard deviation of each column, fitted on ``n_rows`` rows."""

    columns: list[str]
    means: list[float]
    deviations: list[float]
    n_rows: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Compute the moments in a single scan. The columns must contain only finite values."""
        moments = sorted(slot_moments(df, columns).collect(), key=lambda row: row.slot)
        if not moments:
            return cls(list(columns), [0.0] * len(columns), [0.0] * len(columns), 0)
        for name, row in zip(columns, moments):
            if row.mean is None or not (
                math.isfinite(row.mean) and math.isfinite(row.std)
            ):
                raise ValueError(f"Column '{name}' has no finite mean and deviation")
        means = [row.mean for row in moments]
        stds = [row.std for row in moments]
        return cls(list(columns), means, stds, moments[0].n_rows)

    def expressions(self) -> dict[str, str]:
        """Return SQL for each column's ``(value - mean) / std``. Constant columns become 0."""
        moments = zip(self.columns, self.means, self.deviations)
        return {name: _standardize_sql(name, mean, std) for name, mean, std in moments}


def _standardize_sql(column: str, mean: float, std: float) -> str:
    if std == 0:
        return literal(0)
    # Coalescing null to NaN and avoiding division removes the checks from the generated code. That
    # keeps the method below the JVM's JIT size limit, above which it would be interpreted.
    value_sql = f"coalesce(CAST({quoted(column)} AS DOUBLE), {literal(math.nan)})"
    return f"({value_sql} - {literal(mean)}) * {literal(1 / std)}"
