"""Imputation of null, NaN and infinite feature values."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import is_finite
from riskloom.functions.sql_text import is_finite_sql, literal, quoted
from riskloom.functions.vectors import posexplode_features
from riskloom.operators.ordering import exact_medians
from riskloom.runtime import cached

STRATEGIES = ("mean", "median", "mode")


@dataclass(frozen=True)
class Filling:
    """Per-column fill values for imputing missing data."""

    values: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, strategies: Mapping[str, str]) -> "Filling":
        """Compute each column's fill value from its finite values in one scan; 0 if it has none.

        ``median`` is the exact lower median, and ``mode`` breaks ties by the smallest value.
        """
        unknown = set(strategies.values()) - set(STRATEGIES)
        if unknown:
            raise ValueError(
                f"Unknown fill strategies {sorted(unknown)}; choose from {STRATEGIES}"
            )

        def uses_strategy(strategy: str) -> Column:
            slots = [
                slot
                for slot, column_strategy in enumerate(strategies.values())
                if column_strategy == strategy
            ]
            return F.col("slot").isin(slots)

        # A mean-imputed column aggregates to one row holding its mean, so its mode is that mean.
        value_counts = (
            df.select(posexplode_features(list(strategies)))
            .filter(is_finite(F.col("value")))
            .groupBy(
                "slot", F.when(~uses_strategy("mean"), F.col("value")).alias("level")
            )
            .agg(F.count("*").alias("n"), F.avg("value").alias("mean"))
            .select("slot", F.coalesce("level", "mean").alias("level"), "n")
        )
        with cached(value_counts):
            mode = F.min_by("level", F.struct(-F.col("n"), "level"))
            fill_values = (
                value_counts.filter(~uses_strategy("median")).groupBy("slot").agg(mode)
            )
            if "median" in strategies.values():
                medians = exact_medians(
                    value_counts.filter(uses_strategy("median")), ["slot"], "level", "n"
                )
                fill_values = fill_values.union(medians.select("slot", "lower_median"))
            fill_by_slot = dict(fill_values.collect())
        return cls(
            {name: fill_by_slot.get(slot, 0.0) for slot, name in enumerate(strategies)}
        )

    def expressions(self) -> dict[str, str]:
        """Return SQL for each imputed column and for ``n_filled``, the number of values replaced."""
        finite_checks = {name: is_finite_sql(quoted(name)) for name in self.values}
        imputed_exprs = {
            name: f"IF({finite_checks[name]}, {quoted(name)}, {literal(value)})"
            for name, value in self.values.items()
        }
        return imputed_exprs | {
            "n_filled": " + ".join(
                f"IF({check}, 0, 1)" for check in finite_checks.values()
            )
        }
