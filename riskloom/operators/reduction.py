"""Feature selection and dimensionality reduction."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql_text import literal, quoted
from riskloom.functions.vectors import column_names, posexplode_features
from riskloom.operators.population import answers
from riskloom.operators.profiling import join_feature_names
from riskloom.operators.scaling import Scaling


def chi_square_ranking(df: DataFrame, features: Sequence[str], top_k: int) -> DataFrame:
    """Rank features by Pearson's chi-square against the 0/1 ``label`` and flag the ``top_k``.

    Feature values are floored to form categories. Ranking uses the statistic rather than its
    p-value, which is 0 for most features in a large table. Ties are broken by ``features`` order.
    """
    contingency_df = (
        answers(df, features, ["label"])
        .groupBy("slot", "answer")
        .agg(
            F.count_if(F.col("label") == 1).cast("double").alias("pos"),
            F.count_if(F.col("label") == 0).cast("double").alias("neg"),
        )
    )
    # One row per feature, so it is safe to broadcast.
    totals_df = contingency_df.groupBy("slot").agg(
        F.sum("pos").alias("all_pos"), F.sum("neg").alias("all_neg")
    )
    pos, neg, total_pos, total_neg = map(F.col, ["pos", "neg", "all_pos", "all_neg"])
    # Combined contribution of a category's two cells, in a form that needs no expected counts.
    term = F.try_divide(
        (pos * total_neg - neg * total_pos) ** 2, (pos + neg) * total_pos * total_neg
    )
    statistics_df = (
        contingency_df.join(F.broadcast(totals_df), "slot")
        .groupBy("slot")
        .agg(
            F.sum(term).alias("statistic"),
            F.greatest(F.count(term) - 1, F.lit(0)).alias("dof"),
        )
    )
    rank = F.row_number().over(Window.orderBy(F.round("statistic", 6).desc(), "slot"))
    return (
        join_feature_names(statistics_df, features)
        .fillna(0)
        .select("feature", "statistic", "dof", rank.alias("feature_rank"))
        .withColumn("selected", F.col("feature_rank") <= top_k)
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations of finite columns; null if either is constant."""
    scaling = Scaling.fit(df, columns)
    has_variance = F.lit([std > 0 for std in scaling.deviations])
    slot, other_slot = F.col("slot"), F.col("other")
    coefficient = F.greatest(
        F.lit(-1.0), F.least(F.lit(1.0), F.col("coefficients")[other_slot])
    )
    return (
        join_feature_names(_correlation_matrix(df, scaling), columns)
        .select("*", F.posexplode(column_names(columns)).alias("other", "column_b"))
        .filter(slot < other_slot)
        .select(
            F.col("feature").alias("column_a"),
            "column_b",
            F.lit(scaling.n_rows).cast("bigint").alias("n_rows"),
            F.when(has_variance[slot] & has_variance[other_slot], coefficient).alias(
                "correlation"
            ),
        )
    )


def _correlation_matrix(df: DataFrame, scaling: Scaling) -> DataFrame:
    """Compute the standardized columns' covariance matrix, one ``coefficients`` row per slot."""
    standardized_cols = [f"z{slot}" for slot in range(len(scaling.columns))]
    standardized_df = df.selectExpr(*scaling.expressions().values()).toDF(
        *standardized_cols
    )
    divisor = literal(max(scaling.n_rows - 1, 1))
    covariances_sql = ", ".join(
        f"sum(value * {name}) / {divisor}" for name in standardized_cols
    )
    return (
        standardized_df.select("*", posexplode_features(standardized_cols))
        .groupBy("slot")
        .agg(F.expr(f"array({covariances_sql})").alias("coefficients"))
    )


@dataclass(frozen=True)
class Components:
    """The leading principal components of standardized columns."""

    columns: list[str]
    eigenvalues: list[float]
    loadings: list[list[float]]
    total_variance: float

    @classmethod
    def fit(cls, df: DataFrame, scaling: Scaling, n_components: int) -> "Components":
        """Fit PCA on ``df``, which must be the unscaled data that ``scaling`` was fitted on.

        Spark aggregates the rows into a correlation matrix, and only that matrix is decomposed on
        the driver. Each component's sign is chosen so its largest-magnitude loading is positive.
        """
        n_columns = len(scaling.columns)
        if not 1 <= n_components <= n_columns:
            raise ValueError(
                f"Cannot take {n_components} components of {n_columns} columns"
            )
        matrix = np.zeros((n_columns, n_columns))
        for slot, coefficients in _correlation_matrix(df, scaling).collect():
            matrix[slot] = coefficients
        eigenvalues, eigenvectors = np.linalg.eigh(matrix)
        components = eigenvectors.T[::-1][:n_components]
        signs = np.sign(
            components[np.arange(n_components), np.abs(components).argmax(axis=1)]
        )
        return cls(
            columns=scaling.columns,
            eigenvalues=eigenvalues[::-1][:n_components].clip(min=0).tolist(),
            loadings=(components * signs[:, np.newaxis]).tolist(),
            total_variance=float(np.trace(matrix)),
        )

    def expressions(self) -> dict[str, str]:
        """Return SQL that projects the standardized columns onto each ``component_<n>``."""
        return {
            f"component_{number}": " + ".join(
                f"{literal(weight)} * {quoted(name)}"
                for weight, name in zip(loading, self.columns)
            )
            for number, loading in enumerate(self.loadings, start=1)
        }
