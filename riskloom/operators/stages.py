"""Pipelines of fitted feature transformers.

Each fitted stage is a plain ``SQLTransformer`` with its learned values inlined. It runs in
generated code and supports streaming. A saved pipeline loads as a standard ``PipelineModel`` in
any Spark application, with or without this library.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from riskloom.functions.sql_text import quoted, without_codegen
from riskloom.functions.vectors import feature_array
from riskloom.operators.imputation import Filling
from riskloom.operators.reduction import Components
from riskloom.operators.scaling import Scaling


@dataclass(frozen=True)
class FeatureStages:
    """Fitted pipeline stages and the output ``columns`` that form the feature vector."""

    columns: tuple[str, ...]
    steps: tuple[SQLTransformer, ...] = ()

    @classmethod
    def standardizing(cls, scaler: Scaling) -> "FeatureStages":
        """Create a pipeline that only applies ``scaler``."""
        return cls(tuple(scaler.columns)).then(scaler.expressions())

    def then(
        self, expressions: Mapping[str, str], output_cols: Sequence[str] | None = None
    ) -> "FeatureStages":
        """Append a stage that computes the named SQL expressions.

        An expression named after an existing feature column replaces it. ``output_cols`` lists
        the feature columns after this stage, if they change.
        """
        replaced_sql = ", ".join(
            quoted(name) for name in expressions if name in self.columns
        )
        passthrough_sql = f"* EXCEPT ({replaced_sql})" if replaced_sql else "*"
        first_col = next(iter(expressions))
        select_exprs = {
            **expressions,
            first_col: without_codegen(expressions[first_col]),
        }
        computed_sql = ", ".join(
            f"{sql} AS {quoted(name)}" for name, sql in select_exprs.items()
        )
        stage = SQLTransformer(
            statement=f"SELECT {passthrough_sql}, {computed_sql} FROM __THIS__"
        )
        return FeatureStages(tuple(output_cols or self.columns), (*self.steps, stage))

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the stages, leaving the features as separate columns."""
        for stage in self.steps:
            df = stage.transform(df)
        return df

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the stages and assemble the feature columns into a ``features`` array."""
        assembled_df = self.apply(df).withColumn(
            "features", feature_array(self.columns)
        )
        return assembled_df.drop(*self.columns)

    def bundle(self, *models: Transformer) -> PipelineModel:
        """Combine the stages, a vector assembler and ``models`` into one model for raw columns."""
        assembler = VectorAssembler(inputCols=list(self.columns), outputCol="features")
        return PipelineModel([*self.steps, assembler, *models])


def fit_stages(
    df: DataFrame,
    features: Sequence[str],
    fill: Mapping[str, str] | None = None,
    components: int | None = None,
) -> FeatureStages:
    """Fit a feature pipeline on ``df``, fitting each stage on the previous stage's output.

    The stages impute missing values using the ``fill`` strategies, standardize, then project onto
    the top principal ``components``. Imputation and PCA are optional; without ``fill`` the features
    must be finite. Categorical encoding uses a lookup table instead of a stage; see ``encoding``.
    """
    stages = FeatureStages(tuple(features))
    if fill:
        stages = stages.then(Filling.fit(df, fill).expressions())
    unscaled_df = stages.apply(df)
    scaler = Scaling.fit(unscaled_df, stages.columns)
    stages = stages.then(scaler.expressions())
    if components:
        projections = Components.fit(unscaled_df, scaler, components).expressions()
        stages = stages.then(projections, list(projections))
    return stages
