"""Per-feature explanations of logistic regression scores."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.vectors import column_names


def explain(
    model: LogisticRegressionModel,
    df: DataFrame,
    feature_names: Sequence[str],
    n_reasons: int = 3,
) -> DataFrame:
    """Replace the standardized ``features`` with their contributions and the resulting score.

    The log-odds are the ``baseline`` plus all ``contributions``, each of which is a feature's
    effect relative to its mean value. ``reasons`` lists the features that increase the risk most,
    with ties broken by feature order.
    """
    coefficients = F.lit(model.coefficients.toArray().tolist())
    with_contributions = df.withColumns(
        {
            "baseline": F.lit(model.intercept),
            "contributions": F.zip_with(
                "features", coefficients, lambda x, weight: x * weight
            ),
        }
    )
    log_odds = F.aggregate("contributions", "baseline", lambda acc, x: acc + x)
    indexed_contributions = F.transform(
        "contributions",
        lambda x, slot: F.struct((-x).alias("fall"), slot.alias("slot")),
    )
    risk_factors = F.sort_array(
        F.filter(indexed_contributions, lambda entry: entry.fall < 0)
    )
    reasons = F.transform(
        F.slice(risk_factors, 1, n_reasons),
        lambda entry: column_names(feature_names)[entry.slot],
    )
    output_columns = {"probability": 1 / (1 + F.exp(-log_odds)), "reasons": reasons}
    return with_contributions.withColumns(output_columns).drop("features")
