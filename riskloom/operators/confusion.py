"""Classification metrics for DataFrames with ``label`` and ``prediction`` columns.

A row is valid when both are 0 or 1. Every metric is derived from one aggregation of four counts,
so partial aggregation reduces a group of any size to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite_or_null
from riskloom.functions.outcomes import (
    OUTCOMES,
    accuracy,
    class_scores,
    has_valid_outcome,
    is_outcome,
    outcome_counts,
    sensitivity,
    specificity,
)
from riskloom.functions.vectors import feature_name_at, posexplode_features


def filter_by_outcome(scored: DataFrame, predicted: int, actual: int) -> DataFrame:
    """Return the rows in one cell of the confusion matrix."""
    return scored.filter(is_outcome(predicted, actual))


def count_outcomes(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``tn``, ``fp`` and ``fn`` for each group with a valid row. Supports streaming."""
    return scored.filter(has_valid_outcome()).groupBy(*by).agg(*outcome_counts())


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute outcome and skipped-row counts, accuracy, sensitivity and specificity per group."""
    n_skipped = (F.count("*") - F.count_if(has_valid_outcome())).alias("n_skipped")
    counts = scored.groupBy(*by).agg(*outcome_counts(), n_skipped)
    return counts.select("*", accuracy(), sensitivity(), specificity())


def per_class_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 for class ``0``, class ``1`` and ``weighted`` by support."""
    metric_structs = [
        F.struct(
            F.lit(class_name).alias("class_name"),
            *[metric.alias(name) for name, metric in scores._asdict().items()],
        )
        for class_name, scores in class_scores().items()
    ]
    return count_outcomes(scored, by).select(*by, F.inline(F.array(*metric_structs)))


def majority_baseline(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare accuracy with a baseline that always predicts the majority class (0 on a tie)."""
    tp, tn, fp, fn = map(F.col, OUTCOMES)
    positives, negatives = tp + fn, tn + fp
    majority_count = F.greatest(positives, negatives)
    balanced_accuracy = (F.try_divide(tp, positives) + F.try_divide(tn, negatives)) / 2
    return count_outcomes(scored, by).select(
        *by,
        (positives + negatives).alias("n_rows"),
        (positives > negatives).cast("int").alias("majority_label"),
        F.try_divide(majority_count, positives + negatives).alias("baseline_accuracy"),
        accuracy(),
        (tp + tn - majority_count).alias("extra_correct"),
        balanced_accuracy.alias("balanced_accuracy"),
    )


def subgroup_outcomes(
    scored: DataFrame, attributes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count outcomes per numeric attribute and value (``answer``). Non-finite values become null."""
    exploded = scored.select(
        *by, "label", "prediction", posexplode_features(attributes)
    )
    with_answer = exploded.withColumn("answer", finite_or_null(F.col("value")))
    return count_outcomes(with_answer, [*by, "slot", "answer"]).select(
        *by,
        feature_name_at(attributes).alias("attribute"),
        "answer",
        *OUTCOMES,
        sensitivity(),
        specificity(),
    )
