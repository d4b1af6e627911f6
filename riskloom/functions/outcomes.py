"""Confusion matrix counts and derived metrics for binary classification.

Row-level expressions read ``label`` and ``prediction``. Metrics read the counts ``tp``, ``tn``,
``fp`` and ``fn``, and return 0 when their denominator is 0.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numeric import is_binary, ratio_or_zero

# Maps each confusion matrix cell to its (prediction, label) pair.
OUTCOMES = {"tp": (1, 1), "tn": (0, 0), "fp": (1, 0), "fn": (0, 1)}


class ClassScores(NamedTuple):
    """Classification metrics for one class, or the weighted average of both classes."""

    support: Column
    n_predicted: Column
    precision_score: Column
    recall_score: Column
    f1_score: Column


def has_valid_outcome() -> Column:
    """Return true where both the label and the prediction are 0 or 1."""
    return is_binary(F.col("label")) & is_binary(F.col("prediction"))


def is_outcome(predicted: int, actual: int) -> Column:
    """Return true where the prediction and the label match the given classes."""
    return (F.col("prediction") == predicted) & (F.col("label") == actual)


def outcome_counts() -> list[Column]:
    """Return aggregate expressions for the four confusion matrix counts."""
    return [
        F.count_if(is_outcome(*classes)).alias(name)
        for name, classes in OUTCOMES.items()
    ]


def accuracy() -> Column:
    """Return the fraction of correct predictions."""
    return ratio_or_zero(F.expr("tp + tn"), F.expr("tp + tn + fp + fn")).alias(
        "accuracy"
    )


def sensitivity() -> Column:
    """Return the true positive rate."""
    return ratio_or_zero(F.col("tp"), F.expr("tp + fn")).alias("sensitivity")


def specificity() -> Column:
    """Return the true negative rate."""
    return ratio_or_zero(F.col("tn"), F.expr("tn + fp")).alias("specificity")


def class_scores() -> dict[str, ClassScores]:
    """Return metrics for classes ``0`` and ``1``, and their average ``weighted`` by support."""
    tp, tn, fp, fn = map(F.col, OUTCOMES)
    negative = _single_class_scores(hits=tn, support=tn + fp, n_predicted=tn + fn)
    positive = _single_class_scores(hits=tp, support=tp + fn, n_predicted=tp + fp)
    total = negative.support + positive.support

    def weighted_average(neg_score: Column, pos_score: Column) -> Column:
        return ratio_or_zero(
            neg_score * negative.support + pos_score * positive.support, total
        )

    weighted = ClassScores(
        support=total,
        n_predicted=total,
        precision_score=weighted_average(
            negative.precision_score, positive.precision_score
        ),
        recall_score=weighted_average(negative.recall_score, positive.recall_score),
        f1_score=weighted_average(negative.f1_score, positive.f1_score),
    )
    return {"0": negative, "1": positive, "weighted": weighted}


def _single_class_scores(
    hits: Column, support: Column, n_predicted: Column
) -> ClassScores:
    return ClassScores(
        support=support,
        n_predicted=n_predicted,
        precision_score=ratio_or_zero(hits, n_predicted),
        recall_score=ratio_or_zero(hits, support),
        f1_score=ratio_or_zero(2 * hits, support + n_predicted),
    )
