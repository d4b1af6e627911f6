"""Model evaluation on scored rows, and comparisons between runs.

A scored DataFrame has the columns ``label``, ``raw_score``, ``probability`` and ``prediction``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import is_binary
from riskloom.functions.outcomes import (
    OUTCOMES,
    accuracy,
    class_scores,
    has_valid_outcome,
    outcome_counts,
    sensitivity,
    specificity,
)
from riskloom.operators.confusion import count_outcomes
from riskloom.operators.joins import group_key, lookup_join
from riskloom.operators.ordering import get_latest_records
from riskloom.operators.ranking import find_best_thresholds, roc_auc
from riskloom.runtime import checkpoint_to_shared_folder


def evaluate(
    scored: DataFrame, by: Sequence[str] = (), cuts: Sequence[float] | None = None
) -> DataFrame:
    """Compute outcome counts and all evaluation metrics per group in a single aggregation.

    Precision, recall and F1 are weighted by class support, so recall equals accuracy; recall for
    the positive class alone is reported as ``sensitivity``. For the meaning of ``cuts``, see
    ``roc_auc``.
    """
    return _counts_and_auc(scored, by, cuts).select(*by, *_metric_columns())


def evaluate_runs(scored: DataFrame, runs: DataFrame, run: str) -> DataFrame:
    """Add the ``evaluate`` metrics to ``runs``. Runs with no scored rows get counts of 0."""
    counts = runs.join(_counts_and_auc(scored, [run]), run, "left").fillna(
        0, list(OUTCOMES)
    )
    return counts.select(*runs.columns, *_metric_columns())


def _counts_and_auc(
    scored: DataFrame, by: Sequence[str], cuts: Sequence[float] | None = None
) -> DataFrame:
    return roc_auc(
        scored.filter(has_valid_outcome()), by, counts=outcome_counts(), cuts=cuts
    )


def _metric_columns() -> list[Column]:
    weighted = class_scores()["weighted"]
    return [
        *map(F.col, OUTCOMES),
        accuracy(),
        F.col("auc_roc"),
        weighted.precision_score.alias("weighted_precision"),
        weighted.recall_score.alias("weighted_recall"),
        weighted.f1_score.alias("weighted_f1"),
        sensitivity(),
        specificity(),
    ]


def _filter_valid_probabilities(scored: DataFrame) -> DataFrame:
    return scored.filter(is_binary(F.col("label")) & F.col("probability").between(0, 1))


def calibration(
    scored: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute predicted risk, observed risk and the Brier score in equal-width probability bins."""
    probability = F.col("probability")
    label = F.col("label")
    bin_index = F.least(F.floor(probability * n_bins), F.lit(n_bins - 1)).cast("int")
    return (
        _filter_valid_probabilities(scored)
        .groupBy(*by, bin_index.alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(label == 1).alias("n_positive"),
            F.avg(probability).alias("mean_probability"),
            F.avg(label).alias("observed_rate"),
            F.avg((probability - label) * (probability - label)).alias("brier"),
        )
    )


def tune_thresholds(
    val_df: DataFrame, test_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Select each group's probability threshold on ``val_df`` and evaluate it on ``test_df``."""
    best_thresholds = find_best_thresholds(
        _filter_valid_probabilities(val_df), by, "probability"
    ).withColumnsRenamed(
        {"sensitivity": "val_sensitivity", "specificity": "val_specificity"}
    )
    threshold_lookup = checkpoint_to_shared_folder(
        best_thresholds.withColumn("_group", group_key(by))
    )
    held_out = _filter_valid_probabilities(test_df).select(
        group_key(by).alias("_group"), "label", "probability"
    )
    predictions = lookup_join(
        held_out, threshold_lookup.select("_group", "threshold"), ["_group"]
    ).withColumn(
        "prediction", (F.col("probability") >= F.col("threshold")).cast("double")
    )
    return threshold_lookup.join(
        count_outcomes(predictions, ["_group"]), "_group", "left"
    ).select(
        *best_thresholds.columns,
        sensitivity().alias("test_sensitivity"),
        specificity().alias("test_specificity"),
    )


def run_disagreement(
    scored: DataFrame, runs: DataFrame, run: str, experiment: str, key: str, time: str
) -> DataFrame:
    """Compare the predictions of each pair of runs in an experiment on the rows both scored.

    Only a run's latest prediction per ``key`` is used. ``mcnemar`` is McNemar's statistic without
    continuity correction.

    To avoid a self-join of the scored rows, each key's predictions are collected into a pattern
    with at most one vote per run of the experiment. Identical patterns are counted, and runs are
    compared on the distinct patterns only.
    """
    valid_df = scored.filter(has_valid_outcome()).select(
        run, key, time, "prediction", "label"
    )
    latest_df = get_latest_records(valid_df, [run, key], [time, "prediction", "label"])
    run_experiments = runs.select(run, experiment)

    def collect_votes(prediction: Column, is_correct: Column) -> Column:
        vote = F.struct(
            F.col(run).alias("run"), prediction.alias("says"), is_correct.alias("right")
        )
        return F.sort_array(F.collect_list(vote)).alias("votes")

    pattern_counts = (
        lookup_join(latest_df, run_experiments, [run])
        .groupBy(experiment, key)
        .agg(
            collect_votes(
                F.col("prediction") == 1, F.col("prediction") == F.col("label")
            )
        )
        .groupBy(experiment, "votes")
        .agg(F.count("*").alias("n"))
    )
    # Add a zero-count pattern containing every run so that pairs with no shared keys get a row.
    placeholders = run_experiments.groupBy(experiment).agg(
        collect_votes(F.lit(True), F.lit(True)), F.lit(0).alias("n")
    )

    def count_rows_where(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0))

    only_a = F.col("only_a_right")
    only_b = F.col("only_b_right")
    return (
        pattern_counts.unionByName(placeholders)
        .select("*", F.posexplode("votes").alias("position", "a"))
        .withColumn(
            "b", F.explode(F.slice("votes", F.col("position") + 2, F.size("votes")))
        )
        .groupBy(
            F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b"), experiment
        )
        .agg(
            F.sum("n").alias("n_shared"),
            count_rows_where("a.says != b.says").alias("n_differ"),
            count_rows_where("a.right AND NOT b.right").alias("only_a_right"),
            count_rows_where("b.right AND NOT a.right").alias("only_b_right"),
        )
        .withColumn("mcnemar", F.try_divide((only_a - only_b) ** 2, only_a + only_b))
    )
