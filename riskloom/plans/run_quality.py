"""Jobs that evaluate earlier model runs from their logged predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.outcomes import has_valid_outcome
from riskloom.operators import confusion, evaluation, ranking, recalibration
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import range_boundaries
from riskloom.plans.inputs import RESPONSE_KEY, responses, scored_rows
from riskloom.runtime import checkpoint_to_shared_folder, resolve_output_folder
from riskloom.sources.metrics_json import write_metric_files
from riskloom.sources.tables import read_table

RUN_KEYS = ["run_id"]
RUN_SPLIT_KEYS = ["run_id", "split"]


def outcome_filter(
    spark: SparkSession, data_dir: str, predicted: int = 0, actual: int = 1
) -> DataFrame:
    """Filter scored rows by predicted and actual label, returning false negatives by default."""
    filtered_df = confusion.filter_by_outcome(
        scored_rows(spark, data_dir), predicted, actual
    )
    return filtered_df.select(
        "run_id", RESPONSE_KEY, "split", "raw_score", "probability"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, sensitivity and specificity per run and split."""
    return confusion.confusion_matrix(scored_rows(spark, data_dir), RUN_SPLIT_KEYS)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall and F1, which weighted averages can mask."""
    return confusion.per_class_metrics(scored_rows(spark, data_dir), RUN_SPLIT_KEYS)


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's accuracy with the majority-class baseline."""
    return confusion.majority_baseline(scored_rows(spark, data_dir), RUN_SPLIT_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each run and split."""
    return ranking.roc_auc(
        ranking.rankable(scored_rows(spark, data_dir)), RUN_SPLIT_KEYS
    )


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's AUC to within about 0.001 without shuffling its scores."""
    return ranking.binned_auc(scored_rows(spark, data_dir), RUN_SPLIT_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full ROC curve on the test split."""
    return ranking.roc_curve(scored_rows(spark, data_dir, "test"), RUN_KEYS)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision per run and split, which is useful when positives are rare."""
    return ranking.average_precision(scored_rows(spark, data_dir), RUN_SPLIT_KEYS)


def screening_yield(
    spark: SparkSession, data_dir: str, top_percents: Sequence[int] = (1, 5, 10, 20, 50)
) -> DataFrame:
    """Compute each run's cumulative gains: test positives found in the top N percent by risk."""
    return ranking.cumulative_gains(
        scored_rows(spark, data_dir, "test"), top_percents, RUN_KEYS
    )


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for test AUC to separate real gaps from sampling noise."""
    return ranking.auc_interval(scored_rows(spark, data_dir, "test"), RUN_KEYS)


def threshold_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each run's decision threshold on the validation split and evaluate it on test."""
    val_df, test_df = (scored_rows(spark, data_dir, split) for split in ("val", "test"))
    return evaluation.tune_thresholds(val_df, test_df, RUN_KEYS)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted risk with the observed positive rate in ten probability bins."""
    return evaluation.calibration(scored_rows(spark, data_dir, "test"), RUN_KEYS)


def recalibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each run's test probabilities with isotonic regression fit on validation data."""
    val_df, test_df = (scored_rows(spark, data_dir, split) for split in ("val", "test"))
    isotonic_steps = recalibration.fit_isotonic_steps(val_df, RUN_KEYS)
    return recalibration.recalibrate(
        test_df.select(*RUN_KEYS, RESPONSE_KEY, "probability"), isotonic_steps, RUN_KEYS
    )


def metrics_record(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute all test metrics for each run in ``model_runs`` and write them to ``metrics``."""
    runs_df = read_table(spark, data_dir, "model_runs").select(
        "run_id",
        "algorithm",
        "num_vms",
        "network_architecture",
        "train_time",
        "pred_time",
    )
    test_df = scored_rows(spark, data_dir, "test")
    metrics_df = checkpoint_to_shared_folder(
        evaluation.evaluate_runs(test_df, runs_df, "run_id")
    )
    run_name = F.format_string("run_%d", "run_id")
    write_metric_files(
        metrics_df, f"{resolve_output_folder(spark, out_dir)}/metrics", run_name
    )
    return metrics_df


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure row-level prediction disagreement between runs of the same experiment."""
    return evaluation.run_disagreement(
        scored_rows(spark, data_dir, "test"),
        read_table(spark, data_dir, "model_runs"),
        run="run_id",
        experiment="experiment_id",
        key=RESPONSE_KEY,
        time="scored_at",
    )


def subgroup_metrics(
    spark: SparkSession,
    data_dir: str,
    subgroup_cols: Sequence[str] = ("sex", "age", "income"),
) -> DataFrame:
    """Break down each run's test outcomes by respondent subgroup to locate false negatives."""
    test_df = scored_rows(spark, data_dir, "test").filter(has_valid_outcome())
    outcomes_df = test_df.select("run_id", RESPONSE_KEY, "label", "prediction")
    respondents_df = responses(spark, data_dir).select(RESPONSE_KEY, *subgroup_cols)
    return confusion.subgroup_outcomes(
        lookup_join(outcomes_df, respondents_df, [RESPONSE_KEY]),
        subgroup_cols,
        RUN_KEYS,
    )


def metrics_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run by survey year to detect performance drift."""
    test_df = scored_rows(spark, data_dir, "test").select(
        "run_id", RESPONSE_KEY, "label", "prediction", "raw_score"
    )
    years_df = responses(spark, data_dir).select(RESPONSE_KEY, "survey_year")
    joined_df = lookup_join(test_df, years_df, [RESPONSE_KEY], "left")
    group_cols = ["run_id", "survey_year"]
    return evaluation.evaluate(
        joined_df, group_cols, cuts=range_boundaries(test_df, "raw_score")
    ).select(
        *group_cols,
        F.expr("tp + tn + fp + fn").alias("n_rows"),
        F.expr("tp + fn").alias("n_positive"),
        "accuracy",
        "sensitivity",
        "auc_roc",
    )
