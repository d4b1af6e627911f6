"""Jobs that train a single classifier and evaluate it on held-out data.

In addition to its model's hyperparameters, each ``train_*`` job accepts the ``num_vms`` and
``max_train_rows`` options of ``study.run_study``.
"""

import logging
from typing import Any

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numeric import is_binary
from riskloom.operators.classifiers import (
    BOOSTING,
    FOREST,
    LOGISTIC,
    PERCEPTRON,
    Algorithm,
    fit,
    repartition_if_oversized,
    logistic_regression,
    random_forest,
    score,
    training_set,
)
from riskloom.operators.cleaning import select_features
from riskloom.operators.encoding import Encoding
from riskloom.operators.evaluation import evaluate
from riskloom.operators.imputation import Filling
from riskloom.operators.reduction import chi_square_ranking
from riskloom.operators.stages import FeatureStages, fit_stages
from riskloom.plans.inputs import (
    RESPONSE_KEY,
    RESPONSE_SPLITS,
    read_response_vectors,
    responses,
    read_valid_responses,
)
from riskloom.plans.preparation import get_or_build_response_splits
from riskloom.questionnaire import CODED_FEATURES, FEATURES, LABEL
from riskloom.runtime import (
    cached,
    checkpoint_to_shared_folder,
    count_machines,
    resolve_output_folder,
    task_count,
    run_timed,
)
from riskloom.study import build_metrics_record, run_study

log = logging.getLogger(__name__)


def _train(
    algorithm: Algorithm,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    num_vms: int = 1,
    max_train_rows: int | None = None,
    **settings: Any,
) -> DataFrame:
    algorithms = [algorithm.configured(**settings)]
    out_dir = resolve_output_folder(spark, out_dir)
    store = get_or_build_response_splits(spark, data_dir, out_dir)
    runs = run_study(
        store, RESPONSE_KEY, out_dir, algorithms, num_vms, "test", max_train_rows
    )
    return runs[0].scored


def train_random_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Train a random forest, save its metrics record and return the scored test split.

    Model-specific options are ``num_trees``, ``max_depth`` and ``seed``.
    """
    return _train(FOREST, spark, data_dir, out_dir, **options)


def train_logistic_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Train logistic regression, save its metrics record and return the scored test split.

    Model-specific options are ``strength`` (L2 regularization) and ``max_iter``.
    """
    return _train(LOGISTIC, spark, data_dir, out_dir, **options)


def train_gradient_boosting(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Train gradient-boosted trees, save their metrics record and return the scored test split.

    Model-specific options are ``num_trees``, ``max_depth``, ``step`` and ``seed``.
    """
    return _train(BOOSTING, spark, data_dir, out_dir, **options)


def train_perceptron(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Train a multilayer perceptron, save its metrics record and return the scored test split.

    Model-specific options are ``hidden`` (layer sizes), ``max_iter``, ``block_size`` and ``seed``.
    """
    return _train(PERCEPTRON, spark, data_dir, out_dir, **options)


def repeatable_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that random forest training is reproducible across row orders and partitionings.

    Returns both models' probabilities for the test split as separate columns. The models are
    trained sequentially because each fit holds its own copy of the rows with per-tree sample counts.
    """
    vectors_df = read_response_vectors(spark, data_dir)
    original_df = RESPONSE_SPLITS.part(vectors_df, "train")
    n_train = original_df.count()
    num_partitions = task_count(spark) + 1
    key_hash = F.xxhash64(RESPONSE_KEY)
    shuffled_df = original_df.repartition(
        num_partitions, key_hash
    ).sortWithinPartitions(key_hash)
    # This always-true, nondeterministic filter stops the optimizer removing the shuffle and sort.
    reordered_df = shuffled_df.filter(F.monotonically_increasing_id() >= 0)

    with training_set(original_df, RESPONSE_KEY, n_train) as train_df:
        model_a = fit(random_forest(), train_df)
    with training_set(reordered_df, RESPONSE_KEY, n_train) as train_df:
        model_b = fit(random_forest(), train_df)

    test_df = RESPONSE_SPLITS.part(vectors_df, "test").withColumn(
        "answers", F.col("features")
    )
    scored_a_df = score(model_a, test_df).selectExpr(
        RESPONSE_KEY, "label", "probability AS probability_a", "answers AS features"
    )
    return score(model_b, scored_a_df).selectExpr(
        RESPONSE_KEY, "label", "probability_a", "probability AS probability_b"
    )


def held_out_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full logistic regression metrics records for the validation and test splits.

    Neither split is used for fitting, so any difference between the two rows is sampling noise.
    Both splits are scored in a single pass, whose duration is reported as ``pred_time``.
    """
    splits_df = RESPONSE_SPLITS.assign(read_response_vectors(spark, data_dir))
    is_train = F.col("split") == "train"
    train_df = repartition_if_oversized(splits_df.filter(is_train))
    model, train_time = run_timed(lambda: fit(logistic_regression(), train_df))
    held_out_df = splits_df.filter(~is_train).select("split", "label", "features")
    scored_df, pred_time = run_timed(
        lambda: checkpoint_to_shared_folder(
            score(model, held_out_df).drop("probability")
        )
    )
    metrics = evaluate(scored_df, by=["split"])
    num_vms = count_machines(spark)
    return build_metrics_record(
        metrics, LOGISTIC, len(FEATURES), num_vms, train_time, pred_time
    )


def _fit_and_score_logistic(
    stages: FeatureStages, train: DataFrame, df: DataFrame
) -> DataFrame:
    """Fit on ``train`` and score the test split of ``df``, applying the fitted stages to both."""
    model = fit(logistic_regression(), stages.transform(train))
    return score(model, stages.transform(RESPONSE_SPLITS.part(df, "test")))


def chi_square_logistic_regression(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Score the test split using the ``top`` features ranked by chi-square on the train split."""
    valid_df = read_valid_responses(spark, data_dir)
    with cached(
        repartition_if_oversized(RESPONSE_SPLITS.part(valid_df, "train"))
    ) as train_df:
        ranking_df = (
            chi_square_ranking(train_df, FEATURES, top)
            .filter("selected")
            .orderBy("feature_rank")
        )
        selected_features = tuple(row.feature for row in ranking_df.collect())
        log.info("Selected features: %s", ", ".join(selected_features))
        scored_df = _fit_and_score_logistic(
            FeatureStages(selected_features), train_df, valid_df
        )
    return scored_df.select(RESPONSE_KEY, "label", "probability", "prediction")


def pca_logistic_regression(
    spark: SparkSession, data_dir: str, components: int = 10
) -> DataFrame:
    """Score the test split using the top principal components fitted on the train split."""
    valid_df = read_valid_responses(spark, data_dir)
    with cached(
        repartition_if_oversized(RESPONSE_SPLITS.part(valid_df, "train"))
    ) as train_df:
        stages = fit_stages(train_df, FEATURES, components=components)
        scored_df = _fit_and_score_logistic(stages, train_df, valid_df)
    return scored_df.select(RESPONSE_KEY, "label", "probability", "prediction")


def imputed_encoded_model(
    spark: SparkSession, data_dir: str, strength: float = 0.01
) -> DataFrame:
    """Score the test split, including incomplete responses, using imputation and one-hot encoding.

    The feature vectors stay sparse. The model standardizes them internally, and because the
    intercept is not regularized, the probabilities match those from mean-centered features.
    """
    selected_df = select_features(
        responses(spark, data_dir), FEATURES, LABEL, [RESPONSE_KEY]
    )
    train_df, _, test_df = RESPONSE_SPLITS.parts(
        selected_df.filter(is_binary(F.col("label")))
    )
    numeric_features = [name for name in FEATURES if name not in CODED_FEATURES]
    with cached(repartition_if_oversized(train_df)) as train_df:
        imputer = Filling.fit(train_df, dict.fromkeys(FEATURES, "median"))
        impute = FeatureStages(FEATURES).then(imputer.expressions()).apply
        encoder = Encoding.fit(impute(train_df), CODED_FEATURES)
        model = fit(
            logistic_regression(strength),
            encoder.vectors(impute(train_df), numeric_features),
        )
    scored_df = score(model, encoder.vectors(impute(test_df), numeric_features))
    return scored_df.select(
        RESPONSE_KEY, "label", "n_filled", "probability", "prediction"
    )
