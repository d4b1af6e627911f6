"""Compare algorithms and cluster sizes using historical metrics records.

A setup is a combination of study, algorithm and VM count, and may have many runs. Runs are
reduced to one row per setup before any window function, so the size of a study's window
partition depends on its number of setups rather than its number of records.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite_or_null, is_finite, positive_or_null
from riskloom.operators.ordering import get_latest_records, exact_medians
from riskloom.runtime import checkpoint_to_shared_folder

SETUP_COLUMNS = ("study_id", "algorithm", "num_vms")
RECENCY_COLUMNS = ("written_at", "record_id")

# Quality metrics to compare, keyed by the prefix used in output columns.
_QUALITY_METRICS = {"accuracy": "accuracy", "auc": "auc_roc", "f1": "weighted_f1"}


def current_records(metrics_df: DataFrame, *metric_cols: str) -> DataFrame:
    """Return the latest record for each setup, with the given metric columns."""
    return get_latest_records(
        metrics_df.select(*SETUP_COLUMNS, *RECENCY_COLUMNS, *metric_cols),
        SETUP_COLUMNS,
        RECENCY_COLUMNS,
    )


def _rank_non_null(metric: Column, window: WindowSpec) -> Column:
    """Rank by ascending ``metric``, with gaps after ties. Null values get a null rank."""
    return F.when(
        metric.isNotNull(), F.rank().over(window.orderBy(metric.asc_nulls_last()))
    )


def leaderboard(metrics_df: DataFrame) -> DataFrame:
    """Rank algorithms by quality and training time within each study and cluster size."""
    window = Window.partitionBy("study_id", "num_vms")
    train_time = positive_or_null(F.col("train_time"))
    quality_ranks = [
        _rank_non_null(-finite_or_null(F.col(_QUALITY_METRICS[name])), window).alias(
            f"{name}_rank"
        )
        for name in ("auc", "accuracy", "f1")
    ]
    return current_records(metrics_df, *_QUALITY_METRICS.values(), "train_time").select(
        "study_id",
        "num_vms",
        "algorithm",
        "record_id",
        *quality_ranks,
        _rank_non_null(train_time, window).alias("time_rank"),
        (train_time / F.min(train_time).over(window)).alias("time_vs_fastest"),
    )


def select_best_records(latest_df: DataFrame) -> DataFrame:
    """Select the record with the highest finite AUC from each study's latest records.

    ``n_candidates`` counts the records with a finite AUC. Ties are broken by fewest VMs, then
    lowest ``record_id``. A study with no candidates still gets a row with null record fields, so
    that a previously stored best record can be cleared.
    """
    is_candidate = is_finite(F.col("auc_roc"))
    sort_key = F.when(is_candidate, F.struct(-F.col("auc_roc"), "num_vms", "record_id"))
    best_record = F.min_by(
        F.struct("record_id", "algorithm", "num_vms", "auc_roc"), sort_key
    )
    return (
        latest_df.groupBy("study_id")
        .agg(
            F.count_if(is_candidate).alias("n_candidates"), best_record.alias("leader")
        )
        .select("study_id", "n_candidates", "leader.*")
    )


def _join_baseline(metrics_df: DataFrame, *metric_cols: str) -> DataFrame:
    """Return the latest multi-VM records with their single-VM metrics in a ``baseline`` struct."""
    window = Window.partitionBy("study_id", "algorithm")
    baseline = F.max(F.when(F.col("num_vms") == 1, F.struct(*metric_cols))).over(window)
    return (
        current_records(metrics_df, *metric_cols)
        .withColumn("baseline", baseline)
        .filter((F.col("num_vms") > 1) & F.col("baseline").isNotNull())
    )


def scaling_comparison(metrics_df: DataFrame) -> DataFrame:
    """Compute each multi-VM setup's time overhead, speedup and quality change versus one VM."""
    train_time, baseline_time = (
        positive_or_null(F.col(name)) for name in ("train_time", "baseline.train_time")
    )

    def compute_delta(metric: str) -> Column:
        return finite_or_null(F.col(metric)) - finite_or_null(F.col("baseline")[metric])

    return _join_baseline(metrics_df, *_QUALITY_METRICS.values(), "train_time").select(
        *SETUP_COLUMNS,
        (100 * (train_time - baseline_time) / baseline_time).alias("overhead_pct"),
        (baseline_time / train_time).alias("speedup"),
        (baseline_time / train_time / F.col("num_vms")).alias("efficiency"),
        *[
            compute_delta(metric).alias(f"{name}_change")
            for name, metric in _QUALITY_METRICS.items()
        ],
    )


def scaling_break_even(metrics_df: DataFrame) -> DataFrame:
    """Summarize speedup by order of magnitude of dataset size and flag the break-even size.

    The break-even size is the smallest at which most multi-VM runs beat their single-VM baseline.
    The groups span all studies and grow with the history, so exact medians are computed over
    value ranges rather than in a single task.
    """
    train_time, baseline_time = (
        positive_or_null(F.col(name)) for name in ("train_time", "baseline.train_time")
    )
    group_cols = ["algorithm", "num_vms", "size_digits"]
    speedup_counts_df = checkpoint_to_shared_folder(
        _join_baseline(metrics_df, "train_time", "dataset_rows")
        .withColumn("speedup", baseline_time / train_time)
        .filter((F.col("dataset_rows") > 0) & F.col("speedup").isNotNull())
        .withColumn("size_digits", F.length(F.col("dataset_rows").cast("string")))
        .groupBy(*group_cols, "speedup")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(train_time < baseline_time).alias("n_faster"),
        )
    )
    totals_df = speedup_counts_df.groupBy(*group_cols).agg(
        F.sum("n_pairs").alias("n_pairs"), F.sum("n_faster").alias("n_faster")
    )
    size_if_faster = F.when(
        2 * F.col("n_faster") > F.col("n_pairs"), F.col("size_digits")
    )
    break_even_size = F.min(size_if_faster).over(
        Window.partitionBy("algorithm", "num_vms")
    )
    return totals_df.join(
        exact_medians(speedup_counts_df, group_cols, "speedup", "n_pairs"), group_cols
    ).select(
        *totals_df.columns,
        ((F.col("lower_median") + F.col("upper_median")) / 2).alias("median_speedup"),
        break_even_size.eqNullSafe(F.col("size_digits")).alias("break_even"),
    )


def rerun_stability(metrics_df: DataFrame) -> DataFrame:
    """Measure the variation in AUC and training time for each setup with multiple runs."""
    train_time = positive_or_null(F.col("train_time"))
    stability_window = Window.partitionBy("study_id", "num_vms").orderBy("auc_spread")
    return (
        metrics_df.filter(is_finite(F.col("auc_roc")))
        .select(*SETUP_COLUMNS, "record_id", "auc_roc", "train_time")
        .distinct()
        .groupBy("study_id", "num_vms", "algorithm")
        .agg(
            F.count("*").alias("n_runs"),
            F.avg("auc_roc").alias("mean_auc"),
            (F.max("auc_roc") - F.min("auc_roc")).alias("auc_spread"),
            F.avg(train_time).alias("mean_train_time"),
            (F.max(train_time) / F.min(train_time)).alias("time_ratio"),
        )
        .filter(F.col("n_runs") >= 2)
        .withColumn("stability_rank", F.rank().over(stability_window))
    )


def pareto_frontier(metrics_df: DataFrame) -> DataFrame:
    """Return each study's Pareto-optimal setups by AUC, training time and VM count.

    To avoid a self-join, each setup is exploded across the VM budgets it fits within its study.
    A running maximum ordered by training time then finds the best setup that is no slower and
    uses no more VMs.
    """
    candidates_df = current_records(metrics_df, "auc_roc", "train_time").filter(
        is_finite(F.col("auc_roc")) & positive_or_null(F.col("train_time")).isNotNull()
    )
    sort_key = F.struct(
        F.col("auc_roc") + 0.0, -F.col("train_time"), -F.col("num_vms").cast("bigint")
    )
    cumulative_window = (
        Window.partitionBy("study_id", "budget")
        .orderBy("train_time")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    vm_budgets = F.collect_set("num_vms").over(Window.partitionBy("study_id"))
    return (
        candidates_df.withColumn("budgets", vm_budgets)
        .withColumn("budget", F.explode("budgets"))
        .filter(F.col("num_vms") <= F.col("budget"))
        .withColumn("unbeaten", F.max(sort_key).over(cumulative_window) == sort_key)
        .filter(F.col("unbeaten") & (F.col("num_vms") == F.col("budget")))
        .select(*SETUP_COLUMNS, "record_id", "auc_roc", "train_time")
    )
