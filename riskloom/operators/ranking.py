"""Metrics for how well a score ranks positives above negatives.

A row is rankable if its ``label`` is 0 or 1 and its score is neither null nor NaN. Infinite scores
rank first or last. Tied scores are aggregated before the shuffle, and the counts are summed per
range (see ``ordering``), so neither a large group nor a frequent score causes task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import is_binary
from riskloom.operators.joins import group_key, lookup_join
from riskloom.operators.ordering import (
    RANGE_COLUMN,
    range_boundaries,
    running_totals,
    cumulative_frame,
    with_range_id,
    with_bisect_index,
)
from riskloom.runtime import checkpoint_to_shared_folder

# Products of row counts are exact in this type, unlike in bigint or double.
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"
_Z_95 = 1.96


def roc_auc(
    scored: DataFrame,
    by: Sequence[str] = (),
    score: str = "raw_score",
    counts: Sequence[Column] = (),
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """Compute the exact ROC AUC for each group, or null if either class is absent.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counting as half. Additional aliased ``counts`` are aggregated in the same pass over all
    rows, rankable or not. Pass ``cuts`` to avoid a scan of ``scored`` when ``range_boundaries``
    can be computed from a cheaper table.
    """
    counts_df = _count_classes_by_score(scored, by, score, counts)
    count_cols = [name for name in counts_df.columns if name not in (*by, "level")]
    bucketized_df = with_range_id(
        counts_df, "level", range_boundaries(scored, score) if cuts is None else cuts
    )
    pos = F.col("n_positive")
    neg = F.col("n_negative")

    in_range_window = cumulative_frame(
        Window.partitionBy(*by, RANGE_COLUMN).orderBy("level")
    )
    range_counts_df = (
        bucketized_df.withColumn(
            "wins", pos * (F.sum(neg).over(in_range_window) - neg / 2)
        )
        .groupBy(*by, RANGE_COLUMN)
        .agg(*[F.sum(name).alias(name) for name in [*count_cols, "wins"]])
    )
    return _auc_from_ranges(range_counts_df, by, count_cols)


def binned_auc(
    scored: DataFrame, by: Sequence[str] = (), score: str = "raw_score", depth: int = 9
) -> DataFrame:
    """Approximate the AUC in two scans, using about ``2 ** (depth + 1)`` score ranges per group.

    Only the per-range counts are shuffled. Each group is split at ``2 ** depth`` quantiles of its
    positive-class scores, and a score equal to a boundary gets its own range. Each range between
    boundaries therefore holds about ``2 ** -depth`` of the positives, and the error is at most
    half of that, regardless of class imbalance or tied scores.
    """
    n_bins = 2**depth
    df = rankable(scored, score).withColumn("_group", group_key(by))
    probabilities = F.expr(
        f"array({', '.join(f'{i / n_bins}D' for i in range(1, n_bins))})"
    )
    quantiles_df = (
        df.filter(F.col("label") == 1)
        .groupBy("_group")
        .agg(F.percentile_approx(score, probabilities, 20 * n_bins).alias("_cuts"))
    )
    df = lookup_join(df, checkpoint_to_shared_folder(quantiles_df), ["_group"], "left")
    df = with_bisect_index(df, "_cuts", F.col(score), depth, "_passed")
    bisect_index = F.col("_passed")
    is_on_boundary = (
        F.get("_cuts", bisect_index - 1).eqNullSafe(F.col(score)).cast("int")
    )

    range_counts_df = df.groupBy(
        *by, (2 * bisect_index - is_on_boundary).alias(RANGE_COLUMN)
    ).agg(
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_if(F.col("label") == 0).alias("n_negative"),
    )
    pair_counts_df = range_counts_df.withColumn(
        "wins", F.col("n_positive") * (F.col("n_negative") / 2)
    )
    return _auc_from_ranges(pair_counts_df, by, ["n_positive", "n_negative"])


def _auc_from_ranges(
    range_counts_df: DataFrame, by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Compute the AUC from the concordant pairs within ranges (``wins``) and across ranges.

    The input has at most one row per group and range, regardless of group size.
    """
    cross_range_concordant = F.expr(f"""
        aggregate(
            sort_array(collect_list(struct({RANGE_COLUMN}, n_positive AS pos, n_negative AS neg))),
            struct(0D AS below, 0D AS won),
            (past, r) -> struct(past.below + r.neg AS below, past.won + past.below * r.pos AS won)
        ).won
    """)
    n_pairs = F.sum("n_positive").cast("double") * F.sum("n_negative")
    auc = F.try_divide(F.sum("wins") + cross_range_concordant, n_pairs)
    sum_exprs = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols]
    return range_counts_df.groupBy(*by).agg(*sum_exprs, auc.alias("auc_roc"))


def rankable(scored: DataFrame, score: str = "raw_score") -> DataFrame:
    """Filter to rows with a 0/1 label and a score that is neither null nor NaN."""
    return scored.filter(_is_rankable(score))


def _is_rankable(score: str) -> Column:
    return is_binary(F.col("label")) & F.col(score).isNotNull() & ~F.isnan(score)


def _count_classes_by_score(
    scored: DataFrame, by: Sequence[str], score: str, counts: Sequence[Column] = ()
) -> DataFrame:
    """Count each class per group and distinct score. Unrankable rows get a null ``level``."""
    is_rankable = F.col("level").isNotNull()
    return (
        scored.withColumn(
            "level", F.when(_is_rankable(score), F.col(score).cast("double"))
        )
        .groupBy(*by, "level")
        .agg(
            F.count_if(is_rankable & (F.col("label") == 1)).alias("n_positive"),
            F.count_if(is_rankable & (F.col("label") == 0)).alias("n_negative"),
            *counts,
        )
    )


def _compute_threshold_counts(
    scored: DataFrame, by: Sequence[str], score: str
) -> DataFrame:
    """Compute class counts per group, using each distinct score as a ``threshold``.

    ``pos`` and ``neg`` count the rows at the threshold, ``tp`` and ``fp`` count the rows at or
    above it, and ``n_positive`` and ``n_negative`` are the group totals.
    """
    rankable_df = rankable(scored, score)
    counts_df = _count_classes_by_score(rankable_df, by, score)
    count_cols = ["n_positive", "n_negative"]
    cumulative_df = running_totals(
        counts_df,
        by,
        "level",
        count_cols,
        range_boundaries(rankable_df, score),
        descending=True,
    )
    return cumulative_df.select(
        *by,
        F.col("level").alias("threshold"),
        F.col("n_positive").alias("pos"),
        F.col("n_negative").alias("neg"),
        F.col("n_positive_through").alias("tp"),
        F.col("n_negative_through").alias("fp"),
        F.col("n_positive_total").alias("n_positive"),
        F.col("n_negative_total").alias("n_negative"),
    )


def roc_curve(
    scored: DataFrame, by: Sequence[str] = (), score: str = "raw_score"
) -> DataFrame:
    """Compute the full ROC curve for each group. A rate is null if its class is absent."""
    return _compute_threshold_counts(scored, by, score).select(
        *by,
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "n_positive").alias("tpr"),
        F.try_divide("fp", "n_negative").alias("fpr"),
    )


def average_precision(
    scored: DataFrame, by: Sequence[str] = (), score: str = "raw_score"
) -> DataFrame:
    """Compute each group's average precision, along with its prevalence as a baseline."""
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    n_rows = F.sum(F.col("pos") + F.col("neg"))
    n_positive = F.sum("pos")
    return (
        _compute_threshold_counts(scored, by, score)
        .groupBy(*by)
        .agg(
            n_rows.alias("n_rows"),
            n_positive.alias("n_positive"),
            (n_positive / n_rows).alias("prevalence"),
            F.try_divide(F.sum(F.col("pos") * precision), n_positive).alias(
                "average_precision"
            ),
        )
    )


def cumulative_gains(
    scored: DataFrame,
    percentages: Sequence[int],
    by: Sequence[str] = (),
    score: str = "raw_score",
) -> DataFrame:
    """Compute the positives captured by flagging the top-scoring ``pct`` percent of each group.

    ``n_flagged`` is the corresponding row count, rounded down. Ties at the ``threshold`` are
    assumed to be broken at random, so ``n_found`` is an expected value. ``lift`` is the precision
    among the flagged rows divided by the prevalence.
    """
    n_flagged = F.col("n_flagged")
    n_found = F.col("n_found")
    n_tied = F.col("pos") + F.col("neg")
    total_rows = F.col("n_positive") + F.col("n_negative")
    n_above = F.col("tp") + F.col("fp") - n_tied
    return (
        _compute_threshold_counts(scored, by, score)
        .withColumn("pct", F.explode(F.lit(list(percentages))))
        .withColumn("n_flagged", F.expr("pct * (n_positive + n_negative) DIV 100"))
        .filter((F.greatest(n_flagged, F.lit(1)) - n_above).between(1, n_tied))
        .withColumn(
            "n_found",
            F.col("tp") - F.col("pos") + F.col("pos") / n_tied * (n_flagged - n_above),
        )
        .select(
            *by,
            "pct",
            F.when(n_flagged > 0, F.col("threshold")).alias("threshold"),
            n_flagged,
            n_found,
            F.try_divide(n_found, "n_positive").alias("sensitivity"),
            F.try_divide(n_found, F.col("n_positive") / total_rows * n_flagged).alias(
                "lift"
            ),
        )
    )


def auc_interval(
    scored: DataFrame, by: Sequence[str] = (), score: str = "raw_score"
) -> DataFrame:
    """Compute the AUC with DeLong's standard error and a 95% confidence interval.

    Groups with fewer than two rows of either class are omitted. All sums are over integers, so
    the result does not depend on task completion order.
    """
    pos, neg = F.col("pos"), F.col("neg")
    # A row's placement value is twice the number of opposite-class rows it is correctly ranked
    # against, plus the number it ties with.
    positive_placement = (2 * (F.col("n_negative") - F.col("fp")) + neg).cast(
        _EXACT_DECIMAL_TYPE
    )
    negative_placement = (2 * F.col("tp") - pos).cast(_EXACT_DECIMAL_TYPE)
    sums_df = (
        _compute_threshold_counts(scored, by, score)
        .filter((F.col("n_positive") >= 2) & (F.col("n_negative") >= 2))
        .groupBy(*by, "n_positive", "n_negative")
        .agg(
            F.sum(positive_placement * pos).cast("double").alias("placements"),
            F.sum(positive_placement * positive_placement * pos)
            .cast("double")
            .alias("positive_squares"),
            F.sum(negative_placement * negative_placement * neg)
            .cast("double")
            .alias("negative_squares"),
        )
    )
    n_positive = F.col("n_positive").cast("double")
    n_negative = F.col("n_negative").cast("double")
    auc = F.col("placements") / (2 * n_positive * n_negative)

    def variance_of_mean(
        sum_squares_col: str, n_class: Column, n_other_class: Column
    ) -> Column:
        variance = (
            F.col(sum_squares_col) / (4 * n_other_class * n_other_class * n_class)
            - auc * auc
        )
        return F.greatest(variance, F.lit(0.0)) / (n_class - 1)

    std_error = F.sqrt(
        variance_of_mean("positive_squares", n_positive, n_negative)
        + variance_of_mean("negative_squares", n_negative, n_positive)
    )
    return sums_df.select(
        *by,
        "n_positive",
        "n_negative",
        auc.alias("auc_roc"),
        std_error.alias("std_error"),
        F.greatest(auc - _Z_95 * std_error, F.lit(0.0)).alias("ci_low"),
        F.least(auc + _Z_95 * std_error, F.lit(1.0)).alias("ci_high"),
    )


def find_best_thresholds(scored: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Find the threshold that maximizes Youden's J (sensitivity + specificity - 1) per group.

    Groups missing either class are omitted. Candidates are compared as exact fractions, and ties
    are broken by taking the highest threshold.
    """
    tp, fp, n_positive, n_negative = map(
        F.col, ["tp", "fp", "n_positive", "n_negative"]
    )
    scaled_youden_j = (
        tp.cast(_EXACT_DECIMAL_TYPE) * n_negative
        - fp.cast(_EXACT_DECIMAL_TYPE) * n_positive
    )
    candidate = F.struct(
        scaled_youden_j.alias("merit"),
        "threshold",
        (tp / n_positive).alias("sensitivity"),
        ((n_negative - fp) / n_negative).alias("specificity"),
    )
    return (
        _compute_threshold_counts(scored, by, score)
        .filter((n_positive > 0) & (n_negative > 0))
        .groupBy(*by)
        .agg(F.max(candidate).alias("best"))
        .select(*by, "best.threshold", "best.sensitivity", "best.specificity")
    )
