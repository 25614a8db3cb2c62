"""Area under the ROC curve: the fraction of (positive, negative) cell pairs ranked correctly, with ties as 0.5.

Pairs are never materialized. Each range of adjacent logits is summarized by its positive count, negative count
and number of correctly ranked pairs. These partial aggregates are merged hierarchically: by equal logit, then by
score band, then by group. No task sorts more than one band's logits or one group's bands.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartcoder.functions.scores import example_auc, score_bin
from chartcoder.operators.metrics import explode_cells, class_counts
from chartcoder.operators.rankings import score_bands
from chartcoder.session import materialize

AUC_TOLERANCE = 0.001


def _n_pairs() -> Column:
    """Return the number of (positive, negative) pairs as a double, since it can overflow a 64-bit integer."""
    return F.col("n_true").cast("double") * F.col("n_false")


def _merge_runs(
    runs: DataFrame, keys: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = F.coalesce(
        F.sum("n_false").over(preceding_window), F.lit(0)
    ).cast("double")
    return (
        runs.withColumn("wins", F.col("wins") + F.col("n_true") * negatives_below)
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_true", "n_false", "wins")),
            *extra_aggs
        )
    )


def _select_auc(group_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return group_totals.select(
        *keys, "n_true", "n_false", F.try_divide("wins", _n_pairs()).alias("auc")
    )


def auc_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``auc`` from a few pre-aggregated ``(logit, n_true, n_false)`` rows per group, e.g. one per label."""
    logit_counts = counts.groupBy(*keys, "logit").agg(
        *(F.sum(name).alias(name) for name in ("n_true", "n_false"))
    )
    return _select_auc(
        _merge_runs(logit_counts.withColumn("wins", _n_pairs() / 2), keys, "logit"),
        keys,
    )


def micro_auc(
    scores: DataFrame, keys: Sequence[str], many_groups: bool = False
) -> DataFrame:
    """Compute the exact ``auc`` over all cells, with ``n_true`` and ``n_false``. It is null if either count is 0.

    ``many_groups`` only affects the query plan: it splits each group into fewer bands.
    """
    return _select_auc(
        _merge_runs(score_bands(scores, keys, narrow=not many_groups), keys, "band"),
        keys,
    )


def rank_auc(logits: np.ndarray, positive_logits: np.ndarray) -> float | None:
    """Compute AUC in memory within one task, given the logits of all cells and those of the positive cells."""
    n_pairs = len(positive_logits) * (len(logits) - len(positive_logits))
    sorted_logits = np.sort(logits)
    n_less, n_less_equal = (
        np.searchsorted(sorted_logits, positive_logits, side).sum()
        for side in ("left", "right")
    )
    return (
        (n_less + n_less_equal - len(positive_logits) ** 2) / (2 * n_pairs)
        if n_pairs
        else None
    )


def label_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each label's AUC across examples, plus ``macro_auc``, the mean over labels where it is defined."""
    label_keys = [*keys, "label_index"]
    label_aucs = _select_auc(
        _merge_runs(
            score_bands(scores, keys, by_label=True, narrow=False), label_keys, "band"
        ),
        label_keys,
    )
    return label_aucs.withColumn(
        "macro_auc", F.avg("auc").over(Window.partitionBy(*keys))
    )


def mean_example_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean per-example AUC, and count the examples where it is defined and undefined (single class)."""
    # Wrapping the AUC in a generator stops Spark from recomputing it for each aggregate that uses it.
    per_example_auc = F.explode(
        F.array(example_auc(F.col("logits"), F.col("true_labels")))
    )
    return (
        scores.select(*keys, per_example_auc.alias("own_auc"))
        .groupBy(*keys)
        .agg(
            F.count("own_auc").alias("n_defined"),
            F.count_if(F.col("own_auc").isNull()).alias("n_undefined"),
            F.avg("own_auc").alias("auc"),
        )
    )


def approx_micro_auc(
    scores: DataFrame, keys: Sequence[str], tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Approximate ``micro_auc`` within ``tolerance``, shuffling a histogram of score bands instead of every logit.

    Pairs within a band count as ties, so the error is bounded by half the pairs in bands with more than one
    distinct logit. Groups whose error bound exceeds the tolerance fall back to the exact computation.
    """
    bands = (
        explode_cells(scores, keys)
        .groupBy(*keys, score_bin(F.col("logit")).alias("band"))
        .agg(*class_counts(), (F.min("logit") < F.max("logit")).alias("is_mixed"))
    )
    error_bound = F.sum(F.when(F.col("is_mixed"), _n_pairs() / 2).otherwise(0)).alias(
        "doubt"
    )
    estimates = materialize(
        _merge_runs(bands.withColumn("wins", _n_pairs() / 2), keys, "band", error_bound)
    )
    within_tolerance = F.col("doubt") <= tolerance * _n_pairs()
    approx_aucs = _select_auc(estimates.filter(within_tolerance), keys)
    fallback_groups = estimates.filter(~within_tolerance)
    if fallback_groups.isEmpty():
        return approx_aucs
    return approx_aucs.unionByName(
        micro_auc(scores.join(fallback_groups, list(keys), "left_semi"), keys)
    )
