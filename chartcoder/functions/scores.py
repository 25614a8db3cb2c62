"""Column expressions for logits. A logits array holds the score of label ``j`` at index ``j``."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartcoder.settings import THRESHOLD

SCORE_BIN_RESOLUTION = 1024

# Lower bound on the natural logarithm of any positive double.
_MIN_LOG_MAGNITUDE = -746


def is_finite(value: Column) -> Column:
    """Return false for NaN (which Spark orders above infinity) and both infinities, and null for null input."""
    return F.abs(value) < math.inf


def all_finite(logits: Column | str) -> Column:
    """Return true for a non-empty array of finite numbers, and false or null otherwise."""
    # array_contains returns null instead of false when the value is absent and the array has a null element.
    no_nulls = ~F.array_contains(logits, F.lit(math.inf).cast("float"))
    return no_nulls & is_finite(F.array_min(logits)) & is_finite(F.array_max(logits))


def logit_to_probability(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit.cast("double")))


def is_predicted(logit: Column, threshold: float = THRESHOLD) -> Column:
    return logit_to_probability(logit) >= threshold


def cross_entropy(logit: Column, is_positive: Column) -> Column:
    """Compute the binary cross-entropy of one logit, in a numerically stable form that avoids overflow."""
    negative_margin = F.when(is_positive, -logit).otherwise(logit).cast("double")
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    return safe_divide(2 * tp, 2 * tp + fp + fn)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate the non-null values into a weighted mean. Returns null if there are none."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def top_k_labels(logits: Column, k: int) -> Column:
    """Return the top ``k`` labels by descending logit, breaking ties by the smaller label id."""
    first, last = F.lit(0), F.size(logits) - 1
    scored_labels = F.arrays_zip(
        logits.alias("logit"),
        F.sequence(last, first).alias("priority"),
        F.sequence(first, last).alias("label"),
    )
    return F.slice(
        F.sort_array(scored_labels, asc=False), 1, F.least(F.lit(k), F.size(logits))
    )["label"]


def filter_scored_labels(logits: Column, labels: Column) -> Column:
    """Deduplicate labels and keep those that are valid indices into ``logits``."""
    return F.filter(
        F.array_distinct(labels), lambda label: label.between(0, F.size(logits) - 1)
    )


def true_label_logits(logits: Column, true_labels: Column) -> Column:
    """Return the logit of each distinct true label, skipping out-of-range labels."""
    return F.transform(
        filter_scored_labels(logits, true_labels), lambda label: logits[label]
    )


def example_auc(logits: Column, true_labels: Column) -> Column:
    """Compute per-example AUC: the fraction of (positive, negative) label pairs ranked correctly, ties counting half.

    Returns null if the labels are all positive or all negative. Computed within each row, so it needs no shuffle.
    """
    positive_logits = true_label_logits(logits, true_labels)

    def sum_rank_differences(ascending: Column, descending: Column) -> Column:
        # For each positive, count lower logits minus higher logits; positive-positive pairs cancel out in the sum.
        return F.aggregate(
            positive_logits,
            F.lit(0).cast("long"),
            lambda acc, logit: acc
            + F.array_position(ascending, logit)
            - F.array_position(descending, logit),
        )

    margin = _evaluate_once(
        F.sort_array(logits),
        lambda ascending: _evaluate_once(
            F.reverse(ascending),
            lambda descending: sum_rank_differences(ascending, descending),
        ),
    )
    n_positive = F.size(positive_logits).cast("long")
    return 0.5 + F.try_divide(margin, 2 * n_positive * (F.size(logits) - n_positive))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row instead of at every reference inside a lambda."""
    return F.transform(F.array(value), func)[0]


def score_bin(logit: Column, resolution: int = SCORE_BIN_RESOLUTION) -> Column:
    """Map a logit to a log-scale histogram bin. The bin index is monotonically non-decreasing in the logit.

    A bin spans 1/``resolution`` of its logits' magnitude, so it holds at most 2^24/``resolution`` distinct
    single-precision values regardless of the score distribution.
    """
    magnitude = F.floor((F.log(F.abs(logit)) - _MIN_LOG_MAGNITUDE) * resolution)
    return F.when(logit > 0, magnitude).when(logit < 0, -magnitude).otherwise(0)
