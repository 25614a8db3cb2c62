"""Baseline model that ignores the text and scores each label by its frequency in the training set.

A few codes appear on most admissions, so this baseline alone reaches a high AUC. Only the improvement over it shows
what a trained model has learned from the text.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartcoder.functions.scores import cross_entropy, is_predicted
from chartcoder.operators.auc import auc_from_counts
from chartcoder.operators.dictionaries import Dictionary
from chartcoder.operators.evaluation import metric_table
from chartcoder.operators.sequences import label_support
from chartcoder.session import materialize

_HELD_OUT_SPLITS = ("valid", "test")


def _compute_label_stats(sequences_df: DataFrame, labels: Dictionary) -> DataFrame:
    """Compute the ``logit``, tie-averaged ``rank``, and positive and negative counts per held-out split and label."""
    split_sizes = sequences_df.agg(
        *(
            F.count_if(F.col("split") == name).alias(name)
            for name in ("train", *_HELD_OUT_SPLITS)
        )
    ).first()
    # Add-one smoothing keeps the log-odds of an unseen label finite.
    log_odds = F.log(
        (F.col("n_train") + 1) / (split_sizes["train"] - F.col("n_train") + 1)
    )
    split_counts = [
        F.struct(
            F.lit(name).alias("split"),
            n_true.alias("n_true"),
            (split_sizes[name] - n_true).alias("n_false"),
        )
        for name, n_true in ((name, F.col(f"n_{name}")) for name in _HELD_OUT_SPLITS)
    ]
    label_stats_df = label_support(sequences_df, labels).select(
        "label_id", log_odds.alias("logit"), F.inline(F.array(*split_counts))
    )
    score_window = Window.partitionBy("split").orderBy("logit")
    rank = (F.rank().over(score_window) + F.count("*").over(score_window)) / 2
    return label_stats_df.filter(F.col("n_true") + F.col("n_false") > 0).withColumn(
        "rank", rank
    )


def _mean_example_auc(
    sequences_df: DataFrame, label_stats_df: DataFrame, n_labels: int
) -> DataFrame:
    """Compute the mean per-example AUC for each split.

    An example's AUC is a sum over the ranks of its k true labels, so examples can be aggregated by label and k.
    """
    k, n = F.col("k"), F.col("count")
    positives_df = sequences_df.select(
        "split",
        F.size("label_ids").alias("k"),
        F.explode("label_ids").alias("label_id"),
    )
    counts_df = (
        positives_df.filter(k < n_labels).groupBy("split", "label_id", "k").count()
    )
    auc_sum = F.sum(n * (F.col("rank") - (k + 1) / 2) / k / (n_labels - k))
    by_split = label_stats_df.join(counts_df, ["split", "label_id"], "left").groupBy(
        "split"
    )
    return by_split.agg((auc_sum / F.sum(n / k)).alias("auc"))


def frequency_metrics(sequences_df: DataFrame, labels: Dictionary) -> DataFrame:
    """Compute the baseline metrics for each held-out split.

    All examples get the same scores, so per-label counts are sufficient. ``sequences_df`` is scanned several times.
    """
    label_stats_df = materialize(_compute_label_stats(sequences_df, labels))
    logit = F.col("logit")
    n_true = F.col("n_true")
    n_false = F.col("n_false")
    predicted = is_predicted(logit).cast("int")
    confusion_df = label_stats_df.withColumns(
        {
            "tp": predicted * n_true,
            "fp": predicted * n_false,
            "fn": (1 - predicted) * n_true,
            "tn": (1 - predicted) * n_false,
            "total_loss": n_true * cross_entropy(logit, F.lit(True))
            + n_false * cross_entropy(logit, F.lit(False)),
        }
    )
    example_auc_df = _mean_example_auc(sequences_df, label_stats_df, labels.size)
    return metric_table(
        confusion_df,
        auc_from_counts(label_stats_df, ["split"]),
        example_auc_df,
        ["split"],
    )
