"""Queries that compute model evaluation metrics from logged scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcoder.operators import auc, diagnostics, evaluation, metrics
from chartcoder.operators.reports import add_label_codes
from chartcoder.queries.inputs import Inputs
from chartcoder.sources.tables import SCORE_KEY

GROUP_KEYS = ["model", "split"]


def _select_summary_metrics(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    outcomes = metrics.count_label_outcomes(Inputs(spark, data_dir).scores, GROUP_KEYS)
    return metrics.summarize_outcomes(outcomes, GROUP_KEYS).select(
        *GROUP_KEYS, *columns
    )


def top_k_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring labels per example and model."""
    return metrics.get_top_k_labels(Inputs(spark, data_dir).finite_scores, SCORE_KEY)


def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels whose probability is at or above the decision threshold."""
    return metrics.get_predicted_labels(
        Inputs(spark, data_dir).finite_scores, SCORE_KEY
    )


def cross_entropy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean binary cross-entropy per model and split."""
    return _select_summary_metrics(spark, data_dir, "n_examples", "n_cells", "loss")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives and negatives, per label and overall."""
    return metrics.confusion_counts(
        metrics.count_label_outcomes(Inputs(spark, data_dir).scores, GROUP_KEYS),
        GROUP_KEYS,
    )


def label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro and micro accuracy of the thresholded predictions."""
    return _select_summary_metrics(spark, data_dir, "macro_accuracy", "micro_accuracy")


def micro_f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute micro-averaged precision, recall and F1 over all (example, label) pairs."""
    return _select_summary_metrics(
        spark, data_dir, "micro_precision", "micro_recall", "micro_f1"
    )


def macro_f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro F1 over labels with at least one true positive, and over all labels."""
    return _select_summary_metrics(
        spark, data_dir, "n_labels", "n_hit_labels", "macro_f1", "macro_f1_all"
    )


def per_code_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, precision, recall and F1 for each code."""
    inputs = Inputs(spark, data_dir)
    return add_label_codes(
        metrics.per_label_metrics(
            metrics.count_label_outcomes(inputs.scores, GROUP_KEYS)
        ),
        inputs.labels,
    )


def micro_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact micro-averaged ROC AUC per model and split."""
    return auc.micro_auc(Inputs(spark, data_dir).scores, GROUP_KEYS)


def approx_micro_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the micro AUC to within 0.001 using a histogram of the scores."""
    return auc.approx_micro_auc(Inputs(spark, data_dir).scores, GROUP_KEYS)


def example_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean per-example ROC AUC, the metric used to select the best epoch."""
    return auc.mean_example_auc(Inputs(spark, data_dir).scores, GROUP_KEYS)


def per_label_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each label per model and split."""
    return auc.label_auc(Inputs(spark, data_dir).scores, GROUP_KEYS)


def batch_averaged_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and metrics per batch, then average them weighted by batch size."""
    return evaluation.evaluate_by_batch(Inputs(spark, data_dir).scores, GROUP_KEYS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of principal label vs. top predicted label, normalised by predicted class."""
    return metrics.confusion_matrix(Inputs(spark, data_dir).finite_scores, ["model"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute micro precision, recall and F1 at thresholds from 5% to 95%."""
    return metrics.threshold_sweep(Inputs(spark, data_dir).scores, GROUP_KEYS)


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted probability with the observed positive rate in ten equal-width probability bins."""
    return diagnostics.calibration(Inputs(spark, data_dir).scores, GROUP_KEYS)


def precision_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@k and recall@k for k from 1 to 5."""
    return metrics.precision_recall_at_k(Inputs(spark, data_dir).scores, GROUP_KEYS)


def tune_label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune per-label thresholds on the validation split and compare them with the default on the test split."""
    scores = Inputs(spark, data_dir).scores
    split_col = F.col("split")
    return metrics.tune_thresholds(
        scores.filter(split_col == "valid"),
        scores.filter(split_col == "test"),
        ["model"],
    )
