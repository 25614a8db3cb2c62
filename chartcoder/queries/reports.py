"""Queries on saved predictions and training logs."""

from pyspark.sql import DataFrame, SparkSession

from chartcoder.operators import history, reports
from chartcoder.queries.inputs import Inputs
from chartcoder.settings import REPORT_SAMPLES


def prediction_report(
    spark: SparkSession, data_dir: str, n_samples: int = REPORT_SAMPLES
) -> DataFrame:
    """Return the first ``n_samples`` test examples with each model's predicted codes; pass -1 for all."""
    inputs = Inputs(spark, data_dir)
    return reports.build_sample_report(
        inputs.test_sequences,
        inputs.predictions,
        inputs.vocabulary,
        inputs.labels,
        n_samples,
    )


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each test example with its true codes and the three models' predicted codes."""
    inputs = Inputs(spark, data_dir)
    aligned = reports.align_predictions(
        inputs.test_sequences, inputs.predictions, inputs.vocabulary, inputs.labels
    )
    return aligned.drop("split")


def most_predicted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently predicted codes for each model."""
    inputs = Inputs(spark, data_dir)
    return reports.get_most_predicted_labels(inputs.predictions, inputs.labels)


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement between the models' top-k predictions on the same examples."""
    return reports.model_agreement(Inputs(spark, data_dir).predictions)


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation loss and AUC by run, model and epoch."""
    return history.learning_curves(Inputs(spark, data_dir).log)


def epoch_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each metric per epoch and split, weighted by batch size."""
    return history.epoch_means(Inputs(spark, data_dir).log)


def running_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean of each metric over the batches of an epoch, weighted by batch size."""
    return history.running_means(Inputs(spark, data_dir).log)


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best epoch and the early-stopping epoch for each run and model."""
    epoch_span = history.epoch_span(Inputs(spark, data_dir).table("batch_log"))
    return history.early_stopping(
        learning_curves(spark, data_dir), max_epochs=epoch_span
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model types across all runs by their best-epoch validation AUC."""
    return history.leaderboard(early_stopping(spark, data_dir))


def diverged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first batch with a NaN training loss for each run and model that diverged."""
    return history.diverged_runs(Inputs(spark, data_dir).log)
