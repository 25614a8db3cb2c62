"""Auditable training runs that log the example ids and metrics of every train, validation and test batch."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcoder.functions.scores import weighted_mean
from chartcoder.models.networks import MODEL_NAMES
from chartcoder.models.progress import EXAMPLE_IDS, log_rows
from chartcoder.models.training import Dataset, validate
from chartcoder.models.weights import load_models
from chartcoder.operators.evaluation import METRICS
from chartcoder.plans.train import Training, best_epoch
from chartcoder.session import ScratchScope, run_concurrently
from chartcoder.settings import Settings
from chartcoder.sources.artifacts import WEIGHTS
from chartcoder.sources.store import TableStore

TEST_BATCHES = "test_batches"

# Sentinel batch number for the total row of a pass (one model, epoch and split).
TOTAL_BATCH_NO = -1

_PASS_KEY = ["model", "epoch", "split"]


def run_and_log_training(
    store: TableStore,
    dataset: Dataset,
    settings: Settings = Settings(),
    model_names: Sequence[str] = MODEL_NAMES,
) -> DataFrame:
    """Train the models concurrently, test their best weights, and return a row per batch and a total row per pass.

    Training batches are scored before their weight update, and validation batches after the epoch. The test pass is
    logged under the best epoch, which matches the one ``history.early_stopping`` selects from the log. A pass over
    an empty split produces no rows. An interrupted run resumes from its last completed epoch.
    """
    trainings = [
        Training(store, name, dataset, settings, recorded=True) for name in model_names
    ]
    batch_logs = run_concurrently(
        store.spark, *(partial(_train_and_test, training) for training in trainings)
    )
    return add_total_rows(reduce(DataFrame.union, batch_logs))


def _train_and_test(training: Training) -> DataFrame:
    history = training.run()
    model_name = training.name
    dataset = training.data
    settings = training.settings
    [best_model] = load_models(
        training.store.read(WEIGHTS),
        [model_name],
        dataset.vectors.dimensions,
        dataset.n_labels,
        settings,
    )
    with ScratchScope(training.store.spark):
        [log_lines] = validate(best_model, dataset, settings.batch_size, "test").lines
        test_batches = log_rows(
            log_lines, training.run_id, model_name, best_epoch(history).epoch, "test"
        )
        return training.recorded_batches(len(history)).union(
            training.store.write(TEST_BATCHES, test_batches)
        )


def add_total_rows(batches: DataFrame) -> DataFrame:
    """Append a row per pass with its example count and each metric's mean, weighted by batch size, ignoring nulls."""
    totals = batches.groupBy(*_PASS_KEY).agg(
        F.lit(TOTAL_BATCH_NO).alias("batch_no"),
        *(
            weighted_mean(F.col(metric), F.col("batch_size")).alias(metric)
            for metric in METRICS
        ),
        F.sum("batch_size").alias("batch_size"),
    )
    batch_rows = batches.select(
        *_PASS_KEY, "batch_no", F.col("batch_size").cast("long"), EXAMPLE_IDS, *METRICS
    )
    return batch_rows.unionByName(totals, allowMissingColumns=True)
