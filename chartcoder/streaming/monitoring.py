"""Streaming jobs that update model metrics and early-stopping signals from scores and training logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcoder.functions.scores import f1, is_predicted
from chartcoder.operators import history, metrics
from chartcoder.settings import PATIENCE, THRESHOLD
from chartcoder.sources.keyed_table import KeyedTable
from chartcoder.sources.store import TableStore
from chartcoder.sources.tables import LOG_KEY, SCORE_KEY
from chartcoder.streaming.job import StreamJob, deduplicate_stream, merge_batch


def score_metrics_job(
    store: TableStore, scores: DataFrame, threshold: float = THRESHOLD
) -> StreamJob:
    """Compute loss, confusion counts and micro F1 per model and split over deduplicated scores."""
    keys = ["model", "split"]
    cells_df = metrics.explode_cells(
        deduplicate_stream(metrics.filter_evaluable(scores), SCORE_KEY), keys
    )
    totals_df = cells_df.groupBy(*keys).agg(
        metrics.example_count(),
        *metrics.outcome_counts(is_predicted(F.col("logit"), threshold)),
        F.avg(metrics.cell_loss()).alias("loss"),
    )
    updates_df = totals_df.withColumn(
        "micro_f1", f1(F.col("tp"), F.col("fp"), F.col("fn"))
    )
    return StreamJob.upserting(store, updates_df, "score_metrics", keys)


def early_stopping_job(
    store: TableStore, log: DataFrame, patience: int = PATIENCE
) -> StreamJob:
    """Track each training run's best epoch and stop signal. Late log records update the epoch score and the decision."""
    curves_table = KeyedTable(
        store.child("learning_curves"),
        history.EPOCH_KEY,
        lookup_keys=history.TRAINING_KEY,
    )
    early_stopping_table = KeyedTable(
        store.child("early_stopping"), history.TRAINING_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        epochs_df = curves_table.read_matching(
            merge_batch(curves_table, batch_df, batch_id)
        )
        early_stopping_table.merge(
            history.early_stopping(epochs_df, patience), batch_id
        )

    deduplicated_df = deduplicate_stream(
        log.select(*LOG_KEY, "batch_size", "loss", "example_auc"), LOG_KEY
    )
    return StreamJob(
        store,
        history.learning_curves(deduplicated_df),
        process_batch,
        early_stopping_table.read,
    )
