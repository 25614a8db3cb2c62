"""Queries that backfill a streaming job from the input tables, stopping and restarting it between input batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartcoder.queries.inputs import Inputs
from chartcoder.sources.store import TableStore
from chartcoder.streaming import corpus, monitoring
from chartcoder.streaming.job import StreamJob, backfill


def _backfill(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[..., StreamJob],
    *tables: str
) -> DataFrame:
    return backfill(TableStore.scratch(spark, "stream"), data_dir, tables, job_factory)


def stream_first_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally track each admission's earliest note as notes arrive."""
    return _backfill(spark, data_dir, corpus.first_notes_job, "note_events")


def stream_label_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each admission's set of codes from the diagnosis and procedure streams."""
    return _backfill(
        spark, data_dir, corpus.label_sets_job, "diagnoses_icd", "procedures_icd"
    )


def stream_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the labelled examples table from the note, diagnosis and procedure streams."""
    return _backfill(
        spark,
        data_dir,
        corpus.labelled_examples_job,
        "note_events",
        "diagnoses_icd",
        "procedures_icd",
    )


def stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frequent words in incoming discharge summaries, flagging those missing from the saved vocabulary."""
    job_factory = partial(
        corpus.vocabulary_job, known=Inputs(spark, data_dir).vocabulary
    )
    return _backfill(spark, data_dir, job_factory, "note_events")


def stream_code_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five codes for each incoming discharge summary."""
    job_factory = partial(
        corpus.code_suggestions_job, coder=Inputs(spark, data_dir).coder
    )
    return _backfill(spark, data_dir, job_factory, "note_events")


def stream_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each model's loss, confusion counts and micro F1 as scored examples arrive."""
    return _backfill(spark, data_dir, monitoring.score_metrics_job, "logged_scores")


def stream_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the best epoch and early-stopping flag per run and model as log records arrive."""
    return _backfill(spark, data_dir, monitoring.early_stopping_job, "batch_log")
