"""Streaming tests for late data, duplicates and interrupted batches. All notes and codes are synthetic."""

import re
import uuid
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chartcoder.queries import streams_sql
from chartcoder.queries.inputs import Inputs
from chartcoder.streaming import corpus, monitoring
from chartcoder.streaming.job import deduplicate_stream, read_table_stream, backfill
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import (
    make_arrow_table,
    make_code_rows,
    make_edge_case_tables,
    make_log_row,
    make_note_row,
)


class StreamJobHarness:
    """Manage a source directory per table and recreate the streaming job for each delivery."""

    def __init__(self, store, make_job, *tables, **options):
        self.store = store
        self.make_job = make_job
        self.options = options
        self.folders = {table: Path(store.path(f"feeds/{table}")) for table in tables}
        for source_dir in self.folders.values():
            source_dir.mkdir(parents=True)

    def deliver(self, **rows_by_table):
        for table, rows in rows_by_table.items():
            pq.write_table(
                make_arrow_table(table, rows),
                self.folders[table] / f"{uuid.uuid4()}.parquet",
            )
        streams = (
            read_table_stream(self.store.spark, str(source_dir), table)
            for table, source_dir in self.folders.items()
        )
        return self.make_job(self.store, *streams, **self.options)

    def result_after(self, **rows_by_table):
        job = self.deliver(**rows_by_table)
        job.catch_up()
        return job.result()


def test_late_rows_insert_update_and_delete_example(store):
    harness = StreamJobHarness(
        store,
        corpus.labelled_examples_job,
        "note_events",
        "diagnoses_icd",
        "procedures_icd",
    )
    assert_rows_equal(
        harness.result_after(
            diagnoses_icd=make_code_rows((1, 100, "4019"), (2, 100, "042"))
        ),
        [],
    )
    summary = make_note_row(5, 1, 100, "chest pain 12", charttime="2130-01-05")
    assert_rows_equal(
        harness.result_after(note_events=[summary]), [(100, 1, 5, 2, ["401.9"])]
    )
    updated_df = harness.result_after(
        note_events=[summary], procedures_icd=make_code_rows((1, 100, "0040"))
    )
    assert_rows_equal(updated_df, [(100, 1, 5, 2, ["00.40", "401.9"])])
    assert_rows_equal(
        harness.result_after(
            note_events=[make_note_row(6, 1, 100, "admitted", "Nursing", "2130-01-01")]
        ),
        [],
    )
    assert_rows_equal(
        harness.result_after(note_events=[make_note_row(7, 2, 100, None)]),
        [(100, 2, 7, 0, ["042."])],
    )
    assert_rows_equal(
        harness.result_after(note_events=[make_note_row(1, None, 100, "no patient")]),
        [],
    )


def test_late_log_row_updates_early_stopping_decision(store):
    harness = StreamJobHarness(store, monitoring.early_stopping_job, "batch_log")
    log_rows = [
        make_log_row(1, epoch, score)
        for epoch, score in enumerate([0.6, 0.5, 0.5, 0.9])
    ] + [make_log_row(2, 0, 0.5)]
    unaffected_run = (2, "GRU", 0, 0.5, 0, False)
    assert_rows_equal(
        harness.result_after(batch_log=log_rows),
        [(1, "GRU", 0, 0.6, 2, True), unaffected_run],
    )
    late_rows = [log_rows[2], make_log_row(1, 2, 0.8, batch_no=1)]
    assert_rows_equal(
        harness.result_after(batch_log=late_rows),
        [(1, "GRU", 3, 0.9, 3, False), unaffected_run],
    )


def test_duplicate_summary_is_scored_once(spark, store, awkward_dir):
    harness = StreamJobHarness(
        store,
        corpus.code_suggestions_job,
        "note_events",
        coder=Inputs(spark, awkward_dir).coder,
    )
    first_note = make_note_row(1, 1, 100, "fever")
    second_note = make_note_row(2, 1, None, "")
    harness.result_after(note_events=[first_note, first_note])
    assert harness.result_after(note_events=[first_note, second_note]).count() == 10
    assert spark.read.parquet(store.path("suggestions/*")).count() == 10


@pytest.mark.parametrize("stop_after_writing", [False, True])
def test_interrupted_batch_is_applied_exactly_once(
    spark, store, awkward_dir, stop_after_writing
):
    harness = StreamJobHarness(
        store,
        corpus.vocabulary_job,
        "note_events",
        known=Inputs(spark, awkward_dir).vocabulary,
    )
    notes = [make_note_row(row_id, 1, 100, "pain rash pain") for row_id in range(3)]
    assert_rows_equal(harness.result_after(note_events=notes[:1]), [])
    job = harness.deliver(note_events=notes[:2])

    def fail_batch(batch_df, batch_id):
        if stop_after_writing:
            job.apply(batch_df, batch_id)
        raise RuntimeError("stopped")

    with pytest.raises(StreamingQueryException):
        replace(job, apply=fail_batch).catch_up()
    assert_rows_equal(
        harness.result_after(note_events=notes), [("pain", 6, False), ("rash", 3, True)]
    )


def test_running_job_processes_new_files_and_preserves_session_conf(spark, store):
    harness = StreamJobHarness(store, corpus.first_notes_job, "note_events")
    original_conf = spark.conf.getAll
    job = harness.deliver(note_events=[make_note_row(2, 1, 100, "", "Nursing")])
    query = job.start()
    try:
        query.processAllAvailable()
        harness.deliver(note_events=[make_note_row(1, 1, 100, "", None)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result(), [(100, 1, 1, None, None, False)])
    assert spark.conf.getAll == original_conf


def test_multi_file_backfill_stops_midway_and_resumes(
    store, tmp_path, awkward_dir, monkeypatch
):
    notes = make_arrow_table("note_events", make_edge_case_tables()["note_events"])
    source_dir = tmp_path / "note_events.parquet"
    source_dir.mkdir()
    for offset in range(0, len(notes), 6):
        pq.write_table(notes.slice(offset, 6), source_dir / f"{offset}.parquet")
    monkeypatch.setattr("chartcoder.streaming.job.BATCH_BYTES_PER_CORE", 1)
    batch_counts_at_start = []

    def make_job(*args):
        batch_counts_at_start.append(
            len(list(Path(store.path("first_notes")).glob("*-changes")))
        )
        return corpus.first_notes_job(*args)

    result_df = backfill(store, str(tmp_path), ["note_events"], make_job)
    assert_matches_sql(result_df, streams_sql.FIRST_NOTE_HEADERS, awkward_dir)
    first, second, third = batch_counts_at_start
    assert (
        0
        == first
        < second
        < third
        < len(list(Path(store.path("first_notes")).glob("*-changes")))
    )


def test_stream_deduplication_uses_no_python_udfs(spark, tmp_path, capsys):
    deduplicate_stream(
        read_table_stream(spark, str(tmp_path), "note_events"), ["row_id"]
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("StreamingDeduplicate") == 2 and not re.search(
        "Python|Arrow|Pandas", plan
    )
