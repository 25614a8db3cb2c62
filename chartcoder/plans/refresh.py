"""Upsert delivered CSV files into the notes and code tables, and incrementally refresh the modelling table."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcoder.operators import cohort, corrections
from chartcoder.operators.joins import deduplicate_by_key, filter_by_ids
from chartcoder.session import ScratchScope, run_concurrently, materialize
from chartcoder.sources.csv_files import COLUMNS_BY_KIND, read_uploads
from chartcoder.sources.keyed_table import DELETED_COLUMN, KeyedTable
from chartcoder.sources.store import TableStore


def get_input_table(store: TableStore, kind: str) -> KeyedTable:
    """Return the notes, diagnoses or procedures table. ``file_id`` identifies a row's latest source file, if any."""
    return KeyedTable(store.child(kind), ["row_id"], wide_rows=kind == "notes")


def get_examples_table(store: TableStore) -> KeyedTable:
    """Return the stored modelling table."""
    return KeyedTable(store.child("examples"), ["hadm_id"], wide_rows=True)


def get_quarantine_table(store: TableStore, kind: str) -> KeyedTable:
    """Return the table of all rejected records of one kind, keyed so that reprocessing a file adds no duplicates."""
    return KeyedTable(store.child(f"quarantined_{kind}"), ["file_id", "record_no"])


def initialize_input_table(store: TableStore, kind: str, rows: DataFrame) -> None:
    """Initialize an input table from ``rows``, deduplicated by ``row_id``."""
    table = get_input_table(store, kind)
    with ScratchScope(store.spark):
        deduplicated = (
            deduplicate_by_key(rows, "row_id")
            if table.wide_rows
            else rows.dropDuplicates(["row_id"])
        )
        table.replace(deduplicated.withColumn("file_id", F.lit(None).cast("long")))


def ingest_delivery(store: TableStore, upload_dir: str, kind: str) -> DataFrame:
    """Parse the files of one kind once, quarantine invalid records, and return the latest valid record per key."""
    records = materialize(read_uploads(store.spark, upload_dir, kind))
    get_quarantine_table(store, kind).merge(corrections.rejected_records(records))
    return corrections.winning_records(records)


def _get_new_records(store: TableStore, upload_dir: str, kind: str) -> DataFrame:
    """Return a delivery's latest records, excluding rows already stored from the same or a later file."""
    existing = get_input_table(store, kind).read()
    incoming = ingest_delivery(store, upload_dir, kind).select(
        *(F.col(name).try_cast(dtype) for name, dtype in existing.dtypes)
    )
    previously_ingested = existing.filter(F.col("file_id").isNotNull()).alias("held")
    is_outdated = (F.col("new.row_id") == F.col("held.row_id")) & (
        F.col("new.file_id") <= F.col("held.file_id")
    )
    return incoming.alias("new").join(previously_ingested, is_outdated, "left_anti")


def upsert_records(store: TableStore, upload_dir: str, kind: str) -> None:
    """Upsert the files of one kind in ``upload_dir`` into their input table. Files may be repeated or out of order.

    If the store also has a modelling table, use ``refresh_examples`` instead, which keeps both in sync.
    """
    with ScratchScope(store.spark):
        get_input_table(store, kind).merge(_get_new_records(store, upload_dir, kind))


def refresh_examples(store: TableStore, upload_dir: str) -> DataFrame:
    """Apply the files in ``upload_dir`` to the three input tables and the examples table.

    Only the affected admissions are rebuilt and compared, and only actual changes are written.
    Returns those changes with a ``status`` of added, changed or removed. Deliveries may be repeated or out of
    order: the examples always match a full rebuild from all files received so far. Retry the call if interrupted.
    """
    spark = store.spark
    examples_table = get_examples_table(store)
    input_tables = [get_input_table(store, kind) for kind in COLUMNS_BY_KIND]
    existing_dfs = [table.read() for table in input_tables]

    def load_new_records(kind: str) -> DataFrame:
        return materialize(_get_new_records(store, upload_dir, kind))

    def apply_updates(rows: DataFrame, updates: DataFrame) -> DataFrame:
        return corrections.apply_corrections(filter_by_ids(rows, affected_ids), updates)

    with ScratchScope(spark) as scope:
        update_dfs = run_concurrently(
            spark, *(partial(load_new_records, kind) for kind in COLUMNS_BY_KIND)
        )
        affected_ids = materialize(
            reduce(
                DataFrame.union,
                map(corrections.affected_admissions, existing_dfs, update_dfs),
            ).distinct()
        )
        notes, *codes = run_concurrently(
            spark,
            *(partial(apply_updates, *pair) for pair in zip(existing_dfs, update_dfs)),
        )
        rebuilt = cohort.build_labelled_examples(notes, cohort.normalize_codes(*codes))
        changes = scope.keep(
            corrections.example_changes(
                filter_by_ids(examples_table.read(), affected_ids), rebuilt
            )
        )
        examples_table.merge(
            changes.withColumn(DELETED_COLUMN, F.col("status") == "removed").drop(
                "status"
            )
        )
        # Merge the input tables last: upserting a record overwrites its previous admission id, which a retry needs.
        run_concurrently(
            spark,
            *(
                partial(table.merge, updates)
                for table, updates in zip(input_tables, update_dfs)
            ),
        )
    return changes
