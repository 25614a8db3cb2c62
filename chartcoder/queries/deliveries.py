"""Queries that read delivered CSV files and merge them into stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcoder.plans import refresh
from chartcoder.queries.inputs import Inputs
from chartcoder.session import run_concurrently
from chartcoder.sources.csv_files import CODE_COLUMNS, write_uploads, read_uploads
from chartcoder.sources.store import TableStore

CODE_KINDS = ("diagnoses", "procedures")


def _stage_delivery_files(inputs: Inputs, store: TableStore, *kinds: str) -> str:
    upload_dir = store.path("uploads")
    write_uploads(
        inputs.table("csv_uploads").filter(F.col("kind").isin(*kinds)), upload_dir
    )
    return upload_dir


def load_note_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all records from the delivered note files, with CSV fields as strings."""
    upload_dir = _stage_delivery_files(
        Inputs(spark, data_dir), TableStore.scratch(spark, "note-files"), "notes"
    )
    return read_uploads(spark, upload_dir, "notes").drop("record_no")


def load_code_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all records from the delivered diagnosis and procedure files, with CSV fields as strings."""
    upload_dir = _stage_delivery_files(
        Inputs(spark, data_dir), TableStore.scratch(spark, "code-files"), *CODE_KINDS
    )

    def read_code_records(kind: str) -> DataFrame:
        return read_uploads(spark, upload_dir, kind).select(
            "file_id", F.lit(kind).alias("kind"), *CODE_COLUMNS
        )

    diagnoses, procedures = run_concurrently(
        spark, *(partial(read_code_records, kind) for kind in CODE_KINDS)
    )
    return diagnoses.union(procedures)


def upsert_uploaded_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the notes table, upsert the delivered note files into it, and return the merged table."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.scratch(spark, "notes")
    stage_files = partial(_stage_delivery_files, inputs, store, "notes")
    upload_dir, _ = run_concurrently(
        spark,
        stage_files,
        partial(refresh.initialize_input_table, store, "notes", inputs.notes),
    )
    refresh.upsert_records(store, upload_dir, "notes")
    return refresh.get_input_table(store, "notes").read()


def refresh_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the modelling table, refresh it from all delivered files, and return each example's change status."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.scratch(spark, "examples")
    examples_table = refresh.get_examples_table(store)
    dfs_by_kind = {
        "notes": inputs.notes,
        "diagnoses": inputs.diagnoses,
        "procedures": inputs.procedures,
    }
    init_tasks = (
        partial(refresh.initialize_input_table, store, kind, df)
        for kind, df in dfs_by_kind.items()
    )
    stage_files = partial(_stage_delivery_files, inputs, store, *dfs_by_kind)
    upload_dir, *_ = run_concurrently(
        spark,
        stage_files,
        partial(examples_table.replace, inputs.examples),
        *init_tasks
    )
    changes = refresh.refresh_examples(store, upload_dir)
    refreshed = examples_table.read().select(
        "hadm_id", "subject_id", F.size("tokens").alias("n_tokens"), "codes"
    )
    return (
        changes.select("hadm_id", "status")
        .join(refreshed, "hadm_id", "full")
        .fillna({"status": "unchanged"})
    )
