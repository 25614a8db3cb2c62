"""Streaming jobs that incrementally update the corpus from notes and code assignments."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcoder.functions.text import tokenize
from chartcoder.models.coding import CodingModel
from chartcoder.operators import cohort
from chartcoder.operators.dictionaries import Dictionary, count_words
from chartcoder.settings import MIN_WORD_COUNT, TOP_K
from chartcoder.sources.keyed_table import DELETED_COLUMN, KeyedTable
from chartcoder.sources.store import TableStore
from chartcoder.sources.tables import NOTE_KEY
from chartcoder.streaming.job import StreamJob, deduplicate_stream, merge_batch


def _deduplicate_summaries(notes: DataFrame) -> DataFrame:
    return deduplicate_stream(cohort.filter_discharge_summaries(notes), NOTE_KEY)


def first_notes_job(store: TableStore, notes: DataFrame) -> StreamJob:
    """Track the earliest note per admission, including late arrivals. Note text is not kept in streaming state."""
    metadata_df = notes.select(
        "hadm_id", "row_id", "subject_id", "charttime", "category"
    ).dropna(subset="hadm_id")
    updates_df = cohort.first_notes(metadata_df).withColumn(
        "is_summary", cohort.is_discharge_summary()
    )
    return StreamJob.upserting(store, updates_df, "first_notes", ["hadm_id"])


def label_sets_job(
    store: TableStore, diagnoses: DataFrame, procedures: DataFrame
) -> StreamJob:
    """Maintain the set of codes for each patient and admission."""
    updates_df = cohort.build_label_sets(
        cohort.normalize_codes(diagnoses, procedures)
    ).withColumn("n_codes", F.size("codes"))
    return StreamJob.upserting(store, updates_df, "label_sets", cohort.ADMISSION_KEY)


def labelled_examples_job(
    store: TableStore, notes: DataFrame, diagnoses: DataFrame, procedures: DataFrame
) -> StreamJob:
    """Maintain each admission's labelled example (note and codes), regardless of arrival order.

    A late note can retract an example, which a stream-stream join cannot express. Instead, a single aggregation
    tracks both join inputs: the first note per admission, and the code set per admission and patient. Each
    micro-batch upserts the changed inputs into a staging table and recomputes the affected admissions' examples.
    """
    keys = ["hadm_id", "is_note", "patient"]
    staging_table = KeyedTable(
        store.child("ingredients"), keys, lookup_keys=["hadm_id"]
    )
    examples_table = KeyedTable(store.child("examples"), ["hadm_id"])

    summary_token_count = F.when(
        cohort.is_discharge_summary(), F.size(tokenize("text"))
    ).alias("n_tokens")
    notes_df = notes.filter(F.col("hadm_id").isNotNull()).select(
        "hadm_id",
        F.lit(True).alias("is_note"),
        F.lit(0).cast("long").alias("patient"),
        F.struct(*cohort.NOTE_ORDER_COLUMNS, "subject_id", summary_token_count).alias(
            "note"
        ),
    )
    codes_df = (
        cohort.normalize_codes(diagnoses, procedures)
        .dropna(subset=cohort.ADMISSION_KEY)
        .select(
            "hadm_id",
            F.lit(False).alias("is_note"),
            F.col("subject_id").alias("patient"),
            "code",
        )
    )
    updates_df = (
        notes_df.unionByName(codes_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.min("note").alias("note"),
            F.sort_array(F.collect_set("code")).alias("codes"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = staging_table.read_matching(
            merge_batch(staging_table, batch_df, batch_id)
        )
        first_notes_df = staged_df.filter("is_note").select(
            "hadm_id", "note.subject_id", "note.row_id", "note.n_tokens"
        )
        label_sets_df = staged_df.filter(~F.col("is_note")).select(
            "hadm_id", F.col("patient").alias("subject_id"), "codes"
        )
        examples_df = first_notes_df.join(
            label_sets_df, ["hadm_id", "subject_id"], "left"
        )
        examples_table.merge(
            examples_df.withColumn(
                DELETED_COLUMN, F.col("n_tokens").isNull() | F.col("codes").isNull()
            ),
            batch_id,
        )

    return StreamJob(store, updates_df, process_batch, examples_table.read)


def vocabulary_job(
    store: TableStore,
    notes: DataFrame,
    known: Dictionary,
    min_count: int = MIN_WORD_COUNT,
) -> StreamJob:
    """Count words in deduplicated discharge summaries. The result flags frequent words missing from ``known``."""
    counts_df = count_words(
        _deduplicate_summaries(notes).select(tokenize("text").alias("tokens"))
    )
    word_count_job = StreamJob.upserting(store, counts_df, "word_counts", ["word"])

    def read_result() -> DataFrame:
        joined_df = (
            word_count_job.result()
            .filter(F.col("n") >= min_count)
            .join(known.pairs, "word", "left")
        )
        return joined_df.select(
            "word", "n", F.col(known.index).isNull().alias("is_new")
        )

    return replace(word_count_job, result=read_result)


def code_suggestions_job(
    store: TableStore, notes: DataFrame, coder: CodingModel, k: int = TOP_K
) -> StreamJob:
    """Suggest codes for each discharge summary, deduplicating first so each summary is scored once."""
    suggestions_table = KeyedTable(store.child("suggestions"), ["row_id", "rank"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(suggestions_table, coder.suggest(batch_df, k), batch_id)

    return StreamJob(
        store, _deduplicate_summaries(notes), process_batch, suggestions_table.read
    )
