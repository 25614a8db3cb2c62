"""Queries that profile the notes and code tables and build the modelling table from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcoder.functions.draws import draw_split
from chartcoder.functions.text import drop_numeric, extract_words
from chartcoder.operators import cohort, diagnostics, profiles
from chartcoder.operators.ordering import add_global_row_number
from chartcoder.queries.inputs import Inputs
from chartcoder.session import ensure_parallelism
from chartcoder.sources.views import run_sql

CODE_USAGE_STATEMENT = """
    SELECT kind, code, count(*) AS n_rows,
           count(DISTINCT hadm_id) AS n_admissions, count(DISTINCT subject_id) AS n_patients
    FROM (SELECT * FROM {diagnoses} UNION ALL SELECT * FROM {procedures})
    GROUP BY kind, code
"""


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all diagnoses and procedures that have a code, with the decimal point inserted."""
    return Inputs(spark, data_dir).codes.select(
        "kind", "row_id", "subject_id", "hadm_id", "icd9_code", "code"
    )


def sql_over_code_tables(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    diagnoses: str = "diagnoses",
    procedures: str = "procedures",
) -> DataFrame:
    """Run SQL on the normalized code tables under the given view names. Defaults to usage counts per code."""
    codes = Inputs(spark, data_dir).codes
    views = {
        diagnoses: codes.filter("kind = 'diagnosis'"),
        procedures: codes.filter("kind = 'procedure'"),
    }
    return run_sql(
        spark,
        statement
        or CODE_USAGE_STATEMENT.format(diagnoses=diagnoses, procedures=procedures),
        views,
    )


def sort_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the notes in CSV export order: by admission id as a string, then by chart time and row id."""
    notes = Inputs(spark, data_dir).notes.select(
        "row_id", "hadm_id", "charttime", "category"
    )
    sort_keys = [F.col("hadm_id").cast("string"), *cohort.NOTE_ORDER_COLUMNS]
    return add_global_row_number(notes, sort_keys, "pos").select("pos", *notes.columns)


def first_note_per_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest note for each admission, regardless of category."""
    notes = Inputs(spark, data_dir).notes
    return cohort.first_notes(
        notes.select("hadm_id", "row_id", "subject_id", "charttime", "category", "text")
    )


def first_discharge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's first discharge summary, flagged if selecting the first note overall would drop it."""
    return cohort.get_first_summaries(Inputs(spark, data_dir).notes)


def tokenize_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each note and count the purely numeric words that were dropped."""
    note_words = Inputs(spark, data_dir).distinct_notes.select(
        "row_id", extract_words("text").alias("words")
    )
    return note_words.withColumn("tokens", drop_numeric("words")).select(
        "row_id",
        "tokens",
        F.size("tokens").alias("n_tokens"),
        (F.size("words") - F.size("tokens")).alias("n_numeric"),
    )


def codes_with_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code assignments for admissions whose first note is a discharge summary."""
    inputs = Inputs(spark, data_dir)
    columns = ["kind", "row_id", "subject_id", "hadm_id", "code"]
    return cohort.filter_codes_by_admission(
        inputs.codes.select(*columns), cohort.get_cohort_summaries(inputs.notes)
    ).select(*columns)


def admission_label_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct codes for each patient and admission."""
    return cohort.build_label_sets(Inputs(spark, data_dir).codes).withColumn(
        "n_codes", F.size("codes")
    )


def labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modelling table: each admission's discharge summary tokens joined with its codes."""
    return Inputs(spark, data_dir).examples.select(
        "hadm_id",
        "subject_id",
        "tokens",
        F.size("tokens").alias("n_tokens"),
        "codes",
        F.size("codes").alias("n_codes"),
    )


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each example to a split: 80% train, 10% test and 10% validation."""
    return (
        labelled_examples(spark, data_dir)
        .drop("tokens", "codes")
        .withColumn("split", draw_split(F.col("hadm_id")))
    )


def patient_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the examples in each split whose patient also appears in the training split."""
    inputs = Inputs(spark, data_dir)
    coded_admissions = inputs.codes.select(*cohort.ADMISSION_KEY).distinct()
    examples = cohort.get_cohort_summaries(inputs.notes, "subject_id").join(
        coded_admissions, cohort.ADMISSION_KEY
    )
    return diagnostics.patient_overlap(
        examples.withColumn("split", draw_split(F.col("hadm_id")))
    )


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts after each preparation step, showing where notes, admissions and codes are dropped."""
    inputs = Inputs(spark, data_dir)
    return cohort.cohort_funnel(inputs.notes, inputs.diagnoses, inputs.procedures)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved vocabulary's token coverage per note category."""
    inputs = Inputs(spark, data_dir)
    return profiles.vocabulary_coverage(inputs.notes, inputs.vocabulary)


def approx_corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of patients, admissions and words per note category."""
    return profiles.approx_corpus_counts(
        ensure_parallelism(Inputs(spark, data_dir).notes)
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate note length percentiles per category, to help choose the models' sequence length."""
    return profiles.approx_length_quantiles(
        ensure_parallelism(Inputs(spark, data_dir).notes)
    )
