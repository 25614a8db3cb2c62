"""Build one labelled example per admission from notes and code assignments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcoder.functions.codes import format_diagnosis_code, format_procedure_code
from chartcoder.functions.text import tokenize
from chartcoder.operators.joins import salted_join
from chartcoder.operators.ordering import first_per_key
from chartcoder.settings import SUMMARY_CATEGORY

# Notes are ordered by chart time (compared as strings, nulls first), then by id.
NOTE_ORDER_COLUMNS = ["charttime", "row_id"]
ADMISSION_KEY = ["subject_id", "hadm_id"]


def is_discharge_summary() -> Column:
    """Return a null-safe predicate that matches discharge summaries."""
    return F.col("category").eqNullSafe(SUMMARY_CATEGORY)


def filter_discharge_summaries(notes: DataFrame) -> DataFrame:
    """Return ``(row_id, hadm_id, text)`` for every discharge summary, including duplicates. Supports streaming."""
    return notes.filter(is_discharge_summary()).select("row_id", "hadm_id", "text")


def normalize_codes(diagnoses: DataFrame, procedures: DataFrame) -> DataFrame:
    """Union the assignments that have a code, adding their ``kind`` and dotted ``code``. Supports streaming."""
    raw_code = F.col("icd9_code")

    def add_code_columns(df: DataFrame, kind: str, code: Column) -> DataFrame:
        return df.filter(raw_code != "").withColumns(
            {"kind": F.lit(kind), "code": code}
        )

    return add_code_columns(
        diagnoses, "diagnosis", format_diagnosis_code(raw_code)
    ).unionByName(
        add_code_columns(procedures, "procedure", format_procedure_code(raw_code))
    )


def first_notes(notes: DataFrame) -> DataFrame:
    """Return each admission's earliest note of any category. Notes with a null ``hadm_id`` form one group."""
    return first_per_key(notes, ["hadm_id"], NOTE_ORDER_COLUMNS)


def get_cohort_summaries(
    notes: DataFrame, *columns: str, filter_first: bool = False
) -> DataFrame:
    """Return ``hadm_id`` and the given note columns for each admission whose first note is a discharge summary.

    With ``filter_first``, notes of other categories are ignored, so any admission with a summary is kept.
    """
    notes = notes.filter(F.col("hadm_id").isNotNull())
    if filter_first:
        notes = notes.filter(is_discharge_summary())
    # Other notes are only needed for ordering, so null out their content to keep it out of the shuffle.
    candidates = notes.select(
        "hadm_id",
        *NOTE_ORDER_COLUMNS,
        F.when(is_discharge_summary(), F.struct("hadm_id", *columns)).alias("note"),
    )
    first_summaries = first_notes(candidates).filter(F.col("note").isNotNull())
    return first_summaries.select("hadm_id", *(f"note.{name}" for name in columns))


def get_first_summaries(notes: DataFrame) -> DataFrame:
    """Return each admission's first discharge summary, flagging those preceded by a note of another category."""
    sort_key = F.struct(*NOTE_ORDER_COLUMNS, "subject_id")
    admissions = (
        notes.filter(F.col("hadm_id").isNotNull())
        .groupBy("hadm_id")
        .agg(
            F.min(sort_key).alias("note"),
            F.min(F.when(is_discharge_summary(), sort_key)).alias("summary"),
            F.count_distinct(F.when(is_discharge_summary(), F.col("row_id"))).alias(
                "n_summaries"
            ),
        )
    )
    return admissions.filter(F.col("n_summaries") > 0).select(
        "hadm_id",
        "summary.row_id",
        "summary.subject_id",
        "summary.charttime",
        "n_summaries",
        (F.col("note.row_id") != F.col("summary.row_id")).alias("lost_by_default"),
    )


def filter_codes_by_admission(codes: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return the code rows whose ``hadm_id`` is in ``admissions``, including duplicates."""
    return salted_join(codes, admissions.select("hadm_id"), "hadm_id", "left_semi")


def get_admission_codes(codes: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return the distinct ``(hadm_id, code)`` pairs of ``admissions``. Deduplicating first limits join skew."""
    return (
        codes.select("hadm_id", "code")
        .distinct()
        .join(admissions.select("hadm_id"), "hadm_id", "left_semi")
    )


def build_label_sets(codes: DataFrame) -> DataFrame:
    """Collect the sorted distinct ``codes`` per patient and admission. Array size is bounded by the code system."""
    return (
        codes.dropna(subset=ADMISSION_KEY)
        .groupBy(*ADMISSION_KEY)
        .agg(F.sort_array(F.collect_set("code")).alias("codes"))
    )


def join_summaries_with_labels(
    summaries: DataFrame, label_sets: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join summaries to their codes on patient and admission, and tokenize the text."""
    labelled = summaries.join(label_sets, ADMISSION_KEY, how)
    return labelled.select(
        "hadm_id", "subject_id", tokenize("text").alias("tokens"), "codes"
    )


def build_labelled_examples(
    notes: DataFrame, codes: DataFrame, filter_first: bool = False
) -> DataFrame:
    """Build the modelling table: ``(hadm_id, subject_id, tokens, codes)`` for each cohort summary with codes."""
    return join_summaries_with_labels(
        get_cohort_summaries(notes, "subject_id", "text", filter_first=filter_first),
        build_label_sets(codes),
    )


def cohort_funnel(
    notes: DataFrame, diagnoses: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Return one ``(stage, n)`` row with the count remaining after each preparation step."""
    codes = normalize_codes(diagnoses, procedures)
    admissions = notes.groupBy("hadm_id").agg(
        F.count("*").alias("n_notes"),
        F.bool_or(is_discharge_summary()).alias("has_summary"),
        F.min_by(is_discharge_summary(), F.struct(*NOTE_ORDER_COLUMNS)).alias(
            "is_kept"
        ),
    )
    has_admission_id = F.col("hadm_id").isNotNull()
    matched_codes = (
        codes.groupBy("hadm_id", "code")
        .count()
        .join(admissions.filter("is_kept"), "hadm_id", "left_semi")
    )

    def count_stages(df: DataFrame, **counts: Column) -> DataFrame:
        totals = df.agg(
            *(
                F.coalesce(count, F.lit(0)).alias(stage)
                for stage, count in counts.items()
            )
        )
        return totals.unpivot([], list(counts), "stage", "n")

    return (
        count_stages(
            admissions,
            note_rows=F.sum("n_notes"),
            admissions=F.count_if(has_admission_id),
            with_summary=F.count_if(has_admission_id & F.col("has_summary")),
            summary_first=F.count_if(has_admission_id & F.col("is_kept")),
        )
        .union(
            count_stages(
                diagnoses.unionByName(procedures),
                code_rows=F.count("*"),
                coded_rows=F.count_if(F.col("icd9_code") != ""),
            )
        )
        .union(
            count_stages(
                matched_codes,
                matched_rows=F.sum("count"),
                labels=F.count_distinct("code"),
            )
        )
        .union(
            count_stages(
                build_labelled_examples(notes, codes),
                examples=F.count("*"),
                tokens=F.sum(F.size("tokens")),
            )
        )
    )
