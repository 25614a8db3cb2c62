"""Profile notes by category to help size a run before it starts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcoder.functions.text import tokenize
from chartcoder.operators.dictionaries import Dictionary
from chartcoder.sources.tables import NOTE_KEY

LENGTH_PERCENTILES = (50, 75, 90, 99)

# 2^14 HyperLogLog registers give a standard error of 0.8%; percentiles have a rank error of at most 1/10,000.
_SKETCH_BITS = 14
_PERCENTILE_ACCURACY = 10_000


def vocabulary_coverage(notes: DataFrame, vocabulary: Dictionary) -> DataFrame:
    """Count the out-of-vocabulary tokens and distinct words in each category.

    Words are aggregated first, so the vocabulary is joined once per word rather than once per occurrence.
    """
    notes = notes.dropDuplicates(NOTE_KEY)
    tokens = notes.select(
        "category", F.posexplode_outer(tokenize("text")).alias("pos", "word")
    )
    word_counts = tokens.groupBy("category", "word").agg(
        F.count("word").alias("n"),
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n_notes_opened"),
    )
    is_unknown = F.col("word").isNotNull() & F.col("token_id").isNull()
    coverage = (
        word_counts.join(vocabulary.pairs, "word", "left")
        .groupBy("category")
        .agg(
            F.sum("n_notes_opened").alias("n_notes"),
            F.sum("n").alias("n_tokens"),
            F.sum(F.when(is_unknown, F.col("n")).otherwise(0)).alias("n_unknown"),
            F.count_if(is_unknown).alias("n_unknown_words"),
        )
    )
    return coverage.withColumn("unknown_share", F.try_divide("n_unknown", "n_tokens"))


def _approx_distinct(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_BITS))


def approx_corpus_counts(notes: DataFrame) -> DataFrame:
    """Count rows and estimate distinct patients, admissions and words per category. Only sketches are shuffled."""
    note_stats = notes.groupBy("category").agg(
        F.count("*").alias("n_rows"),
        _approx_distinct("subject_id").alias("n_patients"),
        _approx_distinct("hadm_id").alias("n_admissions"),
    )
    word_stats = (
        notes.select(
            F.col("category").alias("_category"),
            F.explode_outer(tokenize("text")).alias("word"),
        )
        .groupBy("_category")
        .agg(_approx_distinct("word").alias("n_words"))
    )
    return note_stats.join(
        word_stats, F.col("category").eqNullSafe(F.col("_category"))
    ).drop("_category")


def approx_length_quantiles(
    notes: DataFrame, percentiles: Sequence[int] = LENGTH_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of note length in tokens. Deduplicates after computing lengths to avoid shuffling text."""
    lengths = notes.select(
        *NOTE_KEY, "category", F.size(tokenize("text")).alias("length")
    ).distinct()
    category_stats = lengths.groupBy("category").agg(
        F.count("*").alias("n_notes"),
        F.percentile_approx(
            "length", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
        ).alias("lengths"),
    )
    exploded = category_stats.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct")
    )
    return exploded.select(
        "category", "pct", "n_notes", F.col("lengths")[F.col("place")].alias("n_tokens")
    )
