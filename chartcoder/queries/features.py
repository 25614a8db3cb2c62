"""Queries that build, apply, save and restore dictionaries and word vectors."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcoder.functions.arrays import count_unknown, l2_norm, vector_to_columns
from chartcoder.functions.text import tokenize
from chartcoder.models import embedding
from chartcoder.models.word2vec import learn_word_vectors
from chartcoder.operators import cohort, dictionaries
from chartcoder.operators.dictionaries import Dictionary
from chartcoder.operators.sequences import EXAMPLE_KEY
from chartcoder.plans.prepare import RawFiles, encode_corpus, prepare
from chartcoder.queries.inputs import Inputs
from chartcoder.session import run_concurrently, materialize
from chartcoder.sources.artifacts import (
    EMBEDDING,
    ENCODED_SPLITS,
    WORD_VECTORS,
    load_dictionaries,
    save_dictionaries,
)
from chartcoder.sources.store import TableStore


def _get_cohort_codes(inputs: Inputs) -> DataFrame:
    return cohort.get_admission_codes(
        inputs.codes, cohort.get_cohort_summaries(inputs.notes)
    )


def _union_dictionaries(vocabulary: Dictionary, labels: Dictionary) -> DataFrame:
    """Union both dictionaries into one table with ``dictionary``, ``entry`` and ``entry_index`` columns."""

    def to_common_schema(dictionary: Dictionary) -> DataFrame:
        table = dictionary.table.withColumnsRenamed(
            {dictionary.entry: "entry", dictionary.index: "entry_index"}
        )
        return table.withColumn("dictionary", F.lit(dictionary.entry))

    return to_common_schema(vocabulary).unionByName(
        to_common_schema(labels), allowMissingColumns=True
    )


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label dictionary from the codes of admissions that have a usable discharge summary."""
    return dictionaries.build_label_dictionary(
        _get_cohort_codes(Inputs(spark, data_dir))
    ).table


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary of words that occur at least three times in the labelled summaries."""
    return dictionaries.build_vocabulary(Inputs(spark, data_dir).examples).table


def embedding_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the embedding matrix for corpus words that have a saved vector, plus padding and unknown-token rows."""
    inputs = Inputs(spark, data_dir)
    words_with_vectors = dictionaries.get_frequent_words(inputs.examples).join(
        inputs.vocabulary.table.drop("token_id"), "word"
    )
    vocabulary = dictionaries.assign_word_ids(words_with_vectors)
    vectors = embedding.WordVectors(
        vocabulary.table, vocabulary.size, inputs.vectors.dimensions
    )
    matrix = TableStore.scratch(spark, "embedding").write(
        EMBEDDING, embedding.build_embedding_matrix(vectors)
    )
    norm = F.when(F.col("token_id") != vectors.unknown_id, l2_norm("vector"))
    return matrix.select(
        F.col("word").alias("entry"), "token_id", "vector", norm.alias("norm")
    )


def embedding_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedding matrix with one column per dimension, for tools that do not support array columns."""
    dimensions = Inputs(spark, data_dir).vectors.dimensions
    return embedding_matrix(spark, data_dir).select(
        "entry", "token_id", *vector_to_columns("vector", dimensions)
    )


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and write a skip-gram vector for each vocabulary word in the labelled summaries."""
    corpus = materialize(
        Inputs(spark, data_dir).examples.select(
            F.col("hadm_id").alias("example_id"), "tokens"
        )
    )
    vocabulary = dictionaries.build_vocabulary(corpus)
    vectors = learn_word_vectors(
        vocabulary.encode(corpus, EXAMPLE_KEY, "tokens", "token_ids"), vocabulary
    )
    return TableStore.scratch(spark, "word-vectors").write(
        WORD_VECTORS, vectors.table.select("word", "n", "vector")
    )


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each note's tokens as ids from the saved vocabulary, using -1 for out-of-vocabulary tokens."""
    inputs = Inputs(spark, data_dir)
    notes = inputs.distinct_notes.select("row_id", tokenize("text").alias("tokens"))
    encoded = inputs.vocabulary.encode(notes, ["row_id"], "tokens", "token_ids")
    return encoded.select(
        "row_id", "token_ids", count_unknown("token_ids").alias("n_unknown")
    )


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each admission's codes as ids from the saved label dictionary, using -1 for unknown codes."""
    inputs = Inputs(spark, data_dir)
    encoded = inputs.labels.encode(
        cohort.build_label_sets(inputs.codes),
        cohort.ADMISSION_KEY,
        "codes",
        "label_ids",
    )
    return encoded.select(
        *cohort.ADMISSION_KEY,
        "label_ids",
        count_unknown("label_ids").alias("n_unknown")
    )


def encode_with_train_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the splits encoded with dictionaries fitted on training data only, and count unknown tokens and codes."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.scratch(spark, "train-fitted")
    encode_corpus(store, inputs.notes, inputs.codes, fit_on_train=True)
    return store.read_splits(ENCODED_SPLITS).select(
        F.col("example_id").alias("hadm_id"),
        "split",
        F.size("token_ids").alias("n_tokens"),
        F.size("label_ids").alias("n_codes"),
        count_unknown("token_ids").alias("n_unknown_tokens"),
        count_unknown("label_ids").alias("n_unknown_codes"),
    )


def extend_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the corpus's new words and codes to the saved dictionaries and write the result.

    The id after the last saved word stays reserved, because saved sequences use it for unknown tokens.
    """
    inputs = Inputs(spark, data_dir)
    n_words, n_labels = inputs.dictionary_sizes
    words = dictionaries.get_frequent_words(inputs.examples)
    codes = _get_cohort_codes(inputs).select("code").distinct()
    extended = run_concurrently(
        spark,
        partial(dictionaries.extend_dictionary, inputs.vocabulary, words, n_words + 2),
        partial(dictionaries.extend_dictionary, inputs.labels, codes, n_labels),
    )
    index = F.col("entry_index")
    return _union_dictionaries(
        *save_dictionaries(TableStore.scratch(spark, "extended"), *extended)
    ).select(
        "dictionary",
        "entry",
        F.when(~F.col("is_new"), index).alias("old_index"),
        index.alias("new_index"),
    )


def save_and_restore_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the vocabulary, word vectors and label dictionary under one storage root, then load them back."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.scratch(spark, "features")
    save_dictionaries(store, inputs.vocabulary, inputs.labels)
    store.write(WORD_VECTORS, inputs.vocabulary.table.select("token_id", "vector"))
    vocabulary, labels = load_dictionaries(store)
    vocabulary_with_vectors = Dictionary.of_words(
        vocabulary.table.join(store.read(WORD_VECTORS), "token_id", "left")
    )
    return _union_dictionaries(vocabulary_with_vectors, labels).select(
        "dictionary", "entry", "entry_index", "vector"
    )


def prepare_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tables to CSV, run the full preparation pipeline on the files, and return the decoded examples."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.scratch(spark, "corpus")
    raw_files = RawFiles.under(store)
    raw_files.export(inputs.notes, inputs.diagnoses, inputs.procedures)
    prepare(store, raw_files)
    vocabulary, labels = load_dictionaries(store)
    with_words = vocabulary.decode(
        store.read_splits(ENCODED_SPLITS), EXAMPLE_KEY, "token_ids", "words"
    )
    return labels.decode(with_words, EXAMPLE_KEY, "label_ids", "codes").select(
        F.col("example_id").alias("hadm_id"),
        "subject_id",
        "split",
        "token_ids",
        "label_ids",
        F.array_join("words", " ").alias("known_text"),
        F.sort_array("codes").alias("codes"),
    )
