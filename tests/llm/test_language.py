"""Tests for language identification, using an unhashed naive Bayes reference and held-out documents."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartcoder.llm.language import fit_language_model, identify_languages
from chartcoder.llm.queries import document_languages, read_table
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, make_text_df, random_words

SCHEMA = "text string, lang string"


def char_ngrams(text):
    normalised = re.sub(r"[^a-z\x80-\U0010ffff]+", " ", f" {text.lower()} ")
    return [
        normalised[start : start + n]
        for n in range(1, 5)
        for start in range(len(normalised) - n + 1)
    ]


def test_posteriors_match_reference_naive_bayes(spark):
    training_rows = [
        ("Abba, ab!", "one"),
        ("bab a", "one"),
        ("cé 7 cab", "two"),
        (None, "three"),
        ("zzz", None),
    ]
    model = fit_language_model(spark.createDataFrame(training_rows, SCHEMA), bits=20)
    texts = ["ab", "B cab", "éa", "zzz"]
    ngram_counts = [
        Counter(char_ngrams("Abba, ab!") + char_ngrams("bab a")),
        Counter(char_ngrams("cé 7 cab")),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        log_likelihoods = [
            sum(
                np.log(0.99 * counts[ngram] / counts.total() + 0.01 / 2**20)
                for ngram in char_ngrams(text)
            )
            for counts in ngram_counts
        ]
        scores = np.exp(np.array(log_likelihoods) / 4) * [2, 1]
        expected.append(
            (doc_id, text, ["one", "two"][scores.argmax()], scores.max() / scores.sum())
        )
    assert_rows_equal(
        identify_languages(make_text_df(spark, dict(enumerate(texts))), model),
        expected,
        1e-5,
    )


def test_handles_edge_case_texts_ties_and_column_name_collisions(spark):
    shared_text = " ".join(random_words(random.Random(1), 50))
    model = fit_language_model(
        spark.createDataFrame([(shared_text, "b"), (shared_text, "a")], SCHEMA)
    )
    docs_df = make_text_df(spark, dict(enumerate(EDGE_CASE_TEXTS))).withColumn(
        "score", F.lit("old")
    )
    result_df = identify_languages(docs_df.union(docs_df), model).select(
        "doc_id", "lang_pred", "score"
    )
    expected = [
        (i, *(("und", 0.0) if i in (0, 1, 2, 4) else ("a", 0.5)))
        for i in range(len(EDGE_CASE_TEXTS))
    ]
    assert_rows_equal(result_df, expected * 2)


def test_language_is_undetermined_without_training_data(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    assert_rows_equal(
        identify_languages(make_text_df(spark, {1: "words"}), model),
        [(1, "words", "und", 0.0)],
    )


def test_rejects_model_exceeding_broadcast_limit(spark, nothing_fits):
    with pytest.raises(ValueError, match="broadcast limit"):
        fit_language_model(spark.createDataFrame([("a", "one")], SCHEMA))


def test_accuracy_on_held_out_documents(spark, sample_dir):
    held_out_df = document_languages(spark, sample_dir).filter("held_out")
    labelled_rows = held_out_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert (
        len(labelled_rows) > 200
        and np.mean([row.lang == row.lang_pred for row in labelled_rows]) > 0.97
    )
