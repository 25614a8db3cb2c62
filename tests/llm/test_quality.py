"""Tests for the quality classifier on held-out documents. The low-quality texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartcoder.llm.quality import ClassifierSettings, fit_quality_model, score_quality
from chartcoder.llm.queries import quality_scores, read_table
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, make_text_df, random_words

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def corpus():
    """Corpus where even ids are normal text and odd ids are low quality (all caps or a single repeated word)."""
    rng, texts = random.Random(1), {}
    for doc_id in range(800):
        tokens = random_words(rng, rng.randint(10, 80))
        low_quality_tokens = (
            [token.upper() + "!!" for token in tokens]
            if doc_id % 4 == 1
            else tokens[:1] * len(tokens)
        )
        texts[doc_id] = " ".join(low_quality_tokens if doc_id % 2 else tokens)
    return texts


def test_sharded_training_on_capped_sample_is_independent_of_partitioning(
    spark, corpus
):
    docs_df = make_text_df(spark, corpus)
    labels_df = spark.createDataFrame(
        [(i, 1 - i % 2) for i in range(600)], LABELS_SCHEMA
    )
    settings = ClassifierSettings(max_examples=400, shard_examples=100, epochs=2)
    model = fit_quality_model(docs_df, labels_df, settings=settings)
    held_out_rows = score_quality(docs_df.filter("doc_id >= 600"), model).collect()
    assert (
        np.mean([(row.score > 0.5) == (row.doc_id % 2 == 0) for row in held_out_rows])
        > 0.97
    )
    retrained_model = fit_quality_model(
        docs_df.repartition(3), labels_df, settings=settings
    )
    np.testing.assert_array_equal(retrained_model.flat(), model.flat())


def test_handles_edge_case_texts_and_labels(spark):
    docs_df = make_text_df(spark, dict(enumerate(EDGE_CASE_TEXTS))).withColumns(
        {"score": F.lit("old"), "label": F.lit(5)}
    )
    labels = [
        *((i, int(i < 3)) for i in range(len(EDGE_CASE_TEXTS))),
        (0, None),
        (1, 1),
        (2, 7),
        (None, 1),
        (99, 0),
    ]
    model = fit_quality_model(
        docs_df.union(docs_df), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scores = [
        row.score for row in score_quality(docs_df, model).orderBy("doc_id").collect()
    ]
    assert scores[0] == scores[1] > 0.5 > max(scores[3:]) and min(scores) >= 0


def test_scores_are_one_half_without_training_data(spark):
    model = fit_quality_model(
        make_text_df(spark, {}), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert_rows_equal(
        score_quality(make_text_df(spark, {1: "words", 2: None}), model),
        [(1, "words", 0.5), (2, None, 0.5)],
    )
    assert score_quality(make_text_df(spark, {}), model).isEmpty()


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    held_out_df = quality_scores(spark, sample_dir).filter("held_out")
    labelled_rows = held_out_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in labelled_rows
                    if row.quality == label
                ]
            )
            >= 0.9
        )
