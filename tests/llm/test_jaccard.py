"""Tests for the Chosen Path similarity join, checked against a brute-force all-pairs comparison."""

import random

import pytest
from pyspark.sql import functions as F

from chartcoder.llm import jaccard
from chartcoder.llm.jaccard import (
    SimilarityJoinSettings,
    drop_near_duplicates,
    jaccard_classes,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    apply_random_edits,
    shingle_set,
    make_text_df,
    random_words,
)


def expected_clusters(texts, threshold=0.8):
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    return brute_force_clusters(
        shingle_sets, lambda a, b: len(a & b) / len(a | b) >= threshold
    )


@pytest.fixture(scope="module")
def texts():
    """Corpus of near duplicates, texts sharing only a header, a chain of overlaps, exact duplicates and edge cases."""
    rng = random.Random(1)
    original = random_words(rng, 120)
    header = random_words(rng, 40)
    chain = random_words(rng, 400)
    word_lists = [
        apply_random_edits(rng, original, rng.randrange(5)) for _ in range(120)
    ]
    word_lists += [header + random_words(rng, 25) for _ in range(120)]
    word_lists += [[*words, "more"] for words in word_lists[-10:]]
    word_lists += [chain[start : start + 100] for start in range(0, 300, 8)]
    all_texts = [
        *map(" ".join, word_lists),
        *["Two  words", "two WORDS"] * 40,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(all_texts)
    return dict(enumerate(all_texts, -5))


def test_clusters_and_link_counts_match_brute_force(spark, texts):
    assert_rows_equal(
        jaccard_classes(make_text_df(spark, texts)), expected_clusters(texts)
    )


def test_result_is_unchanged_by_deep_splits_small_blocks_and_shuffle_joins(
    spark, texts, nothing_fits
):
    settings = SimilarityJoinSettings(bucket_sets=16, block_words=2000, recall=0.99999)
    assert_rows_equal(
        jaccard_classes(make_text_df(spark, texts).repartition(5), settings=settings),
        expected_clusters(texts),
    )


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(3)
    input_row_counts = []
    original_map_tiles = jaccard.map_tiles
    original = random_words(rng, 200)
    near_duplicates = {
        doc_id: " ".join(apply_random_edits(rng, original, 1)) for doc_id in range(3000)
    }
    near_duplicates |= {doc_id: near_duplicates[7] for doc_id in range(3000, 3010)}

    def map_tiles_spy(df, *args, **kwargs):
        input_row_counts.append(df.count())
        return original_map_tiles(df, *args, **kwargs)

    monkeypatch.setattr(jaccard, "map_tiles", map_tiles_spy)
    assert_rows_equal(
        jaccard_classes(make_text_df(spark, near_duplicates)),
        [(doc_id, 0, len(near_duplicates) - 1) for doc_id in near_duplicates],
    )
    assert input_row_counts == [0, 0]


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_meets_recall_at_threshold_and_excludes_pairs_below_it(spark, threshold):
    rng = random.Random(2)
    texts = {}
    n_shared = round(100 * threshold) + 4
    for pair_id in range(600):
        words = random_words(rng, 104)
        texts |= {
            2 * pair_id: " ".join(words),
            2 * pair_id + 1: " ".join(words[: n_shared - (pair_id >= 500)]),
        }
    linked_df = jaccard_classes(
        make_text_df(spark, texts), settings=SimilarityJoinSettings(threshold)
    ).filter("n_links > 0")
    ids = [row.doc_id for row in linked_df.collect()]
    assert len(ids) >= 990 and max(ids) < 1000


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "c"),
        (None, "d"),
        (4, None),
        (5, ""),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").select(
        F.lit("x").alias("class_id"), "*"
    )
    deduplicated_df = drop_near_duplicates(docs_df.withColumn("id", F.lit(7)))
    assert_rows_equal(
        deduplicated_df, [("x", 1, "a b", 7), ("x", 2, "c", 7), ("x", 4, None, 7)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_classes(make_text_df(spark, {})).isEmpty()


def test_higher_recall_requires_more_runs():
    assert (
        SimilarityJoinSettings(threshold=1).runs
        == 1
        < SimilarityJoinSettings(recall=0.9).runs
        < SimilarityJoinSettings(recall=0.999).runs
    )
