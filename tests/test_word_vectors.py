from collections import Counter

import numpy as np
import pytest
from chartcoder.operators.dictionaries import build_vocabulary
from chartcoder.queries import cohort_sql, features
from chartcoder.session import BROADCAST_LIMIT_KEY
from tests.compare import run_duckdb


def train_and_check_vectors(spark, data_dir):
    """Train vectors, assert they cover exactly the frequent words, and return (documents, word counts, vectors)."""
    documents = run_duckdb(cohort_sql.LABELLED_EXAMPLES, data_dir)["tokens"].to_pylist()
    word_counts = Counter(word for tokens in documents for word in tokens)
    rows = features.train_word_vectors(spark, data_dir).toArrow().to_pylist()
    assert sorted((row["word"], row["n"]) for row in rows) == sorted(
        item for item in word_counts.items() if item[1] >= 3
    )
    vectors = {row["word"]: np.array(row["vector"]) for row in rows}
    assert all(
        vector.shape == (100,) and np.isfinite(vector).all() and vector.any()
        for vector in vectors.values()
    )
    return documents, word_counts, vectors


@pytest.mark.parametrize("words_that_fit", [100_000, 2000])
def test_cooccurring_words_have_similar_vectors(
    spark, large_dir, settings_for_test, words_that_fit
):
    settings_for_test(BROADCAST_LIMIT_KEY, 400 * words_that_fit)
    documents, word_counts, vectors = train_and_check_vectors(spark, large_dir)
    mean = np.mean(list(vectors.values()), axis=0)
    n_tokens = word_counts.total()
    unit_vectors = {
        word: (vector - mean) / np.linalg.norm(vector - mean)
        for word, vector in vectors.items()
    }
    bigram_counts = Counter(
        pair for tokens in documents for pair in zip(tokens, tokens[1:])
    )
    collocations = [
        (a, b)
        for (a, b), n in bigram_counts.items()
        if a != b and n >= max(5, 10 * word_counts[a] * word_counts[b] / n_tokens)
    ]
    baseline_similarity = np.sum(np.mean(list(unit_vectors.values()), axis=0) ** 2)
    top_words = dict(word_counts.most_common(2000))
    assert (
        np.mean([unit_vectors[a] @ unit_vectors[b] for a, b in collocations])
        > baseline_similarity + 0.2
    )
    assert (
        np.mean(
            [
                unit_vectors[a] @ unit_vectors[b]
                for a, b in collocations
                if a not in top_words or b not in top_words
            ]
        )
        > baseline_similarity + 0.1
    )


@pytest.mark.parametrize("cluster", ["spark", "nothing_fits"])
def test_tiny_corpus_produces_valid_vectors(spark, awkward_dir, request, cluster):
    request.getfixturevalue(cluster)
    assert len(train_and_check_vectors(spark, awkward_dir)[2]) == 4


def test_empty_corpus_produces_no_vectors(spark, empty_dir):
    assert not train_and_check_vectors(spark, empty_dir)[2]
