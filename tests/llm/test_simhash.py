"""Tests for SimHash fingerprints and Hamming search, checked against bit-by-bit and all-pairs references."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartcoder.llm.simhash import (
    simhash_fingerprint,
    hamming_classes,
    hamming_similarity,
)
from chartcoder.llm.texts import shingle_hashes, word_hashes
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    apply_random_edits,
    make_text_df,
    random_words,
)


def to_signed_int64(bits):
    return bits - 2**64 * (bits >> 63)


def reference_simhash(text):
    unigrams = word_hashes(pa.array([text], pa.string()))
    bit_sums = [0] * 64
    for terms, weight in ((unigrams, 1), (shingle_hashes(unigrams, 2), 2)):
        for term, count in Counter(terms.values.tolist()).items():
            for bit in range(64):
                bit_sums[bit] += (
                    weight * count.bit_length() * (1 if term >> bit & 1 else -1)
                )
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_sums[bit] > 0))


def test_fingerprints_match_reference_simhash(spark):
    rng = random.Random(1)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(" ".join(random_words(rng, size, "abc")) for size in (1, 2, 30, 500)),
            ]
            * 2
        )
    )
    result_df = make_text_df(spark, texts).select(
        "doc_id", simhash_fingerprint(F.col("text"))
    )
    assert_rows_equal(
        result_df, [(doc_id, reference_simhash(text)) for doc_id, text in texts.items()]
    )
    assert reference_simhash(None) == reference_simhash(" ") == 0


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(2)
    originals = [random_words(rng, 300) for _ in range(40)]
    rows = [
        (n, " ".join(words), " ".join(apply_random_edits(rng, words, n)))
        for words in originals
        for n in (0, 3, 60, 300)
    ]
    pairs_df = spark.createDataFrame(rows, "n_edits int, a string, b string")
    scored_df = pairs_df.select(
        "n_edits",
        hamming_similarity(
            simhash_fingerprint(F.col("a")), simhash_fingerprint(F.col("b"))
        ).alias("near"),
    )
    means = dict(scored_df.groupBy("n_edits").avg("near").collect())
    assert 1 == means[0] > means[3] > 0.9 > means[60] > 0.65 > means[300] > 0.45


@pytest.mark.parametrize(
    ("radius", "key_blocks", "cluster"), [(3, 3, "spark"), (6, 1, "nothing_fits")]
)
def test_hamming_search_matches_brute_force(
    spark, request, radius, key_blocks, cluster
):
    request.getfixturevalue(cluster)
    rng, fingerprints = random.Random(3), []
    for size in (150, 20, 5, 2, 2, 1, 1):
        centre = rng.getrandbits(64)
        bit_flips = (rng.sample(range(64), rng.randrange(6)) for _ in range(size))
        fingerprints += [centre ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    rng.shuffle(fingerprints)
    fingerprints_by_id = dict(enumerate(fingerprints, -20))
    rows = [
        (doc_id, to_signed_int64(bits), "clash")
        for doc_id, bits in fingerprints_by_id.items()
    ]
    edge_case_rows = [rows[0], (None, rows[1][1], None), (999, None, None)]
    fingerprints_df = spark.createDataFrame(
        rows + edge_case_rows, "doc_id long, fingerprint long, key string"
    )
    result_df = hamming_classes(
        fingerprints_df, radius=radius, key_blocks=key_blocks, slice_rows=16
    )
    assert_rows_equal(
        result_df,
        brute_force_clusters(
            fingerprints_by_id, lambda a, b: (a ^ b).bit_count() <= radius
        ),
    )


def test_empty_input_returns_no_clusters(spark):
    assert hamming_classes(
        make_text_df(spark, {}).withColumn(
            "fingerprint", simhash_fingerprint(F.col("text"))
        )
    ).isEmpty()
