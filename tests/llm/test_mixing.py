"""Tests for data mixing: cube method invariants and mixes with hand-computed targets."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartcoder.llm.mixing import (
    apply_mix,
    build_cyclic_weights,
    run_flight_phase,
    run_landing_phase,
    plan_mix,
)
from tests.compare import assert_rows_equal

SCHEMA = "doc_id long, text string, source string"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(1)
    sizes = np.r_[rng.integers(0, 900, 25), [7] * 5]
    probabilities = rng.random(30)
    samples = np.array(
        [run_flight_phase(probabilities, sizes, rng, 2) for _ in range(1500)]
    )
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2
    np.testing.assert_allclose(samples.sum(axis=1), probabilities.sum())
    np.testing.assert_allclose(samples @ sizes, probabilities @ sizes)
    np.testing.assert_allclose(samples.mean(axis=0), probabilities, atol=0.05)


def test_landing_phase_picks_closest_rounding():
    rounded = run_landing_phase(
        np.array([1, 0.5, 0.5, 0.5, 0.5, 0]),
        np.array([9, 100, 60, 41, 2, 9]),
        np.random.default_rng(1),
    )
    assert rounded.tolist() in ([1, 1, 0, 0, 1, 0], [1, 0, 1, 1, 0, 0])


def test_skewed_source_is_balanced_across_levels_regardless_of_cluster_config(
    spark, request
):
    rng = random.Random(2)
    rows = [
        (i, "w " * int(rng.lognormvariate(3, 1.2)), "hot" if i % 4 else "cold")
        for i in range(3000)
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    weights_df = spark.createDataFrame(
        [("hot", 1.0), ("cold", 0.6), ("absent", 5.0)], "source string, weight double"
    )
    plan_rows = plan_mix(docs_df, weights_df, block_documents=128).collect()
    for is_hot, share in ((True, 1 / 1.6), (False, 0.6 / 1.6)):
        source_rows = [row for row in plan_rows if bool(row.doc_id % 4) == is_hot]
        target = source_rows[0].target
        rate = source_rows[0].target / source_rows[0].source_size
        assert target == pytest.approx(share * sum(row.size for row in plan_rows))
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            target, abs=10
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=3
        )
        assert {row.copies for row in source_rows} == {int(rate), int(rate) + 1}
    request.getfixturevalue("nothing_fits")
    assert_rows_equal(
        plan_mix(docs_df.repartition(3), weights_df, block_documents=128), plan_rows
    )


def test_redistributes_excess_from_capped_sources_with_edge_case_rows(spark):
    # Of the 150-word budget, "B" is capped at 20 and the null source at 40, "b" is empty, and "a" supplies the other 90.
    rows = [
        (1, "w " * 10, "B"),
        (2, "w\xa0w\t" * 20, None),
        (3, None, "b"),
        (4, "", "b"),
    ]
    rows += [(10 + i, "w\n" * 10, "a") for i in range(7)] + [
        rows[0],
        (None, "lost", "a"),
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: F.lit(0) for name in ("id", "size", "copies")}
    )
    weights_df = build_cyclic_weights(docs_df, (3, 1, 2))
    assert_rows_equal(weights_df, [("B", 3.0), ("a", 1.0), ("b", 2.0), (None, 3.0)])
    plan_df = plan_mix(docs_df, weights_df, budget=1.5)
    expected = [
        (1, 10, 10, 20.0, 2),
        (2, 20, 20, 40.0, 2),
        (3, 0, 0, 0.0, 0),
        (4, 0, 0, 0.0, 0),
    ]
    assert_rows_equal(plan_df.filter("doc_id < 10"), expected)
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.source for row in mixed_df.collect()) == {
        "B": 2,
        None: 2,
        "a": 9,
    }


def test_empty_input_returns_empty_mix(spark):
    docs_df = spark.createDataFrame([], SCHEMA)
    assert apply_mix(
        docs_df, plan_mix(docs_df, build_cyclic_weights(docs_df, (1,)))
    ).isEmpty()
