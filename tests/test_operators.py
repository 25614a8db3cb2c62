"""Test operators against hand-computed cases and brute-force reference implementations."""

import math
import random
from collections import Counter
from functools import reduce
from itertools import accumulate, batched, chain

import numpy as np
import pytest
from pyspark.sql import functions as F
from chartcoder.functions.scores import score_bin
from chartcoder.functions.text import drop_numeric, tokenize, extract_words
from chartcoder.operators import auc, metrics
from chartcoder.operators.joins import salted_join
from chartcoder.operators.ordering import add_global_row_number, add_running_totals
from chartcoder.queries import cohort, metrics_sql, reports, reports_sql
from chartcoder.queries.metrics import approx_micro_auc
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows_equal, run_duckdb

SCORES_SCHEMA = "model string, logits array<double>, true_labels array<int>"


@pytest.fixture
def many_partitions(settings_for_test):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate a large table."""
    settings_for_test("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings_for_test("spark.sql.autoBroadcastJoinThreshold", -1)


def make_scores_df(spark, z, y):
    rows = [
        ("m", logits.tolist(), np.flatnonzero(targets).tolist())
        for logits, targets in zip(z, y)
    ]
    return spark.createDataFrame(rows, SCORES_SCHEMA)


def test_labelled_examples_match_hand_computed_rows(spark, awkward_dir):
    examples_df = cohort.labelled_examples(spark, awkward_dir).filter(
        "hadm_id BETWEEN 0 AND 999"
    )
    assert_rows_equal(
        examples_df.select("hadm_id", "tokens", "codes"),
        [
            (
                100,
                ["chest", "pain", "bp", "given", "asa", "81mg"],
                ["00.40", "40.19", "401.9", "E879.1"],
            ),
            (
                300,
                ["caf", "pain", "pain", "x_y", "310k", "i", "la", "1_000"],
                ["042.", "96.6", "V30.00"],
            ),
            (500, [], ["E879."]),
        ],
    )


def test_tokenize_matches_reference_across_unicode(spark):
    # Synthetic text with each character of Unicode planes 0 and 1 inside a word, next to a digit and on its own.
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "".join(f"a{c}1 7{c} {c} " for c in chunk) for chunk in batched(characters, 999)
    ]
    texts += [None, "", "9" * 300_000, "9" * 300_000 + "x"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    expected = [(index, brute_force.tokenize(text)) for index, text in enumerate(texts)]
    assert_rows_equal(df.select("id", tokenize("text")), expected)
    assert_rows_equal(df.select("id", drop_numeric(extract_words("text"))), expected)


@pytest.mark.usefixtures("many_partitions")
def test_global_row_number_spans_partitions_with_many_duplicates(spark):
    rng = random.Random(1)
    values = [rng.choice([500, None, rng.randrange(1000)]) for _ in range(3000)]
    df = spark.createDataFrame([(value,) for value in values], "value int")
    numbered_df = add_global_row_number(df, ["value"], "pos", start=7)
    sorted_values = sorted(values, key=lambda value: -1 if value is None else value)
    assert_rows_equal(numbered_df.select("pos", "value"), enumerate(sorted_values, 7))


@pytest.mark.usefixtures("many_partitions")
def test_running_totals_accumulate_across_bins(spark):
    steps = sorted(random.Random(1).sample(range(-500, 500), 300))
    df = spark.createDataFrame(
        [(key, step) for key in ("a", None) for step in steps], "key string, step int"
    )
    totals_df = add_running_totals(
        df, ["key"], ["step"], F.floor(F.col("step") / 16), {"total": F.abs("step")}
    )
    expected = list(zip(steps, accumulate(map(abs, steps))))
    assert_rows_equal(
        totals_df, [(key, *pair) for key in ("a", None) for pair in expected]
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(6000).selectExpr(
        "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN 1 WHEN 2 THEN id ELSE 4 END AS key"
    )
    lookup_df = spark.range(0, 6000, 4).selectExpr("id AS key", "-id AS value")
    assert_rows_equal(
        salted_join(df, lookup_df, "key", how, rows_per_salt=100),
        df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.usefixtures("many_partitions")
def test_salted_join_spreads_hot_key_across_partitions(spark):
    key = F.struct(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("id"),
        F.lit("m").alias("model"),
    )
    df = spark.range(20_000).withColumn("key", key)
    joined_df = salted_join(df, df.select("key").distinct(), "key", rows_per_salt=100)
    partition_sizes = Counter(
        partition_id
        for partition_id, in joined_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 20_000 and max(partition_sizes.values()) < 4000


def test_score_bins_are_monotonic(spark):
    magnitudes = [
        5e-324,
        1e-300,
        1e-45,
        *np.geomspace(1e-3, 1e3, 5000).tolist(),
        1e38,
        1.7e308,
    ]
    logits = sorted([-0.0, 0.0, *magnitudes, *(-value for value in magnitudes)])
    df = spark.createDataFrame([(logit,) for logit in logits], "logit double")
    binned_df = df.select(
        "logit", score_bin(F.col("logit"), 32), score_bin(F.col("logit"))
    )
    _, coarse_bins, fine_bins = map(list, zip(*sorted(binned_df.collect())))
    assert fine_bins == sorted(fine_bins) and len(set(fine_bins)) == len(logits) - 1
    assert (
        coarse_bins == sorted(coarse_bins) and max(Counter(coarse_bins).values()) <= 12
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "reshape",
    [
        lambda z: z,
        np.rint,
        lambda z: 5 + z * 1e-6,
        lambda z: z * 1e-20,
        lambda z: np.where(z > 2, z * 1e30, z),
    ],
    ids=["smooth", "tied", "crowded", "tiny", "huge"],
)
def test_auc_matches_pairwise_reference(spark, reshape):
    rng = np.random.default_rng(3)
    y = rng.random((150, 40)) < 0.1
    z = reshape(rng.normal(size=y.shape) + y)
    scores_df = make_scores_df(spark, z, y)
    counts = ("m", y.sum(), (~y).sum())
    exact_auc = brute_force.auc(z.ravel(), y.ravel())
    assert_rows_equal(auc.micro_auc(scores_df, ["model"]), [(*counts, exact_auc)])
    assert_rows_equal(
        auc.approx_micro_auc(scores_df, ["model"]),
        [(*counts, exact_auc)],
        auc.AUC_TOLERANCE,
    )
    assert_rows_equal(
        auc.mean_example_auc(scores_df, ["model"]).select("auc"),
        [(brute_force.example_auc(z, y),)],
    )


@pytest.mark.parametrize("precision", ["float", "double"])
def test_bins_spanning_multiple_arrow_batches_are_merged_exactly(
    spark, settings_for_test, precision
):
    settings_for_test("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rng = np.random.default_rng(8)
    y = rng.random((90, 3)) < 0.4
    z = np.rint(8 * (rng.normal(size=y.shape) + y)) / 8
    scores_df = make_scores_df(spark, z, y).withColumn(
        "logits", F.col("logits").cast(f"array<{precision}>")
    )
    label_auc_df = auc.label_auc(scores_df, ["model"]).select("label_index", "auc")
    assert_rows_equal(label_auc_df, enumerate(map(brute_force.auc, z.T, y.T)))

    def find_best_cutoff(logits, targets):
        return max(
            (
                2
                * (targets & (logits >= cutoff)).sum()
                / (targets.sum() + (logits >= cutoff).sum()),
                cutoff,
            )
            for cutoff in logits
        )

    cutoffs_df = metrics.find_best_cutoffs(scores_df, ["model"]).select(
        "label_index", "f1", "cut_logit"
    )
    assert_rows_equal(
        cutoffs_df,
        [(label, *find_best_cutoff(z[:, label], y[:, label])) for label in range(3)],
    )


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_approximate_auc_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [
        tuple(row.values())
        for row in run_duckdb(metrics_sql.MICRO_AUC, data_dir).to_pylist()
    ]
    assert_rows_equal(approx_micro_auc(spark, data_dir), expected, auc.AUC_TOLERANCE)


@pytest.mark.usefixtures("many_partitions")
def test_confusion_matrix_is_complete_across_tiles(spark):
    pairs = np.random.default_rng(6).choice([0, 1, 4, 5, 9, 17], (25, 2)).tolist()
    counts = Counter(map(tuple, pairs))
    classes = set(chain(*pairs))
    predicted_counts = Counter(label for _, label in pairs)
    y, z = np.eye(20)[np.transpose(pairs)]
    expected = [
        ("m", t, p, counts[t, p], counts[t, p] / (predicted_counts[p] or 1))
        for t in classes
        for p in classes
    ]
    assert_rows_equal(
        metrics.confusion_matrix(
            make_scores_df(spark, z, y), ["model"], labels_per_tile=4
        ),
        expected,
    )


def group_notes_by_category(data_dir):
    notes_by_category = {}
    for note in brute_force.read(data_dir, "note_events"):
        notes_by_category.setdefault(note["category"], []).append(
            note | {"tokens": brute_force.tokenize(note["text"])}
        )
    return notes_by_category


@pytest.mark.parametrize("precision", ["float", "double"])
def test_bins_spanning_multiple_arrow_batches_are_merged_exactly(
    spark, settings_for_test, precision
):
    settings_for_test("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rng = np.random.default_rng(8)
    y = rng.random((90, 3)) < 0.4
    z = np.rint(8 * (rng.normal(size=y.shape) + y)) / 8
    scores_df = make_scores_df(spark, z, y).withColumn(
        "logits", F.col("logits").cast(f"array<{precision}>")
    )
    label_auc_df = auc.label_auc(scores_df, ["model"]).select("label_index", "auc")
    assert_rows_equal(label_auc_df, enumerate(map(brute_force.auc, z.T, y.T)))

    def find_best_cutoff(logits, targets):
        return max(
            (
                2
                * (targets & (logits >= cutoff)).sum()
                / (targets.sum() + (logits >= cutoff).sum()),
                cutoff,
            )
            for cutoff in logits
        )

    cutoffs_df = metrics.find_best_cutoffs(scores_df, ["model"]).select(
        "label_index", "f1", "cut_logit"
    )
    assert_rows_equal(
        cutoffs_df,
        [(label, *find_best_cutoff(z[:, label], y[:, label])) for label in range(3)],
    )


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_approximate_counts_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    notes_by_category = group_notes_by_category(data_dir)
    rows = cohort.approx_corpus_counts(spark, data_dir).collect()
    assert Counter(row.category for row in rows) == Counter(list(notes_by_category))
    for row in rows:
        notes = notes_by_category[row.category]
        distinct_values = [
            {note[column] for note in notes} - {None}
            for column in ("subject_id", "hadm_id")
        ]
        distinct_values.append({token for note in notes for token in note["tokens"]})
        assert row.n_rows == len(notes)
        assert [row.n_patients, row.n_admissions, row.n_words] == pytest.approx(
            list(map(len, distinct_values)), rel=0.05
        )


@pytest.mark.parametrize("precision", ["float", "double"])
def test_bins_spanning_multiple_arrow_batches_are_merged_exactly(
    spark, settings_for_test, precision
):
    settings_for_test("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rng = np.random.default_rng(8)
    y = rng.random((90, 3)) < 0.4
    z = np.rint(8 * (rng.normal(size=y.shape) + y)) / 8
    scores_df = make_scores_df(spark, z, y).withColumn(
        "logits", F.col("logits").cast(f"array<{precision}>")
    )
    label_auc_df = auc.label_auc(scores_df, ["model"]).select("label_index", "auc")
    assert_rows_equal(label_auc_df, enumerate(map(brute_force.auc, z.T, y.T)))

    def find_best_cutoff(logits, targets):
        return max(
            (
                2
                * (targets & (logits >= cutoff)).sum()
                / (targets.sum() + (logits >= cutoff).sum()),
                cutoff,
            )
            for cutoff in logits
        )

    cutoffs_df = metrics.find_best_cutoffs(scores_df, ["model"]).select(
        "label_index", "f1", "cut_logit"
    )
    assert_rows_equal(
        cutoffs_df,
        [(label, *find_best_cutoff(z[:, label], y[:, label])) for label in range(3)],
    )


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_approximate_percentiles_are_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    notes_by_category = group_notes_by_category(data_dir)
    rows = cohort.approx_length_quantiles(spark, data_dir).collect()
    assert Counter((row.category, row.pct) for row in rows) == Counter(
        (category, pct) for category in notes_by_category for pct in (50, 75, 90, 99)
    )
    for row in rows:
        lengths = np.array(
            list(
                {
                    note["row_id"]: len(note["tokens"])
                    for note in notes_by_category[row.category]
                }.values()
            )
        )
        assert row.n_notes == len(lengths) and row.n_tokens in lengths
        assert 100 * np.mean(lengths <= row.n_tokens) >= row.pct - 0.5
        assert 100 * np.mean(lengths < row.n_tokens) <= row.pct + 0.5


@pytest.mark.parametrize(("samples", "limit"), [(-1, "ALL"), (0, 0), (2, 2)])
def test_prediction_report_respects_sample_limit(spark, awkward_dir, samples, limit):
    expected_sql = f"SELECT * EXCLUDE (true_codes) FROM ({reports_sql.ALIGNED_PREDICTIONS}) ORDER BY 1 LIMIT {limit}"
    assert_matches_sql(
        reports.prediction_report(spark, awkward_dir, samples),
        expected_sql,
        awkward_dir,
    )
