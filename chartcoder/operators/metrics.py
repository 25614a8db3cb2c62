"""Loss and threshold metrics over score tables.

A score table has one row per example with ``logits`` and ``true_labels``. A cell is an (example, label) pair.
Cells are partially aggregated before any shuffle, so shuffle size scales with the number of groups and labels,
not the number of examples. Every operator groups its results by ``keys``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartcoder.functions.scores import (
    all_finite,
    cross_entropy,
    f1,
    is_predicted,
    logit_to_probability,
    safe_divide,
    filter_scored_labels,
    top_k_labels,
)
from chartcoder.operators.ordering import first_per_key
from chartcoder.operators.rankings import score_bands
from chartcoder.session import materialize
from chartcoder.settings import THRESHOLD, TOP_K

OUTCOMES = ("tp", "fp", "fn", "tn")
SWEEP_PERCENTAGES = tuple(range(5, 100, 5))
LABELS_PER_TILE = 256


def filter_finite_logits(scores: DataFrame) -> DataFrame:
    return scores.filter(all_finite("logits"))


def filter_evaluable(scores: DataFrame) -> DataFrame:
    """Keep the rows that can be evaluated: those with finite logits and non-null true labels."""
    return filter_finite_logits(scores).filter(F.col("true_labels").isNotNull())


def explode_logits(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scores.select(*keys, F.posexplode("logits").alias("label_index", "logit"))


def explode_cells(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode scores into one ``(label_index, logit, is_true)`` row per cell."""
    is_true = F.array_contains("true_labels", F.col("label_index")).eqNullSafe(True)
    return (
        explode_logits(scores, [*keys, "true_labels"])
        .withColumn("is_true", is_true)
        .drop("true_labels")
    )


def outcome_counts(predicted: Column) -> list[Column]:
    """Return aggregates over cells that count true positives, false positives, false negatives and true negatives."""
    actual = F.col("is_true")
    conditions = (
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    )
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(OUTCOMES, conditions)
    ]


def class_counts() -> list[Column]:
    """Return aggregates that count the positive and negative cells."""
    return [
        F.count_if("is_true").alias("n_true"),
        F.count_if(~F.col("is_true")).alias("n_false"),
    ]


def example_count() -> Column:
    """Return an aggregate over cells that counts examples, since each example has exactly one cell for label 0."""
    return F.count_if(F.col("label_index") == 0).alias("n_examples")


def cell_loss() -> Column:
    return cross_entropy(F.col("logit"), F.col("is_true"))


def _micro_metrics(tp: Column, fp: Column, fn: Column) -> list[Column]:
    return [
        safe_divide(tp, tp + fp).alias("micro_precision"),
        safe_divide(tp, tp + fn).alias("micro_recall"),
        f1(tp, fp, fn).alias("micro_f1"),
    ]


def count_label_outcomes(
    scores: DataFrame, keys: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn`` and ``total_loss`` for each label."""
    cells = explode_cells(scores, keys).withColumn(
        "is_predicted", is_predicted(F.col("logit"), threshold)
    )
    aggs = *outcome_counts(F.col("is_predicted")), F.sum(cell_loss()).alias(
        "total_loss"
    )
    return cells.groupBy(*keys, "label_index").agg(*aggs)


def confusion_counts(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the per-label counts from ``count_label_outcomes`` plus a total row with ``label_index`` -1."""
    expanded = outcomes.withColumn(
        "label_index", F.explode(F.array("label_index", F.lit(-1)))
    )
    return expanded.groupBy(*keys, "label_index").agg(
        *(F.sum(name).alias(name) for name in OUTCOMES)
    )


def per_label_metrics(outcomes: DataFrame) -> DataFrame:
    """Replace the counts from ``count_label_outcomes`` with support, precision, recall and F1."""
    tp, fp, fn, _ = map(F.col, OUTCOMES)
    return outcomes.withColumns(
        {
            "n_true": tp + fn,
            "n_predicted": tp + fp,
            "label_precision": safe_divide(tp, tp + fp),
            "label_recall": safe_divide(tp, tp + fn),
            "f1": f1(tp, fp, fn),
        }
    ).drop(*OUTCOMES, "total_loss")


def summarize_outcomes(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute loss and micro- and macro-averaged accuracy and F1 from the output of ``count_label_outcomes``.

    ``macro_f1`` excludes labels with no true positives, which inflates it; ``macro_f1_all`` includes them.
    Spark prunes any columns that are not selected downstream.
    """
    tp, fp, fn, tn = map(F.col, OUTCOMES)
    n_cells = tp + fp + fn + tn
    return outcomes.groupBy(*keys).agg(
        F.max(n_cells).alias("n_examples"),
        F.sum(n_cells).alias("n_cells"),
        (F.sum("total_loss") / F.sum(n_cells)).alias("loss"),
        F.avg((tp + tn) / n_cells).alias("macro_accuracy"),
        (F.sum(tp + tn) / F.sum(n_cells)).alias("micro_accuracy"),
        *_micro_metrics(F.sum(tp), F.sum(fp), F.sum(fn)),
        F.count("*").alias("n_labels"),
        F.count_if(tp > 0).alias("n_hit_labels"),
        safe_divide(F.sum(f1(tp, fp, fn)), F.count_if(tp > 0)).alias("macro_f1"),
        F.avg(f1(tp, fp, fn)).alias("macro_f1_all"),
    )


def threshold_sweep(
    scores: DataFrame,
    keys: Sequence[str],
    percentages: Sequence[int] = SWEEP_PERCENTAGES,
) -> DataFrame:
    """Compute micro precision, recall and F1 per threshold from a histogram of the highest threshold each cell meets."""
    thresholds_met = [
        F.when(F.col("probability") >= pct / 100, pct)
        for pct in sorted(percentages, reverse=True)
    ]
    histogram = (
        explode_cells(scores, keys)
        .withColumn("probability", logit_to_probability(F.col("logit")))
        .groupBy(*keys, F.coalesce(*thresholds_met, F.lit(-1)).alias("reached"))
        .agg(*class_counts())
    )
    predicted = (F.col("reached") >= F.col("threshold_pct")).cast("int")
    counts = (
        histogram.withColumn("threshold_pct", F.explode(F.lit(list(percentages))))
        .groupBy(*keys, "threshold_pct")
        .agg(
            F.sum(predicted * F.col("n_true")).alias("tp"),
            F.sum(predicted * F.col("n_false")).alias("fp"),
            F.sum((1 - predicted) * F.col("n_true")).alias("fn"),
        )
    )
    return counts.select("*", *_micro_metrics(F.col("tp"), F.col("fp"), F.col("fn")))


def find_best_cutoffs(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the ``cut_logit`` that maximizes ``f1`` for each label with a positive cell. Ties go to the highest logit."""
    label_keys = [*keys, "label_index"]
    bands = materialize(score_bands(scores, keys, by_label=True, narrow=False))
    higher_bands_window = (
        Window.partitionBy(*label_keys)
        .orderBy(F.desc("band"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_above = bands.select(
        *label_keys,
        "band",
        *(
            F.coalesce(F.sum(f"n_{kind}").over(higher_bands_window), F.lit(0)).alias(
                f"{kind}_above"
            )
            for kind in ("true", "false")
        ),
        F.sum("n_true").over(Window.partitionBy(*label_keys)).alias("support"),
    )
    # Lowering the cutoff to a logit with only negative cells cannot improve F1.
    candidates = bands.join(counts_above, [*label_keys, "band"]).select(
        *counts_above.columns, F.inline("cuts")
    )
    tp = F.col("tp") + F.col("true_above")
    fp = F.col("fp") + F.col("false_above")
    f1_by_cutoff = candidates.select(
        *label_keys,
        F.col("logit").alias("cut_logit"),
        f1(tp, fp, F.col("support") - tp).alias("f1"),
    )
    return first_per_key(f1_by_cutoff, label_keys, [-F.col("f1"), -F.col("cut_logit")])


def tune_thresholds(
    valid_scores: DataFrame,
    test_scores: DataFrame,
    keys: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Tune each label's cutoff on the validation set and compare it with the fixed threshold on the test set."""
    label_keys = [*keys, "label_index"]
    cutoffs = materialize(
        find_best_cutoffs(valid_scores, keys).withColumnRenamed("f1", "valid_f1")
    )
    tuned_counts = outcome_counts(F.col("logit") >= F.col("cut_logit"))
    default_counts = outcome_counts(is_predicted(F.col("logit"), threshold))
    test_metrics = (
        explode_cells(test_scores, keys)
        .join(cutoffs, label_keys)
        .groupBy(*label_keys)
        .agg(
            f1(*tuned_counts[:3]).alias("test_f1"),
            f1(*default_counts[:3]).alias("default_test_f1"),
        )
    )
    return cutoffs.join(test_metrics, label_keys, "left").fillna(
        0.0, ["test_f1", "default_test_f1"]
    )


def get_predicted_labels(
    scores: DataFrame, keys: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Return the cells whose ``probability`` is at or above the threshold."""
    probabilities = explode_logits(scores, keys).withColumn(
        "probability", logit_to_probability(F.col("logit"))
    )
    return probabilities.filter(F.col("probability") >= threshold).drop("logit")


def get_top_k_labels(
    scores: DataFrame, keys: Sequence[str], k: int = TOP_K
) -> DataFrame:
    """Return each row's top ``k`` labels as ``(rank, label_index, logit)`` rows, without a shuffle."""
    top_k = scores.select(
        *keys,
        "logits",
        F.posexplode(top_k_labels(F.col("logits"), k)).alias("place", "label_index"),
    )
    logit = F.col("logits")[F.col("label_index")]
    return top_k.select(
        *keys, (F.col("place") + 1).alias("rank"), "label_index", logit.alias("logit")
    )


def precision_recall_at_k(
    scores: DataFrame, keys: Sequence[str], max_k: int = TOP_K
) -> DataFrame:
    """Compute precision@k and recall@k for each k from 1 to ``max_k``."""
    examples = scores.select(
        *keys,
        top_k_labels(F.col("logits"), max_k).alias("best"),
        filter_scored_labels(F.col("logits"), F.col("true_labels")).alias("true"),
    ).withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(max_k))))
    hits = F.size(F.array_intersect(F.slice("best", 1, F.col("k")), "true"))
    return examples.groupBy(*keys, "k").agg(
        F.count("*").alias("n_examples"),
        F.sum(hits).alias("hits"),
        (F.sum(hits) / (F.col("k") * F.count("*"))).alias("precision_at_k"),
        F.avg(F.try_divide(hits, F.size("true"))).alias("recall_at_k"),
    )


def confusion_matrix(
    scores: DataFrame, keys: Sequence[str], labels_per_tile: int = LABELS_PER_TILE
) -> DataFrame:
    """Count examples by principal (first true) and top predicted label. ``share`` is normalized per predicted label.

    The matrix is dense over the observed classes. Zeros are filled in after aggregation, so their cost scales with
    the number of labels rather than examples, and in square tiles, so that no task builds an entire matrix.
    """
    pair_cols = ["true_label", "predicted_label"]
    counts = (
        scores.select(
            *keys,
            F.get("true_labels", 0).alias("true_label"),
            (F.array_position("logits", F.array_max("logits")) - 1)
            .cast("int")
            .alias("predicted_label"),
        )
        .filter(F.col("true_label").isNotNull())
        .groupBy(*keys, *pair_cols)
        .agg(F.count("*").alias("n"))
    )
    observed = counts.withColumn(
        "share",
        F.col("n") / F.sum("n").over(Window.partitionBy(*keys, "predicted_label")),
    )
    label_blocks = (
        counts.select(*keys, F.explode(F.array(*pair_cols)).alias("label"))
        .groupBy(*keys, F.floor(F.col("label") / labels_per_tile))
        .agg(F.collect_set("label").alias("labels"))
    )
    row_blocks, column_blocks = (
        label_blocks.select(*keys, F.col("labels").alias(name)) for name in pair_cols
    )
    grid = row_blocks.join(column_blocks, list(keys)).repartition(
        *keys, *(F.array_min(name) for name in pair_cols)
    )
    for name in pair_cols:
        grid = grid.withColumn(name, F.explode(name))
    return grid.join(observed, [*keys, *pair_cols], "left").fillna(0, ["n", "share"])
