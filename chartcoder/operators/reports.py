"""Reports on saved predictions, stored as one distinct ``(example_id, model, top_labels)`` row per prediction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartcoder.functions.text import PREVIEW_CHARACTERS, format_preview
from chartcoder.models.networks import CNN, GRU, LSTM
from chartcoder.operators.dictionaries import MISSING_ENTRY, Dictionary
from chartcoder.operators.sequences import EXAMPLE_KEY
from chartcoder.settings import ALL_SAMPLES, REPORT_SAMPLES, TOP_K
from chartcoder.sources.tables import SCORE_KEY

MODEL_COLUMNS = {CNN: "cnn_codes", GRU: "gru_codes", LSTM: "lstm_codes"}


def add_label_codes(df: DataFrame, labels: Dictionary) -> DataFrame:
    """Insert a ``code`` column after ``label_index``, using ``-`` for labels missing from the dictionary."""
    joined = df.join(
        labels.pairs.withColumnRenamed(labels.index, "label_index"),
        "label_index",
        "left",
    )
    insert_at = df.columns.index("label_index") + 1
    return joined.select(
        *df.columns[:insert_at],
        F.coalesce("code", F.lit(MISSING_ENTRY)).alias("code"),
        *df.columns[insert_at:]
    )


def align_predictions(
    sequences: DataFrame,
    predictions: DataFrame,
    vocabulary: Dictionary,
    labels: Dictionary,
) -> DataFrame:
    """Return each example's ``preview``, true codes and predicted codes per model, null if a model has none."""
    decoded = labels.decode(predictions, SCORE_KEY, "top_labels", "codes")
    codes_csv = F.array_join("codes", ",")
    model_aggs = [
        F.max(F.when(F.col("model") == model, codes_csv)).alias(name)
        for model, name in MODEL_COLUMNS.items()
    ]
    pivoted = decoded.groupBy(*EXAMPLE_KEY).agg(*model_aggs)
    # This many tokens is always enough: the spaces between them alone fill the preview.
    truncated = sequences.withColumn(
        "token_ids", F.slice("token_ids", 1, PREVIEW_CHARACTERS + 1)
    )
    with_words = vocabulary.decode(truncated, EXAMPLE_KEY, "token_ids", "words")
    previews = labels.decode(with_words, EXAMPLE_KEY, "label_ids", "codes").select(
        "example_id",
        "split",
        format_preview("words").alias("preview"),
        codes_csv.alias("true_codes"),
    )
    return previews.join(pivoted, EXAMPLE_KEY, "left")


def get_first_examples(
    sequences: DataFrame, n_samples: int = REPORT_SAMPLES
) -> DataFrame:
    """Return the ``n_samples`` examples with the smallest ids, or all examples if it is -1."""
    return (
        sequences
        if n_samples == ALL_SAMPLES
        else sequences.orderBy(*EXAMPLE_KEY).limit(n_samples)
    )


def build_sample_report(
    sequences: DataFrame,
    predictions: DataFrame,
    vocabulary: Dictionary,
    labels: Dictionary,
    n_samples: int = REPORT_SAMPLES,
) -> DataFrame:
    """Return previews of the first ``n_samples`` examples with each model's predicted codes."""
    samples = get_first_examples(sequences, n_samples)
    aligned = align_predictions(
        samples, predictions.join(samples, EXAMPLE_KEY, "left_semi"), vocabulary, labels
    )
    return aligned.drop("split", "true_codes")


def get_most_predicted_labels(
    predictions: DataFrame, labels: Dictionary, k: int = TOP_K
) -> DataFrame:
    """Return each model's ``k`` most frequently predicted labels. Only the per-label counts are ranked."""
    counts = (
        predictions.select("model", F.explode("top_labels").alias("label_index"))
        .filter(F.col("label_index").isNotNull())
        .groupBy("model", "label_index")
        .agg(F.count("*").alias("n"))
    )
    rank = F.row_number().over(
        Window.partitionBy("model").orderBy(F.desc("n"), "label_index")
    )
    return add_label_codes(
        counts.select("model", rank.alias("rank"), "label_index", "n").filter(
            F.col("rank") <= k
        ),
        labels,
    )


def model_agreement(predictions: DataFrame) -> DataFrame:
    """Compute pairwise agreement between models on the examples that both predicted.

    Each example's predictions are collected into an array with one element per model and compared within the row.
    """
    non_empty = predictions.withColumn("labels", F.array_compact("top_labels")).filter(
        F.size("labels") > 0
    )
    examples = non_empty.groupBy(*EXAMPLE_KEY).agg(
        F.sort_array(F.collect_list(F.struct("model", "labels"))).alias("all")
    )
    model_pairs = examples.select(
        "all", F.posexplode("all").alias("place", "a")
    ).select(
        "a", F.explode(F.slice("all", F.col("place") + 2, F.size("all"))).alias("b")
    )
    labels_a = F.col("a.labels")
    labels_b = F.col("b.labels")
    n_shared = F.size(F.array_intersect(labels_a, labels_b))
    return model_pairs.groupBy(
        F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")
    ).agg(
        F.count("*").alias("n_examples"),
        F.count_if(labels_a[0] == labels_b[0]).alias("n_same_first"),
        F.count_if(n_shared == F.size(F.array_union(labels_a, labels_b))).alias(
            "n_same_set"
        ),
        F.avg(n_shared).alias("mean_shared"),
    )
