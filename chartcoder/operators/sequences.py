"""Transform encoded examples into the sequences, targets and batches used as model input."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartcoder.functions.arrays import (
    PADDING_ID,
    UNKNOWN_ID,
    count_unknown,
    pad,
    parse_id_list,
    remap_unknown,
    truncate,
)
from chartcoder.functions.draws import seeded_fraction
from chartcoder.operators.dictionaries import Dictionary
from chartcoder.operators.ordering import add_running_totals
from chartcoder.settings import BATCH_SIZE, MAX_LENGTH, MODEL_SEED

EXAMPLE_KEY = ["example_id"]
STATUS_OK = "ok"

_SHUFFLE_BUCKETS = 2**14


def validate_examples(examples: DataFrame, n_words: int, n_labels: int) -> DataFrame:
    """Validate ids against the given dictionary sizes and add a ``status`` column with "ok" or the failure reason.

    Ids stored in the string columns ``token_list`` and ``label_list`` are parsed into ``token_ids`` and
    ``label_ids``, which are null if parsing fails. The preparation job writes those arrays directly and encodes
    codes missing from its dictionary as -1. No model can score such codes, so they are removed from the example.
    """
    if "token_list" in examples.columns:
        parsed = F.struct(
            parse_id_list(F.col("token_list")).alias("token_ids"),
            parse_id_list(F.col("label_list")).alias("label_ids"),
        )
        # A generator blocks predicate pushdown, so later filters reuse the parsed arrays instead of parsing again.
        examples = examples.select("*", F.inline(F.array(parsed)))
    else:
        examples = examples.withColumn(
            "label_ids", F.array_remove("label_ids", UNKNOWN_ID)
        )
    tokens = F.col("token_ids")
    labels = F.col("label_ids")
    has_invalid_token = (
        (F.array_min(tokens) < UNKNOWN_ID)
        | (F.array_max(tokens) > n_words)
        | F.array_contains(tokens, PADDING_ID)
    )
    has_invalid_label = (F.array_min(labels) < 0) | (F.array_max(labels) >= n_labels)
    status = (
        F.when(tokens.isNull(), "unreadable_tokens")
        .when(labels.isNull(), "unreadable_labels")
        .when(has_invalid_token, "token_out_of_range")
        .when(has_invalid_label, "label_out_of_range")
        .otherwise(STATUS_OK)
    )
    return examples.withColumn("status", status)


def filter_valid_examples(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("status") == STATUS_OK)


def filter_invalid_examples(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("status") != STATUS_OK)


def shape_sequences(
    validated: DataFrame, n_words: int, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Truncate valid examples to ``max_length``, remap unknown tokens, and deduplicate and sort the labels."""
    tokens = truncate("token_ids", max_length)
    return filter_valid_examples(validated).select(
        "example_id",
        "split",
        remap_unknown(tokens, n_words).alias("token_ids"),
        F.size(tokens).alias("seq_length"),
        F.sort_array(F.array_distinct("label_ids")).alias("label_ids"),
    )


def build_padded_batches(
    sequences: DataFrame, batch_size: int = BATCH_SIZE, seed: int = MODEL_SEED
) -> DataFrame:
    """Randomly batch each split, sort each batch by descending length, and pad it to its longest sequence.

    Batch assignments are computed from ids and lengths only, so the token arrays are shuffled just once, in the
    final join.
    """
    metadata_columns = ["example_id", "split", "seq_length"]
    randomized = sequences.select(
        *metadata_columns, seeded_fraction(F.col("example_id"), seed).alias("draw")
    )
    bucket = F.floor(F.col("draw") * _SHUFFLE_BUCKETS)
    shuffled = add_running_totals(
        randomized, ["split"], ["draw", "example_id"], bucket, {"place": F.lit(1)}
    )
    batch_window = Window.partitionBy("split", "batch_no").orderBy(
        F.desc("seq_length"), "example_id"
    )
    batch_assignments = shuffled.withColumn(
        "batch_no", F.floor((F.col("place") - 1) / batch_size)
    ).select(
        "example_id",
        "batch_no",
        (F.row_number().over(batch_window) - 1).alias("pos"),
        F.first("seq_length").over(batch_window).alias("width"),
    )
    padded = pad("token_ids", F.col("width")).alias("padded_ids")
    return sequences.join(batch_assignments, EXAMPLE_KEY).select(
        *metadata_columns, "batch_no", "pos", "width", padded
    )


def decode_sequences(
    sequences: DataFrame, vocabulary: Dictionary, labels: Dictionary
) -> DataFrame:
    """Decode each example's token ids into a ``sentence`` and its label ids into comma-separated ``codes``."""
    with_words = vocabulary.decode(sequences, EXAMPLE_KEY, "token_ids", "words")
    decoded = labels.decode(with_words, EXAMPLE_KEY, "label_ids", "codes")
    return decoded.select(
        "example_id",
        F.array_join("words", " ").alias("sentence"),
        F.array_join("codes", ",").alias("codes"),
    )


def profile_splits(validated: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """Compute per-split statistics on truncation and on the unknown tokens that remain after it."""
    length = F.size("token_ids")
    truncated_ids = truncate("token_ids", max_length)
    return (
        filter_valid_examples(validated)
        .groupBy("split")
        .agg(
            F.count("*").alias("n_examples"),
            F.count_if(length == 0).alias("n_empty"),
            F.count_if(length > max_length).alias("n_truncated"),
            F.sum(length).alias("n_tokens"),
            F.max(length).alias("max_length"),
            F.sum(F.size(truncated_ids)).alias("n_kept"),
            F.sum(count_unknown(truncated_ids)).alias("n_unknown"),
            F.avg(F.size(F.array_distinct("label_ids"))).alias("mean_labels"),
        )
    )


def count_unseen_codes(encoded: DataFrame) -> DataFrame:
    """Count the ground-truth codes missing from the label dictionary and compute ``max_recall`` for each split.

    No model can predict these codes and the metrics exclude them. Multiply a reported recall by ``max_recall`` to
    get the recall over all ground-truth codes.
    """
    unseen_count = count_unknown(F.col("label_ids"))
    split_counts = encoded.groupBy("split").agg(
        F.sum(F.size("label_ids")).alias("n_codes"),
        F.sum(unseen_count).alias("n_unseen"),
        F.count_if(unseen_count > 0).alias("n_examples_with_unseen"),
    )
    return split_counts.withColumn(
        "max_recall", 1 - F.try_divide("n_unseen", "n_codes")
    )


def label_support(sequences: DataFrame, labels: Dictionary) -> DataFrame:
    """Count examples per label and split. ``untrained`` flags labels that are evaluated but never trained on."""
    count_columns = {split: f"n_{split}" for split in ("train", "valid", "test")}
    counts = (
        sequences.select("split", F.explode("label_ids").alias("label_id"))
        .groupBy("label_id")
        .agg(
            *(
                F.count_if(F.col("split") == split).alias(name)
                for split, name in count_columns.items()
            )
        )
    )
    support = labels.pairs.join(counts, "label_id", "left").fillna(
        0, list(count_columns.values())
    )
    return support.withColumn(
        "untrained", (F.col("n_train") == 0) & (F.col("n_valid") + F.col("n_test") > 0)
    )
