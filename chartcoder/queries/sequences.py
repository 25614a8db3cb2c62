"""Queries that validate, preprocess, batch, embed and decode the sequences in the stored splits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcoder.functions.arrays import multi_hot
from chartcoder.operators import sequences
from chartcoder.plans.shape import shape_examples, shape_saved_splits, shaping_summary
from chartcoder.queries.inputs import Inputs
from chartcoder.session import run_concurrently, materialize, ensure_parallelism
from chartcoder.sources.artifacts import ENCODED_SPLITS, SEQUENCES, save_dictionaries
from chartcoder.sources.store import TableStore


def write_and_read_split(
    spark: SparkSession, data_dir: str, split: str = "valid"
) -> DataFrame:
    """Write the three splits, overwrite them with a second write, and read back the requested split."""
    examples = Inputs(spark, data_dir).table("stored_examples")
    store = TableStore.scratch(spark, "splits")
    store.write_splits(ENCODED_SPLITS, examples)
    store.write_splits(ENCODED_SPLITS, examples)
    return store.read_split(ENCODED_SPLITS, split).select(*examples.columns)


def validate_stored_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each example's token and label IDs and report its validation status against the saved dictionaries."""
    return Inputs(spark, data_dir).validated_examples.select(
        "example_id", "status", "token_ids", "label_ids"
    )


def shape_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid stored examples as model-ready sequences and invalid ones to a quarantine table."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.scratch(spark, "sequences")
    shape_examples(
        store,
        ensure_parallelism(inputs.table("stored_examples")),
        *inputs.dictionary_sizes
    )
    return store.read_splits(SEQUENCES).select(
        "example_id", "split", "token_ids", "seq_length", "label_ids"
    )


def restart_from_saved_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the splits and dictionaries, preprocess only the training split, then resume from the saved files alone."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.scratch(spark, "restart")
    run_concurrently(
        spark,
        partial(store.write_splits, ENCODED_SPLITS, inputs.table("stored_examples")),
        partial(save_dictionaries, store, inputs.vocabulary, inputs.labels),
    )
    shape_saved_splits(store, splits=["train"])
    shape_saved_splits(store)
    return shaping_summary(store)


def multi_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each example's labels as the multi-hot target vector used for training."""
    inputs = Inputs(spark, data_dir)
    targets = multi_hot("label_ids", inputs.labels.size).alias("targets")
    return inputs.sequences.select(
        "example_id", "split", targets, F.size("label_ids").alias("n_labels")
    )


def padded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle each split into batches of 32, then sort each batch by sequence length and pad it."""
    return sequences.build_padded_batches(
        materialize(Inputs(spark, data_dir).sequences.drop("label_ids"))
    )


def embed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the frozen word embedding for each token in the preprocessed sequences."""
    inputs = Inputs(spark, data_dir)
    return inputs.vectors.embed(
        inputs.sequences, sequences.EXAMPLE_KEY, inputs.unknown_vector
    )


def decode_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the token and label IDs of the preprocessed sequences into words and codes."""
    inputs = Inputs(spark, data_dir)
    return sequences.decode_sequences(
        inputs.sequences, inputs.vocabulary, inputs.labels
    )


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truncation statistics and post-truncation out-of-vocabulary token counts per split."""
    return sequences.profile_splits(Inputs(spark, data_dir).validated_examples)


def label_support_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count examples per label and split, flagging labels that appear only in the validation or test split."""
    inputs = Inputs(spark, data_dir)
    return sequences.label_support(inputs.sequences, inputs.labels).withColumnRenamed(
        "label_id", "label_index"
    )
