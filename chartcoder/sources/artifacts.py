"""Save run artifacts under the storage root and validate them on load."""

import re
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcoder.operators.dictionaries import Dictionary
from chartcoder.session import run_concurrently
from chartcoder.sources.store import TableStore

# Tables directly under the root.
VOCABULARY = "vocabulary"
LABELS = "labels"
WORD_VECTORS = "word_vectors"
EMBEDDING = "embedding"
ENCODED_SPLITS = "splits"
SEQUENCES = "sequences"
QUARANTINE = "quarantine"
MODEL_COMPARISON = "model_comparison"

# Tables in each model's directory.
WEIGHTS = "weights"
HISTORY = "history"
PREDICTIONS = "predictions"


def save_tables(store: TableStore, tables: dict[str, DataFrame]) -> list[DataFrame]:
    """Overwrite several tables concurrently and return DataFrames backed by the written files."""
    return run_concurrently(
        store.spark, *(partial(store.write, name, df) for name, df in tables.items())
    )


def save_dictionaries(
    store: TableStore, vocabulary: Dictionary, labels: Dictionary
) -> tuple[Dictionary, Dictionary]:
    """Overwrite both dictionaries and return the saved versions. Each table supports forward and reverse lookups."""
    words_df, codes_df = save_tables(
        store, {VOCABULARY: vocabulary.table.drop("vector"), LABELS: labels.table}
    )
    return Dictionary.of_words(words_df), Dictionary.of_codes(codes_df)


def load_dictionaries(store: TableStore) -> tuple[Dictionary, Dictionary]:
    """Load the vocabulary and label dictionary, validating that entries and indices map one to one."""
    vocabulary = Dictionary.of_words(store.read(VOCABULARY))
    labels = Dictionary.of_codes(store.read(LABELS))
    run_concurrently(store.spark, vocabulary.check, labels.check)
    return vocabulary, labels


def get_model_store(store: TableStore, model: str) -> TableStore:
    """Return the store for a model's own directory, so overwriting one model does not affect the others."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", model):
        raise ValueError(f"{model!r} cannot be used as the name of a model's folder")
    return store.child(f"models/{model}")


def save_model(
    store: TableStore,
    model: str,
    weights_df: DataFrame,
    history_df: DataFrame,
    predictions_df: DataFrame,
) -> None:
    """Filter the given DataFrames to one model and overwrite that model's saved tables."""
    tables = {WEIGHTS: weights_df, HISTORY: history_df, PREDICTIONS: predictions_df}
    save_tables(
        get_model_store(store, model),
        {name: df.filter(F.col("model") == model) for name, df in tables.items()},
    )


def load_model_table(
    store: TableStore, models: Sequence[str], table_name: str
) -> DataFrame:
    """Union a per-model table across the given models. Raises if any of them has not been saved."""
    return reduce(
        DataFrame.unionByName,
        (get_model_store(store, model).read(table_name) for model in models),
    )


def load_weights(store: TableStore, models: Sequence[str]) -> DataFrame:
    """Load the given models' tensors, validating that each tensor's element count matches its shape."""
    weights_df = load_model_table(store, models, WEIGHTS)
    expected_size = F.aggregate(
        "shape", F.lit(1).cast("long"), lambda acc, dim: acc * dim
    )
    invalid_row = (
        weights_df.filter(~expected_size.eqNullSafe(F.size("weights")))
        .select("model", "tensor", "shape")
        .first()
    )
    if invalid_row:
        model, tensor, shape = invalid_row
        raise ValueError(
            f"the number of values in {model}.{tensor} does not match its shape {shape}"
        )
    return weights_df
