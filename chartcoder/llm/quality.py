"""A fastText-style classifier on supervised subword embeddings (Joulin, Grave, Bojanowski and Mikolov, EACL 2017).

A text is represented by the mean embedding of its hashed words, word bigrams and character n-grams. Feature types
are weighted equally, since the more numerous n-grams would otherwise dominate. A softmax layer maps the mean to class
probabilities. Training runs SGD in parallel on shards of a bounded sample and averages parameters after each epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcoder.llm.arrays import Ragged, mix64
from chartcoder.llm.tables import (
    broadcast_model,
    quoted_col,
    hash_sample,
    broadcast_if_small,
    shuffle_cleanup,
    materialise,
    temporary_tables,
)
from chartcoder.llm.texts import (
    hash_char_ngrams,
    to_padded_code_points,
    map_texts,
    repartition_texts,
    iter_text_chunks,
    word_hashes,
)
from chartcoder.models.batches import sum_over_partitions
from chartcoder.session import get_broadcast_limit

_CHAR_NGRAM_ORDERS = range(3, 5)
_N_CLASSES = 2

# All bigrams of two identical words share this hash, so the repetition feature generalises to unseen words.
_REPEATED_WORD_HASH = 0x5DEECE66D5DEECE6


@dataclass(frozen=True)
class ClassifierSettings:
    """Training hyperparameters. Labelled documents are downsampled by id hash to at most ``max_examples``."""

    bits: int = 17
    dimensions: int = 8
    epochs: int = 3
    learning_rate: float = 1.0
    max_examples: int = 24_000
    shard_examples: int = 2_000
    min_shard_steps: int = 2_000
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One embedding per feature bucket plus a final zero row, and the weights and biases of the softmax layer."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @property
    def bits(self) -> int:
        return len(self.embeddings).bit_length() - 1

    def flat(self) -> np.ndarray:
        return np.concatenate([self.embeddings.ravel(), self.output.ravel(), self.bias])

    def with_values(self, flat_params: np.ndarray) -> "QualityModel":
        embeddings, output, bias = np.split(
            flat_params.astype(np.float32), [self.embeddings.size, -len(self.bias)]
        )
        return QualityModel(
            embeddings.reshape(self.embeddings.shape),
            output.reshape(self.output.shape),
            bias,
        )


def _extract_features(texts: pa.Array, bits: int) -> Iterator[Ragged]:
    """Yield the hash buckets of each text's words, bigrams and character n-grams, preserving case and punctuation."""
    words, offsets = word_hashes(texts, fold_case=False)
    prev_words = np.roll(words, 1)
    prev_words[offsets[:-1][np.diff(offsets) > 0]] = 0
    bigrams = np.where(
        words == prev_words, _REPEATED_WORD_HASH, mix64(words + 3 * prev_words)
    )
    for hashes in (words, bigrams):
        yield Ragged((hashes >> (64 - bits)).astype(np.uint32), offsets)
    yield from hash_char_ngrams(to_padded_code_points(texts), _CHAR_NGRAM_ORDERS, bits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _build_feature_bags(
    texts: pa.Array, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their weights in the mean embedding."""
    for chunk in iter_text_chunks(texts):
        for feature_groups in zip(
            *(features.lists() for features in _extract_features(texts[chunk], bits))
        ):
            bucket_counts = [
                np.unique(group[group < 2**bits], return_counts=True)
                for group in feature_groups
            ]
            buckets, inverse = np.unique(
                np.concatenate([ids for ids, _ in bucket_counts]), return_inverse=True
            )
            weights = np.concatenate(
                [counts / counts.sum() for _, counts in bucket_counts]
            ) / len(feature_groups)
            yield buckets, np.bincount(inverse, weights).astype(np.float32)


def _run_sgd_epoch(
    pieces: Iterator[pa.RecordBatch],
    start: Broadcast,
    epoch: int,
    settings: ClassifierSettings,
) -> Iterator[dict[str, np.ndarray]]:
    """Run one epoch of per-example SGD on a shard. Small shards get multiple passes."""
    if not (pieces := list(pieces)):
        return
    shard = pa.concat_batches(pieces).sort_by("id")
    model = start.value.with_values(start.value.flat())
    bags = list(_build_feature_bags(shard["text"], model.bits))
    labels = shard["label"].to_pylist()
    rng = np.random.default_rng([settings.seed, epoch, shard["shard"][0].as_py()])
    n_passes = max(settings.min_shard_steps // len(bags), 1)
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(n_passes)])
    for step, example_idx in enumerate(order):
        lr = settings.learning_rate * (
            1 - (epoch + step / len(order)) / settings.epochs
        )
        buckets, weights = bags[example_idx]
        vectors = model.embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        error = _softmax(hidden @ model.output + model.bias)
        error[labels[example_idx]] -= 1
        # Divide by the squared norm of the weights so the mean embedding's step size is independent of text length.
        model.embeddings[buckets] = vectors - np.outer(
            weights * lr / (weights @ weights), model.output @ error
        )
        # The softmax layer is updated on every step, so damp its updates by the magnitude of its input.
        damped_update = lr * error / (1 + hidden @ hidden) / settings.dimensions
        model.output[...] -= np.outer(hidden, damped_update)
        model.bias[...] -= damped_update
    yield {
        "examples": np.float64(len(bags)),
        "parameters": np.float64(len(bags)) * model.flat(),
    }


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, settings: ClassifierSettings
) -> DataFrame:
    """Sample training examples and assign each to a shard. For unsampled documents, only the ids are shuffled."""
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    labelled = materialise(valid_labels.join(texts.select("id").distinct(), "id"))
    # Hash-sample down to about twice the limit first, so the exact top-N selection has few rows to sort.
    candidates = hash_sample(
        labelled, F.col("id"), n_labelled := labelled.count(), 2 * settings.max_examples
    )
    sampled = materialise(
        candidates.orderBy(F.xxhash64("id"), "id").limit(settings.max_examples)
    )
    n_shards = max(
        -(-min(n_labelled, settings.max_examples) // settings.shard_examples), 1
    )
    examples = (
        texts.join(broadcast_if_small(sampled), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    return materialise(
        examples.withColumn("shard", F.pmod(F.hash("id"), F.lit(n_shards)))
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityModel:
    """Train a binary classifier on the full texts of ``docs`` and the 0/1 ``labels``. Training is deterministic.

    Labels that are null, are not 0 or 1, or have no matching document are ignored. Duplicate ids are reduced to one
    example with the smallest label and the smallest text. Null texts are treated as empty. With no training examples,
    the model scores every text 0.5.
    """
    spark = docs.sparkSession
    texts = docs.select(
        quoted_col(id_column).alias("id"),
        quoted_col(text_column).cast("string").alias("text"),
    )
    targets = labels.select(
        quoted_col(id_column).alias("id"),
        quoted_col(label_column).cast("int").alias("label"),
    )
    output_weights = np.random.default_rng(settings.seed).normal(
        size=(settings.dimensions, _N_CLASSES)
    )
    model = QualityModel(
        np.zeros((2**settings.bits + 1, settings.dimensions), np.float32),
        (output_weights / np.linalg.norm(output_weights, axis=0)).astype(np.float32),
        np.zeros(_N_CLASSES, np.float32),
    )
    if model.embeddings.nbytes > get_broadcast_limit(spark):
        raise ValueError(
            "the embeddings do not fit the broadcast limit; raise it, or lower bits or dimensions"
        )
    with temporary_tables(spark):
        sample = _sample_training_examples(texts, targets, settings)
        n_partitions = -(-settings.max_examples // settings.shard_examples)
        shards = sample.repartitionById(n_partitions, "shard")
        for epoch in range(settings.epochs):
            model_broadcast = broadcast_model(spark, model)
            train_shard = partial(
                _run_sgd_epoch, start=model_broadcast, epoch=epoch, settings=settings
            )
            with shuffle_cleanup(spark):
                sums = sum_over_partitions(
                    shards,
                    train_shard,
                    {"examples": (), "parameters": model.flat().shape},
                )
            model_broadcast.destroy()
            if not sums["examples"]:
                break
            model = model.with_values(sums["parameters"] / sums["examples"])
    return model


def _score_texts(
    texts: pa.Array, margins: np.ndarray, bias: float, bits: int
) -> pa.Array:
    mean_margins = [
        Ragged(margins.take(buckets), offsets).sums()
        / np.maximum(Ragged(buckets < 2**bits, offsets).sums(np.int64), 1)
        for buckets, offsets in _extract_features(texts, bits)
    ]
    return pa.array(0.5 + 0.5 * np.tanh(0.5 * (np.mean(mean_margins, axis=0) + bias)))


def _quality_score_column(text: Column, model: Broadcast) -> Column:
    def make_kernel() -> partial:
        # The logits are linear in the embeddings, so each bucket's margin for class 1 can be precomputed.
        weights, (negative_bias, positive_bias) = (
            model.value.output.astype(np.float64),
            model.value.bias.tolist(),
        )
        margins = model.value.embeddings @ (weights[:, 1] - weights[:, 0])
        return partial(
            _score_texts,
            margins=margins,
            bias=positive_bias - negative_bias,
            bits=model.value.bits,
        )

    return map_texts(text, make_kernel, "double")


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add a column with the predicted probability of label 1, computed from each document's full text.

    Null and empty texts have no features, so their score depends only on the bias. Rows are scored independently
    and are not deduplicated. An existing ``score_column`` is overwritten.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return repartition_texts(docs).withColumn(
        score_column, _quality_score_column(quoted_col(text_column), model_broadcast)
    )
