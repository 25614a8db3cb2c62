"""Frozen word embeddings, distributed to model tasks by broadcast or join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcoder.functions.arrays import PADDING_ID
from chartcoder.functions.draws import uniform_vector
from chartcoder.models.batches import lists_to_matrix, list_lengths, multi_hot_targets
from chartcoder.models.networks import Batch
from chartcoder.operators.joins import salted_join
from chartcoder.session import get_broadcast_limit, materialize
from chartcoder.settings import MODEL_SEED

PADDING_WORD = "<pad>"
UNKNOWN_WORD = "<unk>"
RARE_VECTORS = "rare_vectors"

_BYTES_PER_VALUE = 4


@dataclass(frozen=True)
class VectorReader:
    """Executor-side embedding lookup that converts rows prepared by ``WordVectors.attach`` into network input."""

    head: Broadcast[np.ndarray]
    n_words: int

    def batch(
        self,
        record_batch: pa.RecordBatch,
        unknown_vector: np.ndarray,
        n_labels: int | None = None,
    ) -> Batch:
        """Build a ``Batch`` in the dtype of ``unknown_vector``, including targets if ``n_labels`` is given."""
        broadcast_vectors = self.head.value
        ids, tokens = np.unique(
            record_batch["token_ids"].flatten().to_numpy(), return_inverse=True
        )
        vectors = broadcast_vectors[
            np.where(ids < len(broadcast_vectors), ids, PADDING_ID)
        ].astype(unknown_vector.dtype, copy=False)
        vectors[ids > self.n_words] = unknown_vector
        is_rare = (ids >= len(broadcast_vectors)) & (ids <= self.n_words)
        if is_rare.any():
            rare_entries = record_batch[RARE_VECTORS].flatten()
            rare_ids, first_indices = np.unique(
                rare_entries.field("token_id").to_numpy(), return_index=True
            )
            vectors[is_rare] = lists_to_matrix(rare_entries.field("vector"))[
                first_indices[np.searchsorted(rare_ids, ids[is_rare])]
            ]
        targets = (
            None
            if n_labels is None
            else multi_hot_targets(record_batch["label_ids"], n_labels)
        )
        return Batch(vectors, tokens, list_lengths(record_batch["token_ids"]), targets)


@dataclass(frozen=True)
class WordVectors:
    """An embedding table of any size, with one ``vector`` per ``token_id`` from 1 to ``n_words``.

    The vectors with the lowest ids are broadcast, up to the broadcast limit. Vectors for the remaining,
    rarer words are joined to the sequences that use them.
    """

    table: DataFrame
    n_words: int
    dimensions: int

    @classmethod
    def measured(cls, vectors_df: DataFrame) -> WordVectors:
        """Infer the sizes from the table, validating that ids are contiguous and all vectors have the same length."""
        length = F.size("vector")
        n_words, min_id, max_id, min_length, max_length = vectors_df.agg(
            F.count("*"),
            F.min("token_id"),
            F.max("token_id"),
            F.min(length),
            F.max(length),
        ).first()
        if (min_id, max_id) != (1, n_words) or min_length != max_length:
            raise ValueError(
                "word vectors must have one length and be numbered from 1 without gaps"
            )
        return cls(vectors_df, n_words, max_length)

    @property
    def unknown_id(self) -> int:
        return self.n_words + 1

    @cached_property
    def n_broadcast(self) -> int:
        return min(self.n_words, broadcast_capacity(self.table, self.dimensions))

    @cached_property
    def reader(self) -> VectorReader:
        arrow_table = (
            self.table.filter(F.col("token_id").between(1, self.n_broadcast))
            .select("token_id", "vector")
            .toArrow()
        )
        matrix = np.zeros((self.n_broadcast + 1, self.dimensions), np.float32)
        if arrow_table.num_rows:
            matrix[arrow_table["token_id"].to_numpy()] = lists_to_matrix(
                arrow_table["vector"].combine_chunks()
            )
        return VectorReader(
            self.table.sparkSession.sparkContext.broadcast(matrix), self.n_words
        )

    def attach(self, sequences: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prepare rows for ``reader`` by joining the vectors of any ``token_ids`` that are not broadcast.

        An empty sequence is replaced with a single unknown token.
        """
        ids = F.when(F.size("token_ids") > 0, F.col("token_ids")).otherwise(
            F.array(F.lit(self.unknown_id))
        )
        sequences = sequences.withColumn("token_ids", ids)
        if self.n_broadcast == self.n_words:
            return sequences
        sequences = materialize(sequences)
        rare_ids = F.filter(
            "token_ids", lambda token: token.between(self.n_broadcast + 1, self.n_words)
        )
        rare_tokens_df = sequences.select(
            *keys, F.explode(F.array_distinct(rare_ids)).alias("token_id")
        )
        rare_vectors_df = (
            salted_join(
                rare_tokens_df, self.table.select("token_id", "vector"), "token_id"
            )
            .groupBy(*keys)
            .agg(F.collect_list(F.struct("token_id", "vector")).alias(RARE_VECTORS))
        )
        return sequences.join(rare_vectors_df, list(keys), "left")

    def embed(
        self, sequences: DataFrame, keys: Sequence[str], unknown_vector: np.ndarray
    ) -> DataFrame:
        """Explode each sequence into one ``(pos, token_id, vector)`` row per token."""
        unknown_df = sequences.sparkSession.createDataFrame(
            pa.table({"token_id": [self.unknown_id], "vector": [unknown_vector]}),
            "token_id int, vector array<float>",
        )
        vectors_df = self.table.select("token_id", "vector").union(unknown_df)
        tokens_df = sequences.select(
            *keys, F.posexplode("token_ids").alias("pos", "token_id")
        )
        if self.n_broadcast == self.n_words:
            embedded_df = tokens_df.join(F.broadcast(vectors_df), "token_id")
        else:
            embedded_df = salted_join(tokens_df, vectors_df, "token_id")
        return embedded_df.select(*keys, "pos", "token_id", "vector")


def broadcast_capacity(df: DataFrame, dimensions: int) -> int:
    """Return how many vectors of the given length fit within the broadcast limit of the DataFrame's session."""
    return max(
        get_broadcast_limit(df.sparkSession) // (_BYTES_PER_VALUE * dimensions), 1
    )


def build_embedding_matrix(vectors: WordVectors, seed: int = MODEL_SEED) -> DataFrame:
    """Return ``(word, token_id, vector)`` rows for all words, plus a zero padding vector and a random unknown vector."""

    def special_token_row(word: str, token_id: int, vector: Column) -> Column:
        return F.struct(
            F.lit(word).alias("word"),
            F.lit(token_id).alias("token_id"),
            vector.alias("vector"),
        )

    special_tokens = F.array(
        special_token_row(
            PADDING_WORD,
            PADDING_ID,
            F.array_repeat(F.lit(0).cast("float"), vectors.dimensions),
        ),
        special_token_row(
            UNKNOWN_WORD, vectors.unknown_id, uniform_vector(vectors.dimensions, seed)
        ),
    )
    single_row_df = vectors.table.sparkSession.range(1, numPartitions=1)
    return vectors.table.select("word", "token_id", "vector").union(
        single_row_df.select(F.inline(special_tokens))
    )


def split_embedding_matrix(matrix_df: DataFrame) -> tuple[WordVectors, np.ndarray]:
    """Split the output of ``build_embedding_matrix`` into the word vectors and the unknown-word vector."""
    unknown_row = matrix_df.filter(F.col("word") == UNKNOWN_WORD).first()
    n_words = unknown_row.token_id - 1
    word_vectors = WordVectors(
        matrix_df.filter(F.col("token_id").between(1, n_words)),
        n_words,
        len(unknown_row.vector),
    )
    return word_vectors, np.array(unknown_row.vector, np.float32)
