"""Inference on raw text: suggest codes, extract supporting evidence, and audit assigned codes."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcoder.functions.arrays import UNKNOWN_ID, remap_unknown, truncate
from chartcoder.functions.scores import is_predicted, logit_to_probability, top_k_labels
from chartcoder.functions.text import tokenize
from chartcoder.models.embedding import WordVectors
from chartcoder.models.networks import CNN
from chartcoder.models.scoring import score, score_with_attention, broadcast_models
from chartcoder.models.weights import Model
from chartcoder.operators.dictionaries import Dictionary
from chartcoder.operators.metrics import get_top_k_labels
from chartcoder.operators.reports import add_label_codes
from chartcoder.session import ensure_parallelism
from chartcoder.settings import MAX_LENGTH, THRESHOLD, TOP_K
from chartcoder.sources.tables import NOTE_KEY


@dataclass(frozen=True)
class CodingModel:
    """A model together with the dictionaries and word vectors that it was trained on."""

    model: Model
    vocabulary: Dictionary
    vectors: WordVectors
    labels: Dictionary
    max_length: int = MAX_LENGTH

    def suggest(self, notes_df: DataFrame, k: int = TOP_K) -> DataFrame:
        """Return the top ``k`` codes per note, with ``rank`` and ``probability``. The notes must be distinct."""
        scores_df = score(
            self._sequences(_tokenize_notes(notes_df), NOTE_KEY),
            self._shared,
            self.vectors,
            ["row_id", "hadm_id"],
        )
        top_k_df = add_label_codes(
            get_top_k_labels(scores_df, ["row_id", "hadm_id"], k), self.labels
        )
        return top_k_df.select(
            "row_id",
            "rank",
            "hadm_id",
            "code",
            logit_to_probability(F.col("logit")).alias("probability"),
        )

    def evidence(self, notes_df: DataFrame, k: int = TOP_K) -> DataFrame:
        """Return the highest-attention token for each suggested code, with one token of context on each side."""
        if self.model.name != CNN:
            raise ValueError(f"model {self.model.name} has no attention to show")
        sequences_df = self._sequences(_tokenize_notes(notes_df), NOTE_KEY)
        scores_df = score_with_attention(
            sequences_df, self.model, self.vectors, ["row_id", "tokens"]
        )
        label_index = F.col("label_index")
        position = F.col("peak_positions")[label_index]
        phrase_start = F.greatest(position - 1, F.lit(0))
        evidence_df = (
            scores_df.filter(F.size("tokens") > 0)
            .select(
                "*",
                F.posexplode(top_k_labels(F.col("logits"), k)).alias(
                    "place", "label_index"
                ),
            )
            .select(
                "row_id",
                (F.col("place") + 1).alias("rank"),
                label_index,
                position.alias("pos"),
                F.col("peak_weights")[label_index].alias("weight"),
                F.array_join(
                    F.slice("tokens", phrase_start + 1, position + 2 - phrase_start),
                    " ",
                ).alias("phrase"),
            )
        )
        return add_label_codes(evidence_df, self.labels).drop("label_index")

    def audit(self, examples_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return a ``status`` for each code that is assigned to a labelled example, predicted from its text, or both."""
        sequences_df = self.labels.encode(
            self._sequences(examples_df, ["hadm_id"]), ["hadm_id"], "codes", "label_ids"
        )
        scores_df = score(
            sequences_df, self._shared, self.vectors, ["hadm_id", "codes", "label_ids"]
        )
        predicted_labels = F.transform(
            "logits",
            lambda logit, label_index: F.when(
                is_predicted(logit, threshold), label_index
            ),
        )
        # Assigned labels come first, in the same order as ``codes``, so any position past its end is a suggestion.
        candidates = F.concat(
            "label_ids", F.array_except(F.array_compact(predicted_labels), "label_ids")
        )
        candidates_df = scores_df.select(
            "*", F.posexplode(candidates).alias("place", "label_index")
        ).select(
            "hadm_id",
            "label_index",
            F.get("codes", F.col("place")).alias("assigned"),
            logit_to_probability(F.get("logits", F.col("label_index"))).alias(
                "probability"
            ),
        )
        status = (
            F.when(F.col("label_index") == UNKNOWN_ID, "unknown_code")
            .when(F.col("assigned").isNull(), "suggested")
            .when(F.col("probability") >= threshold, "agreed")
            .otherwise("unsupported")
        )
        return add_label_codes(candidates_df, self.labels).select(
            "hadm_id",
            F.coalesce("assigned", "code").alias("code"),
            status.alias("status"),
            "probability",
        )

    @cached_property
    def _shared(self) -> Broadcast:
        return broadcast_models(self.labels.table.sparkSession, [self.model])

    def _sequences(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        truncated_df = ensure_parallelism(
            df.withColumn("tokens", truncate("tokens", self.max_length)), heavy=True
        )
        encoded_df = self.vocabulary.encode(
            truncated_df, key_columns, "tokens", "token_ids"
        )
        sequences_df = encoded_df.withColumn(
            "token_ids", remap_unknown("token_ids", self.vectors.n_words)
        )
        return self.vectors.attach(sequences_df, key_columns)


def _tokenize_notes(notes_df: DataFrame) -> DataFrame:
    return notes_df.select("row_id", "hadm_id", tokenize("text").alias("tokens"))
