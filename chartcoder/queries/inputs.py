"""Load the input tables from a data directory in the formats that the operators expect."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcoder.models.coding import CodingModel
from chartcoder.models.embedding import WordVectors
from chartcoder.models.networks import CNN
from chartcoder.models.weights import Model, load_models, load_unknown_vector
from chartcoder.operators import cohort, metrics, sequences
from chartcoder.operators.dictionaries import Dictionary
from chartcoder.session import run_concurrently, ensure_parallelism
from chartcoder.sources.tables import LOG_KEY, NOTE_KEY, SCORE_KEY, read_table


@dataclass(frozen=True)
class Inputs:
    """Query inputs, each built lazily on first access. Only dictionary sizes and model weights are read eagerly."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def notes(self) -> DataFrame:
        return self.table("note_events")

    @cached_property
    def distinct_notes(self) -> DataFrame:
        return self.notes.dropDuplicates(NOTE_KEY)

    @cached_property
    def distinct_summaries(self) -> DataFrame:
        return cohort.filter_discharge_summaries(self.notes).dropDuplicates(NOTE_KEY)

    @cached_property
    def diagnoses(self) -> DataFrame:
        return self.table("diagnoses_icd")

    @cached_property
    def procedures(self) -> DataFrame:
        return self.table("procedures_icd")

    @cached_property
    def codes(self) -> DataFrame:
        return cohort.normalize_codes(self.diagnoses, self.procedures)

    @cached_property
    def examples(self) -> DataFrame:
        return cohort.build_labelled_examples(self.notes, self.codes)

    @cached_property
    def vocabulary(self) -> Dictionary:
        """The saved vocabulary, with each word's vector."""
        token_id = F.col("token_index").cast("int").alias("token_id")
        return Dictionary.of_words(
            self.table("saved_vocab").select("word", token_id, "vector")
        )

    @cached_property
    def labels(self) -> Dictionary:
        """The saved label dictionary."""
        label_id = F.col("label_index").cast("int").alias("label_id")
        return Dictionary.of_codes(self.table("saved_labels").select("code", label_id))

    @cached_property
    def dictionary_sizes(self) -> list[int]:
        """The sizes of the saved vocabulary and label dictionary."""
        return run_concurrently(
            self.spark, lambda: self.vocabulary.size, lambda: self.labels.size
        )

    @cached_property
    def validated_examples(self) -> DataFrame:
        return sequences.validate_examples(
            ensure_parallelism(self.table("stored_examples")), *self.dictionary_sizes
        )

    @cached_property
    def sequences(self) -> DataFrame:
        """The valid stored examples, converted to model input sequences."""
        return sequences.shape_sequences(self.validated_examples, self.vocabulary.size)

    @cached_property
    def test_sequences(self) -> DataFrame:
        return self.sequences.filter(F.col("split") == "test")

    @cached_property
    def vectors(self) -> WordVectors:
        return WordVectors.measured(self.vocabulary.table)

    @cached_property
    def unknown_vector(self) -> np.ndarray:
        return load_unknown_vector(
            self.table("saved_weights"), CNN, self.vectors.dimensions
        )

    def models(self, names: Sequence[str]) -> list[Model]:
        """Load the named models and validate them against the saved vocabulary and label dictionary."""
        return load_models(
            self.table("saved_weights"),
            names,
            self.vectors.dimensions,
            self.labels.size,
        )

    @cached_property
    def coder(self) -> CodingModel:
        """The saved CNN model, wrapped for inference on raw text."""
        [model] = self.models([CNN])
        return CodingModel(model, self.vocabulary, self.vectors, self.labels)

    @cached_property
    def predictions(self) -> DataFrame:
        return self.table("saved_predictions").dropDuplicates(SCORE_KEY)

    @cached_property
    def finite_scores(self) -> DataFrame:
        """The deduplicated logged scores whose logits are all finite."""
        return metrics.filter_finite_logits(self.table("logged_scores")).dropDuplicates(
            SCORE_KEY
        )

    @cached_property
    def scores(self) -> DataFrame:
        """The deduplicated logged scores that are valid for computing metrics."""
        return ensure_parallelism(
            metrics.filter_evaluable(self.table("logged_scores")).dropDuplicates(
                SCORE_KEY
            )
        )

    @cached_property
    def log(self) -> DataFrame:
        return self.table("batch_log").dropDuplicates(LOG_KEY)
