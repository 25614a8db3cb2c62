"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcoder.llm.arrays import Ragged, sizes_to_offsets
from chartcoder.llm.tables import broadcast_model, quoted_col
from chartcoder.llm.texts import (
    hash_char_ngrams,
    to_padded_code_points,
    map_texts,
    repartition_texts,
    iter_text_chunks,
)
from chartcoder.session import get_broadcast_limit

UNDETERMINED_LANGUAGE = "und"

_NGRAM_ORDERS = range(1, 5)
_SPACE_CODE_POINT = 0x20
_COUNTER_BYTES = 2**26


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model. ``log_likelihoods`` has a row per n-gram bucket, a final zero row, and a column per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @property
    def bits(self) -> int:
        return len(self.log_likelihoods).bit_length() - 1


def _extract_ngrams(texts: pa.Array, bits: int) -> Iterator[Ragged]:
    """Extract hashed n-grams after lower-casing and collapsing each run of ASCII non-letters to a single space."""
    code_points, offsets = to_padded_code_points(pc.utf8_lower(texts))
    is_letter = (code_points > 0x7F) | (code_points - ord("a") < 26)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    normalised = np.where(is_letter, code_points, _SPACE_CODE_POINT)[keep_mask]
    return hash_char_ngrams(
        Ragged(normalised, sizes_to_offsets(Ragged(keep_mask, offsets).sums(np.int64))),
        _NGRAM_ORDERS,
        bits,
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language. An extra final bucket stores the document count."""
    counts_by_label: dict[int, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_label:
            label, counts = counts_by_label.popitem()
            nonzero_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": label * len(counts) + nonzero_buckets,
                    "n": counts[nonzero_buckets],
                }
            )

    for batch in batches:
        for label in pc.unique(batch["label"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            counts = counts_by_label.setdefault(label, np.zeros(2**bits + 1, np.int64))
            for chunk in iter_text_chunks(texts):
                for ngrams in _extract_ngrams(texts[chunk], bits):
                    counts[:-1] += np.bincount(ngrams.values, minlength=len(counts))[
                        :-1
                    ]
            counts[-1] += len(texts)
            if len(counts_by_label) * counts.nbytes > _COUNTER_BYTES:
                yield from flush()
    yield from flush()


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    bits: int = 17,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit the model on all documents with a non-null text and label. Rows are not deduplicated.

    Only the aggregated counts, ``2**bits`` per language, are collected, and they must fit the broadcast limit. Each
    language spreads the fraction ``smoothing`` of its probability mass uniformly over all buckets, so an n-gram unseen
    in training favours no language, however imbalanced the training data. If there are no labelled documents, the
    model has no languages.
    """
    selected = docs.select(
        quoted_col(text_column).cast("string"), quoted_col(label_column).cast("string")
    )
    labelled = selected.toDF("text", "lang").dropna()
    n_rows = 2**bits + 1
    max_languages = get_broadcast_limit(docs.sparkSession) // (4 * n_rows)
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages do not fit the broadcast limit; raise it or lower bits"
        )
    counts = np.zeros((len(languages), n_rows))
    if languages:
        label_encoded = labelled.select(
            "text",
            (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("label"),
        )
        partial_counts = repartition_texts(label_encoded).mapInArrow(
            partial(_count_ngrams, bits=bits), "cell long, n long"
        )
        totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    ngram_counts = counts[:, :-1]
    n_documents = counts[:, -1]
    frequencies = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    log_likelihoods = np.zeros((n_rows, len(languages)), np.float32)
    log_likelihoods[:-1] = np.log((1 - smoothing) * frequencies + smoothing / 2**bits).T
    return LanguageModel(
        languages, np.log(n_documents / n_documents.sum()), log_likelihoods
    )


def _sum_log_likelihoods(ngrams: Ragged, log_likelihoods: np.ndarray) -> np.ndarray:
    """Multiply the sparse texts-by-buckets count matrix by the log-likelihood matrix."""
    buckets, counts = ngrams.distinct()
    rows = zip(
        buckets.lists(), Ragged(counts.astype(np.float64), buckets.offsets).lists()
    )
    return np.array(
        [
            row_counts @ log_likelihoods.take(row_buckets, axis=0)
            for row_buckets, row_counts in rows
        ]
    )


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    labels = np.array([*model.languages, UNDETERMINED_LANGUAGE], object)
    label_indices = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    letter_pattern = regex.compile(r"\p{L}")
    has_letter = np.array(
        [bool(text and letter_pattern.search(text)) for text in texts.to_pylist()]
    )
    if model.languages and has_letter.any():
        total_log_likelihood = sum(
            _sum_log_likelihoods(ngrams, model.log_likelihoods)
            for ngrams in _extract_ngrams(texts.filter(has_letter), model.bits)
        )
        # Each character is counted once per n-gram order, so average the log-likelihood over the orders.
        log_joint = model.log_priors + total_log_likelihood / len(_NGRAM_ORDERS)
        label_indices[has_letter] = log_joint.argmax(axis=1)
        scores[has_letter] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(labels[label_indices], pa.string()), scores], ["language", "score"]
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    language_column: str = "lang_pred",
    score_column: str = "score",
) -> DataFrame:
    """Add columns with the most probable language of each full text and its posterior probability.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the model has no
    languages. Ties are broken by language sort order. Rows are scored independently and are not deduplicated.
    Existing columns with the output names are overwritten.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    schema = "language string, score double"
    prediction = map_texts(
        quoted_col(text_column),
        lambda: partial(_predict, model=model_broadcast.value),
        schema,
    )
    return repartition_texts(docs).withColumns(
        {language_column: prediction["language"], score_column: prediction["score"]}
    )
