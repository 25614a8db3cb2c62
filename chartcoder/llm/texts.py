"""Hashing of words, shingles and character n-grams directly from Arrow buffers.

Words are delimited by ASCII whitespace, and null texts are treated as empty. Texts are processed in small chunks
and never split, so a task's memory usage scales with its longest text rather than its partition size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcoder.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    split_by_cost,
    range_hashes,
    concat_ranges,
)
from chartcoder.session import ensure_parallelism

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_BATCH_BYTES = 2**22
_CHUNK_BYTES = 2**19
_ROW_BYTES = 512
_NGRAM_HASH_BASE = 0x9E3779B1

Kernel = Callable[[pa.Array], pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches sent to Python, unless the session already configures a limit.

    Each batch is buffered several times off-heap. The setting is not restored, because results are evaluated lazily.
    """
    if spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_KEY, _BATCH_BYTES)


def repartition_texts(df: DataFrame) -> DataFrame:
    """Prepare texts for a Python UDF by limiting the Arrow batch size and partitioning across all cores."""
    limit_arrow_batch_size(df.sparkSession)
    return ensure_parallelism(df)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices that split an array into chunks of about ``chunk_bytes``, without splitting any text."""
    return split_by_cost(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, chunk_bytes
    )


def map_texts(
    text: Column,
    kernel_factory: Callable[[], Kernel],
    result_type: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply a kernel to chunks of ``text`` in an Arrow UDF. The kernel is created once per task."""

    @F.arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            for chunk in iter_text_chunks(texts, chunk_bytes):
                yield kernel(texts[chunk])

    return apply_kernel(text.cast("string"))


def to_padded_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text, padded with a space on both sides."""
    padded = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), "", " "
    )
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(padded) + 1).astype(np.int64)
    return Ragged(np.frombuffer(data, np.uint8, offsets[-1]), offsets)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word. The byte array must begin and end with a space."""
    in_word = (data != 0x20) & (data - 0x09 > 0x04)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return boundaries[::2], boundaries[1::2]


def word_hashes(texts: pa.Array, fold_case: bool = True) -> Ragged:
    """Compute a 64-bit hash of each word in each text."""
    data, offsets = to_padded_bytes(pc.utf8_lower(texts) if fold_case else texts)
    starts, ends = word_bounds(data)
    return Ragged(range_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Hash each shingle of ``width`` consecutive words. A shorter or empty text produces a single shingle."""
    counts = np.maximum(words.sizes - width + 1, 1)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.sizes, width), counts)
    return Ragged(range_hashes(words.values, starts, ends), sizes_to_offsets(counts))


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text. ``texts`` must contain at least one element."""
    parts = [
        shingle_hashes(word_hashes(texts[chunk]), width).distinct()[0]
        for chunk in iter_text_chunks(texts)
    ]
    sizes = np.concatenate([part.sizes for part in parts])
    return Ragged(
        np.concatenate([part.values for part in parts]), sizes_to_offsets(sizes)
    )


def sliding_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words in a single text. A shorter text produces no hashes."""
    starts = np.arange(max(len(words) - width + 1, 0))
    return range_hashes(words, starts, starts + width)


def to_padded_code_points(texts: pa.Array) -> Ragged:
    """Return the code points of each text, padded with a space on both sides."""
    utf32_bytes = to_padded_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    return Ragged(
        np.frombuffer(utf32_bytes, np.uint32),
        sizes_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy() + 2),
    )


def hash_char_ngrams(characters: Ragged, orders: range, bits: int) -> Iterator[Ragged]:
    """For each n-gram order, yield the hash bucket in ``[0, 2**bits)`` at every position of every text.

    N-grams that would extend past the end of their text are assigned the sentinel bucket ``2**bits``.
    """
    code_points, offsets = characters
    rolling_hash = np.ones(len(code_points), np.uint32)
    for order in range(1, orders.stop):
        next_code_points = code_points[order - 1 :]
        rolling_hash *= _NGRAM_HASH_BASE
        rolling_hash[: len(next_code_points)] += next_code_points
        if order in orders:
            buckets = (rolling_hash ^ (rolling_hash >> 15)) * _NGRAM_HASH_BASE >> (
                32 - bits
            )
            n_truncated = np.minimum(characters.sizes, order - 1)
            buckets[concat_ranges(offsets[1:] - n_truncated, n_truncated)] = 2**bits
            yield Ragged(buckets, offsets)
