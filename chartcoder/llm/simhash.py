"""SimHash fingerprinting and near-duplicate search within a Hamming radius.

Fingerprints follow Charikar (STOC 2002). The permuted block tables follow Manku, Jain and Das Sarma (WWW 2007).
"""

from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcoder.llm.arrays import Ragged
from chartcoder.llm.components import LINKS_SCHEMA, LinkAccumulator, assign_class_ids
from chartcoder.llm.tables import (
    quoted_col,
    broadcast_if_small,
    materialise,
    temporary_tables,
)
from chartcoder.llm.texts import map_texts, shingle_hashes, word_hashes
from chartcoder.llm.tiles import map_tiles, replicate_to_tiles, iter_tile_pairs

FINGERPRINT_BITS = 64

# Bigrams distinguish texts in the same language better than unigrams do, so they are weighted higher.
_BIGRAM_WEIGHT = 2


def _sum_bit_weights(terms: Ragged) -> np.ndarray:
    """Sum the term weights per text and bit, counting set bits as positive and unset bits as negative."""
    distinct_terms, counts = terms.distinct()
    # The weight is 1 + floor(log2(count)). Integer weights keep the sum exact and independent of order.
    weights = np.frexp(counts)[1].astype(np.float64)
    signs = (
        2.0
        * np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        - 1
    )
    bin_offsets = distinct_terms.owners * 256
    n_bins = len(distinct_terms.sizes) * 256
    hash_bytes = (
        distinct_terms.values.astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(-1, FINGERPRINT_BITS // 8)
    )
    histograms = (
        np.bincount(bin_offsets + byte, weights, n_bins).reshape(-1, 256)
        for byte in hash_bytes.T
    )
    return np.hstack([histogram @ signs for histogram in histograms])


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    words = word_hashes(texts)
    bit_weights = _sum_bit_weights(words) + _BIGRAM_WEIGHT * _sum_bit_weights(
        shingle_hashes(words, 2)
    )
    return pa.array(
        np.packbits(bit_weights > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def simhash_fingerprint(text: Column) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    The terms are lowercased word unigrams and bigrams, weighted by log term frequency. A fingerprint depends only
    on its text, so fingerprints are comparable across runs. A bit whose weights sum to zero is unset. Null texts
    and texts without words have fingerprint 0.
    """
    return map_texts(text, lambda: _compute_fingerprints, "long")


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def build_table_masks(radius: int, key_blocks: int) -> np.ndarray:
    """Build the bit mask that selects the key (leading bits) of each permuted table.

    Two fingerprints within the radius match in at least ``key_blocks`` of the ``radius + key_blocks`` blocks.
    """
    n_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or n_blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"need radius >= 0 and key_blocks >= 1, with a sum of at most {FINGERPRINT_BITS}"
        )
    boundaries = [FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [2**end - 2**start for start, end in pairwise(boundaries)]
    return np.array(
        [sum(combination) for combination in combinations(block_masks, key_blocks)],
        np.uint64,
    )


def _link_tiles(
    batch: pa.RecordBatch, masks: np.ndarray, radius: int
) -> pa.RecordBatch:
    fingerprints = batch["key"].to_numpy().view(np.uint64)
    table_ids = batch["table"].to_numpy()
    accumulator = LinkAccumulator(batch)
    for left, right in iter_tile_pairs(batch):
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius
        ) & (table_ids[left] == table_ids[right])
        left, right = left[is_match], right[is_match]
        # A pair can collide in several tables. Deduplicate by counting it only in the first one.
        first_table = np.argmax(
            (fingerprints[left] ^ fingerprints[right])[:, None] & masks == 0, axis=1
        )
        is_first_table = first_table == table_ids[left]
        accumulator.add(left[is_first_table], right[is_first_table])
    return accumulator.rows()


def hamming_classes(
    df: DataFrame,
    id_column: str = "doc_id",
    fingerprint_column: str = "fingerprint",
    radius: int = 3,
    key_blocks: int = 3,
    slice_rows: int = 2048,
) -> DataFrame:
    """Cluster rows by linking fingerprints that differ in at most ``radius`` bits. The search is exact.

    Returns the id, ``class_id`` (the smallest id in the connected component) and ``n_links`` (the number of other
    rows within the radius). Identical fingerprints are counted rather than compared pairwise, and large buckets are
    compared in tiles of ``slice_rows`` rows per side. Increasing ``key_blocks`` gives more tables with longer keys;
    the default of 20 tables with 32-bit keys suits tens of billions of documents.

    Rows with a null id or fingerprint are dropped. Rows are deduplicated by id, keeping the smallest fingerprint.
    Other columns are ignored, and empty input gives an empty result.
    """
    masks = build_table_masks(radius, key_blocks)
    input_df = df.select(
        quoted_col(id_column).cast("long").alias("id"),
        quoted_col(fingerprint_column).alias("key"),
    )
    with temporary_tables(df.sparkSession) as persist_result:
        members_df = materialise(
            input_df.groupBy("id").agg(F.min("key").cast("long").alias("key")).dropna()
        )
        distinct_df = materialise(
            members_df.groupBy("key").agg(
                F.min("id").alias("id"), F.count("*").alias("copies")
            )
        )
        table_masks = F.posexplode(F.lit(masks.view(np.int64))).alias("table", "mask")
        bucket = F.xxhash64("table", F.col("key").bitwiseAND(F.col("mask")))
        bucketed_df = (
            distinct_df.select("*", table_masks)
            .withColumn("bucket", bucket)
            .drop("mask")
        )
        bucket_sizes_df = bucketed_df.groupBy("bucket").agg(
            F.count("*").alias("bucket_size")
        )
        candidates_df = bucketed_df.join(
            broadcast_if_small(
                materialise(bucket_sizes_df.filter(F.col("bucket_size") > 1))
            ),
            "bucket",
        )
        kernel = partial(_link_tiles, masks=masks, radius=radius)
        links_df = materialise(
            map_tiles(
                replicate_to_tiles(candidates_df, slice_rows), kernel, LINKS_SCHEMA
            )
        )
        return persist_result(
            assign_class_ids(members_df, distinct_df, links_df)
        ).withColumnRenamed("id", id_column)
