"""Clique detection for large groups of near-duplicates, so their links can be counted without pairwise comparison.

Jaccard distance is a metric, so by the triangle inequality all sets within half the maximum distance of one centre
are linked and form a clique. The centre need not be a document. It is the set of shingles chosen by majority vote
among a few sampled members (the voters), which approximates the group's common source text. Each member is compared
exactly with the centre once, so the cost is linear rather than quadratic in the group size. More distant sets join
no clique and fall back to pairwise comparison, so the sample affects the cost but never causes a missed link.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcoder.llm.arrays import Ragged, run_start_mask
from chartcoder.llm.tables import broadcast_if_small, materialise
from chartcoder.llm.texts import shingle_sets
from chartcoder.llm.tiles import map_tiles, hash_slice_index

_N_VOTERS = 7
_VOTER, _MEMBER = -1, 1

# Prevents floating-point rounding from admitting a set just beyond half the maximum distance.
_EPSILON = 1e-12


def _assign_candidate_groups(large_buckets: DataFrame) -> DataFrame:
    """Group each set by the smallest id it shares a bucket with, which is usually the same for near-duplicates."""
    bucket_min_ids = materialise(
        large_buckets.groupBy("bucket").agg(F.min("id").alias("leader"))
    )
    return (
        large_buckets.join(broadcast_if_small(bucket_min_ids), "bucket")
        .groupBy("id")
        .agg(F.min("leader").alias("clique"))
    )


def _assign_group_tiles(candidates: DataFrame) -> DataFrame:
    """Partition each group into tiles of bounded ``load`` and replicate its sampled voters to every tile."""
    sampled_ids = F.array_distinct(
        F.array(
            *(
                F.min_by("id", F.xxhash64("id", F.lit(seed)))
                for seed in range(_N_VOTERS)
            )
        )
    )
    groups = materialise(
        candidates.groupBy("clique").agg(
            F.ceil(F.sum("load")).alias("n_slices"), sampled_ids.alias("voters")
        )
    )
    member_slice = hash_slice_index(F.col("id"), F.col("n_slices")).alias("slice")
    members = candidates.join(broadcast_if_small(groups.drop("voters")), "clique")
    slices = groups.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
    )
    assignments = members.select(
        "id", "copies", "clique", member_slice, F.lit(_MEMBER).alias("side")
    ).union(
        slices.select(F.explode("voters"), F.lit(0), "clique", "slice", F.lit(_VOTER))
    )
    return materialise(
        assignments.withColumn("tile", F.xxhash64("clique", "slice")).drop("slice")
    )


def _filter_near_centre(
    batch: pa.RecordBatch, least_similarity: float, shingle_words: int
) -> pa.RecordBatch:
    is_near_centre = np.zeros(len(batch), bool)
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(batch["tile"].to_numpy())), len(batch)]
    ):
        sets = shingle_sets(batch["text"][start:end], shingle_words)
        n_voters = np.count_nonzero(batch["side"][start:end].to_numpy() == _VOTER)
        shingles, votes = np.unique(
            sets.values[: sets.offsets[n_voters]], return_counts=True
        )
        centre = shingles[2 * votes > n_voters]
        intersection_sizes = Ragged(np.isin(sets.values, centre), sets.offsets).sums(
            np.int64
        )
        is_near_centre[start + n_voters : end] = (
            intersection_sizes / (sets.sizes + len(centre) - intersection_sizes)
            >= least_similarity
        )[n_voters:]
    return batch.select(["id", "copies", "clique"]).filter(is_near_centre)


def find_cliques(
    large_buckets: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
) -> DataFrame:
    """Return ``id``, ``copies`` and ``clique`` for sets guaranteed to meet ``threshold`` with every clique member.

    ``large_buckets`` has one row per ``id`` in each large ``bucket``. ``sets`` has the ``copies`` of every id and its
    ``load``, the fraction of a tile that its text occupies. A set belongs to at most one clique.
    """
    tile_assignments = _assign_group_tiles(
        materialise(sets.join(_assign_candidate_groups(large_buckets), "id"))
    )
    kernel = partial(
        _filter_near_centre,
        least_similarity=(1 + threshold) / 2 + _EPSILON,
        shingle_words=shingle_words,
    )
    return materialise(
        map_tiles(
            texts.join(broadcast_if_small(tile_assignments), "id"),
            kernel,
            "id long, copies long, clique long",
        )
    )


def build_clique_links(cliques: DataFrame) -> DataFrame:
    """Return intra-clique links in ``LinkAccumulator`` format: each set's link count and an edge to the minimum id."""
    totals = materialise(
        cliques.groupBy("clique").agg(
            F.min("id").alias("root"), F.sum("copies").alias("everyone")
        )
    )
    n_links = (F.col("everyone") - F.col("copies")).alias("n_links")
    return cliques.join(broadcast_if_small(totals), "clique").select(
        "id", "root", n_links
    )


def mark_dominant_cliques(buckets: DataFrame, cliques: DataFrame | None) -> DataFrame:
    """Add each set's ``clique`` and flag the members of each bucket's largest clique.

    ``settled`` is true for those members, and ``n_settled`` is that clique's size within the bucket.
    """
    if cliques is None:
        return buckets.withColumns(
            {
                "clique": F.lit(None).cast("long"),
                "settled": F.lit(False),
                "n_settled": F.lit(0),
            }
        )
    with_cliques = materialise(
        buckets.join(broadcast_if_small(cliques.drop("copies")), "id", "left")
    )
    clique_sizes = (
        with_cliques.filter(F.col("clique").isNotNull())
        .groupBy("bucket", "clique")
        .count()
    )
    dominant_cliques = materialise(
        clique_sizes.groupBy("bucket").agg(
            F.max(F.struct("count", "clique")).alias("largest")
        )
    )
    is_dominant = is_same_clique(F.col("clique"), F.col("largest.clique"))
    dominant_size = F.coalesce("largest.count", F.lit(0))
    joined = with_cliques.join(broadcast_if_small(dominant_cliques), "bucket", "left")
    return joined.withColumns(
        {"settled": is_dominant, "n_settled": dominant_size}
    ).drop("largest")


def is_same_clique(left: Column, right: Column) -> Column:
    return F.coalesce(left == right, F.lit(False))
