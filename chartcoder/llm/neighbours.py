"""Approximate maximum inner product search over balanced posting lists (SPANN: Chen et al., NeurIPS 2021).

Each vector is assigned to the posting list of its nearest centroid, and replicated to a few more if it lies near a
boundary. A query traverses the centroid graph and probes the lists whose distance is within a pruning ratio of the
nearest one's. That ratio is calibrated by measuring recall against brute force. Only the centroids and their graph
are broadcast; posting lists and queries are shuffled and cogrouped into cells of bounded size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcoder.llm.arrays import sizes_to_offsets, ranks_in_runs, run_start_mask
from chartcoder.llm.centroids import (
    CentroidGraph,
    CentroidMatches,
    fit_balanced_centroids,
)
from chartcoder.llm.tables import (
    broadcast_model,
    quoted_col,
    hash_sample,
    broadcast_if_small,
    deduplicate_by_id,
    materialise,
    temporary_tables,
)
from chartcoder.session import get_broadcast_limit, ensure_parallelism

_RESULT_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, sample_recall double"
)
_TOP_K_SCHEMA = "query_id long, ids array<long>, scores array<double>"

_SCORES_PER_CHUNK = 2**20
_SAMPLES_PER_LIST = 8

# Rounding in matrix products varies by position, so candidates within this tolerance of the k-th score are rescored.
_EPSILON = 1e-12


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    Centroids are fitted on about ``sample_vectors`` vectors, or on as many as fit within the broadcast limit.
    Posting lists target ``list_vectors`` vectors before replication, provided the sample supports that many
    centroids. Long lists and long query queues are split into shards of about ``cell_vectors``. The pruning ratio
    is increased until about ``calibration_queries`` queries reach ``recall`` against a full scan.
    """

    list_vectors: int = 128
    boundary_ratio: float = 1.1
    max_replicas: int = 6
    recall: float = 0.96
    sample_vectors: int = 2**16
    calibration_queries: int = 256
    cell_vectors: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class _HeadIndex:
    """Centroid graph on a unit sphere where distance preserves the inner product ranking (Bachrach et al., 2014)."""

    graph: CentroidGraph
    largest_norm: float


def _augment_vectors(vectors: np.ndarray, largest_norm: float) -> np.ndarray:
    """Scale vectors into the unit ball and append the coordinate that gives them unit norm."""
    scaled = vectors / largest_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    ).astype(np.float32)


def _augment_queries(vectors: np.ndarray) -> np.ndarray:
    return np.pad(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [(0, 0), (0, 1)]
    ).astype(np.float32)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    selected = df.select(
        quoted_col(id_column).cast("long").alias("id"),
        quoted_col(vector_column).alias("vector"),
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    # A null component makes the norm null, and in Spark NaN is larger than infinity.
    valid = selected.withColumn("norm", norm).filter(
        (F.col("norm") > 0) & (F.col("norm") < math.inf)
    )
    return deduplicate_by_id(valid, "id", "vector")


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return one row per query, sorted by query id, with its top ``k`` distinct candidates."""
    order = np.lexsort((ids, -scores, query_ids))
    order = order[run_start_mask(query_ids[order]) | run_start_mask(ids[order])]
    order = order[ranks_in_runs(query_ids[order]) < k]
    query_ids = query_ids[order]
    ids = ids[order]
    scores = scores[order]
    group_starts = np.flatnonzero(run_start_mask(query_ids))
    to_lists = partial(pa.ListArray.from_arrays, np.append(group_starts, len(order)))
    return pa.record_batch(
        {
            "query_id": query_ids[group_starts],
            "ids": to_lists(ids),
            "scores": to_lists(scores),
        }
    )


def _scan(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: pa.Table | pa.RecordBatch,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` among ``candidates`` by brute force, excluding the row with the query's own id."""
    ids = candidates["id"].to_numpy()
    vectors = _to_matrix(candidates["vector"])
    chunk_size = max(_SCORES_PER_CHUNK // len(ids), 1)
    largest_norm = np.linalg.norm(vectors, axis=1).max()
    for start in range(0, len(query_ids), chunk_size):
        chunk_ids, chunk = (
            query_ids[start : start + chunk_size],
            queries[start : start + chunk_size],
        )
        approx_scores = np.where(chunk_ids[:, None] == ids, -np.inf, chunk @ vectors.T)
        kth = max(len(ids) - k, 0)
        cutoff = np.partition(approx_scores, kth, axis=1)[
            :, kth
        ] - _EPSILON * largest_norm * np.linalg.norm(chunk, axis=1)
        query_idx, vector_idx = np.nonzero(
            (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
        )
        # Sum in component order so that a pair gets the same score wherever it is computed.
        scores = sum(
            left[query_idx] * right[vector_idx]
            for left, right in zip(chunk.T, vectors.T)
        )
        yield _select_top_k(chunk_ids[query_idx], ids[vector_idx], scores, k)


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge each query's partial results in a streaming pass, so that a query may have any number of rows."""

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            parts = [*pending, batch]
            query_ids = np.concatenate(
                [
                    np.repeat(part["query_id"], part["ids"].value_lengths())
                    for part in parts
                ]
            )
            ids, scores = (
                np.concatenate([part[name].flatten() for part in parts])
                for name in ("ids", "scores")
            )
            merged = _select_top_k(query_ids, ids, scores, k)
            yield merged[:-1]
            pending = [merged[-1:]]
        yield from pending

    return (
        candidates.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_batches, _TOP_K_SCHEMA)
    )


def _assign_posting_lists(
    broadcast_index: Broadcast,
    match_centroids: Callable[[_HeadIndex, np.ndarray], CentroidMatches],
) -> Column:
    """Return a column with the ids of the posting lists that ``match_centroids`` selects for each vector."""

    @F.arrow_udf("array<int>")
    def find_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_size = broadcast_index.value.graph.points_at_once
        for vectors in batches:
            for start in range(0, len(vectors), chunk_size):
                matches = match_centroids(
                    broadcast_index.value,
                    _to_matrix(vectors[start : start + chunk_size]),
                )
                yield pa.ListArray.from_arrays(
                    sizes_to_offsets(np.bincount(matches.point)),
                    matches.centroid.astype(np.int32),
                )

    return find_lists("vector")


def _fit_head_index(
    vectors: DataFrame,
    n_vectors: int,
    dimensions: int,
    largest_norm: float,
    settings: IndexSettings,
) -> _HeadIndex:
    sample_limit = min(
        settings.sample_vectors,
        get_broadcast_limit(vectors.sparkSession) // (16 * dimensions),
    )
    sample = hash_sample(
        vectors, F.col("id"), n_vectors, max(sample_limit, settings.calibration_queries)
    ).select("vector")
    # Deduplicate before fitting: no centroids can separate identical vectors, so their list is sharded instead.
    points = np.unique(
        _augment_vectors(_to_matrix(sample.toArrow()["vector"]), largest_norm), axis=0
    )
    n_lists = max(
        min(n_vectors // settings.list_vectors, len(points) // _SAMPLES_PER_LIST), 1
    )
    centroids = fit_balanced_centroids(
        points, n_lists, np.random.default_rng(settings.seed)
    )
    return _HeadIndex(CentroidGraph.build(centroids), largest_norm)


def _calibrate_pruning_ratio(
    postings: DataFrame,
    queries: DataFrame,
    head_index: _HeadIndex,
    k: int,
    settings: IndexSettings,
) -> tuple[float, float]:
    """Return the smallest pruning ratio at which sampled queries reach the target recall, and the measured recall."""
    sample = (
        queries.orderBy(F.xxhash64("id"), "id")
        .limit(settings.calibration_queries)
        .toArrow()
        .sort_by("id")
    )
    query_ids = sample["id"].to_numpy()
    vectors = _to_matrix(sample["vector"])

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _scan(query_ids, vectors, batch, k)

    ground_truth = _merge_top_k(
        postings.select("id", "vector").mapInArrow(scan_partition, _TOP_K_SCHEMA), k
    )
    # Safe to broadcast and collect: there are at most k rows per sampled query.
    true_postings = postings.join(
        F.broadcast(ground_truth.select("query_id", F.explode("ids").alias("id"))), "id"
    )
    neighbours = true_postings.select("query_id", "lists").collect()
    points = _augment_queries(vectors)
    chunk_size = head_index.graph.points_at_once

    def compute_required_ratios(ratio: float) -> np.ndarray:
        probe_ratios = {}
        for start in range(0, len(points), chunk_size):
            matches = head_index.graph.search(points[start : start + chunk_size], ratio)
            probe_ratios.update(
                zip(
                    zip(
                        query_ids[start + matches.point].tolist(),
                        matches.centroid.tolist(),
                    ),
                    matches.ratios(),
                )
            )
        return np.array(
            [
                min(
                    probe_ratios.get((query_id, list_id), math.inf)
                    for list_id in list_ids
                )
                for query_id, list_ids in neighbours
            ]
            or [1]
        )

    # A pruned graph search may miss a few lists that the full search reaches, so measure recall at each ratio.
    required_ratios = compute_required_ratios(math.inf)
    for quantile in np.linspace(settings.recall, 1, 9):
        ratio = float(np.quantile(required_ratios, quantile, method="higher"))
        if (
            recall := float(np.mean(compute_required_ratios(ratio) <= ratio))
        ) >= settings.recall:
            return ratio, recall
    return math.inf, 1.0


def _posting_list_sizes(postings: DataFrame, n_lists: int) -> np.ndarray:
    """Count the vectors in each posting list, excluding replicas."""
    counts = postings.groupBy(F.col("lists")[0]).count().toArrow()
    sizes = np.zeros(n_lists, np.int64)
    sizes[counts[0].to_numpy()] = counts[1].to_numpy()
    return sizes


def _search_posting_lists(
    postings: DataFrame, probes: DataFrame, k: int, cell_vectors: int
) -> DataFrame:
    """Score each shard of a posting list against each shard of the queries that probe it, and merge the top ``k``."""

    def explode_lists(df: DataFrame) -> DataFrame:
        return df.select("id", "vector", F.explode("lists").alias("list"))

    def count_shards(df: DataFrame, count_column: str) -> DataFrame:
        return (
            explode_lists(df)
            .groupBy("list")
            .agg(F.ceil(F.count("*") / cell_vectors).alias(count_column))
        )

    shard_counts = broadcast_if_small(
        materialise(
            count_shards(postings, "n_shards").join(
                count_shards(probes, "n_queues"), "list"
            )
        )
    )

    def group_by_cell(df: DataFrame, salt_column: str, replica_column: str):
        salted = (
            explode_lists(df)
            .join(shard_counts, "list")
            .withColumn(
                salt_column, F.pmod(F.xxhash64("id"), F.col(f"n_{salt_column}s"))
            )
        )
        replicated = salted.withColumn(
            replica_column,
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replica_column}s") - 1)),
        )
        return replicated.select("list", "shard", "queue", "id", "vector").groupBy(
            "list", "shard", "queue"
        )

    def scan_cell(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        results = [
            _select_top_k(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), k)
        ]
        if len(candidates) and len(queries):
            results += _scan(
                queries["id"].to_numpy(), _to_matrix(queries["vector"]), candidates, k
            )
        return pa.Table.from_batches(results)

    cogrouped = group_by_cell(postings, "shard", "queue").cogroup(
        group_by_cell(probes, "queue", "shard")
    )
    return _merge_top_k(cogrouped.applyInArrow(scan_cell, _TOP_K_SCHEMA), k)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by inner product, excluding the one with the query's own id.

    Returns ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id``, ``score`` (the inner product of
    the input vectors in double precision) and ``sample_recall``, the recall measured against brute force. Every
    vector is indexed. The less clustered the vectors are, the more lists must be probed to reach the target recall.
    Results are deterministic.

    A row is dropped if its id is null, or its vector is null, is zero, has a null or non-finite component, or differs
    from the most common vector length. Rows are deduplicated by id, keeping the smallest vector. Other columns are
    ignored. The result is empty if there are no vectors or no queries.
    """
    spark = vectors.sparkSession
    with temporary_tables(spark) as keep_result:
        valid_vectors = materialise(
            ensure_parallelism(_filter_valid_vectors(vectors, id_column, vector_column))
        )
        dimension_stats = valid_vectors.groupBy(
            F.size("vector").alias("dimensions")
        ).agg(F.count("*").alias("count"), F.max("norm"))
        dimensions, n_vectors, largest_norm = dimension_stats.orderBy(
            F.desc("count"), "dimensions"
        ).first() or (0, 0, 0.0)
        has_expected_size = F.size("vector") == dimensions
        valid_queries = materialise(
            _filter_valid_vectors(queries, id_column, vector_column)
            .filter(has_expected_size)
            .drop("norm")
        )
        if valid_queries.isEmpty():
            return spark.createDataFrame([], _RESULT_SCHEMA)
        head_index = _fit_head_index(
            valid_vectors.filter(has_expected_size),
            n_vectors,
            dimensions,
            largest_norm,
            settings,
        )
        broadcast_index = broadcast_model(spark, head_index)

        def assign_centroids(index: _HeadIndex, matrix: np.ndarray) -> CentroidMatches:
            points = _augment_vectors(matrix, index.largest_norm)
            return index.graph.assign(
                points, settings.boundary_ratio, settings.max_replicas
            )

        postings = materialise(
            valid_vectors.filter(has_expected_size).select(
                "id",
                "vector",
                _assign_posting_lists(broadcast_index, assign_centroids).alias("lists"),
            )
        )
        ratio, recall = _calibrate_pruning_ratio(
            postings, valid_queries, head_index, k, settings
        )
        list_sizes = _posting_list_sizes(postings, len(head_index.graph.centroids))
        probe_lists = _assign_posting_lists(
            broadcast_index,
            lambda index, matrix: index.graph.search(
                _augment_queries(matrix), ratio, list_sizes, k + 1
            ),
        )
        top_k = _search_posting_lists(
            postings,
            materialise(valid_queries.withColumn("lists", probe_lists)),
            k,
            settings.cell_vectors,
        )
        ranked = top_k.select("query_id", F.posexplode(F.arrays_zip("ids", "scores")))
        result = ranked.select(
            "query_id", F.col("pos") + 1, "col.ids", "col.scores", F.lit(recall)
        )
        return keep_result(
            result.toDF("query_id", "rank", "vec_id", "score", "sample_recall")
        )
