"""Cluster linked rows into connected components using distributed graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcoder.llm.arrays import mix64, union_sets
from chartcoder.llm.tables import broadcast_if_small, materialise

EDGES_PER_TASK = 2**18
LINKS_SCHEMA = "id long, root long, n_links long"


def min_id_per_component(ids: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return, for each row, the minimum id among the rows with the same root."""
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return min_ids[roots]


class LinkAccumulator:
    """Aggregates the links within a batch into one row per linked row. Requires ``id`` and ``copies`` columns."""

    def __init__(self, batch: pa.RecordBatch):
        self._ids = batch["id"].to_numpy()
        self._copies = batch["copies"].to_numpy()
        self._roots = np.arange(len(batch))
        self._n_links = np.zeros(len(batch), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between row indices. Each link counts once per copy of the row at its other end."""
        np.add.at(self._n_links, left, self._copies[right])
        np.add.at(self._n_links, right, self._copies[left])
        union_sets(self._roots, left, right)

    def rows(self) -> pa.RecordBatch:
        """Return each linked row's link count and one edge to its component's root, which preserves connectivity."""
        links = {
            "id": self._ids,
            "root": min_id_per_component(self._ids, self._roots),
            "n_links": self._n_links,
        }
        return pa.record_batch(links).filter(self._n_links > 0)


def _rebatch(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > target_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _find_local_roots(edges: DataFrame, edges_per_task: int, seed: int) -> DataFrame:
    """Map each node to a randomly chosen representative of its component within each chunk of ``edges``."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch(batches, edges_per_task):
            nodes, endpoints = np.unique(
                np.concatenate([chunk["node"], chunk["other"]]), return_inverse=True
            )
            order = np.argsort(mix64(mix64(nodes.view(np.uint64)) + seed))
            roots = np.arange(len(nodes))
            union_sets(roots, *np.argsort(order)[endpoints].reshape(2, -1))
            yield pa.record_batch({"node": nodes[order], "root": nodes[order][roots]})

    return edges.mapInArrow(label_partition, "node long, root long")


def _roots(edges: DataFrame, edges_per_task: int, depth: int = 0) -> DataFrame:
    """Map each node to an arbitrary representative of its connected component.

    Each level contracts every node with its neighbourhood, which removes a constant fraction of the nodes on any graph.
    Edges are range-partitioned to avoid skew: a high-degree node's edges are spread over as many tasks as needed.
    """
    n_tasks = -(-2 * edges.count() // edges_per_task)
    if n_tasks <= 1:
        return materialise(_find_local_roots(edges.coalesce(1), edges_per_task, depth))
    symmetric_edges = edges.union(edges.select("other", "node"))
    partitioned_edges = symmetric_edges.repartitionByRange(
        n_tasks, "node", "other"
    ).sortWithinPartitions("node")
    local_roots = materialise(
        _find_local_roots(partitioned_edges, edges_per_task, depth)
    )
    min_roots = materialise(local_roots.groupBy("node").agg(F.min("root").alias("via")))
    contracted_edges = (
        local_roots.join(min_roots, "node")
        .filter(F.col("root") != F.col("via"))
        .select("root", "via")
        .distinct()
    )
    contracted_roots = _roots(
        materialise(contracted_edges.toDF("node", "other")), edges_per_task, depth + 1
    ).toDF("via", "root")
    return materialise(
        min_roots.join(contracted_roots, "via", "left").select(
            "node", F.coalesce("root", "via").alias("root")
        )
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest reachable node. ``edges`` must have two long columns.

    Each task holds at most about ``edges_per_task`` edges in memory, and nothing is collected to the driver.
    """
    roots = _roots(edges.toDF("node", "other"), edges_per_task)
    component_ids = materialise(
        roots.groupBy("root").agg(F.min("node").alias("component"))
    )
    return roots.join(component_ids, "root").select("node", "component")


def assign_class_ids(
    records: DataFrame, distinct_records: DataFrame, links: DataFrame
) -> DataFrame:
    """Assign each record its ``class_id``, the minimum id in its connected component, and its link count.

    ``records`` has ``id`` and ``key``, where duplicates share a key. ``distinct_records`` has one row per ``key`` with
    its minimum ``id`` and its number of ``copies``. ``links`` holds the aggregated links between those ids.
    """
    edges = links.filter(F.col("id") != F.col("root")).select("id", "root")
    # A union and a single groupBy replace two outer joins.
    unioned = (
        distinct_records.select("id", "key", (F.col("copies") - 1).alias("n_links"))
        .unionByName(links.select("id", "n_links"), allowMissingColumns=True)
        .unionByName(
            connected_components(edges).toDF("id", "class_id"), allowMissingColumns=True
        )
    )
    aggregated = unioned.groupBy("id").agg(
        F.max("key").alias("key"),
        F.coalesce(F.max("class_id"), "id").alias("class_id"),
        F.sum("n_links").alias("n_links"),
    )
    linked = materialise(aggregated.filter(F.col("n_links") > 0).drop("id"))
    return records.join(broadcast_if_small(linked), "key", "left").select(
        "id",
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
