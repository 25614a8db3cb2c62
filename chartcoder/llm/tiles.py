"""All-pairs comparison within buckets of any size, using bounded tasks and without materializing the pairs.

Each bucket is split into slices, and each pair of slices forms a tile. Every pair of rows in a bucket is compared in
exactly one tile.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcoder.llm.arrays import split_by_cost, concat_ranges, run_start_mask

# The ``side`` value in a diagonal tile, which pairs a slice with itself. Other tiles use -1 and 1.
BOTH_SIDES = 0

_PAIRS_PER_CHUNK = 2**16


def hash_slice_index(id_col: Column, n_slices: Column) -> Column:
    """Assign a row to one of ``n_slices`` uniform slices. Slices are ranges of the same hash, so finer splits nest."""
    return F.floor(F.pmod(F.xxhash64(id_col), F.lit(2**32)) / 2**32 * n_slices)


def tile_assignment_columns(
    row_slice: Column, other_slice: Column, *bucket_columns: str
) -> dict[str, Column]:
    """Build the ``tile`` and ``side`` columns that route a row in ``row_slice`` to its tile with ``other_slice``."""
    return {
        "tile": F.xxhash64(
            *bucket_columns,
            F.least(row_slice, other_slice),
            F.greatest(row_slice, other_slice)
        ),
        "side": F.when(row_slice < other_slice, -1)
        .when(row_slice > other_slice, 1)
        .otherwise(BOTH_SIDES)
        .cast("byte"),
    }


def replicate_to_tiles(
    rows: DataFrame,
    slice_rows: int,
    is_resolved: Column | bool = False,
    n_resolved: Column | int = 0,
) -> DataFrame:
    """Replicate each row to its tiles, replacing ``bucket`` and ``bucket_size`` with ``tile`` and ``side``.

    The input must also have an ``id`` column. The ``n_resolved`` rows of a bucket flagged by ``is_resolved`` are
    placed in separate slices and compared only with unresolved rows.
    """
    is_resolved = F.lit(is_resolved)
    n_resolved = F.lit(n_resolved)
    id_col = F.col("id")
    n_unresolved_slices = F.ceil((F.col("bucket_size") - n_resolved) / slice_rows)
    n_resolved_slices = F.ceil(n_resolved / slice_rows)
    row_slice = F.when(
        is_resolved, n_unresolved_slices + hash_slice_index(id_col, n_resolved_slices)
    ).otherwise(hash_slice_index(id_col, n_unresolved_slices))
    n_replicas = F.when(is_resolved, n_unresolved_slices).otherwise(
        n_unresolved_slices + n_resolved_slices
    )
    replicated_df = rows.withColumn(
        "other", F.explode(F.when(n_replicas > 0, F.sequence(F.lit(0), n_replicas - 1)))
    )
    return replicated_df.withColumns(
        tile_assignment_columns(row_slice, F.col("other"), "bucket")
    ).drop("bucket", "bucket_size", "other")


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that no group spans two batches. Group sizes must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def map_tiles(
    rows: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``kernel`` to batches of complete tiles, sorted by ``tile``, ``side`` and ``id``."""
    sorted_df = rows.repartition("tile").sortWithinPartitions("tile", "side", "id")
    return sorted_df.mapInArrow(
        lambda batches: map(kernel, rebatch_by_group(batches, "tile")), schema
    )


def iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the candidate pairs in a batch of tiles, in chunks of bounded size."""
    tiles = batch["tile"].to_numpy()
    sides = batch["side"].to_numpy()
    tile_keys = 3 * np.cumsum(run_start_mask(tiles))
    ends = np.searchsorted(tiles, tiles, "right")
    right_side_starts = np.searchsorted(tile_keys + sides, tile_keys + 1)
    starts = np.select(
        [sides == BOTH_SIDES, sides < BOTH_SIDES],
        [np.arange(len(tiles)) + 1, right_side_starts],
        ends,
    )
    counts = ends - starts
    for chunk in split_by_cost(counts, _PAIRS_PER_CHUNK):
        yield np.repeat(
            np.arange(chunk.start, chunk.stop), counts[chunk]
        ), concat_ranges(starts[chunk], counts[chunk])
