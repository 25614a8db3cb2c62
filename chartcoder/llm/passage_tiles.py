"""Compare passages with those of every earlier text in a tile, stopping at the first near-duplicate.

A row holds the ``2 * width - 1`` shingles around an anchor, covering every passage that contains it. Start offsets
are relative to the first of these shingles, so the passages of two rows are aligned when their offsets are equal.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from chartcoder.llm.arrays import split_by_cost, concat_ranges, run_start_mask

_PAIRS_PER_CHUNK = 2**13
_ROWS_PER_CHUNK = 2**11
_MARKS = 2**10


def are_near_duplicates(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the passage pairs that reach the Jaccard ``threshold`` and begin and end with shared words.

    Passages are given as rows of shingles. Without the boundary check, the similarity tolerance would extend a
    match into the text on either side of a duplicate.
    """
    # Tag the side in the lowest bit, so that a single sort gives both the union and the intersection.
    tagged = np.stack([left << 1, right << 1 | 1])
    is_match = np.ones(len(left), bool)
    for boundary in (0, -1):
        mismatched = np.flatnonzero(
            is_match & (left[:, boundary] != right[:, boundary])
        )
        is_match[mismatched] = (
            tagged[:, mismatched] ^ tagged[::-1, mismatched, boundary, None] == 1
        ).any(axis=(0, 2))
    merged = np.concatenate(tagged[:, is_match], axis=1)
    merged.sort(axis=1)
    adjacent_xor = merged[:, 1:] ^ merged[:, :-1]
    intersection = (adjacent_xor == 1).sum(axis=1, dtype=np.int32)
    union = (adjacent_xor > 1).sum(axis=1, dtype=np.int32) + 1
    is_match[is_match] = intersection / union >= threshold
    return is_match


def _prefilter_starts(
    shingles: np.ndarray, tiles: np.ndarray, width: int, threshold: float
) -> np.ndarray:
    """Return a mask of the starts in each row that can still reach the threshold, given shingles unique in the tile."""
    keys = (shingles + tiles.astype(np.uint32)[:, None]).ravel()
    sorted_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    is_first = run_start_mask(sorted_keys >> 32)
    is_unique = np.empty(len(keys), bool)
    is_unique[sorted_keys.astype(np.uint32)] = is_first & np.roll(is_first, -1)
    unique_counts = np.cumulative_sum(
        is_unique.reshape(shingles.shape), axis=1, dtype=np.int32, include_initial=True
    )
    return (
        width - unique_counts[:, width:] + unique_counts[:, :width]
    ) / width >= threshold


def _earlier_row_ranges(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's half-open range of candidate rows in the same tile that have a smaller id."""
    tile_offsets = 3 * np.cumsum(run_start_mask(batch["tile"].to_numpy()))
    sides = batch["side"].to_numpy()
    _, ranks = np.unique(batch["id"].to_numpy(), return_inverse=True)
    sort_keys = (tile_offsets + sides) * len(batch) + ranks
    opposite_keys = (tile_offsets - sides) * len(batch)
    return np.searchsorted(sort_keys, opposite_keys), np.searchsorted(
        sort_keys, opposite_keys + ranks
    )


def _match_chunk(batch: pa.RecordBatch, width: int, threshold: float) -> pa.RecordBatch:
    def starts_between(min_column: str, max_column: str) -> np.ndarray:
        all_starts = np.arange(width)[:, None]
        return (batch[min_column].to_numpy() <= all_starts) & (
            all_starts <= batch[max_column].to_numpy()
        )

    n_rows = len(batch)
    shingles = np.frombuffer(b"".join(batch["shingles"].to_pylist()), "<u4").reshape(
        n_rows, -1
    )
    passages = sliding_window_view(shingles, width, axis=1)
    can_match = _prefilter_starts(
        shingles, batch["tile"].to_numpy(), width, threshold
    ).T
    candidates = np.flatnonzero(can_match & starts_between("lowest", "highest"))
    starts, rows = np.nonzero(can_match & starts_between("first", "last"))
    cursors, ends = (
        np.searchsorted(candidates, starts * n_rows + bound[rows])
        for bound in _earlier_row_ranges(batch)
    )
    candidates %= n_rows
    # Bloom-style filter: an empty hash bucket means the row lacks the shingle, so boundaries alone prune most pairs.
    buckets = shingles % _MARKS
    has_bucket = np.zeros((n_rows, _MARKS), bool)
    has_bucket[np.arange(n_rows)[:, None], buckets] = True
    matched, step = np.zeros(len(rows), bool), 1
    while len(pending := np.flatnonzero(~matched & (cursors < ends))):
        counts = np.minimum(ends[pending] - cursors[pending], step)
        for chunk in split_by_cost(counts, _PAIRS_PER_CHUNK):
            queries = np.repeat(pending[chunk], counts[chunk])
            candidate_rows = candidates[
                concat_ranges(cursors[pending[chunk]], counts[chunk])
            ]
            for boundary in (0, width - 1):
                query_rows = rows[queries]
                positions = starts[queries] + boundary
                passes_filter = (
                    has_bucket[query_rows, buckets[candidate_rows, positions]]
                    | has_bucket[candidate_rows, buckets[query_rows, positions]]
                )
                queries = queries[passes_filter]
                candidate_rows = candidate_rows[passes_filter]
            is_match = are_near_duplicates(
                passages[rows[queries], starts[queries]],
                passages[candidate_rows, starts[queries]],
                threshold,
            )
            matched[queries[is_match]] = True
        cursors[pending] += counts
        step *= 2
    text_offsets = batch["origin"].to_numpy()[rows[matched]] + starts[matched]
    bounds = pa.array(
        np.column_stack([text_offsets, text_offsets + 1]).tolist(), pa.list_(pa.int64())
    )
    return pa.record_batch({"id": batch["id"].take(rows[matched]), "bounds": bounds})


def match_in_tiles(
    batch: pa.RecordBatch, width: int, threshold: float
) -> pa.RecordBatch:
    """Return ``id`` and ``bounds`` for each start whose passage nearly duplicates the aligned one in an earlier text.

    A row's starts from ``first`` to ``last`` are queried, and those from ``lowest`` to ``highest`` are match
    candidates for later texts. ``origin`` is the offset of the row's ``shingles`` in the text.
    """
    tile_offsets = np.append(
        np.flatnonzero(run_start_mask(batch["tile"].to_numpy())), len(batch)
    )
    chunks = (
        batch[tile_offsets[tiles.start] : tile_offsets[tiles.stop]]
        for tiles in split_by_cost(np.diff(tile_offsets), _ROWS_PER_CHUNK)
    )
    return pa.concat_batches(
        [_match_chunk(chunk, width, threshold) for chunk in chunks]
    )
