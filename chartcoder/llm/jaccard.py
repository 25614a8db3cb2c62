"""Jaccard similarity self-join on word shingles, using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

1. Compute a MinHash sketch for each distinct shingle set. Each MinHash value is a token sampled from the set, and two
   sets share it with a probability equal to their similarity.
2. Recursively split the sets into buckets on sampled tokens until the buckets are small. All runs needed for the
   target recall are processed together, with one shuffle of ids per level.
3. A bucket that stays large after splitting consists of near-duplicates. The members close to one centre form a
   clique, whose links are counted without pairwise comparisons (see ``cliques``).
4. Compare all other pairs in a bucket by brute force on their sketches, producing cells (groups of candidate sets).
5. Verify the texts in those cells exactly, in blocks of bounded size, comparing each pair at most once.

No step emits pairs: each task aggregates its links into a count and one edge per set.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcoder.llm.arrays import (
    Ragged,
    odd_multipliers,
    split_by_cost,
    run_start_mask,
    mix64,
    union_sets,
)
from chartcoder.llm.cliques import (
    build_clique_links,
    find_cliques,
    is_same_clique,
    mark_dominant_cliques,
)
from chartcoder.llm.components import (
    LINKS_SCHEMA,
    LinkAccumulator,
    assign_class_ids,
    min_id_per_component,
)
from chartcoder.llm.tables import (
    quoted_col,
    select_unique_texts,
    broadcast_if_small,
    deduplicate_by_id,
    materialise,
    temporary_tables,
)
from chartcoder.llm.texts import (
    SHINGLE_WORDS,
    map_texts,
    shingle_sets,
    shingle_hashes,
    repartition_texts,
    word_hashes,
)
from chartcoder.llm.tiles import (
    BOTH_SIDES,
    map_tiles,
    tile_assignment_columns,
    replicate_to_tiles,
    hash_slice_index,
    iter_tile_pairs,
)

# A sketch stores one byte per MinHash value. Each split level samples from its own lanes (byte ranges) of the sketch.
_SKETCH_BYTES = 128
_LANE_BYTES = 8

# A pair is verified unless its estimated similarity is this many standard deviations below the threshold.
_SKETCH_MARGIN = 4

_MAX_BLOCK_SETS = 512
_MATRIX_CELLS = 2**21
_WORDS_PER_CHUNK = 2**18


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Similarity criteria, target recall, and bucket and block size limits for the join."""

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    recall: float = 0.99
    bucket_sets: int = 512
    block_words: int = 2**18
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.2 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in [0.2, 1] and recall in (0, 1)")

    @property
    def tokens_per_split(self) -> int:
        """The largest number of tokens per split that still keeps most similar pairs in the same bucket."""
        return max(
            n_tokens
            for n_tokens in range(1, 5)
            if n_tokens == 1 or self.threshold**n_tokens >= 0.6
        )

    @property
    def branches(self) -> int:
        """The number of independent splits per bucket, set so a similar pair collides more than once on average."""
        return math.ceil(1.25 / self.threshold**self.tokens_per_split)

    @property
    def runs(self) -> int:
        """The number of runs needed to find a pair at the threshold with probability ``recall``, at any split depth.

        The paths that a pair shares form a branching process, whose extinction probability is a fixed point.
        """
        collision_prob, extinction_prob = self.threshold**self.tokens_per_split, 0.0
        for _ in range(1000):
            extinction_prob = (
                1 - collision_prob + collision_prob * extinction_prob
            ) ** self.branches
        return next(
            n_runs for n_runs in count(1) if extinction_prob**n_runs <= 1 - self.recall
        )


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    row_bytes = matrix.shape[1] * matrix.itemsize
    return pa.Array.from_buffers(
        pa.binary(row_bytes), len(matrix), [None, pa.py_buffer(matrix)]
    ).cast(pa.binary())


def _compute_sketches(texts: pa.Array, settings: SimilarityJoinSettings) -> pa.Array:
    words = word_hashes(texts)
    sets, _ = shingle_hashes(words, settings.shingle_words).distinct()
    n_roots = settings.runs * settings.branches
    multipliers = odd_multipliers(
        _SKETCH_BYTES + n_roots * settings.tokens_per_split, settings.seed
    )
    tokens = sets.values.astype(np.uint32)
    min_hashes = np.column_stack(
        [
            np.minimum.reduceat(tokens * multiplier, sets.offsets[:-1])
            for multiplier in multipliers
        ]
    )
    # The first split covers the whole corpus and uses full-width MinHash values, so most sets get singleton buckets.
    root_buckets = np.arange(n_roots, dtype=np.uint64)
    for sampled_tokens in np.hsplit(
        min_hashes[:, _SKETCH_BYTES:], settings.tokens_per_split
    ):
        root_buckets = mix64(mix64(root_buckets) + sampled_tokens)
    digests = np.column_stack(
        [sets.sums(), Ragged(mix64(sets.values), sets.offsets).sums()]
    )
    fields = {
        "key": _to_binary_array(digests),
        "n_words": words.sizes,
        "size": sets.sizes,
        "sketch": _to_binary_array(
            min_hashes[:, :_SKETCH_BYTES].astype(np.uint8, order="C")
        ),
        "roots": pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * n_roots, root_buckets.view(np.int64).ravel()
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _build_sketch_table(
    texts: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    schema = "key binary, n_words long, size long, sketch binary, roots array<long>"
    sketch_struct = map_texts(
        F.col("text"), lambda: partial(_compute_sketches, settings=settings), schema
    )
    return (
        repartition_texts(texts)
        .select("id", sketch_struct.alias("set"))
        .select("id", "set.*")
    )


def _child_buckets(depth: int, settings: SimilarityJoinSettings) -> Column:
    """Return a set's child buckets. The parent bucket determines the sketch positions, so its members use the same ones."""

    def sample_token(branch: int, slot: int) -> Column:
        lane_start = (
            (depth * settings.tokens_per_split + slot) * _LANE_BYTES % _SKETCH_BYTES
        )
        lane_offset = F.pmod(
            F.pmod(F.xxhash64("bucket", F.lit(slot)), F.lit(_LANE_BYTES)) + branch,
            F.lit(_LANE_BYTES),
        )
        return F.substring("sketch", (lane_offset + lane_start + 1).cast("int"), 1)

    slots = range(settings.tokens_per_split)
    branches = range(settings.branches)
    return F.array(
        *(
            F.xxhash64(
                "bucket", F.lit(branch), *(sample_token(branch, slot) for slot in slots)
            )
            for branch in branches
        )
    )


def _build_leaf_buckets(
    distinct_sets: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Split buckets until each is small, or so uniform that splitting no longer reduces the number of pairs."""
    paths = distinct_sets.select(
        "id", F.explode("roots").alias("bucket"), F.lit(math.inf).alias("parent_size")
    )
    bucket_size = F.col("bucket_size")
    should_split = (bucket_size > settings.bucket_sets) & (
        bucket_size * math.sqrt(settings.branches) < F.col("parent_size")
    )
    leaves = []
    for depth in count():
        bucket_counts = materialise(
            paths.groupBy("bucket")
            .agg(F.count("*").alias("bucket_size"))
            .filter(bucket_size > 1)
        )
        bucketed = materialise(paths.join(broadcast_if_small(bucket_counts), "bucket"))
        leaves.append(bucketed.filter(~should_split).drop("parent_size"))
        if bucketed.filter(should_split).isEmpty():
            return reduce(DataFrame.unionByName, leaves)
        to_split = distinct_sets.select("id", "sketch").join(
            broadcast_if_small(bucketed.filter(should_split)), "id"
        )
        children = F.explode(_child_buckets(depth, settings)).alias("bucket")
        paths = to_split.select(
            "id", children, bucket_size.cast("double").alias("parent_size")
        )


def _prefilter_tiles(batch: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Group each tile's sets into candidate cells by merging the pairs that pass the size and sketch filters."""
    ids = batch["id"].to_numpy()
    sizes = batch["size"].to_numpy()
    sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8).reshape(
        -1, _SKETCH_BYTES
    )
    min_matches = _SKETCH_BYTES * threshold - _SKETCH_MARGIN * math.sqrt(
        _SKETCH_BYTES * threshold * (1 - threshold)
    )
    roots = np.arange(len(batch))
    for left, right in iter_tile_pairs(batch):
        passes_size_filter = (
            np.minimum(sizes[left], sizes[right])
            / np.maximum(sizes[left], sizes[right])
            >= threshold
        )
        needs_comparison = passes_size_filter & (roots[left] != roots[right])
        left = left[needs_comparison]
        right = right[needs_comparison]
        is_candidate = (sketches[left] == sketches[right]).sum(
            axis=1, dtype=np.uint8
        ) >= min_matches
        union_sets(roots, left[is_candidate], right[is_candidate])
    leader_ids = min_id_per_component(ids, roots)
    cells = batch.select(["id", "copies", "n_words", "clique", "tile"]).append_column(
        "leader", pa.array(leader_ids)
    )
    return cells.filter(np.bincount(roots)[roots] > 1)


def _block_load_fraction(settings: SimilarityJoinSettings) -> Column:
    """Return the fraction of a block's capacity that a set's text occupies."""
    return F.greatest(
        F.col("n_words") / settings.block_words, F.lit(1 / _MAX_BLOCK_SETS)
    )


def _find_large_bucket_cliques(
    buckets: DataFrame,
    distinct_sets: DataFrame,
    texts: DataFrame,
    settings: SimilarityJoinSettings,
) -> DataFrame | None:
    """Find the cliques in oversized buckets, or return None if no bucket is oversized."""
    oversized_buckets = buckets.filter(F.col("bucket_size") > settings.bucket_sets)
    if oversized_buckets.isEmpty():
        return None
    sets = distinct_sets.select(
        "id", "copies", _block_load_fraction(settings).alias("load")
    )
    return find_cliques(
        oversized_buckets, sets, texts, settings.threshold, settings.shingle_words
    )


def _build_candidate_cells(
    buckets: DataFrame, distinct_sets: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    leaves = distinct_sets.drop("key", "roots").join(broadcast_if_small(buckets), "id")
    tiled_sets = replicate_to_tiles(
        leaves, settings.bucket_sets, F.col("settled"), F.col("n_settled")
    )
    prefilter = partial(_prefilter_tiles, threshold=settings.threshold)
    schema = "id long, copies long, n_words long, clique long, tile long, leader long"
    return materialise(
        map_tiles(tiled_sets.drop("settled", "n_settled"), prefilter, schema)
    )


def _assign_verification_tiles(
    cells: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Assign each candidate to one block, co-located with its likely matches, and pair the blocks that share a cell.

    Each clique gets dedicated blocks, which are not paired with each other.
    """
    group_key = F.xxhash64(F.coalesce("clique", F.min("leader")), F.isnull("clique"))
    candidates = materialise(
        cells.groupBy("id", "copies", "n_words", "clique").agg(group_key.alias("home"))
    )
    block_counts = candidates.groupBy("home").agg(
        F.ceil(F.sum(_block_load_fraction(settings))).alias("n_blocks")
    )
    large_groups = materialise(block_counts.filter(F.col("n_blocks") > 1))
    block_id = F.xxhash64(
        "home", hash_slice_index(F.col("id"), F.coalesce("n_blocks", F.lit(1)))
    )
    blocks = candidates.join(broadcast_if_small(large_groups), "home", "left").select(
        "id", "copies", "n_words", block_id.alias("block")
    )
    grouped_by_cell = (
        cells.select("id", "clique", "tile", "leader")
        .join(blocks, "id")
        .groupBy("tile", "leader")
    )
    block_pairs = (
        grouped_by_cell.agg(F.collect_set(F.struct("block", "clique")).alias("blocks"))
        .select(F.inline("blocks"), "blocks")
        .select("block", "clique", F.explode("blocks").alias("other"))
        .filter(~is_same_clique(F.col("clique"), F.col("other.clique")))
        .select("block", F.col("other.block").alias("other"))
        .distinct()
    )
    tile_assignments = blocks.join(block_pairs, "block").withColumns(
        tile_assignment_columns(F.col("block"), F.col("other"))
    )
    return materialise(tile_assignments.drop("block", "other"))


def _intersection_sizes(sets: Ragged, rows: slice, columns: slice) -> np.ndarray:
    """Compute the pairwise intersection sizes of two ranges of sets by multiplying their incidence matrices."""
    order = np.argsort(sets.values)
    is_run_start = run_start_mask(sets.values[order])
    is_repeated = ~(is_run_start & np.roll(is_run_start, -1))
    tokens = np.cumsum(is_run_start[is_repeated]) - 1
    set_indices = sets.owners[order[is_repeated]]
    sizes = sets.sizes
    chunk_width = max(_MATRIX_CELLS // len(sizes), 1)
    overlaps = np.zeros((len(sizes[rows]), len(sizes[columns])))
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(tokens // chunk_width)), len(tokens)]
    ):
        incidence = np.zeros(
            (len(sizes), tokens[end - 1] % chunk_width + 1), np.float32
        )
        incidence[set_indices[start:end], tokens[start:end] % chunk_width] = 1
        overlaps += incidence[rows] @ incidence[columns].T
    return overlaps


def _find_similar_pairs(
    sets: Ragged, sides: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in one tile whose exact Jaccard similarity meets the threshold."""
    rows = slice(0, np.searchsorted(sides, BOTH_SIDES, "right"))
    columns = slice(np.searchsorted(sides, BOTH_SIDES), len(sides))
    overlaps = _intersection_sizes(sets, rows, columns)
    sizes = sets.sizes
    left, right = np.nonzero(
        overlaps / (sizes[rows, None] + sizes[columns] - overlaps) >= threshold
    )
    right = right + columns.start
    return left[left < right], right[left < right]


def _verify_tiles(
    batch: pa.RecordBatch, settings: SimilarityJoinSettings
) -> pa.RecordBatch:
    accumulator = LinkAccumulator(batch)
    sides = batch["side"].to_numpy()
    tile_bounds = np.append(
        np.flatnonzero(run_start_mask(batch["tile"].to_numpy())), len(batch)
    )
    for chunk in split_by_cost(
        Ragged(batch["n_words"].to_numpy(), tile_bounds).sums(), _WORDS_PER_CHUNK
    ):
        first_row = tile_bounds[chunk.start]
        values, offsets = shingle_sets(
            batch["text"][first_row : tile_bounds[chunk.stop]], settings.shingle_words
        )
        for start, end in pairwise(tile_bounds[chunk.start : chunk.stop + 1]):
            tile_offsets = offsets[start - first_row : end - first_row + 1]
            sets = Ragged(
                values[tile_offsets[0] : tile_offsets[-1]],
                tile_offsets - tile_offsets[0],
            )
            left, right = _find_similar_pairs(
                sets, sides[start:end], settings.threshold
            )
            accumulator.add(start + left, start + right)
    return accumulator.rows()


def _compute_classes(texts: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    sketches = materialise(_build_sketch_table(texts, settings))
    key_counts = sketches.groupBy("key").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    )
    with_counts = sketches.join(
        broadcast_if_small(materialise(key_counts.filter(F.col("copies") > 1))),
        "key",
        "left",
    )
    distinct_sets = materialise(
        with_counts.filter(F.coalesce("first", "id") == F.col("id"))
        .drop("first")
        .fillna({"copies": 1})
    )
    buckets = _build_leaf_buckets(distinct_sets, settings)
    cliques = _find_large_bucket_cliques(buckets, distinct_sets, texts, settings)
    cells = _build_candidate_cells(
        mark_dominant_cliques(buckets, cliques), distinct_sets, settings
    )
    tiled_texts = texts.join(
        broadcast_if_small(_assign_verification_tiles(cells, settings)), "id"
    )
    links = materialise(
        map_tiles(tiled_texts, partial(_verify_tiles, settings=settings), LINKS_SCHEMA)
    )
    return assign_class_ids(
        sketches,
        distinct_sets,
        links if cliques is None else links.union(build_clique_links(cliques)),
    )


def jaccard_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: SimilarityJoinSettings = SimilarityJoinSettings(),
) -> DataFrame:
    """Cluster documents by linking those whose lower-cased word shingle sets meet the Jaccard similarity threshold.

    Returns the id, ``class_id`` (the minimum id in the connected component) and ``n_links`` (the number of other
    documents linked to it). There are no false positives. A pair at the threshold is found with probability at least
    ``settings.recall``, a more similar pair almost surely, and exact duplicates always. Results are deterministic.

    A text shorter than one shingle is treated as a single shingle, so it links only to its duplicates; null and blank
    texts count as duplicates of each other. Rows with a null id are dropped. Rows are deduplicated by id, keeping the
    smallest text. Other columns are ignored, and an empty input gives an empty result.
    """
    with temporary_tables(docs.sparkSession) as retain_table:
        classes = retain_table(
            _compute_classes(
                select_unique_texts(docs, id_column, text_column), settings
            )
        )
    return classes.withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: SimilarityJoinSettings = SimilarityJoinSettings(),
) -> DataFrame:
    """Keep only the document with the minimum id in each ``jaccard_classes`` cluster, preserving all columns."""
    docs = deduplicate_by_id(docs, id_column, text_column)
    classes = jaccard_classes(docs, id_column, text_column, settings).toDF(
        "id", "class_id", "n_links"
    )
    duplicates = classes.filter(F.col("id") != F.col("class_id")).select(
        F.col("id").alias(id_column)
    )
    return docs.join(broadcast_if_small(duplicates), id_column, "left_anti").select(
        *map(quoted_col, docs.columns)
    )
