"""Remove passages that are exact or near duplicates of passages in an earlier document.

1. For each of several hash functions, compact windows group a text's passages by their min-hash shingle.
2. An interval join across a band's hash functions yields segments: ranges of passage start positions that share all
   of the band's min-hashes. Joining within each text first means one common shingle is not enough to pair two texts.
3. Each segment is first aligned with the earliest segment that has the same signature, so the number of candidates
   is linear, not quadratic, in the number of documents that share a passage.
4. Aligned passages are verified by comparing their shingle sets, one page of words at a time.
5. The earliest segment may be a false positive that masks a real duplicate. Candidate passages that do not match it
   exactly are therefore also grouped by a hash of all their words, so no exact duplicate is missed.
6. It may also mask a near duplicate. Each segment with words not yet removed is therefore compared with all other
   earlier segments with the same signature, in tiles of bounded size. Identical segments are deduplicated first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartcoder.llm.arrays import (
    Ragged,
    odd_multipliers,
    split_by_cost,
    range_hashes,
    concat_ranges,
    run_start_mask,
    mix64,
)
from chartcoder.llm.compact_windows import build_compact_windows, intersect_windows
from chartcoder.llm.passage_tiles import are_near_duplicates, match_in_tiles
from chartcoder.llm.tables import (
    quoted_col,
    broadcast_if_small,
    deduplicate_by_id,
    materialise,
    temporary_tables,
)
from chartcoder.llm.texts import (
    SHINGLE_WORDS,
    shingle_hashes,
    sliding_hashes,
    to_padded_bytes,
    repartition_texts,
    iter_text_chunks,
    word_bounds,
    word_hashes,
)
from chartcoder.llm.tiles import map_tiles, replicate_to_tiles

_WORD_BYTES = 4
_CONTEXT_BYTES = 2**21
_WHITESPACE = " \t\n\v\f\r"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "spans": pa.list_(_SPAN_TYPE), "n_words": pa.int64()}
)

# A segment's role among the segments with the same signature in its batch.
_ALONE, _FIRST_OF_SEVERAL, _LATER = range(3)


@dataclass(frozen=True)
class PassageSettings:
    """Settings for passage deduplication.

    A passage is ``min_words`` words long. Two passages are duplicates if the Jaccard similarity of their shingle sets
    is at least ``threshold``. A single passage exactly at the threshold becomes a candidate with probability
    ``1 - (1 - threshold**band_hashes)**bands``, 0.95 by default; longer duplicates span more passages and are more
    likely to be found. ``page_starts`` and ``slice_rows`` set the page and tile sizes used to verify candidates.
    """

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 3
    band_hashes: int = 2
    page_starts: int = 1024
    seed: int = 0
    slice_rows: int = 2048

    def __post_init__(self) -> None:
        if not (1 <= self.shingle_words <= self.min_words and 0 < self.threshold <= 1):
            raise ValueError(
                "need 1 <= shingle_words <= min_words and a threshold in (0, 1]"
            )

    @property
    def width(self) -> int:
        """Number of shingles per passage, which is also the maximum number of start positions in a segment."""
        return self.min_words - self.shingle_words + 1

    @property
    def seeks_near_repeats(self) -> bool:
        """Whether to search for near duplicates. A threshold of 1 targets exact duplicates, not reordered shingles."""
        return self.threshold < 1

    @property
    def page_words(self) -> int:
        """Number of words a page needs to cover every passage of the segments that start on it."""
        return self.page_starts + self.width + self.min_words


def _compute_segments(
    ids: np.ndarray, texts: pa.Array, settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    shingles, offsets = shingle_hashes(word_hashes(texts), settings.shingle_words)
    shingles32 = shingles.astype(np.uint32)
    multipliers = odd_multipliers(settings.bands * settings.band_hashes, settings.seed)
    for band, factors in enumerate(multipliers.reshape(settings.bands, -1)):
        by_hash = [
            build_compact_windows(Ragged(shingles32 * factor, offsets), settings.width)
            for factor in factors
        ]
        windows, signatures = intersect_windows(shingles, by_hash)
        doc_idx = np.searchsorted(offsets, windows.first, "right") - 1
        # A segment's context spans every passage containing its anchor, which is all an alignment can compare against.
        context_starts = np.maximum(
            windows.anchor - settings.width + 1, offsets[doc_idx]
        )
        context_ends = np.minimum(windows.anchor + settings.width, offsets[doc_idx + 1])
        starts = np.stack([windows.first, context_starts])
        ends = np.stack([windows.last + settings.width, context_ends])
        content_hashes, context_hashes = range_hashes(shingles, starts, ends)
        context_hashes += mix64(signatures + band) + (
            windows.first - context_starts
        ).astype(np.uint64)
        # Deduplicate segments within each text; a match is later removed from every place it occurs in that text.
        dedup_keys = content_hashes + mix64(doc_idx.astype(np.uint64))
        _, unique_idx, counts = np.unique(
            dedup_keys, return_index=True, return_counts=True
        )
        positions = {
            name: (pos - offsets[doc_idx])[unique_idx].astype(np.int32)
            for name, pos in windows._asdict().items()
        }
        band_signatures = (signatures[unique_idx] + band).view(np.int64)
        context_cols = {
            "context": context_hashes[unique_idx].view(np.int64),
            "recurs": counts > 1,
        }
        yield pa.record_batch(
            {
                "signature": band_signatures,
                "id": ids[doc_idx[unique_idx]],
                **positions,
                **context_cols,
            }
        )


def _generate_segment_batches(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch["id"].to_numpy(), batch["text"]
        parts = [
            part
            for chunk in iter_text_chunks(texts)
            for part in _compute_segments(ids[chunk], texts[chunk], settings)
        ]
        segments = pa.Table.from_batches(parts)
        signatures = segments["signature"].to_numpy()
        order = np.argsort(signatures)
        is_first = run_start_mask(signatures[order])
        roles = np.empty(len(order), np.int8)
        roles[order] = np.select(
            [~is_first, np.roll(is_first, -1)], [_LATER, _ALONE], _FIRST_OF_SEVERAL
        )
        yield from segments.append_column("role", pa.array(roles)).to_batches()


def _find_shared_segments(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return the segments whose signature occurs more than once, using a single shuffle."""
    schema = "signature long, id long, first int, last int, anchor int, context long, recurs boolean, role byte"
    # Roles depend on which rows share a batch, so a retried task must see its rows in the same order.
    sorted_texts = repartition_texts(texts).sortWithinPartitions("id")
    segments = sorted_texts.mapInArrow(
        partial(_generate_segment_batches, settings=settings), schema
    )
    # Only one segment per signature and batch must be shuffled by signature. Salt the rest to avoid skew on hot keys.
    salted = segments.withColumn(
        "key", F.when(F.col("role") == _LATER, F.xxhash64("signature", "id"))
    )
    has_match = (
        F.count("*").over(Window.partitionBy(F.coalesce("key", "signature"))) > 1
    )
    shared_segments = salted.withColumn(
        "shared", has_match | (F.col("role") != _ALONE)
    ).filter("shared")
    return shared_segments.select(
        "signature", "id", "first", "last", "anchor", "context", "recurs"
    )


def _get_earliest_segments(shared_segments: DataFrame) -> DataFrame:
    """Return each signature's earliest segment (``source``, ``source_anchor``) and segment count (``n_stretches``)."""
    earliest = F.min(
        F.struct(F.col("id").alias("source"), F.col("anchor").alias("source_anchor"))
    )
    grouped = shared_segments.groupBy("signature").agg(
        earliest.alias("earliest"), F.count("*").alias("n_stretches")
    )
    return grouped.select("signature", "earliest.*", "n_stretches")


def _get_later_segments(shared_segments: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the first segment per context for signatures with more than two segments, excluding the earliest.

    Other segments with the same context are exact duplicates of the first, so they add no matches for later texts.
    """
    candidates = shared_segments.join(
        sources.filter(F.col("n_stretches") > 2), "signature"
    )
    is_earliest = (F.col("id") == F.col("source")) & (
        F.col("anchor") == F.col("source_anchor")
    )
    segment = F.struct(
        "id",
        "anchor",
        "first",
        "last",
        "recurs",
        "signature",
        is_earliest.alias("is_earliest"),
    )
    deduplicated = (
        candidates.groupBy("context")
        .agg(F.min(segment).alias("stretch"))
        .select("stretch.*")
    )
    return deduplicated.filter(~F.col("is_earliest")).drop("is_earliest")


def _build_alignments(
    shared_segments: DataFrame, sources: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return start ranges (``first`` to ``last``) whose passages may match ``source`` at an offset of ``shift`` words."""
    pairs = shared_segments.join(sources, "signature").withColumn(
        "shift", F.col("source_anchor") - F.col("anchor")
    )
    page = F.floor(F.col("first") / settings.page_starts)
    source_page = F.floor(
        F.greatest(F.col("first") + F.col("shift"), F.lit(0)) / settings.page_starts
    )
    return (
        pairs.filter((F.col("id") != F.col("source")) | (F.col("shift") != 0))
        .groupBy(
            "id",
            page.alias("page"),
            "source",
            source_page.alias("source_page"),
            "shift",
        )
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def _build_hashed_pages(
    texts: DataFrame, alignments: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the word hashes of every page referenced by an alignment."""

    def extract_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                rows = batch[chunk]
                page_bytes = [
                    words[page * settings.page_starts :][: settings.page_words]
                    .astype("<u4")
                    .tobytes()
                    for words, pages in zip(
                        word_hashes(rows["text"]).lists(), rows["pages"].to_pylist()
                    )
                    for page in pages
                ]
                ids = np.repeat(
                    rows["id"].to_numpy(), rows["pages"].value_lengths().to_numpy()
                )
                yield pa.record_batch(
                    {"id": ids, "page": rows["pages"].flatten(), "words": page_bytes}
                )

    referenced_pages = alignments.select("id", "page").union(
        alignments.select("source", "source_page")
    )
    pages_by_doc = materialise(
        referenced_pages.groupBy("id").agg(F.collect_set("page").alias("pages"))
    )
    texts_with_pages = texts.join(
        broadcast_if_small(pages_by_doc, 8 * F.size("pages")), "id"
    )
    return texts_with_pages.mapInArrow(
        extract_pages, "id long, page long, words binary"
    )


def _find_near_duplicate_starts(
    left: np.ndarray, right: np.ndarray, starts: np.ndarray, settings: PassageSettings
) -> np.ndarray:
    """Return the start positions at which two aligned shingle arrays have near-duplicate passages."""
    passages = sliding_window_view(np.stack([left, right]), settings.width, axis=1)[
        :, starts
    ]
    return starts[are_near_duplicates(*passages, settings.threshold)]


def _verify_page(
    words: np.ndarray, runs: list[dict], settings: PassageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over a page's starts: duplicates of another document, and candidates with no exact match."""

    def to_shingles(hashes: np.ndarray) -> np.ndarray:
        return sliding_hashes(hashes, settings.shingle_words).astype(np.uint32)

    is_candidate, is_exact, is_duplicate = np.zeros((3, len(words)), bool)
    aligned = []
    for run in runs:
        source = np.frombuffer(run["words"], "<u4")
        is_candidate[run["first"] : run["last"] + 1] = True
        n_starts = len(source) - settings.min_words + 1
        if n_starts > 0:
            starts = slice(run["at"], run["at"] + n_starts)
            mismatches = np.cumulative_sum(
                words[run["at"] :][: len(source)] != source, include_initial=True
            )
            is_equal = mismatches[settings.min_words :] == mismatches[:n_starts]
            is_exact[starts] |= is_equal
            if run["foreign"]:
                is_duplicate[starts] |= is_equal
                aligned.append((starts, source))
    page_shingles = to_shingles(words)
    for starts, source in aligned:
        if len(unmatched := np.flatnonzero(~is_duplicate[starts])):
            source_shingles = to_shingles(source)
            is_duplicate[starts][
                _find_near_duplicate_starts(
                    page_shingles[starts.start :][: len(source_shingles)],
                    source_shingles,
                    unmatched,
                    settings,
                )
            ] = True
    return is_duplicate, is_candidate & ~is_exact


def _run_bounds(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end of each run of true values, interleaved in a flat array."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False))


def _verify_alignments(
    alignments: DataFrame, pages: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return each page's duplicate start ``bounds``, and the ``starts`` and ``digests`` still to be grouped by hash."""

    def verify_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["words"]):
                results: dict[str, list] = {"bounds": [], "starts": [], "digests": []}
                for page in batch[chunk].to_pylist():
                    words = np.frombuffer(page["words"], "<u4")
                    offset = page["page"] * settings.page_starts
                    is_duplicate, is_unresolved = _verify_page(
                        words, page["runs"], settings
                    )
                    starts = np.flatnonzero(is_unresolved)
                    results["bounds"].append(_run_bounds(is_duplicate) + offset)
                    results["starts"].append(starts + offset)
                    results["digests"].append(
                        range_hashes(words, starts, starts + settings.min_words).view(
                            np.int64
                        )
                    )
                columns = {
                    name: pa.array(values, pa.list_(pa.int64()))
                    for name, values in results.items()
                }
                yield pa.record_batch({"id": batch["id"][chunk], **columns})

    first = F.col("first")
    last = F.col("last")
    shift = F.col("shift")
    offset = F.col("page") * settings.page_starts
    source_offset = F.col("source_page") * settings.page_starts
    # A run may extend past either end of its source text; only the overlapping part can be compared.
    source_first = F.greatest(first + shift, F.lit(0))
    n_words = last + shift + settings.min_words - source_first
    words = F.substring(
        "words",
        ((source_first - source_offset) * _WORD_BYTES + 1).cast("int"),
        n_words * _WORD_BYTES,
    )
    run = F.struct(
        (first - offset).alias("first"),
        (last - offset).alias("last"),
        (source_first - shift - offset).alias("at"),
        (F.col("source") != F.col("id")).alias("foreign"),
        words.alias("words"),
    )
    joined = alignments.join(
        pages.toDF("source", "source_page", "words"), ["source", "source_page"]
    )
    # The list is bounded: a page has at most one run per band and start, however often its passages occur elsewhere.
    runs = (
        joined.select("id", "page", run.alias("run"))
        .groupBy("id", "page")
        .agg(F.collect_list("run").alias("runs"))
    )
    schema = "id long, bounds array<long>, starts array<long>, digests array<long>"
    return runs.join(pages, ["id", "page"]).mapInArrow(verify_pages, schema)


def _group_bounds_by_document(matches: DataFrame) -> DataFrame:
    return matches.groupBy("id").agg(
        F.flatten(F.collect_list("bounds")).alias("bounds")
    )


def _find_initial_duplicates(
    texts: DataFrame, alignments: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the start ``bounds`` of all exact duplicates, and of near duplicates of each earliest segment."""
    verified = materialise(
        _verify_alignments(
            alignments,
            materialise(_build_hashed_pages(texts, alignments, settings)),
            settings,
        )
    )
    unresolved = verified.select(
        "id", F.inline(F.arrays_zip("starts", "digests"))
    ).toDF("id", "start", "digest")
    id_ranges = unresolved.groupBy("digest").agg(
        F.min("id").alias("earliest"), F.max("id").alias("latest")
    )
    shared_digests = materialise(
        id_ranges.filter(F.col("earliest") < F.col("latest")).drop("latest")
    )
    digest_matches = unresolved.join(
        broadcast_if_small(shared_digests), "digest"
    ).filter(F.col("id") > F.col("earliest"))
    aligned_matches = verified.select("id", "bounds").filter(F.size("bounds") > 0)
    return _group_bounds_by_document(
        aligned_matches.union(
            digest_matches.select("id", F.array("start", F.col("start") + 1))
        )
    )


def _trim_removed_starts(
    segments: DataFrame, duplicates: DataFrame, min_words: int
) -> DataFrame:
    """Trim starts whose words are all already marked for removal. A fully trimmed segment has ``first > last``."""

    def merge_runs(bounds: list[int]) -> list[tuple[int, int]]:
        runs: list[tuple[int, int]] = []
        for start, end in sorted(zip(bounds[::2], bounds[1::2])):
            if runs and start < runs[-1][1] + min_words:
                runs[-1] = runs[-1][0], max(runs[-1][1], end)
            else:
                runs.append((start, end))
        return runs

    def build_removed_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [merge_runs(bounds.as_py()) for bounds in batch["bounds"]]
            yield pa.record_batch(
                {"id": batch["id"], "runs": pa.array(runs, pa.list_(_SPAN_TYPE))}
            )

    def find_enclosing_run(start: Column) -> Column:
        runs = F.filter(
            "runs", lambda run: (run["start"] <= start) & (start < run["end"])
        )
        # Don't trim a recurring segment: it also represents other occurrences in its text, which may not be removed.
        return F.when(~F.col("recurs"), F.get(runs, 0))

    removed_runs = materialise(
        duplicates.mapInArrow(
            build_removed_runs, "id long, runs array<struct<start: long, end: long>>"
        )
    )
    first = (
        F.coalesce(find_enclosing_run(F.col("first"))["end"], "first")
        .cast("int")
        .alias("first")
    )
    last = (
        F.coalesce(find_enclosing_run(F.col("last"))["start"] - 1, "last")
        .cast("int")
        .alias("last")
    )
    joined = segments.join(
        broadcast_if_small(removed_runs, 32 * F.size("runs")), "id", "left"
    )
    return joined.select("signature", "id", "anchor", first, last)


def _attach_contexts(
    texts: DataFrame, segments: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Add the shingles around each segment's anchor, in the format ``match_in_tiles`` expects."""
    width = settings.width
    passthrough_cols = ("bucket", "bucket_size", "n_settled")

    def extract_contexts(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles = shingle_hashes(word_hashes(rows["text"]), settings.shingle_words)
        padded = np.pad(shingles.values.astype("<u4"), width - 1)
        windows = sliding_window_view(padded, 2 * width - 1)
        n_bytes = (2 * width - 1) * padded.itemsize
        flat_segments = rows["stretches"].flatten()
        parent_idx = rows["stretches"].value_parent_indices().to_numpy()
        for part in split_by_cost(np.full(len(flat_segments), n_bytes), _CONTEXT_BYTES):
            fields = {
                field.name: flat_segments.field(field.name)[part].to_numpy()
                for field in flat_segments.type
            }
            doc_idx = parent_idx[part]
            origins = fields["anchor"].astype(np.int64) - width + 1
            contexts = windows[shingles.offsets[doc_idx] + fields["anchor"]]
            yield pa.record_batch(
                {
                    "id": rows["id"].take(doc_idx),
                    **{name: fields[name] for name in passthrough_cols},
                    "origin": origins,
                    "first": fields["first"] - origins,
                    "last": fields["last"] - origins,
                    "lowest": np.maximum(-origins, 0),
                    "highest": np.minimum(
                        shingles.sizes[doc_idx] - width - origins, width - 1
                    ),
                    "shingles": [context.tobytes() for context in contexts],
                }
            )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                yield from extract_contexts(batch[chunk])

    segment = F.struct(*passthrough_cols, "anchor", "first", "last")
    segments_by_doc = materialise(
        segments.groupBy("id").agg(F.collect_list(segment).alias("stretches"))
    )
    numeric_schema = ", ".join(
        f"{name} long"
        for name in (
            "id",
            *passthrough_cols,
            "origin",
            "first",
            "last",
            "lowest",
            "highest",
        )
    )
    texts_with_segments = texts.join(
        broadcast_if_small(segments_by_doc, 64 * F.size("stretches")), "id"
    )
    return texts_with_segments.mapInArrow(
        process_batches, f"{numeric_schema}, shingles binary"
    )


def _find_remaining_duplicates(
    texts: DataFrame,
    later_segments: DataFrame,
    duplicates: DataFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Return the start ``bounds`` of near duplicates among ``later_segments``, beyond the known ``duplicates``."""
    segments = materialise(
        _trim_removed_starts(
            later_segments, duplicates, settings.min_words
        ).withColumnRenamed("signature", "bucket")
    )
    is_removed = F.col("first") > F.col("last")
    bucket_stats = segments.groupBy("bucket").agg(
        F.count("*").alias("bucket_size"),
        # Separating fully removed segments from the rest only pays off when a bucket spans multiple tiles.
        F.when(F.count("*") > settings.slice_rows, F.count_if(is_removed))
        .otherwise(0)
        .alias("n_settled"),
        F.min("id").alias("earliest"),
        F.max(F.when(~is_removed, F.col("id"))).alias("latest_uncut"),
    )
    buckets = materialise(
        bucket_stats.filter(F.col("earliest") < F.col("latest_uncut")).drop("earliest")
    )
    candidates = segments.join(broadcast_if_small(buckets), "bucket").filter(
        F.col("id") <= F.col("latest_uncut")
    )
    n_settled = F.col("n_settled")
    tiled = replicate_to_tiles(
        _attach_contexts(texts, candidates, settings),
        settings.slice_rows,
        is_removed & (n_settled > 0),
        n_settled,
    )
    match_fn = partial(
        match_in_tiles, width=settings.width, threshold=settings.threshold
    )
    return map_tiles(tiled.drop("n_settled"), match_fn, "id long, bounds array<long>")


def _find_duplicate_starts(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """For each document with duplicate passages, return the ``bounds`` of the word ranges in which they start."""
    with temporary_tables(texts.sparkSession) as keep:
        shared_segments = materialise(_find_shared_segments(texts, settings))
        sources = materialise(_get_earliest_segments(shared_segments))
        alignments = keep(_build_alignments(shared_segments, sources, settings))
        later_segments = keep(_get_later_segments(shared_segments, sources))
    with temporary_tables(texts.sparkSession) as keep:
        duplicates = keep(_find_initial_duplicates(texts, alignments, settings))
    if not settings.seeks_near_repeats:
        return duplicates
    return _group_bounds_by_document(
        duplicates.union(
            _find_remaining_duplicates(texts, later_segments, duplicates, settings)
        )
    )


def _covered_word_bounds(
    words: np.ndarray, bounds: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the merged word ranges covered by passages that start within ``bounds``, or by exact copies of them."""
    digests = sliding_hashes(words, min_words)
    is_duplicate = np.zeros(len(digests), bool)
    is_duplicate[concat_ranges(bounds[::2], bounds[1::2] - bounds[::2])] = True
    known_digests = np.sort(digests[is_duplicate])
    other_digests = digests[~is_duplicate]
    is_duplicate[~is_duplicate] = (
        known_digests.take(np.searchsorted(known_digests, other_digests), mode="clip")
        == other_digests
    )
    starts, ends = _run_bounds(is_duplicate).reshape(-1, 2).T + [[0], [min_words - 1]]
    has_gap = starts[1:] > ends[:-1]
    return np.column_stack(
        [starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]]
    )


def _remove_passages_from_texts(
    texts: pa.Array, all_bounds: pa.Array, min_words: int
) -> Iterator[dict]:
    words, (content, offsets) = word_hashes(texts), to_padded_bytes(texts)
    starts, ends = word_bounds(content)
    for row, (hashes, bounds) in enumerate(zip(words.lists(), all_bounds.to_pylist())):
        covered = (
            _covered_word_bounds(hashes, np.array(bounds), min_words)
            + words.offsets[row]
        )
        split_points = (
            np.column_stack([starts[covered[:, 0]], ends[covered[:, 1] - 1]])
            .ravel()
            .tolist()
        )
        byte_ranges = pairwise([offsets[row] + 1, *split_points, offsets[row + 1] - 1])
        # Fragments alternate between retained (even indices) and removed (odd indices).
        fragments = [
            content[start:end].tobytes().decode() for start, end in byte_ranges
        ]
        char_offsets = list(accumulate(map(len, fragments)))
        yield {
            "text": "\n".join(
                filter(
                    None, (fragment.strip(_WHITESPACE) for fragment in fragments[::2])
                )
            ),
            "spans": list(zip(char_offsets[::2], char_offsets[1::2])),
            "n_words": int(np.diff(covered).sum()),
        }


def _remove_passages(text: Column, bounds: Column, min_words: int) -> Column:
    @F.arrow_udf(
        "text string, spans array<struct<start: long, end: long>>, n_words long"
    )
    def remove_passages_udf(texts: pa.Array, all_bounds: pa.Array) -> pa.Array:
        results = [{"text": None, "spans": [], "n_words": 0}] * len(texts)
        rows = np.flatnonzero(texts.is_valid())
        texts = texts.drop_null()
        all_bounds = all_bounds.drop_null()
        for chunk in iter_text_chunks(texts):
            for row, result in zip(
                rows[chunk],
                _remove_passages_from_texts(texts[chunk], all_bounds[chunk], min_words),
            ):
                results[row] = result
        return pa.array(results, _REMOVAL_RESULT_TYPE)

    # Texts without duplicates never leave the JVM. The UDF is marked nondeterministic only to stop Spark from inlining
    # it into downstream filters, which would process every text twice and need a second Python worker per core.
    return remove_passages_udf.asNondeterministic()(
        F.when(bounds.isNotNull(), text), bounds
    )


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: PassageSettings = PassageSettings(),
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller integer id, keeping the earliest copy.

    Words are compared in lower case, ignoring differences in whitespace. Every exact duplicate of at least
    ``min_words`` words is removed, along with any near duplicates detected. Passages repeated only within a single
    document are kept.

    Returns all columns, with the text replaced by its remaining fragments, trimmed and joined with newlines, or by
    the empty string if nothing remains. ``removed_spans`` holds the start and exclusive end of each removed span, in
    code points of the original text, and ``n_removed_words`` the number of words removed; existing columns with these
    names are overwritten. Null texts, short texts and texts without duplicates are returned unchanged. Rows with a
    null id are dropped, and rows with the same id are deduplicated, keeping the smallest text. Empty input gives an
    empty result.
    """
    docs = deduplicate_by_id(docs, id_column, text_column)
    doc_id = quoted_col(id_column).cast("long").alias("id")
    text = quoted_col(text_column).cast("string").alias("text")
    with temporary_tables(docs.sparkSession) as keep:
        duplicates = keep(_find_duplicate_starts(docs.select(doc_id, text), settings))
    output_cols = [
        name
        for name in docs.columns
        if name.lower() not in ("removed_spans", "n_removed_words")
    ]
    aliases = {
        name: f"column_{index}"
        for index, name in enumerate(output_cols)
        if name != text_column
    }
    aliased_docs = docs.select(
        doc_id,
        text,
        *(quoted_col(name).alias(alias) for name, alias in aliases.items()),
    )
    joined = aliased_docs.join(
        broadcast_if_small(duplicates, 8 * F.size("bounds")), "id", "left"
    )
    cleaned = joined.withColumn(
        "cut", _remove_passages(F.col("text"), F.col("bounds"), settings.min_words)
    )
    return cleaned.select(
        *(
            (
                F.col(aliases[name])
                if name in aliases
                else F.coalesce("cut.text", "text")
            ).alias(name)
            for name in output_cols
        ),
        F.col("cut.spans").alias("removed_spans"),
        F.col("cut.n_words").alias("n_removed_words"),
    )
