"""Tests for compact windows and passage deduplication, checked against sliding minima and a full passage index."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartcoder.llm.arrays import Ragged, sizes_to_offsets
from chartcoder.llm.compact_windows import build_compact_windows
from chartcoder.llm.passages import PassageSettings, remove_repeated_passages
from chartcoder.llm.queries import read_table, texts_without_repeats
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    split_words,
    make_text_df,
    random_words,
)


def find_exact_duplicate_positions(texts, length=50):
    first_doc_ids, positions = {}, set()
    for doc_id in sorted(texts):
        tokens = split_words(texts[doc_id].lower())
        for start in range(len(tokens) - length + 1):
            if (
                first_doc_ids.setdefault(
                    " ".join(tokens[start : start + length]), doc_id
                )
                < doc_id
            ):
                positions.update(
                    (doc_id, position) for position in range(start, start + length)
                )
    return positions


def find_near_duplicate_positions(texts, length=50, threshold=0.8):
    """Return the (doc_id, word position) pairs covered by near-duplicate passages.

    Each passage is compared with every passage from an earlier document that shares a shingle with it.
    """
    passages_by_shingle = defaultdict(set)
    positions = set()
    for doc_id in sorted(texts):
        tokens = split_words(texts[doc_id].lower())
        shingles = [
            " ".join(tokens[start : start + 5]) for start in range(len(tokens) - 4)
        ]
        windows = [
            shingles[start : start + length - 4]
            for start in range(len(tokens) - length + 1)
        ]
        passages = [(frozenset(window), (window[0], window[-1])) for window in windows]
        for start, (query, query_ends) in enumerate(passages):
            if any(
                all(
                    a in candidate or b in query
                    for a, b in zip(query_ends, candidate_ends)
                )
                and len(query & candidate) / len(query | candidate) >= threshold
                for candidate, candidate_ends in set().union(
                    *(passages_by_shingle[shingle] for shingle in query)
                )
            ):
                positions.update(
                    (doc_id, position) for position in range(start, start + length)
                )
        for passage in passages:
            for shingle in passage[0]:
                passages_by_shingle[shingle].add(passage)
    return positions


def make_texts_with_frequent_lines(generator):
    """Yield groups of texts that share a 44-word line. Only the last two in a group also share the surrounding words."""
    for _ in range(40):
        line = random_words(generator, 44)
        *others, original = (
            random_words(generator, 5) + line + random_words(generator, 5)
            for _ in range(7)
        )
        yield from (*others, original, [*original[:27], "changed", *original[28:]])


def make_chained_near_duplicates(generator):
    """Yield chains of versions that each change one more word, so only consecutive versions are near duplicates."""
    for _ in range(40):
        yield (version := random_words(generator, 54))
        for position in generator.sample(range(10, 45, 6), 4):
            yield (
                version := [*version[:position], "changed", *version[position + 1 :]]
            )


def get_removed_positions(texts, rows):
    return {
        (row.doc_id, position)
        for row in rows
        for span in row.removed_spans
        for position in range(
            *(len(split_words(texts[row.doc_id][:offset])) for offset in span)
        )
    }


def run_passage_dedup(spark, texts, **options):
    result_df = remove_repeated_passages(
        make_text_df(spark, texts), settings=PassageSettings(**options)
    )
    return {row.doc_id: row for row in result_df.collect()}


@given(
    st.lists(st.lists(st.integers(0, 5), max_size=25), min_size=1, max_size=4),
    st.integers(1, 6),
)
@settings(deadline=None, database=None)
def test_compact_windows_anchor_each_passage_at_its_leftmost_minimum(hash_lists, width):
    hashes = Ragged(
        np.array(sum(hash_lists, []), np.uint32),
        sizes_to_offsets([len(values) for values in hash_lists]),
    )
    expected = [
        (start, start + np.argmin(hashes.values[start : start + width]))
        for first, end in zip(hashes.offsets, hashes.offsets[1:])
        for start in range(first, end - width + 1)
    ]
    windows = zip(*build_compact_windows(hashes, width))
    assert [
        (start, anchor)
        for first, last, anchor in windows
        for start in range(first, last + 1)
    ] == expected


@pytest.mark.parametrize("cluster", ["spark", "nothing_fits"])
def test_removes_all_exact_duplicates_despite_signature_collisions(
    spark, request, cluster
):
    request.getfixturevalue(cluster)
    rng = random.Random(cluster)
    # With such a small vocabulary, most signatures first occur in an unrelated passage.
    word_lists = [rng.choices("abc", k=rng.randrange(150)) for _ in range(60)]
    for _ in range(60):
        source, target = rng.choices(word_lists, k=2)
        start = rng.randrange(len(source) + 1)
        insert_at = rng.randrange(len(target) + 1)
        target[insert_at:insert_at] = source[start : start + rng.randrange(10, 50)]
    texts = dict(
        enumerate(
            map(
                " ".join,
                [*word_lists, ["a"] * 90, ["a", "b"] * 40, ["a"] * 16, ["b", "a"] * 30],
            ),
            -9,
        )
    )
    results = run_passage_dedup(
        spark, texts, min_words=16, shingle_words=3, threshold=1, page_starts=32
    )
    expected = find_exact_duplicate_positions(texts, 16)
    removed = get_removed_positions(texts, results.values())
    # Two different passages can have the same shingle set, so a few extra words may be removed.
    assert expected <= removed and len(removed) < 1.05 * len(expected)


def test_removes_near_duplicates_and_preserves_surrounding_text(spark):
    rng = random.Random(1)
    passage = random_words(rng, 200)
    unique_texts = [" ".join(random_words(rng, 60)) for _ in range(12)]
    variants = [
        passage,
        passage[20:70],
        passage[20:69],
        passage[:100] + ["other"] + passage[101:],
    ]
    variants += [passage[:100] + passage[101:], apply_random_edits(rng, passage, 40)]
    texts = {
        i: f"🙂 {unique_texts[2 * i]}\n\n{' '.join(variant)}  {unique_texts[2 * i + 1]}"
        for i, variant in enumerate(variants)
    }
    texts |= {6: "\t".join(passage).upper(), 7: " ".join(random_words(rng, 60) * 3)}
    results = run_passage_dedup(spark, texts)
    for doc_id in (0, 2, 5, 7):
        assert results[doc_id] == (doc_id, texts[doc_id], [], 0)
    for doc_id in (1, 3, 4):
        [(start, end)] = results[doc_id].removed_spans
        assert texts[doc_id][start:end] == " ".join(variants[doc_id])
        assert (
            results[doc_id].text
            == f"🙂 {unique_texts[2 * doc_id]}\n{unique_texts[2 * doc_id + 1]}"
        )
    assert (results[6].text, results[6].n_removed_words) == ("", 200)


def test_detects_short_passages_with_one_changed_word(spark):
    rng, texts = random.Random(2), {}
    for pair_id in range(200):
        passage = random_words(rng, 60)
        texts |= {
            pair_id: " ".join(passage),
            1000 + pair_id: " ".join([*passage[:30], "changed", *passage[31:]]),
        }
    detected_ids = [
        doc_id
        for doc_id, row in run_passage_dedup(spark, texts).items()
        if row.n_removed_words >= 50
    ]
    assert len(detected_ids) >= 190 and min(detected_ids) >= 1000


@pytest.mark.parametrize(
    "corpus", [make_texts_with_frequent_lines, make_chained_near_duplicates]
)
def test_detects_near_duplicates_despite_earlier_less_similar_candidates(spark, corpus):
    texts = dict(enumerate(map(" ".join, corpus(random.Random(3)))))
    expected = find_near_duplicate_positions(texts)
    removed = get_removed_positions(texts, run_passage_dedup(spark, texts).values())
    assert removed <= expected and len(removed) / len(expected) >= 0.95


def test_result_is_unchanged_by_small_tiles_and_shuffle_joins(spark, request):
    rng = random.Random(4)
    texts = dict(
        enumerate(
            map(
                " ".join,
                [
                    *make_texts_with_frequent_lines(rng),
                    *make_chained_near_duplicates(rng),
                ],
            ),
            -9,
        )
    )
    expected = run_passage_dedup(spark, texts)
    request.getfixturevalue("nothing_fits")
    assert run_passage_dedup(spark, texts, slice_rows=2) == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "lost"),
        (99, "once " + EDGE_CASE_TEXTS[-1]),
    ]
    extra_columns = {
        name: F.lit(1) for name in ("id", "bounds", "a.b", "removed_spans")
    }
    result_df = remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string").withColumns(
            extra_columns
        )
    )
    unchanged_rows = [
        (doc_id, text, 1, 1, 1, [], 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_rows_equal(
        result_df,
        [
            *unchanged_rows,
            (99, "once", 1, 1, 1, [{"start": 5, "end": 720_004}], 120_000),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert run_passage_dedup(spark, {}) == {}


def test_removes_exact_duplicates_with_few_extra_removals_on_sample_data(
    spark, sample_dir
):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = find_exact_duplicate_positions(texts)
    removed = get_removed_positions(
        texts, texts_without_repeats(spark, sample_dir).collect()
    )
    assert expected <= removed and len(removed - expected) < 0.03 * sum(
        len(split_words(t)) for t in texts.values()
    )


def test_downstream_filter_does_not_evaluate_udf_twice(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    docs_df = spark.createDataFrame(
        [(1, passage), (2, passage), (3, f"{passage} more")], "doc_id long, text string"
    )
    non_empty_df = (
        remove_repeated_passages(docs_df).filter("text <> ''").select("doc_id", "text")
    )
    assert (
        non_empty_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert sorted(non_empty_df.collect()) == [(1, passage), (3, "more")]
