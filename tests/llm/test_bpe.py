"""Tests for the serialised BPE model: parity with tiktoken and the encode/decode round trip."""

import hashlib
import os
import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from chartcoder.llm.bpe import SPLIT_PATTERN, ByteTokenizer, read_ranks, serialise_model
from chartcoder.llm.queries import (
    RANK_FILE,
    load_default_tokenizer,
    read_table,
    token_round_trip,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, make_text_df


def rank_file_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tiktoken_encoder(name):
    ranks = {token: rank for rank, token in enumerate(read_ranks(rank_file_path(name)))}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(1)
    fragments = [*" \n\t\r\x0b\x1c\x1f\x85\xa0\u180e\u2003\ufeff\0▁\ufffdaZé漢🙂٣²7.!"]
    fragments += ["'s", "'LL", " the", "<|endoftext|>", "<unk>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(500)),
        " " * 999 + "=" * 999,
    ]
    texts.append(
        "".join(
            chr(code_point)
            for code_point in range(0, 0x11000, 7)
            if not 0xD800 <= code_point < 0xE000
        )
    )
    tokenizer = ByteTokenizer.from_rank_file(spark, rank_file_path(name))
    encode = tiktoken_encoder(name)
    encoded_df = make_text_df(spark, dict(enumerate(texts))).select(
        "doc_id", tokenizer.encode(F.col("text")).alias("ids")
    )
    expected = [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        encoded_df.withColumn("bytes", tokenizer.decode(F.col("ids"))), expected
    )


def test_decode_returns_null_for_invalid_ids(spark):
    ids_df = spark.createDataFrame(
        enumerate([[0], [], None, [0, None], [-1], [50256]]), "row int, ids array<int>"
    )
    decoded_df = ids_df.coalesce(1).select(
        "row", load_default_tokenizer(spark).decode(F.col("ids"))
    )
    assert_rows_equal(decoded_df, enumerate([b"!", b"", None, None, None, None]))


def test_empty_input_returns_no_rows(spark):
    assert (
        make_text_df(spark, {})
        .select(load_default_tokenizer(spark).encode(F.col("text")))
        .collect()
        == []
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        serialise_model([b"a", b"b", b"ab"])


def test_round_trip_digests_match_reference_on_sample_data(spark, sample_dir):
    encode, expected = tiktoken_encoder(RANK_FILE), []
    for row in read_table(spark, sample_dir, "documents").collect():
        ids = encode(row.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), row.text.encode()
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows_equal(token_round_trip(spark, sample_dir), expected)
