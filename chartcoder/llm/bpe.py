"""Byte-level BPE backed by SentencePiece, producing the same ids as tiktoken for the same ranks.

Both libraries repeatedly merge the adjacent pair that forms the best-ranked piece, leftmost first. A rank file can
therefore be converted to a SentencePiece model without training: each byte is mapped to one printable character,
each piece is scored by its negative rank, and normalisation is disabled.
"""

import base64
import struct
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chartcoder.llm.arrays import sizes_to_offsets, split_by_cost
from chartcoder.llm.texts import Kernel, limit_arrow_batch_size, map_texts

# Splits text into pre-tokens (contractions, words, numbers, punctuation, whitespace), which are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Printable ASCII maps to itself in a piece; every other byte is shifted up by 256 code points.
_BYTE_TO_SYMBOL = {
    byte: byte + 0x100 for byte in range(0x100) if not 0x21 <= byte <= 0x7E
}
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in _BYTE_TO_SYMBOL.items()}

# No byte maps to the unknown piece, so it can delimit the pre-tokens passed to SentencePiece in one line.
_UNKNOWN_PIECE = "\ufffd"

# Words are deduplicated within each chunk of this size before encoding.
_CHUNK_BYTES = 2**23
_PRETOKENS_PER_LINE = 16
_IDS_PER_CHUNK = 2**19


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 0x80
        else bytes([number & 0x7F | 0x80]) + _encode_varint(number >> 7)
    )


def _encode_protobuf_message(fields: dict[int, int | float | bytes]) -> bytes:
    """Serialise numbered fields in the Protocol Buffers wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
    return b"".join(parts)


def _symbols(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_SYMBOL)


def read_ranks(path: str) -> list[bytes]:
    """Read the tokens of a local rank file in rank order. Each line holds a Base64 token and its rank."""
    with open(path, "rb") as rank_file:
        ranked = sorted(
            (int(rank), base64.b64decode(token))
            for token, rank in filter(None, map(bytes.split, rank_file))
        )
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"the ranks in {path} do not count from 0 without gaps")
    return [token for _, token in ranked]


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a SentencePiece BPE model in which each token's id is its index in ``tokens``."""
    if len({token for token in tokens if len(token) == 1}) < 0x100:
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    # Piece fields: 1 text, 2 score, 3 type (2 is unknown).
    pieces = [
        _encode_protobuf_message({1: _symbols(token).encode(), 2: -float(rank)})
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_encode_protobuf_message({1: _UNKNOWN_PIECE.encode(), 3: 2}))
    # TrainerSpec fields: 3 model type (2 is BPE), 4 vocabulary size, 40 id of the unknown piece.
    trainer_spec = _encode_protobuf_message({3: 2, 4: len(pieces), 40: len(tokens)})
    # NormalizerSpec fields: 1 name, 3 add a leading space, 4 remove extra whitespace, 5 escape whitespace.
    normaliser_spec = _encode_protobuf_message(
        {1: b"identity", 3: False, 4: False, 5: False}
    )
    # ModelProto fields: 1 pieces (repeated), 2 trainer spec, 3 normaliser spec.
    return b"".join(
        _encode_protobuf_message({1: piece}) for piece in pieces
    ) + _encode_protobuf_message({2: trainer_spec, 3: normaliser_spec})


def _split_words(texts: pa.Array) -> pa.Array:
    """Split each text where whitespace follows non-whitespace. No pre-token or lookahead crosses such a boundary."""
    texts = pa.concat_arrays([texts.cast(pa.string()).fill_null("")])
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    utf8_bytes = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    is_space = (utf8_bytes == 0x20) | (utf8_bytes == 0x0A)
    is_boundary = np.zeros(len(utf8_bytes) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & (utf8_bytes[:-1] > 0x20)
    # Non-ASCII whitespace has UTF-8 lead byte C2 (two bytes) or E1 to E3 (three); never split after such characters.
    is_boundary[2:] &= utf8_bytes[:-1] != 0xC2
    is_boundary[3:] &= utf8_bytes[:-2] - 0xE1 > 2
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(), len(boundaries) - 1, [None, pa.py_buffer(boundaries), data_buffer]
    )
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), words)


def _encode_deduplicated(string_lists: pa.Array, encode: Kernel) -> pa.Array:
    """Encode each list of strings into token ids, passing each distinct string to ``encode`` only once."""
    dictionary_array = string_lists.flatten().dictionary_encode()
    ids = encode(dictionary_array.dictionary).take(dictionary_array.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(string_lists.offsets), ids.values)


class _Encoder:
    def __init__(self, model: bytes, token_bytes: pa.Array):
        self._engine = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._token_bytes = token_bytes
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._symbols = np.array(
            [_BYTE_TO_SYMBOL.get(byte, byte) for byte in range(0x100)], "<u2"
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        return _encode_deduplicated(_split_words(texts), self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        pretokens = pa.array(
            map(self._split, words.to_numpy(zero_copy_only=False)),
            pa.list_(pa.binary()),
        )
        return _encode_deduplicated(pretokens, self._encode_pretokens)

    def _encode_pretokens(self, pretokens: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(pc.binary_length(pretokens).to_numpy())
        symbols = self._symbols[
            np.frombuffer(pretokens.buffers()[2] or b"", np.uint8, offsets[-1])
        ]
        delimited_text = (
            np.insert(symbols, offsets[1:], ord(_UNKNOWN_PIECE))
            .tobytes()
            .decode("utf-16-le")
        )
        line_offsets = [
            *(offsets + np.arange(len(offsets)))[::_PRETOKENS_PER_LINE].tolist(),
            len(delimited_text),
        ]
        encoded_lines = self._engine.encode(
            [delimited_text[start:end] for start, end in pairwise(line_offsets)],
            num_threads=1,
        )
        ids = np.fromiter(chain.from_iterable(encoded_lines), np.int32)
        delimiter_indices = np.flatnonzero(ids == self._engine.unk_id())
        merged_ids = pa.ListArray.from_arrays(
            np.append(0, delimiter_indices - np.arange(len(delimiter_indices))),
            np.delete(ids, delimiter_indices),
        )
        # A pre-token found in the vocabulary maps directly to its id, even if no sequence of merges produces it.
        exact_match_ids = pc.index_in(pretokens, self._token_bytes)
        return pc.if_else(
            exact_match_ids.is_valid(),
            pa.ListArray.from_arrays(np.arange(len(offsets)), exact_match_ids),
            merged_ids,
        )


def _token_bytes(model: bytes) -> pa.Array:
    """Return the bytes of each token id by inverting the byte-to-symbol mapping on the model's pieces."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    return pa.array(
        [piece.translate(_SYMBOL_TO_BYTE).encode("latin-1") for piece in pieces],
        pa.binary(),
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _decode(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_vocabulary = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    offsets = sizes_to_offsets(_list_lengths(id_lists))
    tokens = pa.ListArray.from_arrays(
        offsets,
        token_bytes.take(pc.if_else(in_vocabulary, ids, None)),
        mask=id_lists.is_null(),
    )
    return pc.binary_join(tokens, b"")


@dataclass(frozen=True)
class ByteTokenizer:
    """Column functions for one vocabulary. They work row by row, so they need no shuffle and no other column."""

    model: Broadcast
    token_bytes: Broadcast

    @classmethod
    def from_rank_file(cls, spark: SparkSession, path: str) -> Self:
        """Read a rank file on the driver and broadcast the resulting model (about 1 MB) to the executors."""
        limit_arrow_batch_size(spark)
        model = serialise_model(read_ranks(path))
        return cls(*map(spark.sparkContext.broadcast, (model, _token_bytes(model))))

    def encode(self, text: Column) -> Column:
        """Encode the full text into token ids, without special tokens. Null or empty text returns an empty array."""

        def make_kernel() -> Kernel:
            return _Encoder(self.model.value, self.token_bytes.value).encode_texts

        return map_texts(text, make_kernel, "array<int>", _CHUNK_BYTES)

    def decode(self, ids: Column) -> Column:
        """Decode token ids into bytes. Returns null if the array is null or contains a null or unknown id."""

        @F.arrow_udf("binary")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            chunks = split_by_cost(_list_lengths(id_lists), _IDS_PER_CHUNK)
            return pa.concat_arrays(
                [_decode(id_lists[chunk], self.token_bytes.value) for chunk in chunks]
            )

        return decode_ids(ids)


def pack_ids(ids: Column) -> Column:
    """Pack ids as little-endian unsigned 32-bit integers, the training shard format. Null returns empty bytes."""

    @F.arrow_udf("binary")
    def pack(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        offsets = sizes_to_offsets(_list_lengths(id_lists)) * flat_ids.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(flat_ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(id_lists), buffers).cast(
            pa.binary()
        )

    return pack(ids)
