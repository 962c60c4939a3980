"""Byte-level BPE encoding and decoding with tiktoken and a local rank file. No shuffle is required."""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.errors import InvalidConfigError
from docketry.llm.rows import sanitize_text, with_struct_fields
from docketry.llm.words import iter_text_slices, sizes_to_offsets

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern: each match is encoded separately. The two patterns below are derived from it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters with the Unicode White_Space property.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Safe split points: a pre-token never crosses from non-whitespace to whitespace, or from alphanumerics to punctuation.
_CHUNK_BOUNDARY_PATTERN = re.compile(
    f"(?<=[^{_WHITESPACE_CHARS}])[{_WHITESPACE_CHARS}]|(?<=[0-9A-Za-zぁ-ん一-龥])[!-/:-@、。，]"
)

# A whitespace pre-token long enough to overflow the stack of tiktoken's backtracking regex engine.
_LONG_WHITESPACE_PATTERN = re.compile(
    f"(?<![{_WHITESPACE_CHARS}])([{_WHITESPACE_CHARS}]{{1000,}})(?![^{_WHITESPACE_CHARS}])"
)


def read_ranks(path: str | None = None) -> bytes:
    """Read a rank file, by default from ``$TOKENIZER_DIR``. Its contents are sent to executors in the task closure."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InvalidConfigError(
                "Name a rank file, or set TOKENIZER_DIR to the folder that holds one."
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    return Path(path).read_bytes()


def split_into_chunks(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text at the next safe pre-token boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _CHUNK_BOUNDARY_PATTERN.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class Codec:
    """Encodes and decodes individual texts. Long texts are encoded in chunks, which does not affect the token ids."""

    def __init__(self, ranks: bytes, chunk_chars: int = 50_000):
        lines = map(bytes.split, filter(None, ranks.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._chunk_chars = chunk_chars
        self._encodings = {}

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._encodings[pattern]

    def _ids(self, text: str, pattern: str = SPLIT_PATTERN) -> np.ndarray:
        return np.array(self._encoding(pattern).encode_ordinary(text), "<u4")

    def encode(self, text: str) -> np.ndarray:
        """Encode text as little-endian uint32 token ids, without special tokens."""
        if len(text) <= self._chunk_chars:
            return self._ids(text)
        id_chunks = []
        for i, segment in enumerate(_LONG_WHITESPACE_PATTERN.split(text)):
            if i % 2:
                id_chunks.append(self._ids(segment, pattern=r"\s+"))
            else:
                id_chunks.extend(
                    map(self._ids, split_into_chunks(segment, self._chunk_chars))
                )
        return np.concatenate(id_chunks)

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to raw bytes, which are not guaranteed to be valid UTF-8."""
        decode = self._encoding(SPLIT_PATTERN).decode_bytes
        step = self._chunk_chars
        return b"".join(
            decode(ids[start : start + step].tolist())
            for start in range(0, len(ids), step)
        )


def encode(
    docs: DataFrame, rank_file: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text and add or replace the ``token_ids`` (integer array) and ``n_tokens`` columns.

    Null or empty text produces no tokens. Special token strings are encoded as ordinary text. Rows are encoded
    independently, so duplicate rows and empty tables need no special handling.
    """
    ranks = read_ranks(rank_file)

    @F.arrow_udf("token_ids ARRAY<INT>, n_tokens BIGINT")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks)
        for texts in iter_text_slices(batches):
            ids = [codec.encode(text) for text in texts.to_pylist()]
            sizes = np.array([len(row) for row in ids])
            id_lists = pa.ListArray.from_arrays(
                sizes_to_offsets(sizes), np.concatenate(ids).astype(np.int32)
            )
            yield pa.StructArray.from_arrays(
                [id_lists, sizes], ["token_ids", "n_tokens"]
            )

    return with_struct_fields(docs, encode_udf(sanitize_text(text_col)))


def decode(
    df: DataFrame, rank_file: str | None = None, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token id arrays to raw bytes and add or replace the ``decoded`` column.

    The result can be cast to a string if the ids cover whole characters. A null array decodes to empty bytes. The
    result is null if the array contains a null or an id missing from the rank file. Rows of any length are decoded
    independently, so duplicate rows and empty tables need no special handling.
    """
    ranks = read_ranks(rank_file)

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks)

        def try_decode(ids: pa.ListScalar) -> bytes | None:
            try:
                return (
                    codec.decode(ids.values.fill_null(-1).to_numpy())
                    if ids.is_valid
                    else b""
                )
            except (KeyError, OverflowError):
                return None

        for id_lists in batches:
            yield pa.array(map(try_decode, id_lists), pa.binary())

    return df.withColumn("decoded", decode_udf(ids_col))


def round_trip(
    docs: DataFrame, rank_file: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, to verify that training shards will decode to the original texts.

    Adds ``packed_ids`` (little-endian uint32, as stored in shards), ``n_tokens`` and ``decoded``.
    Edge cases are handled as in ``encode``.
    """
    ranks = read_ranks(rank_file)

    @F.arrow_udf("packed_ids BINARY, n_tokens BIGINT, decoded BINARY")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks)
        for texts in iter_text_slices(batches):
            rows = [
                (ids.tobytes(), len(ids), codec.decode(ids))
                for ids in map(codec.encode, texts.to_pylist())
            ]
            yield pa.StructArray.from_arrays(
                map(pa.array, zip(*rows)), ["packed_ids", "n_tokens", "decoded"]
            )

    return with_struct_fields(docs, round_trip_udf(sanitize_text(text_col)))
