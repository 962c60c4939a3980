"""Test that byte-level BPE encoding matches tiktoken regardless of chunking, and that decoding restores the bytes."""

import base64
import hashlib
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.errors import InvalidConfigError
from docketry.llm import byte_bpe, queries
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import assert_same_rows, read_rows

TEXT_FRAGMENTS = [
    *"aZ7'.,!é中。😀\n\t\r\x1c\x85\xa0",
    "\N{IDEOGRAPHIC SPACE}",
    " ",
    " ",
    "'s",
    "'ll",
    " " * 1001,
    "\n" * 1500,
]


@pytest.fixture(scope="module")
def encode_whole():
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, byte_bpe.read_ranks().splitlines())
    }
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def cutting_everywhere():
    return byte_bpe.Codec(byte_bpe.read_ranks(), chunk_chars=1)


@settings(deadline=None, database=None, max_examples=500)
@given(
    pieces=st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
    )
)
def test_chunked_encoding_matches_tiktoken_and_round_trips(
    encode_whole, cutting_everywhere, pieces
):
    text = "".join(pieces)
    token_ids = cutting_everywhere.encode(text)
    assert (
        token_ids.tolist() == encode_whole(text)
        and cutting_everywhere.decode(token_ids) == text.encode()
    )


def test_query_matches_tiktoken(spark, sample_dir, encode_whole):
    def build_expected_row(row):
        token_ids = encode_whole(row["text"])
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(token_ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(token_ids)}I", *token_ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }

    docs = read_rows(sample_dir, "documents")
    assert_same_rows(
        queries.token_round_trip(spark, sample_dir), list(map(build_expected_row, docs))
    )


def test_edge_case_rows_round_trip(spark):
    texts = [None, "", "", "<|endoftext|>", " " * 1_200_000 + "x", "-" * 1_200_000]
    texts += ["long text " * 200_000, "中文，" * 50_000]
    docs_df = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    for result_df in (
        byte_bpe.decode(byte_bpe.encode(docs_df)),
        byte_bpe.round_trip(docs_df),
    ):
        assert (
            result_df.where(
                "decoded = binary(coalesce(text, '')) AND (n_tokens = 0) = (decoded = '')"
            ).count()
            == 8
        )
    assert byte_bpe.decode(byte_bpe.encode(docs_df.limit(0))).isEmpty()


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, encode_whole):
    rows = enumerate([encode_whole("😀")[:1], None, [], [50_256], [-1], [None]])
    decoded_df = byte_bpe.decode(
        spark.createDataFrame(list(rows), "n int, token_ids array<int>")
    ).orderBy("n")
    assert [row.decoded for row in decoded_df.collect()] == [
        b"\xf0\x9f\x98",
        b"",
        b"",
        None,
        None,
        None,
    ]


def test_read_ranks_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(InvalidConfigError, match="TOKENIZER_DIR"):
        byte_bpe.read_ranks()
