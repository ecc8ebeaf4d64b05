import base64
import os
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.byte_pairs import (
    DEFAULT_RANK_FILE,
    SPLIT_PATTERN,
    BytePairCodec,
    decode_tokens,
    encode_texts,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents
from tests.support import assert_same_rows, create_df, read_rows


@pytest.fixture(scope="module")
def plain():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(chunk_chars=1)


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("as'tl1 \n\r\t\x1c\x85\xa0 .漢🙂", max_size=40))
def test_chunking_at_every_safe_boundary_matches_tiktoken(plain, codec, text):
    assert codec.encode(text).tolist() == plain.encode_ordinary(text)


def test_encodes_long_text_without_chunk_boundaries(plain, codec):
    for text in ("ab1.'s\x1c\xa0漢" * 30_000, "x" + "\n" * 250_001 + " y"):
        assert codec.encode(text).tolist() == plain.encode_ordinary(text)
    text_over_tiktoken_limit = " " * 1_100_000 + "a"
    assert (
        codec.decode(codec.encode(text_over_tiktoken_limit))
        == text_over_tiktoken_limit.encode()
    )


def test_edge_case_and_duplicate_texts_round_trip(spark, plain, codec):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "<|endoftext|>"]
    docs = make_documents(spark, texts, lang=None).withColumns(
        dict.fromkeys(["token_ids", "decoded"], lit("mine"))
    )
    rows = collect_sorted_by_id(decode_tokens(encode_texts(docs, codec), codec))
    assert [row.token_ids for row in rows] == [
        plain.encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]
    assert (
        decode_tokens(encode_texts(make_documents(spark, []), codec), codec).collect()
        == []
    )


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, plain, codec):
    token_id_lists = [
        plain.encode_ordinary("漢")[:1],
        None,
        [],
        [60_000],
        [-1],
        [1, None],
    ]
    rows = collect_sorted_by_id(
        decode_tokens(
            create_df(
                spark, "doc_id int, token_ids array<int>", enumerate(token_id_lists)
            ),
            codec,
        )
    )
    assert [row.decoded for row in rows] == [b"\xe6", b"", b"", None, None, None]


def test_round_trip_report_digests_match_tiktoken(spark, sample_dir, plain):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        token_ids = plain.encode_ordinary(row["text"])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), row["text"])
        ]
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_same_rows(queries.token_round_trip(spark, sample_dir), expected)
