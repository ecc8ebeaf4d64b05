"""Byte-level BPE encoding and decoding with tiktoken and a rank file.

The ranks are read once on the driver and serialized with the tasks, so executors need no copy of the file.
"""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import lengths_to_offsets, to_list_array
from tallyhouse.llm.blocks import with_block_results

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern: splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Chunking here does not change the tokens: no piece crosses from non-whitespace into whitespace, and SPLIT_PATTERN
# has no lookbehind.
SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")

# The regex engine in tiktoken overflows its stack on about a million whitespace characters.
MAX_SPLITTABLE_LENGTH = 200_000


class BytePairCodec:
    """BPE encoder and decoder for the vocabulary in ``rank_file`` (default: the 50k file in ``TOKENIZER_DIR``).

    There are no special tokens. Long texts are encoded in chunks of about ``chunk_chars`` characters, which does not
    affect the result.
    """

    def __init__(self, rank_file: str | Path | None = None, chunk_chars: int = 1 << 15):
        lines = (
            Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        self._splitting, self._whole = [
            tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (SPLIT_PATTERN, r"[\s\S]+")
        ]
        self._chunk_chars = chunk_chars

    def encode(self, text: str) -> np.ndarray:
        encoded_chunks = [np.empty(0, np.uint32)]
        for chunk in self._chunks(text):
            if len(chunk) <= MAX_SPLITTABLE_LENGTH:
                encoded_chunks.append(
                    self._splitting.encode_to_numpy(chunk, disallowed_special=())
                )
            else:
                pieces = map(
                    self._whole.encode_ordinary, regex.findall(SPLIT_PATTERN, chunk)
                )
                encoded_chunks.append(
                    np.fromiter(
                        (token for piece in pieces for token in piece), np.uint32
                    )
                )
        return np.concatenate(encoded_chunks).view(np.int32)

    def decode(self, token_ids: np.ndarray) -> bytes | None:
        """Decode token IDs to raw bytes, which may not be valid UTF-8. Return None if any ID is out of vocabulary."""
        try:
            return self._splitting.decode_bytes(token_ids.tolist())
        except (KeyError, OverflowError):
            return None

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := SAFE_BOUNDARY.search(text, start + self._chunk_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize ``text`` without truncation, adding or replacing the ``token_ids`` and ``n_tokens`` columns.

    Null or empty text yields no tokens, and invalid UTF-8 bytes become U+FFFD. Rows are encoded independently,
    so duplicate rows and nulls in other columns do not affect the result.
    """

    def encode_block(texts: pa.Array) -> list:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        token_ids = [
            codec.encode((text or b"").decode(errors="replace")) for text in raw_texts
        ]
        token_counts = [len(ids) for ids in token_ids]
        return [
            to_list_array(np.concatenate(token_ids), lengths_to_offsets(token_counts)),
            token_counts,
        ]

    return with_block_results(
        docs, encode_block, "token_ids array<int>, n_tokens bigint"
    )


def decode_tokens(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace ``decoded``, the raw bytes of ``token_ids``: empty for a null list, null for an unknown ID."""

    def decode_block(id_lists: pa.ListArray) -> list:
        return [
            [
                (
                    codec.decode(ids.values.fill_null(-1).to_numpy())
                    if ids.is_valid
                    else b""
                )
                for ids in id_lists
            ]
        ]

    return with_block_results(df, decode_block, "decoded binary", ["token_ids"])
