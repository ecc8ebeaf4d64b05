"""Word tokenization, with the same rules implemented as Spark expressions and on flat NumPy arrays for text blocks."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, translate

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    parent_row_indices,
    concat_ranges,
    to_list_array,
)

# Zero-based word indices within a text; ``stop`` is exclusive.
SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"


@dataclass(frozen=True)
class WordTokenizer:
    """Splits text into words on ``separators``, an ASCII character class. Case folding applies only to A-Z."""

    separators: str
    fold_case: bool

    @property
    def pattern(self) -> str:
        return f"[^{self.separators}]+"

    def split(self, text: Column) -> Column:
        """Split a text into an array of words. A null text yields an empty array."""
        text = coalesce(text, lit(""))
        if self.fold_case:
            text = translate(text, string.ascii_uppercase, string.ascii_lowercase)
        return regexp_extract_all(text, lit(self.pattern), 0)


WHITESPACE_TOKENIZER = WordTokenizer(r"\x20\x09-\x0D", fold_case=False)
UNCASED_WHITESPACE_TOKENIZER = WordTokenizer(r"\x20\x09-\x0D", fold_case=True)
ALPHANUMERIC_TOKENIZER = WordTokenizer(
    r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F", fold_case=True
)


class TokenizedBlock:
    """The words of a block of texts, indexed consecutively across the block. A null text has no words.

    Text ``i`` has ``counts[i]`` words, starting at index ``bounds[i]``.
    """

    def __init__(self, texts: pa.Array, tokenizer: WordTokenizer):
        self._texts = texts.cast(pa.large_binary()).to_pylist()
        filled_texts = [text or b"" for text in self._texts]
        self._text_starts = (
            lengths_to_offsets([len(text) + 1 for text in filled_texts]) + 1
        )
        # Pad the buffer so that an eight-byte read from any offset in a word stays in bounds.
        joined = b" ".join([b"", *filled_texts, b" " * 8])
        self._bytes = joined.lower() if tokenizer.fold_case else joined
        word_re = re.compile(tokenizer.pattern)
        in_word = np.frombuffer(
            self._bytes.translate(
                bytes(bool(word_re.match(chr(b))) for b in range(256))
            ),
            bool,
        )
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts, self._ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    def strings(self) -> pa.Array:
        """Return all words as a binary array."""
        if not len(self):
            return pa.array([], pa.large_binary())
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._bytes)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in eight-byte chunks."""
        lengths = self._ends - self._starts
        hashes = (
            mix64(self._eight_bytes(self._starts, lengths))
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_word_ids = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_ids] - 1) >> 3
        word_ids = np.repeat(long_word_ids, extra_chunk_counts)
        offsets = concat_ranges(1, extra_chunk_counts) * 8
        chunks = (
            self._eight_bytes(
                self._starts[word_ids] + offsets, lengths[word_ids] - offsets
            )
            + offsets.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_word_ids] += np.add.reduceat(
            mix64(chunks), lengths_to_offsets(extra_chunk_counts)[:-1]
        )
        return mix64(hashes)

    def affixes(self) -> np.ndarray:
        """Return a hash of each word's first two bytes and last byte."""
        prefixes = self._eight_bytes(
            self._starts, np.minimum(self._ends - self._starts, 2)
        )
        return mix64(prefixes | np.frombuffer(self._bytes, np.uint8)[self._ends - 1])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and first word index of each sliding window of ``width`` words."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return parent_row_indices(window_counts), concat_ranges(
            self.bounds[:-1], window_counts
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, start and stop of each shingle. A text of 1 to ``width`` words is a single shingle."""
        shingle_counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        row_ids = parent_row_indices(shingle_counts)
        starts = concat_ranges(self.bounds[:-1], shingle_counts)
        return row_ids, starts, starts + np.minimum(self.counts, width)[row_ids]

    def remove(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Remove possibly overlapping word ranges from their texts.

        Returns, per text, the number of words removed, the merged spans (``SPANS_SCHEMA``) and the remaining text.
        Separators on both sides of a span are preserved, so adjacent words do not merge.
        """
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        max_stops = np.maximum.accumulate(stops[order])
        row_ids = np.searchsorted(self.bounds, starts, side="right") - 1
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > max_stops[:-1]) | (
            row_ids[1:] != row_ids[:-1]
        )
        row_ids = row_ids[is_span_start]
        starts = starts[is_span_start]
        stops = max_stops[np.roll(is_span_start, -1)]
        span_offsets = np.searchsorted(row_ids, np.arange(len(self.bounds)))

        cleaned = list(self._texts)
        byte_starts = (self._starts[starts] - self._text_starts[row_ids]).tolist()
        byte_stops = (self._ends[stops - 1] - self._text_starts[row_ids]).tolist()
        for row in np.unique(row_ids).tolist():
            row_spans = slice(span_offsets[row], span_offsets[row + 1])
            cleaned[row] = b"".join(
                cleaned[row][a:b]
                for a, b in zip(
                    [0, *byte_stops[row_spans]], [*byte_starts[row_spans], None]
                )
            )

        spans = pa.StructArray.from_arrays(
            [starts - self.bounds[row_ids], stops - self.bounds[row_ids]],
            ["start", "stop"],
        )
        removed_counts = np.diff(lengths_to_offsets(stops - starts)[span_offsets])
        return (
            removed_counts,
            to_list_array(spans, span_offsets),
            pa.array(cleaned, pa.binary()).view(pa.string()),
        )

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a uint64."""
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        return uint64_view[starts] << (np.maximum(8 - lengths, 0) * 8).view(np.uint64)
