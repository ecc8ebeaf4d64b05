"""Detect and remove benchmark text in training documents, using an FM-index per shard.

A shard is a batch of consecutive documents within a task, so the corpus is never shuffled. The benchmark is sent to
the tasks in parts of bounded size, and each part requires one pass over the corpus.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    RangeHasher,
    lengths_to_offsets,
    flatten_list_array,
    parent_row_indices,
    concat_ranges,
    to_list_array,
)
from tallyhouse.llm.blocks import with_block_results
from tallyhouse.llm.fm_index import FmIndex
from tallyhouse.llm.frames import stored, temp_column_name
from tallyhouse.llm.words import SPANS_SCHEMA, ALPHANUMERIC_TOKENIZER, TokenizedBlock

# Separator symbol appended to each document. It never occurs in an n-gram; word symbols start at the next value.
DOCUMENT_END = 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    contaminated_percent: int = 5,
    part_bytes: int = 8 << 20,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Flag the words of ``docs.text`` covered by a ``window``-word n-gram from a ``benchmark`` item.

    The benchmark has ``item_id`` and ``text`` columns; an item shorter than the window must match in full. Words are
    split on non-alphanumeric ASCII characters, with A-Z lowercased. Adds or replaces these columns: ``n_words``,
    ``n_hit``, ``hit_spans`` (merged), ``kept_text`` (the text with the spans removed), ``item_ids`` (sorted strings)
    and ``contaminated`` (at least one word, and at least ``contaminated_percent`` percent of all words, matched).

    Null or empty documents have no words and are left unchanged; null or empty items match nothing. Items with a null
    ID still match but are omitted from ``item_ids``, and duplicate items count once. Texts are indexed without
    truncation. Rows are evaluated independently, so duplicate rows and null IDs do not affect the result.
    """
    items = benchmark.select(
        "text", col("item_id").cast("string").alias("item_id")
    ).distinct()
    benchmark_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "text", "item_id")))
    ).first()[0]
    num_parts = math.ceil((benchmark_bytes or 1) / part_bytes)
    new_ids_col = temp_column_name()
    schema = f"n_words bigint, n_hit bigint, hit_spans {SPANS_SCHEMA}, kept_text string, {new_ids_col} array<string>"

    result = docs.withColumns(
        {
            "hit_spans": array().cast(SPANS_SCHEMA),
            "item_ids": array().cast("array<string>"),
        }
    )
    for part in range(num_parts):
        ngram_index = BenchmarkNgramIndex(
            items.filter(
                pmod(xxhash64("text", "item_id"), lit(num_parts)) == part
            ).toArrow(),
            window,
        )
        result = with_block_results(
            result, ngram_index.search, schema, ["text", "hit_spans"], shard_bytes
        )
        result = result.withColumn(
            "item_ids", sort_array(array_union("item_ids", new_ids_col))
        ).drop(new_ids_col)
        if part < num_parts - 1:
            result = stored(result.drop("kept_text"))
    n_hit = col("n_hit")
    return result.withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= contaminated_percent * col("n_words")),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Drop documents that ``find_contamination`` flags as contaminated, and remove matched spans from the rest."""
    row_col = temp_column_name()
    annotated_df = find_contamination(
        docs.select("text", struct("*").alias(row_col)), benchmark, **options
    )
    clean_df = annotated_df.filter(~col("contaminated"))
    return clean_df.select(
        col(row_col).withField("text", col("kept_text")).alias(row_col)
    ).select(f"{row_col}.*")


class BenchmarkNgramIndex:
    """Inverted index from each distinct word n-gram to the benchmark items that contain it."""

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedBlock(items["text"].combine_chunks(), ALPHANUMERIC_TOKENIZER)
        encoded = pc.dictionary_encode(words.strings())
        self._vocabulary = encoded.dictionary
        self._words = encoded.indices.to_numpy()
        self._item_ids = items["item_id"].combine_chunks()

        item_idx, starts, stops = words.shingles(window)
        hashes = RangeHasher(words.hashes())(starts, stops)
        _, first_idx, ngram_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        self._starts = starts[first_idx].astype(np.int32)
        self._stops = stops[first_idx].astype(np.int32)
        has_item_id = self._item_ids.is_valid().to_numpy(zero_copy_only=False)[item_idx]
        ngram_ids, self._items = _distinct_pairs(
            ngram_ids[has_item_id], item_idx[has_item_id]
        )
        self._item_bounds = np.searchsorted(ngram_ids, np.arange(len(first_idx) + 1))

    def search(self, texts: pa.Array, previous_spans: pa.ListArray) -> tuple:
        """Index a shard, run a backward search for every n-gram, and merge the matches with ``previous_spans``."""
        words = TokenizedBlock(texts, ALPHANUMERIC_TOKENIZER)
        encoded = pc.dictionary_encode(words.strings())
        symbols = np.full(len(words) + len(texts), DOCUMENT_END, np.int32)
        symbols[np.arange(len(words)) + parent_row_indices(words.counts)] = (
            encoded.indices.to_numpy() + DOCUMENT_END + 1
        )

        word_ids = (
            pc.index_in(self._vocabulary, encoded.dictionary)
            .fill_null(-1)
            .to_numpy()[self._words]
        )
        oov_prefix_counts = lengths_to_offsets(word_ids < 0)
        candidates = np.flatnonzero(
            oov_prefix_counts[self._starts] == oov_prefix_counts[self._stops]
        )
        starts = self._starts[candidates]
        stops = self._stops[candidates]
        match_idx, positions = FmIndex(symbols).find(
            word_ids + DOCUMENT_END + 1, starts, stops
        )

        rows = (
            np.searchsorted(
                lengths_to_offsets(words.counts + 1), positions, side="right"
            )
            - 1
        )
        previous_rows, spans = flatten_list_array(previous_spans)
        hit_starts, hit_stops = [
            words.bounds[previous_rows] + field.to_numpy() for field in spans.flatten()
        ]
        hit_starts = np.r_[hit_starts, positions - rows]
        hit_stops = np.r_[hit_stops, positions - rows + (stops - starts)[match_idx]]
        return (
            words.counts,
            *words.remove(hit_starts, hit_stops),
            self._items_of(rows, candidates[match_idx], len(texts)),
        )

    def _items_of(
        self, rows: np.ndarray, ngram_ids: np.ndarray, num_rows: int
    ) -> pa.ListArray:
        rows, ngram_ids = _distinct_pairs(rows, ngram_ids)
        counts = self._item_bounds[ngram_ids + 1] - self._item_bounds[ngram_ids]
        rows, item_idx = _distinct_pairs(
            np.repeat(rows, counts),
            self._items[concat_ranges(self._item_bounds[ngram_ids], counts)],
        )
        return to_list_array(
            self._item_ids.take(item_idx),
            np.searchsorted(rows, np.arange(num_rows + 1)),
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)
