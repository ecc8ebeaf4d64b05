"""Removal of passages that occur more than once in a corpus, detected with difference-cover anchors.

Only short windows at the positions of a difference cover are hashed: about a quarter of all positions. For any two
copies of a long window, the cover guarantees an offset at which both have an anchor, so no duplicate is missed.

Each anchor is shuffled with a hash of its context, the union of the long windows that contain it. If two matching
anchors have equal contexts, the match extends over that whole context. If their contexts differ, the match ends
nearby, and only then is it extended word by word, by comparing each of those long windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_set, lag, lead, size, struct, when

from tallyhouse.llm.arrays import (
    MULTIPLIERS,
    RangeHasher,
    flatten_list_array,
    mix64,
    concat_ranges,
    run_start_mask,
)
from tallyhouse.llm.blocks import map_blocks, with_block_results
from tallyhouse.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    stored,
    temp_column_name,
    with_document_results,
)
from tallyhouse.llm.words import WHITESPACE_TOKENIZER, SPANS_SCHEMA, TokenizedBlock

# Perfect difference sets by period: every remainder is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}

OCCURRENCES_SCHEMA = "key bigint, content bigint, document bigint, version int, position int, equal boolean, differs boolean"


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs elsewhere, in the same or another document.

    Requires ``doc_id`` and ``text``. Words are split on ASCII whitespace and compared without normalization, using
    112 bits of hash. Duplicates are detected on the original input, and all occurrences are removed, including the
    first. Adds ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``, replacing any columns with those names.

    A null text has no words and stays null, and a text shorter than the window is unchanged. Long texts are processed
    in full. Duplicate rows count as repeats of each other. A null or non-unique ``doc_id`` does not affect the result.
    """
    cover = AnchorCover(window)
    matches_column = temp_column_name()
    anchors = stored(
        _compare_occurrences(
            map_blocks(
                docs.select("text", *document_key()), cover.anchors, OCCURRENCES_SCHEMA
            )
        )
    )

    # Keep all columns so that this join and the final join reuse the same shuffle of the documents.
    unresolved = with_document_results(
        docs, anchors.filter(size("differs") > 0), matches_column, how="inner"
    )
    other_columns = struct("*").dropFields("text", matches_column)
    unresolved = unresolved.select(
        "text", *document_key(), col(matches_column)["differs"], other_columns
    )
    windows = _compare_occurrences(
        map_blocks(
            unresolved,
            lambda *columns: cover.windows_around(*columns[:-1]),
            OCCURRENCES_SCHEMA,
        )
    )

    windows = windows.select(*DOCUMENT_KEY, col("equal").alias("windows"))
    repeated = anchors.select(*DOCUMENT_KEY, col("equal").alias("contexts")).join(
        windows, DOCUMENT_KEY, "left"
    )
    schema = f"n_words bigint, n_removed bigint, removed_spans {SPANS_SCHEMA}, kept_text string"
    inputs = ["text", col(matches_column)["contexts"], col(matches_column)["windows"]]
    return with_block_results(
        with_document_results(docs, repeated, matches_column),
        cover.remove,
        schema,
        inputs,
    ).drop(matches_column)


def _compare_occurrences(occurrences: DataFrame) -> DataFrame:
    """Collect each document's positions whose key occurs elsewhere with ``equal`` content, or content that ``differs``.

    When several occurrences share a key and content, the first and last represent all of them in ``differs``.
    """
    by_key = Window.partitionBy("key").orderBy("content")
    equal, differs = col("equal"), col("differs")
    for neighbour in (lag("content").over(by_key), lead("content").over(by_key)):
        equal = equal | (neighbour == col("content"))
        differs = differs | (neighbour != col("content"))
    compared = occurrences.withColumns({"equal": equal, "differs": differs}).filter(
        col("equal") | col("differs")
    )
    position_sets = [
        collect_set(when(col(name), col("position"))).alias(name)
        for name in ("equal", "differs")
    ]
    return compared.groupBy(*DOCUMENT_KEY).agg(*position_sets)


@dataclass(frozen=True)
class AnchorCover:
    """Anchor extraction, window hashing and passage removal for a block of texts."""

    window: int

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError("a window needs at least two words")

    @property
    def period(self) -> int:
        """The longest period that keeps anchors longer than a third of the window, so that few match by chance."""
        return max(
            period for period in DIFFERENCE_COVERS if 3 * period <= 2 * self.window
        )

    def anchors(self, texts: pa.Array, documents: pa.Array, versions: pa.Array) -> list:
        words = TokenizedBlock(texts, WHITESPACE_TOKENIZER)
        anchor_length = self.window - self.period + 1
        row_indices, starts = words.windows(anchor_length)
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        is_anchor = in_cover[(starts - words.bounds[row_indices]) % self.period] & (
            words.counts[row_indices] >= self.window
        )
        row_indices = row_indices[is_anchor]
        starts = starts[is_anchor]
        context_starts, context_stops = self._contexts(words, row_indices, starts)
        key_hasher, content_hasher = _build_hashers(words)
        # Include the anchor's offset so that two anchors in one context are not mistaken for two occurrences of it.
        contents = content_hasher(context_starts, context_stops) + (
            starts - context_starts
        ).view(np.uint64)
        locations = (
            documents.to_numpy()[row_indices],
            versions.to_numpy()[row_indices],
            starts - words.bounds[row_indices],
        )
        return _build_occurrence_columns(
            key_hasher(starts, starts + anchor_length), contents, *locations
        )

    def windows_around(
        self,
        texts: pa.Array,
        documents: pa.Array,
        versions: pa.Array,
        anchors: pa.ListArray,
    ) -> list:
        words = TokenizedBlock(texts, WHITESPACE_TOKENIZER)
        context_starts, context_stops = self._contexts(
            words, *_to_word_indices(words, anchors)
        )
        is_window_start = np.zeros(len(words), bool)
        is_window_start[
            concat_ranges(
                context_starts, context_stops - context_starts - self.window + 1
            )
        ] = True
        starts = np.flatnonzero(is_window_start)
        row_indices = np.searchsorted(words.bounds, starts, side="right") - 1
        locations = (
            documents.to_numpy()[row_indices],
            versions.to_numpy()[row_indices],
            starts - words.bounds[row_indices],
        )
        return _build_occurrence_columns(
            *[hasher(starts, starts + self.window) for hasher in _build_hashers(words)],
            *locations,
        )

    def remove(
        self, texts: pa.Array, anchors: pa.ListArray, windows: pa.ListArray
    ) -> tuple:
        words = TokenizedBlock(texts, WHITESPACE_TOKENIZER)
        context_starts, context_stops = self._contexts(
            words, *_to_word_indices(words, anchors)
        )
        _, starts = _to_word_indices(words, windows)
        return words.counts, *words.remove(
            np.r_[context_starts, starts], np.r_[context_stops, starts + self.window]
        )

    def _contexts(
        self, words: TokenizedBlock, row_indices: np.ndarray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = np.maximum(anchors - self.period + 1, words.bounds[row_indices])
        return starts, np.minimum(anchors + self.window, words.bounds[row_indices + 1])


def _build_hashers(words: TokenizedBlock) -> tuple[RangeHasher, RangeHasher]:
    hashes = words.hashes()
    return RangeHasher(hashes), RangeHasher(mix64(hashes), MULTIPLIERS[1])


def _to_word_indices(
    words: TokenizedBlock, positions: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    row_indices, flat_positions = flatten_list_array(positions)
    return row_indices, words.bounds[row_indices] + flat_positions.to_numpy()


def _build_occurrence_columns(
    keys: np.ndarray, contents: np.ndarray, *locations: np.ndarray
) -> list:
    """Build the ``OCCURRENCES_SCHEMA`` columns, with occurrences already compared within the block.

    Only the first and last occurrence of each key still need to be compared across blocks. The rest get a salted key
    and null content, so that a very frequent passage does not cause partition skew.
    """
    order = np.lexsort((contents, keys))
    keys, contents, documents, versions, positions = [
        column[order] for column in (keys, contents, *locations)
    ]
    new_key = run_start_mask(keys)
    new_content = run_start_mask(keys, contents)
    equals_prev = ~new_content
    differs_from_prev = new_content & ~new_key
    is_interior = ~new_key & ~np.roll(new_key, -1)
    block_salt = mix64(documents.view(np.uint64)).sum()
    keys[is_interior] = mix64(np.flatnonzero(is_interior).view(np.uint64) + block_salt)
    flags = equals_prev | np.roll(equals_prev, -1), differs_from_prev | np.roll(
        differs_from_prev, -1
    )
    contents = pa.array(contents.view(np.int64), mask=is_interior)
    return [
        (keys >> 16).view(np.int64),
        contents,
        documents,
        versions,
        positions.astype(np.int32),
        *flags,
    ]
