"""Masked pseudo-likelihood scoring: the summed log probability of each word given its left and right context.

Words are counted over the whole corpus. The most frequent get dedicated tokens; the rest are hashed to shared tokens
by their first and last letters, and split a shared token's probability by their counts. The network then trains on
every word of the corpus: each task runs Adagrad on its partition, and Spark averages the weights several times per epoch.

Only the counts of the most frequent words are sent to tasks. The rest stay in a Spark table and are joined to the texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    expr,
    lit,
    log,
    pmod,
    try_divide,
    xxhash64,
)

from tallyhouse.llm.arrays import parent_row_indices, row_sums, run_start_mask
from tallyhouse.llm.blocks import map_blocks, map_partitions, with_block_results
from tallyhouse.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    stored,
    temp_column_name,
    with_document_results,
)
from tallyhouse.llm.window_network import WindowNetwork
from tallyhouse.llm.words import WHITESPACE_TOKENIZER, TokenizedBlock

BATCH_WORDS = 4096

# Smoothing pseudocount: every token also represents one unseen word with this count.
UNSEEN_COUNT = 0.5


@dataclass(frozen=True)
class Vocabulary:
    """Word ``hashes`` sorted by descending ``counts``. The first ``own_tokens`` words have dedicated tokens.

    ``totals`` holds the total word count per token, including unlisted (out-of-vocabulary) words.
    """

    hashes: pd.Index
    counts: np.ndarray
    own_tokens: int
    totals: np.ndarray

    def encode(self, words: TokenizedBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token and its share of that token's count. Unlisted words are treated as unseen."""
        rank = self.hashes.get_indexer(words.hashes().view(np.int64))
        shared_tokens = _hash_to_shared_tokens(words, self.own_tokens, len(self.totals))
        tokens = np.where((rank >= 0) & (rank < self.own_tokens), rank, shared_tokens)
        counts = np.full(len(tokens), UNSEEN_COUNT)
        counts[rank >= 0] = self.counts[rank[rank >= 0]]
        return tokens, counts / self.totals[tokens]

    def unlisted_uses(
        self, texts: pa.Array, *keys: pa.Array
    ) -> list[np.ndarray | pa.Array]:
        """Return one row per text and unlisted word: the text's keys, the word hash and its count in the text."""
        words = TokenizedBlock(texts, WHITESPACE_TOKENIZER)
        hashes = words.hashes().view(np.int64)
        unlisted = np.flatnonzero(self.hashes.get_indexer(hashes) < 0)
        unlisted = unlisted[np.argsort(hashes[unlisted], kind="stable")]
        row_indices = parent_row_indices(words.counts)[unlisted]
        hashes = hashes[unlisted]
        starts = np.flatnonzero(run_start_mask(hashes, row_indices))
        return [
            *[key.take(row_indices[starts]) for key in keys],
            hashes[starts],
            np.diff(starts, append=len(hashes)),
        ]


@dataclass(frozen=True)
class TokenModel:
    """The model state sent to tasks: a vocabulary and the weights of a network over its tokens."""

    vocabulary: Vocabulary
    network: WindowNetwork
    weights: np.ndarray

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        words = TokenizedBlock(texts, WHITESPACE_TOKENIZER)
        tokens, shares = self.vocabulary.encode(words)
        contexts = self.network.contexts(tokens, words.counts)
        scores = np.log(shares)
        for start in range(0, len(tokens), BATCH_WORDS):
            batch = slice(start, start + BATCH_WORDS)
            scores[batch] += self.network.log_probabilities(
                self.weights, contexts[:, batch], tokens[batch]
            )
        return [words.counts, row_sums(scores, words.bounds)]

    def descend(
        self,
        squared_grads: np.ndarray,
        learning_rate: float,
        partition: Iterator[list[pa.Array]],
    ) -> Iterator[list]:
        """Run Adagrad on a partition. Yield each weight's index, value and summed squared gradients, and the word count."""
        weights = self.weights.copy()
        squared_grads = squared_grads.copy()
        gradient = np.empty_like(self.weights)
        rng, n_words = np.random.default_rng(0), 0
        for (texts,) in partition:
            words = TokenizedBlock(texts, WHITESPACE_TOKENIZER)
            tokens = self.vocabulary.encode(words)[0]
            order = rng.permutation(len(words))
            contexts = self.network.contexts(tokens, words.counts)
            for start in range(0, len(order), BATCH_WORDS):
                batch = order[start : start + BATCH_WORDS]
                self.network.log_probabilities(
                    weights, contexts.take(batch, axis=1), tokens[batch], gradient
                )
                squared_grads += gradient**2
                weights -= learning_rate * gradient / np.sqrt(squared_grads)
            n_words += len(words)
        if n_words:
            yield [
                np.arange(len(weights), dtype=np.int32),
                weights,
                squared_grads,
                np.full(len(weights), float(n_words)),
            ]


@dataclass(frozen=True)
class MaskedModel:
    """The fields of a ``TokenModel``, plus a table with the ``word`` hash and ``corpus_uses`` of every unlisted word."""

    vocabulary: Vocabulary
    network: WindowNetwork
    weights: np.ndarray
    unlisted: DataFrame


def train_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    epochs: int = 1,
    averages_per_epoch: int = 3,
    learning_rate: float = 0.2,
    listed_words: int = 1 << 20,
) -> MaskedModel:
    """Train a masked model on ``text``. Words are split on ASCII whitespace and are not normalized.

    All word counts are exact. Up to ``listed_words`` counts are held in memory, though words with a dedicated token
    are always included; the rest are stored in the shared checkpoint directory, which must outlive the model.
    Null and empty texts are ignored, duplicate rows each count, and an empty table gives a uniform model. The weights
    depend on how the table is partitioned, but not on ``listed_words`` or on task retries.
    """
    texts = docs.select("text")
    vocabulary, unlisted = _count_words(texts, network.tokens, listed_words)
    model = TokenModel(vocabulary, network, network.initial_weights(vocabulary.totals))
    squared_grads = np.ones_like(model.weights)
    for step in range(epochs * averages_per_epoch):
        shard = texts.where(
            pmod(xxhash64("text"), lit(averages_per_epoch)) == step % averages_per_epoch
        )
        schema = "number int, weight float, square float, words double"
        trained = map_partitions(
            shard, partial(model.descend, squared_grads, learning_rate), schema
        )
        means = [
            expr(f"float(sum({name} * words) / sum(words)) AS {name}")
            for name in ("weight", "square")
        ]
        averaged = trained.groupBy("number").agg(*means).toArrow().sort_by("number")
        if len(averaged):
            model = replace(model, weights=averaged["weight"].to_numpy())
            squared_grads = averaged["square"].to_numpy()
    return MaskedModel(vocabulary, network, model.weights, unlisted)


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_words``, ``log_likelihood`` (natural log, summed over the whole ``text``) and ``pseudo_perplexity``.

    A text that is null or has no words has log likelihood 0 and a null perplexity. Existing columns with these names
    are replaced. Rows are scored independently, so duplicate rows get the same score and nulls in other columns have
    no effect. ``docs`` is read twice.
    """
    if "doc_id" not in map(str.lower, docs.columns):
        return score_pseudo_likelihood(
            docs.withColumn("doc_id", lit(None)), model
        ).drop("doc_id")
    token_model = TokenModel(model.vocabulary, model.network, model.weights)
    result_column = temp_column_name()
    scored = with_block_results(
        docs, token_model.score, "n_words bigint, log_likelihood double"
    )
    scored = with_document_results(
        scored, _compute_unlisted_word_gains(docs, model), result_column
    )
    gain = coalesce(col(result_column)["gain"], lit(0.0))
    scored = scored.withColumn("log_likelihood", col("log_likelihood") + gain).drop(
        result_column
    )
    return scored.withColumn(
        "pseudo_perplexity", exp(-try_divide("log_likelihood", "n_words"))
    )


def _compute_unlisted_word_gains(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Compute the log likelihood ``gain`` per ``document_key`` from replacing unlisted words' pseudocounts with true counts."""
    schema = "document bigint, version int, word bigint, uses bigint"
    doc_word_counts = map_blocks(
        docs.select("text", *document_key()), model.vocabulary.unlisted_uses, schema
    )
    # Duplicate rows share a key, so deduplicate to count each word once per key.
    word_counts = (
        doc_word_counts.join(model.unlisted, "word")
        .repartition(*DOCUMENT_KEY)
        .distinct()
    )
    # Decimal sums are order-independent, so identical texts get exactly the same score.
    gain = (col("uses") * log(col("corpus_uses") / UNSEEN_COUNT)).cast(
        "decimal(28, 15)"
    )
    return word_counts.groupBy(*DOCUMENT_KEY).agg(
        F.sum(gain).cast("double").alias("gain")
    )


def _count_words(
    texts: DataFrame, n_tokens: int, listed_words: int
) -> tuple[Vocabulary, DataFrame]:
    n_dedicated = n_tokens * 3 // 4

    def count_block(block: pa.Array) -> list[np.ndarray]:
        words = TokenizedBlock(block, WHITESPACE_TOKENIZER)
        codes, hashes = pd.factorize(words.hashes().view(np.int64))
        shared_tokens = np.empty(len(hashes), np.int32)
        shared_tokens[codes] = _hash_to_shared_tokens(words, n_dedicated, n_tokens)
        return [hashes, shared_tokens, np.bincount(codes)]

    partial_counts = map_blocks(
        texts, count_block, "word bigint, token int, uses bigint", block_bytes=4 << 20
    )
    counts = stored(
        partial_counts.groupBy("word").agg(
            F.min("token").alias("token"), F.sum("uses").alias("uses")
        )
    )
    # Safe to collect: a corpus of n words has at most sqrt(2n) distinct frequencies.
    frequencies, n_distinct_words = _to_numpy_columns(
        counts.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
    )
    cutoff = int(frequencies[np.cumsum(n_distinct_words) > listed_words].max(initial=0))
    is_rare = col("uses") <= cutoff
    if cutoff and n_distinct_words[frequencies > cutoff].sum() < n_dedicated:
        top_words = counts.orderBy(desc("uses"), "word").limit(n_dedicated)
        is_rare &= ~col("word").isin([row.word for row in top_words.collect()])
    listed = (
        counts.where(~is_rare)
        .toArrow()
        .sort_by([("uses", "descending"), ("word", "ascending")])
    )
    hashes, listed_tokens, listed_counts = _to_numpy_columns(listed)
    rare_tokens, rare_counts = _to_numpy_columns(
        counts.where(is_rare).groupBy("token").agg(F.sum("uses")).toArrow()
    )

    unlisted_totals = np.bincount(rare_tokens, rare_counts, n_tokens) + UNSEEN_COUNT
    rank = np.arange(len(hashes))
    totals = unlisted_totals + np.bincount(
        np.where(rank < n_dedicated, rank, listed_tokens), listed_counts, n_tokens
    )
    vocabulary = Vocabulary(pd.Index(hashes), listed_counts, n_dedicated, totals)
    return vocabulary, counts.where(is_rare).select(
        "word", col("uses").alias("corpus_uses")
    )


def _hash_to_shared_tokens(
    words: TokenizedBlock, n_dedicated: int, n_tokens: int
) -> np.ndarray:
    return n_dedicated + (words.affixes() % (n_tokens - n_dedicated)).view(np.int64)


def _to_numpy_columns(table: pa.Table) -> list[np.ndarray]:
    return [column.to_numpy() for column in table.columns]
