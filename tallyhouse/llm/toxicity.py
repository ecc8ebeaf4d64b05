"""Toxicity scoring with logistic regression on hashed word n-grams and skip-grams.

The model is trained with FTRL-Proximal (McMahan et al., 2013) on a size-limited sample. Each weight has its own
learning rate, and L1 regularization keeps almost all weights at zero, so the model sent to the executors is tiny.

Features count once per text and are not normalized by text length, so an insult is not diluted in a long text.
Each feature's value is its log-count ratio in the sample (Wang and Manning, 2012), which lets the model learn a rare
insult from a few examples.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.arrays import mix64, run_start_mask
from tallyhouse.llm.blocks import iter_blocks, with_block_results
from tallyhouse.llm.sampling import SampleLimits, labelled_sample
from tallyhouse.llm.words import ALPHANUMERIC_TOKENIZER, TokenizedBlock

# Unigrams hash to the lower half of the buckets to avoid collisions with the far more numerous multi-word features.
BUCKET_BITS = 22
BUCKETS = 1 << BUCKET_BITS

# Offsets from a feature's first word to its other words: unigram, bigram, trigram, and two skip-grams.
NGRAM_OFFSETS = ((), (1,), (1, 2), (2,), (3,))

# Scale factor for multi-word features, so they only get a weight for signal that their unigrams do not explain.
NGRAM_VALUE = 0.25

# Smooth the log-count ratio as if every feature also occurred in this many texts with the overall class distribution.
PRIOR_TEXTS = 8


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with the per-weight learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.1
    epochs: int = 8

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, feature_values: np.ndarray
    ) -> np.ndarray:
        """Fit weights to examples given as feature indices, where feature ``i`` has the value ``feature_values[i]``."""
        linear_acc = np.zeros_like(feature_values)
        squared_acc = np.zeros_like(feature_values)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features = examples[index]
                linear = linear_acc[features]
                old_squared = squared_acc[features]
                values = feature_values[features]
                weights = self._weights(linear, old_squared)
                gradient = (_sigmoid(weights @ values) - labels[index]) * values
                squared_acc[features] = new_squared = old_squared + gradient**2
                linear_acc[features] = (
                    linear
                    + gradient
                    - (np.sqrt(new_squared) - np.sqrt(old_squared))
                    / self.alpha
                    * weights
                )
        return self._weights(linear_acc, squared_acc)

    def _weights(self, linear_acc: np.ndarray, squared_acc: np.ndarray) -> np.ndarray:
        return (np.clip(linear_acc, -self.l1, self.l1) - linear_acc) / (
            (self.beta + np.sqrt(squared_acc)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: the sorted hash buckets with nonzero weight, and their contributions to the log odds."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        bucket_mask = np.zeros(BUCKETS, bool)
        bucket_mask[self.buckets] = True
        row_ids, bucket_ids = _extract_features(texts, bucket_mask)
        return [
            _sigmoid(
                np.bincount(
                    row_ids,
                    self.weights[np.searchsorted(self.buckets, bucket_ids)],
                    len(texts),
                )
                + self.bias
            )
        ]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    optimiser: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a model on a sample, capped by ``limits``, of the ``docs`` for which ``labels.toxic`` is 0 or 1.

    The tables are joined on ``doc_id``. Rows with a null ID, text or label are ignored; if no rows remain, the model
    scores every text 0.5.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    sample = labelled_sample(docs, valid_labels, limits)
    texts = sample["text"].combine_chunks()
    targets = sample["label"].combine_chunks()
    # Model the bias as an extra feature that is present in every text.
    feature_values = np.append(_feature_values(texts, targets), np.float32(1))
    bucket_mask, examples = feature_values > 0, []
    for (block,) in iter_blocks([texts]):
        row_ids, bucket_ids = _extract_features(block, bucket_mask)
        features_per_text = np.split(
            bucket_ids, np.searchsorted(row_ids, np.arange(1, len(block)))
        )
        examples += [
            np.append(features, BUCKETS).astype(np.int32)
            for features in features_per_text
        ]
    weights = (
        optimiser.fit(examples, targets.to_numpy(), feature_values) * feature_values
    )
    nonzero_buckets = np.flatnonzero(weights[:BUCKETS])
    return ToxicityModel(
        nonzero_buckets, weights[nonzero_buckets], float(weights[BUCKETS])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column between 0 and 1, computed only from the full ``text``.

    A null or empty text is scored from the bias alone. Rows are scored independently, so duplicates and nulls in
    other columns do not affect the result.
    """
    return with_block_results(docs, model.score, "score double")


def _extract_features(
    texts: pa.Array, bucket_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, bucket) pairs for the buckets selected by ``bucket_mask``."""
    words = TokenizedBlock(texts, ALPHANUMERIC_TOKENIZER)
    pairs = []
    word_hashes = words.hashes()
    for offsets in NGRAM_OFFSETS:
        row_ids, starts = words.windows(max(offsets, default=0) + 1)
        feature_hashes = word_hashes[starts]
        for offset in offsets:
            feature_hashes = (
                mix64(feature_hashes + np.uint64(offset)) + word_hashes[starts + offset]
            )
        bucket_ids = (feature_hashes >> (65 - BUCKET_BITS)).view(np.int64) + bool(
            offsets
        ) * BUCKETS // 2
        pairs.append(
            (row_ids << BUCKET_BITS | bucket_ids).compress(bucket_mask[bucket_ids])
        )
    pairs = np.sort(np.concatenate(pairs))
    return np.divmod(pairs[run_start_mask(pairs)], BUCKETS)


def _feature_values(texts: pa.Array, targets: pa.Array) -> np.ndarray:
    """Compute each bucket's log-count ratio of toxic to non-toxic texts.

    Negative ratios are set to zero, so padding a text with benign words cannot hide an insult.
    """
    counts = np.zeros((2, BUCKETS), np.float32)
    all_buckets = np.ones(BUCKETS, bool)
    for block, labels in iter_blocks([texts, targets]):
        row_ids, bucket_ids = _extract_features(block, all_buckets)
        np.add.at(
            counts.reshape(-1),
            labels.to_numpy()[row_ids] * BUCKETS + bucket_ids,
            np.float32(1),
        )
    toxic_fraction = float(
        (counts[1].sum(dtype=np.float64) + 1) / (counts.sum(dtype=np.float64) + 2)
    )
    values = np.log(
        (counts[1] / toxic_fraction + PRIOR_TEXTS)
        / (counts[0] / (1 - toxic_fraction) + PRIOR_TEXTS)
    )
    values[(values < 0) | (counts[1] < 2)] = 0
    values[BUCKETS // 2 :] *= NGRAM_VALUE
    return values


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
