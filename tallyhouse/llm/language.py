"""Language identification using averaged subword embeddings and a linear softmax classifier (Joulin et al., 2016).

The model is trained by stochastic gradient descent on a bounded sample. A fifth of that sample is held out to
calibrate the probabilities for text length and to choose the minimum confidence threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.blocks import with_block_results
from tallyhouse.llm.sampling import SampleLimits, labelled_sample

UNDETERMINED = "und"

BUCKET_BITS = 18
LONGEST_SUBWORD = 4

# Knuth's multiplier for hashing 32-bit values.
HASH_MULTIPLIER = np.uint32(2654435761)

# ASCII characters other than lowercase letters are word separators.
SEPARATORS_TO_SPACE = bytes(
    byte if byte >= 128 or chr(byte).islower() else 32 for byte in range(256)
)

# Each training text is augmented with an excerpt of up to this many words, so the model also handles short texts.
EXCERPT_WORDS = 16


class SubwordBag(NamedTuple):
    """A text's subword hash buckets, their relative frequencies, and the total subword count."""

    buckets: np.ndarray
    shares: np.ndarray
    size: int


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier that scales logits by ``sharpness * size / (size + half_size)`` for ``size`` subwords."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_size: float = 1.0
    min_score: float = 0.0

    def logits(self, bags: Sequence[SubwordBag]) -> np.ndarray:
        return (
            np.array(
                [bag.shares @ self.embeddings.take(bag.buckets, axis=0) for bag in bags]
            )
            @ self.output
        )

    def probabilities(self, logits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * (self.sharpness * sizes / (sizes + self.half_size))[:, None]
        )

    def predict(self, texts: pa.Array, has_letter: pa.Array) -> list:
        if not self.languages:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            ]
        bags = [subword_bag(text) for text in _normalise_texts(texts)]
        probs = self.probabilities(
            self.logits(bags), np.array([bag.size for bag in bags])
        )
        is_valid = has_letter.fill_null(False).to_numpy(zero_copy_only=False)
        predictions = np.where(
            is_valid,
            np.array(self.languages, object)[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = probs.max(axis=1) * is_valid
        return [predictions, scores, ~is_valid | (scores < self.min_score)]


def train_language_model(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(text_bytes=16 << 20),
    embedding_dim: int = 16,
    steps: int = 40_000,
    learning_rate: float = 0.1,
    min_precision: float = 0.995,
) -> LanguageModel:
    """Train a model on a sample, capped by ``limits``, of the rows with non-null ``doc_id``, ``text`` and ``lang``.

    The rejection threshold is the lowest score at which predictions on the calibration set reach ``min_precision``.
    If there are no eligible rows, the model has no languages.
    """
    sample = labelled_sample(
        docs, docs.select("doc_id", col("lang").alias("label")), limits
    )
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), str), return_inverse=True
    )
    rng = np.random.default_rng(0)
    training = []
    calibration = []
    label_counts = np.zeros(len(languages), int)
    for full_text, label in zip(
        _normalise_texts(sample["text"].combine_chunks()), labels
    ):
        label_counts[label] += 1
        examples = [
            (subword_bag(text), label)
            for text in (full_text, _sample_excerpt(full_text, rng))
        ]
        (training if label_counts[label] % 5 else calibration).extend(
            example for example in examples if example[0].size
        )

    # Subwords unseen in training keep zero embeddings, so text in an unknown script gets a low-confidence prediction.
    embeddings = np.zeros((1 << BUCKET_BITS, embedding_dim), np.float32)
    output_weights = rng.normal(
        0, embedding_dim**-0.5, (embedding_dim, len(languages))
    ).astype(np.float32)
    for step, example_idx in enumerate(
        rng.integers(len(training), size=steps) if training else []
    ):
        (buckets, freqs, _), label = training[example_idx]
        step_size = learning_rate * (1 - step / steps)
        vectors = embeddings.take(buckets, axis=0)
        hidden = freqs @ vectors
        error = _softmax(hidden @ output_weights)
        error[label] -= 1
        # Divide by the squared norm so the update to the mean embedding does not depend on text length.
        embeddings[buckets] = vectors - np.outer(
            freqs * (step_size / (freqs @ freqs)), output_weights @ error
        )
        output_weights -= step_size * np.outer(hidden, error) / (1 + hidden @ hidden)

    model = LanguageModel(tuple(languages.tolist()), embeddings, output_weights)
    return _calibrate_model(model, calibration, min_precision) if calibration else model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``, based only on the full ``text``.

    Text that is null or has no letters is rejected with language ``und`` and score 0, as is every text if the model
    has no languages. Ties are broken by language name. Existing output columns are replaced. Rows are classified
    independently, so duplicate rows and nulls in other columns do not affect the result.
    """
    schema = "lang_pred string, score double, rejected boolean"
    return with_block_results(
        docs, model.predict, schema, ["text", col("text").rlike(r"\p{L}")]
    )


def subword_bag(text: bytes) -> SubwordBag:
    """Hash the 1- to 4-byte n-grams of each word, padded with a space on both sides, into a bag of subwords."""
    data = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint32)
    is_letter = data != 32
    codes = data[:-1] << 8 | data[1:]
    is_valid = np.ones(len(data) - 1, bool)
    subwords = [
        data.compress(is_letter),
        codes.compress(is_letter[:-1] | is_letter[1:]),
    ]
    for length in range(3, LONGEST_SUBWORD + 1):
        codes = codes[:-1] << 8 | data[length - 1 :]
        is_valid = is_valid[:-1] & is_letter[length - 2 : -1]
        subwords.append(codes.compress(is_valid))
    hashes = (np.concatenate(subwords) * HASH_MULTIPLIER) >> (32 - BUCKET_BITS)
    buckets, counts = np.unique(hashes, return_counts=True)
    return SubwordBag(
        buckets, (counts / max(len(hashes), 1)).astype(np.float32), len(hashes)
    )


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return [
        (text or b"")
        .decode(errors="ignore")
        .lower()
        .encode()
        .translate(SEPARATORS_TO_SPACE)
        for text in raw_texts
    ]


def _sample_excerpt(text: bytes, rng: np.random.Generator) -> bytes:
    words = text.split()
    start = rng.integers(max(len(words), 1))
    return b" ".join(words[start : start + int(EXCERPT_WORDS ** rng.random())])


def _calibrate_model(
    model: LanguageModel, examples: list[tuple[SubwordBag, int]], min_precision: float
) -> LanguageModel:
    bags, labels = zip(*examples)
    logits = model.logits(bags)
    sizes = np.array([bag.size for bag in bags])
    # Platt's label smoothing keeps the sharpness finite when every example is classified correctly.
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(model.languages))[list(labels)] * (
        1 - smoothing
    ) + smoothing / len(model.languages)
    grid = product(np.geomspace(0.1, 30, 24), np.geomspace(1, 1000, 10))
    trials = [
        replace(model, sharpness=sharpness, half_size=half_size)
        for sharpness, half_size in grid
    ]
    model = max(
        trials,
        key=lambda trial: (
            targets * np.log(trial.probabilities(logits, sizes) + 1e-300)
        ).sum(),
    )

    probs = model.probabilities(logits, sizes)
    score_order = np.argsort(-probs.max(axis=1), kind="stable")
    num_correct = np.cumsum((probs.argmax(axis=1) == labels)[score_order])
    thresholds = probs.max(axis=1)[score_order][
        num_correct >= min_precision * np.arange(1, len(num_correct) + 1)
    ]
    return replace(model, min_score=float(thresholds.min(initial=min_precision)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
