import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.pseudo_likelihood import (
    UNSEEN_COUNT,
    score_pseudo_likelihood,
    train_masked_model,
)
from tallyhouse.llm.window_network import WindowNetwork
from tallyhouse.llm.words import WHITESPACE_TOKENIZER, TokenizedBlock
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_words,
    spaced_words,
)
from tests.support import create_df

SMALL_NETWORK = WindowNetwork(reach=2, width=4, groups=3)


@pytest.fixture
def weights():
    return (
        np.random.default_rng(0)
        .normal(0, 0.5, len(SMALL_NETWORK.initial_weights(np.ones(9))))
        .astype(np.float32)
    )


def exact_likelihood(model, corpus, text):
    """Compute a text's pseudo-log-likelihood without batching, using exact corpus word counts."""
    counts = Counter(word for document in corpus for word in spaced_words(document))
    block = TokenizedBlock(pa.array([text], pa.string()), WHITESPACE_TOKENIZER)
    tokens = model.vocabulary.encode(block)[0]
    word_probs = [
        counts.get(word, UNSEEN_COUNT) for word in spaced_words(text)
    ] / model.vocabulary.totals[tokens]
    token_log_probs = model.network.log_probabilities(
        model.weights, model.network.contexts(tokens, block.counts), tokens
    )
    return (token_log_probs + np.log(word_probs)).sum()


def test_gradient_matches_finite_differences(weights):
    tokens = np.array([0, 8, 3, 3, 5, 1, 7])
    gradient = np.empty_like(weights)
    contexts = SMALL_NETWORK.contexts(tokens, np.array([4, 0, 3]))
    SMALL_NETWORK.log_probabilities(weights, contexts, tokens, gradient)

    def loss(params):
        return -SMALL_NETWORK.log_probabilities(params, contexts, tokens).sum()

    steps = 0.01 * np.eye(len(weights), dtype=np.float32)
    assert np.allclose(
        [(loss(weights + step) - loss(weights - step)) / 0.02 for step in steps],
        gradient,
        atol=2e-3,
    )


def test_context_excludes_target_token_and_other_documents(weights):
    def score_middle(tokens, lengths):
        tokens = np.array(tokens)
        return SMALL_NETWORK.log_probabilities(
            weights, SMALL_NETWORK.contexts(tokens, np.array(lengths)), tokens
        )[1]

    assert sum(
        math.exp(score_middle([2, token, 5], [3])) for token in range(9)
    ) == pytest.approx(1, abs=1e-5)
    assert (
        len({score_middle(tokens, [3]) for tokens in ([2, 1, 5], [3, 1, 5], [2, 1, 6])})
        == 3
    )
    assert score_middle([2, 1, 5], [2, 1]) == pytest.approx(
        score_middle([2, 1, 6], [2, 1]), abs=1e-6
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    rng = Random(11)

    def generate_sentences():
        """Generate words from a synthetic grammar in which article, noun and verb agree."""
        kinds = [rng.randrange(6) for _ in range(20)]
        return [
            word
            for kind in kinds
            for word in (f"the{kind}", f"noun{kind}_{rng.randrange(5)}", f"verb{kind}")
        ]

    corpus = make_documents(
        spark, [" ".join(generate_sentences()) for _ in range(3_000)]
    ).repartition(3)
    held_out = [generate_sentences() for _ in range(20)]
    texts = [
        " ".join(words)
        for original in held_out
        for words in (original, rng.sample(original, len(original)))
    ]
    rows = collect_sorted_by_id(
        score_pseudo_likelihood(
            make_documents(spark, texts), train_masked_model(corpus)
        )
    )
    assert (
        max(row.pseudo_perplexity for row in rows[::2])
        < 2.5
        < 20
        < min(row.pseudo_perplexity for row in rows[1::2])
    )


def test_every_word_is_counted_and_scored(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(random_words(Random(12), 20_000)),
    ]
    docs = make_documents(spark, texts, lang=None).withColumn("n_words", lit("mine"))
    model = train_masked_model(docs, listed_words=1_000)
    counts = [len(spaced_words(text)) for text in texts]
    assert len(model.vocabulary.hashes) <= 1_000
    assert (
        model.vocabulary.totals.sum()
        == sum(counts) + UNSEEN_COUNT * model.network.tokens
    )

    rows = collect_sorted_by_id(score_pseudo_likelihood(docs, model))
    assert [row.n_words for row in rows] == counts
    assert [(row.log_likelihood, row.pseudo_perplexity) for row in rows[:3]] == [
        (0.0, None)
    ] * 3
    assert rows[-1].log_likelihood == pytest.approx(
        exact_likelihood(model, texts, texts[-1])
    )


def test_out_of_vocabulary_words_are_scored_by_corpus_counts(spark, no_broadcast):
    rng = Random(13)
    corpus = [" ".join(random_words(rng, 200)) for _ in range(10)]
    model = train_masked_model(
        make_documents(spark, corpus), SMALL_NETWORK, listed_words=20
    )
    duplicates = [
        (0, corpus[0]),
        (0, corpus[1]),
        (None, corpus[2]),
        (None, corpus[2]),
        (None, corpus[3]),
    ]
    input_rows = [*enumerate(corpus), *duplicates, (10, f"unseen {corpus[4]} unseen")]
    docs = create_df(spark, "doc_id bigint, text string", input_rows)
    for input_df in (docs, docs.select("text")):
        scored_df = score_pseudo_likelihood(input_df, model)
        assert scored_df.columns == [
            *input_df.columns,
            "n_words",
            "log_likelihood",
            "pseudo_perplexity",
        ]
        rows = scored_df.collect()
        assert sorted(row.text for row in rows) == sorted(
            text for _, text in input_rows
        )
        expected = [exact_likelihood(model, corpus, row.text) for row in rows]
        assert [row.log_likelihood for row in rows] == pytest.approx(expected)
        assert len({(row.text, row.log_likelihood) for row in rows}) == len(corpus) + 1


def test_scores_are_independent_of_vocabulary_size(spark):
    rng = Random(14)
    docs = make_documents(spark, [" ".join(random_words(rng, 200)) for _ in range(10)])

    def train_and_score(vocab_size):
        model = train_masked_model(docs, SMALL_NETWORK, listed_words=vocab_size)
        return [
            row.log_likelihood
            for row in collect_sorted_by_id(score_pseudo_likelihood(docs, model))
        ]

    assert train_and_score(2) == pytest.approx(train_and_score(10_000), rel=1e-9)


def test_empty_corpus_produces_uniform_model(spark):
    model = train_masked_model(make_documents(spark, []))
    assert score_pseudo_likelihood(make_documents(spark, []), model).collect() == []
    perplexity = (
        score_pseudo_likelihood(make_documents(spark, ["any words"]), model)
        .first()
        .pseudo_perplexity
    )
    assert perplexity == pytest.approx(model.network.tokens, rel=1e-4)
