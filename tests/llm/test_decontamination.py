from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm.decontamination import decontaminate, find_contamination
from tallyhouse.llm.fm_index import FmIndex, suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_words,
    unpunctuated_words,
    windows,
)
from tests.support import assert_same_rows, create_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def expected_hits(text, benchmark_items):
    words = unpunctuated_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark_items:
        ngram_size = min(13, len(unpunctuated_words(item_text)))
        item_ngrams = (
            set(windows(unpunctuated_words(item_text), ngram_size))
            if ngram_size
            else set()
        )
        for start, ngram in enumerate(windows(words, ngram_size)):
            if ngram in item_ngrams:
                hit_positions |= set(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 1, 1, 2, 3, 70_000]), max_size=200), st.integers(1, 4)
)
def test_fm_index_finds_all_occurrences(symbols, ngram_size):
    with_sentinel = [*symbols, 0]
    assert suffix_array(np.array(with_sentinel)).tolist() == sorted(
        range(len(with_sentinel)), key=lambda start: with_sentinel[start:]
    )
    ngrams = windows(symbols, ngram_size)
    text = np.array(symbols, np.int32)
    starts = np.arange(len(ngrams))
    matches = zip(*FmIndex(text, sample_step=5).find(text, starts, starts + ngram_size))
    assert sorted(matches) == [
        (a, b) for a in starts for b in starts if ngrams[a] == ngrams[b]
    ]


@pytest.mark.parametrize("sizes", [{}, {"part_bytes": 700, "shard_bytes": 2_000}])
def test_matches_brute_force_ngram_search(spark, sizes):
    rng = Random(3)
    passages = [random_words(rng, length) for length in (40, 40, 13, 12, 30, 25)]
    benchmark_items = [
        (9 + index, " ".join(words)) for index, words in enumerate(passages)
    ]
    benchmark_items += [
        benchmark_items[0],
        (100, benchmark_items[1][1]),
        (None, "nameless item"),
        (1, None),
        (2, "?!"),
        (3, "Rare"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a Nameless, item",
        "rare " + "w " * 19,
        "rare " + "w " * 20,
    ]
    texts += [
        " ".join(passages[2][:7]),
        " ".join(passages[2][7:]),
        " ".join(random_words(rng, 30_000) + passages[4]),
    ]
    for _ in range(60):
        words = rng.choice(passages)[rng.randrange(4) :][: rng.randint(11, 40)]
        texts.append(
            " ".join(random_words(rng, rng.randrange(400)))
            + " "
            + "; ".join(words).upper()
        )

    rows = collect_sorted_by_id(
        find_contamination(
            make_documents(spark, texts).coalesce(2),
            create_df(spark, BENCHMARK_SCHEMA, benchmark_items),
            **sizes,
        )
    )
    assert [(r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in rows] == [
        expected_hits(t, benchmark_items) for t in texts
    ]
    assert all(
        len(unpunctuated_words(row.kept_text)) == row.n_words - row.n_hit
        for row in rows
    )


def test_decontaminate_preserves_other_columns_and_duplicate_rows(spark):
    rows = [
        (None, "secret"),
        (1, "w " * 30 + "secret."),
        (2, "clean"),
        (2, "clean"),
        (None, None),
    ]
    docs = create_df(spark, "doc_id bigint, text string", rows).withColumn(
        "contaminated", lit("mine")
    )
    clean_docs = decontaminate(
        docs, create_df(spark, BENCHMARK_SCHEMA, [(1, "secret")])
    )
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs, [(*row, "mine") for row in [(1, "w " * 30 + "."), *rows[2:]]]
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    (row,) = find_contamination(
        make_documents(spark, ["a b"]), create_df(spark, BENCHMARK_SCHEMA, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.kept_text) == (2, 0, [], "a b")
