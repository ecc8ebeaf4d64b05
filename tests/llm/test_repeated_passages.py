from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.repeated_passages import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_words,
    spaced_words,
    windows,
)
from tests.support import assert_same_rows, create_df


def expected_after_dedup(texts, width):
    counts = Counter(
        window for text in texts for window in windows(spaced_words(text), width)
    )
    deduped_words = []
    for words in map(spaced_words, texts):
        starts = [
            start
            for start, window in enumerate(windows(words, width))
            if counts[window] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        deduped_words.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduped_words


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@pytest.mark.parametrize(("width", "partitions"), [(35, 1), (35, 9), (5, 4), (50, 3)])
def test_passage_removal_matches_brute_force(spark, width, partitions):
    rng, texts = Random(width), list(EDGE_CASE_TEXTS)
    # Cover passage lengths just below, at and above the window size, at every offset and at text boundaries.
    for shift in range(32):
        for length in (width - 1, width, width + shift):
            passage = random_words(rng, length)
            texts += [
                " ".join(
                    random_words(rng, prefix_len)
                    + passage
                    + random_words(rng, rng.randrange(3))
                )
                for prefix_len in (0, shift)
            ]
    shared_words = random_words(rng, 3 * width)
    for _ in range(60):
        start = rng.randrange(2 * width)
        texts.append(
            "\n".join(
                random_words(rng, rng.randrange(30))
                + shared_words[start : start + rng.randint(9, width + 9)]
            )
        )
    texts += [
        " ".join(word * count)
        for word, count in [("a", width), ("b", width + 1), ("cd", width), ("e", 3)]
    ]
    texts += [" ".join(rng.choices("xy", [30, 1], k=150)) for _ in range(10)]
    long_text = random_words(rng, 30_000)
    texts.append(" ".join(long_text + long_text[5 : 5 + width]))

    rows = collect_sorted_by_id(
        remove_repeated_passages(
            make_documents(spark, texts).repartition(partitions), width
        )
    )
    expected = expected_after_dedup(texts, width)
    assert [spaced_words(row.kept_text) for row in rows] == expected
    assert [row.n_words - row.n_removed for row in rows] == [
        len(words) for words in expected
    ]
    assert all(
        row.n_removed == sum(stop - start for start, stop in row.removed_spans)
        for row in rows
    )
    assert all(row.kept_text == row.text for row in rows if not row.n_removed)


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (None, "a b c"),
        (None, "x a b"),
        (1, "p q r"),
        (1, "p q r"),
        (1, "s t u"),
        (None, None),
    ]
    colliding_columns = dict.fromkeys(
        ["document", "version", "n_words", "differs", "key", "with.dot"], lit("mine")
    )
    deduped_df = remove_repeated_passages(
        create_df(spark, "doc_id bigint, text string", rows).withColumns(
            colliding_columns
        ),
        window=2,
    )
    expected = [
        (None, " c", 3),
        (None, "x ", 3),
        (1, "", 3),
        (1, "", 3),
        (1, "s t u", 3),
        (None, None, 0),
    ]
    assert_same_rows(
        deduped_df.select("doc_id", "kept_text", "n_words", "document"),
        [(*row, "mine") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
