from itertools import combinations
from random import Random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.near_duplicates import (
    LshMatcher,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tallyhouse.llm.set_sketch import SetSketch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lower,
    random_words,
    spaced_words,
    windows,
)
from tests.support import assert_same_rows, create_df


def expected_clusters(texts, threshold_pct):
    tokenized_texts = [spaced_words(ascii_lower(text)) for text in texts]
    shingles = [
        set(windows(words, min(5, len(words)))) if words else set()
        for words in tokenized_texts
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.randrange(10**9)}"
    return words


def test_sketches_merge_and_estimate_similarity():
    sketch = SetSketch()
    elements = np.random.default_rng(0).integers(0, 2**64, 30_000, np.uint64)
    for size, shift in [(1, 0), (9, 1), (300, 100), (20_000, 2_000), (10_000, 10_000)]:
        sets = [
            elements[:size],
            elements[shift : shift + size],
            elements[: shift + size],
        ]
        registers = sketch.registers(
            np.concatenate(sets), np.array([len(subset) for subset in sets])
        )
        assert (sketch.merge(registers[:2]) == registers[2]).all()
        (estimate,) = sketch.similarity(
            registers[0], size, registers[1:2], np.array([size])
        )
        assert estimate == pytest.approx((size - shift) / (size + shift), abs=0.08)


@pytest.mark.parametrize("block_bytes", [4 << 20, 30_000])
def test_clusters_match_brute_force(spark, no_broadcast, block_bytes):
    rng = Random(1)
    base = random_words(rng, 150)
    boilerplate = random_words(rng, 100)
    chain = [random_words(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    variants = [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(60)]
    # These documents match only within their pair, although all of them share most of their text.
    pairs = [boilerplate + random_words(rng, 14) for _ in range(25)]
    pairs += [words + random_words(rng, 12) for words in pairs]
    borderline_base = random_words(rng, 104)
    borderline = [
        borderline_base,
        borderline_base[:89],
        borderline_base[16:],
        random_words(rng, 30_000),
    ]
    texts = [
        " ".join(words)
        for words in [*chain, *variants, *pairs, *borderline, borderline[-1][:27_000]]
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "Ünï", "ünï"]
    rng.shuffle(texts)

    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), LshMatcher(threshold=0.85), block_bytes
    )
    assert_same_rows(clusters_df, expected_clusters(texts, 85))


def test_variants_cluster_with_original_across_blocks(spark):
    rng = Random(3)
    original = random_words(rng, 150)
    # Each variant matches only the original. The original has the highest ID, so it is never a
    # bucket leader and most variants are compared with it only during tiling.
    texts = [
        " ".join(words)
        for words in [
            *(apply_random_edits(rng, original, 2) for _ in range(60)),
            original,
        ]
    ]
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), LshMatcher(threshold=0.85), block_bytes=20_000
    )
    assert_same_rows(clusters_df, expected_clusters(texts, 85))


def test_large_clusters_sharing_buckets_are_separated_without_tiling(spark):
    rng = Random(2)
    shared_words = random_words(rng, 240)
    bases = [shared_words + random_words(rng, 40) for _ in range(2)]
    docs = make_documents(
        spark, [" ".join([*bases[i % 2], f"copy{i}"]) for i in range(600)]
    )
    with mock.patch.object(
        near_duplicates, "_tiles_of_strays", wraps=near_duplicates._tiles_of_strays
    ) as tiling_spy:
        clusters_df = cluster_near_duplicates(
            docs, LshMatcher(threshold=0.85), block_bytes=200_000
        )
    assert_same_rows(clusters_df.groupBy("component_id").count(), [(0, 300), (1, 300)])
    assert tiling_spy.call_args.args[0].isEmpty()


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (7, "A B"),
        (7, "c d"),
        (8, "c d"),
        (9, None),
    ]
    colliding_columns = dict.fromkeys(
        ["node", "kept", "component", "weight"], lit("mine")
    )
    docs = create_df(spark, "doc_id bigint, text string", rows).withColumns(
        colliding_columns
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "kept"), [(None, "mine"), (5, "mine"), (9, "mine")]
    )


def test_drop_preserves_column_order_and_deduplicates_identical_rows(spark):
    unique = [(f"text {doc_id}", doc_id, "mine") for doc_id in range(50)]
    repeated = [("no id", None, "mine"), (None, None, "mine"), ("", 50, "mine")]
    docs = create_df(
        spark,
        "text string, doc_id int, `a.count` string",
        [*unique, *repeated * 2, ("TEXT 7", 51, "mine")],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(deduped_df, unique + repeated)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []
