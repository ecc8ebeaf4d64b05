import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm.blocks import iter_blocks
from tallyhouse.llm.words import (
    WHITESPACE_TOKENIZER,
    ALPHANUMERIC_TOKENIZER,
    TokenizedBlock,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    spaced_words,
    unpunctuated_words,
)

TEXTS = st.lists(st.none() | st.text("abAB \n\t\x00\x1c.é漢K", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokens_match_reference_and_hash_uniquely(texts):
    for tokenizer, reference_split in (
        (WHITESPACE_TOKENIZER, spaced_words),
        (ALPHANUMERIC_TOKENIZER, unpunctuated_words),
    ):
        block = TokenizedBlock(pa.array(texts, pa.string()), tokenizer)
        expected = [word for text in texts for word in reference_split(text)]
        assert [word.decode() for word in block.strings().to_pylist()] == expected
        assert block.counts.tolist() == [len(reference_split(text)) for text in texts]
        hashes = block.hashes().tolist()
        assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_spark_tokenization_matches_reference(spark):
    df = make_documents(spark, EDGE_CASE_TEXTS).withColumn(
        "words", ALPHANUMERIC_TOKENIZER.split(col("text"))
    )
    assert [row.words for row in collect_sorted_by_id(df)] == [
        unpunctuated_words(text) for text in EDGE_CASE_TEXTS
    ]


def test_removal_merges_spans_but_not_across_texts():
    block = TokenizedBlock(pa.array(["a b\nc d", "e f", None]), WHITESPACE_TOKENIZER)
    removed_counts, spans, remaining_texts = block.remove(
        np.array([3, 1, 4, 1]), np.array([4, 3, 5, 2])
    )
    assert removed_counts.tolist() == [3, 1, 0]
    assert spans.to_pylist() == [
        [{"start": 1, "stop": 4}],
        [{"start": 0, "stop": 1}],
        [],
    ]
    assert remaining_texts.to_pylist() == ["a ", " f", None]


def test_iter_blocks_yields_each_row_exactly_once():
    texts = pa.array(["x" * 5_000, None, "", "y" * 300] * 5)
    blocks = [block for (block,) in iter_blocks([texts], block_bytes=2_000)]
    assert len(blocks) > 4 and pa.concat_arrays(blocks) == texts
