from unittest import mock

import pytest

from tallyhouse.llm import screening


@pytest.mark.parametrize(
    ("max_words", "most"), [(screening.MAX_WORDS, 1_400), (30, 6_000), (1, 10_000)]
)
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, max_words, most
):
    with mock.patch.object(screening, "MAX_WORDS", max_words):
        candidate_ids = {
            row.id
            for row in screening.bloom_prefilter(
                spark.range(10_000), spark.range(0, 10_000, 10), "id"
            ).collect()
        }
    assert set(range(0, 10_000, 10)) <= candidate_ids and len(candidate_ids) <= most
