"""Cluster word sets by exact Jaccard similarity without comparing all pairs.

A cluster only needs enough edges to connect its members, not one for every matching pair, so a thousand
near-duplicates produce about a thousand edges.
"""

from fractions import Fraction
from itertools import count
from math import ceil, comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_remove,
    col,
    collect_list,
    explode,
    flatten,
    min_by,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.measures import ceil_fraction_of, exact_fraction
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import join_lookup, materialize_for_size_estimate
from tallyhouse.operators.pairs import tiled_join
from tallyhouse.scratch import materialize

# A set counts as short if at most this many of its subsets could be its intersection with a matching set.
MAX_SUBSETS = 128


def cluster_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the ``connected_components`` of the matches among ``(node, block, words)`` rows.

    Two rows match if they have the same ``block`` and the Jaccard similarity of their words is at least
    ``threshold``. Rows with no match or no words are omitted.
    """
    min_jaccard = exact_fraction(threshold)
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    words = sort_array(array_distinct("words"))
    sets = materialize(
        sets.withColumn("words", words).withColumn("size", F.size("words"))
    ).filter("size > 0")
    if min_jaccard == 1:
        return connected_components(_links_by_subset(sets, min_jaccard, droppable=0))

    max_short_size = next(
        size for size in count(1) if _subset_count(size + 1, min_jaccard) > MAX_SUBSETS
    )
    short_sets = sets.filter(col("size") <= max_short_size)
    edges = _links_by_subset(
        short_sets, min_jaccard, _max_droppable_words(max_short_size, min_jaccard)
    )
    if not sets.filter(col("size") > max_short_size).isEmpty():
        long_set_candidates = sets.filter(
            col("size") >= ceil(min_jaccard * (max_short_size + 1))
        )
        edges = edges.union(_links_by_rare_word(long_set_candidates, min_jaccard))
    return connected_components(edges)


def _max_droppable_words(size: int, min_jaccard: Fraction) -> int:
    """Return the maximum number of a set's words that can be missing from a matching set."""
    return size - ceil(min_jaccard * size)


def _subset_count(size: int, min_jaccard: Fraction) -> int:
    return sum(
        comb(size, dropped)
        for dropped in range(_max_droppable_words(size, min_jaccard) + 1)
    )


def _meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, min_jaccard: Fraction
) -> Column:
    return overlap >= ceil_fraction_of(size_a + size_b - overlap, min_jaccard)


def _links_by_subset(
    sets: DataFrame, min_jaccard: Fraction, droppable: int
) -> DataFrame:
    """Build edges by bucketing sets on their subsets; two matching sets share the bucket of their intersection.

    If two sets match on a subset, each also matches the smallest set in that bucket, so each set is
    compared with the smallest one only.
    """
    min_overlap = ceil_fraction_of(col("size"), min_jaccard)

    def expand_subset(subset: Column) -> Column:
        leave_one_out = transform(subset, lambda word: array_remove(subset, word))
        return when(
            F.size(subset) > min_overlap, array_append(leave_one_out, subset)
        ).otherwise(array(subset))

    subsets = array("words")
    for _ in range(droppable):
        subsets = array_distinct(flatten(transform(subsets, expand_subset)))
    signatures = materialize(
        sets.select("block", "node", "size", explode(subsets).alias("subset"))
    )
    smallest_sets = materialize_for_size_estimate(
        signatures.groupBy("block", "subset")
        .agg(
            F.min(struct("size", "node")).alias("smallest"),
            F.count("*").alias("members"),
        )
        .filter(col("members") > 1)
    )
    return (
        join_lookup(
            signatures, smallest_sets, ["block", "subset"], spread="node", how="inner"
        )
        .filter(col("node") != col("smallest.node"))
        .filter(
            _meets_jaccard_threshold(
                F.size("subset"), col("size"), col("smallest.size"), min_jaccard
            )
        )
        .select(col("node").alias("a"), col("smallest.node").alias("b"))
    )


def _links_by_rare_word(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Build edges by prefix filtering, for sets with too many subsets to enumerate.

    Two matching sets share one of their rarest words. In each such word's bucket, the sets that match a random
    pivot are connected through it and need no pairwise comparison. Only the remaining sets are compared further.
    """
    bucket_keys = ["block", "word"]
    distinct_sets = materialize(
        sets.groupBy("block", "words").agg(F.min("node").alias("node"))
    )
    occurrences = distinct_sets.select("block", "node", explode("words").alias("word"))
    frequencies = materialize_for_size_estimate(
        occurrences.groupBy(*bucket_keys).count()
    )
    words_by_frequency = sort_array(collect_list(struct("count", "word")))["word"]
    prefix_words = F.slice(
        "words",
        1,
        F.size("words")
        - ceil_fraction_of(F.size("words"), min_jaccard).cast("int")
        + 1,
    )
    prefix_index = materialize(
        join_lookup(occurrences, frequencies, bucket_keys, spread="node", how="inner")
        .groupBy("block", "node")
        .agg(words_by_frequency.alias("words"))
        .select(
            "block",
            struct("node", "words").alias("a"),
            explode(prefix_words).alias("word"),
        )
    )

    overlap = F.size(array_intersect("a.words", "b.words"))
    is_match = _meets_jaccard_threshold(
        overlap, F.size("a.words"), F.size("b.words"), min_jaccard
    )
    pivots = materialize_for_size_estimate(
        prefix_index.groupBy(*bucket_keys).agg(
            min_by("a", xxhash64("a.node", "word")).alias("b")
        )
    )
    pivot_pairs = materialize(
        join_lookup(
            prefix_index, pivots, bucket_keys, spread="a.node", how="inner"
        ).withColumn("match", is_match)
    )
    candidates = tiled_join(
        pivot_pairs.filter(~col("match")).select(*bucket_keys, "a"),
        prefix_index.withColumnRenamed("a", "b"),
        bucket_keys,
    )
    matched_pairs = (
        pivot_pairs.filter("match")
        .select("a", "b")
        .union(candidates.filter(is_match).select("a", "b"))
    )
    edges = matched_pairs.select(
        col("a.node").alias("a"), col("b.node").alias("b")
    ).filter("a != b")
    return edges.union(_links_by_subset(sets, min_jaccard, droppable=0))
