"""Tests that compare the scalable operators with brute-force results and check their handling of key skew."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tallyhouse.functions.measures import ceil_fraction_of, floor_div
from tallyhouse.operators.graph import connected_components, find_roots
from tallyhouse.operators.joins import join_dimension, join_lookup
from tallyhouse.operators.keyed import first_per_new_key
from tallyhouse.operators.ordered import (
    KeyedOrder,
    running_count,
    running_min,
    running_sum,
)
from tallyhouse.operators.pairs import frequent_pairs, tiled_join
from tallyhouse.operators.similarity import cluster_similar_sets
from tests.support import (
    assert_same_rows,
    create_df,
    physical_plan,
    session_settings,
    collect_sorted_tuples,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and a quarter have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 4 == 1, col("id") % 101)
    return spark.range(12_000).select(
        "id", key.alias("key"), (F.hash("id") % 50).alias("value")
    )


def expected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def test_integer_arithmetic_is_exact(spark):
    results = [
        ceil_fraction_of(lit(100), 0.07),
        floor_div(lit(-1), 2),
        floor_div(lit(2**63 - 1), 1),
    ]
    assert collect_sorted_tuples(spark.range(1).select(results)) == [(7, -1, 2**63 - 1)]


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_scan_matches_window_functions_and_bounds_slice_size(skewed, keys):
    value = col("value")
    order = KeyedOrder(skewed, keys, ["id"], slice_rows=300)
    scanned_df = order.scan(
        skewed,
        n=running_count(),
        total=running_sum(value),
        low=running_min(value).before_row(),
    )

    window = Window.partitionBy(*keys).orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        row_number().over(window),
        F.sum(value).over(window),
        F.min(value).over(preceding_window),
    )
    assert_same_rows(scanned_df.drop("_slice"), expected_df)
    assert (
        scanned_df.groupBy(*keys, "_slice").count().agg(F.max("count")).first()[0] < 900
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookups_without_broadcast_match_plain_join_and_mitigate_skew(
    spark, skewed, no_broadcast, how
):
    lookup_df = spark.range(60).select(
        col("id").alias("key"), (-col("id")).alias("attribute")
    )
    expected = collect_sorted_tuples(skewed.join(lookup_df, "key", how))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for joined_df in (
            join_dimension(skewed, lookup_df, "key", "id", how),
            join_lookup(skewed, lookup_df, ["key"], "id", how),
        ):
            assert "Broadcast" not in physical_plan(joined_df)
            rows = joined_df.withColumn("task", spark_partition_id()).collect()
            assert_same_rows([row[:-1] for row in rows], expected)
            assert max(Counter(row.task for row in rows).values()) < 0.3 * len(rows)


def test_small_batch_is_deduplicated_against_large_table_with_broadcast_semi_join(
    spark,
):
    batch_df = spark.range(-3, 3).selectExpr("id div 2 AS id", "id AS arrival")
    new_rows_df = first_per_new_key(batch_df, spark.range(5_000_000), "id", ["arrival"])
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*\n.*Range \(0, 5000000",
        physical_plan(new_rows_df),
    )
    assert collect_sorted_tuples(new_rows_df) == [(-1, -3)]


def test_connected_components_handles_long_path_star_and_cycles(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(999, n) for n in range(200, 260)]
        + [(500, 500), (1, 0), (0, 1)]
    )
    assert_same_rows(
        connected_components(create_df(spark, "a int, b int", edges)),
        expected_components(edges),
    )


def test_find_roots_handles_deep_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 70)]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101)]
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycles
    ]
    assert_same_rows(
        find_roots(create_df(spark, "node int, parent int", chain + cycles)), expected
    )


def test_tiled_join_emits_each_pair_once(spark):
    left_df = spark.range(50).selectExpr("id % 3 AS key", "id AS a")
    right_df = spark.range(29).selectExpr("id % 3 AS key", "id AS b")
    assert_same_rows(
        tiled_join(left_df, right_df, ["key"], tile_rows=4),
        left_df.join(right_df, "key"),
    )


@pytest.mark.parametrize("min_shared", [1, 4])
def test_frequent_pairs_matches_brute_force(spark, min_shared):
    rng = Random(min_shared)
    groups = [
        sorted(rng.sample(range(30), rng.choice([1, 2, 3, 5, 25]))) for _ in range(40)
    ]
    pair_counts = Counter(pair for group in groups for pair in combinations(group, 2))
    members_df = create_df(
        spark,
        "group int, item int",
        [(i, item) for i, group in enumerate(groups) for item in group],
    )
    assert_same_rows(
        frequent_pairs(members_df, min_shared),
        [(*p, n) for p, n in pair_counts.items() if n >= min_shared],
    )


def test_frequent_pairs_counts_large_group_without_enumerating_its_pairs(spark):
    """The large group has five billion pairs, too many to enumerate during a test run."""
    large_group_df = spark.range(100_000).select(
        lit(0).alias("group"), col("id").alias("item")
    )
    small_groups_df = create_df(
        spark, "group int, item bigint", [(1, 7), (1, 8), (2, 7), (2, 8), (2, 9)]
    )
    assert collect_sorted_tuples(
        frequent_pairs(large_group_df.union(small_groups_df), 3)
    ) == [(7, 8, 3)]


def test_min_share_prunes_candidate_pairs_from_multiple_large_groups(spark):
    """All items share four of their ten groups, which is below ``min_share``; only adjacent pairs share more."""
    members_df = spark.range(20_000).selectExpr(
        "id AS item", "explode(sequence(0, 9)) AS no"
    )
    members_df = members_df.selectExpr(
        "if(no < 4, no, item div 2 * 10 + no) AS group", "item"
    )
    assert collect_sorted_tuples(frequent_pairs(members_df, 3, min_share=0.5)) == [
        (n, n + 1, 10) for n in range(0, 20_000, 2)
    ]


@pytest.mark.parametrize("words", [9, 30])
def test_many_near_duplicates_form_one_cluster(spark, words):
    shared_words = lit([f"word{i}" for i in range(words)])
    sets_df = spark.range(8_000).select(
        "id", lit(0), array_append(shared_words, col("id").cast("string"))
    )
    clusters_df = cluster_similar_sets(sets_df.toDF("node", "block", "words"), 0.8)
    assert collect_sorted_tuples(clusters_df.groupBy("component", "size").count()) == [
        (0, 8_000, 8_000)
    ]


@pytest.mark.parametrize("threshold", ["0.8", "0.5", "1"])
def test_similarity_clusters_match_brute_force_jaccard(spark, threshold):
    rng, rows = Random(3), []
    for size in [0, 1, 4, 5, 9, 12, 14, 15, 16, 18, 40] * 2:
        base_words = rng.sample(range(150), size)
        for _ in range(6):
            words = base_words[rng.randint(0, size // 4) :] + rng.sample(
                range(150), rng.choice([0, 0, 1, 3])
            )
            rows.append(
                (len(rows), int(rng.random() < 0.2), [str(word) for word in words])
            )
    edges = [
        (a, b)
        for (a, block_a, x), (b, block_b, y) in combinations(rows, 2)
        if block_a == block_b
        and x
        and len({*x} & {*y}) >= Fraction(threshold) * len({*x, *y})
    ]
    sets_df = create_df(spark, "node int, block int, words array<string>", rows)
    assert_same_rows(
        cluster_similar_sets(sets_df, float(threshold)), expected_components(edges)
    )
