"""Check that sketches, samples and data generators stay within their documented error bounds."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from math import ceil, sqrt

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.analytics.sketches import approx_hot_skus
from tallyhouse.contracts import CATALOGUE, MOVEMENT_V1
from tallyhouse.contracts.feeds import CATEGORIES, MOVEMENT_TYPES, UNITS
from tallyhouse.operators import ordered
from tallyhouse.operators.validation import validate_and_filter
from tallyhouse.quality.sampling import audit_sample
from tallyhouse.queries import jobs, reports
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.generate import generate_catalogue, generate_movements
from tests import by_hand
from tests.support import (
    assert_same_rows,
    read_rows,
    session_settings,
    collect_sorted_tuples,
)


@pytest.fixture(params=["awkward", "large"])
def folder(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def assert_plausible(count, trials, probability):
    assert (
        abs(count - trials * probability)
        <= 5 * sqrt(trials * probability * (1 - probability)) + 5
    )


def assert_uniform(values, expected):
    counts = Counter(values)
    assert set(counts) == set(expected)
    for count in counts.values():
        assert_plausible(count, counts.total(), 1 / len(counts))


def test_distinct_counts(spark, folder, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 8)
    rows = read_rows(folder, "movement_inbox")
    cumulative_ids = set()
    estimates = collect_sorted_tuples(reports.approx_distinct_counts(spark, folder))
    assert {batch_id: size for batch_id, size, *_ in estimates} == Counter(
        row["batch_id"] for row in rows
    )
    for batch_id, _, *approx_counts in estimates:
        batch_rows = by_hand.delivery(rows, batch_id)
        ids, skus = (
            {by_hand.value(row[name]) for row in batch_rows} - {None}
            for name in ("movement_id", "sku")
        )
        cumulative_ids |= ids
        assert approx_counts == pytest.approx(
            [len(ids), len(skus), len(cumulative_ids)], rel=0.05, abs=3
        )


def test_hot_skus(spark, folder):
    counts = Counter(
        filter(
            None,
            (by_hand.value(row["sku"]) for row in read_rows(folder, "movement_inbox")),
        )
    )
    known_skus = {row["sku"] for row in read_rows(folder, "products")}
    total = counts.total()
    hot_skus = reports.approx_hot_skus(spark, folder).collect()
    assert {sku for sku, count in counts.items() if count >= 0.001 * total} <= {
        row.sku for row in hot_skus
    }
    for sku, estimate, is_known in hot_skus:
        assert abs(estimate - counts[sku]) <= 0.0005 * total <= counts[sku]
        assert is_known == (sku in known_skus)


def test_hot_skus_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    sku = (
        when(bucket < 10, "hot")
        .when(bucket < 14, "warm")
        .otherwise(col("id").cast("string"))
    )
    feed_df = spark.range(1_000_000).select(sku.alias("sku"))
    ((name, estimate, _),) = approx_hot_skus(feed_df, feed_df.limit(0)).collect()
    assert name == "hot" and abs(estimate - 1_000) <= 500


def test_quantity_quantiles(spark, folder):
    products = {row["sku"]: row for row in read_rows(folder, "products")}
    quantities = defaultdict(list)
    for row in read_rows(folder, "movements"):
        if product := products.get(row["sku"]):
            quantities[
                product["category"], product["unit"], row["movement_type"]
            ].append(abs(row["quantity"]))
    estimates = collect_sorted_tuples(reports.approx_quantity_quantiles(spark, folder))
    assert {row[:3]: row[3] for row in estimates} == {
        group: len(values) for group, values in quantities.items()
    }
    for row in estimates:
        values, tolerance = sorted(quantities[row[:3]]), 0.005 * row[3] + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_seen_ids(spark, folder):
    stored_ids = {row["movement_id"] for row in read_rows(folder, "movements")}
    inbox_counts = Counter(
        filter(
            by_hand.value,
            (row["movement_id"] for row in read_rows(folder, "movement_inbox")),
        )
    )
    rows = reports.approx_seen_ids(spark, folder).collect()
    flagged_ids = {row.movement_id for row in rows if row.maybe_stored}
    assert {row.movement_id: row.inbox_rows for row in rows} == inbox_counts
    assert stored_ids & set(inbox_counts) <= flagged_ids
    assert (
        len(flagged_ids - stored_ids) <= 0.02 * len(set(inbox_counts) - stored_ids) + 5
    )


def test_audit_sample_has_exact_quotas_and_ignores_partitioning(spark, folder):
    movements_df = Dataset(spark, folder).movements
    rows = read_rows(folder, "movements")
    stratum_by_id = {
        row["movement_id"]: (f"{row['occurred_at']:%Y-%m}", row["movement_type"])
        for row in rows
    }
    sample = collect_sorted_tuples(audit_sample(movements_df))

    stratum_sizes = Counter(stratum_by_id.values())
    expected = [
        (*stratum, i + 1, size)
        for stratum, size in stratum_sizes.items()
        for i in range(ceil(size / 100))
    ]
    assert [row[:4] for row in sample] == sorted(expected)
    assert len({row[4] for row in sample if stratum_by_id[row[4]] == row[:2]}) == len(
        sample
    )
    ((top_sku, count),) = Counter(row["sku"] for row in rows).most_common(1)
    assert_plausible(
        sum(row[5] == top_sku for row in sample), len(sample), count / len(rows)
    )
    assert (
        collect_sorted_tuples(audit_sample(movements_df.repartition(5)))
        == sample
        != collect_sorted_tuples(audit_sample(movements_df, seed=1))
    )


def test_generated_catalogue(spark, sample_dir):
    catalogue_df = jobs.generate_catalogue(spark, sample_dir)
    rows = validate_and_filter(catalogue_df, CATALOGUE).collect()
    assert sorted(row.sku for row in rows) == [
        f"SKU-{n:05d}" for n in range(len(read_rows(sample_dir, "products")))
    ]
    assert_uniform(
        [(row.category, row.unit) for row in rows],
        [(c, u) for c in CATEGORIES for u in UNITS],
    )
    assert_uniform([row.min_stock for row in rows], range(51))
    assert_uniform(
        [row.published_at for row in rows],
        [datetime(2024, 1, 1) + timedelta(n) for n in range(31)],
    )


def test_generated_movements(spark, sample_dir):
    rows = validate_and_filter(
        jobs.generate_movements(spark, sample_dir), MOVEMENT_V1
    ).collect()
    ids = {
        row.movement_id
        for row in rows
        if re.fullmatch(r"\w{8}(-\w{4}){3}-\w{12}", row.movement_id)
    }
    assert len(ids) == len(read_rows(sample_dir, "movements"))
    assert_plausible(sum(row.sku >= "SKU-90000" for row in rows), len(rows), 0.05)
    assert_uniform([row.movement_type for row in rows], MOVEMENT_TYPES)
    assert_uniform([abs(row.quantity) for row in rows], range(1, 101))
    assert_uniform(
        [(row.occurred_at.year, row.occurred_at.month) for row in rows],
        [(2024, n) for n in range(7, 13)],
    )


def test_generators_are_deterministic_and_validate_parameters(spark):
    rows = collect_sorted_tuples(generate_movements(spark, 100, 10))
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        assert_same_rows(generate_movements(spark, 100, 10), rows)
    assert collect_sorted_tuples(generate_movements(spark, 100, 10, seed=1)) != rows
    with pytest.raises(ValueError, match="SKU format"):
        generate_catalogue(spark, 100_001)
