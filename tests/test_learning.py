"""Tests that evaluate the models on holdout data."""

import json
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.contracts.feeds import CATEGORIES
from tallyhouse.learning.categories import predict_categories
from tallyhouse.learning.contract import proposal_to_contract, infer_feed_contract
from tallyhouse.learning.forecast import demand_forecast
from tallyhouse.learning.segments import sku_segments
from tallyhouse.learning.stockout import stockout_risk
from tallyhouse.learning.themes import reason_themes
from tallyhouse.operators.validation import validate_rows
from tallyhouse.quality.profile import value_counts
from tallyhouse.queries import models
from tallyhouse.scratch import materialize
from tallyhouse.sources.dataset import Dataset
from tests import by_hand
from tests.support import assert_same_rows, create_df, read_rows, collect_sorted_tuples


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def monday(row):
    return row["occurred_at"].date() - timedelta(row["occurred_at"].weekday())


def perturb_holdout_quantities(movements_df):
    """Return the edge-case ledger with the quantities in its last four weeks overwritten."""
    is_holdout = col("occurred_at").cast("date") >= "2024-12-02"
    return movements_df.withColumn(
        "quantity", when(is_holdout, -1000).otherwise(col("quantity"))
    )


def test_forecast_outperforms_historical_mean_baseline(spark, large_dir):
    rows = read_rows(large_dir, "movements")
    holdout_start = max(map(monday, rows)) - timedelta(weeks=3)
    weekly_demand = Counter()
    training_demand = Counter()
    for row in rows:
        if row["movement_type"] == "OUT":
            weekly_demand[row["sku"], monday(row)] -= row["quantity"]
            if monday(row) < holdout_start:
                training_demand[row["sku"]] -= row["quantity"]
    training_weeks = (holdout_start - min(map(monday, rows))).days // 7

    forecasts = collect_sorted_tuples(models.demand_forecast(spark, large_dir))
    holdout_keys = [
        (sku, holdout_start + timedelta(weeks=n))
        for sku in training_demand
        for n in range(4)
    ]
    assert [row[:3] for row in forecasts] == sorted(
        (*key, weekly_demand[key]) for key in holdout_keys
    )
    squared_error = sum(
        (actual - forecast) ** 2 for _, _, actual, forecast in forecasts
    )
    assert squared_error < sum(
        (actual - training_demand[sku] / training_weeks) ** 2
        for sku, _, actual, _ in forecasts
    )


def test_forecast_has_no_holdout_leakage_and_predicts_future_weeks(spark, awkward_dir):
    movements_df = Dataset(spark, awkward_dir).movements
    forecasts = collect_sorted_tuples(demand_forecast(movements_df).drop("actual_qty"))
    assert_same_rows(
        demand_forecast(perturb_holdout_quantities(movements_df)).drop("actual_qty"),
        forecasts,
    )
    assert all(0 <= row[-1] < float("inf") for row in forecasts)
    future_forecasts = demand_forecast(movements_df, weeks=1, hold_out=False).collect()
    assert {(str(row.week_start), row.actual_qty) for row in future_forecasts} == {
        ("2024-12-30", None)
    }


def test_stockout_risk_meets_minimum_auc(spark, large_dir):
    daily_net_by_sku = defaultdict(Counter)
    for row in read_rows(large_dir, "movements"):
        daily_net_by_sku[row["sku"]][row["occurred_at"].date()] += row["quantity"]
    holdout_start = max(max(days) for days in daily_net_by_sku.values()) - timedelta(27)
    expected = []
    for sku in set(daily_net_by_sku) & {
        row["sku"] for row in read_rows(large_dir, "products")
    }:
        opening_stock = sum(
            change
            for day, change in daily_net_by_sku[sku].items()
            if day < holdout_start
        )
        closing_stock = opening_stock + np.cumsum(
            [daily_net_by_sku[sku][holdout_start + timedelta(n)] for n in range(28)]
        )
        if opening_stock > 0:
            expected.append((sku, opening_stock, bool(closing_stock.min() <= 0)))

    rows = collect_sorted_tuples(models.stockout_risk(spark, large_dir))
    assert [row[:3] for row in rows] == sorted(expected)
    stockout_scores, in_stock_scores = (
        np.array([row[3] for row in rows if row[2] == outcome])
        for outcome in (True, False)
    )
    assert (np.sign(stockout_scores[:, None] - in_stock_scores).mean() + 1) / 2 >= 0.65


def test_stockout_risk_has_no_holdout_leakage(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    risks = collect_sorted_tuples(
        stockout_risk(data.movements, data.products).drop("ran_out")
    )
    assert_same_rows(
        stockout_risk(perturb_holdout_quantities(data.movements), data.products).drop(
            "ran_out"
        ),
        risks,
    )
    assert risks and all(0 <= row[-1] <= 1 for row in risks)


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    movements = read_rows(sample_dir, "movements")
    outbound_by_sku = defaultdict(list)
    recent_cutoff = max(row["occurred_at"] for row in movements).date() - timedelta(90)
    for row in movements:
        if row["movement_type"] == "OUT" and row["quantity"] < 0:
            outbound_by_sku[row["sku"]].append(row)
    expected = []
    for sku, rows in outbound_by_sku.items():
        issued_qty = -sum(row["quantity"] for row in rows)
        recent_qty = -sum(
            row["quantity"]
            for row in rows
            if row["occurred_at"].date() >= recent_cutoff
        )
        expected.append(
            (sku, issued_qty, len(set(map(monday, rows))), recent_qty / issued_qty)
        )

    rows = collect_sorted_tuples(models.sku_segments(spark, sample_dir))
    assert_same_rows([row[:4] for row in rows], expected)
    features, segments = np.array(
        [(np.log(row[1]), *row[2:4]) for row in rows]
    ), np.array([row[4] for row in rows])
    features = (features - features.mean(0)) / features.std(0)
    assert set(segments) == set(range(5))
    assert (
        sum(
            features[segments == n].var(0).sum() * (segments == n).sum()
            for n in range(5)
        )
        <= 0.4 * features.size
    )


def test_single_product_yields_one_segment(spark, awkward_dir):
    movements_df = Dataset(spark, awkward_dir).movements.filter("sku = 'SKU-00000'")
    assert collect_sorted_tuples(sku_segments(movements_df).select("segment")) == [(0,)]


def test_category_predictions_meet_minimum_accuracy_on_new_products(spark, large_dir):
    existing_skus = {row["sku"] for row in read_rows(large_dir, "products")}
    inbox_rows = [
        row
        for row in read_rows(large_dir, "catalogue_inbox")
        if by_hand.value(row["label"])
    ]
    predictions = {
        row.row_id: row
        for row in models.category_from_label(spark, large_dir).collect()
    }

    given_categories = {
        row["row_id"]: row["category"] if row["category"] in CATEGORIES else None
        for row in inbox_rows
    }
    assert {
        row_id: prediction.given_category for row_id, prediction in predictions.items()
    } == given_categories
    assert all(
        row.suggested_category in CATEGORIES and 0 <= row.confidence <= 1
        for row in predictions.values()
    )
    label_predictions = {
        (row["label"], *predictions[row["row_id"]][2:]) for row in inbox_rows
    }
    assert len(label_predictions) == len({row["label"] for row in inbox_rows})
    new_sku_predictions = [
        predictions[row["row_id"]]
        for row in inbox_rows
        if by_hand.is_valid_product(row) and row["sku"] not in existing_skus
    ]
    assert (
        len(new_sku_predictions) >= 50
        and np.mean(
            [
                row.given_category == row.suggested_category
                for row in new_sku_predictions
            ]
        )
        >= 0.75
    )


def test_category_predictions_fall_back_to_default_without_training_data(
    spark, awkward_dir
):
    data = Dataset(spark, awkward_dir)
    predictions_df = predict_categories(data.products.limit(0), data.catalogue_inbox)
    assert collect_sorted_tuples(
        predictions_df.select("suggested_category", "confidence").distinct()
    ) == [("OTHER", 0.2)]


def test_reason_variants_share_a_theme(spark):
    rows = [("OUT", -2, f"Shipped ORD-{i}") for i in range(5)] + [
        ("ADJUST", -1, "Broken in aisle 4")
    ] * 3
    rows += [
        ("ADJUST", -6, "BROKEN in the cold room"),
        ("IN", 7, "gift"),
        ("ADJUST", -1, None),
        ("IN", 1, "42"),
    ]
    themes_df = reason_themes(
        create_df(spark, "movement_type string, quantity int, reason string", rows),
        max_themes=2,
    )
    assert themes_df.select(
        "theme", "movement_count", "gain_qty", "loss_qty", "shrinkage_share"
    ).collect() == [
        ("broken in aisle", 4, 0, -9, 0.9),
        ("(no reason)", 2, 1, -1, 0.1),
        ("shipped", 5, 0, -10, 0.0),
        ("(other)", 1, 7, 0, 0.0),
    ]


def test_high_cardinality_reason_does_not_displace_shrinkage_themes(spark):
    towns = [first + second for first in "abcdefgh" for second in "abcdefgh"]
    rows = [("OUT", -1, f"shipped to {town}") for town in towns] * 3
    rows += [
        ("ADJUST", -3, "theft"),
        ("ADJUST", -1, "breakage"),
        *[("IN", 1, "gift")] * 2,
    ]
    movements_df = create_df(
        spark, "movement_type string, quantity int, reason string", rows
    )
    expected = [("theft", 1, 0.75), ("breakage", 1, 0.25), ("shipped to aa", 64, 0.0)]
    for max_themes, last_theme in ((None, "gift"), (3, "(other)")):
        themes_df = reason_themes(movements_df, max_themes).select(
            "theme", "phrasings", "shrinkage_share"
        )
        assert themes_df.collect() == [*expected, (last_theme, 1, 0.0)]


def test_inferred_contract_has_exact_bounds_and_complete_allowed_values(spark):
    sites = [f"site {letter}" for letter in "abcdefghijklm"]
    rows = [(i, 1, str(100_001 + i), sites[i % 13]) for i in range(390)]
    feed_df = create_df(
        spark, "row_id bigint, batch_id bigint, serial string, site string", rows
    )
    for tolerance, expected_rejects in ((0.05, 2), (0.0, 0)):
        proposal_df = materialize(
            infer_feed_contract(value_counts({"feed": feed_df}), tolerance)
        )
        assert (
            json.loads(
                proposal_df.filter("column_name = 'site'").first().allowed_values
            )
            == sites
        )
        validated_df = validate_rows(
            feed_df, proposal_to_contract(proposal_df, "feed", "1.0")
        )
        assert (
            validated_df.filter("failed_fields LIKE '%serial%'").count()
            == expected_rejects
        )


def test_inferred_contract_generalizes_to_later_deliveries(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    feeds = {"catalogue": data.catalogue_inbox, "movements": data.movement_inbox}
    training_feeds = {
        name: feed_df.filter("batch_id <= 20") for name, feed_df in feeds.items()
    }
    proposal_df = materialize(infer_feed_contract(value_counts(training_feeds)))

    fields = {row.column_name: row for row in proposal_df.collect()}
    expected_types = {
        "quantity": "int",
        "occurred_at": "timestamp_ntz",
        "label": "string",
    }
    assert {name: fields[name].data_type for name in expected_types} == expected_types
    assert (fields["sku"].pattern, fields["supplier_id"].required) == (
        "SKU-[0-9]{5}",
        False,
    )
    assert json.loads(fields["category"].allowed_values) == sorted(CATEGORIES)
    for (name, feed_df), is_valid in zip(
        feeds.items(), (by_hand.is_valid_product, by_hand.is_valid_movement)
    ):
        validated_rows = validate_rows(
            feed_df.filter("batch_id > 20"),
            proposal_to_contract(proposal_df, name, "3.0"),
        ).collect()
        assert (
            np.mean([row.valid == is_valid(row.asDict()) for row in validated_rows])
            >= 0.9
        )
