"""Tests of reports against hand-computed or plain Python results. See ``test_specifications`` for broader coverage."""

from collections import Counter, defaultdict
from datetime import datetime

from tallyhouse.analytics import feed, stock_card
from tallyhouse.queries import reports
from tallyhouse.schemas import MOVEMENTS, PRODUCTS
from tests.support import (
    assert_same_rows,
    create_df,
    physical_plan,
    read_rows,
    collect_sorted_tuples,
)


def group_by_sku_in_ledger_order(rows):
    rows_by_sku = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["occurred_at"], row["movement_id"])):
        rows_by_sku[row["sku"]].append(row)
    return rows_by_sku


def test_feed_reports_accept_typed_input_and_return_sorted_rows(spark):
    df = create_df(
        spark,
        "sku string, movement_type string, quantity int, occurred_at timestamp_ntz",
        [("a", "IN", 2**31 - 1, datetime(2024, 2, 29, 23, 59))] * 2
        + [("b", "OUT", -1, datetime(2024, 1, 1))],
    )
    assert feed.stock_by_sku(df).collect() == [("b", -1), ("a", 2**32 - 2)]
    assert feed.movements_by_month(df).collect() == [
        ("2024-01", "OUT", 1, -1),
        ("2024-02", "IN", 2, 2**32 - 2),
    ]


def test_orphan_percentage_rounds_half_up_and_is_zero_for_empty_input(spark):
    df = create_df(
        spark,
        "sku string",
        [("SKU-90000",), (None,), ("sku-90000",)] + [("SKU-00009",)] * 13,
    )
    assert collect_sorted_tuples(feed.orphan_share(df)) == [(16, 1, 6.3)]
    assert collect_sorted_tuples(feed.orphan_share(df.limit(0))) == [(0, 0, 0.0)]


def test_floored_stock_matches_running_balance_clamped_at_zero(spark, awkward_dir):
    expected = []
    for sku, rows in group_by_sku_in_ledger_order(
        read_rows(awkward_dir, "movements")
    ).items():
        on_hand, deficits = 0, []
        for row in rows:
            on_hand += row["quantity"]
            if on_hand < 0:
                deficits.append((row["occurred_at"], -on_hand))
                on_hand = 0
        book_stock = sum(row["quantity"] for row in rows)
        total_deficit = sum(units for _, units in deficits)
        expected.append(
            (
                sku,
                book_stock,
                on_hand,
                total_deficit,
                len(deficits),
                deficits[0][0] if deficits else None,
            )
        )
    assert_same_rows(reports.floored_stock(spark, awkward_dir), expected)


def test_fifo_allocation_matches_unit_by_unit_reference(spark, awkward_dir):
    movements = [
        row for row in read_rows(awkward_dir, "movements") if abs(row["quantity"]) < 100
    ]
    units_by_pair = Counter()
    for rows in group_by_sku_in_ledger_order(movements).values():
        units_in = [row["movement_id"] for row in rows for _ in range(row["quantity"])]
        units_out = [
            row["movement_id"] for row in rows for _ in range(-row["quantity"])
        ]
        units_by_pair.update(zip(units_out, units_in))
    allocation_df = stock_card.fifo_allocation(create_df(spark, MOVEMENTS, movements))
    assert_same_rows(
        allocation_df.select("out_id", "in_id", "units"),
        [(*pair, n) for pair, n in units_by_pair.items()],
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    status_plan = physical_plan(reports.inventory_status(spark, sample_dir))
    assert (
        "struct<sku:string,quantity:int>" in status_plan
        and "struct<sku:string,min_stock:int>" in status_plan
    )
    assert "EqualTo(movement_type,OUT)" in physical_plan(
        reports.top_movers(spark, sample_dir)
    )
