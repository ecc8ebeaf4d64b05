"""Small test cases with hand-computed results, covering each query's tie-breaking and boundary conditions."""

from datetime import date, datetime, timedelta
from unittest import mock

import pytest

from tallyhouse.operators import ordered
from tallyhouse.queries import audits, jobs, reports, routing, streams
from tallyhouse.scratch import materialize
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_sorted_tuples,
    write_tables,
)

A, B, C = "SKU-00001", "SKU-00002", "SKU-00003"
MONDAY = datetime(2024, 1, 1)
TICK = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def day(offset, **kwargs):
    return MONDAY + timedelta(offset, **kwargs)


def products(*skus, min_stock=5):
    values = {
        "label": "Saw",
        "category": "TOOLS",
        "unit": "PCS",
        "min_stock": min_stock,
        "published_at": MONDAY,
    }
    return [{"sku": sku, **values} for sku in skus]


def ledger(*rows):
    """Build ledger rows from (SKU, quantity, event time[, load time]) tuples, with sequential IDs from m00."""
    return [
        (
            f"m{index:02d}",
            sku,
            "OUT" if quantity < 0 else "IN",
            quantity,
            None,
            *timestamps,
        )
        for index, (sku, quantity, *timestamps) in enumerate(rows)
    ]


def make_inbox_rows(*rows):
    """Build inbox rows from (batch ID, movement ID, SKU, quantity, event time) tuples. A quantity of 0 is invalid."""
    return [
        (
            row_id,
            batch_id,
            "1.0",
            movement_id,
            sku,
            "ADJUST",
            str(quantity),
            "count",
            occurred_at.isoformat(),
        )
        for row_id, (batch_id, movement_id, sku, quantity, occurred_at) in enumerate(
            rows
        )
    ]


def announced(*rows):
    """Build catalogue inbox rows from (batch ID, SKU, min stock, publish time). A negative min stock is invalid."""
    return [
        (
            row_id,
            batch_id,
            "1.0",
            sku,
            "Saw",
            "TOOLS",
            "PCS",
            str(min_stock),
            published_at.isoformat(),
        )
        for row_id, (batch_id, sku, min_stock, published_at) in enumerate(rows)
    ]


def make_queue_entries(*rows):
    """Build rejected_movements rows from (movement ID, SKU, status, enqueue time) tuples."""
    return [
        (
            entry_id,
            movement_id,
            sku,
            "IN",
            1,
            None,
            MONDAY,
            "unknown_sku",
            queued_at,
            status,
        )
        for entry_id, (movement_id, sku, status, queued_at) in enumerate(rows)
    ]


def test_duplicate_ids_are_detected_per_route(run):
    rows = [
        ("x", A, 0),
        ("x", A, 1),
        ("x", B, 1),
        ("x", A, 1),
        ("m00", A, 1),
        ("m00", B, 1),
        ("q", B, 1),
    ]
    routes = run(
        routing.route_movements,
        movement_inbox=make_inbox_rows(*[(1, *row, MONDAY) for row in rows]),
        products=products(A),
        movements=ledger((A, 1, MONDAY)),
        rejected_movements=make_queue_entries(("q", B, "ABANDONED", MONDAY)),
    )
    assert [row[1:] for row in collect_sorted_tuples(routes)] == [
        ("invalid", None, False),
        ("accepted", 1, False),
        ("orphan", 0, False),
        ("accepted", 1, True),
        ("accepted", 1, True),
        ("orphan", 0, False),
        ("orphan", 0, True),
    ]


def test_constraint_audit_edge_cases(run):
    keys = [
        ("x" * 36, A),
        ("x" * 37, A),
        ("NA", "NA"),
        ("NA", A),
        ("twice", A),
        ("twice", B),
    ]
    violations = run(
        routing.constraint_audit,
        movement_inbox=make_inbox_rows(*[(1, *key, 1, MONDAY) for key in keys]),
        catalogue_inbox=announced((1, A, 1, MONDAY), (2, A, 1, MONDAY)),
        products=products(A),
    )
    assert [row[1:] for row in collect_sorted_tuples(violations)] == [
        (1, "movement_id", "length"),
        (2, "movement_id", "not_null"),
        (2, "sku", "not_null"),
        (3, "movement_id", "not_null"),
        (4, "movement_id", "primary_key"),
        (5, "movement_id", "primary_key"),
        (5, "sku", "foreign_key"),
    ]


def test_queue_replay_and_cleanup_at_cutoff(run):
    cutoff = datetime(2024, 7, 1)
    entries = [
        ("a", B, cutoff - TICK),
        ("b", B, cutoff),
        ("c", B, None),
        ("m00", A, MONDAY),
        ("d", A, MONDAY),
    ]
    entries += [("d", A, MONDAY), (None, A, MONDAY)]
    queue = make_queue_entries(
        *[(movement_id, sku, "PENDING", ts) for movement_id, sku, ts in entries],
        ("e", A, "pending", MONDAY),
    )
    tables = {
        "rejected_movements": queue,
        "products": products(A),
        "movements": ledger((A, 1, MONDAY)),
    }
    assert collect_sorted_tuples(run(routing.replay_stats, **tables)) == [(7, 3, 4, 1)]
    assert collect_sorted_tuples(
        run(jobs.queue_cleanup, **tables).select("id", "status", "copies")
    ) == [
        (0, "ABANDONED", 1),
        (1, "PENDING", 1),
        (2, "PENDING", 1),
        (3, "REPLAYED", 1),
        (4, "PENDING", 2),
        (6, "PENDING", 1),
        (7, "pending", 1),
    ]


def test_ingest_stats_count_empty_delivery_and_skip_invalid_filename(run):
    deliveries = [
        (batch_id, "catalogue", name, MONDAY)
        for batch_id, name in enumerate(["a.csv", "b.CSV", "c.csv"])
    ]
    rows = announced(
        (0, A, 1, MONDAY),
        (0, A, 1, MONDAY),
        (0, A, -1, MONDAY),
        (1, A, 1, MONDAY),
        (9, A, 1, MONDAY),
    )
    stats = run(
        audits.catalogue_ingest_stats, deliveries=deliveries, catalogue_inbox=rows
    )
    assert collect_sorted_tuples(stats) == [
        (0, "a.csv", 2, 1, False),
        (1, "b.CSV", 0, 0, True),
        (2, "c.csv", 0, 0, False),
    ]


def test_resend_counts_only_if_valid_and_in_later_batch(run):
    rows = [
        (2, "a", 1),
        (1, "a", 0),
        (1, "b", 1),
        (2, "b", 0),
        (1, "c", 0),
        (2, "c", 0),
        (1, "NA", 0),
        (1, "m00", 0),
    ]
    follow_ups = run(
        audits.reject_follow_up,
        movement_inbox=make_inbox_rows(
            *[
                (batch_id, movement_id, A, quantity, MONDAY)
                for batch_id, movement_id, quantity in rows
            ]
        ),
        deliveries=[
            (1, "movements", "a.csv", day(1) - TICK),
            (2, "movements", "b.csv", day(1)),
        ],
        movements=ledger((A, 1, MONDAY)),
    )
    assert collect_sorted_tuples(
        follow_ups.filter("outcome = 'resent'").select(
            "row_id", "resent_row_id", "wait_days"
        )
    ) == [(1, 0, 1)]
    outcomes = [
        outcome
        for _, outcome in collect_sorted_tuples(follow_ups.select("row_id", "outcome"))
    ]
    assert outcomes == [
        "resent",
        "known",
        "outstanding",
        "outstanding",
        "untraceable",
        "known",
    ]


def test_zero_stock_is_a_stockout_but_not_a_shortfall(run):
    movements = ledger(
        (A, 2, day(0)), (A, -2, day(1)), (A, 1, day(1)), (A, -4, day(2)), (A, 3, day(3))
    )
    episodes = run(reports.stockout_episodes, movements=movements)
    assert collect_sorted_tuples(episodes) == [
        (A, 1, day(1), day(1), 1, 0),
        (A, 2, day(2), None, 2, -3),
    ]
    assert collect_sorted_tuples(run(reports.floored_stock, movements=movements)) == [
        (A, 0, 3, 3, 1, day(2))
    ]


@pytest.mark.parametrize("query", [reports.floored_stock, reports.stockout_episodes])
def test_stock_card_sorts_ledger_in_two_scans(spark, sample_dir, query):
    plans = []

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return materialize(df)

    with (
        mock.patch.multiple(ordered, MIN_SLICE_ROWS=50, materialize=materialize_spy),
        mock.patch("tallyhouse.analytics.stock_card.materialize", materialize_spy),
    ):
        plans.append(physical_plan(query(spark, sample_dir)))
    assert (
        sum(
            "FileScan" in line and "movement_id" in line
            for plan in plans
            for line in plan.splitlines()
        )
        == 2
    )


def test_anomaly_requires_ten_movements_and_score_above_ten(run):
    rows = [(A, 5)] * 8 + [(A, 15), (A, 16)] + [(B, 5)] * 8 + [(B, 900)]
    anomalies = run(
        audits.movement_anomalies, movements=ledger(*[(*row, MONDAY) for row in rows])
    )
    assert collect_sorted_tuples(anomalies) == [("m09", A, "IN", 16, 5.0, 11.0)]


def test_exactly_seven_days_is_not_late(run):
    timestamps = [day(7) + TICK, day(7), day(0), day(0) - TICK]
    rows = make_inbox_rows(*[(1, "x", A, 1, ts) for ts in timestamps])
    deliveries = [(1, "movements", "a.csv", day(7))]
    lateness = run(audits.feed_lateness, movement_inbox=rows, deliveries=deliveries)
    assert_same_rows(lateness, [(1, 4, 1, 1, 0.0, 604_800.000001, 604_800.000001)])


def test_versions_use_batch_order_and_asof_join_uses_publish_time(run):
    rows = announced(
        (1, A, 9, day(5)), (1, A, 5, day(5)), (2, A, 7, MONDAY), (3, A, 5, day(9))
    )
    versions = run(audits.product_versions, products=products(A), catalogue_inbox=rows)
    expected = [(1, 5, None, 2), (2, 7, 2, 3), (3, 5, 3, None)]
    assert (
        collect_sorted_tuples(
            versions.select("version_no", "min_stock", "from_batch", "to_batch")
        )
        == expected
    )

    movements = make_inbox_rows(
        *[(1, "x", A, 1, ts) for ts in (MONDAY - TICK, MONDAY, day(5) - TICK, day(5))]
    )
    matched = run(
        audits.movements_asof_catalogue,
        products=products(A),
        catalogue_inbox=rows,
        movement_inbox=movements,
    )
    assert collect_sorted_tuples(matched.select("row_id", "min_stock")) == [
        (0, None),
        (1, 7),
        (2, 7),
        (3, 5),
    ]


def test_daily_stock_and_turnover_include_days_without_movements(run):
    movements = ledger((A, 6, day(1) - TICK), (A, -3, day(2)), (B, -1, day(2)))
    stock = collect_sorted_tuples(
        run(reports.daily_stock, movements=movements).filter(f"sku = '{A}'").drop("sku")
    )
    assert stock == [
        (date(2024, 1, 1), 6, 6),
        (date(2024, 1, 2), 0, 6),
        (date(2024, 1, 3), -3, 3),
    ]
    turnover = run(reports.inventory_turnover, movements=movements)
    assert_same_rows(turnover, [(A, 3, 5.0, 3, 0.6, 3.0), (B, 1, -1.0, 1, None, 0.0)])


def test_movement_loaded_at_month_close_triggers_restatement(run):
    cutoff = datetime(2024, 2, 2)
    movements = ledger(
        (A, 10, day(0), cutoff - TICK),
        (A, -4, day(30), cutoff),
        (A, 1, datetime(2024, 3, 1), None),
    )
    assert collect_sorted_tuples(
        run(reports.month_end_restatement, movements=movements)
    ) == [(A, "2024-01", 1, 10, 6)]
    months = run(reports.monthly_rollforward, movements=movements).select(
        "month", "opening_stock", "closing_stock"
    )
    assert collect_sorted_tuples(months) == [
        ("2024-01", 0, 6),
        ("2024-02", 6, 6),
        ("2024-03", 6, 7),
    ]


def test_stock_aging_uses_fifo_and_first_bucket_includes_day_thirty(run):
    movements = ledger((A, 5, day(0)), (A, 3, day(1)), (A, -4, day(31)))
    assert_same_rows(
        run(reports.stock_aging, movements=movements), [(A, 4, 3, 1, 0, 0, 30.25)]
    )


def test_rank_ties_break_by_sku_and_class_a_ends_at_eighty_percent(run):
    movements = ledger(*[(A, -1, day(0))] * 8, (C, -8, day(0)), (B, -2, day(31)))
    classes = run(reports.abc_classes, movements=movements).select(
        "sku", "pick_rank", "abc_class"
    )
    assert collect_sorted_tuples(classes) == [(A, 1, "A"), (B, 2, "B"), (C, 3, "B")]
    movers = run(
        reports.top_movers, movements=movements, products=products(A, B, C)
    ).drop("category")
    assert collect_sorted_tuples(movers) == [
        ("2024-01", 1, A, 8, 0),
        ("2024-01", 2, C, 8, 0),
        ("2024-02", 1, B, 2, 0),
    ]


def test_weeks_end_on_sunday_and_zero_demand_weeks_are_included(run):
    movements = ledger((A, -5, day(7) - TICK), (A, -15, day(7 * 19)))
    assert collect_sorted_tuples(
        run(reports.recommend_min_stock, movements=movements, products=products(A))
    ) == [(A, 20, 5, 5, 1)]
    assert_same_rows(
        run(reports.smoothed_demand, movements=movements), [(A, 2, 6.0, 2.8, 6 / 2.8)]
    )


def test_ledger_streams_handle_session_window_and_stock_boundaries(run):
    half_hour = timedelta(minutes=30)
    timestamps = [MONDAY, MONDAY + half_hour, MONDAY + 2 * half_hour + TICK]
    tables = {
        "movements": ledger(*[(A, -1, ts) for ts in timestamps], (A, 3, timestamps[2])),
        "products": products(A),
    }
    sessions = run(streams.stream_pick_sessions, **tables)
    assert collect_sorted_tuples(sessions) == [
        (A, timestamps[0], timestamps[1], 2, 2),
        (A, timestamps[2], timestamps[2], 1, 1),
    ]
    flow = run(streams.stream_hourly_flow, **tables)
    assert collect_sorted_tuples(flow) == [
        (MONDAY, "TOOLS", 2, 0, 2),
        (day(0, hours=1), "TOOLS", 2, 3, 1),
    ]
    assert collect_sorted_tuples(
        run(streams.stream_stock_levels, **tables).select("sku", "stock_status")
    ) == [(A, "ALERT")]


def test_delivery_streams_handle_ties_and_intra_batch_stock_changes(run):
    rows = [
        (2, "a", A, 9),
        (1, "a", A, 5),
        (2, "b", A, -5),
        (2, "c", A, 5),
        (2, "d", B, 1),
        (3, "e", A, -1),
    ]
    rows += [(1, "f", B, 1), *[(3, "a", A, 1)] * 3]
    tables = {
        "movement_inbox": make_inbox_rows(*[(*row, MONDAY) for row in rows]),
        "catalogue_inbox": announced(
            (2, B, 1, day(9)), (2, B, 2, day(1)), (3, B, -1, day(9))
        ),
        "deliveries": [
            (1, "movements", "a.csv", day(0)),
            (2, "catalogue", "b.csv", day(3)),
        ],
        "products": products(A),
    }
    deduplicated = run(streams.stream_dedup_movements, **tables)
    assert collect_sorted_tuples(
        deduplicated.filter("movement_id = 'a'").select("batch_id", "quantity")
    ) == [(1, 5)]
    assert collect_sorted_tuples(run(streams.stream_status_changes, **tables)) == [
        (A, 1, None, "OK", 5),
        (A, 3, "OK", "WARNING", 4),
    ]
    assert collect_sorted_tuples(run(streams.stream_orphan_release, **tables)) == [
        (6, "f", B, 1, 2, "REPLAYED", 3)
    ]
    assert [
        row[1:]
        for row in collect_sorted_tuples(run(streams.stream_orphan_rate, **tables))
    ] == [(10, 2, 0.2, False)] * 4
    upserted = run(streams.stream_catalogue_upsert, **tables).select(
        "sku", "min_stock", "last_batch_id"
    )
    assert collect_sorted_tuples(upserted) == [(A, 5, None), (B, 2, 2)]
