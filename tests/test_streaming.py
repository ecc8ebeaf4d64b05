"""Tests that streaming jobs produce complete results with incremental input and failures during a micro-batch."""

import csv
import io
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallyhouse.plans.compaction import compact_ledger
from tallyhouse.queries.specification import load_query_sql
from tallyhouse.schemas import TABLES
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.warehouse import Warehouse, insert
from tallyhouse.streaming.deliveries import (
    CatalogueUpsert,
    MovementDeduplication,
    OrphanRelease,
    StatusChanges,
)
from tallyhouse.streaming.job import OutOfOrderError
from tallyhouse.streaming.monitors import HourlyFlow, OrphanRate, StockLevels
from tallyhouse.streaming.sessions import PickSessions
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_sorted_tuples,
)

# Query name -> (job class, static input tables, streaming input tables).
JOBS = {
    "stream_catalogue_upsert": (CatalogueUpsert, ["products"], ["catalogue_inbox"]),
    "stream_dedup_movements": (MovementDeduplication, [], ["movement_inbox"]),
    "stream_orphan_release": (
        OrphanRelease,
        ["products", "deliveries"],
        ["catalogue_inbox", "movement_inbox"],
    ),
    "stream_status_changes": (
        StatusChanges,
        ["products", "movements"],
        ["movement_inbox"],
    ),
    "stream_stock_levels": (StockLevels, ["products"], ["movements"]),
    "stream_hourly_flow": (HourlyFlow, ["products"], ["movements"]),
    "stream_orphan_rate": (OrphanRate, ["products"], ["movement_inbox"]),
    "stream_pick_sessions": (PickSessions, [], ["movements"]),
}
MULTI_TABLE_JOBS = (CatalogueUpsert, OrphanRelease, StatusChanges)


def select_half(rows, second_half):
    """Return one half of the rows. Inbox rows split on batch ID; ledger rows alternate to simulate late data."""
    return [
        row
        for n, row in enumerate(rows)
        if (row["batch_id"] > 5 if "batch_id" in row else n % 2) == second_half
    ]


def test_ledger_stream_processes_appends_incrementally(spark, awkward_dir, tmp_path):
    data = Dataset(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    for predicate in ("quantity > 0", "quantity <= 0"):
        insert(warehouse.ledger, data.movements.filter(predicate), datetime(2025, 1, 1))
        job = StockLevels(spark, str(tmp_path / "job"), data.products)
        levels_df = job.drain(Dataset(spark, warehouse.root).stream("movements"))
    assert_matches_sql(levels_df, awkward_dir, load_query_sql("stream_stock_levels"))


def test_stream_ignores_uncommitted_appends_and_compaction(
    spark, awkward_dir, tmp_path
):
    data = Dataset(spark, awkward_dir)
    ledger = Warehouse(spark, str(tmp_path)).ledger
    ledger.append(data.movements)
    next(Path(ledger.path).glob("*/_SUCCESS")).unlink()
    for predicate in ("quantity > 0", "quantity <= 0"):
        ledger.append(data.movements.filter(predicate))
        compact_ledger(ledger)
        levels_df = StockLevels(spark, str(tmp_path / "job"), data.products).drain(
            ledger.stream()
        )
    assert_matches_sql(levels_df, awkward_dir, load_query_sql("stream_stock_levels"))

    ledger.replace(data.movements.filter("quantity > 0"))
    with pytest.raises(ValueError, match="changed after version 0"):
        ledger.stream()
    start_version = ledger.version()
    ledger.append(data.movements.filter("quantity <= 0"))
    assert_same_rows(
        StockLevels(spark, str(tmp_path / "anew"), data.products).drain(
            ledger.stream(start_version)
        ),
        levels_df,
    )


@pytest.mark.parametrize(
    ("name", "late"),
    [
        ("stream_dedup_movements", (4, 7)),
        ("stream_orphan_release", (9, 6)),
        ("stream_status_changes", (6, 7)),
    ],
)
def test_late_row_or_split_delivery_raises_out_of_order_error(
    spark, awkward_dir, tmp_path, name, late
):
    job_class, static_tables, streaming_tables = JOBS[name]
    job = job_class(
        spark, str(tmp_path), *map(Dataset(spark, awkward_dir).read, static_tables)
    )

    def make_batch(row_id, batch_id):
        rows = [
            (row_id, batch_id, "1.0", sku, sku, "IN", "9", "x", "2025-01-01")
            for sku in ("SKU-00001", "SKU-99999")
        ]
        return job.prepare(
            *[
                create_df(spark, TABLES[table], rows * (table == "movement_inbox"))
                for table in streaming_tables
            ]
        )

    job.apply(make_batch(5, 7), "first")
    initial_result = collect_sorted_tuples(job.result())
    with pytest.raises(OutOfOrderError):
        job.apply(make_batch(*late), "second")
    assert collect_sorted_tuples(job.result()) == initial_result
