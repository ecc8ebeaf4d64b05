"""Tests for the batch jobs from CSV ingestion to reporting, including interruptions and reruns."""

import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from tallyhouse import files, schemas
from tallyhouse.plans.landing import land_deliveries, read_landed_movements
from tallyhouse.plans.replay import replay_rejected
from tallyhouse.plans.returns import write_reject_files
from tallyhouse.plans.strict import insert_strictly
from tallyhouse.queries import jobs
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.warehouse import Warehouse
from tests import by_hand
from tests.support import (
    assert_same_rows,
    create_df,
    read_rows,
    stop_after_writes,
    collect_sorted_tuples,
    write_file,
    write_tables,
)

NOW = datetime(2025, 7, 1)
LATER = datetime(2025, 7, 2)
CATALOGUE_V1_HEADER = "schema_version,sku,label,category,unit,min_stock,published_at"
CATALOGUE_V2_HEADER = f"{CATALOGUE_V1_HEADER},supplier_id"
MOVEMENTS_HEADER = (
    "schema_version,movement_id,sku,movement_type,quantity,reason,occurred_at"
)


def make_product_line(sku_number, min_stock=5, version="1.0", published="2024-06-01"):
    return f"{version},SKU-{sku_number:05d},Article {sku_number},TOOLS,PCS,{min_stock},{published}"


def make_movement_line(movement_id, sku_number, quantity):
    return f"1.0,{movement_id},SKU-{sku_number:05d},{'OUT' if quantity < 0 else 'IN'},{quantity},dock,2024-06-02"


def deliver(inbox, name, mtime, *lines):
    write_file(inbox.folder, name, "\n".join(lines), modified=mtime)


def read_data_lines(folder):
    """Return the lines of Spark's CSV part files in order, excluding headers."""
    return [
        line
        for part in sorted(Path(folder).glob("part-*"))
        for line in part.read_text().splitlines()[1:]
    ]


@pytest.fixture
def catalogue(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "in box" / "catalogue"))


@pytest.fixture
def movements(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "in box" / "movements"))


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse seeded with one product, SKU-00001."""
    product = {"sku": "SKU-00001", "min_stock": 5, "supplier_id": "old"}
    return Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        write_tables(tmp_path, {"products": [product]}),
    )


def test_newest_orders_by_mtime_then_name_and_handles_empty_inbox(movements):
    assert movements.newest() == []
    for name, mtime in [
        ("z.csv", 10),
        ("a.csv", 20),
        ("b.csv", 20),
        ("c.CSV", 30),
        ("d.csv.tmp", 30),
    ]:
        deliver(movements, name, mtime)
    assert [delivery.name for delivery in movements.deliveries()] == [
        "z.csv",
        "a.csv",
        "b.csv",
    ]
    assert [delivery.name for delivery in movements.newest()] == ["b.csv"]


def test_rejected_delivery_writes_no_rows_and_does_not_block_later_deliveries(
    spark, warehouse
):
    batches = {1: "ab", 2: "bc", 3: "cd", 4: "de", 5: "ee", 6: "e", 7: ["f", "x" * 37]}
    rows = [
        (batch_id, *make_movement_line(key, 1, 1).split(","))
        for batch_id, keys in batches.items()
        for key in keys
    ]
    rows.append((8, *make_movement_line("a", 9, 1).split(",")))
    inbox_df = create_df(
        spark,
        schemas.MOVEMENT_INBOX,
        [(row_id, *row) for row_id, row in enumerate(rows)],
    )
    assert collect_sorted_tuples(insert_strictly(inbox_df, warehouse)) == [
        (1, 2, 0, True, 2),
        (2, 2, 1, False, 2),
        (3, 2, 0, True, 4),
        (4, 2, 1, False, 4),
        (5, 2, 2, False, 4),
        (6, 1, 0, True, 5),
        (7, 2, 1, False, 5),
        (8, 0, 0, True, 5),
    ]
    assert collect_sorted_tuples(warehouse.ledger.read().select("movement_id")) == [
        (key,) for key in "abcde"
    ]


def test_strict_load_matches_sequential_load(spark, sample_dir, awkward_dir):
    for folder in (sample_dir, awkward_dir):
        tables = [
            read_rows(folder, name)
            for name in ("products", "movements", "movement_inbox")
        ]
        assert_same_rows(
            jobs.insert_movements(spark, folder),
            by_hand.expected_strict_outcomes(*tables),
        )


def test_landing_preserves_order_and_ingests_each_delivery_once(
    spark, catalogue, movements, warehouse
):
    deliver(catalogue, "a.csv", 2, CATALOGUE_V1_HEADER, make_product_line(2))
    deliver(
        movements,
        "a.csv",
        2,
        MOVEMENTS_HEADER,
        make_movement_line("y", 2, 1),
        make_movement_line("x", 2, 0),
    )
    deliver(movements, "b.csv", 1, MOVEMENTS_HEADER, make_movement_line("z", 2, 1))
    with stop_after_writes(2):
        land_deliveries(catalogue, movements, warehouse)
    assert [land_deliveries(catalogue, movements, warehouse) for _ in range(2)] == [
        3,
        0,
    ]

    data = Dataset(spark, warehouse.root)
    assert collect_sorted_tuples(data.deliveries.select("batch_id", "feed")) == [
        (1, "movements"),
        (2, "catalogue"),
        (3, "movements"),
    ]
    assert [row.movement_id for row in sorted(data.movement_inbox.collect())] == [
        "z",
        "y",
        "x",
    ]
    assert data.catalogue_inbox.join(data.deliveries, "batch_id").count() == 1


def test_landing_resumes_after_older_files_arrive_and_tracks_missing_id_column(
    spark, catalogue, movements, warehouse
):
    deliver(movements, "late.csv", 5, "sku,reason", 'NA,""')
    with stop_after_writes(3):
        land_deliveries(catalogue, movements, warehouse)
    deliver(movements, "early.csv", 1, "movement_id,sku", ",x")
    assert land_deliveries(catalogue, movements, warehouse) == 2
    landed_df = Dataset(spark, warehouse.root).movement_inbox.select(
        "batch_id", "movement_id", "sku", "reason"
    )
    assert collect_sorted_tuples(landed_df) == [
        (1, None, "NA", None),
        (2, None, "x", None),
    ]
    assert collect_sorted_tuples(
        read_landed_movements(warehouse).selectExpr("batch_id", "length(movement_id)")
    ) == [(1, 36), (2, None)]


def test_landing_uses_per_file_access_only_for_paths_spark_cannot_scan(
    spark, catalogue, movements, warehouse
):
    scannable = ["a [1]+%20.csv", "b.csv", "é.csv"]
    unscannable = [".c.csv", "_d.csv", "e:f.csv"]
    # Interpreted as local time, this timestamp falls in the session time zone's DST gap.
    modified_at = datetime(2025, 3, 30, 2, 30, 0, 125_000)
    mtime = (modified_at - datetime(1970, 1, 1)).total_seconds()
    for name in [
        *scannable,
        *unscannable,
        "notes.txt",
        "old/a.csv",
        "parts.csv/part-0.csv",
    ]:
        deliver(
            movements, name, mtime, MOVEMENTS_HEADER, make_movement_line(name, 1, 1)
        )
    deliver(movements, "empty.csv", mtime)
    os.utime(movements.path_of("parts"), (mtime, mtime))

    with (
        mock.patch.object(files, "probe", wraps=files.probe) as probe_spy,
        mock.patch.object(files, "entry", wraps=files.entry) as entry_spy,
    ):
        assert [land_deliveries(catalogue, movements, warehouse) for _ in range(2)] == [
            8,
            0,
        ]
    assert {
        Path(call.args[1]).name
        for call in probe_spy.call_args_list + entry_spy.call_args_list
    }.isdisjoint(scannable)

    data = Dataset(spark, warehouse.root)
    names = sorted([*scannable, *unscannable, "empty.csv", "parts.csv"])
    deliveries_df = data.deliveries.select("batch_id", "file_name", "modified_at")
    assert collect_sorted_tuples(deliveries_df) == [
        (batch_id, name, modified_at) for batch_id, name in enumerate(names, start=1)
    ]
    assert data.movement_inbox.count() == 7


def test_unreadable_delivery_is_logged_and_skipped(movements, caplog):
    deliver(movements, "a.csv", 1, MOVEMENTS_HEADER, make_movement_line("a", 1, 1))
    listing_df = movements.listing()
    missing_file_df = listing_df.withColumn("file_name", lit("gone.csv"))
    assert collect_sorted_tuples(
        movements.openable_rows(listing_df.union(missing_file_df))
    ) == collect_sorted_tuples(listing_df)
    assert "gone.csv cannot be read" in caplog.text
