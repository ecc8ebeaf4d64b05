"""Tests for the on-disk output and rerun behaviour of the table maintenance jobs."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.contracts import MOVEMENT_V1
from tallyhouse.operators.validation import split_valid_rejected, validate_and_filter
from tallyhouse.plans.archive import archive_ledger
from tallyhouse.plans.compaction import compact_ledger
from tallyhouse.plans.mart import MartTestError, build_mart
from tallyhouse.plans.migrate import migrate_history
from tallyhouse.plans.resubmit import repair_rows, repair_and_resubmit
from tallyhouse.plans.stock_refresh import refresh_stock, stock_table
from tallyhouse.queries.specification import load_query_sql
from tallyhouse.schemas import MOVEMENT_INBOX, MOVEMENTS_HISTORY
from tallyhouse.sources.csv_files import read_written
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.warehouse import Warehouse
from tests import by_hand
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    read_rows,
    stop_after_writes,
    collect_sorted_tuples,
)


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def test_stock_refresh_does_not_rewrite_completed_partitions(spark, data, tmp_path):
    table = stock_table(spark, str(tmp_path))
    refresh_stock(data.movements, table, date(2024, 2, 1))
    initial_mtimes = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.rglob("load_date=*/*.parquet")
    }
    for end_date in (
        date(2024, 2, 1),
        date(2024, 7, 2),
        date(2030, 1, 1),
        date(2030, 1, 1),
    ):
        refresh_stock(data.movements, table, end_date)
    assert initial_mtimes and initial_mtimes == {
        path: path.stat().st_mtime_ns for path in initial_mtimes
    }
    assert_matches_sql(
        table.read(), data.folder, load_query_sql("incremental_stock_refresh")
    )


def test_interrupted_archive_recovers_with_later_cutoff(data, tmp_path):
    with stop_after_writes(1):
        archive_ledger(data.movements, str(tmp_path), datetime(2024, 2, 1))
    archive = archive_ledger(data.movements, str(tmp_path), datetime(2024, 7, 1))
    assert_same_rows(
        archive.cold.read(),
        data.movements.filter("occurred_at < TIMESTAMP_NTZ '2024-07-01'"),
    )
    hot_df = archive.hot.read().drop("movement_type", "reason", "inserted_at")
    assert_matches_sql(hot_df, data.folder, load_query_sql("ledger_archive"))


def test_mart_is_not_published_when_quality_checks_fail(data, tmp_path):
    with pytest.raises(MartTestError, match="fact totals.*product keys"):
        build_mart(data.movements, data.products.union(data.products), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_migration_partitions_by_date_and_records_rejection_reasons(spark, tmp_path):
    valid_row = ("a", "1.0", "s", "IN", 1, "r", "2024-05-06T07:08")
    invalid_row = (None, "1.0", "s", "IN", 2**31, "r", "soon")
    for _ in range(2):
        migration = migrate_history(
            create_df(spark, MOVEMENTS_HISTORY, [valid_row, valid_row, invalid_row]),
            str(tmp_path),
        )
    assert migration.movements.read().count() == 1
    assert list(Path(migration.movements.path).glob("*/occurred_on=2024-05-06"))
    reasons_df = migration.unusable.read().select("rejection_reason")
    assert collect_sorted_tuples(reasons_df) == [
        ("movement_id:required; quantity:type; occurred_at:type",)
    ]


def test_repair_resubmits_recovered_rows_and_retains_remaining_rejects(
    spark, data, tmp_path
):
    _, rejected_df = split_valid_rejected(data.movement_inbox, MOVEMENT_V1)
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    for _ in range(2):
        result_df = repair_and_resubmit(rejected_df, inbox, "fixed", str(tmp_path))

    invalid_rows = [
        row
        for row in read_rows(data.folder, "movement_inbox")
        if not by_hand.is_valid_movement(row)
    ]
    expected = [
        (*row.values(), by_hand.is_valid_movement(row))
        for row in map(by_hand.repaired, invalid_rows)
    ]
    assert_same_rows(result_df, expected)
    assert_same_rows(repair_rows(result_df), expected)
    recovered_df = validate_and_filter(
        inbox.read(inbox.deliveries(), MOVEMENT_V1), MOVEMENT_V1
    )
    assert recovered_df.count() == sum(row[-1] for row in expected) > 0
    unrecovered_df = read_written(
        spark, str(tmp_path / "fixed_rejected.csv"), MOVEMENT_INBOX
    ).select("row_id", "sku")
    assert_same_rows(
        unrecovered_df,
        [
            (row["row_id"], row["sku"] or "")
            for row, repaired in zip(invalid_rows, expected)
            if not repaired[-1]
        ],
    )


def test_compaction_preserves_columns_and_rewrites_only_partitions_with_new_rows(
    spark, data, tmp_path
):
    ledger = Warehouse(spark, str(tmp_path), data.folder).ledger
    assert len(compact_ledger(ledger)) > 1 and compact_ledger(ledger) == []
    assert_same_rows(ledger.read(), data.movements)

    initial_folders = set(ledger.folders())
    snapshot_df = ledger.read()
    month_end = datetime(2024, 2, 29, 23, 59, 59, 999_999)
    late_df = create_df(
        spark, ledger.schema, [("late", "SKU-00001", "IN", 1, None, month_end)]
    )
    ledger.append(late_df.withColumn("site", lit("north")))
    assert compact_ledger(ledger) == ["month-2024-02-01"]
    assert {folder.part for folder in initial_folders ^ set(ledger.folders())} == {
        "month-2024-02-01"
    }
    assert_same_rows(ledger.read(), snapshot_df.union(late_df))
    assert collect_sorted_tuples(
        ledger.with_stored_columns()
        .read()
        .filter("site = 'north'")
        .select("movement_id")
    ) == [("late",)]


def test_compacted_files_are_near_target_size_and_range_partitioned_by_date(
    spark, sample_dir, tmp_path
):
    ledger = Warehouse(spark, str(tmp_path)).ledger
    target_bytes = 40_000
    skewed_timestamp = expr(
        "IF(hash(movement_id) % 3 = 0, TIMESTAMP_NTZ '2024-05-05', occurred_at)"
    )
    ledger.append(
        Dataset(spark, sample_dir)
        .movements.withColumn("occurred_at", skewed_timestamp)
        .repartition(30)
    )
    compact_ledger(ledger, "quarter", target_bytes)
    for folder in ledger.folders():
        part_files = list(Path(folder.path.removeprefix("file:")).glob("*.parquet"))
        assert all(
            target_bytes / 2 <= path.stat().st_size <= 2 * target_bytes
            for path in part_files
        )
        dates_per_file = [
            [ts.date() for ts in pq.ParquetFile(path).read()["occurred_at"].to_pylist()]
            for path in part_files
        ]
        ranges = sorted((dates[0], dates[-1]) for dates in dates_per_file)
        assert all(dates == sorted(dates) for dates in dates_per_file) and all(
            a[1] <= b[0] for a, b in zip(ranges, ranges[1:])
        )
