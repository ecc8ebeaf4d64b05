from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest

from tallyhouse import schemas
from tallyhouse.plans.setup import describe_tables, init_tables
from tallyhouse.queries import jobs
from tallyhouse.scratch import materialize, scratch_folder, scratch_scope
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.table import ParquetData, Table
from tallyhouse.sources.warehouse import Warehouse, insert
from tests.support import assert_same_rows, create_df, read_rows, collect_sorted_tuples

NOW = datetime(2025, 3, 30, 2, 30)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "my [table]"), schemas.schema(id=schemas.BIGINT))


def read_ids(table):
    return [row[0] for row in collect_sorted_tuples(table.read())]


def test_missing_parquet_path_returns_empty_df_with_schema(spark, tmp_path):
    df = ParquetData(spark, str(tmp_path / "nothing"), schemas.MOVEMENTS).read()
    assert (df.schema, df.count()) == (schemas.MOVEMENTS, 0)


def test_table_can_be_replaced_by_query_on_itself(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert (read_ids(table), snapshot_df.count(), table.superseded()) == (
        [0, 10, 11],
        2,
        [],
    )
    assert (table.version(), read_ids(table.as_of(1))) == (3, [0, 1])
    table.replace(table.read())
    assert [path.rpartition("-")[2] for path in table.superseded()] == ["append"]


def test_rewrite_replaces_only_selected_partitions_and_retention_does_not_restore_old_rows(
    spark, table
):
    def make_partitioned_df(start, stop):
        return spark.range(start, stop).selectExpr(
            "id", "IF(id % 2 = 0, 'even', 'odd') AS part"
        )

    table.append(make_partitioned_df(0, 2))
    table.append(make_partitioned_df(3, 4))
    for odd_df in (
        make_partitioned_df(5, 6),
        make_partitioned_df(7, 8),
        make_partitioned_df(0, 0),
    ):
        table.only(lambda folder: folder.part == "odd").rewrite(odd_df)
    assert (read_ids(table.as_of(4)), read_ids(table)) == ([0, 7], [0])
    assert [path.rpartition("=")[2] for path in table.superseded()] == [
        "0000000002-append"
    ]


def test_uncommitted_write_is_ignored_and_does_not_block_next_write(spark, table):
    table.append(spark.range(1))
    table.replace(spark.range(5, 6))
    next(Path(table.path).glob("*replace/_SUCCESS")).unlink()
    table.append(spark.range(1, 2))
    assert read_ids(table) == [0, 1]


def test_step_is_idempotent_and_does_not_read_its_own_write(spark, table):
    for _ in range(2):
        table.at("first").append(spark.range(1))
    assert (
        read_ids(table),
        read_ids(table.at("first")),
        read_ids(table.at("second")),
    ) == ([0], [], [0])


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert str(checkpoint_dir) in materialize(spark.range(3)).inputFiles()[0]
    assert (set(checkpoint_dir.iterdir()), outer_df.count()) == (initial_paths, 3)


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "rows")


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    init_tables(warehouse)
    insert(warehouse.products, create_df(spark, "sku string", [("a",)]), NOW)
    insert(warehouse.queue, create_df(spark, "id bigint", [(1,)]), NOW)
    insert(
        warehouse.queue, create_df(spark, "id bigint, status string", [(2, None)]), NOW
    )
    init_tables(warehouse)

    assert collect_sorted_tuples(
        warehouse.products.read().select("min_stock", "inserted_at", "label")
    ) == [(0, NOW, None)]
    assert collect_sorted_tuples(
        warehouse.queue.read().select("status", "rejected_at")
    ) == [("PENDING", NOW), (None, NOW)]
    ledger_stats_df = describe_tables(warehouse).filter("table_name = 'movements'")
    assert (
        collect_sorted_tuples(ledger_stats_df.select("row_count", "null_count"))
        == [(0, 0)] * 7
    )


def test_warehouse_inherits_baseline_without_modifying_it(spark, tmp_path):
    live = Warehouse(spark, str(tmp_path / "live"))
    sandbox = Warehouse(spark, str(tmp_path / "trial"), baseline=live.root)
    live.queue.append(spark.range(1))
    sandbox.queue.append(spark.range(1, 2))
    assert (read_ids(live.queue), read_ids(sandbox.queue)) == ([0], [0, 1])
    with pytest.raises(FileNotFoundError, match="no table products"):
        Dataset(spark, live.root).read("products")


def test_initial_load_preserves_row_and_null_counts(spark, awkward_dir):
    expected = []
    for name in ("products", "movements", "rejected_movements"):
        rows = read_rows(awkward_dir, name)
        for position, column in enumerate(schemas.TABLES[name], start=1):
            null_count = sum(row[column.name] is None for row in rows)
            expected.append(
                (
                    name,
                    column.name,
                    position,
                    column.dataType.simpleString(),
                    len(rows),
                    null_count,
                )
            )
    assert_same_rows(jobs.init_tables(spark, awkward_dir), expected)
