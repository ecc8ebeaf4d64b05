"""Tests that strict loading limits conflict resolution to potentially conflicting IDs."""

from unittest import mock

from tallyhouse import schemas
from tallyhouse.plans import strict
from tallyhouse.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse
from tests.support import create_df, collect_sorted_tuples, write_tables


def test_non_conflicting_ids_are_materialized_once(spark, tmp_path, no_broadcast):
    tables = {
        "products": [{"sku": "SKU-00001"}],
        "movements": [{"movement_id": "old"}, {"movement_id": "other"}],
    }
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), write_tables(tmp_path, tables)
    )
    batch_key_pairs = [(1, str(i)) for i in range(200)] + [
        (2, "7"),
        (2, "free"),
        (3, "old"),
        (4, "free"),
    ]
    common_values = ("SKU-00001", "IN", "1", "dock", "2024-06-02")
    row_counts = []
    rows = [
        (row_id, batch_id, "1.0", key, *common_values)
        for row_id, (batch_id, key) in enumerate(batch_key_pairs)
    ]

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    with mock.patch.object(strict, "materialize", materialize_and_count):
        outcomes = collect_sorted_tuples(
            strict.insert_strictly(
                create_df(spark, schemas.MOVEMENT_INBOX, rows), warehouse
            )
        )
    assert outcomes == [
        (1, 200, 0, True, 202),
        (2, 2, 1, False, 202),
        (3, 1, 1, False, 202),
        (4, 1, 0, True, 203),
    ]
    assert [count for count in row_counts if count > 5] == [204]
