"""Tests that a withdrawal reinserts only missing rows and diffs only the files that changed."""

from tallyhouse.plans import withdrawal
from tallyhouse.plans.withdrawal import diff_snapshots
from tests.support import create_df, collect_sorted_tuples
from tests.test_ingestion import MOVEMENTS_HEADER


def test_snapshot_diff_excludes_entries_present_in_shared_files(spark):
    def create_queue_df(*rows):
        return create_df(
            spark,
            "table_name string, entry_key string, reason string",
            [("queue", *row) for row in rows],
        )

    # Hashing skips nulls, so ("c", None) and (None, "c") collide and must be compared by value.
    before_df = create_queue_df(("a", None), ("b", "x"))
    after_df = create_queue_df(("c", None))
    shared_df = create_queue_df(("a", None), (None, "c"))
    assert collect_sorted_tuples(diff_snapshots(before_df, after_df, shared_df)) == [
        ("queue", "b", "before", "x"),
        ("queue", "c", "after", None),
    ]
