"""Strict, all-or-nothing ledger loading: any key constraint violation rejects the entire batch."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, isnull, length, when

from tallyhouse.functions.times import utc_now
from tallyhouse.operators import routing
from tallyhouse.operators.bloom import screened_keys
from tallyhouse.operators.constraints import MAX_ID_LENGTH
from tallyhouse.operators.joins import join_dimension, join_lookup
from tallyhouse.operators.ordered import running_sum, scan
from tallyhouse.schemas import MOVEMENT_COLUMNS
from tallyhouse.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse, insert


def insert_strictly(
    delivered_df: DataFrame, warehouse: Warehouse, run_time: datetime | None = None
) -> DataFrame:
    """Load batches in ``batch_id`` order and return one row per batch with its outcome.

    An accepted row violates the key constraints if its ID is too long, is duplicated within its batch, or is
    already in the ledger when the batch is loaded. IDs from a rejected batch do not block later batches.
    Invalid rows and orphans are ignored: they are neither rejected nor queued.
    """
    ledger_df = warehouse.ledger.read()
    routed_df = routing.route(delivered_df, warehouse.products.read())
    accepted_df = materialize(
        routing.accepted(routed_df).select(*MOVEMENT_COLUMNS, "batch_id")
    )
    conflicts_df = materialize(
        _find_conflicting_ids(
            accepted_df, screened_keys(warehouse.ledger, accepted_df, "movement_id")
        )
    )
    rejected_batches_df = materialize(
        conflicts_df.filter("wrong").select("batch_id").distinct()
    )
    owners_df = _resolve_id_conflicts(
        _exclude_batches(
            conflicts_df.select("movement_id", "batch_id"), rejected_batches_df
        )
    )

    is_violation = col("wrong") | (col("owner") < col("batch_id"))
    violations_df = join_lookup(
        conflicts_df, owners_df, ["movement_id"], spread="batch_id"
    ).filter(is_violation)
    outcomes_df = materialize(
        delivered_df.select("batch_id")
        .distinct()
        .join(
            accepted_df.groupBy("batch_id").agg(count("*").alias("accepted_rows")),
            "batch_id",
            "left",
        )
        .join(
            violations_df.groupBy("batch_id").agg(
                F.sum("rows").alias("violating_rows")
            ),
            "batch_id",
            "left",
        )
        .fillna(0)
        .withColumn("committed", col("violating_rows") == 0)
    )
    committed_df = join_dimension(
        accepted_df,
        outcomes_df.filter("committed"),
        "batch_id",
        "movement_id",
        how="left_semi",
    )
    insert(warehouse.ledger, committed_df, run_time or utc_now())
    cumulative_inserts = running_sum(
        when(col("committed"), col("accepted_rows")).otherwise(0)
    )
    return scan(
        outcomes_df, [], ["batch_id"], ledger_rows=cumulative_inserts
    ).withColumn("ledger_rows", col("ledger_rows") + ledger_df.agg(count("*")).scalar())


def _find_conflicting_ids(accepted_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Count ``rows`` per ID and batch, and set ``wrong`` where the ID is invalid regardless of other batches.

    Valid IDs that appear in only one batch cannot conflict and are dropped, which keeps later steps small.
    """
    id_counts_df = accepted_df.groupBy("movement_id", "batch_id").agg(
        count("*").alias("rows")
    )
    # Stored IDs have null ``rows``. Pre-aggregation limits each ID's window to one row per batch, even with duplicates.
    id_window = Window.partitionBy("movement_id")
    window_cols = {
        "claimants": count("rows").over(id_window),
        "stored": bool_or(isnull("rows")).over(id_window),
    }
    is_invalid = (
        col("stored") | (col("rows") > 1) | (length("movement_id") > MAX_ID_LENGTH)
    )
    return (
        id_counts_df.unionByName(stored, allowMissingColumns=True)
        .withColumns(window_cols)
        .filter(isnotnull("rows") & (is_invalid | (col("claimants") > 1)))
        .select("movement_id", "batch_id", "rows", is_invalid.alias("wrong"))
    )


def _resolve_id_conflicts(conflicts_df: DataFrame) -> DataFrame:
    """For each ID shared by multiple batches, return the batch that commits it, if any, as ``owner``.

    Each iteration commits every batch that is the earliest unresolved batch for all of its IDs, and rejects other
    batches containing any of those IDs. Another iteration is needed only if a rejection unblocks a later batch.
    """
    owners_df = conflicts_df.limit(0).select(
        "movement_id", col("batch_id").alias("owner")
    )
    while not (conflicts_df := materialize(conflicts_df)).isEmpty():
        earliest_df = materialize(
            conflicts_df.groupBy("movement_id").agg(F.min("batch_id").alias("first"))
        )
        blocked_df = join_lookup(
            conflicts_df, earliest_df, ["movement_id"], "batch_id", "inner"
        ).filter(col("first") < col("batch_id"))
        blocked_batches_df = materialize(blocked_df.select("batch_id").distinct())
        new_owners_df = _exclude_batches(conflicts_df, blocked_batches_df).select(
            "movement_id", "batch_id"
        )
        owners_df = materialize(owners_df.union(new_owners_df))
        resolved_batches_df = (
            join_lookup(
                conflicts_df, owners_df, ["movement_id"], "batch_id", "left_semi"
            )
            .select("batch_id")
            .distinct()
        )
        conflicts_df = _exclude_batches(conflicts_df, materialize(resolved_batches_df))
    return owners_df


def _exclude_batches(conflicts_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    return join_dimension(
        conflicts_df, batches_df, "batch_id", spread="movement_id", how="left_anti"
    )
