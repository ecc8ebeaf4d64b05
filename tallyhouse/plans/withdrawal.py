"""Roll back faulty deliveries from the products, ledger and queue tables, as if they had never been ingested."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, struct, when, xxhash64

from tallyhouse.contracts import CATALOGUE, MOVEMENT_V1, Contract, Registry
from tallyhouse.functions.times import utc_now
from tallyhouse.operators import routing
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.keyed import first_per_key
from tallyhouse.operators.queue import is_pending, new_entries
from tallyhouse.operators.upsert import add_missing_columns, upsert_products
from tallyhouse.operators.validation import validate_and_filter
from tallyhouse.plans.movements import append_new_movements
from tallyhouse.schemas import ARRIVAL_ORDER, MOVEMENT_COLUMNS, PRODUCTS, REPLAYED
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources.inbox import Delivery, Inbox
from tallyhouse.sources.ingest_log import DELIVERY_KEY, INGESTED, WITHDRAWN
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse, with_lineage


@dataclass(frozen=True)
class _IngestHistory:
    """Deliveries ingested from the first withdrawn one onwards, by feed, and the preceding products table version."""

    kept: Mapping[str, list[Delivery]]
    withdrawn: Mapping[str, list[Delivery]]
    products_version: int


class State(NamedTuple):
    """A point-in-time snapshot of the three tables, unaffected by later writes."""

    products: Table
    ledger: Table
    queue: Table

    @classmethod
    def of(cls, warehouse: Warehouse) -> "State":
        return cls(
            *[
                table.as_of(table.version())
                for table in (warehouse.products, warehouse.ledger, warehouse.queue)
            ]
        )

    def without(self, other: "State") -> "State":
        """Restrict each table to the data files that are not in the other snapshot."""
        return State(*map(Table.without, self, other))


def withdraw_deliveries(
    inboxes: Mapping[str, Inbox],
    warehouse: Warehouse,
    faulty_deliveries: Mapping[str, Sequence[Delivery]],
    registry: Registry = CATALOGUE,
    contract: Contract = MOVEMENT_V1,
    run_time: datetime | None = None,
) -> None:
    """Roll back ``faulty_deliveries``. Both mappings are keyed by feed: ``catalogue`` or ``movements``.

    Earlier product values are restored, resends that were skipped as duplicates are loaded, and movements whose
    product is removed become orphans. This rereads all deliveries from the first withdrawn one onwards, so they
    must still be in their inboxes. Replays of queue entries with no source delivery are not rolled back.

    The deliveries are first logged as withdrawn, so no later ingest loads them. The tables are then reconciled
    with the log, which makes the job idempotent and safe to rerun after an interruption.
    """
    log = warehouse.log
    run_time = run_time or utc_now()
    for feed, deliveries in faulty_deliveries.items():
        log.record(
            feed,
            log.unrecorded(feed, deliveries, WITHDRAWN),
            WITHDRAWN,
            warehouse.products.version(),
        )
    if not (history := _load_ingest_history(inboxes, log.table.read())):
        return
    with scratch_scope(warehouse.spark):
        if history.withdrawn["catalogue"]:
            updates = validate_and_filter(
                inboxes["catalogue"].read(history.kept["catalogue"], registry), registry
            )
            _restore_products(
                warehouse.products, history.products_version, updates, run_time
            )
        warehouse.export_snapshot()

        withdrawn = history.withdrawn["movements"]
        raw_rows = (
            inboxes["movements"]
            .read([*history.kept["movements"], *withdrawn], contract)
            .drop("original")
        )
        raw_rows = raw_rows.withColumn(
            "withdrawn", col("delivery").isin([d.name for d in withdrawn])
        )
        routed = routing.route(raw_rows, warehouse.products.read(), contract)
        retained_record = when(col("valid") & ~col("withdrawn"), col("typed")).alias(
            "typed"
        )
        routed = materialize(
            routed.select(
                *ARRIVAL_ORDER, "withdrawn", "valid", "sku_exists", retained_record
            )
        )
        batches = materialize(
            routed.groupBy("batch_id").agg(bool_and("withdrawn").alias("withdrawn"))
        )
        accepted, orphans = [
            route(routed.filter("NOT withdrawn"))
            for route in (routing.accepted, routing.orphans)
        ]
        retained_batches, withdrawn_batches = [
            batches.filter(condition).select("batch_id")
            for condition in ("NOT withdrawn", "withdrawn")
        ]

        ledger, queue = [
            with_lineage(table).with_stored_columns()
            for table in (warehouse.ledger, warehouse.queue)
        ]
        stale_keys, ledger_inserts = _find_mismatches(
            _filter_by_batches(retained_batches, ledger.read()), accepted, "movement_id"
        )
        _delete_rows(ledger, withdrawn_batches, stale_keys, "movement_id")
        # A closed queue entry stays closed, unless its delivery is withdrawn or its movement is an orphan again.
        queue_entries = _filter_by_batches(retained_batches, queue.read())
        stale_keys, queue_inserts = _find_mismatches(
            queue_entries.filter(is_pending()), orphans, "id"
        )
        replayed_orphans = queue_entries.filter(col("status") == REPLAYED).join(
            orphans, "movement_id", "left_semi"
        )
        _delete_rows(
            queue,
            withdrawn_batches,
            stale_keys.union(replayed_orphans.select("id")),
            "id",
        )
        append_new_movements(warehouse.ledger, ledger_inserts, run_time)
        warehouse.queue.append(
            new_entries(queue_inserts, warehouse.queue.read(), run_time)
        )


def snapshot_entries(warehouse: Warehouse | State) -> DataFrame:
    """Union the current rows of all three tables, keyed by ``table_name`` and ``entry_key``, without load metadata."""
    products = warehouse.products.read().select(PRODUCTS.names).drop("inserted_at")
    ledger, queue = [
        table.read().select(MOVEMENT_COLUMNS)
        for table in (warehouse.ledger, warehouse.queue)
    ]
    tables = [
        ("products", "sku", products),
        ("ledger", "movement_id", ledger),
        ("queue", "movement_id", queue),
    ]
    tagged_tables = [
        df.select(lit(name).alias("table_name"), col(key).alias("entry_key"), "*").drop(
            "movement_id"
        )
        for name, key, df in tables
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_tables
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, shared: DataFrame | None = None
) -> DataFrame:
    """Return the ``snapshot_entries`` rows found in only one snapshot, with their ``side``. An update gives two rows.

    Rows in files common to both snapshots can be passed once, as ``shared``, instead of on both sides. Only their
    hashes are then shuffled, unless a hash matches a candidate difference and the full row has to be compared.
    """
    columns = before.columns
    # Use a boolean flag because, unlike a string, it can be aggregated without a sort.
    combined = before.withColumn("late", lit(False)).union(
        after.withColumn("late", lit(True))
    )
    grouped = combined.groupBy(columns).agg(
        F.min("late").alias("late"), F.max("late").alias("other")
    )
    side = when(col("late"), "after").otherwise("before").alias("side")
    diff = grouped.filter("late = other").select(*columns[:2], side, *columns[2:])
    if shared is None:
        return diff
    diff, row_hash = materialize(diff), xxhash64(*columns).alias("digest")
    common_hashes = materialize(
        diff.select(row_hash).intersect(shared.select(row_hash))
    )
    hash_matches = materialize(
        shared.select("*", row_hash).join(common_hashes, "digest", "left_semi")
    )
    return diff.join(
        hash_matches,
        [diff[name].eqNullSafe(hash_matches[name]) for name in columns],
        "left_anti",
    )


def _load_ingest_history(
    inboxes: Mapping[str, Inbox], log: DataFrame
) -> _IngestHistory | None:
    withdrawn = log.filter(col("outcome") == WITHDRAWN).select(
        *DELIVERY_KEY, lit(True).alias("withdrawn")
    )
    ingested = log.filter(col("outcome") == INGESTED).join(
        withdrawn, DELIVERY_KEY, "left"
    )
    first_run, products_version = (
        ingested.filter("withdrawn")
        .agg(F.min("run"), F.min("products_version"))
        .first()
    )
    if first_run is None:
        return None
    deliveries_by_key = {
        (feed, d.name, d.modified_ms): d
        for feed, inbox in inboxes.items()
        for d in inbox.deliveries()
    }
    history = _IngestHistory(
        {feed: [] for feed in inboxes}, {feed: [] for feed in inboxes}, products_version
    )
    for row in (
        ingested.filter(col("run") >= first_run)
        .select(*DELIVERY_KEY, "withdrawn")
        .distinct()
        .collect()
    ):
        if row[:-1] not in deliveries_by_key:
            raise FileNotFoundError(
                f"{row.file_name} was changed or has left the {row.feed} inbox"
            )
        (history.withdrawn if row.withdrawn else history.kept)[row.feed].append(
            deliveries_by_key[row[:-1]]
        )
    return history


def _restore_products(
    products: Table, version: int, updates: DataFrame, run_time: datetime
) -> None:
    """Rebuild the table by upserting ``updates`` into ``version``. Remaining products keep their ``inserted_at``."""
    if products.as_of(version).version() != version:
        raise FileNotFoundError(
            f"version {version} of {products.path} is no longer kept"
        )
    current = products.read()
    baseline = add_missing_columns(products.as_of(version).read(), dict(current.dtypes))
    restored = upsert_products(baseline, updates, run_time).drop("inserted_at")
    products.replace(
        restored.join(current.select("sku", "inserted_at"), "sku", "left").select(
            current.columns
        )
    )


def _filter_by_batches(
    batches: DataFrame, df: DataFrame, how: str = "inner"
) -> DataFrame:
    return join_dimension(
        df, batches, "batch_id", spread="movement_id", how=how
    ).select(df.columns)


def _find_mismatches(
    stored: DataFrame, incoming: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Compare stored rows with the expected rows, the first ``incoming`` row per movement ID, in a single join.

    Returns the ``key`` of each stored row that matches no expected row, and the expected rows that are not stored.
    """
    compare_cols = [*MOVEMENT_COLUMNS, "batch_id"]
    expected = first_per_key(incoming, ["movement_id"], ARRIVAL_ORDER).withColumn(
        "_bound", lit(True)
    )
    actual = stored.select(
        col(key).alias("_key"),
        *[col(name).alias(f"_held_{name}") for name in compare_cols],
    )
    joined = expected.join(
        actual, col("movement_id") == col("_held_movement_id"), "full"
    )
    is_match = struct(*compare_cols).eqNullSafe(
        struct(*[col(f"_held_{name}").alias(name) for name in compare_cols])
    )
    mismatches = materialize(joined.filter(~is_match).select("_key", *expected.columns))
    return mismatches.select(col("_key").alias(key)).dropna(), mismatches.filter(
        "_bound"
    ).select(incoming.columns)


def _delete_rows(
    table: Table, batches: DataFrame, stale_keys: DataFrame, key: str
) -> None:
    """Delete the rows that belong to ``batches`` or whose ``key`` is in ``stale_keys``.

    Only the folders that contain matching rows are rewritten.
    """
    stale_keys = materialize(stale_keys)
    affected = table.holding(
        lambda df: _filter_by_batches(batches, df).unionByName(
            df.join(stale_keys, key, "left_semi")
        )
    )
    if affected.folders():
        affected.rewrite(
            _filter_by_batches(batches, affected.read(), "left_anti").join(
                stale_keys, key, "left_anti"
            )
        )
