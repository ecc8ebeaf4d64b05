"""Previews of individual ingestion and replay steps. Nothing is persisted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.contracts import CATALOGUE
from tallyhouse.operators import constraints, queue, routing, upsert
from tallyhouse.operators.keyed import first_per_new_key
from tallyhouse.operators.validation import validate_and_filter
from tallyhouse.queries.rehearsal import RUN_TIME
from tallyhouse.schemas import ARRIVAL_ORDER, MOVEMENT_COLUMNS
from tallyhouse.sources.dataset import Dataset


def sku_exists_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each incoming movement's SKU exists in the catalogue."""
    data = Dataset(spark, data_dir)
    return routing.flag_known_skus(
        data.movement_inbox.select("row_id", "sku"), data.products, spread="row_id"
    )


def route_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid incoming movements with a known SKU, including duplicates."""
    return routing.accepted(_route_movements(Dataset(spark, data_dir)))


def route_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid incoming movements with an unknown SKU, including duplicates."""
    return routing.orphans(_route_movements(Dataset(spark, data_dir)))


def route_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming movement's destination and whether it duplicates one already ingested."""
    data = Dataset(spark, data_dir)
    return routing.classify_routed_rows(
        _route_movements(data), data.movements, data.queue
    )


def rejection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the orphan rate of each movement delivery."""
    return routing.rejection_stats(_route_movements(Dataset(spark, data_dir)))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming rows in both feeds that would violate a key, not-null or length constraint."""
    data = Dataset(spark, data_dir)
    ledger_constraints = constraints.ledger_constraints(data.movements, data.products)
    movements_df = constraints.find_violations(data.movement_inbox, ledger_constraints)
    catalogue_df = constraints.find_violations(
        data.catalogue_inbox, constraints.product_constraints()
    )
    return movements_df.select(lit("movements").alias("feed"), "*").union(
        catalogue_df.select(lit("catalogue"), "*")
    )


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the product table after upserting the valid incoming catalogue rows."""
    data = Dataset(spark, data_dir)
    return upsert.upsert_products(
        data.products, validate_and_filter(data.catalogue_inbox, CATALOGUE), RUN_TIME
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ledger inserts: the first accepted row for each new movement ID."""
    data = Dataset(spark, data_dir)
    return first_per_new_key(
        routing.accepted(_route_movements(data)),
        data.movements,
        "movement_id",
        ARRIVAL_ORDER,
    )


def enqueue_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview new queue entries. ``id`` is omitted because it is only assigned on write."""
    data = Dataset(spark, data_dir)
    return queue.new_entries(
        routing.orphans(_route_movements(data)), data.queue, RUN_TIME
    ).drop("id")


def pending_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending movements in the order they were enqueued."""
    return (
        queue.pending(Dataset(spark, data_dir).queue)
        .select("id", *MOVEMENT_COLUMNS)
        .orderBy("id")
    )


def replay_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each pending entry can be replayed."""
    data = Dataset(spark, data_dir)
    return queue.flag_replayable(queue.pending(data.queue), data.products).select(
        "id", *MOVEMENT_COLUMNS, "replayable"
    )


def mark_replayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the queue after a replay."""
    data = Dataset(spark, data_dir)
    return queue.mark_replayed(
        queue.flag_replayable(data.queue, data.products), RUN_TIME
    )


def replay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending movements that would be replayed and those that would remain."""
    data = Dataset(spark, data_dir)
    return queue.replay_stats(data.queue, data.products, data.movements)


def _route_movements(data: Dataset) -> DataFrame:
    return routing.route(data.movement_inbox, data.products)
