"""Run streaming jobs over a data directory's table files until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.scratch import scratch_folder
from tallyhouse.sources.dataset import Dataset
from tallyhouse.streaming.deliveries import (
    CatalogueUpsert,
    MovementDeduplication,
    OrphanRelease,
    StatusChanges,
)
from tallyhouse.streaming.monitors import HourlyFlow, OrphanRate, StockLevels
from tallyhouse.streaming.sessions import PickSessions


def stream_catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product table, with the delivery that last upserted each product."""
    data = Dataset(spark, data_dir)
    job = CatalogueUpsert(spark, scratch_folder(spark, "stream"), data.products)
    return job.drain(data.stream("catalogue_inbox"))


def stream_dedup_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming movements by ID, keeping the first valid row."""
    data = Dataset(spark, data_dir)
    job = MovementDeduplication(spark, scratch_folder(spark, "stream"))
    return job.drain(data.stream("movement_inbox")).drop("reason")


def stream_orphan_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movements that arrived before their product, with their wait times."""
    data = Dataset(spark, data_dir)
    job = OrphanRelease(
        spark, scratch_folder(spark, "stream"), data.products, data.deliveries
    )
    return job.drain(data.stream("catalogue_inbox"), data.stream("movement_inbox"))


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each delivery that changes a product's stock status."""
    data = Dataset(spark, data_dir)
    job = StatusChanges(
        spark, scratch_folder(spark, "stream"), data.products, data.movements
    )
    return job.drain(data.stream("movement_inbox"))


def stream_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track live stock and status per product."""
    data = Dataset(spark, data_dir)
    job = StockLevels(spark, scratch_folder(spark, "stream"), data.products)
    return job.drain(data.stream("movements"))


def stream_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate throughput by hour and category."""
    data = Dataset(spark, data_dir)
    job = HourlyFlow(spark, scratch_folder(spark, "stream"), data.products)
    return job.drain(data.stream("movements"))


def stream_orphan_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the orphan rate over a one-day sliding window and flag surges."""
    data = Dataset(spark, data_dir)
    job = OrphanRate(spark, scratch_folder(spark, "stream"), data.products)
    return job.drain(data.stream("movement_inbox"))


def stream_pick_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each product's picks into sessions of continuous activity."""
    data = Dataset(spark, data_dir)
    job = PickSessions(spark, scratch_folder(spark, "stream"))
    return job.drain(data.stream("movements"))
