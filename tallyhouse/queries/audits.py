"""Audit queries for the feeds and stored tables. To set parameters, use the ``quality`` function of the same name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyhouse.contracts import CATALOGUE, MOVEMENT_V1
from tallyhouse.operators.validation import validate_rows, validate_and_filter
from tallyhouse.quality import (
    backlog,
    catalogue,
    deliveries,
    follow_up,
    history,
    postings,
    profile,
    sampling,
)
from tallyhouse.sources.csv_text import parse_header
from tallyhouse.sources.dataset import Dataset


def catalogue_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected rows per catalogue delivery, and flag skipped files."""
    data = Dataset(spark, data_dir)
    return deliveries.catalogue_ingest_stats(data.deliveries, data.catalogue_inbox)


def contract_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each catalogue delivery that are valid under contracts v1 and v2."""
    return deliveries.contract_compatibility(Dataset(spark, data_dir).catalogue_inbox)


def violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures per field or rule in each delivery of both feeds."""
    data = Dataset(spark, data_dir)
    return deliveries.violation_summary(
        {
            "catalogue": validate_rows(data.catalogue_inbox, CATALOGUE),
            "movements": validate_rows(data.movement_inbox, MOVEMENT_V1),
        }
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival lag per delivery, including late and future-dated movements."""
    data = Dataset(spark, data_dir)
    return deliveries.feed_lateness(data.movement_inbox, data.deliveries)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each feed file's header and its contract."""
    header = col("header")
    drift = when(col("feed") == "catalogue", deliveries.header_drift(header, CATALOGUE))
    drift = drift.otherwise(deliveries.header_drift(header, MOVEMENT_V1))
    headers = Dataset(spark, data_dir).csv_files.withColumn(
        "header", parse_header(col("csv_text"))
    )
    return headers.withColumn("drift", drift).select("file_id", "drift.*")


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both raw feeds."""
    data = Dataset(spark, data_dir)
    return profile.feed_column_profile(
        {"catalogue": data.catalogue_inbox, "movements": data.movement_inbox}
    )


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field-level changes that the pending catalogue deliveries would make."""
    data = Dataset(spark, data_dir)
    return catalogue.catalogue_changes(
        data.products, validate_and_filter(data.catalogue_inbox, CATALOGUE)
    )


def product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's version history from stored and incoming rows."""
    data = Dataset(spark, data_dir)
    return catalogue.product_versions(
        data.products, validate_and_filter(data.catalogue_inbox, CATALOGUE)
    )


def movements_asof_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each incoming movement to the product attributes in effect when it occurred."""
    data = Dataset(spark, data_dir)
    return catalogue.movements_asof_catalogue(
        validate_and_filter(data.movement_inbox, MOVEMENT_V1),
        data.products,
        validate_and_filter(data.catalogue_inbox, CATALOGUE),
    )


def duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate products."""
    return catalogue.duplicate_products(Dataset(spark, data_dir).products)


def history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movements that differ between the ledger and its legacy file copy."""
    data = Dataset(spark, data_dir)
    return history.history_reconcile(data.movements, data.history)


def history_stock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose stock differs between the ledger and its legacy file copy."""
    data = Dataset(spark, data_dir)
    return history.history_stock_drift(data.movements, data.history, data.products)


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pending queue entries and their wait time per SKU."""
    data = Dataset(spark, data_dir)
    return backlog.queue_backlog(data.queue, data.products)


def replay_stock_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the stock changes from loading the pending catalogue deliveries and replaying the queue."""
    data = Dataset(spark, data_dir)
    updates = validate_and_filter(data.catalogue_inbox, CATALOGUE)
    return backlog.replay_stock_impact(
        data.queue, data.movements, data.products, updates
    )


def movement_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movement IDs that are reused with conflicting values."""
    data = Dataset(spark, data_dir)
    return postings.movement_id_conflicts(
        data.movements, validate_and_filter(data.movement_inbox, MOVEMENT_V1)
    )


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate postings of the same event."""
    return postings.double_postings(Dataset(spark, data_dir).movements)


def movement_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movements with outlier quantities."""
    return postings.movement_anomalies(Dataset(spark, data_dir).movements)


def correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each correction back to its root movement."""
    return postings.correction_chains(Dataset(spark, data_dir).movements)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a 1% sample of movements, stratified by month and type."""
    return sampling.audit_sample(Dataset(spark, data_dir).movements)


def reject_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each invalid row of both feeds was resent as a valid row, and after how many days."""
    data = Dataset(spark, data_dir)
    stored_ids = data.movements.select("movement_id").union(
        data.queue.select("movement_id")
    )
    args_by_feed = {
        "catalogue": (data.catalogue_inbox, CATALOGUE, "sku", data.products),
        "movements": (data.movement_inbox, MOVEMENT_V1, "movement_id", stored_ids),
    }
    reports = [
        follow_up.reject_follow_up(*args, data.deliveries).select(
            lit(feed).alias("feed"), "*"
        )
        for feed, args in args_by_feed.items()
    ]
    return DataFrame.union(*reports)
