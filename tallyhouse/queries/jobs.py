"""Dry-run batch jobs against a data directory and read back their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse import files
from tallyhouse.analytics.stock import inventory_status
from tallyhouse.contracts import MOVEMENT_V1
from tallyhouse.operators import routing
from tallyhouse.operators.validation import split_valid_rejected
from tallyhouse.plans import replay, resubmit, setup, stock_refresh
from tallyhouse.plans.archive import archive_ledger
from tallyhouse.plans.assign_ids import store_with_ids
from tallyhouse.plans.mart import build_mart
from tallyhouse.plans.migrate import migrate_history
from tallyhouse.plans.movements import append_new_movements
from tallyhouse.plans.report import REPORT_COLUMNS, read_report, report_inventory
from tallyhouse.plans.strict import insert_strictly
from tallyhouse.queries.rehearsal import (
    RETENTION_CUTOFF,
    RUN_TIME,
    create_scratch_warehouse,
)
from tallyhouse.scratch import scratch_folder
from tallyhouse.sources import generate, jdbc
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.reports import write_inventory_report
from tallyhouse.sources.table import create_empty_df
from tallyhouse.sources.warehouse import Warehouse, find_table, with_lineage


def init_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three warehouse tables, load them from the data directory, and describe their schemas."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    setup.init_tables(warehouse)
    setup.load_initial_rows(
        warehouse, {name: data.read(name) for name in warehouse.tables}, RUN_TIME
    )
    # Initialization runs on every deployment, so describe the tables after a second run.
    setup.init_tables(warehouse)
    return setup.describe_tables(warehouse)


def inventory_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the inventory report. The result is empty if the directory has no ledger."""
    path = report_inventory(create_scratch_warehouse(spark, data_dir), RUN_TIME)
    return read_report(spark, path) if path else create_empty_df(spark, REPORT_COLUMNS)


def inventory_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inventory status to CSV and read it back."""
    data = Dataset(spark, data_dir)
    report_df = inventory_status(data.movements, data.products)
    return read_report(
        spark,
        write_inventory_report(report_df, scratch_folder(spark, "reports"), RUN_TIME),
    )


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movement history file, or return an empty DataFrame with the same schema if it is missing."""
    return find_table(spark, data_dir, "movements_history").read()


def catalogue_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a catalogue snapshot of the product table and read it back."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.export_snapshot()
    return warehouse.read_snapshot()


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the accepted incoming movements and return the full ledger."""
    data = Dataset(spark, data_dir)
    ledger = create_scratch_warehouse(spark, data_dir).ledger
    append_new_movements(
        ledger,
        routing.accepted(routing.route(data.movement_inbox, data.products)),
        RUN_TIME,
    )
    return ledger.read()


def insert_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movement delivery's outcome in strict mode, where one key violation rejects the whole delivery."""
    return insert_strictly(
        Dataset(spark, data_dir).movement_inbox,
        create_scratch_warehouse(spark, data_dir),
        RUN_TIME,
    )


def replay_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the queue and return its entries, flagging those inserted into the ledger."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay.replay_rejected(warehouse, RUN_TIME)
    inserted_ids_df = with_lineage(warehouse.ledger).read_changes().select("queue_id")
    entries_df = warehouse.queue.read().join(
        inserted_ids_df, col("id") == col("queue_id"), "left"
    )
    is_inserted = col("queue_id").isNotNull().alias("inserted")
    return entries_df.select(
        "id", "movement_id", "sku", "quantity", "status", "rejected_at", is_inserted
    )


def queue_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue after deduplicating it and closing resolved or unrecoverable entries."""
    cleaned_df = replay.clean_queue(
        create_scratch_warehouse(spark, data_dir), RETENTION_CUTOFF
    )
    return cleaned_df.select("id", "movement_id", "sku", "status", "copies")


def inventory_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inventory mart and return its monthly fact table."""
    data = Dataset(spark, data_dir)
    return build_mart(
        data.movements, data.products, scratch_folder(spark, "mart")
    ).facts.read()


def history_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the movement history to a typed, deduplicated table and return it."""
    return migrate_history(
        Dataset(spark, data_dir).history, scratch_folder(spark, "history")
    ).movements.read()


def incremental_stock_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stock table by load date in two runs: up to the midpoint of the ledger's dates, then the rest."""
    movements_df = Dataset(spark, data_dir).movements
    table = stock_refresh.stock_table(spark, scratch_folder(spark, "stock"))
    min_date, max_date = movements_df.agg(
        F.min(stock_refresh.load_date()), F.max(stock_refresh.load_date())
    ).first()
    if min_date:
        for end_date in (min_date + (max_date - min_date) // 2, max_date):
            stock_refresh.refresh_stock(movements_df, table, end_date)
    return table.read()


def ledger_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive movements older than the retention cutoff and return the hot table."""
    archive = archive_ledger(
        Dataset(spark, data_dir).movements,
        scratch_folder(spark, "archive"),
        RETENTION_CUTOFF,
    )
    return archive.hot.read().select(
        "entry_kind", "entry_id", "sku", "quantity", "occurred_at", "source_rows"
    )


def repair_and_resubmit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply repairs to invalid movement rows and flag those that could be resubmitted."""
    _, rejected_df = split_valid_rejected(
        Dataset(spark, data_dir).movement_inbox, MOVEMENT_V1
    )
    inbox = Inbox(spark, scratch_folder(spark, "inbox"))
    result_df = resubmit.repair_and_resubmit(
        rejected_df, inbox, "repaired", scratch_folder(spark, "rejected")
    )
    return result_df.select(
        "row_id", "sku", "movement_type", "occurred_at", "recovered"
    )


def default_movement_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movement file records, generating IDs for files that have no ID column."""
    csv_files_df = Dataset(spark, data_dir).csv_files.filter(col("feed") == "movements")
    stored_df = store_with_ids(
        csv_files_df, "file_id", "csv_text", scratch_folder(spark, "movements")
    ).read()
    return stored_df.select(
        "file_id",
        "sku",
        "quantity",
        "occurred_at",
        "given_id",
        "defaulted",
        "movement_id",
    )


def jdbc_table_io(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Write the ledger to a new JDBC table and read it back. Uses an embedded database by default."""
    database = jdbc.Database(spark, url) if url else jdbc.embedded_database(spark)
    movements_df = Dataset(spark, data_dir).movements
    database.write(movements_df, "movements", key="movement_id")
    jdbc_df = database.read_table("movements", key="movement_id")
    return jdbc_df.select(
        *[col(name).cast(data_type) for name, data_type in movements_df.dtypes]
    )


def generate_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic catalogue delivery the size of the stored catalogue."""
    num_products = min(Dataset(spark, data_dir).products.count(), generate.SKU_NUMBERS)
    return _round_trip_csv(
        generate.generate_catalogue(spark, num_products), "catalogue"
    )


def generate_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic movement delivery the size of the stored ledger."""
    data = Dataset(spark, data_dir)
    num_known_skus = min(data.products.count(), generate.FIRST_ORPHAN_NUMBER)
    return _round_trip_csv(
        generate.generate_movements(spark, data.movements.count(), num_known_skus),
        "movements",
    )


def _round_trip_csv(rows: DataFrame, name: str) -> DataFrame:
    spark = rows.sparkSession
    path = Inbox(spark, scratch_folder(spark, "inbox")).deliver(rows, name)
    # Generated values need no quoting, so Spark's built-in splittable reader parses them correctly.
    return spark.read.csv(
        files.escape_glob(path), rows.schema, header=True, mode="FAILFAST"
    )
