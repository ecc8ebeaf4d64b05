"""The warehouse directory, which contains the stored tables and all job output."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse import files, schemas
from tallyhouse.functions.times import time_literal, utc_now
from tallyhouse.scratch import temporary_folder
from tallyhouse.sources.ingest_log import LOG_COLUMNS, IngestLog
from tallyhouse.sources.table import ParquetData, Table

# Lineage columns that identify the source of ledger and queue rows: a delivery or a replayed queue entry.
LINEAGE = schemas.schema(batch_id=schemas.BIGINT, queue_id=schemas.BIGINT)

# Pending queue entries get their own partition, so a replay neither reads nor rewrites closed entries.
_PENDING_PARTITION = "pending"
_LAYOUTS = {
    "products": {"evolves": True},
    "rejected_movements": {
        "part": f"IF(status <=> '{schemas.PENDING}', '{_PENDING_PARTITION}', 'closed')"
    },
}


@dataclass(frozen=True)
class Warehouse:
    """Tables and outputs under ``root``. ``baseline`` holds initial data, read in place through ``find_table``."""

    spark: SparkSession
    root: str
    baseline: str | None = None

    @property
    def products(self) -> Table:
        return self.table("products")

    @property
    def ledger(self) -> Table:
        return self.table("movements")

    @property
    def queue(self) -> Table:
        return self.table("rejected_movements")

    @property
    def log(self) -> IngestLog:
        return IngestLog(
            Table(
                self.spark, files.join(self.root, "tables", "ingest_log"), LOG_COLUMNS
            )
        )

    @property
    def tables(self) -> dict[str, Table]:
        return {
            "products": self.products,
            "movements": self.ledger,
            "rejected_movements": self.queue,
        }

    @property
    def snapshot_path(self) -> str:
        return files.join(self.root, "catalogue_snapshot.parquet")

    @property
    def reports_folder(self) -> str:
        return files.join(self.root, "reports")

    def rejected_folder(self, feed: str) -> str:
        return files.join(self.root, "rejected", feed)

    def export_snapshot(self) -> None:
        """Replace the catalogue snapshot with all products and all their columns, sorted by SKU.

        The new snapshot is fully written before the swap. The old one is archived in ``earlier_snapshots``.
        """
        products_df = self.products.with_stored_columns().read()
        with temporary_folder(self.spark, self.root) as temp_dir:
            products_df.orderBy("sku").write.parquet(files.join(temp_dir, "parts"))
            if files.exists(self.spark, self.snapshot_path):
                archive_path = files.join(
                    self.root,
                    "earlier_snapshots",
                    f"until_{utc_now():%Y%m%d_%H%M%S_%f}.parquet",
                )
                files.rename(self.spark, self.snapshot_path, archive_path)
            files.rename(self.spark, files.join(temp_dir, "parts"), self.snapshot_path)

    def read_snapshot(self) -> DataFrame:
        """Read all columns of the catalogue snapshot, falling back to the products table if there is none."""
        snapshot = ParquetData(self.spark, self.snapshot_path, schemas.PRODUCTS)
        return (
            snapshot.with_schema(snapshot.stored_schema())
            if snapshot.exists()
            else self.products
        ).read()

    def table(self, name: str) -> Table:
        """Return the named table, which must be defined in ``schemas.TABLES``."""
        baseline = (
            find_table(self.spark, self.baseline, name) if self.baseline else None
        )
        path = files.join(self.root, "tables", name)
        return Table(
            self.spark, path, schemas.TABLES[name], baseline, **_LAYOUTS.get(name, {})
        )


def find_table(spark: SparkSession, data_dir: str, name: str) -> Table | ParquetData:
    """Resolve a table in ``data_dir``, which is either a warehouse or stores each table as ``<name>.parquet``."""
    parquet_data = ParquetData(
        spark, files.join(data_dir, f"{name}.parquet"), schemas.TABLES[name]
    )
    return (
        parquet_data
        if parquet_data.exists()
        else Warehouse(spark, data_dir).table(name)
    )


def with_defaults(df: DataFrame, schema: StructType, run_time: datetime) -> DataFrame:
    """Conform ``df`` to ``schema``, keeping lineage columns. Defaults fill missing columns, not existing nulls."""
    run_time_col = time_literal(run_time)
    defaults = {
        "min_stock": lit(0),
        "status": lit(schemas.PENDING),
        "inserted_at": run_time_col,
        "rejected_at": run_time_col,
    }
    exprs = defaults | {name: col(name) for name in df.columns}
    fields = [*schema, *[field for field in LINEAGE if field.name in df.columns]]
    return df.select(
        *[exprs.get(c.name, lit(None)).cast(c.dataType).alias(c.name) for c in fields]
    )


def insert(table: Table, df: DataFrame, run_time: datetime) -> None:
    """Append ``df`` to a table, filling missing columns with defaults."""
    table.append(with_defaults(df, table.schema, run_time))


def get_pending_partitions(queue: Table) -> Table:
    """Select the queue partitions that may contain pending entries."""
    return queue.only(lambda folder: folder.part in (_PENDING_PARTITION, None))


def with_lineage(table: Table) -> Table:
    """Return a view of the table that includes the lineage columns."""
    return table.with_schema(StructType([*table.schema, *LINEAGE]))
