"""Read-only access to a data folder: a warehouse, or a folder that stores each table as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.table import ParquetData, Table
from tallyhouse.sources.warehouse import find_table


def _table_property(name: str, description: str) -> property:
    return property(lambda dataset: dataset.read(name), doc=description)


@dataclass(frozen=True)
class Dataset:
    """Reads tables with explicit schemas, so opening one does not trigger a Spark job."""

    spark: SparkSession
    folder: str

    products = _table_property("products", "The stored catalogue.")
    movements = _table_property("movements", "The stored ledger.")
    queue = _table_property(
        "rejected_movements", "Movements that arrived before their product."
    )
    history = _table_property(
        "movements_history", "The untyped file copy of accepted movements."
    )
    deliveries = _table_property("deliveries", "The listing of both inbox folders.")
    catalogue_inbox = _table_property(
        "catalogue_inbox", "Delivered catalogue rows, as text."
    )
    movement_inbox = _table_property(
        "movement_inbox", "Delivered movement rows, as text."
    )
    csv_files = _table_property("csv_files", "Small feed files, one per row.")

    def read(self, name: str) -> DataFrame:
        return self._existing(name).read()

    def stream(self, name: str, **options: object) -> DataFrame:
        """Read an append-only table as a file stream.

        Per-trigger limits split the input by file, so jobs that need complete deliveries may reject the micro-batches.
        """
        return self._existing(name).stream(**options)

    def _existing(self, name: str) -> Table | ParquetData:
        table = find_table(self.spark, self.folder, name)
        if isinstance(table, Table) and not table.exists():
            raise FileNotFoundError(f"{self.folder} holds no table {name}")
        return table
