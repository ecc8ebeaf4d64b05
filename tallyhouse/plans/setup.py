"""Create the warehouse tables, seed them with existing data, and profile their contents."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from tallyhouse.functions.times import utc_now
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse, insert


def init_tables(warehouse: Warehouse) -> None:
    """Create the product, ledger and queue tables if they do not exist. Existing tables are left unchanged."""
    for table in warehouse.tables.values():
        table.create()


def load_initial_rows(
    warehouse: Warehouse,
    dfs_by_table: Mapping[str, DataFrame],
    run_time: datetime | None = None,
) -> None:
    """Insert existing rows into the named tables, unchanged. Each table is loaded only once."""
    for table_name, df in dfs_by_table.items():
        insert(warehouse.tables[table_name].at("initial"), df, run_time or utc_now())


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored table and column, with its position, data type, row count and null count."""
    return reduce(
        DataFrame.union,
        [
            _describe_table(table_name, table)
            for table_name, table in warehouse.tables.items()
        ],
    )


def _describe_table(table_name: str, table: Table) -> DataFrame:
    df = table.with_schema(table.stored_schema()).read()
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
        )
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(
        lit(table_name).alias("table_name"), inline("columns")
    )
