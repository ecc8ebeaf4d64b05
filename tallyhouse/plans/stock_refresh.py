"""Incrementally refresh a stock table by load date, computing only new dates."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import DateType

from tallyhouse import files
from tallyhouse.functions.times import time_literal
from tallyhouse.schemas import BIGINT, TEXT, schema
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.table import Table

_STOCK_SCHEMA = schema(
    sku=TEXT,
    load_date=DateType(),
    movement_count=BIGINT,
    net_qty=BIGINT,
    stock_after=BIGINT,
)


def load_date() -> Column:
    """Return a movement's load date from ``inserted_at``, falling back to ``occurred_at`` if it is null."""
    return coalesce("inserted_at", "occurred_at").cast("date")


def stock_table(spark: SparkSession, folder: str) -> Table:
    """Return the stock table: one row per SKU and load date with movements, partitioned by load date."""
    return Table(
        spark,
        files.join(folder, "stock_by_load_date"),
        _STOCK_SCHEMA,
        partition_by=["load_date"],
    )


def refresh_stock(movements_df: DataFrame, table: Table, end_date: date) -> None:
    """Append the load dates after the table's high-water mark, up to and including ``end_date``.

    Loads through ``end_date`` must be complete. Dates already processed are not rewritten, and the ledger
    scan skips them. New dates are committed atomically, so an interrupted run needs no rollback.
    """
    with scratch_scope(table.spark):
        aggregations = [
            F.sum("net_qty").alias("opening"),
            F.max("load_date").alias("last_done"),
        ]
        opening_stock_df, high_water_mark = (
            table.read().groupBy("sku").agg(*aggregations),
            None,
        )
        if table.exists():
            opening_stock_df = materialize(opening_stock_df)
            (high_water_mark,) = opening_stock_df.agg(F.max("last_done")).first()
        if high_water_mark and high_water_mark >= end_date:
            return

        running_net_qty = F.sum("net_qty").over(
            Window.partitionBy("sku").orderBy("load_date")
        )
        table.append(
            movements_df.filter(_loaded_between(high_water_mark, end_date))
            .groupBy("sku", load_date().alias("load_date"))
            .agg(count("*").alias("movement_count"), F.sum("quantity").alias("net_qty"))
            .join(opening_stock_df, "sku", "left")
            .withColumn("stock_after", coalesce("opening", lit(0)) + running_net_qty)
            .select(_STOCK_SCHEMA.names)
            # Write one file per date. Each has at most one row per SKU, regardless of movement volume.
            .repartition(shuffle_partitions(table.spark), "load_date")
        )


def _loaded_between(start_exclusive: date | None, end_inclusive: date) -> Column:
    """Build a ``load_date`` range filter directly on the stored columns to allow predicate pushdown."""

    def end_of_day(day: date) -> Column:
        return time_literal(datetime.combine(day, time.max))

    def is_in_range(name: str) -> Column:
        within_upper_bound = col(name) <= end_of_day(end_inclusive)
        return (
            within_upper_bound & (col(name) > end_of_day(start_exclusive))
            if start_exclusive
            else within_upper_bound
        )

    return is_in_range("inserted_at") | (
        col("inserted_at").isNull() & is_in_range("occurred_at")
    )
