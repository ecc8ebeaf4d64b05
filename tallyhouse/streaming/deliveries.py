"""Streaming jobs over raw delivery rows: string columns plus a ``batch_id`` and a ``row_id``.

Job state, such as the set of all IDs seen, never expires. It is kept in Parquet tables, which scale more
cheaply than a state store. The ordered jobs require rows in arrival order and raise an error otherwise.
Given ordered input, their results do not depend on how deliveries are grouped into micro-batches.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lag, lit, when

from tallyhouse.analytics.ledger import stock_per_sku
from tallyhouse.contracts import CATALOGUE, MOVEMENT_V1
from tallyhouse.functions.measures import stock_status
from tallyhouse.functions.times import day_of
from tallyhouse.operators import routing
from tallyhouse.operators.bloom import screened_keys
from tallyhouse.operators.joins import join_dimension, materialize_for_size_estimate
from tallyhouse.operators.keyed import first_per_new_key, last_per_key
from tallyhouse.operators.validation import (
    select_rejected,
    validate_rows,
    select_valid,
    validate_and_filter,
)
from tallyhouse.schemas import ARRIVAL_ORDER, CATALOGUE_INBOX, PENDING, REPLAYED
from tallyhouse.scratch import materialize
from tallyhouse.sources.table import Table
from tallyhouse.streaming.job import OrderedStreamJob, StreamJob

# Held rows are hash-partitioned by SKU, so a new product rewrites only a fraction of them.
HELD_PARTITIONS = 16


class CatalogueUpsert(StreamJob):
    """Upsert catalogue rows into a products table, tracking which delivery last updated each product.

    The table stores each record's ``batch_id`` and ``row_id``, so rows may arrive out of order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, initial_products: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.initial_products = initial_products
        self.products = self.table(
            "products",
            "sku string, label string, category string, unit string, min_stock int, supplier_id string,"
            " published_at timestamp_ntz, batch_id bigint, row_id bigint, rows_applied bigint",
        )
        self.rejects = self.table(
            "rejects", f"{CATALOGUE_INBOX.toDDL()}, rejection_reason string"
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return validate_rows(raw_df, CATALOGUE)

    def apply(self, batch_df: DataFrame, step: str) -> None:
        self.rejects.at(step).append(select_rejected(batch_df))
        products = self.products.at(step)
        combined_df = self._states(products).unionByName(
            select_valid(batch_df).withColumn("rows_applied", lit(1))
        )
        products.replace(
            last_per_key(
                combined_df, ["sku"], ARRIVAL_ORDER, rows_applied=F.sum("rows_applied")
            )
        )

    def result(self) -> DataFrame:
        return (
            self._states(self.products)
            .drop("row_id")
            .withColumnRenamed("batch_id", "last_batch_id")
        )

    def _states(self, products: Table) -> DataFrame:
        if products.exists():
            return products.read()
        initial_df = self.initial_products.withColumn("rows_applied", lit(0))
        return (
            products.read()
            .unionByName(initial_df, allowMissingColumns=True)
            .select(products.schema.names)
        )


class MovementDeduplication(OrderedStreamJob):
    """Deduplicate by movement ID, keeping the first valid row no matter how late a duplicate arrives.

    ``dropDuplicates`` would keep an arbitrary row among duplicates in the same micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.movements = self.table(
            "movements",
            "movement_id string, batch_id bigint, row_id bigint, sku string, movement_type string,"
            " quantity int, occurred_at timestamp_ntz, reason string",
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return validate_and_filter(raw_df, MOVEMENT_V1).select(
            self.movements.schema.names
        )

    def turn(self) -> list[Column]:
        return [col(name) for name in ARRIVAL_ORDER]

    def apply_in_order(self, batch_df: DataFrame, step: str) -> None:
        movements = self.movements.at(step)
        movements.append(
            first_per_new_key(
                batch_df,
                screened_keys(movements, batch_df, "movement_id"),
                "movement_id",
                ARRIVAL_ORDER,
            )
        )

    def result(self) -> DataFrame:
        return self.movements.read()


class OrphanRelease(OrderedStreamJob):
    """Buffer orphan movements until their product appears in the catalogue stream, and record each wait time."""

    turns_can_be_split = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        products: DataFrame,
        deliveries: DataFrame,
    ) -> None:
        super().__init__(spark, folder)
        self.products = products
        self.deliveries = deliveries
        held_ddl = "row_id bigint, movement_id string, sku string, held_batch bigint"
        self.announced = self.table("announced", "sku string, released_batch bigint")
        self.held = self.table(
            "held", held_ddl, part=f"pmod(hash(sku), {HELD_PARTITIONS})"
        )
        self.released = self.table(
            "released", f"{held_ddl}, released_batch bigint, wait_days int"
        )

    def prepare(self, catalogue_df: DataFrame, movements_df: DataFrame) -> DataFrame:
        """Union both feeds into one stream, in which catalogue rows have a null ``movement_id``."""
        orphans_df = routing.orphans(routing.route(movements_df, self.products)).select(
            "sku", "movement_id", *ARRIVAL_ORDER
        )
        catalogue_skus_df = validate_and_filter(catalogue_df, CATALOGUE).select(
            "sku", "batch_id"
        )
        return orphans_df.unionByName(catalogue_skus_df, allowMissingColumns=True)

    def turn(self) -> list[Column]:
        """Order by ``batch_id``, with catalogue rows before movements on a tie."""
        return [col("batch_id"), col("movement_id").isNotNull()]

    def apply_in_order(self, batch_df: DataFrame, step: str) -> None:
        announced = self.announced.at(step)
        held = self.held.at(step)
        is_movement = col("movement_id").isNotNull()
        catalogue_skus_df = announced.read().union(
            batch_df.filter(~is_movement).select("sku", "batch_id")
        )
        announced.replace(
            catalogue_skus_df.groupBy("sku").agg(
                F.min("released_batch").alias("released_batch")
            )
        )

        orphans_df = batch_df.filter(is_movement).withColumnRenamed(
            "batch_id", "held_batch"
        )
        incoming_skus_df = materialize_for_size_estimate(
            batch_df.filter(~is_movement).select("sku").distinct()
        )
        held = held.holding(
            lambda df: join_dimension(
                df, incoming_skus_df, "sku", "row_id", "left_semi"
            )
        )
        candidates_df = join_dimension(
            held.read().unionByName(orphans_df), self.announced.read(), "sku", "row_id"
        )
        # Exclude movements whose product arrived in the same or an earlier delivery, as they never had to wait.
        released_df = candidates_df.filter(col("released_batch") > col("held_batch"))
        self.released.at(step).append(self._with_wait_days(released_df))
        held.rewrite(
            candidates_df.filter(col("released_batch").isNull()).drop("released_batch")
        )

    def result(self) -> DataFrame:
        df = self.released.read().unionByName(
            self.held.read(), allowMissingColumns=True
        )
        status = when(col("released_batch").isNull(), PENDING).otherwise(REPLAYED)
        return df.select(
            *self.held.schema.names,
            "released_batch",
            status.alias("status"),
            "wait_days",
        )

    def _with_wait_days(self, df: DataFrame) -> DataFrame:
        delivery_dates_df = self.deliveries.select("batch_id", day_of("modified_at"))
        for event in ("held", "released"):
            df = join_dimension(
                df,
                delivery_dates_df.toDF(f"{event}_batch", f"{event}_on"),
                f"{event}_batch",
                "row_id",
            )
        return df.withColumn("wait_days", datediff("released_on", "held_on")).drop(
            "held_on", "released_on"
        )


class StatusChanges(OrderedStreamJob):
    """Append an alert whenever a movement delivery changes a product's stock status (OK, WARNING or ALERT).

    Status is evaluated per delivery, so all rows of a delivery must be in the same micro-batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, products: DataFrame, ledger: DataFrame
    ) -> None:
        """``ledger`` contains the historical movements from before the stream started."""
        super().__init__(spark, folder)
        self.products, self.ledger = products, ledger
        self.counted = self.table("counted_ids", "movement_id string")
        self.balances = self.table("balances", "sku string, stock bigint")
        self.alerts = self.table(
            "alerts",
            "sku string, batch_id bigint, old_status string, new_status string, stock_after bigint",
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        accepted_df = routing.accepted(routing.route(raw_df, self.products))
        return accepted_df.select("movement_id", "sku", "quantity", *ARRIVAL_ORDER)

    def turn(self) -> list[Column]:
        return [col("batch_id")]

    def apply_in_order(self, batch_df: DataFrame, step: str) -> None:
        self.counted.at("ledger").append(self.ledger.select("movement_id"))
        counted_ids = self.counted.at(step)
        balances = self.balances.at(step)
        new_movements_df = materialize(
            first_per_new_key(
                batch_df,
                screened_keys(counted_ids, batch_df, "movement_id"),
                "movement_id",
                ARRIVAL_ORDER,
            )
        )
        opening_stock_df = (
            balances.read()
            if balances.exists()
            else materialize_for_size_estimate(stock_per_sku(self.ledger))
        )

        sku_window = Window.partitionBy("sku").orderBy("batch_id")
        stock_before = coalesce(lag("stock_after").over(sku_window), "stock")
        self.alerts.at(step).append(
            new_movements_df.groupBy("sku", "batch_id")
            .agg(F.sum("quantity").alias("net"))
            .join(opening_stock_df, "sku", "left")
            .join(self.products.select("sku", "min_stock"), "sku")
            .withColumn(
                "stock_after", coalesce("stock", lit(0)) + F.sum("net").over(sku_window)
            )
            .withColumn("old_status", stock_status(stock_before, col("min_stock")))
            .withColumn(
                "new_status", stock_status(col("stock_after"), col("min_stock"))
            )
            .filter(~col("old_status").eqNullSafe(col("new_status")))
            .select(self.alerts.schema.names)
        )
        balances.replace(
            stock_per_sku(
                new_movements_df.select("sku", "quantity").union(opening_stock_df)
            )
        )
        counted_ids.append(new_movements_df.select("movement_id"))

    def result(self) -> DataFrame:
        return self.alerts.read()
