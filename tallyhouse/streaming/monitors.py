"""Streaming aggregations. Spark keeps the totals in its state store, and each update is upserted into a table.

State size grows with the number of products or time windows, never with the number of movements. Rows are
partially aggregated before the shuffle to the state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, window

from tallyhouse.contracts import MOVEMENT_V1
from tallyhouse.functions.measures import quantity, stock_status, sum_if
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.routing import flag_known_skus
from tallyhouse.operators.validation import validate_and_filter
from tallyhouse.streaming.job import StreamJob, upsert_rows

UNKNOWN_CATEGORY = "UNKNOWN"


class StockLevels(StreamJob):
    """Track each product's stock level, status and latest movement from a stream of ledger rows."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str, products: DataFrame) -> None:
        super().__init__(spark, base_dir)
        self.products = products
        self.levels = self.table(
            "stock_levels",
            "sku string, current_stock bigint, movement_count bigint, last_occurred_at timestamp_ntz,"
            " last_movement_id string, stock_status string",
        )

    def prepare(self, movements: DataFrame) -> DataFrame:
        latest_movement = F.max(struct("occurred_at", "movement_id"))
        return movements.groupBy("sku").agg(
            F.sum("quantity").alias("current_stock"),
            count("*").alias("movement_count"),
            latest_movement["occurred_at"].alias("last_occurred_at"),
            latest_movement["movement_id"].alias("last_movement_id"),
        )

    def apply(self, batch_df: DataFrame, step: str) -> None:
        levels_table = self.levels.at(step)
        levels_table.replace(
            upsert_rows(levels_table.read(), batch_df, ["sku"])
            .join(self.products.select("sku", "min_stock"), "sku", "left")
            .withColumn(
                "stock_status", stock_status(col("current_stock"), col("min_stock"))
            )
            .drop("min_stock")
        )

    def result(self) -> DataFrame:
        """Return stock levels for products in the catalogue. Unknown SKUs are also stored, with a null status."""
        return self.levels.read().filter(col("stock_status").isNotNull())


class HourlyFlow(StreamJob):
    """Aggregate streamed ledger rows into movement counts and units in and out per hourly window and category."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str, products: DataFrame) -> None:
        super().__init__(spark, base_dir)
        self.products = products
        self.hours = self.table(
            "hourly_flow",
            "hour_start timestamp_ntz, category string, movement_count bigint, units_in bigint, units_out bigint",
        )

    def prepare(self, movements: DataFrame) -> DataFrame:
        return (
            join_dimension(
                movements,
                self.products.select("sku", "category"),
                "sku",
                spread="movement_id",
            )
            .fillna({"category": UNKNOWN_CATEGORY})
            .groupBy(window("occurred_at", "1 hour"), "category")
            .agg(
                count("*").alias("movement_count"),
                sum_if(quantity() > 0, quantity()).alias("units_in"),
                sum_if(quantity() < 0, -quantity()).alias("units_out"),
            )
            .withColumn("hour_start", col("window.start"))
            .select(self.hours.schema.names)
        )

    def apply(self, batch_df: DataFrame, step: str) -> None:
        hourly_table = self.hours.at(step)
        hourly_table.replace(
            upsert_rows(hourly_table.read(), batch_df, ["hour_start", "category"])
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class OrphanRate(StreamJob):
    """Track the fraction of valid movements with unknown SKUs per 24-hour sliding window, from raw movement rows."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        products: DataFrame,
        surge_threshold: float = 0.2,
    ) -> None:
        super().__init__(spark, base_dir)
        self.products = products
        self.surge_rate = surge_threshold
        self.rates = self.table(
            "orphan_rates",
            "window_start timestamp_ntz, total_records bigint, rejected_records bigint,"
            " rejection_rate double, surge boolean",
        )

    def prepare(self, raw_movements: DataFrame) -> DataFrame:
        rejection_rate = col("rejected_records") / col("total_records")
        return (
            flag_known_skus(
                validate_and_filter(raw_movements, MOVEMENT_V1),
                self.products,
                spread="row_id",
            )
            .groupBy(window("occurred_at", "24 hours", "6 hours"))
            .agg(
                count("*").alias("total_records"),
                count_if(col("sku_exists") == 0).alias("rejected_records"),
            )
            .withColumn("window_start", col("window.start"))
            .withColumns(
                {
                    "rejection_rate": rejection_rate,
                    "surge": rejection_rate > self.surge_rate,
                }
            )
            .select(self.rates.schema.names)
        )

    def apply(self, batch_df: DataFrame, step: str) -> None:
        rates_table = self.rates.at(step)
        rates_table.replace(upsert_rows(rates_table.read(), batch_df, ["window_start"]))

    def result(self) -> DataFrame:
        return self.rates.read()
