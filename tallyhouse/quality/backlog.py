"""Reports on the queue backlog and the stock impact of replaying it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit

from tallyhouse.analytics.ledger import stock_per_sku
from tallyhouse.functions.measures import stock_status
from tallyhouse.functions.times import day_of
from tallyhouse.operators.queue import (
    collapse_repeats,
    flag_replayable,
    pending,
    released,
)
from tallyhouse.operators.upsert import latest_states
from tallyhouse.schemas import ARRIVAL_ORDER
from tallyhouse.scratch import materialize


def queue_backlog(queue: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize deduplicated pending movements per SKU, with the wait in days as of the latest queue entry."""
    as_of_date = queue.agg(F.max("rejected_at").cast("date")).scalar()
    return (
        collapse_repeats(
            pending(queue).select("id", "movement_id", "sku", "quantity", "rejected_at")
        )
        .groupBy("sku")
        .agg(
            count("*").alias("pending_movements"),
            coalesce(F.sum("quantity"), lit(0)).alias("net_qty"),
            F.min("rejected_at").alias("oldest_rejected_at"),
        )
        .withColumn("wait_days", datediff(as_of_date, day_of("oldest_rejected_at")))
        .join(products.select("sku", lit(True).alias("sku_known")), "sku", "left")
        .fillna({"sku_known": False})
    )


def replay_stock_impact(
    queue: DataFrame, movements: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Project stock and status per SKU after loading the valid, typed catalogue ``updates`` and replaying the queue."""
    incoming = updates.select("sku", "min_stock", *ARRIVAL_ORDER)
    latest_products = materialize(
        latest_states(
            incoming.unionByName(
                products.select("sku", "min_stock"), allowMissingColumns=True
            )
        )
    )
    stock_before = coalesce("stock", lit(0))
    stock_after = stock_before + col("released_qty")
    return (
        released(flag_replayable(queue, latest_products), movements)
        .groupBy("sku")
        .agg(count("*").alias("released_rows"), F.sum("quantity").alias("released_qty"))
        .join(stock_per_sku(movements), "sku", "left")
        .join(latest_products, "sku")
        .select(
            "sku",
            "released_rows",
            stock_before.alias("stock_before"),
            stock_after.alias("stock_after"),
            stock_status(stock_after, col("min_stock")).alias("status_after"),
        )
    )
