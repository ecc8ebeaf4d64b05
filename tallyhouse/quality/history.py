"""Reconcile the ledger with the history, an untyped file copy written by legacy loaders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tallyhouse.analytics.ledger import stock_per_sku
from tallyhouse.functions.cells import to_time
from tallyhouse.functions.measures import quantity, stock_status


def history_reconcile(movements: DataFrame, history: DataFrame) -> DataFrame:
    """Find movement IDs that are missing from either side, differ in content, or are duplicated in the history."""
    payload = struct(
        "sku", "movement_type", quantity().alias("quantity"), "occurred_at"
    )
    # All history rows for an ID match the ledger if and only if their min and max both do.
    history_by_id = (
        history.filter(col("movement_id").isNotNull())
        .withColumn("occurred_at", to_time(col("occurred_at")))
        .groupBy("movement_id")
        .agg(
            count("*").alias("rows"),
            F.sum("quantity").alias("copied_qty"),
            F.min(payload).alias("least"),
            F.max(payload).alias("greatest"),
        )
    )
    ledger_payload = col("booked")
    issue = (
        when(col("rows").isNull(), "missing_in_history")
        .when(ledger_payload.isNull(), "missing_in_ledger")
        .when(
            (col("least") != ledger_payload) | (col("greatest") != ledger_payload),
            "differs",
        )
        .when(col("rows") > 1, "repeated")
    )
    quantity_gap = coalesce("copied_qty", lit(0)) - coalesce(
        ledger_payload["quantity"], lit(0)
    )
    return (
        movements.select("movement_id", payload.alias("booked"))
        .join(history_by_id, "movement_id", "full")
        .select(
            "movement_id",
            issue.alias("issue"),
            coalesce("rows", lit(0)).alias("history_rows"),
            quantity_gap.alias("quantity_gap"),
        )
        .filter(col("issue").isNotNull())
    )


def history_stock_drift(
    movements: DataFrame, history: DataFrame, products: DataFrame
) -> DataFrame:
    """Find products whose stock differs between the ledger and the history."""
    ledger_stock = coalesce("ledger", lit(0))
    history_stock = coalesce("copy", lit(0))
    return (
        stock_per_sku(movements, "ledger")
        .join(stock_per_sku(history, "copy"), "sku", "full")
        .filter(ledger_stock != history_stock)
        .join(products, "sku")
        .select(
            "sku",
            ledger_stock.alias("ledger_stock"),
            history_stock.alias("history_stock"),
            (history_stock - ledger_stock).alias("drift"),
            stock_status(col("ledger"), col("min_stock")).alias("ledger_status"),
            stock_status(col("copy"), col("min_stock")).alias("history_status"),
        )
    )
