"""Ledger sort order and aggregates shared by the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A product's movements are applied in event-time order, regardless of load time.
LEDGER_ORDER = ["occurred_at", "movement_id"]


def first_movement_date(movements: DataFrame) -> Column:
    """Return the earliest movement date as a scalar subquery."""
    return movements.agg(F.min("occurred_at").cast("date")).scalar()


def last_movement_date(movements: DataFrame) -> Column:
    """Return the latest movement date as a scalar subquery. Reports use it as the as-of date."""
    return movements.agg(F.max("occurred_at").cast("date")).scalar()


def stock_per_sku(movements: DataFrame, output_column: str = "stock") -> DataFrame:
    """Sum signed quantities for each SKU with movements. Adjustments are deltas, not absolute stock levels."""
    return movements.groupBy("sku").agg(F.sum("quantity").alias(output_column))
