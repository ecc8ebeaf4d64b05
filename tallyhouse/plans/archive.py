"""Move old movements to a cold archive and carry their totals forward as opening balances, preserving stock levels."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse import files
from tallyhouse.functions.measures import quantity
from tallyhouse.functions.times import time_literal
from tallyhouse.sources.table import Table


@dataclass(frozen=True)
class Archive:
    cold: Table
    hot: Table


def archive_ledger(movements: DataFrame, output_dir: str, cutoff: datetime) -> Archive:
    """Split the ledger at the cutoff. In the hot table, one opening balance per SKU replaces its archived rows.

    The cold table is written first, skipping IDs it already holds, and opening balances are computed from it.
    The job is therefore idempotent: a rerun, a later cutoff or a late-arriving movement only adds missing rows.
    """
    spark = movements.sparkSession
    is_before_cutoff = col("occurred_at") < time_literal(cutoff)
    cold = Table(spark, files.join(output_dir, "cold"), movements.schema)
    cold.append(
        movements.filter(is_before_cutoff).join(cold.read(), "movement_id", "left_anti")
    )

    recent_entries = movements.filter(~is_before_cutoff).select(
        lit("movement").alias("entry_kind"),
        col("movement_id").alias("entry_id"),
        "sku",
        quantity().alias("quantity"),
        "occurred_at",
        lit(1).cast("bigint").alias("source_rows"),
        "movement_type",
        "reason",
        "inserted_at",
    )
    opening_balances = (
        cold.read()
        .filter(is_before_cutoff)
        .groupBy("sku")
        .agg(F.sum("quantity").alias("quantity"), count("*").alias("source_rows"))
        .withColumns(
            {
                "entry_kind": lit("opening"),
                "entry_id": col("sku"),
                "occurred_at": time_literal(cutoff),
            }
        )
    )
    entries = recent_entries.unionByName(opening_balances, allowMissingColumns=True)
    hot = Table(spark, files.join(output_dir, "hot"), entries.schema)
    hot.replace(entries)
    return Archive(cold, hot)
