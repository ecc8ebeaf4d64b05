"""Migrate an untyped movement history to a typed, deduplicated table partitioned by date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from tallyhouse import files
from tallyhouse.functions.cells import to_time
from tallyhouse.functions.times import day_of
from tallyhouse.operators.keyed import first_per_key
from tallyhouse.schemas import MOVEMENT_COLUMNS
from tallyhouse.sources.table import Table

# The history has no arrival order, so column values break ties between rows with the same ID.
_DEDUP_ORDER = ["occurred_at", "sku", "movement_type", "quantity", "reason"]


@dataclass(frozen=True)
class Migration:
    movements: Table
    unusable: Table


def migrate_history(history_df: DataFrame, folder: str) -> Migration:
    """Write valid rows deduplicated by ID, and invalid rows with their rejection reasons. The source is unchanged."""
    typed_cols = {
        "quantity": col("quantity").try_cast("int"),
        "occurred_at": to_time(col("occurred_at")),
    }
    errors = [when(col("movement_id").isNull(), "movement_id:required")]
    errors += [
        when(value.isNull(), f"{name}:type") for name, value in typed_cols.items()
    ]
    invalid_df = history_df.withColumn(
        "rejection_reason", concat_ws("; ", *errors)
    ).filter("rejection_reason != ''")

    valid_df = (
        history_df.withColumns(typed_cols)
        .select(MOVEMENT_COLUMNS)
        .dropna(subset=["movement_id", *typed_cols])
    )
    deduplicated_df = first_per_key(valid_df, ["movement_id"], _DEDUP_ORDER).withColumn(
        "occurred_on", day_of("occurred_at")
    )

    spark = history_df.sparkSession
    migration = Migration(
        Table(
            spark,
            files.join(folder, "movements"),
            deduplicated_df.schema,
            partition_by=["occurred_on"],
        ),
        Table(spark, files.join(folder, "unusable"), invalid_df.schema),
    )
    migration.unusable.replace(invalid_df)
    # Rebalance to write few files per date, while AQE can still split a date that is too large for one task.
    migration.movements.replace(deduplicated_df.hint("rebalance", "occurred_on"))
    return migration
