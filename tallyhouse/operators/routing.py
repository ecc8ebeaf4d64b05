"""Route each incoming movement to the rejects, the ledger, or the queue for unknown products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from tallyhouse.contracts import MOVEMENT_V1, Contract
from tallyhouse.functions.measures import safe_ratio
from tallyhouse.operators.joins import (
    join_dimension,
    prune_stored_keys,
    join_lookup,
    materialize_for_size_estimate,
)
from tallyhouse.operators.validation import validate_rows, to_typed_rows
from tallyhouse.schemas import ARRIVAL_ORDER, UNKNOWN_SKU
from tallyhouse.scratch import materialize


def flag_known_skus(df: DataFrame, products: DataFrame, spread: str) -> DataFrame:
    """Add a ``sku_exists`` flag (1 or 0). A product counts as known regardless of when it was published."""
    known_skus = products.select("sku", lit(1).alias("sku_exists"))
    return join_dimension(df, known_skus, "sku", spread).select(
        *df.columns, coalesce("sku_exists", lit(0)).alias("sku_exists")
    )


def route(
    raw_df: DataFrame, products: DataFrame, contract: Contract = MOVEMENT_V1
) -> DataFrame:
    """Validate raw movements and flag known SKUs, producing the input for the functions below."""
    return flag_known_skus(validate_rows(raw_df, contract), products, spread="row_id")


def accepted(routed_df: DataFrame) -> DataFrame:
    """Return the valid rows with a known SKU, with typed columns."""
    return to_typed_rows(
        routed_df.filter(col("valid") & (col("sku_exists") == 1)).drop("sku_exists")
    )


def orphans(routed_df: DataFrame) -> DataFrame:
    """Return the valid rows whose SKU is not known yet, with typed columns and ``rejection_reason``."""
    orphan_df = to_typed_rows(
        routed_df.filter(col("valid") & (col("sku_exists") == 0)).drop("sku_exists")
    )
    return orphan_df.withColumn("rejection_reason", lit(UNKNOWN_SKU))


def rejection_stats(routed_df: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Compute each batch's rejection rate as orphans over valid rows. Invalid rows are excluded from the rate."""
    valid_count = count_if("valid")
    orphan_count = count_if(col("valid") & (col("sku_exists") == 0))
    return routed_df.groupBy(batch_col).agg(
        valid_count.alias("total_records"),
        orphan_count.alias("rejected_records"),
        safe_ratio(orphan_count, valid_count).alias("rejection_rate"),
        count_if(~col("valid")).alias("invalid_records"),
    )


def classify_routed_rows(
    routed_df: DataFrame, ledger: DataFrame, queue: DataFrame
) -> DataFrame:
    """Return each row's ``route`` and a ``repeated`` flag, true if its destination has already received that ID."""
    df = materialize(
        routed_df.select(
            *ARRIVAL_ORDER,
            "movement_id",
            when(col("valid"), col("sku_exists")).alias("sku_exists")
        )
    )
    dedup_keys = ["movement_id", "sku_exists"]
    incoming_ids = df.filter(col("sku_exists").isNotNull()).select(
        *dedup_keys, struct(*ARRIVAL_ORDER).alias("at")
    )
    ledger_ids, queue_ids = (
        prune_stored_keys(table, df, "movement_id") for table in (ledger, queue)
    )
    stored_ids = ledger_ids.withColumn("sku_exists", lit(1)).union(
        queue_ids.withColumn("sku_exists", lit(0))
    )
    # Most IDs are unique, so only the duplicates need to be joined back.
    duplicate_ids = materialize_for_size_estimate(
        incoming_ids.unionByName(stored_ids, allowMissingColumns=True)
        .groupBy(*dedup_keys)
        .agg(
            F.min("at").alias("first"),
            count("at").alias("delivered"),
            count("*").alias("claims"),
        )
        .filter((col("delivered") > 0) & (col("claims") > 1))
        .select(
            *dedup_keys, "first", (col("claims") > col("delivered")).alias("stored")
        )
    )
    is_duplicate = col("stored") | (struct(*ARRIVAL_ORDER) > col("first"))
    route_name = when(col("sku_exists") == 1, "accepted").when(
        col("sku_exists") == 0, "orphan"
    )
    return join_lookup(df, duplicate_ids, dedup_keys, spread="row_id").select(
        "row_id",
        route_name.otherwise("invalid").alias("route"),
        "sku_exists",
        coalesce(is_duplicate, lit(False)).alias("repeated"),
    )
