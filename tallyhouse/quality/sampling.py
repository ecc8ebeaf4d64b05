"""Reproducible stratified sampling of the ledger for audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright

from tallyhouse.functions.draws import draw
from tallyhouse.functions.measures import floor_div
from tallyhouse.functions.times import month_label, month_of
from tallyhouse.operators.joins import join_lookup, materialize_for_size_estimate

# Each stratum is split into 2^12 range buckets by random sort key.
BUCKET_BITS = 12


def audit_sample(movements: DataFrame, one_in: int = 100, seed: int = 42) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of the n movements of each month and type.

    Each row gets a random sort key, and the rows with the lowest keys are selected. Per-bucket counts identify
    the buckets that contain sampled rows, so only those are shuffled, and each is ranked independently.
    """
    stratum_cols = ["month", "movement_type"]
    random_key = draw(seed, "audit", col("movement_id"))
    bucketed = movements.withColumns(
        {
            "month": month_of("occurred_at"),
            "lot": random_key,
            "bucket": shiftright(random_key, 64 - BUCKET_BITS),
        }
    )
    stratum_window = Window.partitionBy(*stratum_cols)
    sample_size = floor_div(col("stratum_rows") + (one_in - 1), one_in)
    selected_buckets = materialize_for_size_estimate(
        bucketed.groupBy(*stratum_cols, "bucket")
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn(
            "drawn_before",
            F.sum("count").over(stratum_window.orderBy("bucket")) - col("count"),
        )
        .filter(col("drawn_before") < sample_size)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*stratum_cols, "bucket").orderBy("lot", "movement_id")
    )
    return (
        join_lookup(
            bucketed,
            selected_buckets,
            [*stratum_cols, "bucket"],
            spread="movement_id",
            how="inner",
        )
        .withColumn("draw_no", col("drawn_before") + rank_in_bucket)
        .filter(col("draw_no") <= sample_size)
        .withColumn("month", month_label("month"))
        .select(
            *stratum_cols, "draw_no", "stratum_rows", "movement_id", "sku", "quantity"
        )
    )
