"""Approximate aggregations using mergeable sketches, for when an exact result would shuffle every row."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from tallyhouse.functions.cells import is_present, present
from tallyhouse.functions.measures import quantity
from tallyhouse.operators.bloom import BloomFilter
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import Running, scan
from tallyhouse.operators.routing import flag_known_skus
from tallyhouse.scratch import materialize

# 2^14 registers give a standard error of about 0.8%.
HLL_PRECISION = 14
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 2_000
# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def approx_distinct_counts(feed: DataFrame) -> DataFrame:
    """Estimate distinct IDs and SKUs per delivery, and cumulative distinct IDs. Resends add rows but no new IDs."""

    def build_sketch(name: str) -> Column:
        return hll_sketch_agg(present(col(name)), HLL_PRECISION)

    per_delivery = materialize(
        feed.groupBy("batch_id").agg(
            count("*").alias("row_count"),
            build_sketch("movement_id").alias("ids"),
            hll_sketch_estimate(build_sketch("sku")).alias("distinct_skus"),
        )
    )
    running_union = Running(
        col("ids"), hll_union_agg, lambda acc, x: coalesce(hll_union(acc, x), x)
    )
    return scan(per_delivery, [], ["batch_id"], to_date=running_union).select(
        "batch_id",
        "row_count",
        hll_sketch_estimate("ids").alias("distinct_ids"),
        "distinct_skus",
        hll_sketch_estimate("to_date").alias("ids_to_date"),
    )


def approx_quantity_quantiles(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of absolute movement quantity per category, unit and movement type."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        F.abs(quantity()), list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        join_dimension(
            movements,
            products.select("sku", "category", "unit"),
            "sku",
            "movement_id",
            "inner",
        )
        .groupBy("category", "unit", "movement_type")
        .agg(count("*").alias("movement_count"), quantiles.alias("sizes"))
        .withColumns(
            {name: col("sizes")[index] for index, name in enumerate(percentiles)}
        )
        .drop("sizes")
    )


def approx_hot_skus(
    feed: DataFrame, products: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: every SKU with at least ``min_share`` of the feed's rows, and none below half that share.

    A frequent-items sketch with k entries has an error of at most 3.5 / k of the row count. It is sized for an
    error of ``min_share / 4``, and the filter threshold is midway between the two bounds.
    """
    sketch_size = ceil(4 * 3.5 / min_share)
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("sku"), lit(sketch_size)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(sketch_size)
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(ceil(2 / min_share))
    )
    hot_skus = (
        feed.filter(is_present(col("sku")))
        .groupBy((spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .agg(partial_sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy(lit("all").alias("merge_group"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("rows"))
        .select("rows", inline(top_k))
        .filter(col("count") >= 0.75 * min_share * col("rows"))
        .select(col("item").alias("sku"), col("count").alias("estimated_rows"))
    )
    flagged = flag_known_skus(hot_skus, products, spread="sku")
    return flagged.select(
        *hot_skus.columns, (col("sku_exists") == 1).alias("sku_known")
    )


def approx_seen_ids(feed: DataFrame, ledger_filter: BloomFilter) -> DataFrame:
    """Check delivered IDs against a Bloom filter of ledger IDs. Only flagged IDs need an exact lookup."""
    id_counts = (
        feed.filter(is_present(col("movement_id")))
        .groupBy("movement_id")
        .agg(count("*").alias("inbox_rows"))
    )
    return ledger_filter.flag(id_counts, "movement_id", "maybe_stored")
