"""Movement audits: ID conflicts, duplicate postings, quantity outliers and correction chains."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    instr,
    lit,
    struct,
    substr,
    when,
)

from tallyhouse.analytics.ledger import LEDGER_ORDER
from tallyhouse.functions.measures import quantity
from tallyhouse.functions.times import micros_between
from tallyhouse.operators.graph import find_roots
from tallyhouse.operators.joins import join_lookup, materialize_for_size_estimate
from tallyhouse.operators.ordered import running_max, scan
from tallyhouse.operators.quantiles import histogram, medians
from tallyhouse.scratch import materialize

# In ``reason``, everything after the first occurrence of this marker is the ID of the corrected movement.
CORRECTION_MARK = "REF:"


def movement_id_conflicts(movements: DataFrame, incoming: DataFrame) -> DataFrame:
    """Find movement IDs with conflicting values across the ledger and the valid, typed incoming rows.

    Insert-if-absent loading would silently keep just one version.
    """
    compare_cols = ["movement_id", "sku", "movement_type", "quantity", "occurred_at"]
    combined = movements.select(*compare_cols, lit(True).alias("stored")).union(
        incoming.select(*compare_cols, lit(False))
    )
    return (
        combined.groupBy(*compare_cols)
        .agg(
            count_if(~col("stored")).alias("inbox_rows"),
            bool_or("stored").alias("stored"),
        )
        .groupBy("movement_id")
        .agg(
            count("*").alias("contents"),
            F.sum("inbox_rows").alias("inbox_rows"),
            bool_or("stored").alias("in_ledger"),
            F.min("quantity").alias("min_quantity"),
            F.max("quantity").alias("max_quantity"),
        )
        .filter(col("contents") > 1)
    )


def double_postings(
    movements: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find likely duplicates: movements at most ``max_gap`` after one with the same SKU, type, quantity and reason."""
    match_cols = ["sku", "movement_type", "quantity", "reason"]
    previous = running_max(struct(*LEDGER_ORDER)).before_row()
    return (
        scan(movements, match_cols, LEDGER_ORDER, previous=previous)
        .filter(col("occurred_at") - col("previous.occurred_at") <= lit(max_gap))
        .select(
            "movement_id",
            col("previous.movement_id").alias("previous_id"),
            "sku",
            "quantity",
            micros_between(col("previous.occurred_at"), col("occurred_at")).alias(
                "gap_microseconds"
            ),
        )
    )


def movement_anomalies(
    movements: DataFrame, max_score: float = 10, min_movements: int = 10
) -> DataFrame:
    """Find movements whose absolute quantity is over ``max_score`` median absolute deviations (MAD) from the median.

    The median and MAD are exact and computed per SKU and type. The MAD is clamped to a minimum of 1.
    """
    group_cols = ["sku", "movement_type"]
    with_size = movements.withColumn("size", F.abs(quantity()))
    size_histogram = histogram(with_size, group_cols, "size")
    median_sizes = materialize(
        medians(size_histogram, group_cols, "size")
        .filter(col("row_count") >= min_movements)
        .select(*group_cols, col("median").alias("median_size"))
    )
    deviation = col("size") - col("median_size")
    mad_keys = [*group_cols, "median_size"]
    abs_deviations = join_lookup(
        size_histogram, median_sizes, group_cols, spread="size", how="inner"
    ).withColumn("distance", F.abs(deviation))
    mad_stats = materialize_for_size_estimate(
        medians(
            histogram(abs_deviations, mad_keys, "distance", weight="rows"),
            mad_keys,
            "distance",
        )
    )
    return (
        join_lookup(with_size, mad_stats, group_cols, spread="movement_id", how="inner")
        .withColumn("score", deviation / greatest("median", lit(1.0)))
        .filter(F.abs("score") > max_score)
        .select("movement_id", *group_cols, "quantity", "median_size", "score")
    )


def correction_chains(movements: DataFrame) -> DataFrame:
    """Trace each correction back to its root movement and compute the net quantity of its chain.

    A chain is ``dangling`` if its root references an unknown ID. Corrections that lead into a cycle get nulls.
    """
    parent_id = substr(
        "reason", instr("reason", CORRECTION_MARK) + len(CORRECTION_MARK)
    )
    is_correction = coalesce(col("reason").contains(CORRECTION_MARK), lit(False))
    corrections = materialize(
        movements.filter(is_correction).select(
            col("movement_id").alias("node"), "quantity", parent_id.alias("parent")
        )
    )
    # This is the only join against the full ledger; later steps are bounded by the number of corrections.
    parents = materialize(
        movements.select(
            col("movement_id").alias("parent"),
            when(is_correction, 0).otherwise(col("quantity")).alias("original_qty"),
            is_correction.alias("is_correction"),
        ).join(corrections.select("parent").distinct(), "parent", "left_semi")
    )
    edges = materialize_for_size_estimate(
        join_lookup(
            corrections.drop("quantity"),
            parents.select("parent"),
            ["parent"],
            "node",
            "left_semi",
        )
    )

    is_root = col("linked").isNull()
    with_root = materialize(
        corrections.join(
            find_roots(edges).withColumn("linked", lit(True)), "node", "left"
        ).select(
            col("node").alias("movement_id"),
            "quantity",
            when(is_root, col("node")).otherwise(col("root")).alias("root_id"),
            when(is_root, 0).otherwise(col("depth")).cast("int").alias("depth"),
        )
    )
    chains = materialize_for_size_estimate(
        with_root.filter(col("root_id").isNotNull())
        .groupBy("root_id")
        .agg(F.sum("quantity").alias("corrected_qty"))
        .join(parents.withColumnRenamed("parent", "root_id"), "root_id", "left")
        .select(
            "root_id",
            coalesce("is_correction", lit(True)).alias("dangling"),
            (col("corrected_qty") + coalesce("original_qty", lit(0))).alias(
                "net_quantity"
            ),
        )
    )
    return join_lookup(with_root, chains, ["root_id"], spread="movement_id").select(
        "movement_id", "root_id", "depth", "dangling", "net_quantity"
    )
