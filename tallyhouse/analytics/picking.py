"""Pick affinity analysis: find products that are picked for the same orders and should be stored together."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, lit, regexp_extract

from tallyhouse.functions.measures import ceil_fraction_of, is_issue
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import join_lookup, materialize_for_size_estimate
from tallyhouse.operators.pairs import frequent_pairs
from tallyhouse.scratch import materialize

ORDER_PATTERN = "ORD-[0-9]+"


def co_picked_skus(movements: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return SKU pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    lines = _order_lines(movements)
    total_orders = lines.agg(count_distinct("group")).scalar()
    lift = (
        col("shared_orders").cast("double")
        * total_orders
        / (col("orders_a").cast("double") * col("orders_b"))
    )
    return _with_order_counts(
        frequent_pairs(lines, min_orders), _count_orders_per_sku(lines)
    ).withColumn("lift", lift)


def pick_zones(
    movements: DataFrame, min_orders: int = 3, min_jaccard: float = 0.1
) -> DataFrame:
    """Group SKUs into zones using connected components, labelling each zone with its lowest SKU.

    Two SKUs share an edge if they have at least ``min_orders`` common orders and Jaccard similarity >= ``min_jaccard``.
    """
    lines = _order_lines(movements)
    order_counts = _count_orders_per_sku(lines)
    union_size = col("orders_a") + col("orders_b") - col("shared_orders")
    pairs = _with_order_counts(
        frequent_pairs(lines, min_orders, min_jaccard), order_counts
    )
    edges = pairs.filter(
        col("shared_orders") >= ceil_fraction_of(union_size, min_jaccard)
    )
    zones = connected_components(
        edges.select(col("sku_a").alias("a"), col("sku_b").alias("b"))
    )
    return order_counts.join(zones, col("sku") == col("node"), "left").select(
        "sku",
        coalesce("component", "sku").alias("zone_sku"),
        coalesce("size", lit(1)).alias("zone_size"),
    )


def _order_lines(movements: DataFrame) -> DataFrame:
    """Return distinct order (``group``) and SKU (``item``) pairs, using the first order ID in each issue's reason."""
    order_id = regexp_extract("reason", ORDER_PATTERN, 0).alias("group")
    issues = movements.filter(is_issue() & col("reason").rlike(ORDER_PATTERN))
    return materialize(issues.select(order_id, col("sku").alias("item")).distinct())


def _count_orders_per_sku(lines: DataFrame) -> DataFrame:
    return materialize_for_size_estimate(
        lines.groupBy(col("item").alias("sku")).count()
    )


def _with_order_counts(pairs: DataFrame, order_counts: DataFrame) -> DataFrame:
    pairs = pairs.toDF("sku_a", "sku_b", "shared_orders")
    for side, other in ("ab", "ba"):
        side_counts = order_counts.toDF(f"sku_{side}", f"orders_{side}")
        pairs = join_lookup(
            pairs, side_counts, [f"sku_{side}"], spread=f"sku_{other}", how="inner"
        )
    return pairs.select("sku_a", "sku_b", "shared_orders", "orders_a", "orders_b")
