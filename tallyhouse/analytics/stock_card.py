"""Reports over each product's ordered movement history. High-volume SKUs are split across tasks to limit skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.analytics.ledger import LEDGER_ORDER
from tallyhouse.functions.measures import quantity, stock_status
from tallyhouse.functions.times import day_of
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import (
    KeyedOrder,
    running_count,
    running_sum_min,
    running_max,
    running_sum,
    scan,
)
from tallyhouse.scratch import materialize


def running_stock(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Return the running balance and stock status after each movement. The status is null for uncatalogued SKUs."""
    balances = scan(
        movements,
        ["sku"],
        LEDGER_ORDER,
        sequence_no=running_count(),
        stock_after=running_sum(quantity()),
    )
    status = stock_status(col("stock_after"), col("min_stock"))
    return join_dimension(
        balances, products.select("sku", "min_stock"), "sku", spread="movement_id"
    ).select(
        "movement_id", "sku", "sequence_no", "stock_after", status.alias("stock_status")
    )


def stockout_episodes(movements: DataFrame) -> DataFrame:
    """Return the start, end and lowest balance of each run of consecutive movements leaving a SKU at or below zero."""
    ordering = KeyedOrder(movements, ["sku"], LEDGER_ORDER)
    balances = ordering.scan(movements, before=running_sum(quantity()).before_row())
    balance = coalesce("before", lit(0)) + quantity()
    is_stockout = balance <= 0
    was_stockout = coalesce(col("before") <= 0, lit(False))
    # Include the movement that ends an episode, since it provides the end timestamp.
    episodes_started = ordering.within_slice(
        running_sum((is_stockout & ~was_stockout).cast("int"))
    )
    segments = materialize(
        balances.filter(is_stockout | was_stockout)
        .withColumn("begun", episodes_started)
        .groupBy("sku", col("_slice").alias("slice"), "begun")
        .agg(
            F.min("occurred_at").alias("started_at"),
            F.min(when(~is_stockout, col("occurred_at"))).alias("ended_at"),
            count_if(is_stockout).alias("movement_count"),
            F.min(balance).alias("lowest_stock"),
        )
    )
    # A segment with begun == 0 continues the last episode from the preceding slices.
    numbered = scan(
        segments,
        ["sku"],
        ["slice", "begun"],
        episode_no=running_sum((col("begun") > 0).cast("int")),
    )
    return numbered.groupBy("sku", "episode_no").agg(
        F.min("started_at").alias("started_at"),
        F.min("ended_at").alias("ended_at"),
        F.sum("movement_count").alias("movement_count"),
        F.min("lowest_stock").alias("lowest_stock"),
    )


def floored_stock(movements: DataFrame) -> DataFrame:
    """Return each SKU's physical stock, floored at zero after every movement, and the outflow not covered by stock.

    No iteration is needed: a shortfall occurs exactly when the book balance reaches a new negative minimum,
    and the total shortfall is the magnitude of the lowest such balance.
    """
    measures = {
        "balance": running_sum(quantity()),
        "earlier_low": running_sum_min("balance").before_row(),
    }
    balances = scan(movements, ["sku"], LEDGER_ORDER, **measures)
    is_shortfall = col("balance") < least("earlier_low", lit(0))
    uncovered_qty = -least(F.min("balance"), lit(0))
    return balances.groupBy("sku").agg(
        F.sum("quantity").alias("book_stock"),
        (F.sum("quantity") + uncovered_qty).alias("shelf_stock"),
        uncovered_qty.alias("uncovered_qty"),
        count_if(is_shortfall).alias("uncovered_movements"),
        F.min(when(is_shortfall, col("occurred_at"))).alias("first_uncovered_at"),
    )


def fifo_allocation(movements: DataFrame) -> DataFrame:
    """Return the units allocated from each inflow to each outflow in FIFO order.

    Cumulative sums per SKU and direction map each movement to an interval of units. Each interval start
    opens a new overlap between the most recently started inflow and outflow intervals.
    This produces at most one row per movement and avoids joining inflows to outflows.
    """
    flows = movements.filter(col("quantity") != 0).withColumn(
        "inward", col("quantity") > 0
    )
    abs_qty = F.abs(quantity())
    intervals = materialize(
        scan(flows, ["sku", "inward"], LEDGER_ORDER, end=running_sum(abs_qty)).select(
            "sku",
            "inward",
            (col("end") - abs_qty).alias("start"),
            struct("end", "movement_id", day_of("occurred_at").alias("day")).alias(
                "span"
            ),
        )
    )
    overlaps = scan(
        intervals,
        ["sku"],
        ["start", "inward"],
        source=running_max(when(col("inward"), col("span"))),
        use=running_max(when(~col("inward"), col("span"))),
    )
    return overlaps.filter(
        (col("source.end") > col("start")) & (col("use.end") > col("start"))
    ).select(
        col("use.movement_id").alias("out_id"),
        col("source.movement_id").alias("in_id"),
        "sku",
        (least("source.end", "use.end") - col("start")).alias("units"),
        datediff("use.day", "source.day").alias("held_days"),
    )
