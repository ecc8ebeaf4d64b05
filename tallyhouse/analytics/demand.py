"""Demand analytics: issued quantities, pick frequency and recommended stock levels.

Weekly series are collected per SKU after aggregation, so each array has at most one entry per calendar week.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tallyhouse.analytics.ledger import first_movement_date, last_movement_date
from tallyhouse.functions.measures import ceil_fraction_of, is_issue, quantity, sum_if
from tallyhouse.functions.times import (
    day_of,
    month_label,
    month_of,
    week_of,
    weeks_between,
)
from tallyhouse.operators.ordered import running_count, running_sum, scan
from tallyhouse.scratch import materialize


def weekly_demand(movements: DataFrame) -> DataFrame:
    """Return units issued per SKU and ``week`` (the Monday date), for weeks in which the SKU has a movement."""
    week = week_of(day_of("occurred_at")).alias("week")
    return movements.groupBy("sku", week).agg(
        sum_if(is_issue(), -quantity()).alias("demand")
    )


def abc_classes(
    movements: DataFrame, a_share: float = 0.80, b_share: float = 0.95
) -> DataFrame:
    """Rank SKUs by pick count and assign each an ABC class from the cumulative share of higher-ranked SKUs."""
    pick_counts = materialize(
        movements.filter(is_issue()).groupBy("sku").agg(count("*").alias("picks"))
    )
    ranked = scan(
        pick_counts.withColumn("negated", -col("picks")),
        [],
        ["negated", "sku"],
        pick_rank=running_count(),
        so_far=running_sum(col("picks")),
    ).withColumn("total", pick_counts.agg(F.sum("picks")).scalar())
    prior_picks = col("so_far") - col("picks")
    total = col("total")
    abc_class = when(prior_picks < ceil_fraction_of(total, a_share), "A").when(
        prior_picks < ceil_fraction_of(total, b_share), "B"
    )
    return ranked.select(
        "sku",
        "picks",
        "pick_rank",
        (col("so_far") / total).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def top_movers(movements: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by issued quantity per category and month, with the previous month's quantity."""
    month_window = Window.partitionBy("sku").orderBy("month")
    is_consecutive = lag("month").over(month_window) == add_months("month", -1)
    # Spark also applies the rank limit before the shuffle, which limits the rows shuffled for large categories.
    rank = row_number().over(
        Window.partitionBy("month", "category").orderBy(desc("issued_qty"), "sku")
    )
    return (
        movements.filter(is_issue())
        .groupBy("sku", month_of("occurred_at").alias("month"))
        .agg(F.sum(-quantity()).alias("issued_qty"))
        .withColumn(
            "previous_qty",
            when(is_consecutive, lag("issued_qty").over(month_window)).otherwise(0),
        )
        .join(products.select("sku", "category"), "sku")
        .withColumn("rank_no", rank)
        .filter(col("rank_no") <= top_n)
        .select(
            month_label("month").alias("month"),
            "category",
            "rank_no",
            "sku",
            "issued_qty",
            "previous_qty",
        )
    )


def recommend_min_stock(
    movements: DataFrame, products: DataFrame, service_level: float = 0.95
) -> DataFrame:
    """Recommend a minimum stock per product: the ``service_level`` quantile of its historical weekly demand."""
    # Zero-demand weeks are not in the array but would sort first, so offset the index by their count.
    zero_demand_weeks = col("week_count") - F.size("demands")
    quantile_index = (
        ceil_fraction_of(col("week_count"), service_level).cast("int")
        - zero_demand_weeks
        - 1
    )
    demand_weeks_over_min = F.size(
        F.filter("demands", lambda demand: demand > col("min_stock"))
    )
    return (
        weekly_demand(movements)
        .groupBy("sku")
        .agg(
            F.min("week").alias("first_week"),
            sort_array(collect_list(when(col("demand") > 0, col("demand")))).alias(
                "demands"
            ),
        )
        .withColumn(
            "week_count",
            weeks_between(col("first_week"), last_movement_date(movements)) + 1,
        )
        .join(products.select("sku", "min_stock"), "sku")
        .select(
            "sku",
            "week_count",
            "min_stock",
            coalesce(get("demands", quantile_index), lit(0)).alias(
                "suggested_min_stock"
            ),
            (
                demand_weeks_over_min
                + when(col("min_stock") < 0, zero_demand_weeks).otherwise(0)
            ).alias("weeks_over_min"),
        )
    )


def smoothed_demand(movements: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Estimate each SKU's weekly demand rate using Croston's method for intermittent demand.

    Demand sizes and inter-demand intervals are exponentially smoothed separately, with smoothing factor ``alpha``.
    """

    def make_state(week_no: Column, size: Column, interval: Column) -> Column:
        smoothed = [
            size.cast("double").alias("demand_size"),
            interval.cast("double").alias("demand_interval"),
        ]
        return struct(week_no.alias("week_no"), *smoothed)

    def smooth(estimate: Column, observed: Column) -> Column:
        return coalesce((1 - alpha) * estimate + alpha * observed, observed)

    def update_state(acc: Column, week: Column) -> Column:
        interval = week["week_no"] - acc["week_no"]
        size = smooth(acc["demand_size"], week["demand"])
        return make_state(
            week["week_no"], size, smooth(acc["demand_interval"], interval)
        )

    series = sort_array(collect_list(struct("week_no", "demand")))
    return (
        weekly_demand(movements.filter(is_issue()))
        .filter(col("demand") > 0)
        .withColumn("first_day", first_movement_date(movements))
        .withColumn(
            "week_no", weeks_between(week_of(col("first_day")), col("week")) + 1
        )
        .groupBy("sku")
        .agg(
            count("*").cast("int").alias("demand_weeks"),
            aggregate(
                series, make_state(lit(0), lit(None), lit(None)), update_state
            ).alias("last"),
        )
        .select("sku", "demand_weeks", "last.demand_size", "last.demand_interval")
        .withColumn("weekly_rate", col("demand_size") / col("demand_interval"))
    )
