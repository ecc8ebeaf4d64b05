"""Daily and monthly stock reports.

The ledger is pre-aggregated by SKU and period, so each window partition has at most one row per calendar
period, regardless of the SKU's movement count.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    month,
    sequence,
    trunc,
    when,
    year,
)

from tallyhouse.analytics.ledger import last_movement_date
from tallyhouse.functions.measures import is_issue, quantity, sum_if
from tallyhouse.functions.times import day_of, month_label, month_of

# Aging buckets for stock on hand, in days. Both bounds are inclusive.
AGE_BANDS = {
    "units_0_30": (0, 30),
    "units_31_90": (31, 90),
    "units_91_180": (91, 180),
    "units_over_180": (181, None),
}


def daily_stock(movements: DataFrame) -> DataFrame:
    """Return each SKU's daily net change and closing stock, from its first movement to the last ledger date."""
    day_window = Window.partitionBy("sku").orderBy("day")
    fill_end_date = coalesce(date_sub(lead("day").over(day_window), 1), "today")
    return (
        movements.groupBy("sku", day_of("occurred_at").alias("day"))
        .agg(F.sum("quantity").alias("net"))
        .withColumn("today", last_movement_date(movements))
        .withColumns(
            {
                "closing_stock": F.sum("net").over(day_window),
                "quiet_days": datediff(fill_end_date, "day"),
            }
        )
        .withColumn("offset", explode(sequence(lit(0), "quiet_days")))
        .select(
            "sku",
            date_add("day", "offset").alias("stock_date"),
            when(col("offset") == 0, col("net")).otherwise(0).alias("net_qty"),
            "closing_stock",
        )
    )


def monthly_rollforward(movements: DataFrame) -> DataFrame:
    """Return monthly opening stock, receipts, issues, adjustments and closing stock for each SKU with movements."""
    is_adjustment = ~col("movement_type").isin("IN", "OUT")
    conditions = {
        "in_qty": col("movement_type") == "IN",
        "out_qty": is_issue(),
        "gain_qty": is_adjustment & (quantity() > 0),
        "loss_qty": is_adjustment & (quantity() < 0),
    }
    month_window = Window.partitionBy("sku").orderBy("month")
    fill_end_date = coalesce(add_months(lead("month").over(month_window), -1), "today")

    def zero_if_gap_filled(name: str) -> Column:
        return when(col("offset") == 0, col(name)).otherwise(0)

    return (
        movements.groupBy("sku", month_of("occurred_at").alias("month"))
        .agg(
            F.sum("quantity").alias("net"),
            *[
                sum_if(cond, quantity()).alias(name)
                for name, cond in conditions.items()
            ],
        )
        .withColumn("today", last_movement_date(movements))
        .withColumns(
            {"closing_stock": F.sum("net").over(month_window), "until": fill_end_date}
        )
        .withColumn(
            "offset", explode(sequence(lit(0), _months_between("month", "until")))
        )
        .withColumn("month", add_months("month", "offset"))
        .select(
            "sku",
            month_label("month").alias("month"),
            (col("closing_stock") - zero_if_gap_filled("net")).alias("opening_stock"),
            *[zero_if_gap_filled(name).alias(name) for name in conditions],
            "closing_stock",
        )
    )


def month_end_restatement(
    movements: DataFrame, grace_period: timedelta = timedelta(days=1)
) -> DataFrame:
    """Return month-end balances restated by late-arriving movements. A month closes ``grace_period`` after it ends.

    A movement is late for every month from its event month through the last month closed at its load time.
    """
    last_closed = add_months(
        trunc((col("inserted_at") - lit(grace_period)).cast("date"), "month"), -1
    )
    late_months = coalesce(_months_between("month", "last_closed") + 1, lit(0))
    is_late = col("offset") < late_months
    restated_stock = F.sum("net").over(Window.partitionBy("sku").orderBy("month"))
    return (
        movements.groupBy(
            "sku",
            month_of("occurred_at").alias("month"),
            last_closed.alias("last_closed"),
        )
        .agg(count("*").alias("rows"), F.sum("quantity").alias("net"))
        .withColumn(
            "offset", explode(sequence(lit(0), greatest(late_months - 1, lit(0))))
        )
        .groupBy("sku", add_months("month", "offset").alias("month"))
        .agg(
            sum_if(col("offset") == 0, col("net")).alias("net"),
            sum_if(is_late, col("rows")).alias("late_rows"),
            sum_if(is_late, col("net")).alias("late_qty"),
        )
        .withColumn("restated_stock", restated_stock)
        .filter(col("late_rows") > 0)
        .select(
            "sku",
            month_label("month").alias("month"),
            "late_rows",
            (col("restated_stock") - col("late_qty")).alias("reported_stock"),
            "restated_stock",
        )
    )


def inventory_turnover(movements: DataFrame) -> DataFrame:
    """Return average end-of-day stock, turnover and days of cover for each SKU since its first movement.

    Each movement contributes to every later day's stock, so weighting by days held avoids generating daily rows.
    """
    days_held = datediff("today", day_of("occurred_at")) + 1
    average_stock = col("average_stock")
    issued_qty = col("issued_qty")
    days_of_cover = (
        greatest("stock", lit(0)).cast("double") * col("day_count") / issued_qty
    )
    return (
        movements.withColumn("today", last_movement_date(movements))
        .groupBy("sku")
        .agg(
            F.max(days_held).alias("day_count"),
            F.sum((quantity() * days_held).cast("decimal(28,0)"))
            .cast("double")
            .alias("unit_days"),
            sum_if(is_issue(), -quantity()).alias("issued_qty"),
            F.sum("quantity").alias("stock"),
        )
        .withColumn("average_stock", col("unit_days") / col("day_count"))
        .select(
            "sku",
            "day_count",
            average_stock,
            issued_qty,
            when(average_stock > 0, issued_qty / average_stock).alias("turnover"),
            when(issued_qty > 0, days_of_cover).alias("days_of_cover"),
        )
    )


def stock_aging(movements: DataFrame) -> DataFrame:
    """Bucket stock on hand by age. Assumes FIFO, so the remaining units come from the most recent inflows."""
    sku_window = Window.partitionBy("sku")
    newer_inflow = F.sum("inflow").over(sku_window.orderBy(desc("day"))) - col("inflow")
    age, units = col("age"), col("units")
    band_totals = [
        sum_if(age >= low if high is None else age.between(low, high), units).alias(
            name
        )
        for name, (low, high) in AGE_BANDS.items()
    ]
    return (
        movements.groupBy("sku", day_of("occurred_at").alias("day"))
        .agg(
            F.sum("quantity").alias("net"),
            sum_if(quantity() > 0, quantity()).alias("inflow"),
        )
        .withColumn(
            "units", least("inflow", F.sum("net").over(sku_window) - newer_inflow)
        )
        .filter(units > 0)
        .withColumn("age", datediff(last_movement_date(movements), "day"))
        .groupBy("sku")
        .agg(
            F.sum(units).alias("stock"),
            *band_totals,
            (
                F.sum(units.cast("decimal(20,0)") * age).cast("double") / F.sum(units)
            ).alias("mean_age_days"),
        )
    )


def _months_between(start: str, end: str) -> Column:
    return 12 * (year(end) - year(start)) + month(end) - month(start)
