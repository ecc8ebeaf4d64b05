"""Summary metrics on the raw movement feed, without contract validation or catalogue lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from tallyhouse.functions.cells import is_present, to_day, to_int
from tallyhouse.functions.measures import floor_div
from tallyhouse.functions.times import month_label, month_of


def stock_by_sku(feed: DataFrame) -> DataFrame:
    """Sum parseable quantities per SKU, including orphan SKUs, and sort by ascending stock."""
    return (
        _parse_feed_columns(feed)
        .filter(is_present(col("sku")))
        .groupBy("sku")
        .agg(F.sum("quantity").alias("current_stock"))
        .orderBy(asc_nulls_last("current_stock"), "sku")
    )


def movements_by_month(feed: DataFrame) -> DataFrame:
    """Count movements and sum parseable quantities per month and movement type, ordered by month."""
    return (
        _parse_feed_columns(feed)
        .filter(is_present(col("movement_type")))
        .groupBy(month_of("occurred_at").alias("month"), "movement_type")
        .agg(count("*").alias("nb"), F.sum("quantity").alias("total_qty"))
        # Referencing the count blocks predicate pushdown below the aggregation, so each timestamp is parsed once.
        .filter(when(col("month").isNotNull(), col("nb")).isNotNull())
        .withColumn("month", month_label("month"))
        .orderBy("month", "movement_type")
    )


def orphan_share(feed: DataFrame, prefix: str = "SKU-9") -> DataFrame:
    """Return the count and percentage (to one decimal place) of feed rows in the SKU range outside the catalogue."""
    total_count = count("*")
    orphan_count = count_if(col("sku").startswith(prefix))
    percent_tenths = floor_div(
        2000 * orphan_count + total_count, 2 * greatest(total_count, lit(1))
    )
    return feed.agg(
        total_count.alias("total_records"),
        orphan_count.alias("orphan_records"),
        (percent_tenths / 10).alias("orphan_percent"),
    )


def _parse_feed_columns(feed: DataFrame) -> DataFrame:
    """Parse the quantity and date columns only if they are strings, so typed tables are also supported."""
    parsers = {"quantity": to_int, "occurred_at": to_day}
    string_columns = [
        name for name, dtype in feed.dtypes if dtype == "string" and name in parsers
    ]
    return feed.withColumns({name: parsers[name](col(name)) for name in string_columns})
