"""Column profiling for raw feeds."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, struct, when

from tallyhouse.functions.cells import present
from tallyhouse.functions.measures import sum_if
from tallyhouse.schemas import ARRIVAL_ORDER

PROFILE_KEY = ["feed", "column_name"]


def value_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ``rows`` per feed, column and ``value``.

    Missing values are counted as null. The null entry is included even with a zero count, so every column appears.
    """
    unpivoted = []
    for feed, df in feeds.items():
        columns = [name for name in df.columns if name not in ARRIVAL_ORDER]
        blank_row = df.sparkSession.range(0, 1, numPartitions=1).select(
            *[lit("").alias(name) for name in columns]
        )
        unpivoted += [
            _unpivot_columns(feed, df.select(columns), weight=1),
            _unpivot_columns(feed, blank_row, weight=0),
        ]
    return (
        reduce(DataFrame.union, unpivoted)
        .groupBy(*PROFILE_KEY, "value")
        .agg(F.sum("rows").alias("rows"))
    )


def feed_column_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's missing count, exact distinct count, min and max length, and mode in a single scan."""
    has_value = col("value").isNotNull()
    most_frequent = F.min(
        when(has_value, struct((-col("rows")).alias("negated"), "value"))
    )
    return (
        value_counts(feeds)
        .groupBy(*PROFILE_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            sum_if(~has_value, col("rows")).alias("missing_count"),
            count("value").alias("distinct_count"),
            F.min(length("value")).alias("min_length"),
            F.max(length("value")).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["negated"], lit(0)).alias("top_count"),
        )
    )


def _unpivot_columns(feed: str, df: DataFrame, weight: int) -> DataFrame:
    unpivoted = df.unpivot([], df.columns, "column_name", "value")
    return unpivoted.withColumns(
        {"feed": lit(feed), "value": present(col("value")), "rows": lit(weight)}
    )
