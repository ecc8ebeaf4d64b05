"""Exact order statistics for groups of any size. Spark's ``percentile`` holds a group's values in memory."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.measures import floor_div
from tallyhouse.operators.joins import join_lookup, materialize_for_size_estimate
from tallyhouse.operators.ordered import running_sum, scan
from tallyhouse.scratch import materialize


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Count rows per key and value and materialize the result. ``weight`` names an optional column of row counts."""
    return materialize(
        df.groupBy(*keys, value_col).agg(F.sum(weight or lit(1)).alias("rows"))
    )


def values_at_ranks(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **rank_fns: Callable[[Column], Column]
) -> DataFrame:
    """Return ``row_count`` and the value at each requested rank for each key of a ``histogram``.

    Ranks are 1-based in ascending order, and each is given as a function of the key's row count.
    """
    totals = materialize_for_size_estimate(
        counts.groupBy(*keys).agg(F.sum("rows").alias("row_count"))
    )
    ranked = scan(counts, keys, [value_col], last_position=running_sum(col("rows")))

    def get_value_at_rank(rank_fn: Callable[[Column], Column]) -> Column:
        return F.min(
            when(col("last_position") >= rank_fn(col("row_count")), col(value_col))
        )

    aggregates = [
        get_value_at_rank(rank_fn).alias(name) for name, rank_fn in rank_fns.items()
    ]
    return (
        join_lookup(ranked, totals, keys, spread=value_col, how="inner")
        .groupBy(*keys, "row_count")
        .agg(*aggregates)
    )


def medians(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``row_count`` and ``median`` per ``histogram`` key, averaging the two middle values for even counts."""
    middle = values_at_ranks(
        counts,
        keys,
        value_col,
        low=lambda n: floor_div(n + 1, 2),
        high=lambda n: floor_div(n, 2) + 1,
    )
    return middle.select(
        *keys, "row_count", ((col("low") + col("high")) / 2).alias("median")
    )
