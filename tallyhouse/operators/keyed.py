"""Deduplicate rows by key.

These use aggregations rather than windows: each task partially aggregates before the shuffle, so even a
heavily skewed key shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
)

from tallyhouse.operators.joins import prune_stored_keys


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order_by`` (nulls first), plus ``aggregates`` over all its rows."""
    return _one_per_key(min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order_by`` (nulls first), plus ``aggregates`` over all its rows."""
    return _one_per_key(max_by, df, keys, order_by, aggregates)


def first_per_new_key(
    df: DataFrame, stored_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each key that is not in ``stored_df``, for an insert-if-absent write.

    If ``stored_df`` can contain many rows per key, pass its distinct keys.
    """
    return first_per_key(df, [key], order_by).join(
        prune_stored_keys(stored_df, df, key), key, "left_anti"
    )


def with_surrogate_keys(
    df: DataFrame, order_by: Sequence[str], stored_df: DataFrame, key: str
) -> DataFrame:
    """Set ``key`` to surrogate keys that start above the maximum in ``stored_df`` and increase with ``order_by``.

    Keys have gaps, which avoids numbering all rows in a single task. Materialize the result before relying on them.
    """
    max_key = stored_df.agg(coalesce(F.max(key), lit(0))).scalar()
    return df.orderBy(*order_by).withColumn(
        key, max_key + 1 + monotonically_increasing_id()
    )


def _one_per_key(
    selector: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    selected_row = selector(struct(*value_cols), struct(*order_by)).alias("_row")
    deduplicated = df.groupBy(*keys).agg(
        selected_row, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return deduplicated.select(*keys, "_row.*", *aggregates)
