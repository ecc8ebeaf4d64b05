"""As-of (point-in-time) join: match each row to the version of its key that was effective at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from tallyhouse.operators.ordered import running_max, scan
from tallyhouse.scratch import materialize


def asof_join(
    df: DataFrame,
    versions: DataFrame,
    join_key: str,
    time_col: str,
    order_cols: Sequence[str],
    spread: str,
) -> DataFrame:
    """Add the columns of the latest version, ordered by ``order_cols``, at or before each row's ``time_col``.

    The first of ``order_cols`` is the version's timestamp, and the others are tie-breakers. Rows and
    versions are unioned into one timeline and the latest version is forward-filled, so the cost scales
    with their combined size; a range join would pair each row with every earlier version.
    """
    attribute_cols = [
        name for name in versions.columns if name not in (join_key, *order_cols[1:])
    ]
    version_struct = struct(
        *order_cols, *[name for name in attribute_cols if name not in order_cols]
    )
    # Versions have a null ``_place``, so they sort before rows with the same timestamp.
    timeline = df.withColumn("_place", xxhash64(spread)).unionByName(
        versions.select(
            join_key,
            col(order_cols[0]).alias(time_col),
            version_struct.alias("_version"),
        ),
        allowMissingColumns=True,
    )
    filled = scan(
        materialize(timeline),
        [join_key],
        [time_col, "_place"],
        _in_force=running_max(col("_version")),
    )
    return filled.filter(col("_place").isNotNull()).select(
        *df.columns, *[col("_in_force")[name].alias(name) for name in attribute_cols]
    )
