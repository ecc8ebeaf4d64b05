"""Skew-resistant lookup joins.

A table is broadcast only if its estimated size is within the session's
``spark.sql.autoBroadcastJoinThreshold``; otherwise the join is salted. The salt is a hash of ``spread``,
a column that varies within a join key, so a retried task sends each row to the same partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence, xxhash64

from tallyhouse.scratch import materialize
from tallyhouse.session import shuffle_partitions

# Adaptive query execution splits a salt bucket further if it is still too large for one task.
DIMENSION_SALT_BUCKETS = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the broadcast threshold. Does not trigger a job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get a reliable size estimate, unless it already fits the broadcast threshold."""
    return df if fits_broadcast(df) else materialize(df)


def prune_stored_keys(stored_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the key column of ``stored_df``, pruned to the batch's keys if only those are small enough to broadcast.

    A left anti or left outer join cannot broadcast its left side, so checking an hourly batch of movements
    would otherwise shuffle every ID in the ledger. With pruning, the ledger is only scanned.
    """
    stored_keys = stored_df.select(key)
    batch_keys = batch_df.select(key)
    if fits_broadcast(stored_keys) or not fits_broadcast(batch_keys):
        return stored_keys
    return stored_keys.join(broadcast(batch_keys.distinct()), key, "left_semi")


def join_dimension(
    df: DataFrame, dim_df: DataFrame, key: str, spread: str, how: str = "left"
) -> DataFrame:
    """Join a batch or streaming DataFrame to a much smaller dimension table."""
    if fits_broadcast(dim_df):
        return df.join(broadcast(dim_df), key, how)
    salted = df.withColumn("_salt", pmod(F.hash(spread), lit(DIMENSION_SALT_BUCKETS)))
    replicated = dim_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(DIMENSION_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per key and may be as large as ``df``.

    Each lookup row is replicated only for the salt values that occur with its key, so rare keys need one copy.
    The key columns of ``df`` are read twice.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    salt_buckets = 4 * shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", pmod(xxhash64(spread), lit(salt_buckets)))
    replicated = salted.select(*keys, "_salt").distinct().join(lookup_df, keys)
    # Without this, the planner may leave the lookup partitioned by key alone and shuffle ``df`` to match.
    replicated = replicated.repartition(*keys, "_salt")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
