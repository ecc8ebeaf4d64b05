"""Cluster products by demand volume, frequency and recency, so each segment can be planned separately."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, count, datediff, lit, log

from tallyhouse.analytics.ledger import last_movement_date
from tallyhouse.functions.measures import is_issue, quantity, sum_if
from tallyhouse.functions.times import day_of, week_of
from tallyhouse.scratch import materialize

RECENT_DAYS = 91


def demand_profiles(movements: DataFrame) -> DataFrame:
    """Compute each issued SKU's total units, number of active weeks and share of units issued recently."""
    movement_date = day_of("occurred_at")
    is_recent = datediff("today", movement_date) < RECENT_DAYS
    return (
        movements.filter(is_issue() & (col("quantity") < 0))
        .withColumn("today", last_movement_date(movements))
        .groupBy("sku", week_of(movement_date).alias("week"))
        .agg(
            F.sum(-quantity()).alias("issued"),
            sum_if(is_recent, -quantity()).alias("recent"),
        )
        .groupBy("sku")
        .agg(
            F.sum("issued").alias("issued_qty"),
            count("*").cast("int").alias("active_weeks"),
            (F.sum("recent") / F.sum("issued")).alias("recent_share"),
        )
    )


def sku_segments(
    movements: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Add a ``segment`` to ``demand_profiles`` by k-means on standardized features. Segment 0 has the lowest volume."""
    profiles = materialize(demand_profiles(movements))
    # K-means needs at least two distinct points.
    if num_segments == 1 or len(profiles.drop("sku").distinct().take(2)) < 2:
        return profiles.withColumn("segment", lit(0))

    features = array_to_vector(
        array(log("issued_qty"), col("active_weeks").cast("double"), "recent_share")
    )
    unscaled = profiles.withColumn("figures", features)
    scaled = (
        StandardScaler(inputCol="figures", outputCol="features", withMean=True)
        .fit(unscaled)
        .transform(unscaled)
    )
    model = KMeans(k=num_segments, seed=seed, tol=0.01).fit(scaled)

    centroids = model.clusterCenters()
    clusters_by_volume = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][0]
    )
    segment = array_position(lit(clusters_by_volume), col("prediction")).cast("int") - 1
    return model.transform(scaled).select(*profiles.columns, segment.alias("segment"))
