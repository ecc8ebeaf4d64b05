"""Predict stockout risk for products that are currently in stock."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    sequence,
    when,
)

from tallyhouse.analytics.ledger import last_movement_date
from tallyhouse.functions.measures import quantity, sum_if
from tallyhouse.functions.times import day_of
from tallyhouse.scratch import materialize

RECENT_DAYS = 91


def stockout_risk(
    movements: DataFrame, products: DataFrame, days: int = 28, hold_out: bool = True
) -> DataFrame:
    """Estimate the probability that an in-stock product closes at or below zero on any of the next ``days`` days.

    Trains a logistic regression on all earlier periods of that length. With ``hold_out``, it scores the
    ledger's last period, which is excluded from training and whose outcome is returned as ``ran_out``.
    Otherwise it scores the period after the ledger ends, and ``ran_out`` is null.
    """
    in_stock = _build_examples(movements, days, hold_out).filter(
        col("opening_stock") > 0
    )
    examples = materialize(in_stock.join(products.select("sku", "min_stock"), "sku"))
    examples = examples.withColumn("features", _build_features(days))
    train_df = examples.filter(col("period") > 0).withColumn(
        "label", col("ran_out").cast("double")
    )
    scoring_df = examples.filter(col("period") == 0)

    num_examples, num_stockouts = train_df.agg(count("*"), count_if("ran_out")).first()
    if 0 < num_stockouts < num_examples:
        scoring_df = (
            LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4)
            .fit(train_df)
            .transform(scoring_df)
        )
        risk = F.round(vector_to_array(col("probability"))[1], 6)
    else:
        risk = lit((num_stockouts + 1) / (num_examples + 2))
    outcome = when(lit(hold_out), col("ran_out"))
    return scoring_df.select(
        "sku", "opening_stock", outcome.alias("ran_out"), risk.alias("risk")
    )


def _build_examples(movements: DataFrame, days: int, hold_out: bool) -> DataFrame:
    """Build one example per SKU and ``period`` (0 is the scoring period), with its prior history and outcome."""
    periods_back = col("period") + int(hold_out)
    age = col("age")
    is_before_period = age > 0
    is_recent = age.between(1, RECENT_DAYS)
    return (
        movements.groupBy("sku", day_of("occurred_at").alias("day"))
        .agg(
            F.sum("quantity").alias("net"),
            sum_if(quantity() < 0, -quantity()).alias("outflow"),
        )
        .withColumn(
            "closing", F.sum("net").over(Window.partitionBy("sku").orderBy("day"))
        )
        .withColumn("today", last_movement_date(movements))
        .withColumn(
            "periods",
            floor(
                datediff("today", F.min("day").over(Window.partitionBy("sku"))) / days
            ),
        )
        .withColumn("period", explode(sequence(lit(0), "periods")))
        .withColumn("age", datediff("today", "day") + 1 - days * periods_back)
        .groupBy("sku", "period")
        .agg(
            sum_if(is_before_period, col("net")).alias("opening_stock"),
            sum_if(is_before_period, col("outflow")).alias("all_outflow"),
            sum_if(is_recent, col("outflow")).alias("recent_outflow"),
            sum_if(age.between(1, days), col("outflow")).alias("last_outflow"),
            F.max(age).alias("days_known"),
            F.min(when(is_before_period & (col("net") > 0), age)).alias(
                "days_since_refill"
            ),
            count_if(is_recent & (col("closing") <= 0)).alias("recent_stockouts"),
            (count_if(age.between(1 - days, 0) & (col("closing") <= 0)) > 0).alias(
                "ran_out"
            ),
        )
    )


def _build_features(days: int) -> Column:
    """Build the feature vector, log-transformed so that the model can learn the ratio of stock to outflow."""
    raw_features = [
        col("opening_stock"),
        col("all_outflow") / col("days_known") * days,
        col("recent_outflow"),
        col("last_outflow"),
        col("days_since_refill"),
        col("recent_stockouts"),
        greatest("min_stock", lit(0)),
    ]
    return array_to_vector(array(*map(log1p, raw_features)))
