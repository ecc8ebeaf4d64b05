"""Catalogue audits: pending upsert changes, product version history and duplicate products.

``updates`` holds valid, typed catalogue rows with their ``batch_id`` and ``row_id``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    inline,
    lag,
    lead,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    struct,
    when,
)

from tallyhouse.operators.asof import asof_join
from tallyhouse.operators.keyed import last_per_key
from tallyhouse.operators.similarity import cluster_similar_sets
from tallyhouse.operators.upsert import latest_states
from tallyhouse.schemas import ARRIVAL_ORDER

# A new ``published_at`` alone is a resend, not a change.
ATTRIBUTES = ["label", "category", "unit", "min_stock", "supplier_id"]


def catalogue_changes(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per SKU and attribute that ``updates`` would change, with the old and new values as strings."""
    new = latest_states(
        updates.select("sku", *ARRIVAL_ORDER, struct(*ATTRIBUTES).alias("new"))
    )
    old = products.select("sku", struct(*ATTRIBUTES).alias("old"))
    changes = [
        struct(
            lit(name).alias("field_name"),
            when(col("old").isNull(), "insert")
            .otherwise("update")
            .alias("change_kind"),
            col("old")[name].cast("string").alias("old_value"),
            col("new")[name].cast("string").alias("new_value"),
        )
        for name in ATTRIBUTES
    ]
    comparisons = new.join(old, "sku", "left").select("sku", inline(array(*changes)))
    return comparisons.filter(~col("old_value").eqNullSafe(col("new_value")))


def product_versions(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product, with validity ranges given as batch IDs.

    The stored version has a null ``from_batch`` and the latest a null ``to_batch``. Only the last row per
    SKU and batch is used, so each window partition has at most one row per batch.
    """
    state = struct(*ATTRIBUTES).alias("state")
    latest_per_batch = last_per_key(
        updates.select("sku", *ARRIVAL_ORDER, state), ["sku", "batch_id"], ["row_id"]
    )
    sku_window = Window.partitionBy("sku").orderBy(asc_nulls_first("batch_id"))
    return (
        latest_per_batch.unionByName(
            products.select("sku", state), allowMissingColumns=True
        )
        .withColumn("unchanged", col("state").eqNullSafe(lag("state").over(sku_window)))
        .filter(~col("unchanged"))
        .select(
            "sku",
            row_number().over(sku_window).alias("version_no"),
            "state.*",
            col("batch_id").alias("from_batch"),
            lead("batch_id").over(sku_window).alias("to_batch"),
        )
    )


def movements_asof_catalogue(
    movements: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """As-of join each incoming movement to the latest product attributes published by the time it occurred.

    Ties on ``published_at`` prefer incoming rows over the stored row, then the latest arrival.
    """
    version_cols = ["sku", "published_at", "category", "min_stock", "supplier_id"]
    versions = updates.select(*version_cols, *ARRIVAL_ORDER).unionByName(
        products.select(version_cols), allowMissingColumns=True
    )
    events = movements.select("row_id", "sku", "occurred_at")
    return asof_join(
        events,
        versions,
        "sku",
        "occurred_at",
        ["published_at", *ARRIVAL_ORDER],
        spread="row_id",
    )


def duplicate_products(products: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Cluster likely duplicate products, identifying each cluster by its minimum SKU.

    Two products match if category and unit are equal and the token similarity of their labels is at least
    ``threshold``, ignoring case, whitespace and word order.
    """
    tokens = regexp_extract_all(lower("label"), lit(r"[^ \t\r\n]+"), 0)
    labels = products.select(
        col("sku").alias("node"),
        struct("category", "unit").alias("block"),
        tokens.alias("words"),
    )
    return cluster_similar_sets(labels, threshold).toDF(
        "sku", "cluster_sku", "cluster_size"
    )
