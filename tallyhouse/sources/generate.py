"""Generate synthetic feeds of any size for volume tests. The same parameters produce the same rows on any cluster."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    lpad,
    make_dt_interval,
    when,
)

from tallyhouse.contracts.feeds import CATEGORIES, MOVEMENT_TYPES, UNITS
from tallyhouse.functions.draws import draw, happens, one_of, uniform_int, uuid_of
from tallyhouse.functions.times import time_literal

# SKUs have five digits. Generated movements use 90,000 and above for products that do not exist.
SKU_NUMBERS = 100_000
FIRST_ORPHAN_NUMBER = 90_000

# Standard volume tiers: (product count, movement count, orphan ratio).
TIERS = {
    "small": (200, 10_000, 0.05),
    "medium": (500, 100_000, 0.08),
    "large": (1_000, 1_000_000, 0.10),
}

_QUALITIES = ("Compact", "Heavy-duty", "Light", "Classic", "Reinforced", "Folding")
_ARTICLES = ("crate", "cable", "jacket", "spanner", "syrup", "lamp", "strap", "flour")
_REASONS = (
    "customer order",
    "supplier delivery",
    "cycle count",
    "transfer",
    "return",
    "damaged goods",
)


def generate_catalogue(
    spark: SparkSession, num_products: int, seed: int = 42
) -> DataFrame:
    """Generate valid version 1.0 catalogue rows with sequential SKUs starting at SKU-00000."""
    if not 0 <= num_products <= SKU_NUMBERS:
        raise ValueError(
            f"the SKU format allows 0 to {SKU_NUMBERS} products, not {num_products}"
        )

    def draw_bits(salt: str) -> Column:
        return draw(seed, salt, col("id"))

    label = concat_ws(
        " ",
        one_of(draw_bits("quality"), _QUALITIES),
        one_of(draw_bits("article"), _ARTICLES),
        "id",
    )
    publish_offset = make_dt_interval(
        days=uniform_int(draw_bits("published_at"), 0, 30).cast("int")
    )
    return spark.range(num_products).select(
        lit("1.0").alias("schema_version"),
        _sku(col("id")),
        label.alias("label"),
        one_of(draw_bits("category"), CATEGORIES).alias("category"),
        one_of(draw_bits("unit"), UNITS).alias("unit"),
        uniform_int(draw_bits("min_stock"), 0, 50).cast("int").alias("min_stock"),
        (time_literal(datetime(2024, 1, 1)) + publish_offset).alias("published_at"),
    )


def generate_movements(
    spark: SparkSession,
    num_movements: int,
    num_known_skus: int,
    orphan_ratio: float = 0.05,
    seed: int = 42,
    period: tuple[datetime, datetime] = (datetime(2024, 7, 1), datetime(2025, 1, 1)),
) -> DataFrame:
    """Generate valid movement rows for the first ``num_known_skus`` generated products. If it is 0, all are orphans."""
    if not 0 <= num_known_skus <= FIRST_ORPHAN_NUMBER:
        raise ValueError(
            f"0 to {FIRST_ORPHAN_NUMBER} SKUs can be known, not {num_known_skus}"
        )

    def draw_bits(salt: str) -> Column:
        return draw(seed, salt, col("id"))

    sku_number = uniform_int(
        draw_bits("orphan_sku"), FIRST_ORPHAN_NUMBER, SKU_NUMBERS - 1
    )
    if num_known_skus:
        known_sku_number = uniform_int(draw_bits("known_sku"), 0, num_known_skus - 1)
        sku_number = when(
            happens(draw_bits("orphan"), orphan_ratio), sku_number
        ).otherwise(known_sku_number)
    movement_type = one_of(draw_bits("movement_type"), MOVEMENT_TYPES)
    quantity = uniform_int(draw_bits("quantity"), 1, 100).cast("int")
    start, end = period
    offset_seconds = uniform_int(
        draw_bits("occurred_at"), 0, (end - start) // timedelta(seconds=1) - 1
    )
    return spark.range(num_movements).select(
        lit("1.0").alias("schema_version"),
        uuid_of(lit(seed), col("id")).alias("movement_id"),
        _sku(sku_number),
        movement_type.alias("movement_type"),
        when(movement_type == "OUT", -quantity).otherwise(quantity).alias("quantity"),
        one_of(draw_bits("reason"), _REASONS).alias("reason"),
        (time_literal(start) + offset_seconds.cast("interval second")).alias(
            "occurred_at"
        ),
    )


def _sku(number: Column) -> Column:
    return concat(lit("SKU-"), lpad(number.cast("string"), 5, "0")).alias("sku")
