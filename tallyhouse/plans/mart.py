"""Build the data mart: a product dimension and monthly flow facts, published only if data quality checks pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse import files
from tallyhouse.contracts.feeds import MOVEMENT_TYPES
from tallyhouse.functions.measures import quantity, sum_if
from tallyhouse.functions.times import month_label, month_of
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources.table import Table

UNKNOWN_SUPPLIER = "UNKNOWN"
FACT_KEY = ("month", "category", "unit", "supplier_id")


class MartTestError(ValueError):
    """Raised when a mart table fails a data quality check. The previous mart is left unchanged."""


@dataclass(frozen=True)
class Mart:
    dimension: Table
    facts: Table


def build_product_dimension(products_df: DataFrame) -> DataFrame:
    supplier_id = coalesce("supplier_id", lit(UNKNOWN_SUPPLIER)).alias("supplier_id")
    return products_df.select(
        "sku", "label", "category", "unit", "min_stock", supplier_id
    )


def aggregate_monthly_flows(
    movements_df: DataFrame, dimension_df: DataFrame
) -> DataFrame:
    """Aggregate flows by month, category, unit and supplier, using each product's current attributes.

    Pre-aggregating by SKU and month reduces the join input and replaces a distinct count with a plain count.
    """
    measures = {
        f"{movement_type.lower()}_qty": sum_if(
            col("movement_type") == movement_type, quantity()
        )
        for movement_type in MOVEMENT_TYPES
    }
    measures["net_qty"] = F.sum("quantity")
    return (
        movements_df.groupBy("sku", month_of("occurred_at").alias("month"))
        .agg(
            count("*").alias("rows"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .join(dimension_df, "sku")
        .groupBy(*FACT_KEY)
        .agg(
            F.sum("rows").alias("movement_count"),
            count("*").alias("sku_count"),
            *[F.sum(name).alias(name) for name in measures],
        )
        .withColumn("month", month_label("month"))
    )


def build_mart(movements_df: DataFrame, products_df: DataFrame, folder: str) -> Mart:
    """Build and validate the dimension and fact tables, overwriting the stored ones only if all checks pass."""
    spark = movements_df.sparkSession
    with scratch_scope(spark):
        dimension_df = build_product_dimension(products_df)
        facts_df = materialize(aggregate_monthly_flows(movements_df, dimension_df))
        checks = {
            "product keys are unique and not null": _find_invalid_keys(
                dimension_df, ["sku"]
            ),
            "fact keys are unique and not null": _find_invalid_keys(facts_df, FACT_KEY),
            "fact totals equal those of the catalogued ledger rows": _find_total_mismatches(
                facts_df, movements_df, products_df
            ),
        }
        failures_df = reduce(
            DataFrame.union,
            [df.select(lit(name).alias("test")) for name, df in checks.items()],
        )
        if failed_checks := sorted(
            name for (name,) in failures_df.distinct().collect()
        ):
            raise MartTestError(f"failed: {'; '.join(failed_checks)}")

        mart = Mart(
            Table(spark, files.join(folder, "dim_product"), dimension_df.schema),
            Table(spark, files.join(folder, "fact_monthly_flow"), facts_df.schema),
        )
        mart.dimension.replace(dimension_df)
        mart.facts.replace(facts_df)
    return mart


def _find_invalid_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    has_null = reduce(or_, [col(name).isNull() for name in key_cols])
    return df.groupBy(*key_cols).count().filter(has_null | (col("count") > 1))


def _find_total_mismatches(
    facts_df: DataFrame, movements_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    sku_totals_df = movements_df.groupBy("sku").agg(
        count("*").alias("rows"), F.sum("quantity").alias("net")
    )
    ledger_totals_df = sku_totals_df.join(products_df, "sku", "left_semi").select(
        "rows", "net"
    )
    signed_totals_df = ledger_totals_df.union(
        facts_df.select(-col("movement_count"), -col("net_qty"))
    )
    return signed_totals_df.agg(
        F.sum("rows").alias("rows"), F.sum("net").alias("net")
    ).filter("rows != 0 OR net != 0")
