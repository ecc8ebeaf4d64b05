"""Machine learning queries. Use the corresponding ``learning`` functions to customize parameters."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning import (
    categories,
    contract,
    forecast,
    segments,
    stockout,
    themes,
)
from tallyhouse.quality.profile import value_counts
from tallyhouse.sources.dataset import Dataset


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual demand for the ledger's last four weeks."""
    return forecast.demand_forecast(Dataset(spark, data_dir).movements)


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted stockout risk and actual outcomes for the ledger's last four weeks."""
    data = Dataset(spark, data_dir)
    return stockout.stockout_risk(data.movements, data.products)


def sku_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products by demand pattern."""
    return segments.sku_segments(Dataset(spark, data_dir).movements)


def category_from_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each incoming catalogue row."""
    data = Dataset(spark, data_dir)
    return categories.predict_categories(data.products, data.catalogue_inbox)


def reason_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gains, losses and shrinkage by movement reason theme."""
    return themes.reason_themes(Dataset(spark, data_dir).movements)


def infer_feed_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a contract field for every column of both feeds."""
    data = Dataset(spark, data_dir)
    counts_df = value_counts(
        {"catalogue": data.catalogue_inbox, "movements": data.movement_inbox}
    )
    return contract.infer_feed_contract(counts_df)
