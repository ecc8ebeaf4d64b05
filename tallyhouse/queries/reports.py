"""Stock, demand and picking reports. Use the corresponding ``analytics`` functions to customize parameters."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    demand,
    feed,
    periods,
    picking,
    sketches,
    stock,
    stock_card,
)
from tallyhouse.operators.bloom import BloomFilter
from tallyhouse.scratch import scratch_folder
from tallyhouse.sources.dataset import Dataset


def inventory_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current stock and status per product, lowest stock first."""
    data = Dataset(spark, data_dir)
    return stock.inventory_status(data.movements, data.products)


def low_stock_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose stock is below their minimum."""
    data = Dataset(spark, data_dir)
    return stock.low_stock_alert(data.movements, data.products)


def stock_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the inventory report by category, unit and status, with subtotals."""
    data = Dataset(spark, data_dir)
    return stock.stock_status_rollup(data.movements, data.products)


def reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products to reorder from each supplier, most urgent first."""
    data = Dataset(spark, data_dir)
    return stock.reorder_list(data.movements, data.products)


def dormant_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with no movements and stock that is no longer issued."""
    data = Dataset(spark, data_dir)
    return stock.dormant_stock(data.movements, data.products)


def stock_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock per SKU from the raw movement feed."""
    return feed.stock_by_sku(Dataset(spark, data_dir).movement_inbox)


def movements_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw movement feed by month and movement type."""
    return feed.movements_by_month(Dataset(spark, data_dir).movement_inbox)


def orphan_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the raw movement feed with SKUs outside the catalogue range."""
    return feed.orphan_share(Dataset(spark, data_dir).movement_inbox)


def running_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running balance and status after each movement."""
    data = Dataset(spark, data_dir)
    return stock_card.running_stock(data.movements, data.products)


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every period in which a product was out of stock."""
    return stock_card.stockout_episodes(Dataset(spark, data_dir).movements)


def floored_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-hand stock floored at zero, and the outflow that exceeds recorded stock."""
    return stock_card.floored_stock(Dataset(spark, data_dir).movements)


def fifo_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each outflow to the inflows it consumed, in FIFO order."""
    return stock_card.fifo_allocation(Dataset(spark, data_dir).movements)


def daily_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily closing stock for every product with movements."""
    return periods.daily_stock(Dataset(spark, data_dir).movements)


def monthly_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly roll-forward from opening to closing stock."""
    return periods.monthly_rollforward(Dataset(spark, data_dir).movements)


def month_end_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-end figures changed by late-arriving movements."""
    return periods.month_end_restatement(Dataset(spark, data_dir).movements)


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average stock, turnover and days of cover per product."""
    return periods.inventory_turnover(Dataset(spark, data_dir).movements)


def stock_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down on-hand stock by age."""
    return periods.stock_aging(Dataset(spark, data_dir).movements)


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to products by their share of picking activity."""
    return demand.abc_classes(Dataset(spark, data_dir).movements)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most issued products per category and month."""
    data = Dataset(spark, data_dir)
    return demand.top_movers(data.movements, data.products)


def recommend_min_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a minimum stock level that covers demand in 95% of weeks."""
    data = Dataset(spark, data_dir)
    return demand.recommend_min_stock(data.movements, data.products)


def smoothed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the current weekly demand rate per product."""
    return demand.smoothed_demand(Dataset(spark, data_dir).movements)


def co_picked_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products picked for the same orders."""
    return picking.co_picked_skus(Dataset(spark, data_dir).movements)


def pick_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that should be stored together into pick zones."""
    return picking.pick_zones(Dataset(spark, data_dir).movements)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct IDs and SKUs per delivery."""
    return sketches.approx_distinct_counts(Dataset(spark, data_dir).movement_inbox)


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate central and tail quantiles of movement quantities."""
    data = Dataset(spark, data_dir)
    return sketches.approx_quantity_quantiles(data.movements, data.products)


def approx_hot_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter SKUs in the raw movement feed."""
    data = Dataset(spark, data_dir)
    return sketches.approx_hot_skus(data.movement_inbox, data.products)


def approx_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which incoming IDs may already be in the ledger, using a persisted Bloom filter."""
    data = Dataset(spark, data_dir)
    bloom_filter = BloomFilter(spark, scratch_folder(spark, "ledger-ids"))
    bloom_filter.build(data.movements, "movement_id")
    return sketches.approx_seen_ids(data.movement_inbox, bloom_filter)
