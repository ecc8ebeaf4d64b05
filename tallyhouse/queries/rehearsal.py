"""Fixed settings for reproducible dry runs against a data directory."""

from datetime import datetime

from pyspark.sql import SparkSession

from tallyhouse.scratch import scratch_folder
from tallyhouse.sources.warehouse import Warehouse

RUN_TIME = datetime(2025, 7, 1)
# One year before RUN_TIME. Older movements and queue entries are past retention.
RETENTION_CUTOFF = datetime(2024, 7, 1)


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse that uses the tables in ``data_dir`` as its baseline, without copying or modifying them."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"), baseline=data_dir)
