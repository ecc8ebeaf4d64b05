from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyhouse.llm.frames import repartition_result, stored
from tests.support import session_settings


def test_repartition_result_preserves_upstream_parallelism_and_limits_output_files(
    spark,
):
    max_files = 2 * spark.sparkContext.defaultParallelism
    spark_conf = {
        "spark.sql.shuffle.partitions": str(3 * max_files),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, spark_conf):
        group_counts = spark.range(1000 * max_files).groupBy(F.hash("id")).count()
        partition_ids = stored(
            repartition_result(group_counts.select(spark_partition_id().alias("task")))
        )
    assert partition_ids.distinct().count() == 3 * max_files
    assert len(partition_ids.inputFiles()) <= max_files
