"""Sessionize a stream of stock issues into picking sessions per product."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, month, year

from tallyhouse.functions.measures import floor_div, is_issue, quantity
from tallyhouse.functions.times import epoch_micros
from tallyhouse.streaming.job import StreamJob

_SESSION_COLUMNS = ["sku", "session_start", "session_end", "picks", "issued_qty"]


class PickSessions(StreamJob):
    """Split picks into sessions at inactivity longer than ``gap``. Late rows may extend or merge stored sessions.

    Without a watermark, ``session_window`` would re-emit every session in each micro-batch. Instead, the
    table is a changelog: each micro-batch appends its new sessions with weight 1 and retracts the ones they
    replace with weight -1. The changelog is partitioned by session end month, so a micro-batch reads only
    as far back as its earliest pick minus the gap.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(spark, base_dir)
        self.gap = gap
        self.log = self.table(
            "session_changes",
            "sku string, session_start timestamp_ntz, session_end timestamp_ntz, picks bigint,"
            " issued_qty bigint, weight bigint",
            part="year(session_end) * 100 + month(session_end)",
        )

    def prepare(self, movements: DataFrame) -> DataFrame:
        return movements.filter(is_issue()).select("sku", "occurred_at", "quantity")

    def apply(self, batch_df: DataFrame, step: str) -> None:
        changelog = self.log.at(step)
        gap = lit(self.gap)
        lookback_start = F.min("occurred_at") - lit(self.gap)
        (first_month,) = batch_df.agg(
            year(lookback_start) * 100 + month(lookback_start)
        ).first()
        if first_month is None:
            return
        pruned_log = changelog.only(
            lambda partition: partition.part is None
            or int(partition.part) >= first_month
        )
        time_bounds = batch_df.groupBy("sku").agg(
            (F.min("occurred_at") - gap).alias("earliest"),
            (F.max("occurred_at") + gap).alias("latest"),
        )
        overlaps_bounds = (col("session_end") >= col("earliest")) & (
            col("session_start") <= col("latest")
        )
        affected_sessions = _compute_net_changes(
            pruned_log.read().join(time_bounds, "sku").filter(overlaps_bounds)
        ).select(_SESSION_COLUMNS)
        merged_sessions = self._merge(self._bursts(batch_df).union(affected_sessions))
        changelog.append(
            _compute_net_changes(
                merged_sessions.withColumn("weight", lit(1)).union(
                    affected_sessions.withColumn("weight", lit(-1))
                )
            )
        )

    def result(self) -> DataFrame:
        return _compute_net_changes(self.log.read()).select(_SESSION_COLUMNS)

    def _bursts(self, picks: DataFrame) -> DataFrame:
        """Pre-aggregate picks to one row per SKU and time bucket of width ``gap``, reducing rows for hot SKUs.

        Picks in the same bucket always belong to the same session.
        """
        time_bucket = floor_div(
            epoch_micros(col("occurred_at")),
            max(self.gap // timedelta(microseconds=1), 1),
        )
        return (
            picks.groupBy("sku", time_bucket.alias("stretch"))
            .agg(
                F.min("occurred_at").alias("session_start"),
                F.max("occurred_at").alias("session_end"),
                count("*").alias("picks"),
                F.sum(-quantity()).alias("issued_qty"),
            )
            .select(_SESSION_COLUMNS)
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        sku_window = Window.partitionBy("sku").orderBy("session_start")
        previous_max_end = F.max("session_end").over(
            sku_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "after_pause", col("session_start") - previous_max_end > lit(self.gap)
            )
            .withColumn("session_no", count_if("after_pause").over(sku_window))
            .groupBy("sku", "session_no")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("picks").alias("picks"),
                F.sum("issued_qty").alias("issued_qty"),
            )
            .select(_SESSION_COLUMNS)
        )


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*_SESSION_COLUMNS)
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") != 0)
    )
