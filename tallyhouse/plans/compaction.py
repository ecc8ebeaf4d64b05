"""Compact the ledger's small files into large ones, partitioned by period and clustered by date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    greatest,
    lit,
    pmod,
    struct,
    trunc,
    xxhash64,
)

from tallyhouse import files
from tallyhouse.functions.times import day_of
from tallyhouse.operators.joins import join_dimension
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources.table import PART, Folder, Table

PERIODS = ("day", "week", "month", "quarter", "year")

# Approximate number of rows written as a sample to estimate the bytes per row in a large, sorted file.
SAMPLE_ROWS = 200_000

_FILE_SORT_COLUMNS = ["occurred_at", "movement_id"]


def compact_ledger(
    ledger: Table, period: str = "month", target_file_bytes: int = 128 << 20
) -> list[str]:
    """Compact the ledger into files of about ``target_file_bytes``, partitioned by ``period`` of ``occurred_at``.

    Only partitions with new rows are rewritten, into folders such as ``part=month-2024-06-01``. All stored
    columns are preserved. The commit is atomic and streams ignore it, so no reader sees a row twice.
    Returns the rewritten partitions.
    """
    if period not in PERIODS:
        raise ValueError(f"the period must be one of {PERIODS}")

    def needs_compaction(folder: Folder) -> bool:
        return not (folder.part or "").startswith(f"{period}-")

    ledger = ledger.with_stored_columns()
    affected_partitions = {
        name
        for (name,) in ledger.only(needs_compaction)
        .read()
        .select(_period_partition_value(period))
        .distinct()
        .collect()
    }
    if not affected_partitions:
        return []
    selection = ledger.only(
        lambda folder: needs_compaction(folder) or folder.part in affected_partitions
    )
    source_df = selection.read()
    with scratch_scope(ledger.spark):
        dated_df = source_df.withColumns(
            {
                "_day": concat_ws("", day_of("occurred_at")),
                PART: _period_partition_value(period),
            }
        )
        daily_counts_df = materialize(
            dated_df.groupBy(PART, "_day").agg(count("*").alias("rows"))
        )
        bytes_per_row = _estimate_bytes_per_row(
            source_df, daily_counts_df.agg(F.sum("rows")).first()[0]
        )
        spans_df = materialize(
            _compute_file_spans(daily_counts_df, target_file_bytes / bytes_per_row)
        )
        file_count = round(spans_df.agg(F.max("_span.stop")).first()[0])

        # Hash by ID to distribute a day's rows across its files, so even a heavily skewed day is split evenly.
        hash_fraction = (pmod(xxhash64("movement_id"), lit(1 << 20)) + 0.5) / (1 << 20)
        start = col("_span.start")
        stop = col("_span.stop")
        output_df = join_dimension(
            dated_df, spans_df, "_day", spread="movement_id", how="inner"
        )
        output_df = output_df.repartitionById(
            file_count, floor(start + hash_fraction * (stop - start)).cast("int")
        )
        selection.compact(
            output_df.drop("_day", "_span").sortWithinPartitions(
                PART, *_FILE_SORT_COLUMNS
            )
        )
    return sorted(affected_partitions)


def _period_partition_value(period: str) -> Column:
    day = day_of("occurred_at")
    period_start = (day if period == "day" else trunc(day, period)).cast("string")
    return concat(lit(f"{period}-"), coalesce(period_start, lit("unknown")))


def _estimate_bytes_per_row(df: DataFrame, row_count: int) -> float:
    sample_df = df.sample(min(SAMPLE_ROWS / row_count, 1.0), seed=0)
    materialized_df = materialize(
        sample_df.repartition(1).sortWithinPartitions(*_FILE_SORT_COLUMNS)
    )
    return (
        files.size(df.sparkSession, *materialized_df.inputFiles())
        / materialized_df.count()
    )


def _compute_file_spans(daily_counts_df: DataFrame, rows_per_file: float) -> DataFrame:
    """Map days to contiguous, fractional file index ranges (``_span``), with a whole number of files per period."""
    period_window = Window.partitionBy(PART)
    period_rows = F.sum("rows").over(period_window)
    width = (
        col("rows")
        / period_rows
        * greatest(F.round(period_rows / rows_per_file), lit(1))
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    stop = F.sum("width").over(Window.orderBy(PART, "_day"))
    span = struct((stop - col("width")).alias("start"), stop.alias("stop"))
    return daily_counts_df.withColumn("width", width).select(
        "_day", span.alias("_span")
    )
