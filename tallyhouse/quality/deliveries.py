"""Data quality metrics per delivery and per file, for reporting to upstream producers."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    split,
    struct,
    when,
)

from tallyhouse.contracts import (
    CATALOGUE,
    CATALOGUE_V1,
    CATALOGUE_V2,
    MOVEMENT_V1,
    Contract,
    Registry,
)
from tallyhouse.functions.cells import is_present
from tallyhouse.functions.measures import ceil_fraction_of, sum_if
from tallyhouse.functions.times import MICROS_PER_SECOND, micros_between
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.quantiles import histogram, values_at_ranks
from tallyhouse.operators.validation import validate_rows, validate_and_filter
from tallyhouse.sources.csv_files import SUFFIX


def catalogue_ingest_stats(deliveries: DataFrame, raw_rows: DataFrame) -> DataFrame:
    """Count valid and rejected rows per listed catalogue file. Files without a ``.csv`` suffix are marked skipped."""
    counts = (
        validate_rows(raw_rows, CATALOGUE)
        .groupBy("batch_id")
        .agg(
            count_if("valid").alias("valid"), count_if(~col("valid")).alias("rejected")
        )
    )
    is_csv = col("file_name").endswith(SUFFIX)
    count_cols = [
        coalesce(when(is_csv, col(name)), lit(0)).alias(name)
        for name in ("valid", "rejected")
    ]
    return (
        deliveries.filter(col("feed") == "catalogue")
        .join(counts, "batch_id", "left")
        .select("batch_id", "file_name", *count_cols, (~is_csv).alias("skipped"))
    )


def contract_compatibility(raw_rows: DataFrame) -> DataFrame:
    """Count, per catalogue delivery, the rows valid under contracts v1 and v2 and the supplier IDs v1 would drop."""
    validated_v1 = validate_rows(raw_rows, CATALOGUE_V1).select(
        *raw_rows.columns, col("valid").alias("v1")
    )
    is_valid_v1 = col("v1")
    is_valid_v2 = col("valid")
    has_supplier = is_present(col("supplier_id"))
    return (
        validate_rows(validated_v1, CATALOGUE_V2)
        .groupBy("batch_id")
        .agg(
            count("*").alias("row_count"),
            count_if(is_valid_v1).alias("valid_v1"),
            count_if(is_valid_v2).alias("valid_v2"),
            count_if(is_valid_v2 & has_supplier).alias("with_supplier"),
            count_if(is_valid_v1 & has_supplier).alias("supplier_dropped"),
        )
    )


def violation_summary(validated_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count failures per field or rule in each delivery, given validation results keyed by feed name."""
    validation_results = [
        df.select(lit(feed).alias("feed"), "batch_id", "row_id", "failed_fields")
        for feed, df in validated_feeds.items()
    ]
    # ``failed_fields`` has low cardinality, so pre-aggregating on it gives each delivery's row count in the same pass.
    return (
        reduce(DataFrame.union, validation_results)
        .groupBy("feed", "batch_id", "failed_fields")
        .agg(count("*").alias("rows"), F.min("row_id").alias("row_id"))
        .withColumn(
            "delivered", F.sum("rows").over(Window.partitionBy("feed", "batch_id"))
        )
        .withColumn("violation", explode(split("failed_fields", ",")))
        .groupBy("feed", "batch_id", "violation")
        .agg(
            F.sum("rows").alias("failed_rows"),
            (F.sum("rows") / F.max("delivered")).alias("failed_share"),
            F.min("row_id").alias("example_row_id"),
        )
    )


def feed_lateness(
    raw_rows: DataFrame,
    deliveries: DataFrame,
    late_threshold: timedelta = timedelta(days=7),
) -> DataFrame:
    """Compute exact event-to-arrival lag statistics, in seconds, for each delivery's valid movements."""
    arrivals = deliveries.select("batch_id", "modified_at")
    movements = join_dimension(
        validate_and_filter(raw_rows, MOVEMENT_V1),
        arrivals,
        "batch_id",
        "row_id",
        "inner",
    )
    lag = micros_between(col("occurred_at"), col("modified_at"))
    lag_histogram = histogram(movements.withColumn("lag", lag), ["batch_id"], "lag")
    counts = lag_histogram.groupBy("batch_id").agg(
        sum_if(col("lag") < 0, col("rows")).alias("future_rows"),
        sum_if(
            col("lag") > late_threshold // timedelta(microseconds=1), col("rows")
        ).alias("late_rows"),
        F.max("lag").alias("max_lag"),
    )
    quantiles = values_at_ranks(
        lag_histogram,
        ["batch_id"],
        "lag",
        median_lag=lambda n: ceil_fraction_of(n, 0.5),
        p95_lag=lambda n: ceil_fraction_of(n, 0.95),
    )
    lags_in_seconds = [
        (col(name) / MICROS_PER_SECOND).alias(name)
        for name in ("median_lag", "p95_lag", "max_lag")
    ]
    return quantiles.join(counts, "batch_id").select(
        "batch_id", "row_count", "future_rows", "late_rows", *lags_in_seconds
    )


def header_drift(header: Column, contract: Contract | Registry) -> Column:
    """Return a struct describing schema drift between a file's header and a contract, and whether it is loadable."""
    expected = lit(contract.names)
    required = lit(
        [
            field.name
            for field in contract.fields
            if field.required and not field.generated
        ]
    )
    missing = array_except(required, header)

    def join_or_null(names: Column) -> Column:
        return when(size(names) > 0, array_join(names, ","))

    # ``array_intersect`` preserves the order of its first argument.
    return struct(
        join_or_null(missing).alias("absent_columns"),
        join_or_null(array_except(header, expected)).alias("unknown_columns"),
        (array_intersect(header, expected) != array_intersect(expected, header)).alias(
            "reordered"
        ),
        (size(missing) == 0).alias("loadable"),
    )
