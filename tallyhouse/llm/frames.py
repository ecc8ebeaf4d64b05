"""DataFrame helpers shared by the text operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from tallyhouse import files
from tallyhouse.scratch import materialize_compactly, scratch_folder, scratch_scope

DOCUMENT_KEY = ["document", "version"]

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory, clean up its shuffle files, and read it back."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_compactly(df)


def materialize_step(
    spark: SparkSession, name: str, step: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``step`` in a new directory named after it, and clean up its intermediate tables."""
    output_dir = scratch_folder(spark, name)
    with scratch_scope(spark):
        df = step()
        with _shuffle_cleanup_enabled(spark):
            df.write.parquet(output_dir)
    return spark.read.schema(df.schema).parquet(files.escape_glob(output_dir))


def repartition_result(df: DataFrame) -> DataFrame:
    """Shuffle an expensive step's small result, so writing it to few files does not reduce the step's parallelism."""
    return df.repartition(*df.columns)


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting any columns with the same names."""
    return df.withColumns(
        {name: col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)


def document_key() -> list[Column]:
    """Return a non-null, two-column key for joining results back to a row, even if its ID is null or duplicated."""
    numeric_id = coalesce(col("doc_id").try_cast("bigint"), xxhash64("text"))
    return [
        column.alias(name)
        for column, name in zip([numeric_id, F.hash("text")], DOCUMENT_KEY)
    ]


def with_document_results(
    docs: DataFrame, results: DataFrame, output_col: str, how: str = "left"
) -> DataFrame:
    """Join ``results`` (one row per ``document_key``) to ``docs``, nesting its non-key columns in ``output_col``."""
    join_keys = [temp_column_name() for _ in DOCUMENT_KEY]
    result_struct = struct(
        *[column for column in results.columns if column not in DOCUMENT_KEY]
    )
    nested_df = results.select(*DOCUMENT_KEY, result_struct).toDF(
        *join_keys, output_col
    )
    return (
        docs.withColumns(dict(zip(join_keys, document_key())))
        .join(nested_df, join_keys, how)
        .drop(*join_keys)
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)
