"""Apply NumPy functions to text in size-bounded blocks and attach the results to the input rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import lengths_to_offsets, run_start_mask
from tallyhouse.llm.frames import flatten_struct, temp_column_name

# Intermediate arrays are a few dozen times the text size. Rows are never split, so a block can exceed this by one row.
BLOCK_BYTES = 1 << 20

# Per-row overhead added to the text size, so that blocks of empty strings are also bounded.
ROW_BYTES = 256

# Several batches are in memory at once in both the JVM and Python. Applies unless the session sets its own limit.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

BlockFunction = Callable[..., Sequence[np.ndarray | pa.Array | list]]


def iter_blocks(
    columns: Sequence[pa.Array], block_bytes: int = BLOCK_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield blocks of consecutive rows whose first column holds about ``block_bytes`` bytes or list elements."""
    length_func = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    row_sizes = length_func(columns[0]).fill_null(0).to_numpy() + ROW_BYTES
    boundaries = [
        *np.flatnonzero(
            run_start_mask(lengths_to_offsets(row_sizes)[:-1] // block_bytes)
        ),
        len(row_sizes),
    ]
    for start, stop in zip(boundaries, boundaries[1:]):
        yield [column[start:stop] for column in columns]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[list[pa.Array]]], Iterable[Sequence]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of blocks. It must yield output batches as sequences of columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output_columns in func(
            block
            for batch in batches
            for block in iter_blocks(batch.columns, block_bytes)
        ):
            yield pa.record_batch(list(output_columns), schema=arrow_schema)

    _set_default_batch_bytes(df)
    return df.toDF(*[f"input{i}" for i in range(len(df.columns))]).mapInArrow(
        process_partition, schema
    )


def map_blocks(
    df: DataFrame, func: BlockFunction, schema: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Apply ``func(texts, *other_columns)`` to each block. It must return a sequence of output columns."""
    return map_partitions(
        df, lambda partition: starmap(func, partition), schema, block_bytes
    )


def with_block_results(
    df: DataFrame,
    func: BlockFunction,
    schema: str,
    input_cols: Sequence[Column | str] = ("text",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by calling ``func(*input_cols)`` on each block.

    The first input column must hold the text. Only the input columns are sent from the JVM to Python.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(list(func(*block)), schema=arrow_schema)
            for block in iter_blocks(columns, block_bytes)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    _set_default_batch_bytes(df)
    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its output.
    results = arrow_udf(process_batch, spark_schema).asNondeterministic()(*input_cols)
    temp_col = temp_column_name()
    return flatten_struct(df.withColumn(temp_col, results), temp_col)


def _set_default_batch_bytes(df: DataFrame) -> None:
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
