"""Helpers for building inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.schemas import TABLES
from tallyhouse.sources.table import Table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def arrow_table(schema: StructType, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all tables as Parquet and return the directory path. Tables not provided are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return the column names and rows."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    result = connection.sql(query)
    return list(result.columns), result.fetchall()


def collect_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""

    def sort_key(row: tuple) -> list:
        return [
            (
                (True, 0)
                if v is None
                else (False, float(f"{v:.7g}") if isinstance(v, float) else v)
            )
            for v in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows are equal, ignoring order. Floats use a tolerance because summation order can vary."""
    actual = collect_sorted_tuples(actual)
    expected = collect_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        matches = [
            (
                math.isclose(a, b, rel_tol=1e-9)
                if {type(a), type(b)} == {float}
                else a == b
            )
            for a, b in pairs
        ]
        assert all(matches), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    columns, rows = run_sql(data_dir, query)
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_file(
    directory: Path | str, name: str, text: str, modified: float | None = None
) -> None:
    """Write text without newline translation, optionally setting the modification time in epoch seconds."""
    path = Path(directory) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    if modified is not None:
        os.utime(path, (modified, modified))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_after_writes(num_writes: int) -> Iterator[None]:
    """Inject a failure right after ``num_writes`` table writes and assert that the block raises it."""
    original_write = Table._write
    completed_writes = []
    write_lock = Lock()

    def write_then_fail(table: Table, df: DataFrame, kind: str) -> None:
        with write_lock:
            if len(completed_writes) < num_writes:
                original_write(table, df, kind)
                completed_writes.append(table)
            if len(completed_writes) == num_writes:
                raise RuntimeError("stopped on purpose")

    with mock.patch.object(Table, "_write", write_then_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
