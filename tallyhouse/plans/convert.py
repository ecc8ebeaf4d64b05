"""Maintain a Parquet copy of a folder of feed files, without contract validation."""

import re
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    map_keys,
    try_element_at,
    unix_millis,
)

from tallyhouse import files
from tallyhouse.contracts import Contract, Registry
from tallyhouse.functions.cells import present, to_time
from tallyhouse.operators.joins import join_dimension
from tallyhouse.schemas import BIGINT, TEXT, TIME, schema
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources.csv_files import list_csv_files, read_folder
from tallyhouse.sources.csv_text import HeaderBinding
from tallyhouse.sources.table import PART, Table

# Maximum number of distinct non-contract columns across all files in a run.
MAX_EXTRA_COLUMNS = 1_000


class ParquetCopy:
    """The converted rows of one feed, with a manifest of their source file versions.

    All files converted in a run share one set of Parquet files, which avoids the small files problem.
    When a source file changes, the set containing its old rows is rewritten without them, so ``folders``
    can be passed to any Parquet reader. Timestamps are parsed and all other columns remain strings.
    """

    def __init__(
        self, spark: SparkSession, folder: str, contract: Contract | Registry
    ) -> None:
        self._spark = spark
        self._binding = HeaderBinding(contract.names)
        self._types = {
            f.name: TIME if f.type == "timestamp_ntz" else TEXT for f in contract.fields
        }
        row_schema = schema(file_name=TEXT, record_no=BIGINT, **self._types)
        self._rows = Table(spark, files.join(folder, "rows"), row_schema, evolves=True)
        self._manifest = Table(
            spark,
            files.join(folder, "manifest"),
            schema(file_name=TEXT, modified_ms=BIGINT),
        )

    def refresh(self, csv_folder: str) -> int:
        """Convert files that are new or newer than their copy, and return the number converted."""
        if not files.exists(self._spark, csv_folder):
            return 0
        with scratch_scope(self._spark):
            stale_df = materialize(self._stale_files(csv_folder))
            stale_count, oldest_ms = stale_df.agg(
                count("*"), F.min("modified_ms")
            ).first()
            if stale_count:
                is_recent = unix_millis("_metadata.file_modification_time") >= oldest_ms
                records_df = read_folder(
                    self._spark, csv_folder, self._binding.per_file, only=is_recent
                )
                converted_df = self._converted(
                    join_dimension(
                        records_df, stale_df, "file_name", "record_no", "left_semi"
                    )
                )
                stale_selection = self._rows.holding(
                    lambda df: df.join(stale_df, "file_name", "left_semi")
                )
                unchanged_df = join_dimension(
                    stale_selection.read(),
                    stale_df,
                    "file_name",
                    "record_no",
                    "left_anti",
                )
                # If the job fails between these two writes, the next run converts the files again.
                stale_selection.rewrite(
                    converted_df.unionByName(unchanged_df, allowMissingColumns=True)
                )
                self._manifest.replace(
                    self._manifest.read()
                    .join(stale_df, "file_name", "left_anti")
                    .unionByName(stale_df)
                )
        return stale_count

    def read(self) -> DataFrame:
        """Return the current rows of all converted files, with ``file_name`` and ``record_no``."""
        return self._rows.read()

    def folders(self) -> list[str]:
        """Return the folders of plain Parquet files that contain exactly the current copy."""
        return [folder.path for folder in self._rows.folders()]

    def time_coverage(self, column: str) -> DataFrame:
        """Return the row count and the null count, minimum and maximum of ``column`` for each converted file."""
        aggregations = [
            count("*").alias("row_count"),
            count_if(col(column).isNull()).alias("null_times"),
            F.min(column).alias("first_time"),
            F.max(column).alias("last_time"),
        ]
        stats_df = self.read().groupBy("file_name").agg(*aggregations)
        return (
            self._manifest.read()
            .select("file_name")
            .join(stats_df, "file_name", "left")
            .fillna(0)
        )

    def _stale_files(self, csv_folder: str) -> DataFrame:
        """List files to convert. An empty file has no modification time and is current if its copy is also empty."""
        manifest_df = self._manifest.read().toDF("copy_of", "copied_ms")
        is_current = (col("copied_ms") >= col("modified_ms")) | col(
            "copied_ms"
        ).eqNullSafe(col("modified_ms"))
        listing_df = list_csv_files(self._spark, csv_folder)
        return listing_df.join(
            manifest_df, (col("file_name") == col("copy_of")) & is_current, "left_anti"
        )

    def _converted(self, records_df: DataFrame) -> DataFrame:
        parsers = {
            name: to_time if dtype == TIME else present
            for name, dtype in self._types.items()
        }
        parsed_cols = [
            parse(self._binding.cell(name)).alias(name)
            for name, parse in parsers.items()
        ]
        parsed_df = materialize(
            records_df.select(
                "file_name", "record_no", *parsed_cols, self._binding.other_cells()
            )
        )
        extra_names_df = (
            parsed_df.filter(col("record_no") == 1)
            .select(explode(map_keys("other_cells")))
            .distinct()
        )
        extra_names = sorted(
            name for (name,) in extra_names_df.take(MAX_EXTRA_COLUMNS + 1)
        )
        if len(extra_names) > MAX_EXTRA_COLUMNS:
            raise ValueError(
                f"the files have over {MAX_EXTRA_COLUMNS} unknown columns; do some lack a header?"
            )
        return parsed_df.select("*", *map(_extra_column, extra_names)).drop(
            "other_cells"
        )


def _extra_column(name: str) -> Column:
    """Extract a non-contract column. Unsafe or reserved names are sanitized and get a checksum to avoid collisions."""
    sanitized_name = re.sub("[^a-z0-9_]", "_", name.lower())
    is_safe_name = sanitized_name == name and name not in (
        "",
        "file_name",
        "record_no",
        "other_cells",
        PART,
    )
    cell = present(try_element_at("other_cells", lit(name)))
    return cell.alias(
        name if is_safe_name else f"{sanitized_name}_{zlib.crc32(name.encode()):08x}"
    )
