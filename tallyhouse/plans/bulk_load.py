"""Overwrite a typed table with the contents of CSV files, validating only the layout, types and key."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, size, struct, when

from tallyhouse import files
from tallyhouse.contracts import CATALOGUE_V1, MOVEMENT_V1, Contract
from tallyhouse.functions.cells import PARSERS, present
from tallyhouse.operators.joins import join_lookup
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources.csv_files import list_csv_files, read_folder
from tallyhouse.sources.table import Table


@dataclass(frozen=True)
class Layout:
    """The exact column names, order and types expected in a file. ``key`` must be unique within a file."""

    types: Mapping[str, str]
    key: str
    nullable: Sequence[str] = ()

    @classmethod
    def of(cls, contract: Contract, key: str, nullable: Sequence[str] = ()) -> "Layout":
        return cls({field.name: field.type for field in contract.fields}, key, nullable)


MOVEMENT_LAYOUT = Layout.of(
    MOVEMENT_V1, "movement_id", nullable=("schema_version", "reason")
)
CATALOGUE_LAYOUT = Layout.of(CATALOGUE_V1, "sku", nullable=("schema_version",))


@dataclass(frozen=True)
class BulkLoadResult:
    """The loaded rows, each with its ``file_name``, and the rejected files, each with its first error in ``fault``."""

    rows: Table
    refused: Table


def bulk_load(
    spark: SparkSession, csv_folder: str, folder: str, layout: Layout = MOVEMENT_LAYOUT
) -> BulkLoadResult:
    """Load or reject each file as a whole. Only empty cells are read as null; ``NA`` is a literal string."""
    with scratch_scope(spark):
        records_df = materialize(
            _parse_records(
                read_folder(spark, csv_folder, per_file={}, first_record=0), layout
            )
        )
        errors_df = _get_first_error_per_file(
            records_df, list_csv_files(spark, csv_folder), layout
        )
        rejected_table = Table(spark, files.join(folder, "refused"), errors_df.schema)
        rejected_table.replace(errors_df)

        data_df = records_df.filter(col("record_no") > 0)
        valid_df = join_lookup(
            data_df,
            rejected_table.read().select("file_name"),
            ["file_name"],
            "record_no",
            "left_anti",
        )
        valid_df = valid_df.select("file_name", *layout.types)
        target_table = Table(spark, files.join(folder, "rows"), valid_df.schema)
        target_table.replace(valid_df)
    return BulkLoadResult(target_table, rejected_table)


def _parse_records(records_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse each record into typed columns, with its first validation error, if any, in ``fault``."""
    cells = {
        name: present(get("cells", index), missing=[""])
        for index, name in enumerate(layout.types)
    }
    parsed_cols = cells | {
        name: PARSERS[dtype](cells[name])
        for name, dtype in layout.types.items()
        if dtype != "string"
    }
    header_error = when(col("cells") != lit(list(layout.types)), "header")
    error = when(col("record_no") == 0, header_error).when(
        size("cells") != len(cells), "cell_count"
    )
    for name, cell in cells.items():
        if name not in layout.nullable:
            error = error.when(cell.isNull(), f"{name}:required")
        error = error.when(cell.isNotNull() & col(name).isNull(), f"{name}:type")
    return records_df.withColumns(parsed_cols).select(
        "file_name", "record_no", *parsed_cols, error.alias("fault")
    )


def _get_first_error_per_file(
    records_df: DataFrame, listing_df: DataFrame, layout: Layout
) -> DataFrame:
    record_errors_df = records_df.filter(col("fault").isNotNull()).select(
        "file_name", "record_no", "fault"
    )
    duplicates_df = (
        records_df.filter(col("record_no") > 0)
        .groupBy("file_name", layout.key)
        .agg(count("*").alias("copies"), F.max("record_no").alias("record_no"))
        .filter(col("copies") > 1)
        .select("file_name", "record_no", lit(f"{layout.key}:repeated"))
    )
    empty_files_df = listing_df.join(
        records_df.filter(col("record_no") == 0), "file_name", "left_anti"
    )
    errors_df = record_errors_df.union(duplicates_df).union(
        empty_files_df.select("file_name", lit(0), lit("header"))
    )
    first_error = F.min(struct("record_no", "fault")).alias("first")
    return (
        errors_df.groupBy("file_name").agg(first_error).select("file_name", "first.*")
    )
