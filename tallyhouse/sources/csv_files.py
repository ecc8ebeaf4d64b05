"""Read and write CSV files with headers, regardless of file count or size. See ``csv_text`` for the dialect."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, posexplode, unix_millis
from pyspark.sql.types import StructType

from tallyhouse import files
from tallyhouse.functions.cells import present
from tallyhouse.schemas import TEXT, schema
from tallyhouse.scratch import temporary_folder
from tallyhouse.session import create_local_df
from tallyhouse.sources import csv_text
from tallyhouse.sources.csv_splits import MAX_RECORD_BYTES, parse_record_chunks

SUFFIX = ".csv"

FILES_PER_TASK = 2_000
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_lines(
    spark: SparkSession, paths: Sequence[str], **options: object
) -> DataFrame:
    """Read files or directories as text, limiting the number of tasks based on file count and size.

    By default, Spark lists each path in a separate task and reads a few dozen files per task, however small they are.
    The task startup overhead far exceeds the cost of reading the files.
    """
    min_tasks = 2 * spark.sparkContext.defaultParallelism
    is_unset = spark.conf.get(_LISTING_TASKS, None) is None
    if is_unset:
        spark.conf.set(_LISTING_TASKS, max(min_tasks, len(paths) // FILES_PER_TASK))
    try:
        lines_df = spark.read.options(**options).text(
            [files.escape_glob(path) for path in paths]
        )
    finally:
        if is_unset:
            spark.conf.unset(_LISTING_TASKS)
    input_bytes = int(
        lines_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    num_splits = (
        input_bytes
        // spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    # Large files leave some splits partly filled, so double the estimate to keep one task per split.
    return lines_df.coalesce(
        max(
            min_tasks, 2 * num_splits, len(lines_df._jdf.inputFiles()) // FILES_PER_TASK
        )
    )


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    per_file: Mapping[str, Column],
    only: Column | None = None,
    first_record: int = 1,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Return one row per data record, with ``file``, that file's ``header``, ``record_no`` and ``cells``.

    ``paths`` are files or directories, and ``only`` is a predicate on ``_metadata`` that filters the
    files. ``record_no`` numbers each file's data records from 1; ``first_record=0`` includes the header.
    The ``per_file`` columns are computed from ``file`` and ``header``, once per chunk of thousands of records.
    """
    lines_df = read_lines(spark, paths, lineSep="\n", recursiveFileLookup=True)
    chunks_df = parse_record_chunks(
        lines_df if only is None else lines_df.filter(only), max_record_bytes
    )
    file_metadata = {
        "file": files.decoded(col("file")),
        "header": csv_text.split_cells(col("header")),
    }
    chunks_df = chunks_df.withColumns(file_metadata).withColumns(dict(per_file))
    file_columns = chunks_df.drop("first_no", "records").columns
    df = chunks_df.select(
        *file_columns, "first_no", posexplode("records").alias("index", "record")
    )
    record_no = col("first_no") + col("index")
    cells = csv_text.split_cells(col("record"))
    return df.filter(record_no >= first_record).select(
        *file_columns, record_no.alias("record_no"), cells.alias("cells")
    )


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_name`` and ``modified_ms`` (null for empty files) for the files that ``read_folder`` reads."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    listing_df = reader.load(files.escape_glob(folder))
    file_name = files.relative(spark, folder, col("path")).alias("file_name")
    mtimes_df = listing_df.select(
        file_name, unix_millis("modificationTime").alias("modified_ms")
    )
    # Scans return no rows for empty files, so take the names from Spark's existing file index.
    files_df = create_local_df(
        spark, [(uri,) for uri in listing_df.inputFiles()], schema(uri=TEXT)
    )
    return (
        files_df.withColumn("path", files.decoded(col("uri")))
        .select(file_name)
        .join(mtimes_df, "file_name", "left")
    )


def read_folder(
    spark: SparkSession,
    folder: str,
    per_file: Mapping[str, Column],
    only: Column | None = None,
    first_record: int = 1,
) -> DataFrame:
    """Read ``.csv`` files recursively with ``read_records``. ``file_name`` is the path relative to ``folder``."""
    is_csv = col("_metadata.file_name").endswith(SUFFIX)
    per_file = {"file_name": files.relative(spark, folder, col("file")), **per_file}
    return read_records(
        spark,
        [folder],
        per_file,
        is_csv if only is None else is_csv & only,
        first_record,
    )


def scan_feed(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` as strings from every ``.csv`` file in a directory, normalizing missing values to null."""
    binding = csv_text.HeaderBinding(columns)
    records_df = read_folder(spark, folder, binding.per_file)
    return records_df.select(
        "file_name", *[present(binding.cell(name)).alias(name) for name in columns]
    )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for the same dialect. Spark's defaults would trim values and escape quotes with backslashes."""
    return df.write.format("csv").options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    )


def publish_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files to a staging directory, then rename it to ``path``, which must not already exist."""
    spark = df.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    with temporary_folder(spark, path.rpartition("/")[0] or ".") as staging_dir:
        csv_writer(df).save(files.join(staging_dir, "parts"))
        files.rename(spark, files.join(staging_dir, "parts"), path)


def read_written(
    spark: SparkSession, path: str, target_schema: StructType
) -> DataFrame:
    """Read ``csv_writer`` output, casting each column to its type in ``target_schema``."""
    binding = csv_text.HeaderBinding(target_schema.names)
    records_df = read_records(spark, [path], binding.per_file)
    return records_df.select(
        *[
            binding.cell(c.name).try_cast(c.dataType).alias(c.name)
            for c in target_schema
        ]
    )
