"""List, read and write deliveries in a feed's landing folder."""

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    raise_error,
    struct,
    substring_index,
    to_json,
    try_element_at,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse import files
from tallyhouse.contracts import Contract, Field, Registry
from tallyhouse.functions.draws import uuid_of
from tallyhouse.functions.times import epoch_micros, from_epoch_millis
from tallyhouse.schemas import ARRIVAL_ORDER, BIGINT, TEXT, schema
from tallyhouse.scratch import materialize_compactly, scratch_folder
from tallyhouse.session import create_local_df
from tallyhouse.sources.csv_files import SUFFIX, publish_csv, read_lines, read_records
from tallyhouse.sources.csv_text import HeaderBinding

log = logging.getLogger(__name__)

_NAMES = schema(file_name=TEXT)
_TIMES = schema(file_name=TEXT, modified_ms=BIGINT)
_LENIENT_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "ignoreMissingFiles": True,
    "ignoreCorruptFiles": True,
}


@dataclass(frozen=True)
class Delivery(files.FileEntry):
    """A CSV file, or a folder of CSV part files, whose name ends in ``.csv``. ``batch_id`` gives the arrival order."""

    batch_id: int

    @property
    def stem(self) -> str:
        return self.name.removesuffix(SUFFIX)

    @property
    def arrived_at(self) -> datetime:
        return datetime(1970, 1, 1) + timedelta(milliseconds=self.modified_ms)


def _number_by_arrival(entries: Iterable[files.FileEntry]) -> list[Delivery]:
    """Assign increasing batch IDs based on modification time in microseconds. Ties keep their input order."""
    deliveries: list[Delivery] = []
    for entry in sorted(entries, key=lambda entry: entry.modified_ms):
        min_batch_id = deliveries[-1].batch_id + 1 if deliveries else 0
        deliveries.append(
            Delivery(
                entry.path,
                entry.modified_ms,
                max(entry.modified_ms * 1000, min_batch_id),
            )
        )
    return deliveries


def field_cell(binding: HeaderBinding, field: Field, *key_cols: Column) -> Column:
    """Return a record's cell for a field, or a UUID if the field is generated and the file lacks the column.

    The UUID is derived deterministically from ``key_cols``, so reprocessing a delivery cannot give its rows new IDs.
    """
    cell = binding.cell(field.name)
    if not field.generated:
        return cell
    return (
        when(binding.has_column(field.name), cell)
        .otherwise(uuid_of(*key_cols))
        .alias(field.name)
    )


@dataclass(frozen=True)
class Inbox:
    """A feed's landing folder. Deliveries must appear atomically, for example by being renamed into it.

    Rows are ordered by their delivery's modification time and name, then by their position in it. Producers
    that supply their own ``batch_id`` and ``row_id`` columns use a ``numbered`` inbox.
    """

    spark: SparkSession
    folder: str
    numbered: bool = False

    def deliveries(self) -> list[Delivery]:
        """List all deliveries, including those with hidden names, oldest first."""
        return _number_by_arrival(
            e for e in files.listing(self.spark, self.folder) if e.name.endswith(SUFFIX)
        )

    def newest(self) -> list[Delivery]:
        """Return the latest delivery, if any. Ties resolve to the name that sorts last."""
        return self.deliveries()[-1:]

    def openable(self, deliveries: Sequence[Delivery]) -> list[Delivery]:
        """Return the readable deliveries. Unreadable ones are logged as errors and left for a later run."""
        readable = []
        for delivery in deliveries:
            try:
                files.probe(self.spark, delivery.path)
                readable.append(delivery)
            except Py4JJavaError as error:
                log.error(
                    "%s cannot be read: %s",
                    delivery.path,
                    error.java_exception.getMessage(),
                )
        return readable

    def listing(self) -> DataFrame:
        """Return the ``file_name`` and ``modified_at`` of all ``deliveries``.

        Only deliveries missing from the scan are looked up individually: empty files, folders and hidden names.
        """
        names = [
            (name,)
            for name in files.names(self.spark, self.folder)
            if name.endswith(SUFFIX)
        ]
        names_df = create_local_df(self.spark, names, _NAMES)

        def scan_modification_times() -> DataFrame:
            reader = self.spark.read.format("binaryFile").options(
                pathGlobFilter=f"*{SUFFIX}", **_LENIENT_READ_OPTIONS
            )
            name = files.relative(self.spark, self.folder, col("path"))
            modified_ms = unix_millis("modificationTime")
            return reader.load(files.escape_glob(str(self.folder))).select(
                name, modified_ms
            )

        scanned_df = (
            self._attempt(scan_modification_times, _TIMES)
            if names
            else create_local_df(self.spark, [], _TIMES)
        )
        unscanned_rows = []
        for (name,) in names_df.join(scanned_df, "file_name", "left_anti").collect():
            with suppress(FileNotFoundError):
                unscanned_rows.append(
                    (
                        name,
                        files.entry(
                            self.spark, files.join(self.folder, name)
                        ).modified_ms,
                    )
                )
        listing_df = scanned_df.join(names_df, "file_name", "left_semi").union(
            create_local_df(self.spark, unscanned_rows, _TIMES)
        )
        return listing_df.select(
            "file_name", from_epoch_millis(col("modified_ms")).alias("modified_at")
        )

    def listed(self, listing_df: DataFrame) -> list[Delivery]:
        """Convert ``listing`` rows to deliveries, oldest first, without fetching file metadata again."""
        folder = files.qualify_path(self.spark, self.folder)
        rows = sorted(
            listing_df.select("file_name", epoch_micros(col("modified_at"))).collect()
        )
        return _number_by_arrival(
            files.FileEntry(files.join(folder, name), micros // 1000)
            for name, micros in rows
        )

    def openable_rows(self, listing_df: DataFrame) -> DataFrame:
        """Filter a ``listing`` to readable files. Tasks open them; those yielding no lines fall back to ``openable``."""
        paths = [d.path for d in self.listed(listing_df) if files.is_scannable(d.name)]

        def scan_readable_names() -> DataFrame:
            paths_df = (
                read_lines(self.spark, paths, **_LENIENT_READ_OPTIONS)
                .select("_metadata.file_path")
                .distinct()
            )
            return paths_df.select(
                files.decoded(col("file_path")).alias("file")
            ).select(self._delivery_of("file"))

        unverified_df = (
            listing_df.join(
                self._attempt(scan_readable_names, _NAMES), "file_name", "left_anti"
            )
            if paths
            else listing_df
        )
        unreadable_names = [
            (d.name,) for d in self.listed(unverified_df) if not self.openable([d])
        ]
        return listing_df.join(
            create_local_df(self.spark, unreadable_names, _NAMES),
            "file_name",
            "left_anti",
        )

    def read(
        self, deliveries: Sequence[Delivery], contract: Contract | Registry
    ) -> DataFrame:
        """Read the deliveries in a single scan, preserving raw cell values.

        Columns: ``delivery`` (its name), ``batch_id``, ``row_id``, the contract's fields, resolved against each file's
        own header, and ``original``: a struct of the record's ``part``, ``record_no``, ``header`` and ``cells``.
        Generated fields derive from the delivery name and the record's position and content, not the modification time.
        """
        binding = HeaderBinding(
            contract.names + (ARRIVAL_ORDER if self.numbered else [])
        )

        def read_paths(paths: list[str], delivery_name: Column) -> DataFrame:
            per_file_cols = binding.per_file | {
                "delivery": delivery_name,
                "part": substring_index("file", "/", -1),
            }
            if not self.numbered:
                batch_ids_json = lit(
                    json.dumps({d.name: d.batch_id for d in deliveries})
                )
                per_file_cols["batch_id"] = try_element_at(
                    from_json(batch_ids_json, "map<string,bigint>"), delivery_name
                )
            return read_records(self.spark, paths, per_file_cols)

        scannable_df = read_paths(
            [d.path for d in deliveries if files.is_scannable(d.name)],
            self._delivery_of("file"),
        )
        copied_dfs = [
            read_paths([self._copy_of(d)], lit(d.name))
            for d in deliveries
            if not files.is_scannable(d.name)
        ]
        if self.numbered:
            batch_id, row_id = key_cols = [
                _parse_bigint_cell(binding, name) for name in ARRIVAL_ORDER
            ]
        else:
            batch_id = col("batch_id")
            row_id = struct("part", "record_no")
            key_cols = [
                col("delivery"),
                col("part"),
                col("record_no"),
                to_json("cells"),
            ]
        return reduce(DataFrame.union, copied_dfs, scannable_df).select(
            "delivery",
            batch_id.alias("batch_id"),
            row_id.alias("row_id"),
            *[field_cell(binding, field, *key_cols) for field in contract.fields],
            struct("part", "record_no", "header", "cells").alias("original"),
        )

    def arrivals(self) -> DataFrame:
        """Stream the ``delivery`` name of each new file, regardless of file age, without opening any files.

        Spark's file stream source ignores names that start with a dot or an underscore.
        """
        files.make_folder(self.spark, self.folder)
        return (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(maxFileAge=files.UNLIMITED_FILE_AGE, recursiveFileLookup=True)
            .load(files.escape_glob(str(self.folder)))
            .select(self._delivery_of("path").alias("delivery"))
            .filter(col("delivery").endswith(SUFFIX))
        )

    def named(self, names: Iterable[str]) -> list[Delivery]:
        """Look up deliveries by name, oldest first, without listing the folder."""
        return _number_by_arrival(
            files.entry(self.spark, files.join(self.folder, name))
            for name in sorted(names)
        )

    def deliver(self, df: DataFrame, name: str) -> str:
        """Write ``df`` as a new delivery, which becomes visible only when complete, and return its path."""
        publish_csv(df, self.path_of(name))
        return self.path_of(name)

    def path_of(self, name: str) -> str:
        return files.join(self.folder, name.removesuffix(SUFFIX) + SUFFIX)

    def _attempt(
        self, scan: Callable[[], DataFrame], output_schema: StructType
    ) -> DataFrame:
        """Materialize a scan, or return an empty DataFrame on failure. Even lenient scans fail on permission errors."""
        try:
            return materialize_compactly(scan().toDF(*output_schema.names))
        except (Py4JJavaError, PySparkException) as error:
            log.warning(
                "%s cannot be scanned, so its deliveries are tried one by one: %s",
                self.folder,
                error,
            )
            return create_local_df(self.spark, [], output_schema)

    def _delivery_of(self, path_col: str) -> Column:
        """Extract the delivery name, which is the first path segment after the inbox folder."""
        return substring_index(
            files.relative(self.spark, self.folder, col(path_col)), "/", 1
        )

    def _copy_of(self, delivery: Delivery) -> str:
        """Copy a delivery to a scratch path that Spark can scan, and return that path."""
        path = files.join(scratch_folder(self.spark, "renamed"), f"delivery{SUFFIX}")
        files.copy(self.spark, delivery.path, path)
        return path


def merge_listings(*listings: Sequence[Delivery]) -> list[list[Delivery]]:
    """Reassign batch IDs in a single sequence across inboxes. Timestamp ties are broken by argument order."""
    deliveries_by_path = {
        delivery.path: delivery for delivery in _number_by_arrival(chain(*listings))
    }
    return [
        [deliveries_by_path[delivery.path] for delivery in listing]
        for listing in listings
    ]


def _parse_bigint_cell(binding: HeaderBinding, column: str) -> Column:
    error_message = concat(
        lit(f"a row of a numbered inbox has no {column}: "), col("delivery")
    )
    return coalesce(binding.cell(column).try_cast("bigint"), raise_error(error_message))
