"""Versioned Parquet tables that support safe updates without a transactional table format.

Overwriting a directory that the same job reads destroys it, and an interrupted append leaves a partial batch.
Each commit therefore goes to a new numbered subdirectory, which is renamed into place only once it is complete.
Data is never deleted. Concurrent writers are not supported.
"""

import dataclasses
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, regexp_extract, regexp_replace
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyhouse import files
from tallyhouse.scratch import temporary_folder

APPEND = "append"
REPLACE = "replace"
REWRITE = "rewrite"
COMPACT = "compact"

# Data with this column is partitioned by it, so each partition can be read or rewritten independently.
PART = "part"

_CHANGE_NAME = re.compile(r"change=(\d+)-([a-z]+)(?:-([^/]+))?\Z")
# A commit contains an empty tombstone file with this prefix for each folder it supersedes.
_TAKEOVER_PREFIX = "_took-over-"
_BASELINE = "0"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(c.dataType).alias(c.name) for c in schema])
        .limit(0)
    )


@dataclass(frozen=True)
class ParquetData:
    """A read-only, unversioned Parquet file or directory."""

    spark: SparkSession
    path: str
    schema: StructType

    def with_schema(self, schema: StructType) -> "ParquetData":
        return dataclasses.replace(self, schema=schema)

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def stored_schema(self) -> StructType:
        return (
            self.spark.read.parquet(files.escape_glob(self.path)).schema
            if self.exists()
            else self.schema
        )

    def read(self) -> DataFrame:
        """Read the data, or return an empty DataFrame with the same schema if the path does not exist."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(files.escape_glob(self.path))

    def stream(self, **options: object) -> DataFrame:
        """Stream rows from existing and newly added files."""
        parent_dir, _, name = files.escape_glob(self.path).rpartition("/")
        # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
        return _stream_reader(self.spark, self.schema, options).parquet(
            files.join(parent_dir or ".", f"{{{name}}}")
        )


def _stream_reader(
    spark: SparkSession, schema: StructType, options: dict
) -> DataStreamReader:
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", files.UNLIMITED_FILE_AGE)
        .options(**options)
    )


@dataclass(frozen=True)
class Folder:
    """The data directory of a commit, or of one of its partitions (``part``)."""

    path: str
    number: int
    kind: str
    step: str | None
    part: str | None = None

    @classmethod
    def of_change(cls, path: str) -> "Folder":
        version, operation, step = _CHANGE_NAME.search(path).groups()
        return cls(path, int(version), operation, step)

    @property
    def name(self) -> str:
        return f"{self.number}.{self.part}" if self.part else str(self.number)


@dataclass(frozen=True)
class Table:
    """A directory of commits, each of which appends rows or supersedes some or all earlier data.

    ``baseline`` is the table's initial data; it is neither copied nor modified. ``part`` is a SQL expression
    that computes the ``PART`` partition column on write. ``evolves`` enables schema evolution: reads also
    include stored columns that are missing from ``schema``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    baseline: "ParquetData | Table | None" = None
    partition_by: Sequence[str] = ()
    part: str | None = None
    evolves: bool = False
    step: str | None = None
    last_version: int | None = None
    chosen: frozenset[str] | None = None

    def at(self, step: str) -> "Table":
        """Return a view scoped to a step: a named unit of work, such as a micro-batch.

        Reads exclude the step's own commit, and its write is idempotent. A step that fails between
        writes to two tables can therefore be retried safely.
        """
        return dataclasses.replace(self, step=step)

    def as_of(self, version: int) -> "Table":
        """Return a snapshot for reading the table at ``version``, unaffected by later writes."""
        return dataclasses.replace(self, last_version=version)

    def with_schema(self, schema: StructType) -> "Table":
        """Return a view with exactly this schema. Columns missing from the stored data are read as null."""
        return dataclasses.replace(self, schema=schema, evolves=False)

    def with_stored_columns(self) -> "Table":
        """Return a view with the declared columns followed by any additional stored columns."""
        return self.with_schema(_merge_schemas(self.schema, self.stored_schema()))

    def only(
        self, predicate: Callable[[Folder], bool], baseline: bool = True
    ) -> "Table":
        """Select the active folders matching ``predicate``, to read and then ``rewrite`` or ``compact``."""
        names = {folder.name for folder in self.folders() if predicate(folder)}
        return dataclasses.replace(
            self, chosen=frozenset(names | {_BASELINE} if baseline else names)
        )

    def without(self, other: "Table") -> "Table":
        """Select the data not read by ``other``, another version or selection of the same table."""
        (other_folders, other_baseline), own_baseline = (
            other._current(),
            self._current()[1],
        )
        excluded = set(other_folders)
        return self.only(
            lambda folder: folder not in excluded,
            baseline=bool(own_baseline and not other_baseline),
        )

    def holding(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "Table":
        """Select the folders with at least one row that passes ``filter_fn``, excluding the baseline."""
        folders = self.folders()
        if not folders:
            return self.only(lambda _: False, baseline=False)
        folder_col = regexp_replace(files.source_file(), r"/[^/]*\z", "").alias(
            "_folder"
        )
        paths = {
            path
            for (path,) in filter_fn(self._scan(folders, folder_col))
            .select("_folder")
            .distinct()
            .collect()
        }
        return self.only(lambda folder: folder.path in paths, baseline=False)

    def exists(self) -> bool:
        return bool(self._visible(self._changes())) or (
            self.baseline is not None and self.baseline.exists()
        )

    def version(self) -> int:
        """Return the latest commit version, or 0 if there are no commits."""
        return max((commit.number for commit in self._changes()), default=0)

    def steps(self) -> list[str]:
        """Return the steps that have committed to the table, oldest first."""
        return [commit.step for commit in self._changes() if commit.step]

    def folders(self) -> list[Folder]:
        """Return the active Parquet data folders, excluding the baseline."""
        return self._current()[0]

    def stored_schema(self) -> StructType:
        """Return the merged schema of the current data, which may differ from the declared schema."""
        folders, baseline = self._current()
        paths = [files.escape_glob(folder.path) for folder in folders]
        schemas = [baseline.stored_schema()] if baseline else []
        schemas += (
            [self.spark.read.parquet(*paths, mergeSchema=True).schema] if paths else []
        )
        return _merge_schemas(*schemas) if schemas else self.schema

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        folders, baseline = self._current()
        if self.evolves and (folders or isinstance(baseline, Table)):
            return self.with_stored_columns().read()
        if not baseline:
            return self._scan(folders)
        baseline_df = baseline.with_schema(self.schema).read()
        return baseline_df.union(self._scan(folders)) if folders else baseline_df

    def read_changes(self) -> DataFrame:
        """Read the current snapshot, excluding rows that are still in the baseline."""
        return self._scan(self.folders())

    def appended_since(self, version: int) -> DataFrame | None:
        """Return the rows appended after ``version``, or None if any later commit is not an append."""
        if any(
            commit.number > version and commit.kind != APPEND
            for commit in self._visible(self._changes())
        ):
            return None
        return self._scan(
            [folder for folder in self.folders() if folder.number > version]
        )

    def stream(self, start: int = 0, **options: object) -> DataFrame:
        """Stream the snapshot at version ``start`` and each later committed append, ignoring compactions.

        A stream cannot retract rows, so this raises ``ValueError`` if rows were replaced or rewritten after
        ``start``. The job must then restart from the current ``version`` with a new checkpoint.
        """
        commits = self._changes()
        if any(
            commit.number > start and commit.kind in (REPLACE, REWRITE)
            for commit in commits
        ):
            raise ValueError(
                f"rows of {self.path} were changed after version {start}, which a stream cannot show"
            )
        reader = _stream_reader(self.spark, self.schema, options).option(
            "recursiveFileLookup", True
        )
        root = files.qualify_path(self.spark, self.path)
        stream_df = reader.parquet(
            files.join(files.escape_glob(root), f"change=*-{APPEND}*")
        )
        # Without atomic renames, a crashed writer can leave a folder that has no success marker.
        uncommitted = {attempt.number for attempt in self._attempts()} - {
            commit.number for commit in commits
        }
        if start or uncommitted:
            version_col = regexp_extract(
                "_metadata.file_path", r".*/change=(\d+)-", 1
            ).cast("bigint")
            stream_df = stream_df.filter(
                (version_col > start) & ~version_col.isin(sorted(uncommitted))
            )

        folders, baseline = self.as_of(start)._current()
        if folders:
            patterns = ",".join(
                files.escape_glob(folder.path.removeprefix(f"{root}/"))
                for folder in folders
            )
            stream_df = stream_df.union(
                reader.parquet(files.join(files.escape_glob(root), f"{{{patterns}}}"))
            )
        return (
            stream_df.union(baseline.with_schema(self.schema).stream())
            if baseline
            else stream_df
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            dataclasses.replace(self, part=None).append(
                create_empty_df(self.spark, self.schema)
            )

    def append(self, df: DataFrame) -> None:
        self._write(df, APPEND)

    def replace(self, df: DataFrame) -> None:
        self._write(df, REPLACE)

    def rewrite(self, df: DataFrame) -> None:
        """Replace the selected data with ``df``, leaving all other files untouched."""
        self._write(df, REWRITE)

    def compact(self, df: DataFrame) -> None:
        """Rewrite the selected data into new files. The rows must be identical, as running streams ignore this."""
        self._write(df, COMPACT)

    def superseded(self) -> list[str]:
        """List the paths, oldest first, that no new reader or retried step needs, for use by a retention policy.

        A lagging stream still needs the append commits among them.
        """
        last_non_append = max(
            (commit.number for commit in self._changes() if commit.kind != APPEND),
            default=1,
        )
        snapshot = self.as_of(last_non_append - 1)
        commits = snapshot._changes()
        active = {folder.number for folder in snapshot.folders()}
        obsolete = {}
        last_replace = max(
            (commit.number for commit in commits if commit.kind == REPLACE), default=0
        )
        for commit, names in commits.items():
            # Deleting a commit's tombstones would reactivate the data it superseded, unless that is deleted too.
            tombstoned = {
                int(name.removeprefix(_TAKEOVER_PREFIX).split(".")[0])
                for name in names
                if name.startswith(_TAKEOVER_PREFIX)
            }
            is_unused = commit.number not in {*active, last_replace} and tombstoned <= {
                *obsolete,
                commit.number,
            }
            if commit.number < last_replace or is_unused:
                obsolete[commit.number] = commit.path
        return list(obsolete.values())

    def _attempts(self) -> list[Folder]:
        return [
            Folder.of_change(entry.path)
            for entry in files.find(self.spark, self.path, "change=*")
        ]

    def _changes(self) -> dict[Folder, list[str]]:
        """Map each completed commit, oldest first, to the names of its partitions and marker files."""
        contents: dict[Folder, list[str]] = {}
        for entry in files.find(
            self.spark,
            self.path,
            f"change=*/{{{files.SUCCESS_MARKER},{PART}=*,{_TAKEOVER_PREFIX}*}}",
        ):
            contents.setdefault(
                Folder.of_change(entry.path.rpartition("/")[0]), []
            ).append(entry.name)
        return {
            commit: names
            for commit, names in contents.items()
            if files.SUCCESS_MARKER in names
            and (self.last_version is None or commit.number <= self.last_version)
        }

    def _visible(self, commits: Iterable[Folder]) -> list[Folder]:
        return [
            commit for commit in commits if not self.step or commit.step != self.step
        ]

    def _current(self) -> "tuple[list[Folder], ParquetData | Table | None]":
        commits, active = self._changes(), {_BASELINE: self.baseline}
        for commit in self._visible(commits):
            names = set(commits[commit])
            retained = {
                name: folder
                for name, folder in active.items()
                if _TAKEOVER_PREFIX + name not in names
            }
            partitions = [
                name.removeprefix(f"{PART}=")
                for name in commits[commit]
                if name.startswith(f"{PART}=")
            ]
            added = [
                dataclasses.replace(
                    commit, path=files.join(commit.path, f"{PART}={p}"), part=p
                )
                for p in partitions
            ]
            # An empty partitioned commit has no data files, so it tombstones itself.
            added = added or [commit] * (_TAKEOVER_PREFIX + commit.name not in names)
            active = ({} if commit.kind == REPLACE else retained) | {
                folder.name: folder for folder in added
            }
        active = {
            name: folder
            for name, folder in active.items()
            if self.chosen is None or name in self.chosen
        }
        baseline = active.pop(_BASELINE, None)
        return list(active.values()), baseline

    def _scan(self, folders: Sequence[Folder], *extra_cols: Column) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        options = (
            {"basePath": self.path}
            if self.partition_by
            else {"recursiveFileLookup": True}
        )
        reader = self.spark.read.schema(self.schema).options(**options)
        return reader.parquet(
            *[files.escape_glob(folder.path) for folder in folders]
        ).select(*self.schema.names, *extra_cols)

    def _write(self, df: DataFrame, operation: str) -> None:
        if self.step and self.step in self.steps():
            return
        version = max((attempt.number for attempt in self._attempts()), default=0) + 1
        tombstoned = []
        if operation in (REWRITE, COMPACT):
            folders, baseline = self._current()
            tombstoned = [folder.name for folder in folders] + [_BASELINE] * bool(
                baseline
            )
        if self.part:
            missing_cols = {
                c.name: lit(None).cast(c.dataType)
                for c in self.schema
                if c.name not in df.columns
            }
            df = df.withColumns(missing_cols).withColumn(PART, expr(self.part))
        has_partition_col = PART in df.columns and PART not in self.schema.names
        with temporary_folder(self.spark, self.path) as temp_dir:
            staging_path = files.join(temp_dir, "rows")
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(
                staging_path,
                partitionBy=(
                    [PART] if has_partition_col else list(self.partition_by) or None
                ),
            )
            if has_partition_col and not files.find(
                self.spark, staging_path, f"{PART}=*"
            ):
                tombstoned.append(str(version))
            for name in tombstoned:
                files.touch(
                    self.spark, files.join(staging_path, _TAKEOVER_PREFIX + name)
                )
            name = f"change={version:010d}-{operation}" + (
                f"-{self.step}" if self.step else ""
            )
            files.rename(self.spark, staging_path, files.join(self.path, name))


def _merge_schemas(*schemas: StructType) -> StructType:
    """Merge schemas by column name, keeping the position and definition of each column's first occurrence."""
    fields = {}
    for schema in schemas:
        for field in schema:
            fields.setdefault(field.name, field)
    return StructType(list(fields.values()))
