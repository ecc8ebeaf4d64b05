"""File and directory operations built on Hadoop's FileSystem API, so they work on any path Spark can read."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, substr, url_decode

# Spark writes this file last, once all of a job's output is committed.
SUCCESS_MARKER = "_SUCCESS"

# By default a file stream skips files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileEntry:
    """A file or directory, with its full path and its modification time in epoch milliseconds."""

    path: str
    modified_ms: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def join(directory: str, *parts: str) -> str:
    return "/".join([str(directory).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat a path like ``stock[2].csv`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def source_file() -> Column:
    """Return each row's source file path, in ``FileEntry.path`` format."""
    return decoded(col("_metadata.file_path"))


def decoded(uri: Column) -> Column:
    """Normalize a URI to ``FileEntry.path`` format: drop an empty host and percent-decode, preserving ``+``."""
    without_empty_host = regexp_replace(uri, r"\A([^:/]+):///", "$1:/")
    return url_decode(replace(without_empty_host, lit("+"), lit("%2B")))


def is_scannable(name: str) -> bool:
    """Check whether Spark can scan a file name. It skips names starting with ``.`` or ``_`` and fails on colons."""
    return not name.startswith((".", "_")) and ":" not in name


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in ``FileEntry.path`` format."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is not on the local file system."""
    scheme, _, rest = qualify_path(spark, path).partition(":")
    return rest if scheme == "file" and not rest.startswith("//") else None


def relative(spark: SparkSession, directory: str, path: Column) -> Column:
    """Make a fully qualified path relative to ``directory``, which must contain it."""
    return substr(path, lit(len(join(qualify_path(spark, directory), "")) + 1))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def find(spark: SparkSession, directory: str, pattern: str) -> list[FileEntry]:
    """List glob matches under a directory, sorted by path. Empty if the directory does not exist."""
    fs, hadoop_path = resolve_path(spark, join(escape_glob(str(directory)), pattern))
    return _to_file_entries(fs.globStatus(hadoop_path) or [])


def listing(spark: SparkSession, directory: str) -> list[FileEntry]:
    """List all entries, including hidden ones, sorted by path. Empty if the directory does not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    return (
        _to_file_entries(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []
    )


def names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names of ``listing``, unsorted. Fetches in bulk to avoid a JVM round trip per entry."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def entry(spark: SparkSession, path: str) -> FileEntry:
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return _to_file_entries([fs.getFileStatus(hadoop_path)])[0]


def _to_file_entries(statuses: Iterable) -> list[FileEntry]:
    entries = [
        FileEntry(status.getPath().toString(), status.getModificationTime())
        for status in statuses
    ]
    return sorted(entries, key=lambda file_entry: file_entry.path)


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a URI as returned by ``DataFrame.inputFiles``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        spark._jvm.java.net.URI(uri)
    )
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(hadoop_path)
        .getLen()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create a new, empty file."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def probe(spark: SparkSession, path: str) -> None:
    """Open and close a file, raising the file system's error if it is unreadable. Directories are skipped."""
    fs, hadoop_path = resolve_path_without_checksums(spark, path)
    if not fs.getFileStatus(hadoop_path).isDirectory():
        fs.open(hadoop_path).close()


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or directory to a new path, even if Spark cannot scan its name."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util.copy(
        *resolve_path_without_checksums(spark, source),
        *resolve_path(spark, target),
        False,
        False,
        hadoop_conf,
    )


def resolve_path_without_checksums(spark: SparkSession, path: str):
    """Like ``resolve_path``, but bypass checksum files, which the local file system cannot name for paths with colons."""
    fs, hadoop_path = resolve_path(spark, path)
    checksum_fs_class = spark._jvm.java.lang.Class.forName(
        "org.apache.hadoop.fs.ChecksumFileSystem"
    )
    return (
        fs.getRawFileSystem() if checksum_fs_class.isInstance(fs) else fs
    ), hadoop_path


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, target_path = resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")
