"""File utilities for any Hadoop-compatible file system."""

import posixpath
import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

# Files produced by a Spark write: part files, the success marker, and their checksums.
_OUTPUT_FILE_PATTERN = re.compile(r"\.?(part-\d+[-.].*|_SUCCESS)(\.crc)?")
# Staging folders left behind by a failed write.
_STAGING_FOLDER_PATTERN = re.compile(r"_temporary|\.spark-staging-.*")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, location = _resolve_hadoop_path(spark, path)
    return filesystem.exists(location)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding those that Spark treats as hidden."""
    filesystem, location = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(location):
        return []
    names = (status.getPath().getName() for status in filesystem.listStatus(location))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_base_folder(spark: SparkSession, pattern: str) -> str:
    """Return the deepest folder containing all matches of a path or glob, fully qualified."""
    filesystem, location = _resolve_hadoop_path(spark, pattern)
    location = filesystem.makeQualified(location)
    while not location.isRoot() and not filesystem.isDirectory(location):
        location = location.getParent()
    return location.toString()


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path contains anything but the output of a Spark write.

    Overwriting a table clears its folder, so a mistyped path could delete unrelated files.
    """
    filesystem, location = _resolve_hadoop_path(spark, path)
    pending = [location] if filesystem.exists(location) else []
    while pending:
        for status in filesystem.listStatus(pending.pop()):
            name = status.getPath().getName()
            is_folder = status.isDirectory()
            if is_folder and "=" in name:
                pending.append(status.getPath())
            elif not (
                _STAGING_FOLDER_PATTERN if is_folder else _OUTPUT_FILE_PATTERN
            ).fullmatch(name):
                raise FileExistsError(
                    f"will not replace {path}: {name} is not from an earlier run"
                )


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    filesystem, location = _resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(location).getLength()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its fully qualified path."""
    filesystem, location = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(location)
    return filesystem.makeQualified(location).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    filesystem, location = _resolve_hadoop_path(spark, source)
    if not filesystem.rename(location, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, location = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(location)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting it if it exists."""
    filesystem, location = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(location, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file, so that readers never see a partial write."""
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path, for use on executors."""
    scheme, authority, location = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", path
    ).groups("")
    scheme = "s3" if scheme == "s3a" else scheme
    filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return filesystem, root.rstrip("/") + location


class ManagedFolder:
    """A uniquely named folder inside ``parent``; the only kind of path the library ever removes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._spark = spark

    def remove(self) -> None:
        """Remove the folder and its contents."""
        filesystem, location = _resolve_hadoop_path(self._spark, self.path)
        filesystem.delete(location, True)

    def remove_on_exit(self) -> None:
        """Create the folder and register it for removal when the application exits."""
        filesystem, location = _resolve_hadoop_path(self._spark, self.path)
        filesystem.mkdirs(location)
        filesystem.deleteOnExit(location)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location
