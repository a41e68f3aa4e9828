"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage the session can read and write.
"""

import re
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"([\\{},\[\]*?])", r"\\\1", path)


def glob_to_regex(spark: SparkSession, pattern: str) -> str:
    """Convert a glob pattern to a regular expression using the same rules as Spark's readers."""
    return (
        getattr(spark._jvm, "org.apache.hadoop.fs.GlobPattern")
        .compile(pattern)
        .pattern()
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root, including `path` itself."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme. Unlike `get_encoded_uri`, skip percent-encoding."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_encoded_uri(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def count_files(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def count_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, source = _resolve(spark, path)
    if not fs.rename(source, _path(spark, new_path)):
        raise OSError(f"could not rename {path} to {new_path}")


def list_names(
    spark: SparkSession, folder: str, pattern: str, last: int | None = None
) -> list[str]:
    """Return the sorted names in `folder` that match a glob, optionally only the `last` N."""
    fs, hadoop_path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    statuses = fs.globStatus(hadoop_path) or []
    start = max(len(statuses) - last, 0) if last else 0
    return [
        statuses[index].getPath().getName() for index in range(start, len(statuses))
    ]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _resolve(spark, f"{folder}/_pending-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, _path(spark, f"{folder}/{name}")):
        raise OSError(f"could not create {folder}/{name}")


class OwnedFolder:
    """A uniquely named folder owned by the current run. Only owned folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._target = _resolve(spark, self.path)

    def create(self) -> str:
        """Create the folder and return its fully qualified, percent-encoded URI."""
        self._system.mkdirs(self._target)
        return self._system.makeQualified(self._target).toUri().toASCIIString()

    def remove(self) -> None:
        self._system.delete(self._target, True)

    def remove_on_exit(self) -> None:
        self.create()
        self._system.deleteOnExit(self._target)
