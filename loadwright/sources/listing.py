"""List, hash and copy files on the executors, regardless of file name or size.

Spark's own listing is collected on the driver and skips names that start with `_` or `.`. Here
a listing is a DataFrame with each file's `path` relative to a folder. These functions require a
file system that PyArrow supports; on any other they fail rather than silently omit files.
"""

import hashlib
import posixpath
import re
from collections import deque
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.operators.python_rows import flat_map_rows
from loadwright.storage import filesystem

# A single task walks the tree breadth-first until it has found this many subfolders per core.
FOLDERS_PER_CORE = 4


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List the `path` and `size` of files under `folder` whose names match the glob `pattern`."""
    uri = _to_pyarrow_uri(spark, folder)
    cores = spark.sparkContext.defaultParallelism

    def discover_folders(_) -> Iterator[tuple]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        folders = deque([root])
        while 0 < len(folders) < FOLDERS_PER_CORE * cores:
            yield folders[0], False
            entries = arrow_fs.get_file_info(fs.FileSelector(folders.popleft()))
            folders += (
                entry.path for entry in entries if entry.type == fs.FileType.Directory
            )
        yield from ((path, True) for path in folders)

    def list_folder(path: str, recursive: bool) -> Iterator[tuple]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        entries = arrow_fs.get_file_info(fs.FileSelector(path, True, recursive))
        return ((posixpath.relpath(e.path, root), e.size) for e in entries if e.is_file)

    schema = StructType.fromDDL("folder string, recursive boolean")
    folders = flat_map_rows(
        spark.range(1, numPartitions=1), discover_folders, schema
    ).repartition(cores)
    files = flat_map_rows(
        folders, list_folder, StructType.fromDDL("path string, size long")
    )
    name = F.substring_index("path", "/", -1)
    return files.filter(
        name.rlike(rf"(?s)\A{filesystem.glob_to_regex(spark, pattern)}\z")
    )


def hash_files(files: DataFrame, folder: str) -> DataFrame:
    """Stream each listed file to compute its `size` and `sha256`; both are null if it is missing."""
    uri = _to_pyarrow_uri(files.sparkSession, folder)

    def hash_file(path: str) -> Iterator[tuple]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        try:
            with arrow_fs.open_input_file(f"{root}/{path}") as stream:
                yield path, stream.size(), hashlib.file_digest(
                    stream, "sha256"
                ).hexdigest()
        except FileNotFoundError:
            yield path, None, None

    schema = StructType.fromDDL("path string, size long, sha256 string")
    return flat_map_rows(_repartition_by_path(files.select("path")), hash_file, schema)


def copy_files(
    files: DataFrame, folder: str, target: str, new_path: Column
) -> tuple[int, int]:
    """Copy each listed file to `new_path` under `target`; return the (copied, missing) counts."""
    uris = [_to_pyarrow_uri(files.sparkSession, path) for path in (folder, target)]

    def copy_file(src_path: str, dest_path: str) -> Iterator[tuple]:
        (src_fs, src_root), (dest_fs, dest_root) = map(fs.FileSystem.from_uri, uris)
        dest_fs.create_dir(posixpath.dirname(f"{dest_root}/{dest_path}"))
        try:
            fs.copy_files(
                f"{src_root}/{src_path}", f"{dest_root}/{dest_path}", src_fs, dest_fs
            )
        except FileNotFoundError:
            yield (False,)
        else:
            yield (True,)

    paths = _repartition_by_path(files.select("path", new_path.alias("copy")))
    results = flat_map_rows(paths, copy_file, StructType.fromDDL("copied boolean"))
    return tuple(results.selectExpr("count_if(copied)", "count_if(NOT copied)").first())


def _repartition_by_path(files: DataFrame) -> DataFrame:
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism, "path")


def _to_pyarrow_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's URI, mapping Hadoop's `s3a` and `s3n` schemes to PyArrow's `s3`."""
    return re.sub(r"\As3[an]:", "s3:", filesystem.get_encoded_uri(spark, folder))
