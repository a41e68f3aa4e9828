"""Support for hidden files, which Spark's readers skip because a name starts with `_` or `.`.

A site called `_hq` or a package called `_Master.dtsx` is valid data, but no reader option makes
Spark open it. Executors therefore copy these files to a mirror folder under names that Spark
accepts, and `original_path` maps them back to their source paths.
"""

from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.sources.listing import copy_files
from loadwright.storage import filesystem

# Prepended to each hidden name in a mirror; also the name of the folder containing the copies.
UNHIDDEN_PREFIX = "unhidden~"

_BEFORE_HIDDEN_NAME = r"(?<![^/])(?=\.|_[^=/]*(/|\z))"

# Marker, metadata and checksum files created by writers. They contain no data.
_MARKER_FILE_PATTERN = (
    r"(?<![^/])(_SUCCESS|_published|_(common_)?metadata|\.[^/]*\.crc"
    r"|_spark_metadata/\d+(\.compact)?)\z"
)
# Data that a Hadoop writer has not committed yet.
_IN_PROGRESS_PATTERN = r"(?<![^/])(_temporary/0|\.spark-staging-[^/]*)/|\._COPYING_\z"


def is_hidden() -> Column:
    return F.col("path").rlike(_BEFORE_HIDDEN_NAME)


def is_marker() -> Column:
    return F.col("path").rlike(_MARKER_FILE_PATTERN)


def is_in_progress() -> Column:
    return F.col("path").rlike(_IN_PROGRESS_PATTERN)


def mirror_files(files: DataFrame, folder: str, mirror: str) -> tuple[int, int]:
    """Copy files from `folder` to Spark-visible paths and return the (copied, missing) counts."""
    folder_path = unquote(
        urlsplit(filesystem.get_encoded_uri(files.sparkSession, folder)).path
    )
    full_path = F.concat(F.lit(f"{UNHIDDEN_PREFIX}{folder_path.rstrip('/')}/"), "path")
    return copy_files(
        files,
        folder,
        mirror,
        F.regexp_replace(full_path, _BEFORE_HIDDEN_NAME, UNHIDDEN_PREFIX),
    )


def original_path(path: str) -> str:
    """Return SQL that maps a mirrored path to its source path and leaves other paths unchanged."""
    return f"replace(regexp_replace({path}, '^.*/{UNHIDDEN_PREFIX}/', '/'), '/{UNHIDDEN_PREFIX}', '/')"
