"""Input file sets and per-row source file tracking.

Every reader in this package returns a `_path` column. Readers that can encounter a corrupt file
also return `_fault`, which is null for valid rows, so that one bad file never fails a scan.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.functions.names import FORMAT_EXTENSIONS, file_format
from loadwright.operators.columns import empty_dataframe
from loadwright.operators.joins import estimate_size_bytes
from loadwright.operators.ordering import ROW_INDEX_IN_PARTITION
from loadwright.sources import hidden
from loadwright.sources.listing import list_files
from loadwright.storage import filesystem
from loadwright.storage.scratch import materialize, new_scratch_folder, store

log = logging.getLogger(__name__)

PATH = "_path"
FAULT = "_fault"

FILES_PER_TASK = 1_000
BYTES_PER_TASK = 32 * 2**20

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_ROOT_MARKER_GLOB = "_{SUCCESS,published}"
_LINE_SCHEMA = "_uri string, size long, split long, line_no long, line binary"


@dataclass(frozen=True)
class FileSet:
    """Files at or under `paths` whose names match the glob `pattern`, optionally of one format.

    Reuses the file listing that Spark builds to plan a scan, without fetching it from the JVM.
    """

    spark: SparkSession
    paths: tuple[str, ...]
    pattern: str = "*"
    only_format: str | None = None

    @classmethod
    def of(cls, spark: SparkSession, folder: str, pattern: str = "*") -> "FileSet":
        """Return the matching files in an existing folder, including hidden files Spark skips.

        Only marker files and other writers' uncommitted output are excluded; the latter is logged.
        """
        visible = cls(spark, (folder,))
        unlisted_count = filesystem.count_files(spark, folder) - len(visible._listed)
        markers = (
            filesystem.list_names(spark, folder, _ROOT_MARKER_GLOB)
            if unlisted_count
            else []
        )
        if unlisted_count == sum(
            filesystem.is_file(spark, f"{folder}/{name}") for name in markers
        ):
            return visible if pattern == "*" else replace(visible, pattern=pattern)
        files = list_files(spark, folder, pattern).filter(~hidden.is_marker())
        listing = store(
            files.withColumn("unfinished", F.when(hidden.is_in_progress(), files.path)),
            files="count(unfinished)",
            example="min(unfinished)",
        )
        if listing.measures["files"]:
            log.warning(
                "left out uncommitted files in %s: %s", folder, listing.measures
            )
        mirror = new_scratch_folder(spark, "mirror")
        mirror.create()
        hidden_files = listing.rows.filter("unfinished IS NULL").filter(
            hidden.is_hidden()
        )
        hidden.mirror_files(hidden_files, folder, mirror.path)
        return cls(
            spark, (folder, mirror.path), f"{{,{hidden.UNHIDDEN_PREFIX}}}{pattern}"
        )

    @classmethod
    def under(cls, spark: SparkSession, folder: str, pattern: str = "*") -> "FileSet":
        """Like `of`, but return an empty file set if the folder does not exist yet."""
        if not filesystem.exists(spark, folder):
            return cls(spark, ())
        return cls.of(spark, folder, pattern)

    def scan(
        self, source: str, schema: StructType | None = None, **options
    ) -> DataFrame:
        """Read with a built-in Spark data source, adding the file's encoded URI as `_uri`."""
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=self.pattern, **options
        )
        with few_listing_tasks(self.spark):
            df = reader.load(
                list(map(filesystem.escape_glob, self.paths)), source, schema
            )
        return self._of_format(df.selectExpr("*", "_metadata.file_path AS _uri"))

    def addresses(self) -> DataFrame:
        """Return the `_uri` of each file, including zero-byte files, which scans omit."""
        jvm = self.spark._jvm
        uris = jvm.scala.Predef.genericWrapArray(self._listed).toList()
        encoder = jvm.Encoders.STRING()
        df = DataFrame(
            self.spark._jsparkSession.createDataset(uris, encoder).toDF(), self.spark
        )
        # Normalize to match scans, which use a single slash in URIs that have no host.
        return self._of_format(
            df.selectExpr("regexp_replace(value, ':///', ':/') AS _uri")
        )

    def is_empty(self) -> bool:
        return (
            self.addresses().isEmpty() if self.only_format else len(self._listed) == 0
        )

    def by_format(self) -> dict[str, "FileSet"]:
        """Group the files by the format inferred from their names."""
        formats = self.addresses().select(file_format("_uri")).distinct().collect()
        return {
            name: replace(
                self,
                pattern=_restrict_glob_to_format(self.pattern, name),
                only_format=name,
            )
            for (name,) in sorted(formats)
        }

    def lines(self, line_end: str, of_split_files: bool = False) -> DataFrame:
        """Return each `line` as bytes, with its position and its file's `_uri` and `size`.

        `split` is the start offset of the line's input split, and `line_no` is its zero-based
        index in that split. Spark's readers do not expose line numbers, but a task that reads a
        single split can count rows. The scan is therefore planned in a cloned session that never
        packs files into one partition, and is coalesced afterwards. `of_split_files` skips files
        that fit in a single split.
        """
        scan_session = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        split_bytes = (
            scan_session._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        scan_session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
        scan_session.conf.unset("spark.sql.files.maxPartitionNum")
        scan = replace(self, spark=scan_session).scan("text", lineSep=line_end)
        num_tasks = (
            self.spark.sparkContext.defaultParallelism
            + estimate_size_bytes(scan) // split_bytes
        )
        if of_split_files:
            scan = scan.filter(f"_metadata.file_size > {split_bytes}")
        metadata_cols = (
            "_metadata.file_size",
            "_metadata.file_block_start",
            ROW_INDEX_IN_PARTITION,
        )
        lines = scan.selectExpr("_uri", *metadata_cols, "binary(value)")
        # A union uses its first input's session, so this rebinds the result to the original one.
        return (
            empty_dataframe(self.spark, _LINE_SCHEMA).union(lines).coalesce(num_tasks)
        )

    def contents(self) -> DataFrame:
        """Return one row per file with its bytes as `content`, for non-splittable formats."""
        scan = self._binary_scan
        file_count = self.addresses().count() if self.only_format else len(self._listed)
        # Spark packs only a few dozen files per task, however small, creating far too many tasks.
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism, file_count // FILES_PER_TASK
        )
        scanned_count, total_bytes = (
            scan.coalesce(num_tasks)
            .selectExpr("count(*)", "nvl(sum(length), 0)")
            .first()
        )
        scanned = scan.coalesce(num_tasks + total_bytes // BYTES_PER_TASK).select(
            decoded_path(), "content"
        )
        if scanned_count == file_count:
            return scanned
        empty_files = (
            self.addresses().join(scan, "_uri", "left_anti").select(decoded_path())
        )
        return scanned.unionByName(
            materialize(empty_files).withColumn("content", F.lit(b""))
        )

    def _of_format(self, df: DataFrame) -> DataFrame:
        """Filter to `only_format`, if set. Spark applies the URI filter before opening any file."""
        return (
            df.filter(file_format("_uri") == self.only_format)
            if self.only_format
            else df
        )

    @cached_property
    def _binary_scan(self) -> DataFrame:
        return self.scan("binaryFile")

    @cached_property
    def _listed(self):
        """Spark's listing of the files that match the pattern, as a JVM array."""
        return self._binary_scan._jdf.inputFiles()


def _restrict_glob_to_format(pattern: str, format_name: str) -> str:
    """Limit an open-ended glob to a format's extensions so schema inference skips other files."""
    if (
        format_name not in FORMAT_EXTENSIONS
        or not pattern.endswith("*")
        or pattern.endswith("\\*")
    ):
        return pattern
    extensions = (ext.removeprefix(".") for ext in FORMAT_EXTENSIONS[format_name])
    ext_globs = (
        "".join(f"[{letter}{letter.upper()}]" for letter in ext) for ext in extensions
    )
    return f"{pattern}{{{','.join(ext_globs)}}}"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List files with one task per core instead of per path, unless already configured."""
    if spark.conf.get(_LISTING_PARALLELISM_CONF, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_CONF)


def decoded_path() -> Column:
    """Return the file path from `_uri`, without the scheme, host or percent-encoding."""
    path = "regexp_replace(_uri, '^[^/]*(//[^/]*)?', '')"
    path = f"if(contains(_uri, '{hidden.UNHIDDEN_PREFIX}'), {hidden.original_path(path)}, {path})"
    return F.expr(f"url_decode(replace({path}, '+', '%2B')) AS {PATH}")
