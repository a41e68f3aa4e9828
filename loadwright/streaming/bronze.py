"""Bronze tables: exactly-once ingestion of raw source data with an ingestion timestamp."""

import logging
import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loadwright.functions.identifiers import quoted
from loadwright.functions.parsing import parse_double, parse_iso_date
from loadwright.operators.columns import empty_dataframe
from loadwright.sources import hidden
from loadwright.sources.by_extension import read_by_extension
from loadwright.sources.files import FAULT, PATH, FileSet
from loadwright.sources.landing import source_file
from loadwright.storage import filesystem
from loadwright.storage.records import RecordLog
from loadwright.storage.scratch import new_scratch_folder, store
from loadwright.storage.warehouse import Warehouse
from loadwright.streaming.jobs import StreamingJob
from loadwright.streaming.landed import LandedFilesJob

# Parsers for the non-string types supported in bronze columns.
TYPE_PARSERS: Mapping[str, Callable] = {"date": parse_iso_date, "double": parse_double}

_METADATA_SCHEMA = "_source_file string, _ingestion_time timestamp_ntz"


class TableBronze(StreamingJob):
    """Copies the rows appended to a Parquet table, adding `_ingestion_time`."""

    def exists(self) -> bool:
        metadata_dir = f"{self.warehouse.path(self.name)}/_spark_metadata"
        return bool(filesystem.list_names(self.spark, metadata_dir, "[0-9]*", last=1))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.warehouse.path(self.name))

    def _writer(self) -> DataStreamWriter:
        bronze_df = self._arrivals().withColumn("_ingestion_time", F.localtimestamp())
        return bronze_df.writeStream.format("parquet").option(
            "path", self.warehouse.path(self.name)
        )


class FileBronze(LandedFilesJob):
    """Ingests new files under a directory as string columns named after their headers.

    The file extension determines the format, and the table schema evolves to include new
    columns. Rows get `_source_file` and `_ingestion_time`; unreadable files are reported.
    Executors stage each batch in a scratch directory, which Spark then reads as a whole.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        source: str,
        pattern: str = "*",
        excluded_suffixes: Sequence[str] = (),
    ):
        super().__init__(warehouse, name, source, pattern)
        self._skip_endings = excluded_suffixes

    def read(self) -> DataFrame:
        return (
            self.table.read()
            if self.exists()
            else empty_dataframe(self.spark, _METADATA_SCHEMA)
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        staging_dir = new_scratch_folder(self.spark, "batch")
        staging_dir.create()
        _, missing_count = hidden.mirror_files(batch_df, self.source, staging_dir.path)
        self._report_gone(load_id, missing_count)
        scanned = store(
            read_by_extension(
                FileSet(self.spark, (staging_dir.path,)), mend_bytes=True
            ),
            skipped=f"collect_list(if({FAULT} IS NULL, NULL, {PATH}))",
        )
        staging_dir.remove()
        if skipped := scanned.measures["skipped"]:
            self.warehouse.report(
                f"{self.name} skipped files", {load_id: skipped}, logging.WARNING
            )
        valid_df = self._prepare(
            scanned.rows.filter(f"{FAULT} IS NULL").drop(FAULT), load_id
        )
        metadata_cols = {
            "_source_file": source_file(),
            "_ingestion_time": F.localtimestamp(),
        }
        self.table.put(valid_df.withColumns(metadata_cols).drop(PATH), load_id)
        scanned.folder.remove()

    def _prepare(self, df: DataFrame, load_id: str) -> DataFrame:
        return df

    def _listing(self) -> DataFrame:
        """List files to ingest. Uncommitted files are picked up later, under their final names."""
        files_df = (
            super()._listing().filter(~hidden.is_marker() & ~hidden.is_in_progress())
        )
        for suffix in self._skip_endings:
            files_df = files_df.filter(~F.lower("path").endswith(suffix))
        return files_df


class TypedFileBronze(FileBronze):
    """A `FileBronze` with snake_case column names that parses dates and numbers on read.

    Values are stored as raw strings. Each batch adds its per-column type match counts to the
    stored schema, so inferred types do not depend on how the files were batched or ordered.
    """

    def __init__(self, *args, types: Mapping[str, str] | None = None, **kwargs):
        super().__init__(*args, **kwargs)
        self._declared = dict(types or {})
        self._schemas = RecordLog(
            self.spark, self.warehouse.path(f"{self.name}.schema")
        )

    def read(self, types: Mapping[str, str] | None = None) -> DataFrame:
        """Read the table using `types`, falling back to declared and then inferred types.

        Requested columns that have not been ingested yet are null. Values that fail to parse are
        also null, with the raw strings preserved in `_unconverted`.
        """
        raw_df = super().read()
        inferred_types = (self._schemas.latest() or {"types": {}})["types"]
        types = inferred_types | self._declared | dict(types or {})
        raw_cols = {
            n: F.expr(quoted(n) if n in raw_df.columns else "string(NULL)")
            for n in types
        }
        parsed_cols = {
            n: TYPE_PARSERS[dtype](raw_cols[n])
            for n, dtype in types.items()
            if dtype in TYPE_PARSERS
        }
        unparsed = F.array(
            *(
                F.when(value.isNull(), raw_cols[name])
                for name, value in parsed_cols.items()
            )
        )
        unparsed_map = F.map_from_arrays(F.lit(list(parsed_cols)), unparsed).cast(
            "map<string,string>"
        )
        return raw_df.select(
            *(value.alias(name) for name, value in (raw_cols | parsed_cols).items()),
            F.map_filter(unparsed_map, lambda _, value: value.isNotNull()).alias(
                "_unconverted"
            ),
            "_source_file",
            "_ingestion_time",
        )

    def _prepare(self, df: DataFrame, load_id: str) -> DataFrame:
        headers_by_name = {}
        for header in df.drop(PATH).columns:
            headers_by_name.setdefault(snake_case(header), []).append(quoted(header))
        coalesce_exprs = (
            f"coalesce({', '.join(headers)}) AS {quoted(name)}"
            for name, headers in headers_by_name.items()
        )
        normalized_df = df.selectExpr(PATH, *coalesce_exprs)
        if self._schemas.latest(load_id) is None:
            type_counts = (self._schemas.latest() or {"votes": {}})["votes"]
            undeclared = [
                name for name in headers_by_name if name not in self._declared
            ]
            for name, counts in count_type_matches(normalized_df, undeclared).items():
                type_counts[name] = Counter(type_counts.get(name)) + counts
            types = {
                name: infer_type(Counter(counts))
                for name, counts in type_counts.items()
                if counts
            }
            self._schemas.append(load_id, {"votes": type_counts, "types": types})
        return normalized_df


def snake_case(header: str) -> str:
    """Convert a header to snake_case, e.g. 'SubTotal' becomes 'sub_total'."""
    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", " ", header)
    return "_".join(re.findall(r"[^\W_]+", spaced)).lower() or "unnamed"


def count_type_matches(df: DataFrame, columns: Sequence[str]) -> dict[str, Counter]:
    """Count, per column, the values that are non-null, contain a '.', or parse as each type."""
    agg_exprs = [
        F.struct(
            F.count(df[name]).alias("values"),
            F.count_if(df[name].contains(".")).alias("points"),
            *(
                F.count(parse(df[name])).alias(dtype)
                for dtype, parse in TYPE_PARSERS.items()
            ),
        )
        for name in columns
    ]
    counts_row = df.agg(*agg_exprs).first() if agg_exprs else ()
    return {name: Counter(counts.asDict()) for name, counts in zip(columns, counts_row)}


def infer_type(counts: Counter) -> str:
    """Return the majority type. Integer-only columns remain strings, as they may be identifiers."""
    if 2 * counts["date"] > counts["values"]:
        return "date"
    return (
        "double"
        if 2 * counts["double"] > counts["values"] and counts["points"]
        else "string"
    )
