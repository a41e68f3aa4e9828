"""Mapping-driven medallion loads: bronze tables per source, silver and gold tables per target.

Bronze ingests each source row once, unchanged. Silver stores the mapped string values and each
row's expectation violations. Gold publishes silver as a dimension or fact table. New bronze rows
are appended to silver and gold, keeping surrogate keys stable. Only a mapping change triggers a
full refresh of a target, so that the new rules also apply to existing rows.
"""

import uuid
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.scalars import time_literal
from loadwright.operators.columns import union_all
from loadwright.operators.quality import (
    check_rules,
    count_rows,
    count_violations,
    violation_metrics,
)
from loadwright.plans.mapping_sheet import MappingSheet, MappingSheetError, plain_name
from loadwright.plans.model import DEFAULT_RUN_TIME
from loadwright.session import run_together
from loadwright.sources.by_extension import read_by_extension
from loadwright.sources.files import FAULT, PATH, FileSet
from loadwright.sources.tables import read_table, table_address, table_exists
from loadwright.storage import filesystem
from loadwright.storage.distinct_index import DistinctIndex
from loadwright.storage.tables import SnapshotTable
from loadwright.storage.warehouse import Warehouse
from loadwright.streaming.bronze import FileBronze, TableBronze

VIOLATIONS = "_violations"


class LayerTable(NamedTuple):
    layer: str
    table_name: str
    kind: str
    row_count: int
    failed_rows: int | None = None


@dataclass(frozen=True)
class SourceLocations:
    """Source locations: tables in `data_dir`, and files matched by name under `landing`."""

    spark: SparkSession
    data_dir: str
    landing: str | None = None

    def read(self, name: str | None, is_file: bool) -> DataFrame | None:
        """Read a source, or return None if it is missing. Raise if a file is unreadable."""
        if is_file and self.landing:
            files = FileSet.under(
                self.spark, self.landing, filesystem.escape_glob(name)
            )
            raw_df = read_by_extension(files, mend_bytes=True)
            if (
                bad_file := raw_df.filter(f"{FAULT} IS NOT NULL")
                .agg(F.min(PATH))
                .first()[0]
            ):
                raise MappingSheetError(f"the source file {bad_file} cannot be read")
            df = raw_df.drop(PATH, FAULT)
            return df if df.columns else None
        if (
            name
            and not is_file
            and table_exists(self.spark, table_address(self.data_dir, name))
        ):
            return read_table(self.spark, self.data_dir, name)
        return None

    def read_checked(self, sheet: MappingSheet) -> dict[str, DataFrame]:
        """Read all sources of a mapping sheet and validate the sheet against them."""
        sources = {
            name: self.read(name, is_file) for name, is_file in sheet.sources.items()
        }
        sheet.check(sources)
        return sources


def table_name(layer: str, source_or_target: str) -> str:
    return f"{layer}_{plain_name(source_or_target)}"


def table_kind(target: str) -> str:
    return "dimension" if "dim" in target.lower() else "fact"


def as_dimension(
    silver_df: DataFrame, run_time: datetime, key_offset: int = 0
) -> DataFrame:
    """Add validity columns and unique surrogate keys. Keys are stable only once written."""
    return silver_df.withColumns(
        {
            "effective_start_date": time_literal(run_time),
            "effective_end_date": F.lit(None).cast("timestamp_ntz"),
            "is_current": F.lit(True),
            "surrogate_key": F.monotonically_increasing_id() + key_offset,
        }
    )


def as_fact(silver_df: DataFrame, run_time: datetime) -> DataFrame:
    now = time_literal(run_time)
    return silver_df.withColumns({"load_date": now.cast("date"), "last_updated": now})


def publish_target(
    mappings: DataFrame,
    target: str,
    locations: SourceLocations,
    warehouse: Warehouse,
    run_time: datetime,
) -> DataFrame:
    """Build one target's silver and gold tables directly from its sources, and return gold."""
    sheet = MappingSheet(mappings.filter(mappings.target_table == target))
    _write_silver(sheet, target, locations.read_checked(sheet), warehouse, run_time)
    return _sync_gold_from_silver(target, warehouse, run_time).read()


def publish_gold_dimension(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    target: str = "DimStaff",
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish a dimension's initial load from the source tables listed in `load_mappings`."""
    mappings = read_table(spark, data_dir, "load_mappings")
    locations = SourceLocations(spark, data_dir)
    return publish_target(
        mappings, target, locations, Warehouse(spark, warehouse), run_time
    )


def check_expectations(mappings: DataFrame, locations: SourceLocations) -> DataFrame:
    """Count violations per target and derived rule without writing any tables."""
    sheet = MappingSheet(mappings)
    sources = locations.read_checked(sheet)
    return union_all(
        count_violations(
            sheet.apply(target, sources), sheet.expectations(target)
        ).select(F.lit(target).alias("target_table"), "*")
        for target in sheet.targets
    )


def load_medallion(
    mappings: DataFrame,
    locations: SourceLocations,
    warehouse: Warehouse,
    run_time: datetime,
) -> DataFrame:
    """Load all targets in a mapping sheet and return counts per bronze, silver and gold table.

    Bronze ingests only new files and rows, so a run can be interrupted and retried at any point.
    """
    spark = warehouse.spark
    sheet = MappingSheet(mappings)
    bronze = {
        name: _bronze(name, is_file, locations, warehouse)
        for name, is_file in sheet.sources.items()
        if name
    }
    # Validate against the existing bronze columns first to avoid rereading the source files.
    if sheet.problems(
        {name: table.read() for name, table in bronze.items() if table.exists()}
    ):
        locations.read_checked(sheet)

    run_together(spark, (table.catch_up for table in bronze.values()))
    sources = {name: table.read() for name, table in bronze.items()}
    stats = run_together(
        spark, (partial(_get_bronze_stats, df) for df in sources.values())
    )
    stats = dict(zip(sources, stats))

    def refresh_target(target: str) -> list[LayerTable]:
        silver = warehouse.table(table_name("silver", target))
        source_stats = {name: stats[name] for name in sheet.sources_of(target)}
        lineage = {"mappings": sheet.fingerprint(target), "sources": source_stats}
        previous_lineage = silver.measures.get("origin") if silver.exists() else None
        if lineage != previous_lineage:
            new_rows = _arrivals(sources, previous_lineage, lineage)
            append = new_rows is not None
            _write_silver(
                sheet, target, new_rows or sources, warehouse, run_time, lineage, append
            )
        gold = _sync_gold_from_silver(target, warehouse, run_time)
        return [
            _describe_layer_table("silver", target, silver),
            _describe_layer_table("gold", target, gold),
        ]

    refreshed = run_together(
        spark, (partial(refresh_target, target) for target in sheet.targets)
    )
    tables = [table for pair in refreshed for table in pair]
    for name, is_file in sheet.sources.items():
        kind = "file" if is_file else "table"
        tables.append(
            LayerTable("bronze", table_name("bronze", name), kind, stats[name]["rows"])
        )

    metrics = _refresh_quality_metrics(
        [table_name("silver", name) for name in sheet.targets], warehouse, run_time
    )
    schema = "layer string, table_name string, kind string, row_count bigint, failed_rows bigint"
    return (
        spark.createDataFrame(tables, schema)
        .join(metrics.select("table_name", "distinct_count"), "table_name", "left")
        .select(
            "layer", "table_name", "kind", "row_count", "distinct_count", "failed_rows"
        )
    )


def _bronze(
    name: str, is_file: bool, locations: SourceLocations, warehouse: Warehouse
) -> FileBronze | TableBronze:
    table = table_name("bronze", name)
    if is_file:
        return FileBronze(
            warehouse, table, locations.landing, filesystem.escape_glob(name)
        )
    return TableBronze(warehouse, table, table_address(locations.data_dir, name))


def _get_bronze_stats(bronze: DataFrame) -> dict:
    """Return a bronze table's row count and latest ingestion time (high-water mark)."""
    stats_df = bronze.selectExpr(
        "count(*) AS rows", "string(max(_ingestion_time)) AS until"
    )
    return stats_df.first().asDict()


def _arrivals(
    sources: dict[str, DataFrame], previous_lineage: dict | None, current_lineage: dict
) -> dict[str, DataFrame] | None:
    """Return the bronze rows not yet in silver, or None if a full refresh is required."""
    if (
        not previous_lineage
        or previous_lineage["mappings"] != current_lineage["mappings"]
    ):
        return None
    new_rows = {}
    for name, stats in previous_lineage["sources"].items():
        is_new = (
            F.col("_ingestion_time") > stats["until"] if stats["rows"] else F.lit(True)
        )
        new_rows[name] = sources[name].filter(is_new)
        if (
            stats["rows"] + new_rows[name].count()
            != current_lineage["sources"][name]["rows"]
        ):
            return None
    return new_rows


def _write_silver(
    sheet: MappingSheet,
    target: str,
    sources: dict[str, DataFrame],
    warehouse: Warehouse,
    run_time: datetime,
    lineage: dict | None = None,
    append: bool = False,
) -> None:
    """Overwrite or append to a silver table, recording its counts and lineage in `measures`."""
    rules = sheet.expectations(target)
    silver_name = table_name("silver", target)
    validated_df = check_rules(sheet.apply(target, sources), rules, VIOLATIONS)
    silver_df = validated_df.withColumn("_processed_time", time_literal(run_time))
    silver = warehouse.table(silver_name)
    draft = silver.draft(silver_df, **violation_metrics(rules, VIOLATIONS))
    counts = _added(draft.measures, silver.measures) if append else draft.measures
    silver.publish(
        replace(draft, measures=counts | {"origin": lineage}), uuid.uuid4().hex, append
    )
    warehouse.report(f"{silver_name} expectations", counts)


def _added(counts: dict, previous: dict) -> dict:
    return {
        name: (
            _added(count, previous[name])
            if isinstance(count, dict)
            else count + previous[name]
        )
        for name, count in counts.items()
    }


def _sync_gold_from_silver(
    target: str, warehouse: Warehouse, run_time: datetime
) -> SnapshotTable:
    """Append unpublished silver loads to gold, or rebuild gold if silver was rebuilt."""
    silver, gold = (
        warehouse.table(table_name(layer, target)) for layer in ("silver", "gold")
    )
    published_loads = gold.loads
    for index, load_id in enumerate(silver.loads):
        if load_id in published_loads:
            continue
        previous = gold.measures if index else {"row_count": 0, "next_key": 0}
        df = silver.read(load_id.__eq__).drop(VIOLATIONS)
        next_key = f"{previous['next_key']}L"
        if table_kind(target) == "dimension":
            df = as_dimension(df, run_time, previous["next_key"])
            next_key = f"nvl(max(surrogate_key) + 1, {next_key})"
        else:
            df = as_fact(df, run_time)
        draft = gold.draft(
            df, row_count=f"count(*) + {previous['row_count']}L", next_key=next_key
        )
        gold.publish(draft, load_id, extends=index > 0)
    return gold


def _refresh_quality_metrics(
    names: list[str], warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Return quality metrics for the silver tables, recomputing them only for changed tables."""
    metrics = warehouse.table("quality_metrics")
    tables = {n: warehouse.table(n) for n in names}
    latest_loads = {name: table.loads[-1] for name, table in tables.items()}
    previous_loads = metrics.measures.get("states", {}) if metrics.exists() else {}
    if previous_loads != latest_loads:
        unchanged = [
            name for name in names if previous_loads.get(name) == latest_loads[name]
        ]
        dfs = (
            [metrics.read().filter(F.col("table_name").isin(unchanged))]
            if unchanged
            else []
        )
        dfs += [
            _count_silver_rows(name, tables[name], run_time)
            for name in names
            if name not in unchanged
        ]
        draft = metrics.draft(union_all(dfs))
        metrics.publish(
            replace(draft, measures=draft.measures | {"states": latest_loads}), "full"
        )
    return metrics.read()


def _count_silver_rows(
    name: str, silver: SnapshotTable, run_time: datetime
) -> DataFrame:
    """Count total and distinct rows. From the first append on, an index avoids full recounts."""
    mapped_df = silver.read().drop(VIOLATIONS, "_processed_time")
    if len(silver.loads) == 1:
        return count_rows({name: mapped_df}, run_time)
    counts = (
        name,
        silver.measures["row_count"],
        DistinctIndex(silver, mapped_df.columns).count(),
    )
    schema = "table_name string, row_count bigint, distinct_count bigint"
    counts_df = silver.spark.createDataFrame([counts], schema)
    return counts_df.withColumn("measurement_time", time_literal(run_time))


def _describe_layer_table(layer: str, target: str, table: SnapshotTable) -> LayerTable:
    metrics = table.measures
    counts = metrics["row_count"], metrics.get("failed_rows")
    return LayerTable(layer, table_name(layer, target), table_kind(target), *counts)
