"""Incrementally load an SCD Type 2 gold dimension defined by a mapping sheet."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.identifiers import quoted
from loadwright.operators.columns import union_all
from loadwright.operators.dimensions import DimensionSpec
from loadwright.operators.grouping import latest_per_key, summarize_loads
from loadwright.operators.upserts import join_changes_to_target, filter_key_groups
from loadwright.plans.mapping_sheet import MappingSheet, MappingSheetError
from loadwright.plans.medallion import SourceLocations, as_dimension, table_name
from loadwright.plans.stored_dimensions import ObservationHistoryDimension
from loadwright.sources.tables import read_table
from loadwright.storage.warehouse import Warehouse

# Source columns that identify a row's load and determine the latest row per key.
LOAD_ORDER = ("load_date", "row_id")


def merge_gold_dimension(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    target: str = "DimStaff",
    business_key: str = "employee_id",
) -> DataFrame:
    """Merge all staged loads into the history of a dimension defined in `load_mappings`."""
    mappings = read_table(spark, data_dir, "load_mappings")
    locations = SourceLocations(spark, data_dir)
    return merge_target(
        mappings, target, business_key, locations, Warehouse(spark, warehouse)
    )


def merge_target(
    mappings: DataFrame,
    target: str,
    business_key: str,
    locations: SourceLocations,
    warehouse: Warehouse,
    run_time: datetime = datetime.max,
) -> DataFrame:
    """Merge pending loads up to `run_time` into `gold_<target>_history` and return the table.

    A load is effective from midnight on its load date, even if later loads are already merged. Rows
    with a null business key are ignored. Published surrogate keys and start dates are immutable, so
    a late-arriving row with the same values as the next version still gets a separate version.
    """
    sheet = MappingSheet(mappings.filter(mappings.target_table == target))
    sources = locations.read_checked(sheet)
    columns = sheet.apply(target, sources).columns
    if business_key not in columns:
        raise MappingSheetError(
            f"no mapping feeds the business key {business_key!r} of {target}"
        )
    if invalid_sources := [
        name for name, df in sources.items() if set(LOAD_ORDER) - set(df.columns)
    ]:
        raise MappingSheetError(
            f"sources without {' and '.join(LOAD_ORDER)}: {', '.join(invalid_sources)}"
        )

    mapped = sheet.apply(target, sources, carry=LOAD_ORDER).filter(
        f"{quoted(business_key)} IS NOT NULL"
    )
    attributes = tuple(name for name in columns if name != business_key)
    spec = DimensionSpec("surrogate_key", business_key, attributes)
    dimension = GoldHistoryDimension(
        warehouse, f"{table_name('gold', target)}_history", spec
    )
    dimension.open(
        as_dimension(mapped.drop("_load_date", "_row_id").limit(0), run_time)
    )
    load_times = (
        datetime.combine(day, time()) for day in summarize_loads(mapped, "_load_date")
    )
    deduplicated = latest_per_key(mapped, [business_key, "_load_date"], ["_row_id"])
    batches = deduplicated.withColumn(
        "loaded_at", F.col("_load_date").cast("timestamp_ntz")
    )
    dimension.merge(batches, [ts for ts in load_times if ts <= run_time])
    return dimension.read()


def compute_changed_versions(
    versions: DataFrame, incoming: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return all versions of members added or changed by the latest load, using a single join.

    `incoming` has one row per business key, with `loaded_at`. New rows have a null surrogate key.
    """
    join_keys = [spec.business_key]
    is_changed = (
        f"NOT _known OR is_current AND {spec.state()} != {spec.state('_seen.')}"
    )
    changed = filter_key_groups(
        join_changes_to_target(versions, incoming, join_keys, "_seen"),
        join_keys,
        is_changed,
    )
    # Explode the current row into two: the expired version and its replacement.
    insert_flags = (
        "if(_known, if(is_current, array(false, true), array(false)), array(true))"
    )
    exploded = changed.withColumn("_added", F.explode(F.expr(insert_flags)))

    assignments = {
        c: f"if(_added, _seen.{quoted(c)}, {quoted(c)})" for c in spec.attributes
    } | {
        "surrogate_key": "if(_added, NULL, surrogate_key)",
        "effective_start_date": "if(_added, _seen.loaded_at, effective_start_date)",
        "effective_end_date": "if(is_current AND NOT _added, _seen.loaded_at, effective_end_date)",
        "is_current": "_added",
    }
    columns = (
        f"{assignments.get(name, quoted(name))} AS {quoted(name)}"
        for name in versions.columns
    )
    return exploded.selectExpr(*columns)


class GoldHistoryDimension(ObservationHistoryDimension):
    """SCD Type 2 dimension in which each version's end date is the next version's start date."""

    in_force = """effective_start_date <= _seen.loaded_at
        AND (is_current OR _seen.loaded_at < effective_end_date)"""

    def _extended(
        self, versions: DataFrame, incoming: DataFrame, loaded_at: datetime
    ) -> DataFrame:
        changed = compute_changed_versions(versions, incoming, self.shape)
        return self._with_keys(changed, "effective_start_date")

    def _splice(
        self, load: str, latest_load: str, versions: DataFrame, members: DataFrame
    ) -> None:
        """Merge observations from `load` onward into the history, skipping unchanged states."""
        join_keys = [self.shape.business_key]
        observations = self.sightings.read(lambda label: load <= label <= latest_load)
        candidates = observations.withColumnRenamed("loaded_at", "effective_start_date")
        combined = union_all(
            df.join(members, join_keys, "left_semi") for df in (versions, candidates)
        )
        combined = self.table.buckets.deal(combined)

        sort_order = "effective_start_date, surrogate_key NULLS LAST"
        window = f"OVER (PARTITION BY {quoted(*join_keys)} ORDER BY {sort_order})"
        state = self.shape.state()
        is_duplicate = F.expr(
            f"surrogate_key IS NULL AND {state} <=> lag({state}) {window}"
        )
        deduplicated = combined.withColumn("_repeats", is_duplicate).filter(
            "NOT _repeats"
        )
        end_date = F.expr(f"lead(effective_start_date) {window}")
        changed = filter_key_groups(
            deduplicated, join_keys, "surrogate_key IS NULL"
        ).withColumns({"effective_end_date": end_date, "is_current": end_date.isNull()})
        self._publish(self._with_keys(changed, "effective_start_date"), load)
