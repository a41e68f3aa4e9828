"""Slowly changing dimensions (SCD) of types 0, 1 and 2.

Each merge joins the dimension once with the incoming data, which has one row per business key. It
returns all rows for changed members only; inserted rows do not have a surrogate key yet. Keys
missing from a batch are never deleted or expired.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.identifiers import quoted
from loadwright.operators.grouping import nulls_last, smallest_per_key
from loadwright.operators.joins import NO_HOT_KEYS
from loadwright.operators.lookups import find_unmatched_rows
from loadwright.operators.ordering import generate_surrogate_keys
from loadwright.operators.upserts import join_changes_to_target, upsert_by_key


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension's keys and attributes. Other columns pass through and are null on insert."""

    surrogate_key: str
    business_key: str
    attributes: tuple[str, ...]

    @property
    def member_columns(self) -> list[str]:
        """The business key and attribute columns expected in a batch."""
        return [self.business_key, *self.attributes]

    def state(self, prefix: str = "") -> str:
        """Return SQL for a struct of all attributes, for null-safe comparison."""
        return f"struct({', '.join(prefix + quoted(name) for name in self.attributes)})"


def deduplicate_by_business_key(batch_df: DataFrame, shape: DimensionSpec) -> DataFrame:
    """Drop rows with a null business key and deduplicate the rest deterministically.

    Keeps the row with the latest `loaded_at`, if that column exists, then the smallest attributes.
    """
    valid_df = batch_df.filter(f"{quoted(shape.business_key)} IS NOT NULL")
    columns = map(quoted, shape.member_columns)
    keys = [shape.business_key]
    if "loaded_at" in batch_df.columns:
        return latest_loaded_per_key(
            valid_df.selectExpr(*columns, "loaded_at"), keys, shape
        )
    return smallest_per_key(valid_df.selectExpr(*columns), keys)


def latest_loaded_per_key(
    df: DataFrame, keys: Sequence[str], shape: DimensionSpec
) -> DataFrame:
    """Keep the latest row per key by `loaded_at`, breaking ties by the smallest attributes."""
    with_age_df = df.withColumn(
        "_age", F.expr("TIMESTAMP_NTZ '1970-01-01' - loaded_at")
    )
    return smallest_per_key(with_age_df, keys, ["_age", *shape.attributes]).drop("_age")


def scd0_inserts(
    dimension: DataFrame, batch_df: DataFrame, shape: DimensionSpec, last_key: int
) -> DataFrame:
    """SCD Type 0: return new members with surrogate keys above `last_key`. Never updates rows."""
    keys = [shape.business_key]
    incoming = deduplicate_by_business_key(batch_df, shape).drop("loaded_at")
    inserts_df = find_unmatched_rows(
        incoming, dimension, keys, null_safe=False, hot=NO_HOT_KEYS
    )
    return generate_surrogate_keys(inserts_df, keys, shape.surrogate_key, last_key)


def scd1(dimension: DataFrame, incoming: DataFrame, shape: DimensionSpec) -> DataFrame:
    """SCD Type 1: upsert members, preserving existing surrogate keys."""
    members_df = incoming.selectExpr(*map(quoted, shape.member_columns))
    return upsert_by_key(dimension, members_df, [shape.business_key])


def scd1_by_recency(
    dimension: DataFrame, incoming: DataFrame, shape: DimensionSpec
) -> DataFrame:
    """SCD Type 1 for out-of-order batches: the final values do not depend on arrival order.

    Incoming rows must have `loaded_at`. The selected row's value is stored as `last_loaded_at`.
    """
    existing_sort_key = nulls_last(map(quoted, shape.attributes))
    incoming_sort_key = nulls_last(f"new.{quoted(name)}" for name in shape.attributes)
    update_condition = f"""
        last_loaded_at IS NULL OR new.last_loaded_at > last_loaded_at
        OR new.last_loaded_at = last_loaded_at AND struct({incoming_sort_key}) < struct({existing_sort_key})
    """
    changes_df = incoming.withColumnRenamed("loaded_at", "last_loaded_at")
    return upsert_by_key(
        dimension, changes_df, [shape.business_key], where=update_condition
    )


def scd2(
    dimension: DataFrame,
    incoming: DataFrame,
    shape: DimensionSpec,
    as_of: date,
    compare: str = "current",
) -> DataFrame:
    """SCD Type 2: expire a changed member's version the day before `as_of` and insert a new one.

    A current version that did not start before `as_of` is overwritten instead, since its end date
    would precede its start date. With `compare="history"`, a row matching any earlier version is
    treated as unchanged. This misses reverts to old values but is compatible with legacy loads.
    """
    if compare not in ("current", "history"):
        raise ValueError(f"compare must be 'current' or 'history', not {compare!r}")
    as_of_sql = f"DATE '{as_of.isoformat()}'"
    key = quoted(shape.business_key)
    should_expire = f"current_flag <=> 1 AND start_date < {as_of_sql}"
    should_overwrite = f"current_flag <=> 1 AND (start_date < {as_of_sql}) IS NOT TRUE"
    should_compare = "current_flag <=> 1" if compare == "current" else "_known"
    window = f"OVER (PARTITION BY {key} ORDER BY {key})"
    joined_df = join_changes_to_target(
        dimension, incoming, [shape.business_key]
    ).selectExpr(
        "*",
        f"bool_or({should_compare} AND {shape.state()} = {shape.state('new.')}) {window} AS _unchanged",
        f"row_number() {window} = 1 AND NOT bool_or({should_overwrite}) {window} AS _adds_version",
    )
    # Keep every existing row; one row per member also emits the new version, if needed.
    insert_flags = (
        "if(_adds_version, if(_known, array(false, true), array(true)), array(false))"
    )
    staged_df = joined_df.filter("NOT _unchanged").withColumn(
        "_added", F.explode(F.expr(insert_flags))
    )

    column_exprs = {
        name: f"if(_added, NULL, {quoted(name)})" for name in dimension.columns
    }
    for name in shape.attributes:
        column_exprs[name] = (
            f"if(_added OR {should_overwrite}, new.{quoted(name)}, {quoted(name)})"
        )
    column_exprs |= {
        shape.business_key: key,
        "current_flag": f"if(_added, 1, if({should_expire}, 0, current_flag))",
        "start_date": f"if(_added, {as_of_sql}, start_date)",
        "end_date": f"if(_added, NULL, if({should_expire}, date_sub({as_of_sql}, 1), end_date))",
    }
    return staged_df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items())
    )
