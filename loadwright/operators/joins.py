"""An equi-join that handles data skew by salting hot keys.

Adaptive query execution only splits skewed partitions when both sides come directly from a shuffle.
That is not the case when one side has just been aggregated, as lookup tables usually have, so hot
keys are detected and salted here. Salting changes the partitioning, never the join result.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from loadwright.functions.identifiers import listed, quoted

ROWS_PER_SALT_BUCKET = 50_000

# Keys beyond this limit each hold under 0.2% of the rows and are not salted.
MAX_HOT_KEYS = 500

_RIGHT_PREFIX = "_other_"


class HotKeys:
    """The most frequent values of the `keys` columns in `rows`, computed lazily."""

    def __init__(self, rows: DataFrame | None, keys: Sequence[str]):
        self._rows = rows
        self.keys = keys

    @cached_property
    def pieces(self) -> dict[int, int]:
        """A mapping from each hot key's hash to its number of salt buckets."""
        if self._rows is None:
            return {}
        counts_df = self._rows.groupBy(F.expr(_key_hash(self._rows, self.keys))).count()
        hot_df = counts_df.filter(f"count > {ROWS_PER_SALT_BUCKET}").orderBy(
            F.desc("count")
        )
        max_buckets = _get_sql_conf(self._rows).numShufflePartitions()
        return {
            key: min(n // ROWS_PER_SALT_BUCKET + 1, max_buckets)
            for key, n in hot_df.take(MAX_HOT_KEYS)
        }


# Skips skew detection for inputs already reduced to one or a few rows per key.
NO_HOT_KEYS = HotKeys(None, ())


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, based on the underlying files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def balanced_join(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join on the shared columns `keys`; `how` is inner, left, left_semi or left_anti.

    `right_df` is broadcast if it fits the session's threshold. Otherwise hot keys are salted and
    matching right rows are replicated to every salt bucket. Detecting hot keys requires a scan of
    `rows`; if it is expensive to compute, pass a `hot` built from its source table.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a balanced join cannot be {how!r}")
    if (
        estimate_size_bytes(right_df)
        <= _get_sql_conf(rows).autoBroadcastJoinThreshold()
    ):
        return _equi_join(rows, F.broadcast(right_df), keys, how, null_safe)
    hot = hot or HotKeys(rows, keys)
    if not hot.pieces:
        return _equi_join(rows, right_df, keys, how, null_safe)

    bucket_count = _salt_bucket_count(rows, hot)
    # The partition ID spreads identical rows across buckets and, unlike a random salt, is
    # deterministic across task retries.
    atomic_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    salt = f"pmod(xxhash64(spark_partition_id(), {listed([*keys, *atomic_cols])}), {bucket_count})"
    salted_df = rows.withColumn("_piece", F.expr(f"int({salt})"))
    replicated_df = right_df.withColumn(
        "_piece", F.expr(f"explode(sequence(0, {bucket_count} - 1))")
    )
    return _equi_join(salted_df, replicated_df, [*keys, "_piece"], how, null_safe).drop(
        "_piece"
    )


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def _key_hash(rows: DataFrame, keys: Sequence[str], prefix: str = "") -> str:
    """Return SQL for a join key hash that matches on both sides, even if their types differ."""
    dtypes = dict(rows.dtypes)
    cast_keys = ", ".join(
        f"try_cast({quoted(prefix + key)} AS {dtypes[key]})" for key in keys
    )
    return f"xxhash64({cast_keys})"


def _salt_bucket_count(rows: DataFrame, hot: HotKeys) -> str:
    key_hash = _key_hash(rows, hot.keys)
    hot_hashes = ", ".join(f"{hot_hash}L" for hot_hash in hot.pieces)
    map_entries = ", ".join(
        f"{hot_hash}L, {count}" for hot_hash, count in hot.pieces.items()
    )
    return f"if({key_hash} IN ({hot_hashes}), map({map_entries})[{key_hash}], 1)"


def _equi_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    right_keys = {key: _RIGHT_PREFIX + key for key in keys}
    eq_op = "<=>" if null_safe else "="
    conditions = [
        f"{quoted(key)} {eq_op} {quoted(right_key)}"
        for key, right_key in right_keys.items()
    ]
    if len(keys) > 2:
        # Sorting by a leading hash avoids most comparisons of a wide composite key.
        conditions.insert(
            0, f"{_key_hash(rows, keys)} = {_key_hash(rows, keys, _RIGHT_PREFIX)}"
        )
    joined_df = rows.join(
        right_df.withColumnsRenamed(right_keys), F.expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*right_keys.values())
