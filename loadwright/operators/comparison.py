"""Row-level comparison of two tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.identifiers import listed, quoted
from loadwright.functions.scalars import all_matching_names, first_matching_name
from loadwright.operators.ordering import add_group_row_number
from loadwright.storage.scratch import materialize

COPIES_PER_BLOCK = 10_000


def diff_tables(
    first_df: DataFrame,
    second_df: DataFrame,
    keys: Sequence[str],
    ignore_cols: Sequence[str] = (),
    aliases: tuple[str, str] = ("first", "second"),
) -> DataFrame:
    """Return one row per unmatched row, and one per pair with equal `keys` but different values.

    String comparison is exact and equality is null-safe. Each side's values are a struct named by
    its alias. Identical rows cancel out before pairing. If a side still has several rows for one
    key, they are paired in value order, so rows never fan out. Neither a skewed key nor a heavily
    duplicated row is processed by a single task.
    """
    value_cols = [
        name for name in first_df.columns if name not in (*keys, *ignore_cols)
    ]
    row_struct = f"struct({listed(value_cols or keys)}) AS _row"
    signed_dfs = (
        df.selectExpr(*map(quoted, keys), row_struct, f"{sign} AS _sign")
        for df, sign in ((first_df, 1), (second_df, -1))
    )
    surplus = (
        next(signed_dfs).union(next(signed_dfs)).groupBy(*map(quoted, keys), "_row")
    )
    surplus = materialize(
        surplus.agg(F.expr("sum(_sign) AS _surplus")).filter("_surplus != 0")
    )
    numbered_df = add_group_row_number(
        _explode_surplus_rows(surplus), [*keys, "_in_first"], {"_row": "asc"}, "_turn"
    )

    first, second = map(quoted, aliases)
    pairs_df = numbered_df.groupBy(*map(quoted, keys), "_turn").agg(
        F.expr(f"max(_row) FILTER (WHERE _in_first) AS {first}"),
        F.expr(f"max(_row) FILTER (WHERE NOT _in_first) AS {second}"),
    )
    unmatched_conditions = {
        f"only_{aliases[0]}": f"{second} IS NULL",
        f"only_{aliases[1]}": f"{first} IS NULL",
    }
    is_matched = f"{first} IS NOT NULL AND {second} IS NOT NULL"
    diff_conditions = {
        n: f"{is_matched} AND NOT {first}.{quoted(n)} <=> {second}.{quoted(n)}"
        for n in value_cols
    }
    return pairs_df.select(
        *map(quoted, keys),
        first_matching_name(unmatched_conditions, default="different").alias("outcome"),
        all_matching_names(diff_conditions).alias("differing_columns"),
        first,
        second,
    )


def _explode_surplus_rows(surplus_df: DataFrame) -> DataFrame:
    """Replicate each row `abs(_surplus)` times, in blocks that are distributed across tasks."""
    offsets = F.expr(f"explode(sequence(0L, abs(_surplus) - 1, {COPIES_PER_BLOCK}L))")
    num_partitions = int(
        surplus_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    blocks_df = surplus_df.withColumn("_offset", offsets)
    blocks_df = blocks_df.repartition(num_partitions, *map(quoted, blocks_df.columns))
    copy_idx = F.expr(
        f"explode(sequence(1L, least(abs(_surplus) - _offset, {COPIES_PER_BLOCK})))"
    )
    exploded_df = blocks_df.withColumn("_copy", copy_idx).withColumn(
        "_in_first", F.expr("_surplus > 0")
    )
    return exploded_df.drop("_surplus", "_offset", "_copy")
