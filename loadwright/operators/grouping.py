"""Grouped aggregation and deduplication.

These operators use aggregates instead of window functions, so partial aggregation reduces a hot
key to one row per task before the shuffle.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.identifiers import listed, quoted

AGGREGATE_FUNCTIONS = {
    "count": F.count,
    "count_distinct": F.count_distinct,
    "sum": F.sum,
    "average": F.avg,
    "min": F.min,
    "max": F.max,
}

MAX_LOADS = 100_000


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct combinations of `columns`, using exact, null-safe comparison."""
    return df.selectExpr(*map(quoted, columns)).distinct()


def aggregate(
    df: DataFrame, keys: Sequence[str], aggregations: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Group by `keys`. `aggregations` maps aliases to (`AGGREGATE_FUNCTIONS` key, SQL) pairs."""
    return df.groupBy(*keys).agg(
        *(
            AGGREGATE_FUNCTIONS[func](F.expr(expr)).alias(name)
            for name, (func, expr) in aggregations.items()
        )
    )


def nulls_last(exprs: Iterable[str]) -> str:
    """Return SQL for the fields of a struct that sorts by `exprs`, with nulls last."""
    return ", ".join(f"isnull({expr}), {expr}" for expr in exprs)


def smallest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None
) -> DataFrame:
    """Keep the smallest row per key by `order_by` (default: all non-key columns), nulls last."""
    if order_by is None:
        order_by = [name for name in df.columns if name not in keys]
    return _select_row_per_key(df, keys, "min_by", nulls_last(map(quoted, order_by)))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest `order_by` values for each key."""
    return _select_row_per_key(df, keys, "max_by", listed(order_by))


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_func: str, sort_key: str
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    agg_expr = F.expr(
        f"{agg_func}(struct({listed(value_cols)}), struct({sort_key})) AS _row"
    )
    columns = [
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in df.columns
    ]
    return df.groupBy(*map(quoted, keys)).agg(agg_expr).selectExpr(*columns)


def summarize_loads(df: DataFrame, load_column: str, **metrics: str) -> dict:
    """Collect `row_count` and the given SQL aggregates for each load, oldest first."""
    metrics = {"row_count": "count(*)"} | metrics
    agg_exprs = [F.expr(f"{expr} AS {name}") for name, expr in metrics.items()]
    loads = (
        df.groupBy(load_column).agg(*agg_exprs).orderBy(load_column).take(MAX_LOADS + 1)
    )
    if len(loads) > MAX_LOADS:
        raise ValueError(
            f"{load_column} has over {MAX_LOADS} values, so it does not name loads"
        )
    return {load_id: dict(zip(metrics, values)) for load_id, *values in loads}
