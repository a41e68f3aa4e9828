"""DataFrame helpers shared by the corpus operators."""

import functools
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.joins import balanced_join
from loadwright.operators.ordering import sort_rows
from loadwright.storage.scratch import Stored, store

# A step's shuffle files are about as large as the corpus, and not needed once its result is stored.
LIGHTWEIGHT_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Maximum number of 64-bit words in the `bloom_filter_by_key` bitmap.
BITMAP_WORDS = 2**20

# Combined with the id, this identifies a document's row even when ids are null or duplicated.
TEXT_HASH = "xxhash64(text) AS text_hash"

_active_intermediates: ContextVar[list[Stored]] = ContextVar("open_steps")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session configs, without overriding any that the user has set."""
    applied_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def keep(rows: DataFrame, **measures: str) -> Stored:
    """Materialize an intermediate result in shared storage so that it survives executor loss."""
    with settings(rows.sparkSession, LIGHTWEIGHT_WRITE_CONF):
        stored = store(rows, **measures)
    _active_intermediates.get([]).append(stored)
    return stored


def frees_its_steps(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its output, then delete its intermediate results."""

    @functools.wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        token = _active_intermediates.set(intermediates := [])
        try:
            result = operator(*args, **kwargs)
        finally:
            _active_intermediates.reset(token)
        stored = keep(result)
        for intermediate in intermediates:
            intermediate.folder.remove()
        return stored.rows

    return wrapper


def bloom_filter_by_key(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is in `keys_df`, plus false positives, without shuffling `rows`.

    Keys are hashed into a bitmap of bounded size. The false positive rate rises as it fills up.
    """
    word = f"pmod(xxhash64({key}) >> 6, {BITMAP_WORDS})"
    bit = f"1L << int(xxhash64({key}) & 63)"
    bitmap = keys_df.groupBy(F.expr(f"{word} AS _word")).agg(
        F.expr(f"bit_or({bit}) AS _bits")
    )
    is_set = F.expr(f"_word = {word} AND _bits & ({bit}) != 0")
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_identity(docs: DataFrame, key_col: str) -> DataFrame:
    """Add a composite key of `doc_id` and `text_hash`. The struct makes comparisons null-safe."""
    return docs.withColumn(
        key_col, F.expr(f"struct(bigint(doc_id) AS doc_id, {TEXT_HASH})")
    )


def join_by_id(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Run a left or left_anti join on `doc_id`, avoiding skew from null ids.

    Null ids never match, so their join keys are salted to spread them across partitions.
    """
    left_key = temp_column_name()
    right_key = temp_column_name()
    salted = docs.withColumn(
        left_key, F.expr("nvl(doc_id, xxhash64(spark_partition_id(), text))")
    )
    condition = F.expr(f"{left_key} = {right_key} AND doc_id IS NOT NULL")
    return salted.join(
        other.withColumnRenamed("doc_id", right_key), condition, how
    ).drop(left_key, right_key)


class DistinctIds:
    """Provides `rows` with unique `doc_id` values, for operators that use the id as a key.

    Identical rows are deduplicated. If different rows share an id, all rows get surrogate ids in
    order of id and text, and `restore` maps them back. Rows with a null id are unchanged. Texts are
    shuffled only if there are duplicate ids.
    """

    def __init__(self, docs: DataFrame):
        self.rows, self._ids = docs, None
        with_ids = docs.filter("doc_id IS NOT NULL")
        if with_ids.groupBy("doc_id").count().filter("count > 1").count():
            new_id_col = temp_column_name()
            numbered = sort_rows(
                with_ids.distinct(), {"doc_id": "asc", "text": "asc"}, new_id_col
            )
            rekeyed = numbered.withColumn("doc_id", numbered[new_id_col]).drop(
                new_id_col
            )
            self.rows = rekeyed.union(docs.filter("doc_id IS NULL"))
            self._ids = numbered.select(new_id_col, "doc_id")

    def restore(self, result: DataFrame, *other_id_cols: str) -> DataFrame:
        """Restore the original ids in `doc_id` and in each of `other_id_cols`."""
        for id_col in ("doc_id", *other_id_cols) if self._ids else ():
            temp_col = self._ids.columns[0]
            joined = balanced_join(
                result, self._ids.toDF(id_col, temp_col), [id_col], "left"
            )
            result = joined.withColumn(id_col, F.col(temp_col)).drop(temp_col)
        return result


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals [`start`, `stop`) into `spans` per `doc_id`.

    No interval may lie strictly inside another. This holds for those built from fixed-size windows.
    """
    ordered = intervals.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(struct(start, stop))) AS marks")
    )
    starts = "filter(marks, (mark, i) -> i = 0 OR mark.start > get(marks, i - 1).stop)"
    stops = "filter(marks, (mark, i) -> nvl(mark.stop < get(marks, i + 1).start, true))"
    spans = f"zip_with({starts}, {stops}, (a, b) -> struct(a.start AS start, b.stop AS stop))"
    return ordered.selectExpr("doc_id", f"{spans} AS spans")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each document's `spans`, defaulting to an empty array."""
    joined = join_by_id(docs.drop("spans"), spans, "left")
    return joined.withColumn("spans", F.expr("nvl(spans, array())"))
