"""Exact deduplication of an append-only Parquet table, using stateful streaming in Spark SQL.

Texts are never stored in the state. For each digest, RocksDB indefinitely keeps the row count, the
id and locator (file and row) of the retained row, and the locator of the first row seen. A row with
a matching digest is compared in full with that first row, so a hash collision never drops a row.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.frames import keep, bloom_filter_by_key, settings
from loadwright.operators.columns import empty_dataframe
from loadwright.operators.joins import HotKeys, balanced_join
from loadwright.sources.tables import read_table_stream, read_table_at
from loadwright.storage.filesystem import escape_glob
from loadwright.storage.warehouse import Warehouse

# If digest matches span at most this many files, read only those; otherwise scan the whole source.
MAX_LISTED_FILES = 1_000

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

_LOCATOR = "struct(_metadata.file_path AS file, _metadata.row_index AS row) AS locator"
_INPUT_SCHEMA = "doc_id long, digest string, locator struct<file: string, row: long>, seen timestamp"
_DECISION_SCHEMA = f"{_INPUT_SCHEMA}, keep_id long, group_size long, kept boolean"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only, treating null as ''. Pure ASCII uses the much faster `lower`."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )
    return F.coalesce(lowered, F.lit(""))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


class ExactDeduplicator:
    """Incrementally deduplicates the Parquet table at `source`. Existing files must not change.

    Texts are compared after `lower_ascii`, and null equals ''. Among duplicates, the row with the
    largest `doc_id` is retained. Null ids sort lowest, and exactly one of any identical rows is
    retained. Other columns are ignored. Checkpoints and state are stored in the warehouse under
    `name`, so a new process resumes where the previous one stopped.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        source: str,
        hash_func: Callable[[Column], Column] = sha256,
    ):
        self.spark = warehouse.spark
        self._source = source
        self._digest = hash_func
        self._path = warehouse.path(name)
        self._updates = warehouse.load_table(f"{name}.updates")
        self._collisions = warehouse.load_table(f"{name}.collisions")

    def catch_up(self) -> None:
        """Ingest all files added since the last run, then stop."""
        digest = self._digest(lower_ascii(F.col("text"))).alias("digest")
        new_rows = read_table_stream(self.spark, self._source).select(
            F.col("doc_id").cast("long"),
            digest,
            F.expr(_LOCATOR),
            F.now().alias("seen"),
        )
        self._run(
            new_rows.writeStream.format("parquet").option("path", self._path),
            "digested",
        )

        new_rows = self.spark.readStream.schema(_INPUT_SCHEMA).parquet(
            escape_glob(self._path)
        )
        state = new_rows.groupBy("digest").agg(
            F.expr("count(*) AS group_size"),
            F.expr("max(struct(doc_id, locator)) AS keeper"),
            F.expr("min(struct(seen, locator)).locator AS witness"),
        )
        combined = state.unionByName(
            new_rows.select("digest", "locator"), allowMissingColumns=True
        )
        self._run(
            combined.writeStream.outputMode("update").foreachBatch(self._record),
            "state",
        )

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `digest`, `locator`, `keep_id`, `group_size`, `kept` per ingested row."""
        if not self._updates.exists():
            return empty_dataframe(self.spark, _DECISION_SCHEMA).drop("seen")
        df = (
            self.spark.read.schema(_INPUT_SCHEMA)
            .parquet(escape_glob(self._path))
            .drop("seen")
        )
        latest_state = F.expr("max(struct(group_size, keeper)) AS state")
        states = keep(self._updates.read().groupBy("digest").agg(latest_state)).rows
        join_keys = ["digest"]
        if not self._collisions.read().isEmpty():
            df, states = self._part_collisions(df, states)
            join_keys.append("variant")
        return balanced_join(df, states, join_keys, null_safe=True).selectExpr(
            "doc_id",
            "digest",
            "locator",
            "state.keeper.doc_id AS keep_id",
            "state.group_size",
            "locator = state.keeper.locator AS kept",
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated source rows with all their columns."""
        source = self._read_source().selectExpr(_LOCATOR, "struct(*) AS row")
        return source.join(
            self.decisions().filter("kept"), "locator", "left_semi"
        ).select("row.*")

    def _run(self, writer, checkpoint_name: str) -> None:
        writer = writer.option("checkpointLocation", f"{self._path}.{checkpoint_name}")
        with settings(self.spark, _ROCKSDB_STATE_CONF):
            writer.trigger(availableNow=True).start().awaitTermination()

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Check a micro-batch for hash collisions and write its state updates idempotently."""
        materialized = keep(batch_df)
        states = materialized.rows.filter("locator IS NULL")
        new_rows = materialized.rows.filter("locator IS NOT NULL").select(
            "digest", "locator"
        )
        first_seen = states.filter("group_size > 1").select("digest", "witness")
        matches = balanced_join(new_rows, first_seen, ["digest"]).filter(
            "locator != witness"
        )
        matches = keep(matches, count="count(*)")
        texts = keep(
            self._fetch(
                matches.rows.selectExpr("explode(array(locator, witness)) locator")
            )
        )

        pairs = matches.rows.join(texts.rows, "locator")
        hot_keys = HotKeys(matches.rows, ["witness"])
        pairs = balanced_join(
            pairs, texts.rows.toDF("witness", "known"), ["witness"], hot=hot_keys
        )
        compared = pairs.selectExpr(
            "digest", "locator", "nullif(text, known) AS variant"
        )
        compared = keep(compared, count="count(*)")
        if compared.measures != matches.measures:
            raise FileNotFoundError(
                f"rows taken in earlier are gone from {self._source}"
            )

        self._collisions.put(
            compared.rows.filter("variant IS NOT NULL"), f"batch-{batch_id}"
        )
        self._updates.put(
            states.select("digest", "group_size", "keeper"), f"batch-{batch_id}"
        )
        for intermediate in (materialized, matches, texts, compared):
            intermediate.folder.remove()

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Return the normalised text at each locator, plus a few Bloom filter false positives."""
        source = self._read_source(locators.sparkSession)
        files = (
            locators.select("locator.file")
            .distinct()
            .orderBy("file")
            .take(MAX_LISTED_FILES + 1)
        )
        if len(files) <= MAX_LISTED_FILES:
            source = source.filter(
                F.col("_metadata.file_path").isin([file for (file,) in files])
            )
        filtered = bloom_filter_by_key(
            source.selectExpr(_LOCATOR, "text"), locators, "locator"
        )
        return filtered.withColumn("text", lower_ascii(F.col("text")))

    def _read_source(self, spark=None) -> DataFrame:
        return read_table_at(spark or self.spark, self._source)

    def _part_collisions(
        self, df: DataFrame, states: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Resolve hash collisions by regrouping the rows of each colliding digest by text."""
        collisions = self._collisions.read()
        digests = collisions.select("digest").distinct()
        df = keep(df.join(collisions.drop("digest"), "locator", "left")).rows
        state_expr = "struct(count(*) AS group_size, max(struct(doc_id, locator)) AS keeper) AS state"
        regrouped = (
            df.join(digests, "digest")
            .groupBy("digest", "variant")
            .agg(F.expr(state_expr))
        )
        non_colliding = states.join(digests, "digest", "left_anti")
        return (
            df,
            keep(regrouped.unionByName(non_colliding, allowMissingColumns=True)).rows,
        )
