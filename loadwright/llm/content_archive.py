"""A content-addressed web archive that deduplicates payloads and stores record headers verbatim."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.frames import LIGHTWEIGHT_WRITE_CONF, keep, settings
from loadwright.llm.warc import build_page_header, payload_digest
from loadwright.operators.joins import balanced_join
from loadwright.storage.warehouse import Warehouse

_ADDRESS = "unhex(sha2(payload, 256))"


class ContentArchive:
    """Two warehouse tables: `payloads`, keyed by SHA-256 `address`, and `heads` (record headers).

    Records are added in labelled loads. Rerunning a load overwrites its headers. Payloads are
    append-only, because headers from other loads may reference them.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self.payloads = warehouse.load_table(f"{name}_payloads")
        self.heads = warehouse.load_table(f"{name}_heads")

    def add_records(self, records: DataFrame, load_label: str) -> None:
        """Add records returned by `read_warc`. A null `head` or `payload` is treated as empty."""
        records = records.selectExpr(
            "nvl(head, X'') AS head", "nvl(payload, X'') AS payload"
        )
        headers = records.selectExpr(
            "head", f"if(payload = X'', NULL, {_ADDRESS}) AS address"
        )
        self._add(headers, records.select("payload"), load_label)

    def add_pages(
        self,
        pages: DataFrame,
        load_label: str,
        min_bytes: int = 0,
        fetched_at: datetime | None = None,
    ) -> None:
        """Add one record per page, with its UTF-8 `html` as the payload (empty if null).

        Among duplicate payloads of at least `min_bytes` in a load, the smallest `page_id` becomes
        a response record and the rest become revisit records. Identical rows with an id are
        deduplicated; every other row produces its own record. A row without an id is always a
        response, and a row without a `url` uses its record id as the URI. Other columns are
        ignored. Each page must fit in a single task.
        """
        pages = pages.selectExpr("page_id", "url", "binary(nvl(html, '')) AS payload")
        payload_exprs = (
            f"{_ADDRESS} AS address",
            "bigint(octet_length(payload)) AS size",
        )
        sha1 = payload_digest("payload").alias("sha1")
        copy_id = F.expr("nvl2(page_id, 0, monotonically_increasing_id()) AS copy")
        metadata = pages.select(
            "page_id", "url", *map(F.expr, payload_exprs), sha1, copy_id
        )
        metadata = keep(metadata.distinct()).rows

        groups = metadata.filter(f"size >= {min_bytes}").groupBy("address")
        groups = groups.agg(
            F.expr("min(page_id) AS first"), F.expr("count(*) AS copies")
        )
        joined = balanced_join(
            metadata, keep(groups.filter("copies > 1")).rows, ["address"], "left"
        )
        joined = joined.withColumn(
            "refers_to", F.expr("if(page_id > first, first, NULL)")
        )
        header = build_page_header(fetched_at or datetime.now(timezone.utc)).alias(
            "head"
        )
        address = F.expr("if(refers_to IS NULL AND size > 0, address, NULL) AS address")
        self._add(joined.select(header, address), pages.select("payload"), load_label)

    def records(self) -> DataFrame:
        """Return every record's `head` and `payload`, byte for byte as they were added.

        Payload checksums are verified on read. A missing or corrupted payload fails the job.
        """
        headers = self.heads.read()
        with_address = headers.filter("address IS NOT NULL")
        joined = balanced_join(with_address, self.payloads.read(), ["address"], "left")
        integrity_error = (
            "raise_error('the archive has lost the payload ' || lower(hex(address)))"
        )
        verified = joined.selectExpr(
            "head", f"if({_ADDRESS} = address, payload, {integrity_error}) AS payload"
        )
        return verified.union(
            headers.filter("address IS NULL").selectExpr("head", "X''")
        )

    def _add(self, headers: DataFrame, payloads: DataFrame, load_label: str) -> None:
        """Write the new payloads, then the headers. A hash collision fails the job."""
        hashed = payloads.filter("payload != X''").selectExpr(
            f"{_ADDRESS} AS address", "payload"
        )
        distinct_payloads = F.expr("collect_set(payload) AS copies")
        groups = (
            hashed.groupBy("address")
            .agg(distinct_payloads)
            .withColumn("known", F.lit(None))
        )
        if self.payloads.exists():
            existing = self.payloads.read().toDF("address", "known")
            groups = groups.drop("known").join(existing, "address", "left")
        payloads_match = "size(copies) = 1 AND nvl(known = copies[0], true)"
        collision_error = (
            "raise_error('different payloads have the digest ' || lower(hex(address)))"
        )
        new_payloads = groups.filter(
            f"if({payloads_match}, known IS NULL, {collision_error})"
        )
        with settings(self.spark, LIGHTWEIGHT_WRITE_CONF):
            payload_label = f"addition {len(self.payloads.loads)}"
            self.payloads.put(
                new_payloads.selectExpr("address", "copies[0] AS payload"),
                payload_label,
            )
            self.heads.put(headers, load_label)
