"""Jobs that run each corpus operator on the full `documents` or `pages` table of a data directory.

The jobs report digests and counts, which show what an operator did to every row. To get the texts,
ids and files themselves, call the operators directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm import bpe, warc
from loadwright.llm.content_archive import ContentArchive
from loadwright.llm.exact_dedup import ExactDeduplicator
from loadwright.llm.frames import keep
from loadwright.llm.importance_resampling import fit_importance, resample
from loadwright.llm.jaccard_join import near_duplicate_groups
from loadwright.llm.line_dedup import remove_repeated_lines
from loadwright.llm.main_text import main_text
from loadwright.llm.packing import pack_documents
from loadwright.llm.quality_ledger import MINIMAL_POLICY, PROSE_POLICY, QualityLedger
from loadwright.llm.substring_dedup import remove_duplicate_substrings
from loadwright.llm.toxicity import ToxicityModel, fit_toxicity
from loadwright.llm.vocabularies import read_vocabulary, tokenizer_file
from loadwright.operators.joins import balanced_join
from loadwright.operators.python_rows import repartition_if_small
from loadwright.sources.tables import read_table, table_address
from loadwright.storage.scratch import new_scratch_folder
from loadwright.storage.warehouse import Warehouse

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

TOXICITY_THRESHOLD = 0.7

# The labels of these documents are excluded from training and reserved for evaluation.
HELD_OUT = "crc32(binary(string(doc_id))) % 3 = 1"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Archive every page, export the archive as WARC files, and summarize the exported records.

    Sizes and digests are computed from the bytes read back. A revisit record uses those of the
    response that it refers to.
    """
    archive = ContentArchive(Warehouse(spark, warehouse), "pages")
    archive.add_pages(read_table(spark, data_dir, "pages"), "pages")
    warc_dir = new_scratch_folder(spark, "warc").path
    warc.write_warc(archive.records(), warc_dir)

    records = warc.read_warc(spark, warc_dir).select(
        warc.extract_page_id("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.payload_digest("payload").alias("payload_digest"),
        warc.header_field("WARC-Type").alias("record_type"),
        warc.extract_page_id("WARC-Refers-To").alias("refers_to"),
        F.coalesce(*map(warc.header_field, ["WARC-Refers-To", "WARC-Record-ID"])).alias(
            "response"
        ),
    )
    records = keep(records).rows
    responses = records.filter("record_type = 'response'")
    payloads = responses.select(
        "response", "payload_bytes", "payload_digest"
    ).distinct()
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    revisits = balanced_join(revisits, payloads, ["response"], "left")
    return responses.unionByName(revisits).drop("response")


def tokenize_documents(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Encode and decode every text, and return its token count and a digest of each result."""
    vocabulary = read_vocabulary(ranks or tokenizer_file(RANKS_FILE))
    encoded = bpe.encode(read_documents(spark, data_dir), vocabulary)
    return bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id",
        f"octet_length(ids) DIV {bpe.PACKED_DTYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and group at a Jaccard threshold of 0.8."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the model on the documents in `data_dir` and the labels that are not held out."""
    train_labels = read_table(spark, data_dir, "labels").filter(f"NOT {HELD_OUT}")
    return fit_toxicity(read_documents(spark, data_dir), train_labels)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity `score`, prediction, and whether its label was held out."""
    score = toxicity_model(spark, data_dir).score()
    return (
        read_documents(spark, data_dir)
        .withColumn("score", score)
        .selectExpr(
            "doc_id",
            f"{HELD_OUT} AS held_out",
            "score",
            f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
        )
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 100-byte substrings, and return removal counts and a digest per document."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = repartition_if_small(read_table(spark, data_dir, "pages"))
    extracted = pages.select("page_id", "url", main_text("html").alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def training_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack documents into sequences of 1024 tokens, adding a checksum of each piece's token ids."""
    vocabulary = read_vocabulary(tokenizer or tokenizer_file(TOKENIZER_FILE))
    return pack_documents(docs, vocabulary, END_OF_DOCUMENT).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return training_pieces(read_documents(spark, data_dir), tokenizer).drop("ids")


def find_exact_duplicates(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Map each document to its retained copy. With a warehouse, later runs read only new files."""
    source = table_address(data_dir, "documents")
    deduplicator = ExactDeduplicator(
        Warehouse(spark, warehouse), "document_digests", source
    )
    deduplicator.catch_up()
    return deduplicator.decisions().selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line spans that appear earlier in the corpus."""
    return remove_repeated_lines(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "n_lines", "n_removed", "bigint(size(spans)) AS n_spans", "text"
    )


def resample_towards_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by their similarity to the `benchmark` texts, and sample 25% of them."""
    docs = read_documents(spark, data_dir)
    return resample(
        docs, fit_importance(docs, read_table(spark, data_dir, "benchmark"))
    )


def judge_quality(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Record every document in the `document_quality` ledger, and apply the prose policy.

    `base_failed` is true when even the minimal policy would drop the document.
    """
    ledger = QualityLedger(Warehouse(spark, warehouse), "document_quality")
    ledger.record(read_documents(spark, data_dir), "documents")
    metrics = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    base_failed = f"failed & {ledger.mask(MINIMAL_POLICY)} != 0 AS base_failed"
    return ledger.verdicts(PROSE_POLICY).selectExpr(
        "doc_id", *metrics, base_failed, "kept", "reasons"
    )


def ablate_quality_rules(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report each quality rule's individual effect. Texts are read only if no ledger exists yet."""
    ledger = QualityLedger(Warehouse(spark, warehouse), "document_quality")
    if not ledger.entries.exists():
        ledger.record(read_documents(spark, data_dir), "documents")
    return ledger.ablations(PROSE_POLICY)
