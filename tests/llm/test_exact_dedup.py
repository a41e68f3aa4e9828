import pytest
from pyspark.sql import functions as F

from loadwright.llm import jobs
from loadwright.llm.exact_dedup import ExactDeduplicator, sha256
from loadwright.plain_sql import load_statement
from loadwright.storage.warehouse import Warehouse
from tests.llm.samples import documents
from tests.support import assert_matches_sql, assert_rows


def length_as_digest(text):
    return F.length(text).cast("string")


@pytest.mark.parametrize("digest", [sha256, length_as_digest])
def test_deduplicates_across_restarts_despite_hash_collisions(spark, tmp_path, digest):
    source_path = str(tmp_path / "new docs")
    long_text = "Long " * 100_000
    batches = [
        [(5, "Abc"), (2, "xyz"), (3, None), (8, "Éa"), (11, long_text)],
        [
            (9, "aBC"),
            (1, "XYZ"),
            (4, ""),
            (6, "éa"),
            (7, "ÉA"),
            (None, "abc"),
            (10, long_text.upper()),
        ]
        + [(12, "twice")] * 2,
    ]
    for rows in batches:
        documents(spark, rows).write.mode("append").parquet(source_path)
        deduplicator = ExactDeduplicator(
            Warehouse(spark, str(tmp_path / "w")), "d", source_path, digest
        )
        deduplicator.catch_up()
    deduplicator.catch_up()

    retained = [(9, 3), (2, 2), (4, 2), (8, 2), (6, 1), (11, 2), (12, 2)]
    duplicates = [
        (5, 9, 3),
        (None, 9, 3),
        (1, 2, 2),
        (3, 4, 2),
        (7, 8, 2),
        (10, 11, 2),
        (12, 12, 2),
    ]
    assert_rows(
        deduplicator.decisions().select("doc_id", "keep_id", "group_size", "kept"),
        [(doc_id, doc_id, size, True) for doc_id, size in retained]
        + [(*row, False) for row in duplicates],
    )
    assert_rows(
        deduplicator.survivors().select("doc_id", "locator"),
        [(doc_id, "x") for doc_id, _ in retained],
    )


def test_empty_table_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(source_path := str(tmp_path / "docs"))
    deduplicator = ExactDeduplicator(Warehouse(spark), "d", source_path)
    deduplicator.catch_up()
    assert (
        deduplicator.decisions().collect() == deduplicator.survivors().collect() == []
    )


def test_job_matches_reference_sql(spark, data_dir):
    result_df = jobs.find_exact_duplicates(spark, data_dir)
    assert_matches_sql(result_df, data_dir, load_statement("llm.exact_duplicates"))


def test_job_reads_documents_from_catalog_table(spark, tmp_path):
    spark.sql(f"CREATE DATABASE corpus LOCATION '{tmp_path}/corpus'")
    docs_df = spark.range(3).selectExpr("id AS doc_id", "if(id = 0, 'a', 'B') AS text")
    docs_df.write.saveAsTable("corpus.documents")
    decisions_df = jobs.find_exact_duplicates(spark, "catalog:corpus")
    assert_rows(decisions_df.select("doc_id", "keep_id"), [(0, 0), (1, 2), (2, 2)])
