"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last returns the `documents` schema. Null or empty text, null ids and duplicate rows are
handled as documented by each stage's operator. Extra input columns are ignored.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm import jobs
from loadwright.llm.exact_dedup import ExactDeduplicator
from loadwright.llm.frames import DistinctIds, frees_its_steps, join_by_id, keep
from loadwright.llm.jaccard_join import near_duplicate_groups
from loadwright.llm.substring_dedup import remove_duplicate_substrings
from loadwright.operators.python_rows import repartition_if_small
from loadwright.session import start_session
from loadwright.sources.tables import read_table
from loadwright.storage.warehouse import Warehouse

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in `sf_dir`."""
    score = jobs.toxicity_model(spark, sf_dir).score()
    return repartition_if_small(docs.select(*COLUMNS)).filter(
        score < jobs.TOXICITY_THRESHOLD
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    ids = DistinctIds(docs.select(*COLUMNS))
    return ids.restore(_exclude_documents(ids.rows, _exact_duplicate_ids(ids.rows)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    ids = DistinctIds(docs.select(*COLUMNS))
    duplicates = near_duplicate_groups(repartition_if_small(ids.rows)).filter(
        "doc_id != component_id"
    )
    return ids.restore(_exclude_documents(ids.rows, duplicates))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of 100-byte substrings and drop documents emptied as a result."""
    deduplicated = remove_duplicate_substrings(
        repartition_if_small(docs.select(*COLUMNS))
    )
    is_fully_removed = (
        "size(spans) = 1 AND get(spans, 0).start = 0 AND get(spans, 0).stop = n_bytes"
    )
    n_chars = F.expr("if(size(spans) = 0, n_chars, length(text))")
    return (
        deduplicated.filter(f"NOT ({is_fully_removed})")
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return jobs.training_pieces(repartition_if_small(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = keep(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.folder.remove()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


@frees_its_steps
def _exact_duplicate_ids(docs: DataFrame) -> DataFrame:
    # Materialize `docs` first: the stream needs a file source, and `docs` may be any DataFrame.
    source_path = keep(docs.select("doc_id", "text")).folder.path
    deduplicator = ExactDeduplicator(
        Warehouse(docs.sparkSession), "document_digests", source_path
    )
    deduplicator.catch_up()
    return deduplicator.decisions().filter("NOT kept").select("doc_id")


def _exclude_documents(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Anti-join documents by id, using a shuffle hash join to avoid sorting their text."""
    return join_by_id(docs, duplicates.hint("shuffle_hash"), "left_anti")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(start_session(), arguments.data_dir).write.parquet(arguments.output)
