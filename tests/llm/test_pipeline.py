"""Tests for the corpus pipeline. The documents defined here, including insults, are synthetic."""

import corpus_pipeline
from tests.llm.samples import generate_text
from tests.support import assert_rows, create_df, write_tables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, spans int"


def test_each_stage_drops_expected_documents(spark, data_dir):
    clean_texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(1, 6)}
    passage = generate_text(3, 60)
    rows = [
        *clean_texts.items(),
        (1, clean_texts[1]),
        (None, generate_text(9, 50)),
        (6, None),
        (7, ""),
    ]
    rows += [
        (10, f"{generate_text(10, 40)} idiot, m0r0n, stupid l o s e r"),
        (11, clean_texts[2].capitalize()),
    ]
    rows += [
        (12, clean_texts[4] + " more"),
        (13, f"{generate_text(13, 90)}#{passage}"),
        (14, passage),
    ]
    docs_df = create_df(
        spark,
        SCHEMA,
        [(doc_id, text, None, None, len(text or ""), 0, 0) for doc_id, text in rows],
    )

    remaining_ids = [doc_id for doc_id, _ in rows]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[10], [1, 2, 6], [12], [14]]
    ):
        docs_df = stage(spark, docs_df, data_dir)
        assert tuple(docs_df.columns) == corpus_pipeline.COLUMNS
        docs_df = spark.createDataFrame(docs_df.toArrow())
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert sorted((row.doc_id for row in docs_df.collect()), key=str) == sorted(
            remaining_ids, key=str
        )

    expected_texts = dict(rows) | {13: f"{generate_text(13, 90)}#"}
    assert all(
        (row.text, row.n_chars) == (expected_texts[row.doc_id], len(row.text))
        for row in docs_df.collect()
    )
    packed_rows = corpus_pipeline.pack(spark, docs_df, data_dir).collect()
    assert {row.doc_id for row in packed_rows} == set(remaining_ids)


def test_pipeline_handles_empty_table(spark, data_dir, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, data_dir, documents=[], labels=[])
    )
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns


def test_pipeline_handles_long_text_and_duplicate_ids(spark, data_dir, tmp_path):
    texts = [
        (1, generate_text(1, 300_000)),
        (2, "first text"),
        (2, "other text"),
        (3, "OTHER TEXT"),
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts]
    input_dir = write_tables(tmp_path, data_dir, documents=rows, labels=[])
    deduplicated_df = create_df(spark, SCHEMA, [rows[0], rows[1], rows[3]])
    chunk_columns = "doc_id", "piece", "ids_crc32"
    expected_df = corpus_pipeline.pack(spark, deduplicated_df, input_dir).select(
        *chunk_columns
    )
    assert_rows(
        corpus_pipeline.run(spark, input_dir).select(*chunk_columns), expected_df
    )
