import random

from loadwright.llm import jobs
from loadwright.llm.line_dedup import remove_repeated_lines
from loadwright.plain_sql import load_statement
from tests.llm.samples import documents
from tests.support import assert_matches_sql, assert_rows, get_physical_plan


def test_removes_repeated_windows_and_merges_overlapping_spans(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\nc\nd\ny\nb\nc\nd"),
        (3, "a\nb\nz\n\n\n\nend"),
    ]
    rows += [
        (4, "r\nr\nr\nr\nr"),
        (5, "top\n\n\n\n"),
        (6, None),
        (7, ""),
        (None, "a\nb\nc"),
    ]
    rows += [(1, "a\nb\nc\nd"), (8, "a\nb\nc"), (9, "p\nq\n" * 50_000)]
    result_df = remove_repeated_lines(documents(spark, rows))
    assert_rows(
        result_df.select("doc_id", "text", "n_lines", "n_removed", "spans"),
        [
            (1, "a\nb\nc\nd", 4, 0, []),
            (2, "x\ny", 9, 7, [(1, 5), (6, 9)]),
            (3, "a\nb\nz\n\n\n\nend", 7, 0, []),
            (4, "r", 5, 4, [(1, 5)]),
            (5, "top\n\n\n\n", 5, 0, []),
            (6, None, 0, 0, []),
            (7, "", 0, 0, []),
            (None, "a\nb\nc", 3, 0, []),
            (8, "", 3, 3, [(0, 3)]),
            (9, "p\nq\n", 100_001, 99_998, [(2, 100_000)]),
        ],
    )
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_job_matches_reference_sql_without_python_udfs(spark, data_dir):
    result_df = jobs.deduplicate_lines(spark, data_dir)
    assert_matches_sql(result_df, data_dir, load_statement("llm.deduplicated_lines"))
    assert not any(
        name in get_physical_plan(result_df) for name in ("Python", "Arrow", "Pandas")
    )
