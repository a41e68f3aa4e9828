from collections import Counter

import pytest

from loadwright.llm.frames import join_by_id
from tests.support import assert_rows, create_df, get_physical_plan, setting


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_null_join_keys_do_not_skew_partitions(spark, how):
    docs_df = spark.range(900, numPartitions=30).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'the same text' AS text"
    )
    notes_df = create_df(
        spark, "doc_id long, note string", [(1, "a"), (2, "b"), (None, "c")]
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = join_by_id(docs_df, notes_df.hint("shuffle_hash"), how)
        assert "ShuffledHashJoin" in get_physical_plan(joined_df)
        joined_rows = joined_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).collect()
    assert_rows(
        [row[:-1] for row in joined_rows], docs_df.join(notes_df, "doc_id", how)
    )
    assert (
        max(Counter(row.task for row in joined_rows if row.doc_id is None).values())
        <= 100
    )
