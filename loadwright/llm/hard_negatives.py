"""Hard negative mining: find rows of another label that score almost as high as a positive.

The search is exact. Anchors and candidates are hash-partitioned into blocks of bounded size,
regardless of label or value, and each pair of blocks is one threshold join in a task. Anchor blocks
are processed sequentially, so only one copy of the candidates is shuffled at a time.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.scalars import as_column
from loadwright.llm.chunks import map_cogroups
from loadwright.llm.frames import frees_its_steps, keep
from loadwright.llm.threshold_index import Vectors, top_k_per_window
from loadwright.operators.columns import union_all

# Approximate number of vector components per block, which take 32 MB in a task.
BLOCK_COMPONENTS = 2**22

# Blocks are not split below this row count just to increase parallelism.
MIN_BLOCK_ROWS = 1_000

_UNBOUNDED_SCORE_WINDOW = f"array(struct({-(2**62)}L AS lowest, {2**62}L AS highest))"


@frees_its_steps
def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column | str,
    positives: int = 5,
    negatives: int = 5,
    lowest_percent: int = 80,
    highest_percent: int = 100,
    scale: int = 256,
) -> DataFrame:
    """Build training triplets from `vec_id`, `embedding` and an integer `label`.

    Each component x is quantized to floor(`scale` * x), and a row's score is its integer inner
    product with the anchor. Rows are ranked by descending score, then ascending id. An anchor's
    positives are the top other rows with its label. For each positive, the result has the top rows
    with other labels whose score is between the two percentages of the positive's: `anchor_id`,
    `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`. A positive that
    scores below zero has an empty score window.

    Rows with a null id, label or vector, or a null or non-finite component, are excluded. Shorter
    vectors, including empty ones, are zero-padded. Rows with the same id are all kept, but never
    match each other. Other columns are ignored, and empty input returns no rows. A vector whose
    scores could overflow 64 bits fails the job.
    """
    stored = keep(
        _quantize_embeddings(embeddings, is_anchor, scale),
        row_count="count(*)",
        anchor_count="count_if(is_anchor)",
        width="nvl(max(size(vector)), 0)",
    )
    corpus = _Corpus(stored.rows, **stored.measures)
    anchors = corpus.rows.filter("is_anchor")
    positive_hits = corpus.search(
        anchors.withColumn("windows", F.expr(_UNBOUNDED_SCORE_WINDOW)), positives, True
    )

    positives_agg = F.expr(
        "sort_array(collect_list(struct(rank, id, score))) AS positives"
    )
    one_percent = "CAST(p.score AS decimal(19)) * 0.01"
    windows = f"""transform(positives, p -> struct(
        bigint(ceil({one_percent} * {lowest_percent})) AS lowest,
        bigint(floor({one_percent} * {highest_percent})) AS highest))"""
    anchors = keep(
        anchors.join(positive_hits.groupBy("row").agg(positives_agg), "row")
    ).rows
    negative_hits = corpus.search(
        anchors.withColumn("windows", F.expr(windows)), negatives, False
    )
    return negative_hits.join(
        anchors.selectExpr("row", "id AS anchor_id", "positives"), "row"
    ).selectExpr(
        "anchor_id",
        "positives[slot].id AS positive_id",
        "rank",
        "id AS negative_id",
        "positives[slot].score AS positive_score",
        "score AS negative_score",
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column | str, scale: int
) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(x) < double('infinity'))"
    valid_rows = embeddings.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}"
    )
    return valid_rows.select(
        F.monotonically_increasing_id().alias("row"),
        F.expr("bigint(vec_id) AS id"),
        F.expr("bigint(label) AS label"),
        F.expr(f"transform(embedding, x -> floor({scale} * double(x))) AS vector"),
        as_column(is_anchor).alias("is_anchor"),
    )


@dataclass(frozen=True)
class _Corpus:
    rows: DataFrame
    row_count: int
    anchor_count: int
    width: int

    def search(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return the top `count` ids, scores and ranks per anchor `row` and score window `slot`."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(
            self._blocks(self.row_count), min(cores, self.row_count // MIN_BLOCK_ROWS)
        )
        n_anchor_blocks = self._blocks(self.anchor_count)
        width = self.width

        def join_blocks(query_block: pa.Table, candidate_block: pa.Table) -> tuple:
            lower, upper = _window_bounds(query_block["windows"].combine_chunks())
            queries = Vectors.of(query_block, width)
            candidates = Vectors.of(candidate_block, width)
            hits = top_k_per_window(
                queries, lower, upper, candidates, count, same_label
            )
            query_indices, slots = np.divmod(hits.windows, lower.shape[1])
            return (
                query_block["row"].to_numpy()[query_indices],
                slots,
                hits.ids,
                hits.scores,
            )

        def search_anchor_block(block_index: int) -> DataFrame:
            all_block_ids = f"explode(sequence(0L, {n_blocks - 1})) AS block"
            queries = anchors.filter(
                f"pmod(xxhash64(row, 1), {n_anchor_blocks}) = {block_index}"
            )
            queries = queries.selectExpr(
                "row", "id", "label", "vector", "windows", all_block_ids
            )
            block_id = f"pmod(xxhash64(row), {n_blocks}) AS block"
            candidates = self.rows.selectExpr(
                "id id", "label label", "vector vector", block_id
            )
            schema = "row long, slot int, id long, score long"
            hits = map_cogroups(queries, candidates, "block", join_blocks, schema)
            rank_window = Window.partitionBy("row", "slot").orderBy(
                F.desc("score"), "id"
            )
            ranked = hits.withColumn("rank", F.row_number().over(rank_window))
            return keep(ranked.filter(f"rank <= {count}")).rows

        return union_all(map(search_anchor_block, range(n_anchor_blocks)))

    def _blocks(self, n_vectors: int) -> int:
        return max(math.ceil(n_vectors * max(self.width, 16) / BLOCK_COMPONENTS), 1)


def _window_bounds(windows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bound matrices, one row per anchor, padded with empty windows."""
    counts = windows.value_lengths().to_numpy()
    is_present = np.arange(counts.max()) < counts[:, None]
    lower = np.ones(is_present.shape, np.int64)
    upper = np.zeros(is_present.shape, np.int64)
    lower[is_present] = pc.struct_field(windows.flatten(), "lowest")
    upper[is_present] = pc.struct_field(windows.flatten(), "highest")
    return lower, upper
