import math
import random

import numpy as np
import pyarrow as pa
import pytest

from loadwright.llm import hard_negatives
from loadwright.llm.hard_negatives import mine_hard_negatives
from loadwright.llm.threshold_index import (
    STRIP_SIZE,
    ThresholdIndex,
    Vectors,
    top_k_per_window,
)
from tests.support import assert_rows, create_df, read_table_rows

EMBEDDINGS = "vec_id long, embedding array<double>, label int"


def brute_force_hard_negatives(rows, is_anchor):
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if is_anchor(row[0])
    ):
        ranked = sorted(
            (
                -sum(x * y for x, y in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, vector, label in valid_rows
            if vec_id != anchor_id
        )
        negatives = [(i, -s) for s, i, same_label in ranked if not same_label]
        for positive_id, positive_score in [
            (i, -s) for s, i, same_label in ranked if same_label
        ][:5]:
            candidates = [
                (i, s)
                for i, s in negatives
                if 80 * positive_score <= 100 * s <= 100 * positive_score
            ]
            for rank, (negative_id, negative_score) in enumerate(
                candidates[:5], start=1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


def block(values: np.ndarray, labels: np.ndarray, first_id: int = 0) -> Vectors:
    columns = {
        "id": first_id + np.arange(len(values)),
        "label": labels,
        "vector": list(values),
    }
    return Vectors.of(pa.table(columns), values.shape[1])


def test_sample_table_matches_brute_force(spark, data_dir):
    rows = [tuple(row.values()) for row in read_table_rows(data_dir, "embeddings")]
    expected = list(brute_force_hard_negatives(rows, lambda vec_id: vec_id % 20 == 0))
    assert len(expected) > 500
    assert_rows(
        mine_hard_negatives(create_df(spark, EMBEDDINGS, rows), "vec_id % 20 = 0"),
        expected,
    )


@pytest.mark.parametrize("block_components", [hard_negatives.BLOCK_COMPONENTS, 700])
def test_handles_ties_skew_and_edge_cases_across_block_sizes(
    spark, monkeypatch, block_components
):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", block_components)
    rng = random.Random(4)
    vectors = [[rng.randint(-2, 3) / 256 for _ in range(11)] for _ in range(140)]
    vectors += [vectors[0]] * 70 + [[0.0] * 11] * 9
    vectors += [[], [0.01], [2e6, 1], [2e6, 0.5], [1.9e6]] * 2
    vectors += [None, [None, 1.0], [math.nan], [math.inf], [-math.inf, 1.0]]
    rows = [
        (vec_id, vector, rng.choice([0, 0, 1, 2]))
        for vec_id, vector in enumerate(vectors)
    ]
    rows += [
        rows[3],
        (6, vectors[9], 1),
        (None, vectors[0], 0),
        (900, vectors[0], None),
    ]
    rows += [(903, vectors[1], 7), (906, [1.0], 8), (909, [-1.0], 8)]
    embeddings_df = create_df(spark, EMBEDDINGS, rows).selectExpr(
        "*", "'x' row", "'x' id", "'x' vector"
    )
    assert_rows(
        mine_hard_negatives(embeddings_df.repartition(3), "vec_id % 3 = 0"),
        brute_force_hard_negatives(rows, lambda vec_id: vec_id % 3 == 0),
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, None, 1)], [(0, [], 1)], [(1, [1.0], 1), (2, [1.0], 1)]]
)
def test_returns_no_rows_without_valid_triplets(spark, rows):
    assert (
        mine_hard_negatives(create_df(spark, EMBEDDINGS, rows), "vec_id = 0").collect()
        == []
    )


def test_index_omits_suffixes_and_prunes_without_false_negatives():
    rng = np.random.default_rng(0)
    values = rng.integers(-50, 50, (1_040, 64))
    queries = block(values[:40], np.zeros(40, int))
    corpus = block(values[40:], np.ones(1_000, int))
    scores = queries.values @ corpus.values.T
    thresholds = np.sort(scores)[:, -3]
    index = ThresholdIndex(queries, thresholds, corpus.tails.max(axis=0))
    query_indices, row_indices, candidate_scores = index.probe(corpus, same_label=False)
    assert (candidate_scores == scores[query_indices, row_indices]).all()
    assert set(zip(*np.nonzero(scores >= thresholds[:, None]))) <= set(
        zip(query_indices, row_indices)
    )
    assert (index.cuts * STRIP_SIZE < 64).any() and len(
        candidate_scores
    ) < scores.size / 10


@pytest.mark.parametrize("same_label", [True, False])
def test_top_k_per_window_matches_brute_force_across_tiles(same_label):
    rng = np.random.default_rng(1)
    values = rng.integers(-9, 9, (5_000, 20))
    labels = rng.integers(0, 9, 5_000)
    corpus = block(values, labels)
    queries = block(values[:300], labels[:300])
    upper_bounds = rng.integers(-300, 500, (300, 2))
    hits = top_k_per_window(
        queries, upper_bounds - 40, upper_bounds, corpus, 3, same_label
    )
    expected = []
    for window, upper in enumerate(upper_bounds.ravel()):
        query = window // 2
        scores = values @ values[query]
        is_candidate = (
            ((labels == labels[query]) == same_label)
            & (upper - 40 <= scores)
            & (scores <= upper)
        )
        top_k = sorted(
            (-scores[row], row) for row in np.flatnonzero(is_candidate) if row != query
        )[:3]
        expected += [(window, row, -score) for score, row in top_k]
    assert list(zip(*hits)) == expected
