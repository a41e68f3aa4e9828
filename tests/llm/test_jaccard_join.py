import itertools
import random

import numpy as np
import pytest

from loadwright.llm import bitmap_filter, jaccard_join, jobs, prefix_signatures
from loadwright.llm.jaccard_join import near_duplicate_groups
from loadwright.llm.prefix_signatures import signatures
from loadwright.plain_sql import load_statement
from tests.llm.samples import documents, generate_text
from tests.support import assert_matches_sql, assert_rows, create_df


def brute_force_jaccard_groups(
    texts: dict[int, str], width: int, percent: int
) -> list[tuple]:
    bitsets, shingle_ids = {}, {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles = {tuple(words[start : start + width]) for start in starts}
        bitsets[doc_id] = sum(
            1 << shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in shingles
        )
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in itertools.combinations(texts, 2):
        overlap = (bitsets[a] & bitsets[b]).bit_count()
        union_size = (bitsets[a] | bitsets[b]).bit_count()
        if bitsets[a] and 100 * overlap >= percent * union_size:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, bitsets[doc_id].bit_count(), min(groups[doc_id])) for doc_id in texts
    ]


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [f"w{rng.randrange(3)}"]
    return " ".join(words)


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(percent):
    rng = np.random.default_rng(percent)
    for _ in range(400):
        union_size = int(rng.integers(1, 300))
        overlap = -(-union_size * percent // 100)
        tokens = rng.integers(-(2**63), 2**63, union_size)
        frequencies = np.sort(
            rng.choice([0, 20, 999], union_size, p=rng.dirichlet([0.4] * 3))
        )
        # Put the differing tokens early in the sort order, the worst case for prefix filtering.
        membership = np.full(union_size, 2)
        differing = rng.permutation(min(union_size, union_size - overlap + 5))[
            : union_size - overlap
        ]
        membership[differing] = rng.random(len(differing)) < rng.random()
        masks = membership != 0, membership != 1
        level = np.array([int(max(map(np.sum, masks))).bit_length() - 1])
        overlap_bounds = []
        for mask in masks:
            size = np.array([mask.sum()])
            keys, _, bounds = signatures(
                tokens[mask], frequencies[mask], size, size, level, percent
            )
            overlap_bounds.append(dict(zip(keys, bounds)))
        shared_keys = overlap_bounds[0].keys() & overlap_bounds[1].keys()
        assert any(
            min(overlap_bounds[0][key], overlap_bounds[1][key]) >= overlap
            for key in shared_keys
        )


@pytest.mark.parametrize(
    ("width", "percent", "limits"), [(5, 80, (3, 12)), (2, 60, (8, 256))]
)
def test_groups_of_edited_variants_match_brute_force(
    spark, monkeypatch, width, percent, limits
):
    for module in (jaccard_join, prefix_signatures):
        monkeypatch.setattr(module, "CLASS_LIMITS", limits)
    rng, texts = random.Random(percent), []
    for num_words in (3, 9, 20, 34, 66, 130):
        variants = [generate_text(num_words, num_words)]
        for _ in range(45):
            variants.append(
                apply_random_edits(
                    rng.choice(variants), rng, rng.randint(0, num_words // 18 + 1)
                )
            )
        texts += variants
    texts = dict(zip(rng.sample(range(-50, 999), len(texts)), texts))
    result_df = near_duplicate_groups(documents(spark, texts), width, percent)
    assert_rows(result_df, brute_force_jaccard_groups(texts, width, percent))


@pytest.fixture
def verified(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each verification pass."""
    pair_counts = []
    original_verify = jaccard_join._verify

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    return pair_counts


def test_verification_is_linear_for_large_near_duplicate_group(spark, verified):
    texts = {
        doc_id: f"{generate_text(1, 80)} visitor {doc_id}" for doc_id in range(1_000)
    }
    result_df = near_duplicate_groups(documents(spark, texts))
    assert_rows(result_df.groupBy("component_id").count(), [(0, 1_000)])
    assert sum(verified) < 2_000


def test_groups_variants_similar_only_to_source_regardless_of_its_id(spark, verified):
    source_words = [f"word{position}" for position in range(60)]
    texts = {600: " ".join(source_words)}
    for doc_id in range(600):
        position = 4 + doc_id % 11 * 5
        texts[doc_id] = " ".join(
            [*source_words[:position], f"edit{doc_id}", *source_words[position + 1 :]]
        )
    result_df = near_duplicate_groups(documents(spark, texts))
    assert_rows(result_df.groupBy("component_id").count(), [(0, 601)])
    assert sum(verified) < 3 * len(texts)


def test_templated_texts_avoid_all_pairs_verification(spark, verified, monkeypatch):
    monkeypatch.setattr(bitmap_filter, "BLOCK_SETS", 64)
    rng, totals = random.Random(0), []
    blocks = [" ".join(f"w{block}.{word}" for word in range(11)) for block in range(30)]
    for num_docs in (400, 800):
        texts = {
            n: " ".join(f"{b} {rng.choice('xy')}" for b in blocks)
            for n in range(num_docs)
        }
        assert_rows(
            near_duplicate_groups(documents(spark, texts)),
            brute_force_jaccard_groups(texts, 5, 80),
        )
        totals.append(sum(verified) - sum(totals))
    assert totals[1] <= 3 * totals[0] < 20 * 400


def test_mixed_bitmap_sizes_and_multi_pass_verification_match_brute_force(
    spark, verified, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "CROWD_PAIRS", 0)
    monkeypatch.setattr(jaccard_join, "FEW_PAIRS", 1)
    empty_pairs_df = create_df(spark, "src long, dst long", [])
    monkeypatch.setattr(jaccard_join, "_pivot_pairs", lambda *_: empty_pairs_df)
    rng = random.Random(1)
    sources = [
        generate_text(num_words, num_words) for num_words in (9, 20, 35, 67, 130)
    ]
    texts = dict(
        enumerate(apply_random_edits(s, rng, rng.randint(0, 2)) for s in sources * 40)
    )
    assert_rows(
        near_duplicate_groups(documents(spark, texts)),
        brute_force_jaccard_groups(texts, 5, 80),
    )
    assert sum(map(bool, verified)) > 1


def test_distinct_texts_with_same_id_are_grouped_independently(spark):
    rows = [
        (5, "first text"),
        (5, "other text"),
        (5, "other text"),
        (3, "Other Text"),
        (None, ""),
    ]
    expected = [(5, 1, 5), (5, 1, 3), (3, 1, 3), (None, 0, None)]
    assert_rows(near_duplicate_groups(documents(spark, rows)), expected)


def test_handles_edge_case_rows(spark):
    nine_words = "a b c d e f g h i"
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two Words"),
        (5, "two\x0bwords "),
        (6, "É"),
        (7, "é"),
    ]
    rows += [
        (8, nine_words),
        (8, nine_words),
        (9, nine_words[:-2]),
        (10, nine_words[:-4]),
        (None, nine_words),
        (11, "two\xa0words"),
    ]
    rows += [(12, "x " * 200_000), (13, "x x x x x")]
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
        (8, 5, 8),
    ]
    expected += [
        (9, 4, 8),
        (10, 3, 10),
        (None, 5, None),
        (11, 1, 11),
        (12, 1, 12),
        (13, 1, 12),
    ]
    assert_rows(near_duplicate_groups(documents(spark, rows)), expected)
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, data_dir):
    result_df = jobs.group_near_duplicates(spark, data_dir)
    assert_matches_sql(result_df, data_dir, load_statement("llm.near_duplicate_groups"))
