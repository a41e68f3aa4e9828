import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.llm import jobs
from loadwright.llm.hashed_ngrams import hashed_ngrams
from loadwright.llm.importance_resampling import (
    kl_divergence,
    sample_documents,
    fit_importance,
    resample,
)
from tests.llm.samples import documents, generate_text
from tests.support import assert_rows, read_table_rows


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def checksums(text, max_n=2):
    words = tokenize(text)
    ngrams = (
        words[i : i + n] for n in range(1, max_n + 1) for i in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) for ngram in ngrams]


def brute_force_importance_weights(docs, targets):
    buckets_per_doc = [
        [checksum % 10_000 for checksum in checksums(text)] for _, text in docs
    ]
    source_counts = Counter(bucket for buckets in buckets_per_doc for bucket in buckets)
    target_counts = Counter(
        checksum % 10_000 for text in targets for checksum in checksums(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = {
        bucket: (target_counts[bucket] + 1) * source_total / ((n + 1) * target_total)
        for bucket, n in source_counts.items()
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    rows = []
    for (doc_id, text), buckets in zip(docs, buckets_per_doc):
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        digest = hashlib.sha256(
            f"7:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        rows.append(
            [
                doc_id,
                len(buckets),
                weight,
                weight + gumbel_noise,
                None,
                len(tokenize(text)),
            ]
        )
    eligible = sorted(
        (r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0])
    )
    for rank, row in enumerate(eligible[: len(eligible) // 4], start=1):
        row[4] = rank
    return rows


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.none() | st.text("aB1 ,\n\x00_ÉÿĀ😀", max_size=14), min_size=1, max_size=5
    ),
    st.integers(1, 4),
)
def test_ngram_checksums_match_reference_and_respect_text_boundaries(texts, max_n):
    ngrams = hashed_ngrams(pa.array(texts, pa.string()), max_n)
    expected = [
        (i, checksum)
        for i, text in enumerate(texts)
        for checksum in checksums(text, max_n)
    ]
    assert sorted(zip(ngrams.texts, ngrams.checksums)) == sorted(expected)
    assert list(ngrams.word_counts) == [len(tokenize(text)) for text in texts]


def test_job_matches_brute_force(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    targets = [row["text"] for row in read_table_rows(data_dir, "benchmark")]
    assert_rows(
        jobs.resample_towards_benchmark(spark, data_dir),
        brute_force_importance_weights(docs, targets),
    )


@pytest.mark.parametrize("targets", [[generate_text(1, 500), None, ""], []])
def test_edge_case_rows_match_brute_force(spark, targets):
    rows = [
        (doc_id, generate_text(doc_id % 7, 17 + doc_id % 7))
        for doc_id in range(-20, 200)
    ]
    rows += [
        (300, None),
        (301, ""),
        (302, "?!"),
        (None, generate_text(1, 30)),
        (303, "x" * 70_000),
    ]
    rows += [(304, generate_text(2, 250_000)), *[(305, generate_text(1, 400))] * 3]
    docs_df = documents(spark, rows).selectExpr("*", "'x' AS rank", "'x' AS weight")
    model = fit_importance(docs_df, documents(spark, list(enumerate(targets))))
    assert_rows(resample(docs_df, model), brute_force_importance_weights(rows, targets))
    assert resample(documents(spark, []), model).collect() == []


def test_kl_divergence_matches_brute_force(spark):
    def compute_distribution(texts):
        counts = Counter(
            checksum % 50 for text in texts for checksum in checksums(text)
        )
        return [(counts[bucket] + 1) / (counts.total() + 50) for bucket in range(50)]

    corpora = [generate_text(1, 300), None, "", generate_text(2, 9)], [
        generate_text(3, 40)
    ] * 2
    expected = sum(
        t * math.log(t / s) for s, t in zip(*map(compute_distribution, corpora))
    )
    docs_df, target_df = (documents(spark, list(enumerate(texts))) for texts in corpora)
    assert kl_divergence(docs_df, target_df, buckets=50) == pytest.approx(expected)
    assert kl_divergence(documents(spark, []), documents(spark, [])) == 0


def test_resampling_favours_documents_similar_to_target(spark):
    def generate_target_text(seed):
        return (
            generate_text(seed, 60)
            .replace("a", "4")
            .replace("e", "3")
            .replace("o", "0")
        )

    docs_df = documents(
        spark,
        {
            n: generate_text(n, 60) if n % 4 else generate_target_text(n)
            for n in range(400)
        },
    )
    target_df = documents(
        spark, {n: generate_target_text(n) for n in range(1_000, 1_400)}
    )
    model = fit_importance(docs_df, target_df)
    assert kl_divergence(sample_documents(docs_df, model), target_df) < kl_divergence(
        docs_df, target_df
    )
    sampled_rows = resample(docs_df, model).dropna().collect()
    # A uniform sample would contain about 25 target-like documents (standard deviation about 4).
    assert (
        len(sampled_rows) == 100
        and sum(row.doc_id % 4 == 0 for row in sampled_rows) > 25 + 3 * 4
    )
