import hashlib
import itertools
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.llm import jobs, substring_dedup
from loadwright.llm.arrays import flat_bytes
from loadwright.llm.run_length_index import RunLengthIndex
from loadwright.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.samples import documents, generate_text
from tests.support import assert_rows, read_table_rows


def brute_force_dedup(texts: dict[int, str | None], min_bytes: int) -> list[tuple]:
    """Return each document's ID, size in bytes, removed span count and remaining bytes."""
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        keep_mask = [True] * len(data)
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                keep_mask[start : start + min_bytes] = [False] * min_bytes
            seen.add(data[start : start + min_bytes])
        span_count = sum(not keep for keep, _ in itertools.groupby(keep_mask))
        results.append(
            (doc_id, len(data), span_count, bytes(itertools.compress(data, keep_mask)))
        )
    return results


def assert_matches_brute_force(spark, texts: dict, min_bytes: int) -> None:
    result_df = remove_duplicate_substrings(documents(spark, texts), min_bytes)
    actual_df = result_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept")
    assert_rows(actual_df, brute_force_dedup(texts, min_bytes))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=30), min_size=1, max_size=6), st.integers(1, 12)
)
def test_index_matches_brute_force_suffix_comparison(strings, min_bytes):
    strings += strings[:2]
    index = RunLengthIndex(*flat_bytes(pa.array(strings)))
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    lengths, sources = index.matching_statistics()
    for previous, current in itertools.pairwise(
        sorted(range(len(suffixes)), key=suffixes.__getitem__)
    ):
        assert lengths[current] == len(
            os.path.commonprefix([suffixes[previous], suffixes[current]])
        )
        assert sources[current] == previous or not lengths[current]
    windows = [suffix[:min_bytes] for suffix in suffixes]
    expected = [len(w) == min_bytes and w in windows[:i] for i, w in enumerate(windows)]
    assert index.repeats(min_bytes).tolist() == expected


def test_each_duplicate_adds_one_index_run():
    single_index, duplicated_index = (
        RunLengthIndex(*flat_bytes(pa.array([generate_text(1, 200)] * n)))
        for n in (1, 100)
    )
    assert duplicated_index.runs == single_index.runs + 99
    assert duplicated_index.repeats(100).sum() == 99 * (
        len(generate_text(1, 200).encode()) - 99
    )


def test_deduplicates_injected_passages_and_periodic_texts(spark):
    passage = generate_text(0, 80).encode("ascii", "ignore").decode()
    texts = {
        i: f"{generate_text(i, 30)}#{passage[i:][: 96 + i]}%{i}" for i in range(1, 9)
    }
    texts |= {
        0: passage,
        10: None,
        11: "",
        12: "a" * 30_000,
        13: "ab" * 51,
        14: "xyz" * 34,
    }
    texts |= {
        15: "q" * 100,
        16: passage[:60],
        17: passage[60:120],
        18: passage + passage,
    }
    texts |= {
        19: generate_text(19, 60_000),
        20: generate_text(19, 60_000)[31_000:34_000],
        -5: generate_text(7, 30),
    }
    assert_matches_brute_force(spark, texts, 100)


@pytest.mark.parametrize("min_bytes", [12, 100])
def test_finds_all_duplicates_with_skewed_anchors(spark, monkeypatch, min_bytes):
    monkeypatch.setattr(substring_dedup, "SNIPPETS_PER_ANCHOR", 4)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 8_000)
    rng = random.Random(min_bytes)
    fragments = [
        generate_text(seed, rng.randint(1, min_bytes // 5)) for seed in range(8)
    ]
    texts = {
        i: "".join(rng.choices(fragments, k=rng.randint(0, 7))) for i in range(150)
    }
    assert_matches_brute_force(spark, texts, min_bytes)


def test_handles_duplicate_ids_nulls_and_split_utf8_characters(spark):
    text = "é" + "x" * 50 + "y" * 50
    rows = [
        (1, text),
        (1, text),
        (1, "a"),
        (None, text),
        (2, "©" + text[1:] + "!"),
        (3, None),
    ]
    result_df = remove_duplicate_substrings(documents(spark, rows)).select(
        "doc_id", "text", "kept"
    )
    unchanged = text, text.encode()
    expected = [
        (1, *unchanged),
        (1, "a", b"a"),
        (None, *unchanged),
        (2, "!", b"\xc2!"),
        (3, None, b""),
    ]
    assert_rows(result_df, expected)
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            span_count,
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, span_count, remaining_bytes in brute_force_dedup(texts, 100)
    ]
    assert_rows(jobs.remove_repeated_passages(spark, data_dir), expected)
