import random
import struct

import pytest
from pyspark.sql import functions as F

from loadwright.llm.fingerprints import SIGNATURE_SIZE, fingerprint, estimate_jaccard
from tests.llm.samples import documents, generate_text
from tests.support import create_df


def extract_shingles(text: str | None) -> set[bytes]:
    phrases, phrase = set(), b""
    for byte in (text or "").encode():
        if (phrase := phrase + bytes([byte])) not in phrases:
            phrases.add(phrase)
            phrase = b""
    return phrases


def test_estimate_approximates_exact_jaccard_of_phrase_sets(spark):
    long_text = generate_text(1, 3_000)
    pairs = [
        ("", None),
        ("", "a"),
        ("abab", "baba"),
        ("\0\0\0", "\0"),
        ("a" * 9_000, "a" * 5_000),
    ]
    pairs += [
        (generate_text(1, 30), generate_text(2, 30)),
        (long_text, long_text),
        (long_text, long_text[:12_000]),
        (long_text, generate_text(2, 3_000)),
    ]
    pairs_df = create_df(spark, "a string, b string", pairs)
    for a, b, estimate in pairs_df.select(
        "*", estimate_jaccard(fingerprint("a"), fingerprint("b"))
    ).collect():
        union = extract_shingles(a) | extract_shingles(b)
        exact = (
            len(extract_shingles(a) & extract_shingles(b)) / len(union) if union else 1
        )
        assert estimate == pytest.approx(
            exact, abs=0.1 if len(union) > SIGNATURE_SIZE else 0
        )


def test_estimate_is_shared_fraction_of_bottom_k_union_hashes(spark):
    rng, size = random.Random(1), 6

    def generate_signature() -> bytes | None:
        hashes = sorted(rng.sample([*range(11), 2**31 - 1], rng.randint(0, size)))
        return struct.pack(f"<{len(hashes)}i", *hashes) if rng.random() < 0.9 else None

    pairs_df = create_df(
        spark,
        "a binary, b binary",
        [(generate_signature(), generate_signature()) for _ in range(500)],
    )
    for *signatures, estimate in pairs_df.select(
        "*", estimate_jaccard(pairs_df.a, pairs_df.b, size)
    ).collect():
        a, b = (
            set(struct.iter_unpack("<i", signature or b"")) for signature in signatures
        )
        bottom_k = sorted(a | b)[:size]
        assert estimate == (
            len(a & b & set(bottom_k)) / len(bottom_k) if bottom_k else 1
        )


def test_fingerprint_depends_only_on_full_text(spark):
    long_text = generate_text(1, 150_000)
    rows = [
        (1, "same"),
        (None, "same"),
        (1, "same"),
        (2, None),
        (3, ""),
        (4, long_text),
    ]
    rows.append((5, long_text + generate_text(2, 150_000)))
    fingerprints_df = documents(spark, rows).select(
        "text", fingerprint("text").alias("hashes")
    )
    groups = (
        fingerprints_df.groupBy("hashes")
        .agg(F.collect_set(F.expr("nvl(text, '')")))
        .collect()
    )
    assert sorted(len(texts) for _, texts in groups) == [1] * 4
    assert sorted(len(hashes) / 4 for hashes, _ in groups) == [
        0,
        4,
        SIGNATURE_SIZE,
        SIGNATURE_SIZE,
    ]
    assert documents(spark, []).select(fingerprint("text")).collect() == []
