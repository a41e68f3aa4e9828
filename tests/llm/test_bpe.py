import base64
import hashlib
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadwright.llm import bpe, jobs
from loadwright.llm.pretokenizer import pretokenizer
from loadwright.llm.vocabularies import read_vocabulary, tokenizer_file
from tests.llm.samples import documents, generate_text
from tests.support import assert_rows, get_physical_plan, read_table_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EDGE_CASE_TEXTS = [
    "",
    "I'll say it's they're  ''s 'S\t'd \n\n x  ",
    "<|endoftext|> 日本語のテキスト" * 9 + "🙂" * 50,
    "a" * 5_000,
    " " * 300 + "=" * 999 + "1234567890" * 30,
    "\x00\x1c\x85\xa0 ​ x",
    generate_text(1, 300).replace(" ", ""),
    generate_text(2, 3_000),
]


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    with open(tokenizer_file(name), "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_locally(name: str, texts: list[str]) -> list[list[int]]:
    encoder = bpe.Encoder(read_vocabulary(tokenizer_file(name)), pretokenizer())
    encoder.encode(pa.array(texts[::2]))
    token_ids, offsets = encoder.encode(pa.array(texts))
    return [part.tolist() for part in np.split(token_ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text("'''   stremvldé1½.\n\t\xa0", max_size=14), min_size=1, max_size=5)
)
def test_pretokenizer_matches_reference_regex(texts):
    data = "".join(texts).encode()
    offsets = pretokenizer().piece_offsets(pa.array(texts))
    pieces = [data[start:stop].decode() for start, stop in zip(offsets, offsets[1:])]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


@pytest.mark.parametrize("name", [jobs.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken(name, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 100)
    code_points = random.Random(0).sample(
        [*range(0xD800), *range(0xE000, sys.maxunicode // 8)], 20_000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(f"{chr(code_point)}'s" for code_point in code_points),
    ]
    assert encode_locally(name, texts) == list(
        map(build_tiktoken_encoding(name).encode_ordinary, texts)
    )


def test_token_ids_match_huggingface_tokenizers():
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.TOKENIZER_FILE))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            EDGE_CASE_TEXTS, add_special_tokens=False
        )
    ]
    assert encode_locally(jobs.TOKENIZER_FILE, EDGE_CASE_TEXTS) == expected


@pytest.mark.parametrize(
    "texts",
    [
        ["<|endoftext|>"],
        ["cut <|endof", "text|> in two"],
        [
            "",
            "é  <|endoftext|><|endoftext|>'s",
            "<<|endoftext|>> it'<|endoftext|>s\n",
            "",
        ],
    ],
)
def test_added_tokens_match_huggingface_tokenizers(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.TOKENIZER_FILE))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert encode_locally(jobs.TOKENIZER_FILE, texts) == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(tokenizer_file("word_bpe_49k.json"))


def test_edge_case_rows_round_trip_with_offsets(spark):
    vocabulary = read_vocabulary(tokenizer_file(jobs.RANKS_FILE))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (None, "no id"),
        (21, "twice"),
        (21, "twice"),
    ]
    rows.append((22, generate_text(3, 400_000)))
    decoded = bpe.decode(
        bpe.encode(documents(spark, rows), vocabulary), vocabulary
    ).collect()
    assert_rows(
        [(row.doc_id, row.decoded.decode()) for row in decoded],
        [(doc_id, text or "") for doc_id, text in rows],
    )
    (row,) = (row for row in decoded if row.doc_id is None)
    assert np.frombuffer(row.offsets, "<u4").tolist() == [0, 2]
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_decode_fails_on_vocabulary_mismatch(spark):
    names = jobs.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"
    encode_vocab, decode_vocab = (
        read_vocabulary(tokenizer_file(name)) for name in names
    )
    with pytest.raises(Exception, match="not made with this vocabulary"):
        bpe.decode(
            bpe.encode(documents(spark, {1: generate_text(1, 50)}), encode_vocab),
            decode_vocab,
        ).collect()


def test_job_digests_match_tiktoken(spark, data_dir):
    encoding = build_tiktoken_encoding(jobs.RANKS_FILE)
    expected = []
    for row in read_table_rows(data_dir, "documents"):
        token_ids = np.array(encoding.encode_ordinary(row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (token_ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    result_df = jobs.tokenize_documents(spark, data_dir)
    assert get_physical_plan(result_df).count("encode_texts(") == 1
    assert_rows(result_df, expected)
