"""Byte-level BPE vocabularies, loaded from Hugging Face `tokenizers` or tiktoken files."""

import base64
import functools
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

# Bytes that map to their own code point in a tokenizer JSON file; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """BPE `tokens` indexed by id, and `merges` as rows of (left id, right id, rank, merged id).

    Lower ranks merge first. With `whole_pieces`, a pre-tokenized piece that is already a token
    skips merging. Tokens in `added` map to their ids wherever they occur in a text.
    """

    tokens: pa.Array
    merges: np.ndarray
    whole_pieces: bool
    added: dict[bytes, int]


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of `filename` in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


@functools.lru_cache(maxsize=4)
def read_vocabulary(path: str) -> Vocabulary:
    """Read a `tokenizers` JSON file or a tiktoken rank file. Only the calling process opens it."""
    content = Path(path).read_bytes()
    return (
        _from_json(json.loads(content))
        if path.endswith(".json")
        else _from_ranks(content)
    )


def _from_ranks(content: bytes) -> Vocabulary:
    entries = (line.rpartition(b" ") for line in content.splitlines() if line)
    ids = {base64.b64decode(token): int(rank) for token, _, rank in entries}
    merges = [
        (ids[token[:split]], ids[token[split:]], rank, rank)
        for token, rank in ids.items()
        for split in range(1, len(token))
        if token[:split] in ids and token[split:] in ids
    ]
    return _vocabulary(ids, merges, whole_pieces=True, added={})


def _from_json(tokenizer: dict) -> Vocabulary:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    is_supported = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if not is_supported or pre_tokenizer["add_prefix_space"] or tokenizer["normalizer"]:
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    added_tokens = tokenizer.get("added_tokens", [])
    if any(
        token.get(flag)
        for token in added_tokens
        for flag in ("single_word", "lstrip", "rstrip")
    ):
        raise ValueError("added tokens must not depend on the characters around them")
    added = {token["content"].encode(): token["id"] for token in added_tokens}
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = dict(enumerate(non_printable, 0x100))
    vocab = model["vocab"]
    ids = {
        token.translate(byte_decoder).encode("latin-1"): id_
        for token, id_ in vocab.items()
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [
        (vocab[a], vocab[b], rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)
    ]
    return _vocabulary(ids, merges, model.get("ignore_merges", False), added)


def _vocabulary(
    ids: dict[bytes, int],
    merges: list[tuple],
    whole_pieces: bool,
    added: dict[bytes, int],
) -> Vocabulary:
    if any(bytes([byte]) not in ids for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    id_to_token = {id_: token for token, id_ in (*ids.items(), *added.items())}
    tokens = pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())
    return Vocabulary(
        tokens, np.array(merges, np.int32).reshape(-1, 4), whole_pieces, added
    )
