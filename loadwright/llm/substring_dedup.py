"""Exact substring deduplication of a corpus using a sharded run-length index.

A window is any `min_bytes` consecutive bytes of a text. Its anchor is its minimizer, the lowest
hash among its shorter substrings, so equal windows have equal anchors regardless of position.
Adjacent windows usually share an anchor and are shuffled as one snippet. Sharding snippets by
anchor co-locates all occurrences of a window in one index, so no cross-shard comparison is needed.
A snippet whose anchor is unique cannot contain a duplicate and is never extracted.

Identical texts are deduplicated first, since they may make up a large share of a corpus. For hot
anchors, which have too many snippets for a shard, identical snippets are deduplicated in the same
way and the rest are re-anchored on longer substrings. Hashes are only used for partitioning: every
removal is verified by comparing bytes.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import (
    ODD_MULTIPLIER,
    to_binary_array,
    changes,
    sliding_uint64,
    flat_bytes,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    shifted,
)
from loadwright.llm.chunks import Batches, iter_chunks, map_partitions, chunked_text_udf
from loadwright.llm.frames import (
    DistinctIds,
    frees_its_steps,
    keep,
    merge_intervals,
    with_spans,
)
from loadwright.llm.recurring import Occurrences, find_duplicate_keys
from loadwright.llm.run_length_index import MAX_POSITIONS, RunLengthIndex
from loadwright.operators.columns import union_all
from loadwright.storage.scratch import Stored

SNIPPETS_PER_ANCHOR = 256

# Up to this size, suffix sorting fits in the CPU cache and packs three ranks into each sort key.
SHARD_BYTES = 2**16

_HASH_BATCH_SIZE = 2**15


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier.

    Earlier means a smaller `doc_id`, or a smaller offset in the same text. Matches are computed on
    the original input, may overlap and never cross documents. Adds or replaces `n_bytes`, `spans`
    (the removed byte ranges) and `kept` (the remaining bytes). `text` is replaced by the remaining
    text, excluding characters split by a span boundary.

    Null text has zero bytes and stays null; invalid UTF-8 is read as U+FFFD. Identical rows count
    once, and distinct rows with the same ID are ordered by text. Rows with a null ID are excluded
    from matching and have nothing removed. A text and its anchors must fit in a single task.
    """
    ids = DistinctIds(docs)
    docs = ids.rows.withColumn("text", F.make_valid_utf8("text"))
    annotated = with_spans(docs, repeated_spans(docs, min_bytes))
    cleaned = chunked_text_udf(_cut_spans, "kept binary, text string")("text", "spans")
    n_bytes = F.expr("bigint(nvl(octet_length(text), 0))")
    deduped = annotated.withColumns(
        {"n_bytes": n_bytes, "kept": cleaned["kept"], "text": cleaned["text"]}
    )
    return ids.restore(deduped)


@frees_its_steps
def repeated_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the maximal duplicate byte ranges of documents that have any. IDs must be unique."""
    if not 0 < 2 * min_bytes * SNIPPETS_PER_ANCHOR <= MAX_POSITIONS:
        raise ValueError(
            f"min_bytes must be 1 to {MAX_POSITIONS // SNIPPETS_PER_ANCHOR // 2}"
        )
    passages = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "0L AS origin", "binary(text) AS data"
    )
    span_dfs = []
    for width in sorted(
        {max(2 * min_bytes // 5, 1), max(3 * min_bytes // 4, 1), min_bytes}
    ):
        deduped, duplicate_spans = _deduplicate_passages(
            passages.filter(f"octet_length(data) >= {min_bytes}")
        )
        snippets = _extract_candidate_snippets(
            deduped.rows, width, min_bytes, deduped.measures["size"]
        )
        snippets = keep(snippets, crowded="count_if(crowded)")
        deduped.folder.remove()
        matches = _mark_long_matches(snippets.rows.filter("NOT crowded"), min_bytes)
        span_dfs += [duplicate_spans, keep(matches).rows]
        if not snippets.measures["crowded"]:
            return merge_intervals(union_all(span_dfs))
        passages = snippets.rows.filter("crowded")
    # The remaining hot snippets are single windows, each a first occurrence or an exact duplicate.
    return merge_intervals(union_all([*span_dfs, _deduplicate_passages(passages)[1]]))


def _deduplicate_passages(passages: DataFrame) -> tuple[Stored, DataFrame]:
    """Return the first occurrence of each distinct passage and the spans of its duplicates."""
    deduped = passages.groupBy("data").agg(
        F.expr("min(struct(doc_id, origin)) AS first")
    )
    deduped = keep(
        deduped.select("first.*", "data"), size="nvl(sum(octet_length(data)), 0)"
    )
    span_exprs = "doc_id", "origin AS start", "origin + octet_length(data) AS stop"
    spans = passages.selectExpr(*span_exprs).union(deduped.rows.selectExpr(*span_exprs))
    return (
        deduped,
        keep(
            spans.groupBy(*spans.columns).count().filter("count = 1").drop("count")
        ).rows,
    )


def _extract_candidate_snippets(
    passages: DataFrame, width: int, min_bytes: int, size: int
) -> DataFrame:
    """Extract runs of windows whose anchor is duplicated, and flag those with hot anchors."""
    choices = min_bytes - width + 1

    def find_anchors(batches: Batches) -> Iterator[Occurrences]:
        for chunk in iter_chunks(batches, "data"):
            data, offsets = flat_bytes(chunk["data"])
            anchors, starts, n_windows, repeats_in_run = _find_anchor_runs(
                data, offsets, width, choices
            )
            row_idx = np.searchsorted(offsets, starts, side="right") - 1
            doc_id, origin = (
                chunk[name].to_numpy()[row_idx] for name in ("doc_id", "origin")
            )
            payload = (
                doc_id,
                origin,
                starts - offsets[row_idx],
                n_windows + min_bytes - 1,
            )
            yield Occurrences(anchors, payload, repeats_in_run)

    def extract_snippets(batches: Batches) -> Iterator[tuple]:
        for chunk in iter_chunks(batches, "data", 2**18):
            data, offsets = flat_bytes(chunk["data"])
            row_idx = parent_indices(chunk["cuts"].value_lengths().to_numpy())
            start, length, anchor, is_hot = chunk["cuts"].flatten().flatten()
            start = start.to_numpy()
            length = length.to_numpy()
            snippets = to_binary_array(
                data[concat_ranges(offsets[row_idx] + start, length)],
                lengths_to_offsets(length),
            )
            origin = chunk["origin"].to_numpy()[row_idx] + start
            yield anchor, is_hot, chunk["doc_id"].take(row_idx), origin, snippets

    columns = ["anchor", "doc_id", "origin", "start", "length"]
    anchors = keep(
        find_duplicate_keys(passages, find_anchors, columns, 2 * size // (choices + 1))
    ).rows
    hot_anchors = (
        anchors.groupBy("anchor").count().filter(f"count > {SNIPPETS_PER_ANCHOR}")
    )
    # Both sides of the join are read from storage, so AQE can split a hot anchor's partition.
    flagged = anchors.join(keep(hot_anchors).rows, "anchor", "left")
    slice_sql = "struct(start, length, anchor, count IS NOT NULL AS crowded)"
    slices = flagged.groupBy("doc_id", "origin").agg(
        F.expr(f"sort_array(collect_list({slice_sql})) cuts")
    )
    schema = "anchor long, crowded boolean, doc_id long, origin long, data binary"
    return map_partitions(
        passages.join(slices, ["doc_id", "origin"]), extract_snippets, schema
    )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, width: int, choices: int
) -> tuple:
    """Find runs of at most `choices` consecutive windows that share an anchor.

    Returns each run's anchor hash, start offset, window count and a flag for whether the anchor
    repeats within the run, as in periodic text.
    """
    stops = np.maximum(offsets[1:] - (width + choices - 2), offsets[:-1])
    min_positions, hashes = _find_minimizers(data, width, choices)
    is_boundary = np.append(changes(min_positions), True)
    is_boundary[offsets] = is_boundary[stops] = True
    boundaries = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < stops[text_idx]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    text_idx = text_idx[in_bounds]
    anchors = hashes[min_positions[starts]]

    run_bounds = np.flatnonzero(np.append(changes(text_idx, anchors), True))
    first, last = run_bounds[:-1], run_bounds[1:] - 1
    n_parts = -((starts[first] - ends[last]) // choices)
    run_idx = parent_indices(n_parts)
    part_starts = (
        starts[first][run_idx]
        + (np.arange(len(run_idx)) - lengths_to_offsets(n_parts)[run_idx]) * choices
    )
    n_windows = np.minimum(ends[last][run_idx] - part_starts, choices)
    return (
        mix64(anchors[first][run_idx]),
        part_starts,
        n_windows,
        (last > first)[run_idx],
    )


def _find_minimizers(data: np.ndarray, width: int, choices: int) -> tuple:
    """Return the minimizer position for each window of `choices` substrings, and all hashes."""
    min_positions = np.empty(len(data), np.uint32)
    hashes = np.empty(len(data), np.uint64)
    padded = np.append(data, np.zeros(width + choices, np.uint8))
    for start in range(0, len(data), _HASH_BATCH_SIZE):
        batch_size = min(_HASH_BATCH_SIZE, len(data) - start)
        n_hashes = batch_size + choices - 1
        words = sliding_uint64(padded[start : start + n_hashes + width]) << 8 * max(
            8 - width, 0
        )
        words = mix64(words)
        block = np.zeros(n_hashes, np.uint64)
        for offset in (*range(0, width - 8, 8), max(width - 8, 0)):
            block += words[offset : offset + n_hashes]
            block *= ODD_MULTIPLIER
        hashes[start : start + batch_size] = block[:batch_size]

        block = block >> 32 << 32 | np.arange(start, start + n_hashes, dtype=np.uint64)
        covered = 1
        while step := min(covered, choices - covered):
            block = np.minimum(block[:-step], block[step:])
            covered = covered + step
        min_positions[start : start + batch_size] = block.astype(np.uint32)
    return min_positions, hashes


def _mark_long_matches(snippets: DataFrame, min_bytes: int) -> DataFrame:
    def find_duplicate_spans(batches: Batches) -> Iterator[tuple]:
        for shard in _shard_by_anchor(batches):
            shard = shard.sort_by([("doc_id", "ascending"), ("origin", "ascending")])
            data, offsets = flat_bytes(shard["data"])
            is_duplicate = RunLengthIndex(data, offsets).repeats(min_bytes)
            run_starts, run_stops = (
                np.flatnonzero(is_duplicate != shifted(is_duplicate, 1))
                .reshape(-1, 2)
                .T
            )
            snippet_starts = offsets + np.arange(len(offsets))
            row_idx = np.searchsorted(snippet_starts, run_starts, side="right") - 1
            shift = shard["origin"].to_numpy()[row_idx] - snippet_starts[row_idx]
            yield shard["doc_id"].take(
                row_idx
            ), run_starts + shift, run_stops - 1 + min_bytes + shift

    partitioned = (
        snippets.drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
    )
    return map_partitions(
        partitioned, find_duplicate_spans, "doc_id long, start long, stop long"
    )


def _shard_by_anchor(batches: Batches) -> Batches:
    """Rebatch snippets sorted by anchor into shards, never splitting an anchor across shards."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = np.flatnonzero(changes(rows["anchor"].to_numpy()))
        byte_offsets = flat_bytes(rows["data"])[1][group_starts] + group_starts
        start = 0
        while byte_offsets[-1] - byte_offsets[start] > SHARD_BYTES:
            limit = (
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + SHARD_BYTES, side="right"
                )
                - 1
            )
            stop = max(limit, start + 1)
            yield rows[group_starts[start] : group_starts[stop]]
            start = stop
        remainder = rows[group_starts[start] :]
    if remainder is not None:
        yield remainder


def _cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    starts, stops = (
        iter(bounds.to_numpy().tolist()) for bounds in spans.flatten().flatten()
    )
    contents = texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    cleaned_bytes, cleaned_texts = [], []
    for content, count in zip(contents, spans.value_lengths().to_pylist()):
        gaps = zip(
            [0, *itertools.islice(stops, count)],
            [*itertools.islice(starts, count), None],
        )
        parts = [content[start:stop] for start, stop in gaps]
        cleaned_bytes.append(b"".join(parts))
        cleaned_texts.append(
            "".join(p.decode(errors="ignore") for p in parts) if count else content
        )
    null_mask = texts.is_null().to_numpy(zero_copy_only=False)
    columns = pa.array(cleaned_bytes, pa.binary()), pa.array(
        cleaned_texts, pa.string(), null_mask
    )
    return pa.StructArray.from_arrays(columns, ["kept", "text"])
