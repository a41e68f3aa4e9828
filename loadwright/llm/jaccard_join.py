"""Near-duplicate grouping with an exact Jaccard self-join on word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Shingles are counted over all representatives. Those that occur in only one cannot match.
3. Each set gets the signatures of its token-combination prefix; similar sets always share one.
4. Sets that share a signature are verified on their words, and matches form connected components.

An already connected pair cannot change any component, so it is never generated. Each set is first
compared with a single pivot, which connects a large group of near duplicates in linear time. The
remaining cross-component pairs are then enumerated for sparse groups and pruned with a bitmap
filter for dense ones. They are verified in growing batches, skipping pairs connected in between.
"""

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.graphs.components import connected_components, with_endpoint_labels
from loadwright.llm.arrays import lengths_to_offsets
from loadwright.llm.bitmap_filter import filter_candidate_pairs
from loadwright.llm.chunks import Batches, iter_chunks, map_partitions
from loadwright.llm.frames import (
    DistinctIds,
    frees_its_steps,
    keep,
    bloom_filter_by_key,
)
from loadwright.llm.prefix_signatures import CLASS_LIMITS, signatures
from loadwright.llm.recurring import Occurrences, find_duplicate_keys
from loadwright.llm.words import shingle_sets
from loadwright.operators.columns import empty_dataframe, union_all
from loadwright.operators.joins import balanced_join

# Pivot rounds continue only while there are more unresolved pairs than this per set.
FEW_PAIRS = 4

# A signature group is dense if it has more unresolved pairs than this per set.
CROWD_PAIRS = 16

# The most likely original in a group of duplicates is its oldest document or, if ids do not reflect
# age, the one with the smallest fraction of tokens rarer than the signature. After these two,
# pseudo-random pivots are used for as long as they halve the unresolved pairs.
_PIVOT_RANKS = ("doc_id", "1 - reach / size")

_MEMBER = "struct(doc_id, size, reach, component)"


@frees_its_steps
def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the smallest id in the connected component.

    Two documents match when their sets of `width`-word shingles have a Jaccard similarity of at
    least `percent`. ASCII letters are lowercased. A text with fewer words is a single shingle. A
    null text or one without words matches nothing. Rows with the same id and text are deduplicated,
    and different texts with the same id each get a row. Rows with a null id match nothing and have
    no component. Other columns are ignored. A text's shingles must fit in one task's memory.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be 1 to 100, and width at least 1")
    distinct_ids = DistinctIds(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    docs = distinct_ids.rows
    sets = keep(_describe_sets(docs, width)).rows
    aggs = F.min("doc_id").alias("doc_id"), F.min("size").alias("size")
    unique_sets = keep(
        sets.dropna().groupBy("digest").agg(*aggs), shingles="nvl(sum(size), 0)"
    )
    # Use a hash join to avoid sorting the wide rows on the other side.
    sizes = unique_sets.rows.drop("digest").hint("shuffle_hash")
    texts = keep(docs.join(sizes, "doc_id", "left_semi")).rows

    members = _signatures(
        texts, sizes, width, percent, unique_sets.measures["shingles"]
    )
    candidate_texts = keep(bloom_filter_by_key(texts, members, "doc_id")).rows
    components = _components(members, candidate_texts, width, percent)

    labelled = unique_sets.rows.join(components, "doc_id", "left")
    labels = keep(
        labelled.selectExpr("digest", "nvl(component, doc_id) AS component")
    ).rows
    # Use the id as the join key when the digest is null, so that empty texts do not cause skew.
    keyed = sets.withColumn("digest", F.expr("nvl(digest, binary(string(doc_id)))"))
    groups = balanced_join(keyed, labels, ["digest"], "left").selectExpr(
        "doc_id", "size AS n_shingles", "nvl(component, doc_id) AS component_id"
    )
    return distinct_ids.restore(groups, "component_id")


def _describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each shingle set's size and digest. The digest is null for an empty set or null id."""

    def describe_sets(batches: Batches) -> Iterator[tuple]:
        for chunk in iter_chunks(batches, "text"):
            hashes, sizes = shingle_sets(chunk["text"], width)
            sets = np.split(hashes, lengths_to_offsets(sizes)[1:-1])
            yield chunk["doc_id"], sizes, [
                hashlib.sha256(np.sort(s)).digest() for s in sets
            ]

    summaries = map_partitions(
        docs, describe_sets, "doc_id long, size long, digest binary"
    )
    can_match = F.expr("size > 0 AND doc_id IS NOT NULL")
    return summaries.withColumn("digest", F.when(can_match, F.col("digest")))


@frees_its_steps
def _signatures(
    texts: DataFrame, sizes: DataFrame, width: int, percent: int, shingles: int
) -> DataFrame:
    def extract_shingles(batches: Batches) -> Iterator[Occurrences]:
        for chunk in iter_chunks(batches, "text"):
            hashes, counts = shingle_sets(chunk["text"], width)
            yield Occurrences(hashes, [np.repeat(chunk["doc_id"].to_numpy(), counts)])

    def compute_signatures(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            frequencies, tokens = (
                part.to_numpy() for part in batch["shared"].flatten().flatten()
            )
            counts = batch["shared"].value_lengths().to_numpy()
            size = batch["size"].to_numpy()
            level = batch["level"].to_numpy()
            hashes, rows, reach = signatures(
                tokens, frequencies, counts, size, level, percent
            )
            yield hashes, batch["doc_id"].take(rows), size[rows], reach

    postings = keep(
        find_duplicate_keys(texts, extract_shingles, ["token", "doc_id"], shingles)
    ).rows
    frequent_tokens = (
        postings.groupBy("token").count().filter(f"count > {CLASS_LIMITS[0]}")
    )
    # Both sides are materialized, so adaptive execution can split partitions skewed by a hot token.
    with_counts = postings.join(keep(frequent_tokens).rows, "token", "left")
    shared = F.expr(
        "sort_array(collect_list(struct(nvl(count, 0) AS frequency, token))) AS shared"
    )
    sets = with_counts.groupBy("doc_id").agg(shared).join(sizes, "doc_id")
    sets = sets.filter(f"100L * size(shared) >= {percent} * size")
    levels = (
        f"sequence(length(bin(size)) - 1L, length(bin(size * 100 DIV {percent})) - 1L)"
    )
    schema = "signature long, doc_id long, size long, reach long"
    return map_partitions(
        sets.withColumn("level", F.explode(F.expr(levels))), compute_signatures, schema
    )


def _components(
    members: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Verify candidates until no unverified cross-component pair shares a signature."""
    edges, components = [], empty_dataframe(
        members.sparkSession, "doc_id long, component long"
    )

    def verify_and_merge(pairs: DataFrame) -> DataFrame:
        verified = keep(
            _verify(keep(pairs).rows, texts, width, percent), links="count(*)"
        )
        if not verified.measures["links"]:
            return components
        edges.append(verified.rows)
        return _relabel_by_min_id(connected_components(union_all(edges)))

    members = members.withColumn("component", F.col("doc_id"))
    n_unresolved = None
    columns = members.columns
    is_dense = f"pairs > {CROWD_PAIRS} * sets"
    measures = {
        "pairs": "sum(pairs)",
        "sets": "sum(sets)",
        "crowds": f"count_if({is_dense})",
    }
    for attempt in itertools.count():
        groups = keep(_unresolved_groups(members, attempt), **measures)
        prev_unresolved = n_unresolved
        n_unresolved = groups.measures["pairs"]
        if not n_unresolved:
            return components
        members = keep(members.join(groups.rows, "signature")).rows
        has_few_pairs = (
            attempt > 0 and n_unresolved <= FEW_PAIRS * groups.measures["sets"]
        )
        if (
            has_few_pairs
            or attempt >= len(_PIVOT_RANKS)
            and n_unresolved >= prev_unresolved / 2
        ):
            break
        components = verify_and_merge(_pivot_pairs(members, percent))
        members = (
            members.select(columns).drop("component").join(components, "doc_id", "left")
        )
        members = members.withColumn("component", F.expr("nvl(component, doc_id)"))

    pairs = _cross_component_pairs(members.filter(f"NOT {is_dense}"), percent)
    if groups.measures["crowds"]:
        pairs = pairs.union(
            filter_candidate_pairs(members.filter(is_dense), texts, width, percent)
        )
    for iteration in itertools.count():
        pending = keep(
            pairs.distinct(), pairs="count(*)", sets="approx_count_distinct(src)"
        )
        n_batches = (
            pending.measures["pairs"]
            // (FEW_PAIRS * 2**iteration * pending.measures["sets"] + 1)
            + 1
        )
        in_batch = f"pmod(xxhash64({iteration}, src, dst), {n_batches}) = 0"
        components = verify_and_merge(pending.rows.filter(in_batch))
        if n_batches == 1:
            return components
        labelled = with_endpoint_labels(
            pending.rows.filter(f"NOT {in_batch}"), components
        )
        pairs = labelled.filter("nvl(src_label, src) != nvl(dst_label, dst)").select(
            "src", "dst"
        )


def _unresolved_groups(members: DataFrame, attempt: int) -> DataFrame:
    """Return the signatures that span components, each with its largest component and a pivot."""
    rank = (
        _PIVOT_RANKS[attempt]
        if attempt < len(_PIVOT_RANKS)
        else f"xxhash64({attempt}, doc_id)"
    )
    component_stats = members.groupBy("signature", "component").agg(
        F.expr("double(count(*)) AS sets"),
        F.expr(f"min(struct({rank} AS rank, {_MEMBER} AS member)) AS pivot"),
    )
    groups = component_stats.groupBy("signature").agg(
        F.expr("sum(sets) AS sets"),
        F.expr("(sum(sets) * sum(sets) - sum(sets * sets)) / 2 AS pairs"),
        F.expr("max_by(component, sets) AS largest"),
        F.expr("sum(sets) - max(sets) AS outsiders"),
        F.expr("min(pivot) AS pivot"),
    )
    return groups.filter("pairs > 0")


def _candidate_condition(percent: int) -> str:
    """Return a SQL predicate: `a` and `b` are not yet connected and could meet the threshold."""
    can_match = (
        f"least(a.reach, b.reach) * {100 + percent} >= (a.size + b.size) * {percent}"
    )
    return f"a.component != b.component AND {can_match}"


def _pivot_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pair each set with the best-ranked pivot that it could match, if any."""
    pairs = members.selectExpr(f"{_MEMBER} AS a", "pivot.member AS b", "pivot.rank")
    best = (
        pairs.filter(_candidate_condition(percent))
        .groupBy("a.doc_id")
        .agg(F.min_by("b.doc_id", "rank"))
    )
    return best.toDF("src", "dst")


def _cross_component_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return all unresolved pairs. Each has a set outside its signature's largest component."""
    left = members.filter("component != largest").selectExpr(
        "signature", f"{_MEMBER} AS a"
    )
    right = members.selectExpr("signature", "largest", f"{_MEMBER} AS b")
    is_canonical_order = "b.component = largest OR a.doc_id < b.doc_id"
    pairs = left.join(right, "signature").filter(is_canonical_order)
    endpoints = (
        "greatest(a.doc_id, b.doc_id) AS src",
        "least(a.doc_id, b.doc_id) AS dst",
    )
    return pairs.filter(_candidate_condition(percent)).selectExpr(*endpoints)


def _verify(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold, comparing words rather than hashes."""

    def verify_pairs(batches: Batches) -> Iterator[tuple]:
        @functools.lru_cache(maxsize=2)
        def get_shingles(text: bytes) -> set[tuple]:
            words = text.lower().split()
            return set(zip(*(words[offset:] for offset in range(width)))) or {
                tuple(words)
            }

        def is_match(src_text: bytes, dst_text: bytes) -> bool:
            a = get_shingles(src_text)
            b = get_shingles(dst_text)
            return len(a & b) * (100 + percent) >= (len(a) + len(b)) * percent

        for batch in batches:
            text_arrays = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("src_text", "dst_text")
            )
            match_mask = pa.array(map(is_match, *text_arrays), pa.bool_())
            yield batch["src"].filter(match_mask), batch["dst"].filter(match_mask)

    for side in ("src", "dst"):
        pairs = pairs.join(
            texts.selectExpr(f"doc_id AS {side}", f"binary(text) AS {side}_text"), side
        )
    return map_partitions(pairs, verify_pairs, "src long, dst long")


def _relabel_by_min_id(components: DataFrame) -> DataFrame:
    min_ids = keep(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    ).rows
    joined = balanced_join(components, min_ids, ["component"])
    return keep(joined.selectExpr("node AS doc_id", "smallest AS component")).rows
