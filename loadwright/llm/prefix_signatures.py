"""Prefix filtering with token combinations: sufficiently similar sets must share a signature.

Tokens are sorted by ascending frequency and grouped into frequency classes. A rare token is a
signature by itself; frequent tokens are used only in pairs or triples, which are far more
selective. In a class with k-token combinations, an overlap of k - 1 tokens can go undetected, so
the prefix is extended to compensate (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local similarity
search for unstructured text", 2016). Classes are hashed into more buckets for larger sets, and
combinations are formed within a bucket, which keeps their number linear in the prefix length.
"""

import numpy as np

from loadwright.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    parent_indices,
    positions_in_runs,
    concat_ranges,
)

# Maximum set frequency for tokens used singly and in pairs; more frequent tokens form triples.
CLASS_LIMITS = (8, 256)

# Maximum tokens per bucket, across all classes, that two sets can share with no common signature.
_MAX_UNDETECTED_OVERLAP = sum(range(len(CLASS_LIMITS) + 1))


def signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    shared_counts: np.ndarray,
    sizes: np.ndarray,
    levels: np.ndarray,
    threshold_percent: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, set index and overlap upper bound for every signature of every set.

    Set i has `sizes[i]` tokens; `tokens` holds the `shared_counts[i]` that also occur in other
    sets, in global order. Two sets are compared at the level of the larger one, floor(log2(size)).
    Their overlap is at most the smaller of their bounds at the first signature they share.
    """
    set_index = parent_indices(shared_counts)
    min_overlap = (threshold_percent**2 << levels) // 100**2
    num_buckets = (2 * (min_overlap - 1) // (3 * _MAX_UNDETECTED_OVERLAP))[set_index]
    arity = np.where(num_buckets > 0, np.searchsorted(CLASS_LIMITS, frequencies) + 1, 1)
    bucket = tokens % np.maximum(num_buckets, 1)
    order = np.lexsort((bucket, arity, set_index))
    bucket_position = positions_in_runs(
        changes(set_index[order], arity[order], bucket[order])
    )

    # Each token that completes a combination lowers the overlap bound by one for sets lacking it.
    completes_combination = np.empty(len(tokens), bool)
    completes_combination[order] = bucket_position >= arity[order] - 1
    prefix_sums = lengths_to_offsets(completes_combination)
    max_overlap = (shared_counts + prefix_sums[lengths_to_offsets(shared_counts)[:-1]])[
        set_index
    ] - prefix_sums[:-1]
    in_prefix = completes_combination & (
        100 * max_overlap >= threshold_percent * sizes[set_index]
    )

    hashes = tokens.view(np.uint64)[order]
    indices = np.flatnonzero(in_prefix[order])
    last_index = order[indices]
    signature = mix64(hashes[indices] + levels[set_index[last_index]].astype(np.uint64))
    for num_selected in range(1, len(CLASS_LIMITS) + 1):
        remaining = arity[last_index] - num_selected
        num_choices = np.where(
            remaining > 0, bucket_position[indices] - remaining + 1, 1
        )
        indices = concat_ranges(
            np.where(remaining > 0, indices - num_choices, indices), num_choices
        )
        last_index = np.repeat(last_index, num_choices)
        signature = mix64(np.repeat(signature, num_choices) + hashes[indices])
    return signature.view(np.int64), set_index[last_index], max_overlap[last_index]
