"""Toxicity scoring for deobfuscated text.

A logistic regression over hashed character n-grams learns a toxicity weight for each n-gram. A
second one maps the amount and density of that evidence to a probability, so that an isolated toxic
word counts for less in a long text than in a short one. There is no built-in blocklist.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import lengths_to_offsets, parent_indices
from loadwright.llm.chunks import Batches, iter_chunks, map_partitions, chunked_text_udf
from loadwright.llm.deobfuscation import Deobfuscator, fit_deobfuscator
from loadwright.llm.frames import keep
from loadwright.llm.logistic import fit_dense, fit_sparse, logistic
from loadwright.llm.subwords import hashes_by_text, split_alphabetic_words, ngram_hashes
from loadwright.llm.words import shingle_sets

MAX_EXAMPLES = 20_000

# An n-gram is used as a feature only if its toxic-to-clean log frequency ratio exceeds this.
MIN_LOG_RATIO = 2

# Upper bound on the evidence that a single word can contribute.
WORD_EVIDENCE = 4

NGRAM_RIDGE, TEXT_RIDGE = 1.0, 0.3

# N-grams are counted and selected by bucket. Weights are keyed by full hash, which rarely collides.
BUCKETS = 2**22

# Training materializes every n-gram of every text, which takes far more memory than scoring.
_TRAINING_CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class NgramWeights:
    """Sorted hashes and weights of the n-grams with a nonzero weight."""

    hashes: np.ndarray
    weights: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per deobfuscated text.

        The features are an intercept, distinct-word evidence, total evidence and evidence density.
        """
        words = split_alphabetic_words(texts)
        bucket_mask = np.zeros(BUCKETS, bool)
        bucket_mask[self.hashes % BUCKETS] = True
        logits = np.zeros(len(words.distinct))
        for word_idx, hashes in ngram_hashes(words.distinct):
            candidates = np.flatnonzero(bucket_mask[hashes & (BUCKETS - 1)])
            matches = candidates[np.isin(hashes[candidates], self.hashes)]
            np.add.at(
                logits,
                word_idx[matches],
                self.weights[np.searchsorted(self.hashes, hashes[matches])],
            )
        hits = np.flatnonzero(logits[words.places])
        text_idx = parent_indices(words.counts)[hits]
        word_idx = words.places[hits]
        evidence = WORD_EVIDENCE * np.tanh(logits[word_idx] / 2)
        first_idx = np.unique(text_idx * len(logits) + word_idx, return_index=True)[1]
        distinct_evidence = np.bincount(
            text_idx[first_idx], evidence[first_idx], len(texts)
        )
        total_evidence = np.bincount(text_idx, evidence, len(texts))
        columns = (
            distinct_evidence,
            total_evidence,
            50 * total_evidence / (words.counts + 20),
        )
        return np.column_stack([np.ones(len(texts)), *map(np.log1p, columns)])


@dataclass(frozen=True)
class ToxicityModel:
    restorer: Deobfuscator
    ngrams: NgramWeights
    coefficients: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each text as a whole is toxic. Requires no shuffle.

        Null and empty texts score the same as any text without evidence. Rows are scored
        independently, including duplicates, and other columns are ignored. Each text is processed
        by a single task and takes about 30 times its size in memory.
        """

        def score_toxicity(texts: pa.Array) -> pa.Array:
            features = self.ngrams.features(self.restorer.restore(texts))
            return pa.array(logistic((features * self.coefficients).sum(axis=1)))

        return chunked_text_udf(score_toxicity, "double")(F.make_valid_utf8(text))


def fit_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit the deobfuscator on all documents, and the classifier on those labelled `toxic` 0 or 1.

    At most `max_examples` labelled documents are sampled, by a hash of their ids. Other label
    values, null labels and null ids are ignored, and a document with both labels counts as toxic.
    If either class has no examples, every text gets the same score below 0.5.
    """
    docs_df = docs_df.select("doc_id", "text")
    deobfuscator = fit_deobfuscator(docs_df)
    valid_labels_df = (
        labels_df.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(toxic) = 1 AS toxic"))
    )
    valid_labels_df = valid_labels_df.join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    sample_df = keep(
        valid_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    ).rows
    labelled_df = docs_df.join(F.broadcast(sample_df), "doc_id")
    class_sizes = {"toxic": "count_if(toxic)", "clean": "count_if(NOT toxic)"}
    examples = keep(_deduplicate_examples(labelled_df, deobfuscator), **class_sizes)
    ngrams = _fit_ngram_weights(
        examples.rows, _significant_ngram_log_ratios(examples.rows, **examples.measures)
    )

    def extract_features(batches: Batches) -> Iterator[tuple]:
        for chunk in iter_chunks(batches, "text"):
            yield chunk["toxic"], ngrams.features(chunk["text"]).tolist()

    features_df = map_partitions(
        examples.rows, extract_features, "toxic boolean, x array<double>"
    )
    rows = sorted(features_df.collect())
    examples.folder.remove()
    # Add an empty text as a clean example so that the training set is never empty.
    features = np.vstack([ngrams.features(pa.array([""])), *(row.x for row in rows)])
    is_toxic = np.array(
        [False, *(row.toxic and examples.measures["clean"] > 0 for row in rows)]
    )
    return ToxicityModel(
        deobfuscator, ngrams, fit_dense(features, is_toxic, TEXT_RIDGE)
    )


def _deduplicate_examples(
    labelled_df: DataFrame, deobfuscator: Deobfuscator
) -> DataFrame:
    """Deobfuscate the examples and drop near-duplicates within each class; they add no evidence."""

    def deobfuscate_examples(batches: Batches) -> Iterator[tuple]:
        for chunk in iter_chunks(batches, "text"):
            texts = deobfuscator.restore(chunk["text"])
            hashes, counts = shingle_sets(texts, width=5)
            hash_sets = np.split(
                hashes.view(np.int64), lengths_to_offsets(counts)[1:-1]
            )
            yield chunk["toxic"], [
                int(s.min(initial=2**63 - 1)) for s in hash_sets
            ], texts

    texts_df = labelled_df.select("toxic", F.make_valid_utf8("text").alias("text"))
    hashed_df = map_partitions(
        texts_df, deobfuscate_examples, "toxic boolean, family long, text string"
    )
    return (
        hashed_df.groupBy("toxic", "family")
        .agg(F.min("text").alias("text"))
        .drop("family")
    )


def _significant_ngram_log_ratios(
    examples_df: DataFrame, toxic: int, clean: int
) -> np.ndarray:
    """Return each bucket's log-ratio, or 0 unless toxic texts are significantly overrepresented."""
    log_ratios = np.zeros(BUCKETS, np.float32)
    if not toxic or not clean:
        return log_ratios

    def count_ngrams(batches: Batches) -> Iterator[tuple]:
        toxic_counts, total_counts = np.zeros((2, BUCKETS), np.int64)
        for chunk in iter_chunks(batches, "text", _TRAINING_CHUNK_BYTES):
            text_idx, hashes = hashes_by_text(chunk["text"])
            np.add.at(total_counts, hashes % BUCKETS, 1)
            np.add.at(
                toxic_counts, hashes[np.asarray(chunk["toxic"])[text_idx]] % BUCKETS, 1
            )
        buckets = np.flatnonzero(total_counts)
        yield buckets, toxic_counts[buckets], total_counts[buckets]

    counts_df = map_partitions(examples_df, count_ngrams, "bucket int, t int, n int")
    counts_df = counts_df.groupBy("bucket").agg(
        F.sum("t").alias("t"), F.sum("n").alias("n")
    )
    base_rate = f"{toxic / (toxic + clean):e}"
    candidates = keep(counts_df.filter(f"t > {base_rate} * n"), n="count(*)")
    gain = f"t * ln(t / n / {base_rate}) + nvl((n - t) * ln((n - t) / n / (1 - {base_rate})), 0)"
    ratio_expr = f"ln(t / {toxic}) - ln((n - t + 0.5D) / {clean + 1}) AS ratio"
    significant_df = candidates.rows.filter(
        f"{gain} > {math.log(candidates.measures['n'] + 1)}"
    )
    # Safe to collect: there is at most one row per bucket.
    selected = (
        significant_df.selectExpr("bucket", ratio_expr)
        .filter(f"ratio > {MIN_LOG_RATIO}")
        .toArrow()
    )
    candidates.folder.remove()
    log_ratios[selected["bucket"].to_numpy()] = selected["ratio"].to_numpy()
    return log_ratios


def _fit_ngram_weights(examples_df: DataFrame, log_ratios: np.ndarray) -> NgramWeights:
    """Fit a coefficient per n-gram log-ratio (Wang and Manning, "Baselines and bigrams", 2012)."""
    if not len(buckets := np.flatnonzero(log_ratios)):
        return NgramWeights(buckets, np.empty(0))

    def extract_ngrams(batches: Batches) -> Iterator[tuple]:
        for chunk in iter_chunks(batches, "text", _TRAINING_CHUNK_BYTES):
            text_idx, hashes = hashes_by_text(chunk["text"])
            mask = np.isin(hashes % BUCKETS, buckets, kind="table")
            ngrams = np.split(
                hashes[mask], np.searchsorted(text_idx[mask], range(1, len(chunk)))
            )
            yield chunk["toxic"], split_alphabetic_words(chunk["text"]).counts, ngrams

    ngrams_df = map_partitions(
        examples_df, extract_ngrams, "toxic boolean, words long, own array<long>"
    )
    sorted_table = keep(ngrams_df).rows.sort(ngrams_df.columns).toArrow()
    toxic, word_counts, ngrams = (
        column.combine_chunks() for column in sorted_table.columns
    )
    hashes, col_idx = np.unique(ngrams.flatten(), return_inverse=True)
    scales = log_ratios[hashes % BUCKETS]
    num_ngrams = len(hashes)
    row_idx = np.arange(len(ngrams))
    # Two extra features, whose weights may be negative, absorb the base rate and the length effect.
    coo_blocks = [
        (parent_indices(ngrams.value_lengths().to_numpy()), col_idx, scales[col_idx]),
        np.broadcast_arrays(row_idx, num_ngrams, 5.0),
        np.broadcast_arrays(
            row_idx, num_ngrams + 1, np.log((word_counts.to_numpy() + 50) / 200)
        ),
    ]
    entries = tuple(map(np.concatenate, zip(*coo_blocks)))
    lower_bounds = np.repeat([0, -np.inf], [num_ngrams, 2])
    weights = (
        scales
        * fit_sparse(entries, np.asarray(toxic), lower_bounds, NGRAM_RIDGE)[:num_ngrams]
    )
    return NgramWeights(hashes[weights > 0], weights[weights > 0])
