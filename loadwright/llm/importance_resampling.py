"""Sample the documents that are most similar to a target corpus.

Both corpora are modelled as bags of hashed word n-grams, a document is weighted by how much more
likely its n-grams are under the target, and the Gumbel top-k trick samples by weight without
replacement (Xie et al., "Data selection for language models via importance resampling", 2023).
Ranking scans the texts twice and never shuffles them. Logarithms are stored as fixed-point integer
thousandths, so results do not depend on summation order.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.identifiers import quoted
from loadwright.llm.chunks import Batches, iter_chunks, map_partitions
from loadwright.llm.frames import TEXT_HASH, keep, temp_column_name, with_identity
from loadwright.llm.hashed_ngrams import hashed_ngrams
from loadwright.operators.joins import balanced_join
from loadwright.operators.ordering import sort_rows

BUCKETS = 10_000
MAX_NGRAM_LENGTH = 2
FIXED_POINT_SCALE = 1_000


@dataclass(frozen=True)
class ImportanceModel:
    """The log-ratio of target probability to corpus probability for each n-gram bucket."""

    gains: np.ndarray
    longest: int

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `text_hash`, `n_words`, `n_features` and `weight`.

        The weight is the mean log-ratio of the row's n-grams, rounded down.
        """

        def compute_weights(batches: Batches) -> Iterator[tuple]:
            for chunk in iter_chunks(batches, "text"):
                ngrams = hashed_ngrams(chunk["text"], self.longest)
                log_ratios = self.gains[ngrams.checksums % len(self.gains)]
                totals = np.bincount(ngrams.texts, log_ratios, len(chunk)).astype(
                    np.int64
                )
                counts = np.bincount(ngrams.texts, minlength=len(chunk))
                weights = totals // np.maximum(counts, 1)
                yield chunk["doc_id"], chunk[
                    "text_hash"
                ], ngrams.word_counts, counts, weights

        texts = docs.selectExpr(
            "bigint(doc_id) doc_id", TEXT_HASH, "make_valid_utf8(text) text"
        )
        schema = (
            "doc_id long, text_hash long, n_words long, n_features long, weight long"
        )
        return map_partitions(texts, compute_weights, schema)


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    buckets: int = BUCKETS,
    max_n: int = MAX_NGRAM_LENGTH,
) -> ImportanceModel:
    """Fit the model from the n-gram counts of `text` in both corpora, with add-one smoothing."""
    corpus_freq, target_freq = (
        _count_buckets(df, buckets, max_n) + 1.0 for df in (docs, target)
    )
    ratios = target_freq * corpus_freq.sum() / (corpus_freq * target_freq.sum())
    return ImportanceModel(
        np.floor([FIXED_POINT_SCALE * math.log(ratio) for ratio in ratios]), max_n
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Return `doc_id`, `n_features`, `weight`, `score`, `rank` and `n_words` for each input row.

    The score is the weight plus noise derived from `seed` and the id. Of the rows with at least
    `min_words` words, the top `percent` by score (rounded down) are sampled and ranked from 1;
    ties go to the smaller id. All other rows have a null rank.

    A null or empty text has no features and a weight of 0. A null id is hashed as an empty string
    and sorts last in ties. Duplicate rows are counted and ranked separately. Other columns are
    ignored, and empty input returns no rows. Each text is processed in a single task and needs
    about 25 times its size in memory.
    """
    return _rank(docs, model, percent, min_words, seed).drop("text_hash")


def sample_documents(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Return the full rows that `resample` selects, with `rank` added or replaced.

    There is exactly one row per rank, so the top ranks form a smaller sample. Rows with a null or
    duplicate id are distinguished by text; if the texts are also equal, an arbitrary row supplies
    the other columns. The texts are shuffled, and rows are deduplicated before that.
    """
    key_col = temp_column_name()
    sampled = _rank(docs, model, percent, min_words, seed).filter("rank IS NOT NULL")
    ranks = sampled.selectExpr(f"struct(doc_id, text_hash) AS {key_col}", "rank")
    unique_docs = with_identity(docs.drop("rank"), key_col).dropDuplicates([key_col])
    columns = map(quoted, unique_docs.drop(key_col).columns)
    return balanced_join(ranks, unique_docs, [key_col]).select(*columns, "rank")


def kl_divergence(
    docs: DataFrame,
    target: DataFrame,
    buckets: int = BUCKETS,
    max_n: int = MAX_NGRAM_LENGTH,
) -> float:
    """Return the Kullback-Leibler divergence KL(target || docs) over hashed n-grams, in nats.

    A useful sample has a lower divergence than its source corpus. Add-one smoothing keeps the
    result finite and gives a corpus without words a uniform distribution.
    """
    corpus_freq, target_freq = (
        _count_buckets(df, buckets, max_n) + 1.0 for df in (docs, target)
    )
    corpus_freq = corpus_freq / corpus_freq.sum()
    target_freq = target_freq / target_freq.sum()
    return float(target_freq @ np.log(target_freq / corpus_freq))


def _rank(
    docs: DataFrame, model: ImportanceModel, percent: int, min_words: int, seed: int
) -> DataFrame:
    digest = f"sha2('{seed}:' || nvl(string(doc_id), ''), 256)"
    uniform = f"(bigint(conv(left({digest}, 8), 16, 10)) + 0.5D) / {2**32}D"
    score = F.expr(f"weight + floor({-FIXED_POINT_SCALE} * ln(-ln({uniform})))")
    is_eligible = f"n_words >= {min_words}"
    scored = keep(
        model.weigh(docs).withColumn("score", score), n=f"count_if({is_eligible})"
    )

    sort_order = {"score": "desc", "doc_id": "asc", "n_features": "asc"}
    ranked = sort_rows(scored.rows.filter(is_eligible), sort_order, position="rank")
    rows = ranked.unionByName(
        scored.rows.filter(f"NOT {is_eligible}"), allowMissingColumns=True
    )
    rank = f"if(rank <= {percent * scored.measures['n'] // 100}L, rank, NULL) AS rank"
    return rows.selectExpr(
        "doc_id", "n_features", "weight", "score", rank, "n_words", "text_hash"
    )


def _count_buckets(docs: DataFrame, buckets: int, max_n: int) -> np.ndarray:
    def count_ngrams(batches: Batches) -> Iterator[tuple]:
        counts = np.zeros(buckets, np.int64)
        for chunk in iter_chunks(batches, "text"):
            checksums = hashed_ngrams(chunk["text"], max_n).checksums
            counts += np.bincount(checksums % buckets, minlength=buckets)
        yield np.flatnonzero(counts), counts[counts > 0]

    texts = docs.selectExpr("make_valid_utf8(text) AS text")
    partial_counts = map_partitions(texts, count_ngrams, "bucket int, count long")
    # The driver collects at most one row per bucket, regardless of corpus size.
    bucket_ids, totals = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    counts = np.zeros(buckets, np.int64)
    counts[bucket_ids.to_numpy()] = totals.to_numpy()
    return counts
