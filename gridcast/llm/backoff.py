"""Stupid-backoff language-model scores of documents.

The n-grams of all texts are counted by hash: each group of documents sends its counts to
the buckets of a count table, gets the corpus's counts of just these n-grams back, and
scores its documents with them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.exchange import MESSAGE, gathered, messages, replies, text_groups
from gridcast.llm.words import ALPHANUMERIC, Words, mixed, sequence_hashes, sequence_starts, split_words

ORDER = 3
BACKOFF = 0.4


def _ngrams(words: Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every n-gram up to ``order``, shortest first; the empty one stands before each word.

    Hashes have 48 bits: among 10**12 different n-grams about one in 300 shares its count with another.
    """
    hashes = words.hashes()
    found = [np.zeros(len(hashes), np.uint64)]
    texts = [np.repeat(np.arange(len(words.counts)), words.counts)]
    for n in range(1, order + 1):
        at, text = sequence_starts(words.first, n)
        found.append(mixed(sequence_hashes(hashes, n)[at] + np.uint64(n)))
        texts.append(text)
    return np.concatenate(found) & np.uint64(2**64 - 2**16), np.concatenate(texts)


def _summed(hashes: np.ndarray, counts: np.ndarray, _: np.ndarray) -> np.ndarray:
    _, at = np.unique(hashes, return_inverse=True)
    total = np.zeros(len(hashes), np.int64)
    np.add.at(total, at, counts)
    return total[at]


def backoff_scores(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """Per document: id, ``n_words``, ``log_score`` (sum of natural logarithms) and ``perplexity``.

    A word's score is the count of the longest n-gram ending in it that the other documents
    hold, over the count of that n-gram without its last word, times ``backoff`` for every word
    the n-gram is shorter than ``order`` or the words before allow. A word that no other
    document holds counts as seen once, one step further back. A document's own counts never
    support it; those of its copies do. Without words the sum is 0 and the perplexity null.
    """
    texts, buckets = text_groups(docs, id_column, text_column)
    grouped = texts.groupBy("group")

    def count(table: pa.Table) -> pa.Table:
        words = split_words(table["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        return messages(table["group"][0].as_py(), *np.unique(_ngrams(words, order)[0], return_counts=True), buckets)

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        words = split_words(texts["text"].combine_chunks(), ALPHANUMERIC, lower=True) if texts.num_rows else None
        if words is None:
            return pa.table({"id": texts["id"], "n_words": pa.array([], pa.int64()), "log_score": pa.array([], pa.float64())})
        hashes, text = _ngrams(words, order)
        _, own, own_counts = np.unique(mixed(hashes ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))), return_inverse=True, return_counts=True)
        others = gathered(counts, np.int64)[np.unique(hashes, return_inverse=True)[1]] - own_counts[own]
        n = len(words.starts)
        starts = [np.arange(n), *(sequence_starts(words.first, k)[0] for k in range(1, order + 1))]
        by_length = np.split(others, np.cumsum([len(s) for s in starts])[:-1])
        available = np.minimum(np.arange(n) - words.first[:-1][text[:n]], order - 1)
        value = -np.log(np.maximum(by_length[0], 1)) + np.log(backoff) * (available + 1)
        for k in range(1, order + 1):
            context = np.zeros(n, np.int64)
            context[starts[k - 1]] = by_length[k - 1]
            last, seen = starts[k] + k - 1, by_length[k] > 0
            last, before = last[seen], context[starts[k][seen]]
            value[last] = np.log(by_length[k][seen] / before) + np.log(backoff) * (available[last] + 1 - k)
        sums = np.bincount(text[:n], value, len(words.counts))
        return pa.table({"id": texts["id"], "n_words": pa.array(words.counts.astype(np.int64)), "log_score": pa.array(sums)})

    totals = replies(grouped.applyInArrow(count, MESSAGE), np.int64, _summed)
    scores = grouped.cogroup(totals.groupBy("group")).applyInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, log_score double")
    return scores.select(
        F.col("id").alias(id_column), "n_words", "log_score",
        F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))).alias("perplexity"),
    )
