"""Ranked lexical search of whole corpora, by sequential reads of impact-sorted postings.

Documents are indexed where they lie: a task turns a run of its documents into postings, each
term's sorted by what they add to a score. Queries read their terms' postings from the top in
growing steps. After each step a document's score lies between what was read and that plus the
next value of every term not yet met in it. Documents whose upper bound falls below the k-th
best lower bound are dropped, and reading ends once the scores of all others are exact. Only
the best documents of each task are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.shared import settled
from gridcast.llm.words import ALPHANUMERIC, slices, split_words

#: Text of the queries that are searched together, in characters; more queries take more passes.
BLOCK_CHARS = 20_000_000
#: Postings and documents that a task indexes at once.
SHARD_POSTINGS, SHARD_DOCS = 2_000_000, 100_000
#: Postings read of each term at first; every further step reads eight times as many.
FIRST_READ = 64


@dataclass
class Queries:
    """Queries as sets of numbered terms."""

    ids: list
    terms: list[np.ndarray]
    vocabulary: np.ndarray

    @classmethod
    def of(cls, rows: list) -> Queries:
        """From rows of id and text; rows that share an id are one query."""
        words = split_words(pa.array([r.text for r in rows], pa.string()), ALPHANUMERIC, lower=True)
        vocabulary, numbers = np.unique(words.hashes(), return_inverse=True)
        terms: dict = {}
        for r, a, z in zip(rows, words.first, words.first[1:]):
            terms.setdefault(r.id, []).append(numbers[a:z])
        return cls(list(terms), [np.unique(np.concatenate(t)) for t in terms.values()], vocabulary)

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Term, text and count of each query term in each text, and the texts' numbers of words."""
        words = split_words(texts, ALPHANUMERIC, lower=True)
        hashes, n = words.hashes(), len(self.vocabulary)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), n - 1) if n else np.zeros(len(hashes), int)
        known = np.flatnonzero(self.vocabulary[at] == hashes) if n else np.zeros(0, int)
        text = np.repeat(np.arange(len(words.counts)), words.counts)[known]
        pairs, counts = np.unique(text * max(n, 1) + at[known], return_counts=True)
        return pairs % max(n, 1), pairs // max(n, 1), counts, words.counts


@dataclass
class Corpus:
    """What scores need to know of all documents."""

    documents: int  # with at least one term
    length: int  # terms of all of them
    weights: np.ndarray  # of each query term

    def impacts(self, term: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a document of ``length`` terms that holds it ``count`` times."""
        norm = 50 + 50 * length * self.documents // max(self.length, 1)
        return self.weights[term] * (1_000_000_000 * count // (1000 * count + 20 * norm))


class Shard:
    """Impact-sorted postings of a run of documents."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, docs: int, terms: int):
        order = np.lexsort((-impact, term))
        self.docs, self.doc, self.impact = docs, doc[order], impact[order].astype(np.float64)
        self.first = np.searchsorted(term[order], np.arange(terms + 1))

    def best(self, terms: np.ndarray, k: int, floor: float = 0, step: int = FIRST_READ) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best of the corpus, with their exact scores.

        ``floor`` is a score that ``k`` documents elsewhere reach. Equal scores are all kept.
        Sums of impacts stay far below 2**53, so doubles hold them exactly.
        """
        begin, end = self.first[terms], self.first[terms + 1]
        begin, end = begin[begin < end], end[begin < end]
        lower, alive = np.zeros(self.docs), np.ones(self.docs, bool)
        read: list[tuple[np.ndarray, np.ndarray]] = []
        at = begin
        while (at < end).any():
            to = np.minimum(at + step, end)
            n = to - at
            posting = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(at, n)
            term = np.repeat(np.arange(len(n)), n)
            kept = alive[self.doc[posting]]
            posting, term = posting[kept], term[kept]
            doc = self.doc[posting]
            lower += np.bincount(doc, self.impact[posting], self.docs)
            read.append((doc, term))
            at, step = to, step * 8
            following = np.where(at < end, self.impact[np.minimum(at, len(self.impact) - 1)], 0.0)
            met = sum(np.bincount(d, following[t], self.docs) for d, t in read)
            upper = lower + (following.sum() - met)
            if self.docs > k:
                floor = max(floor, float(np.partition(lower, self.docs - k)[self.docs - k]))
            alive &= (upper >= floor) & (upper > 0)
            if (upper[alive] == lower[alive]).all():
                break
        found = np.flatnonzero(alive & (lower > 0))
        return found, lower[found].astype(np.int64)


def _corpus(texts: DataFrame, queries) -> Corpus:
    """Document frequencies of the query terms and the corpus totals, from one pass over all texts."""
    n = len(queries.value.vocabulary)

    def count(batches):
        holding, totals = np.zeros(n, np.int64), np.zeros(2, np.int64)
        for b in slices(batches, "text"):
            term, _, _, lengths = queries.value.occurrences(b.column("text"))
            holding += np.bincount(term, minlength=n)
            totals += (np.count_nonzero(lengths), lengths.sum())
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.append([-2, -1], at)), pa.array(np.append(totals, holding[at]))], ["term", "n"])

    counts = {r.term: r.n for r in texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents = counts.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(n)]
    return Corpus(documents, counts.get(-1, 0), np.array(weights, np.int64))


def _best(rows: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows of each query, in two steps, so that no task sorts a query's rows of all tasks."""
    order = [F.desc("score"), F.asc("id")]
    few = Window.partitionBy("query", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy(*order)
    some = rows.withColumn("rank", F.row_number().over(few)).filter(F.col("rank") <= k)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= k)


def _searched(texts: DataFrame, queries: Queries, k: int) -> DataFrame:
    spark = texts.sparkSession
    sent = spark.sparkContext.broadcast(queries)
    corpus = spark.sparkContext.broadcast(_corpus(texts, sent))

    def search(batches):
        q, floors = sent.value, np.zeros((len(sent.value.ids), k))

        def results(parts, ids):
            term, doc, impact = (np.concatenate([p[i] for p in parts]) for i in range(3))
            ids = pa.chunked_array(ids).combine_chunks()
            shard = Shard(term, doc, impact, len(ids), len(q.vocabulary))
            for i, terms in enumerate(q.terms):
                found, scores = shard.best(terms, k, floors[i].min())
                rows = pa.table({"id": ids.take(pa.array(found)), "score": pa.array(scores)})
                rows = rows.take(pc.sort_indices(rows, sort_keys=[("score", "descending"), ("id", "ascending")], null_placement="at_start")[:k])
                if rows.num_rows:
                    floors[i] = np.sort(np.append(floors[i], rows["score"].to_numpy()))[-k:]
                    query = pa.array(np.full(rows.num_rows, i, np.int32))
                    yield pa.RecordBatch.from_arrays([query, *(c.combine_chunks() for c in rows.columns)], ["query", "id", "score"])

        parts, ids, n_docs, n_postings = [], [], 0, 0
        for b in slices(batches, "text"):
            term, doc, count, lengths = q.occurrences(b.column("text"))
            parts.append((term, doc + n_docs, corpus.value.impacts(term, count, lengths[doc])))
            ids.append(b.column("id"))
            n_docs, n_postings = n_docs + b.num_rows, n_postings + len(term)
            if n_docs >= SHARD_DOCS or n_postings >= SHARD_POSTINGS:
                yield from results(parts, ids)
                parts, ids, n_docs, n_postings = [], [], 0, 0
        if parts:
            yield from results(parts, ids)

    found = texts.mapInArrow(search, f"query int, id {texts.schema['id'].dataType.simpleString()}, score long")
    return _best(found, k)


def ranked_documents(
    docs: DataFrame, queries: DataFrame, *, k: int = 50, id_column: str = "doc_id", text_column: str = "text",
    query_id: str = "item_id", query_text: str = "text", block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """The ``k`` best documents of each query: its id, ``rank`` from 1, the document's id and its ``score``.

    Terms are lower-cased runs of letters, digits and non-ASCII characters; a query's terms
    count once. A term weighs ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, N being the
    documents with terms and df those that hold it. A document of n terms that holds it tf times
    gains the weight times ``1e9 * tf div (1000 * tf + 20 * m)``, where m is 50 plus 50 times n
    over the mean length. Documents that score 0 are not found; equal scores rank by id, nulls
    first. Repeated documents rank each; queries that share an id are one.

    Queries pass through the driver in blocks of about ``block_chars``, one at a time.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text"))
    blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    kind, found = asked.schema["id"].dataType.simpleString(), []
    for block in range(blocks):
        part = Queries.of(asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).distinct().collect())
        names = asked.sparkSession.createDataFrame(list(enumerate(part.ids)), f"query int, name {kind}")
        rows = _searched(texts, part, k).join(F.broadcast(names), "query")
        rows = rows.select(F.col("name").alias(query_id), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_column), "score")
        found.append(settled(rows) if blocks > 1 else rows)
    out = found[0]
    for rows in found[1:]:
        out = out.unionByName(rows)
    return out
