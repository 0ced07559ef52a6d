"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Documents carry labels, words do not. A word or word beginning that documents labelled
toxic hold far more often than others is evidence; its tokens in toxic documents are the
labelled toxic tokens that the chain learns from. The chain's marginals then give each
document its offending words and, through a logistic curve, its score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.chain import LabelChain, fit_chain
from gridcast.llm.shared import settled
from gridcast.llm.words import ALPHANUMERIC, Words, mixed, sequence_hashes, sequence_starts, slices, split_words

#: Documents that a model is fitted on at most, about; they are chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Words and word beginnings that a model holds at most.
LEXICON_SIZE = 100_000
#: Lengths in bytes of the word beginnings.
BEGINNINGS = (4, 5, 6)
#: Lower bounds of the log-odds that make up the codes from 1 up.
LEVELS = np.array([1.0, 2.0, 3.0, 4.0, 5.0, 6.0])
REACH = 8


def token_features(words: Words) -> np.ndarray:
    """Hashes of each word and of its beginnings, one column each."""
    columns = [words.hashes()]
    for k in BEGINNINGS:
        cut = Words(words.data, words.offsets, words.starts, np.minimum(words.starts + k, words.ends), words.first)
        longer = words.ends - words.starts > k
        columns.append(np.where(longer, mixed(cut.hashes() + np.uint64(k)), columns[0]))
    return np.stack(columns, axis=1)


def _alike(words: Words) -> np.ndarray:
    """A key that near copies mostly share: the smallest hash of five words in a row."""
    hashes, (at, text) = words.hashes(), sequence_starts(words.first, 5)
    key = np.full(len(words.counts), 2**63 - 1, np.int64)
    if len(at):
        np.minimum.at(key, text, (sequence_hashes(hashes, 5)[at] >> np.uint64(1)).astype(np.int64))
    for i in np.flatnonzero((words.counts > 0) & (words.counts < 5)):
        key[i] = int(sequence_hashes(hashes[words.first[i] : words.first[i + 1]], int(words.counts[i]))[0] >> np.uint64(1))
    return key


@dataclass
class ToxicityModel:
    """Bounded in size whatever it was fitted on."""

    features: np.ndarray
    codes: np.ndarray
    chain: LabelChain | None = None
    curve: np.ndarray | None = None

    def token_codes(self, words: Words) -> np.ndarray:
        """The strongest evidence among a word and its beginnings."""
        if not len(self.features) or not len(words.starts):
            return np.zeros(len(words.starts), np.int64)
        found = token_features(words)
        at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        return np.where(self.features[at] == found, self.codes[at], 0).max(axis=1)

    def tag(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words with evidence, their marginals, and where each text's begin."""
        codes = self.token_codes(words)
        at = np.flatnonzero(codes)
        first = np.searchsorted(at, words.first)
        text = np.repeat(np.arange(len(words.counts)), np.diff(first))
        return at, self.chain.marginals(codes[at], at - words.first[text], first, words.counts), first

    def signals(self, words: Words) -> np.ndarray:
        """Per text the highest marginal, and their sum as such and against the text's length."""
        at, on, first = self.tag(words)
        total = np.diff(np.concatenate([[0.0], np.cumsum(on)])[first])
        highest = np.zeros(len(words.counts))
        np.maximum.at(highest, np.repeat(np.arange(len(highest)), np.diff(first)), on)
        return np.stack([np.ones(len(total)), highest, np.log1p(np.maximum(total, 0)), np.log1p(1000 * np.maximum(total, 0) / (words.counts + 50))], axis=1)

    def scores(self, words: Words) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.signals(words) @ self.curve, -30, 30)))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w, ridge = np.zeros(x.shape[1]), 1e-2 * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (y - p) - ridge @ w)
    return w


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
    training_documents: int = TRAINING_DOCUMENTS, lexicon_size: int = LEXICON_SIZE,
) -> ToxicityModel:
    """Fit on about ``training_documents`` labelled documents, near copies counted once.

    Rows without a label or text teach nothing. With no labelled toxic text the model
    scores every document near 0.
    """
    marks = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).filter("id is not null and toxic is not null")
    share = min(1.0, training_documents / max(marks.count(), 1))
    marks = marks.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)  # bounded, so it may be broadcast
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(marks), "id").select("text", "toxic")

    def keyed(batches):
        for b in slices(batches, "text"):
            key = _alike(split_words(b.column("text"), ALPHANUMERIC, lower=True))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(key)], ["text", "toxic", "alike"])

    sample = settled(texts.mapInArrow(keyed, "text string, toxic int, alike long").dropDuplicates(["alike", "toxic"]))

    def features(batches):
        for b in slices(batches, "text"):
            words = split_words(b.column("text"), ALPHANUMERIC, lower=True)
            text = np.repeat(np.arange(b.num_rows), words.counts)
            found = token_features(words)
            found, text = found.ravel(), np.repeat(text, found.shape[1])
            order = np.lexsort((text, found))
            found, text = found[order], text[order]
            once = np.ones(len(found), bool)
            once[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
            toxic = np.asarray(b.column("toxic"))[text[once]]
            names, at = np.unique(found[once], return_inverse=True)
            counts = [np.bincount(at, toxic == k, len(names)).astype(np.int64) for k in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), *map(pa.array, counts)], ["feature", "bad", "good"])

    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    odds = F.log(bad / (n.get(1, 0) + 1)) - F.log(good / (n.get(0, 0) + 1)) - 1.64 * F.sqrt(1 / bad + 1 / good)
    lexicon = (
        sample.mapInArrow(features, "feature long, bad long, good long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .select("feature", odds.alias("odds")).filter(F.col("odds") >= float(LEVELS[0])).orderBy(F.desc("odds"), "feature").limit(lexicon_size).toPandas()
    )
    names = lexicon["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(names)
    model = ToxicityModel(names[order], np.searchsorted(LEVELS, lexicon["odds"].to_numpy(float)[order], side="right"))

    def windows(batches):
        for b in slices(batches, "text"):
            words = split_words(b.column("text"), ALPHANUMERIC, lower=True)
            codes = model.token_codes(words)
            at = np.flatnonzero(codes)
            text = np.searchsorted(words.first, at, side="right") - 1
            around = at[:, None] + np.arange(-REACH, REACH + 1)
            inside = (around >= words.first[text][:, None]) & (around < words.first[text + 1][:, None])
            rows = np.where(inside, codes[np.clip(around, 0, max(len(codes) - 1, 0))], 0).astype(np.uint8)
            toxic = np.asarray(b.column("toxic"))[text]
            rows, counts = np.unique(np.concatenate([rows, toxic[:, None].astype(np.uint8)], axis=1), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), pa.array(counts)], ["window", "n"])

    found = sample.mapInArrow(windows, "window binary, n long").groupBy("window").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "window").limit(training_documents).toPandas()
    rows = np.frombuffer(b"".join(map(bytes, found["window"])), np.uint8).reshape(-1, 2 * REACH + 2).astype(np.int64)
    rows = np.repeat(rows, np.minimum(found["n"].to_numpy(int), 50), axis=0)
    codes = rows[:, :-1]
    model.chain = fit_chain(codes, (codes > 0) & (rows[:, -1:] == 1), len(LEVELS) + 1)

    def signals(batches):
        for b in slices(batches, "text"):
            x = model.signals(split_words(b.column("text"), ALPHANUMERIC, lower=True))
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), b.column("toxic")], ["x", "toxic"])

    seen = sample.mapInArrow(signals, "x array<double>, toxic int").toPandas()
    x = np.array([*seen["x"]], float).reshape(-1, 4)
    model.curve = _fit_curve(x, seen["toxic"].to_numpy(float)) if n.get(1) else np.array([-30.0, 0, 0, 0])
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, ``score`` from 0 to 1 and ``offending``, its words tagged toxic with their byte offsets.

    Null and empty texts get the score of a text without any evidence.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # bounded by LEXICON_SIZE
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def score(batches):
        m = shipped.value
        for b in slices(batches, "text"):
            words = split_words(b.column("text"), ALPHANUMERIC, lower=True)
            at, on, first = m.tag(words)
            base = np.repeat(words.offsets[:-1], np.diff(first))
            spans = [{"start": int(s), "end": int(e)} if p >= 0.5 else None for s, e, p in zip(words.starts[at] - base, words.ends[at] - base, on)]
            offending = [[x for x in spans[a:z] if x] for a, z in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(m.scores(words)), pa.array(offending, pa.list_(span))], ["id", "score", "offending"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(score, f"id {id_type}, score double, offending array<struct<start: long, end: long>>").withColumnRenamed("id", id_column)


def without_toxic(docs: DataFrame, model: ToxicityModel, *, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with their columns as they are."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    fields = [T.StructField(f"c{i}", f.dataType, True) for i, f in enumerate(docs.schema.fields)]
    at = docs.columns.index(text_column)

    def keep(batches):
        for b in slices(batches, f"c{at}"):
            scores = shipped.value.scores(split_words(b.column(at), ALPHANUMERIC, lower=True))
            yield b.filter(pa.array(scores < threshold))

    return docs.toDF(*(f.name for f in fields)).mapInArrow(keep, T.StructType(fields)).toDF(*docs.columns)
