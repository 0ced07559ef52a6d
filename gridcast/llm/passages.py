"""Removal of passages that repeat word for word within or across documents.

Each document is cut into non-overlapping reference blocks, half as long as the shortest
repeat. Every rolling window of a block's length probes their index: a repeat always
covers a whole block of its first occurrence, wherever it starts elsewhere. Hits extend to
the windows of full length around them; those that also start earlier are repeats, and
overlapping ones join into maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.exchange import MESSAGE, gathered, messages, replies, text_groups
from gridcast.llm.words import SPACED, Words, sequence_hashes, sequence_starts, split_words

WINDOW = 20


def _in_order(table: pa.Table) -> tuple[pa.Table, Words]:
    table = table.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
    return table, split_words(table["text"].combine_chunks(), SPACED)


def _probes(words: Words, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each window of a block's length starts, its hash, and whether it is a reference block."""
    at, text = sequence_starts(words.first, block)
    # 48 bits are enough: a false hit only means that full windows are compared for nothing.
    return at, sequence_hashes(words.hashes(), block)[at] & np.uint64(2**64 - 2**16), (at - words.first[text]) % block == 0


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at, text = sequence_starts(words.first, window)
    return at, text, sequence_hashes(words.hashes(), window)[at]


def repeated_spans(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document: id, ``n_words``, ``n_removed``, ``spans`` of repeated words and the ``kept`` text.

    A word goes if a run of ``window`` words around it also starts earlier: in a document of a
    smaller id or before it in the same one. Runs are judged on the texts as given. Words are
    what white space separates; kept ones are joined by one space. Null text has no words,
    and ids are integers. Of repeated rows only the first keeps its text; a null id comes last.
    """
    if window < 2:
        raise ValueError("a window has two words at least")
    block = (window + 1) // 2
    texts, buckets = text_groups(docs, id_column, text_column)
    grouped = texts.groupBy("group")

    def index(table: pa.Table) -> pa.Table:
        _, hashes, reference = _probes(_in_order(table)[1], block)
        found, at, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        notes = (np.bincount(at, reference, len(found)) > 0) + 2 * (counts > 1)
        return messages(table["group"][0].as_py(), found, notes.astype(np.uint8), buckets)

    def hit(hashes: np.ndarray, notes: np.ndarray, _: np.ndarray) -> np.ndarray:
        """Blocks that occur as a reference and somewhere else."""
        _, at, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        return (np.bincount(at, notes & 1)[at] > 0) & ((counts + np.bincount(at, notes & 2))[at] > 1)

    def extend(texts: pa.Table, hits: pa.Table) -> pa.Table:
        if not texts.num_rows or not hits.num_rows:
            return messages(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), buckets)
        table, words = _in_order(texts)
        start, hashes, _ = _probes(words, block)
        hit = gathered(hits, np.bool_)[np.unique(hashes, return_inverse=True)[1]]
        before = np.zeros(len(words.starts) + 1, np.int64)
        before[start[hit] + 1] = 1
        before = np.cumsum(before)
        at, text, hashes = _windows(words, window)
        around = before[at + window - block + 1] > before[at]
        found, first = np.unique(hashes[around], return_index=True)
        ids = table["id"].cast(pa.int64()).fill_null(2**63 - 1).to_numpy()
        return messages(table["group"][0].as_py(), found, ids[text[around][first]], buckets)

    def later(hashes: np.ndarray, ids: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Whether the same window starts in an earlier document of another group."""
        order = np.lexsort((groups, ids, hashes))
        out = np.zeros(len(hashes), bool)
        out[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
        return out

    def remove(texts: pa.Table, elsewhere: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return result.empty_table()
        table, words = _in_order(texts)
        at, _, hashes = _windows(words, window)
        _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
        repeated = (first[same] != np.arange(len(at))) | np.isin(hashes, gathered(elsewhere, np.uint64))
        n = len(words.starts) + 1
        depth = np.bincount(at[repeated], minlength=n) - np.bincount(at[repeated] + window, minlength=n)
        gone = np.concatenate([[False], np.cumsum(depth)[:-1] > 0, [False]])
        rows = []
        for text, a, z in zip(table["text"].to_pylist(), words.first, words.first[1:]):
            inside = np.concatenate([[False], gone[a + 1 : z + 1], [False]])
            edges = np.flatnonzero(inside[1:] != inside[:-1]).tolist()
            split = text.encode().split()
            kept = [w for s, e in zip([0, *edges[1::2]], [*edges[::2], len(split)]) for w in split[s:e]]
            rows.append((len(split), len(split) - len(kept), [{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])], b" ".join(kept).decode()))
        return pa.table([table["id"], *(pa.array(c, t) for c, t in zip(zip(*rows), result.types[1:]))], schema=result)

    id_type = texts.schema["id"].dataType
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    result = pa.schema([
        ("id", pa.int32() if id_type.simpleString() == "int" else pa.int64()), ("n_words", pa.int64()),
        ("n_removed", pa.int64()), ("spans", pa.list_(span)), ("kept", pa.string()),
    ])
    hits = replies(grouped.applyInArrow(index, MESSAGE), np.uint8, hit)
    candidates = grouped.cogroup(hits.groupBy("group")).applyInArrow(extend, MESSAGE)
    elsewhere = replies(candidates, np.int64, later, only_hashes=True)
    return grouped.cogroup(elsewhere.groupBy("group")).applyInArrow(
        remove, f"id {id_type.simpleString()}, n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept string",
    ).withColumnRenamed("id", id_column)
