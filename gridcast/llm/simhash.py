"""SimHash fingerprints of documents and near-duplicate groups among them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import components
from gridcast.llm.gray import GrayIndex
from gridcast.llm.shared import settled

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints of one cell at most; larger groups are dealt over pairs of parts.
CELL_SIZE = 50_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits set in over half of the hashes of all word shingles; zero without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words)) - 1
    pieces = [joined[a:b] for a, b in zip(starts[: len(words) - width].tolist(), ends[width:].tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(42)), np.uint64, len(pieces))
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fingerprint`` (a signed long) of every document; null text has no words."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def compute(batches):
        for b in batches:
            found = np.array([fingerprint(t, shingle_words) for t in b.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return texts.mapInArrow(compute, f"id {texts.schema['id'].dataType.simpleString()}, fingerprint long")


def pigeonholes(rows: DataFrame, *, max_bits: int = MAX_BITS, cell_size: int = CELL_SIZE) -> DataFrame:
    """The rows, with a ``fingerprint``, once for each ``cell`` in which to search for close ones.

    Two fingerprints of ``max_bits`` differing bits or fewer agree on one of ``max_bits + 1``
    blocks of bits, so each block's value names a cell. A cell over ``cell_size`` is split into
    parts, and every pair of parts is a cell by itself.
    """
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    blocks = F.array(*(
        F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low) for low, high in zip(edges, edges[1:])
    ))
    routed = rows.select("*", F.posexplode(blocks).alias("block", "value"))
    large = routed.groupBy("block", "value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > cell_size)
    parts = F.coalesce(F.ceil(F.col("n") / cell_size), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64(*rows.columns), F.col("parts")).cast("int")
    return (
        routed.join(large, ["block", "value"], "left").withColumn("parts", parts).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(*rows.columns, F.xxhash64("block", "value", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
        .repartition("cell").sortWithinPartitions("cell")
    )


def whole_cells(batches: Iterator[pa.RecordBatch], rows: int = CELL_SIZE) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never cut a cell; the batches come sorted by ``cell``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch["cell"][-1].as_py()
        cut = int(np.argmax(batch["cell"].to_numpy() == last))
        if sum(b.num_rows for b in waiting) + cut >= rows and (cut or waiting[-1]["cell"][-1].as_py() != last):
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting, batch = [], batch.slice(cut)
        waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def close_fingerprints(distinct: DataFrame, *, max_bits: int = MAX_BITS, cell_size: int = CELL_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints of ``max_bits`` differing bits or fewer.

    Each cell is searched by an index in Gray order and returns a link per fingerprint at
    most, never all its pairs.
    """
    def search(batches):
        for rows in whole_cells(batches):
            values = rows["fingerprint"].to_numpy()
            found = values[GrayIndex(rows["cell"].to_numpy(), values.view(np.uint64)).components(max_bits)]
            linked = found != values
            yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(found[linked])], ["a", "b"])

    return pigeonholes(distinct, max_bits=max_bits, cell_size=cell_size).mapInArrow(search, "a long, b long")


def near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """Every document's ``fingerprint`` and ``component_id``, the smallest id its links reach.

    Documents link when their fingerprints differ in ``max_bits`` bits or fewer; those without
    words share the fingerprint zero. Equal fingerprints are searched once, so thousands of
    copies cost no more than one. Repeated ids give repeated rows; null ids never name a group.
    """
    prints = settled(fingerprints(docs, id_column=id_column, text_column=text_column, shingle_words=shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    groups = components(close_fingerprints(distinct.select("fingerprint"), max_bits=max_bits))
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn("group", F.coalesce("component", "fingerprint"))
    names = named.groupBy("group").agg(F.min("first").alias("component_id"))
    classes = named.join(names, "group").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def one_per_group(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                  shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents whose id names their near-duplicate group, with all columns.

    Documents without an id can't be told apart and all stay.
    """
    found = near_duplicates(docs, id_column=id_column, text_column=text_column, shingle_words=shingle_words, max_bits=max_bits)
    dropped = found.filter(F.col(id_column) != F.col("component_id")).select(F.col(id_column).alias("__dropped")).distinct()
    return docs.join(dropped, docs[id_column] == F.col("__dropped"), "left_anti")
