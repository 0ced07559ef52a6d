"""Exact token counts of documents by a finite-state transducer."""

from __future__ import annotations

import os
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.transducer import ChunkMap, TokenCounter

#: Longer documents are cut into chunks of so many characters, mapped in parallel.
CHUNK_CHARS = 65_536


@lru_cache(maxsize=1)
def _counter(vocabulary: str) -> TokenCounter:
    """One counter per worker process: what it has compiled serves the worker's later tasks."""
    return TokenCounter(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """Content of a vocabulary file; by default the 50k byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def token_counts(
    docs: DataFrame, vocabulary: str, *, id_column: str = "doc_id", text_column: str = "text",
    limit: int = 1024, chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Per document its id, ``n_bytes`` (UTF-8), ``n_tokens`` and whether these exceed ``limit``.

    One row per input row, repeated rows and null ids included. Null text counts as empty:
    no bytes, no tokens. Whole texts are counted. A document over ``chunk_chars`` is cut,
    its chunks are mapped by any tasks and only their state maps meet again.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a file of fixed size
    texts = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    ).withColumn("n_bytes", F.octet_length("text").cast("long"))
    id_type = texts.schema["id"].dataType.simpleString()

    def count(batches):
        counter = _counter(shipped.value)
        for b in batches:
            counts = [counter.count(t) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), b.column("n_bytes"), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"],
            )

    def map_chunks(batches):
        counter = _counter(shipped.value)
        for b in batches:
            maps = [counter.map_chunk(t) for t in b.column("chunk").to_pylist()]
            columns = [[m.head for m in maps], [m.count for m in maps], [m.tail for m in maps]]
            yield pa.RecordBatch.from_arrays(
                [*(b.column(c) for c in ("id", "n_bytes", "digest", "at")), pa.array(columns[0], pa.string()),
                 pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
                ["id", "n_bytes", "digest", "at", "head", "count", "tail"],
            )

    def compose(maps):
        counter = _counter(shipped.value)
        copies = int((maps["at"] == 0).sum())  # repeated rows bring every chunk so many times
        once = maps.drop_duplicates("at").sort_values("at")
        parts = [ChunkMap(h, None if n != n else int(n), t) for h, n, t in zip(once["head"], once["count"].astype(float), once["tail"])]
        row = once[["id", "n_bytes"]].head(1).assign(n_tokens=counter.total(reduce(counter.compose, parts)))
        return row.loc[row.index.repeat(copies)]

    result = f"id {id_type}, n_bytes long, n_tokens long"
    short = texts.filter(F.length("text") <= chunk_chars).mapInArrow(count, result)
    pieces = F.expr(f"transform(sequence(0, (length(text) - 1) div {chunk_chars}), i -> substring(text, int(i * {chunk_chars} + 1), {chunk_chars}))")
    long = (
        texts.filter(F.length("text") > chunk_chars)
        .select("id", "n_bytes", F.xxhash64("text").alias("digest"), F.posexplode(pieces).alias("at", "chunk"))
        .repartition("id", "at")
        .mapInArrow(map_chunks, f"id {id_type}, n_bytes long, digest long, at int, head string, count long, tail string")
        .groupBy("id", "digest").applyInPandas(compose, result)
    )
    return short.unionByName(long).select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"),
    )
