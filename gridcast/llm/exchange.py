"""Exchange of hashed word sequences between groups of texts and buckets of hashes.

A corpus holds about as many word sequences as words, and a shuffled row for each would
weigh several times the text. Here texts are dealt into groups of bounded size. A group
sends each bucket of hashes one message with its distinct sequences, so one that is very
common counts once per group, and the bucket replies with one message to each group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text of one group and of one bucket of hashes, about, in bytes.
GROUP_BYTES, BUCKET_BYTES = 2 << 20, 4 << 20
MESSAGE = "bucket int, group int, hashes binary, notes binary"
REPLY = "group int, bucket int, reply binary"


def text_groups(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, int]:
    """Rows ``group``, ``id``, ``text`` with the group's rows together, and the number of buckets to use."""
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    group = F.pmod(F.xxhash64("id", "text"), F.lit(size // GROUP_BYTES + 1)).cast("int")
    return texts.select(group.alias("group"), "id", "text").repartition("group"), size // BUCKET_BYTES + 1


def packed(values: np.ndarray) -> bytes:
    """Values compressed byte by byte, lowest bytes first, which suits sorted values; nothing for none."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return zstandard.compress(planes.tobytes(), 1) if len(values) else b""


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data) if data else b"", np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def messages(group: int, hashes: np.ndarray, notes: np.ndarray, buckets: int) -> pa.Table:
    """One message per bucket from sorted distinct hashes; buckets are ranges of hashes."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1)) if len(bucket) else np.zeros(0, int)
    spans = list(zip(cuts, [*cuts[1:], len(bucket)]))
    return pa.table({
        "bucket": pa.array(bucket[cuts]), "group": pa.array(np.full(len(cuts), group, np.int32)),
        "hashes": pa.array([packed(hashes[a:z]) for a, z in spans], pa.binary()),
        "notes": pa.array([packed(notes[a:z]) for a, z in spans], pa.binary()),
    })


def replies(sent: DataFrame, kind: type, answer: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], *, only_hashes: bool = False) -> DataFrame:
    """What each bucket answers to each message.

    ``answer`` gets the bucket's hashes, their notes of type ``kind`` and their groups, and
    returns a value per hash. With ``only_hashes`` the reply names the hashes whose value is true.
    """
    def reply(table: pa.Table) -> pa.Table:
        hashes = [unpacked(x, np.uint64) for x in table["hashes"].to_pylist()]
        ends = np.cumsum([len(x) for x in hashes])
        every = np.concatenate(hashes)
        notes = np.concatenate([unpacked(x, kind) for x in table["notes"].to_pylist()])
        values = np.split(answer(every, notes, np.repeat(table["group"].to_numpy(), np.diff(ends, prepend=0))), ends[:-1])
        parts = [packed(h[v] if only_hashes else v) for h, v in zip(hashes, values)]
        out = pa.table({"group": table["group"], "bucket": table["bucket"], "reply": pa.array(parts, pa.binary())})
        return out.filter(pa.array([len(p) > 0 for p in parts]))

    return sent.groupBy("bucket").applyInArrow(reply, REPLY)


def gathered(table: pa.Table, kind: type) -> np.ndarray:
    """The replies to one group, in the order in which its hashes were sent."""
    parts: Iterator[bytes] = (r["reply"] for r in sorted(table.select(["bucket", "reply"]).to_pylist(), key=lambda r: r["bucket"]))
    return np.concatenate([np.zeros(0, kind), *(unpacked(p, kind) for p in parts)])
