"""Nearest neighbours by a block matrix join of quantised vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors of one block of the candidates and of the queries. A pair of blocks is one tile.
CANDIDATE_BLOCK, QUERY_BLOCK = 16_384, 65_536
#: Queries multiplied at once within a tile; bounds its memory.
STRIPE = 256


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row as int8 codes and a scale, with the length of what rounding lost."""
    scale = np.abs(x).max(axis=1) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(x - codes * scale[:, None], axis=1)


def tile_neighbours(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Yield per query its id, the nearest ``k`` of the tile and their exact inner products.

    The product of int8 codes misses the true one by at most the lost lengths times the
    vectors' lengths. Only pairs whose upper bound reaches the k-th best lower bound are
    computed again, in double precision.
    """
    codes, scale, lost = quantised(vectors)
    query_codes, query_scale, query_lost = quantised(queries)
    length, query_length = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    whole = codes.T.astype(np.float32)  # sums of int8 products are exact in float32 up to 1,040 dimensions
    for at in range(0, len(queries), STRIPE):
        rows = slice(at, at + STRIPE)
        near = (query_codes[rows].astype(np.float32) @ whole) * query_scale[rows, None] * scale
        slack = query_lost[rows, None] * length + (query_length[rows] + query_lost[rows])[:, None] * lost
        slack += 1e-6 * query_length[rows, None] * length + 1e-300
        own = query_ids[rows, None] == ids
        low = np.where(own, -np.inf, near - slack)
        bar = np.partition(low, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) > k else np.full(len(low), -np.inf)
        for i, found in enumerate((near + slack >= bar[:, None]) & ~own):
            found = np.flatnonzero(found)
            exact = (vectors[found] * queries[at + i]).sum(axis=1)
            best = np.lexsort((ids[found], -exact))[:k]
            yield query_ids[at + i], ids[found[best]], exact[best]


def nearest(vectors: DataFrame, queries: DataFrame, *, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
            candidate_block: int = CANDIDATE_BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, all of them if fewer.

    Returns ``query_id``, ``rank`` from 1, the candidate's id and ``score``; ties go to smaller
    ids. A candidate with the query's own id is left out. Vectors that are null, zero or hold
    null or non-finite components take no part, nor do null ids; only vectors of one length
    are compared. Every block of queries meets every block of candidates in its own task, so
    tiles stay of one size as the tables grow; the best of each tile are merged per query.
    """
    value = F.col("v")
    usable = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    valid = lambda df: df.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v")).filter("id is not null").filter(usable)
    candidates, asked = valid(vectors), valid(queries)
    n = max(1, -(-candidates.count() // candidate_block))
    m = max(1, -(-asked.count() // query_block))
    dealt = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    key = ["size", "block", "query_block"]
    left = candidates.withColumn("size", F.size("v")).withColumn("block", dealt(n)).withColumn("query_block", every(m))
    right = asked.withColumn("size", F.size("v")).withColumn("query_block", dealt(m)).withColumn("block", every(n))

    def matrix(table: pa.Table) -> np.ndarray:
        return table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if candidates.num_rows and queries.num_rows:
            found = list(tile_neighbours(candidates["id"].to_numpy(), matrix(candidates), queries["id"].to_numpy(), matrix(queries), k))
        columns = [np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64) if found else np.zeros(0, np.int64)]
        columns += [np.concatenate([x[j] for x in found]) if found else np.zeros(0, t) for j, t in ((1, np.int64), (2, np.float64))]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    tiles = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, "query_id long, id long, score double")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "id"))), 1, k)
    return (
        tiles.groupBy("query_id").agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("at", "hit"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(id_column), (-F.col("hit.far")).alias("score"))
    )
