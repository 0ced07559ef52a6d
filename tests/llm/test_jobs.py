"""The corpus jobs and the preparation pipeline over a small folder of made-up tables with odd rows."""

import hashlib
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from gridcast.llm import chain, mixing, queries

CLASHING = "id string, row int, key string, source string, lang string, n_chars long"
INSULTS = ("vilegrub", "muckface", "dunghead")  # made-up words stand for insults


def made_up_documents():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(2000)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = prose(30)
    texts = [f"{prose(40)}.\n{prose(25)}." for _ in range(120)]
    for i in range(0, 120, 4):
        texts[i] += f" {rng.choice(INSULTS)} {prose(3)} {rng.choice(INSULTS)}"
    texts[1] += f"\n{passage}"
    texts += [texts[2], texts[2], texts[3].replace(".", "!"), None, "", " \n", "x", "中文 " * 30, prose(20_000)]
    return texts, passage


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts, passage = made_up_documents()
    base = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "x", i, None, "s" if i % 3 else None, "en", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, f"doc_id long, text string, {CLASHING}").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None), (3, "x")], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_columns_of_the_jobs(spark, folder):
    texts, _ = made_up_documents()
    by_id = lambda job: {r.doc_id: r for r in job(spark, folder).collect()}
    held = by_id(queries.document_toxicity)
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for i, r in held.items())
    prints, passages, leaks = by_id(queries.near_duplicate_groups), by_id(queries.repeated_passages), by_id(queries.benchmark_contamination)
    seen = set()
    for i, text in enumerate(texts):
        words = [w for w in re.split(r"[ \t\n\x0b\x0c\r]+", text or "") if w]
        lowered = [w.lower() for w in words]
        shingles = [" ".join(lowered[k : k + 3]) for k in range(max(1, len(lowered) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert prints[i].fingerprint == f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        left = " ".join(w for w, g in zip(words, gone) if not g)
        assert (passages[i].n_removed, passages[i].kept_sha256) == (sum(gone), hashlib.sha256(left.encode()).hexdigest())
    assert {i for i, r in leaks.items() if r.contaminated} == {1, texts.index("x")}
    assert (leaks[1].n_hit, leaks[1].n_items, leaks[1].items_sha256) == (30, 1, hashlib.sha256(b"1").hexdigest())
    assert leaks[5].items_sha256 == hashlib.sha256(b"").hexdigest()
    scores = by_id(queries.document_perplexity)
    assert scores.keys() == held.keys() and scores[2].log_score > scores[5].log_score


def test_marginals_equal_those_over_all_labellings():
    rng = np.random.default_rng(12)
    for _ in range(60):
        field = chain.LabelChain(rng.normal(size=4), rng.normal(size=(2, 2)))
        n = int(rng.integers(1, 9))
        codes = rng.integers(0, 4, n) * (rng.random(n) < 0.6)
        total, on = 0.0, np.zeros(n)
        for labels in itertools.product((0, 1), repeat=n):
            weight = math.exp(sum(field.evidence[c] for c, x in zip(codes, labels) if x) + sum(field.moves[a, b] for a, b in itertools.pairwise(labels)))
            total, on = total + weight, on + weight * np.array(labels)
        places = np.flatnonzero(codes)
        found = field.marginals(codes[places], places, np.array([0, len(places)]), np.array([n]))
        assert np.allclose(found, on[places] / total)


def test_copies_invert_the_poisson_distribution(spark):
    cases = [(u / 97, mean) for u in range(97) for mean in (0.05, 0.9, 1.0, 7.5, 80.0)]
    table = spark.createDataFrame(cases, "u double, mean double")
    for r in table.withColumn("n", mixing.poisson_inverse(F.col("u"), F.col("mean"))).collect():
        below, term, n = 0.0, math.exp(-r.mean), 0
        while below + term <= r.u:
            below, n = below + term, n + 1
            term *= r.mean / n
        assert r.n == n


def test_repeated_ids_and_null_sources_are_mixed_like_others(spark):
    docs = spark.range(4000).selectExpr("if(id % 2 = 0, null, id % 50) as doc_id", "if(id % 4 = 0, null, 'a') as source", "string(id) as text")
    mixed = mixing.mixed_by_source(docs)
    assert mixed.columns == docs.columns and 0 < mixed.count() < 20_000
    every = mixing.mixed_by_source(spark.range(4000).selectExpr("id as doc_id", "if(id % 4 = 0, null, 'a') as source"), temperature=1.0)
    assert abs(every.filter("source is null").count() - 1000) < 150
