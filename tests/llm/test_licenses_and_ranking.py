"""License notices and ranked search against brute force, on made-up documents with odd rows among them."""

import collections
import math
import random
import re

import numpy as np
import pytest

from gridcast.llm import licenses, queries, ranking

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, id string, score int"


def words(text):
    return WORD.findall((text or "").encode().lower())


def test_every_place_of_a_license_name_is_found(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = ["cc", "by", "CC-BY", "general", "public", "license", "General Public License", "all", "rights", "reserved", "and", "é", "10"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(200)] + [None, "", "...", "All rights reserved. " * 3000]
    spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    phrases = {(b"cc", b"by"): "cc-by", (b"general", b"public", b"license"): "gpl", (b"all", b"rights", b"reserved"): "reserved"}
    found = {r.doc_id: r for r in queries.document_licenses(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        own = words(text)
        places = [(k, label) for k in range(len(own)) for p, label in phrases.items() if tuple(own[k : k + len(p)]) == p]
        labels = {label for _, label in places}
        r = found[i]
        assert (r.n_words, r.n_base, r.base_labels) == (len(own), len(places), ",".join(sorted(labels)))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert labels <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_notices_are_found_with_names_put_in_and_not_without_their_key_phrases(spark):
    grant = next(n.text for n in licenses.NOTICES if n.text.startswith("Permission is hereby"))
    texts = [
        f"intro {grant.replace('this software', 'this software of Example Ltd')} end", grant.replace("without restriction", "with care"),
        "Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "permission to copy this software is given", "Licensed under CC BY-NC 4.0.",
    ]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: {n.label for n in r.notices} for r in licenses.license_notices(docs).collect()}
    assert found == {0: {"mit"}, 1: set(), 2: {"mit"}, 3: {"apache-2.0"}, 4: set(), 5: {"cc-by", "cc-by-nc"}}
    assert licenses.license_notices(docs.limit(0)).count() == 0


def test_reads_end_with_the_best_documents_whatever_their_steps():
    rng = np.random.default_rng(6)
    for _ in range(100):
        docs, terms = rng.integers(1, 60), 6
        scores = rng.integers(0, 6, (terms, docs)) * (rng.random((terms, docs)) < rng.random())
        term, doc = np.nonzero(scores)
        shard = ranking.Shard(term, doc, scores[term, doc], docs, terms)
        chosen = np.flatnonzero(rng.random(terms) < 0.7)
        total = scores[chosen].sum(axis=0)
        for step in (1, 3, 64):
            found, got = shard.best(chosen, 5, step=step)
            assert (got == total[found]).all()
            best = sorted(zip(-total, range(docs)))[:5]
            assert [(-s, i) for s, i in best if s] == sorted(zip(got.tolist(), found.tolist()), key=lambda x: (-x[0], x[1]))[:5]


@pytest.mark.parametrize("shard_docs", [100_000, 40])
def test_ranked_documents_match_the_scores_of_all(spark, monkeypatch, shard_docs):
    monkeypatch.setattr(ranking, "SHARD_DOCS", shard_docs)
    rng = random.Random(2)
    vocabulary, weights = [f"w{i}é" for i in range(150)], [1 / (i + 1) for i in range(150)]
    prose = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    texts = [prose(rng.randint(1, 60)) for _ in range(300)] + [None, "", "?", prose(5000)]
    texts += [texts[5]] * 30
    items = [(f"q{i}", prose(rng.randint(1, 12))) for i in range(25)] + [("none", None), ("other", "unheard of"), ("q3", "w7é"), (None, "w1é W2É w2é")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    table = spark.createDataFrame([(a, b, "clash") for a, b in [*items, items[0]]], "item_id string, text string, id string")
    counts = [collections.Counter(words(t)) for t in texts]
    n_all, length = sum(bool(c) for c in counts), sum(sum(c.values()) for c in counts)
    df = collections.Counter(w for c in counts for w in c)
    terms = collections.defaultdict(set)
    for name, text in items:
        terms[name] |= set(words(text))
    expected = set()
    for name, own in terms.items():
        scores = []
        for i, c in enumerate(counts):
            m = 50 + 50 * sum(c.values()) * n_all // length
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in own if c[w])
            scores.append((-score, i))
        expected |= {(name, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1) if s}
    for block_chars in (10**6, 300):
        found = ranking.ranked_documents(docs, table, k=10, block_chars=block_chars)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert {tuple(r) for r in found.collect()} == expected
    assert ranking.ranked_documents(docs.limit(0), table).count() == 0
    assert ranking.ranked_documents(docs, table.limit(0)).count() == 0
