"""Whitened vectors against a full eigendecomposition, and ranked search against scoring every pair."""

import math
import re
from collections import Counter

import numpy as np

from parkflow.llm import item_search
from parkflow.llm.whitening import whiten
from tests.llm.odd_texts import documents, prose


def test_whitening(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(700, 40)) @ np.diag(np.linspace(1, 2, 40)) + 3
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, vectors[0].tolist())] * 300
    rows += [(901, None), (902, [None] * 40), (903, [float("nan")] * 40), (904, [float("inf")] + [0.0] * 39), (None, vectors[1].tolist()), (905, [1.0, 2.0]), (906, [])]
    found = whiten(spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, x string").repartition(5)).collect()
    x = np.array([(np.floor(256 * np.array(v)).tolist() + [0] * 40)[:40] for i, v in rows if i not in (901, 902, 903, 904)])
    ids = [i for i, v in rows if i not in (901, 902, 903, 904)]
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    want = (x - fit.mean(0)) @ directions / np.sqrt(values)
    assert len(found) == 4 * len(ids) and {r.n for r in found} == {len(fit)}
    by_row = {}
    for r in found:
        by_row.setdefault((r.vec_id, r.component), []).append(r)
    for i, vec_id in enumerate(ids):
        for k in range(4):
            r = by_row[vec_id, k + 1][0]
            sign = np.sign(want[0, k] * by_row[0, k + 1][0].whitened)
            assert abs(r.whitened - sign * want[i, k]) < 1e-8
            assert abs(r.explained / (values[k] / np.cov(fit.T, bias=True).trace()) - 1) < 1e-10 and r.identity_error < 1e-9
            assert r.deviation == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[i], fit.sum(0)))


def test_vectors_without_variance(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert whiten(frame([])).count() == 0 and whiten(frame([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    line = whiten(frame([(i, [float(i), 0.0, 2.0 * i]) for i in range(5)])).collect()
    assert len(line) == 5 and {r.component for r in line} == {1} and abs(line[0].explained - 1) < 1e-12
    huge = whiten(frame([(1, [1e13, 0.0]), (2, [-1e13, 0.0])])).collect()
    assert [r.deviation for r in huge] == [None, None]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top=20):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 75 + 25 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def test_search(spark, docs, no_docs, monkeypatch):
    texts = documents() + [(100 + i, prose(40 + i % 30, 30 + i)) for i in range(90)] + [(300 + i, prose(3, 120)) for i in range(40)]
    items = [(1, prose(3, 12)), (2, None), (3, "..."), (4, "Té té ka İ 日本語"), (5, prose(41, 300)), (5, prose(41, 300)), (None, "lo mi"), (7, "unheard")]
    rows = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, rank string")
    want = ranked(texts, list(dict.fromkeys(items)))
    assert sorted(map(tuple, item_search.search_items(rows, asked).collect()), key=str) == want
    monkeypatch.setattr(item_search, "BLOCK_BYTES", 3 * item_search.ITEM_BYTES)
    monkeypatch.setattr(item_search, "STRETCH", 50)
    assert sorted(map(tuple, item_search.search_items(rows, asked).collect()), key=str) == want
    assert item_search.search_items(no_docs, asked).count() == 0 and item_search.search_items(docs, asked.where("item_id > 9")).count() == 0
