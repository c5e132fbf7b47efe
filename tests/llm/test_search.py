"""Ranked search against plain Python over small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from loanlens.llm import search

DOCS = "doc_id long, text string, term string, score int"
ITEMS = "item_id string, text string, docs int"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, most):
    found = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    df = Counter(t for _, c in found for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, own in asked.items():
        scored = []
        for i, c in found:
            m = 10 + 90 * c.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t])
            scored += [(-score, i is not None, i or 0)] if score else []
        out += [(item or "", rank, i if known else None, -score) for rank, (score, known, i) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out, key=lambda r: r[:2])


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(11)
    word = lambda: rng.choice(["the"] * 20 + ["Of"] * 9 + ["né", "É", "x1", "中文"] * 2 + [f"w{rng.randint(0, 400)}"])
    rows = [(i, " ".join(word() + rng.choice(["", ",", "_"]) for _ in range(rng.randint(0, 60)))) for i in range(700)]
    return rows + rows[:30] + [(9000, None), (9001, ""), (None, "w1 w2 w3"), (9002, "the " * 5000), (9003, rows[5][1])]


@pytest.mark.parametrize("slice_docs,bundle", [(1 << 14, 128), (1024, 7)])
def test_best_documents(spark, docs, monkeypatch, slice_docs, bundle):
    monkeypatch.setattr(search, "SLICE_DOCS", slice_docs)
    monkeypatch.setattr(search, "BUNDLE", bundle)
    items = [(f"i{i}", docs[i * 9][1][:80]) for i in range(30)] + [("i1", "extra w7"), ("none", "qqq"), ("null", None), (None, "THE w5 w5"), ("the", "the")]
    table = spark.createDataFrame([(i, t, "?", 1) for i, t in docs], DOCS).repartition(4)
    found = search.rank_documents(table, spark.createDataFrame([(i, t, 3) for i, t in items], ITEMS), most=5)
    assert sorted(((r.item_id or "", r.rank, r.doc_id, r.score) for r in found.collect()), key=lambda r: r[:2]) == expected(docs, items, 5)


def test_empty_tables(spark, docs):
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert search.rank_documents(no_docs, spark.createDataFrame([("a", "the", 1)], ITEMS)).count() == 0
    assert search.rank_documents(spark.createDataFrame([(1, "the", None, None)], DOCS), no_items).count() == 0
