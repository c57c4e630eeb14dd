"""Ranked search finds what scoring every document finds."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tillwise.llm import ranked_search
from tillwise.llm.ranked_search import Lists, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def score_all(docs: list[tuple], queries: list[tuple], most: int) -> Counter:
    """Every document scored against every query."""
    counted = [(i, terms(text)) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holding.items()}
    out = Counter()
    for item, text in set(queries):
        scored = []
        for i, counts in counted:
            m = 75 + 25 * sum(counts.values()) * n_docs // max(n_terms, 1)
            score = sum(n * weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t, n in terms(text).items() if t in counts)
            if score > 0:
                scored.append((-score, i is not None, i or 0, i))
        out.update((item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:most], 1))
    return out


def found(spark, docs: list[tuple], queries: list[tuple], most: int) -> Counter:
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, shard int, term string")
    asked = spark.createDataFrame([(i, t, 2.0) for i, t in queries], "item_id long, text string, score double")
    return Counter(map(tuple, ranked_documents(table, asked, most).collect()))


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", 16)
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 30)


def test_equals_scoring_every_document(spark, small_shards):
    random = np.random.default_rng(11)
    words = [f"w{i}" for i in range(60)] + ["Ünder", "ẞ", "don't", "x-y"]
    text = lambda n: " ".join(random.choice(words, n, p=np.arange(1, 65) / 2080.0))
    docs = [(i, text(int(random.integers(1, 40)))) for i in range(300)]
    docs += [(400 + i, "w1 w2 W3") for i in range(40)]  # many equal scores
    docs += [(500, None), (501, ""), (502, "... --"), (None, "w1 w1 w2"), (503, "w5 " * 3000)]
    queries = [(i, text(12)) for i in range(12)] + [(20, "W1 w2 w3 w3"), (20, "W1 w2 w3 w3"), (21, None), (22, "unknown"), (None, "w7")]
    assert found(spark, docs, queries, 7) == score_all(docs, queries, 7)


def test_empty_tables(spark):
    assert not found(spark, [], [(1, "a")], 5) and not found(spark, [(1, "a")], [], 5) and not found(spark, [(1, None)], [(1, "a")], 5)


def test_search_of_one_shard_keeps_all_ties():
    weights = np.array([5, 9, 9, 2, 9, 1, 7], dtype=np.int64)
    lists = Lists(np.array([0, 2, 3, 6, 2, 4, 6]), weights, np.array([0, 4, 7]), 8)
    at, scores = lists.search(np.array([0, 1]), np.array([1, 2]), 1)
    assert dict(zip(at.tolist(), scores.tolist())) == {2: 27}
    at, scores = lists.search(np.array([0]), np.array([3]), 1)
    assert dict(zip(at.tolist(), scores.tolist())) == {2: 27, 3: 27}
