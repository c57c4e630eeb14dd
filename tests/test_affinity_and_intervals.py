"""Category affinity and repeat-purchase intervals against brute force and
DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import duckdb
import pytest
from tillwise.operators import baskets as B

CATS = ["Books", "Clothing", "Electronics", "Groceries", "Toys"]


def test_category_affinity_matches_brute_force(spark):
    # Made-up baskets: repeated categories in one basket, lines without a
    # category, and a basket whose only line has no category.
    rng = random.Random(7)
    rows = []
    for i in range(400):
        for _ in range(rng.randint(1, 6)):
            rows.append((f"I{i}", rng.choice(CATS + [None])))
    rows.append(("I_none", None))
    lines = spark.createDataFrame(rows, "invoice_no string, category string")
    got = {(r.category_a, r.category_b): r for r in B.category_pair_affinity(lines).collect()}

    sets = {}
    for inv, cat in rows:
        if cat is not None:
            sets.setdefault(inv, set()).add(cat)
    n = len(sets)
    single = Counter(c for s in sets.values() for c in s)
    pair = Counter(p for s in sets.values() for p in itertools.combinations(sorted(s), 2))
    assert set(got) == set(pair)
    for (a, b), n_ab in pair.items():
        r = got[(a, b)]
        assert r.baskets == n_ab
        assert r.support == pytest.approx(n_ab / n)
        assert r.confidence_a_b == pytest.approx(n_ab / single[a])
        assert r.confidence_b_a == pytest.approx(n_ab / single[b])
        assert r.lift == pytest.approx(n_ab * n / (single[a] * single[b]))


def _brute_intervals(events, labels):
    """Consecutive-invoice gaps per customer from a plain sort."""
    per_customer = {}
    for cust, inv, day in set(events):
        if cust is not None and day is not None:
            per_customer.setdefault(cust, []).append(day)
    gaps, who = Counter(), {}
    for cust, days in per_customer.items():
        if cust not in labels:
            continue
        days.sort()
        for prev, cur in zip(days, days[1:]):
            key = (labels[cust], (cur - prev).days)
            gaps[key] += 1
            who.setdefault(key, set()).add(cust)
    totals = Counter()
    for (cl, _), g in gaps.items():
        totals[cl] += g
    return [(cl, d, g, len(who[(cl, d)]), g / totals[cl]) for (cl, d), g in gaps.items()]
