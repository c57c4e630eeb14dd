"""Frequent itemsets and association rules against known counts and brute force."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from tillwise.operators import baskets as B
from tillwise.plans import reports
from tillwise.plans.inputs import enriched

A, Bp, C, D = "P00216", "P00270", "P00383", "P00480"


def golden_baskets():
    """Baskets whose itemset counts reproduce a published set of 50 rules
    over 4,211 invoices (the product ids and filler baskets are made up)."""
    rows = [[A, Bp, C, D]] * 905 + [[A, C]] + [[Bp, D]] + [[A]] * 16 + [[Bp]] * 16 + [[C]] * 19 + [[D]] * 18
    rows += [[f"F{i:05d}"] for i in range(3235)]
    return [(f"I{i}", sorted(r)) for i, r in enumerate(rows)]


@pytest.fixture(scope="module")
def golden(spark):
    baskets = spark.createDataFrame(golden_baskets(), "invoice_no string, items array<string>")
    itemsets = B.frequent_itemsets(baskets, 0.01).cache()
    rules = B.association_rules(itemsets, 1.0).cache()
    return itemsets, rules, B.strong_rules(rules)


def test_golden_itemsets(golden):
    itemsets, _, _ = golden
    freq = {tuple(r["items"]): r.freq for r in itemsets.collect()}
    assert len(freq) == 15
    assert freq[(A,)] == 922 and freq[(Bp,)] == 922 and freq[(C,)] == 925 and freq[(D,)] == 924
    assert freq[(A, C)] == 906 and freq[(Bp, D)] == 906 and freq[(A, Bp, C, D)] == 905


def test_golden_rules(golden):
    _, rules, strong = golden
    got = {(tuple(r.antecedents), tuple(r.consequents)): r for r in strong.collect()}
    assert len(got) == 50
    assert sum(1 for k in got if len(k[1]) == 1) == 28
    assert sum(1 for r in got.values() if math.isinf(r.conviction)) == 16
    r = got[((Bp, C), (A, D))]
    assert r.support == pytest.approx(0.214913, abs=1e-6)
    assert r.confidence == 1.0 and r.lift == pytest.approx(4.653039, abs=1e-6)
    assert r.leverage == pytest.approx(0.168726, abs=1e-6) and math.isinf(r.conviction)
    r = got[((A, C), (Bp, D))]
    assert r.confidence == pytest.approx(0.998896, abs=1e-6)
    assert r.conviction == pytest.approx(711.073379, rel=1e-6)
    r = got[((Bp,), (D,))]
    assert (r.support, r.lift, r.conviction) == pytest.approx((0.215151, 4.478273, 44.980616), abs=1e-6)
    s = B.rule_summary(strong).first()
    assert (s.mean_confidence, s.mean_lift, s.max_lift) == pytest.approx((0.988886, 4.549649, 4.653039), abs=1e-6)
    counts = B.mining_counts(*golden).first()
    assert (counts.itemsets, counts.rules, counts.strong_rules) == (15, 50, 50)


def test_golden_bundle(golden):
    itemsets, rules, _ = golden
    top = B.top_bundle(itemsets, rules).first()
    assert top["items"] == [A, Bp, C, D] and top.freq == 905
    # Several rules have confidence 1 and the same lift; the antecedent text decides.
    assert top.best_rule == f"{A}, {Bp} → {C}, {D}" and top.confidence == 1.0


def test_threshold_is_inclusive(spark):
    # An item in exactly 7 of 100 baskets meets min_support 0.07.
    rows = [(f"I{i}", ["X", f"F{i}"] if i < 7 else [f"F{i}"]) for i in range(100)]
    baskets = spark.createDataFrame(rows, "invoice_no string, items array<string>")
    found = {tuple(r["items"]) for r in B.frequent_itemsets(baskets, 0.07).collect()}
    assert ("X",) in found


def brute_force(baskets, min_support):
    n = len(baskets)
    need = math.ceil(min_support * n - 1e-12)
    items = sorted({x for b in baskets for x in b})
    out = {}
    for size in range(1, len(items) + 1):
        level = 0
        for combo in itertools.combinations(items, size):
            f = sum(1 for b in baskets if set(combo) <= b)
            if f >= need:
                out[combo] = f
                level += 1
        if level == 0:
            break
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_itemsets_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    baskets = [set(rnd.sample("abcdefg", rnd.randint(1, 5))) for _ in range(60)]
    df = spark.createDataFrame([(f"I{i}", sorted(b)) for i, b in enumerate(baskets)],
                               "invoice_no string, items array<string>")
    got = {tuple(r["items"]): r.freq for r in B.frequent_itemsets(df, 0.1).collect()}
    assert got == brute_force(baskets, 0.1)
    # Every split of every itemset of length L >= 2 gives 2^L - 2 candidates.
    cand = B.rule_candidates(B.frequent_itemsets(df, 0.1)).count()
    assert cand == sum(2 ** len(k) - 2 for k in got if len(k) >= 2)


def test_grouped_mining_matches_per_group(spark):
    rnd = random.Random(7)
    rows = []
    for g, size in (("M1", 200), ("M2", 40)):
        for i in range(size):
            rows.append((g, f"{g}-{i}", sorted(set(rnd.sample("abcdef", rnd.randint(1, 4))))))
    df = spark.createDataFrame(rows, "mall string, invoice_no string, items array<string>")
    grouped = {(r.mall, tuple(r["items"])): r.freq
               for r in B.grouped_frequent_itemsets(df, ["mall"], 0.05).collect()}
    for g in ("M1", "M2"):
        part = [set(r[2]) for r in rows if r[0] == g]
        expected = {(g, k): v for k, v in brute_force(part, 0.05).items()}
        assert {k: v for k, v in grouped.items() if k[0] == g} == expected


def test_rule_ranking_and_labels(golden):
    _, _, strong = golden
    top = B.top_rules(strong, 20).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 21))
    keys = [(-r.confidence, -r.lift, ", ".join(r.antecedents), ", ".join(r.consequents)) for r in top]
    assert keys == sorted(keys)
    labels = B.rule_labels(strong, 15).collect()
    assert len(labels) == 15 and all(" → " in r.label for r in labels)


def test_rule_support_by_period(spark):
    rows = [("m1", "1", ["a", "b"]), ("m1", "2", ["a"]), ("m2", "3", ["b"]), ("m2", "4", ["c"])]
    baskets = spark.createDataFrame(rows, "month string, invoice_no string, items array<string>")
    rules = spark.createDataFrame([(["a"], ["b"])], "antecedents array<string>, consequents array<string>")
    got = {r.month: (r.baskets, r.support, r.confidence, r.lift)
           for r in B.rule_support_by_period(baskets, rules, "month").collect()}
    assert got["m1"] == (2, 0.5, 0.5, 1.0)
    assert got["m2"] == (2, 0.0, None, 0.0) or got["m2"][:3] == (2, 0.0, None)


def test_sampled_itemsets_exact_when_small(spark):
    df = spark.createDataFrame([(f"I{i}", sorted(b)) for i, b in enumerate(
        [{"a", "b"}, {"a"}, {"b", "c"}, {"a", "b", "c"}] * 10)], "invoice_no string, items array<string>")
    exact = {tuple(r["items"]): r.support for r in B.frequent_itemsets(df, 0.2).collect()}
    sampled = {tuple(r["items"]): r.support for r in B.sampled_frequent_itemsets(df, 0.2).collect()}
    assert sampled == exact

def test_confident_rules_equal_filtered_candidates(spark):
    rnd = random.Random(4)
    rows = [(f"I{i}", sorted(rnd.sample("abcdefgh", rnd.randint(1, 6)))) for i in range(80)]
    itemsets = B.frequent_itemsets(spark.createDataFrame(rows, "invoice_no string, items array<string>"), 0.05)
    want = {tuple(map(str, r)) for r in B.rule_candidates(itemsets).where("confidence >= 0.3").collect()}
    got = [tuple(map(str, r)) for r in B.confident_rules(itemsets, 0.3).collect()]
    assert len(got) == len(want) > 100 and set(got) == want


def test_rules_of_a_long_itemset_stop_at_low_confidence(spark):
    items = [f"P{i:02d}" for i in range(20)]
    # All 20 products are in 10 baskets, and any 19 of them in 100; there are 1,048,574 ways to split the 20.
    sets = [(items, 10, 20, 1000)] + [(items[:i] + items[i + 1:], 100, 19, 1000) for i in range(20)]
    table = spark.createDataFrame(sets, "items array<string>, freq long, length int, n long")
    steps = B.confident_splits(table, table.where("length = 20"), 0.05)
    assert [s.count() for s in steps] == [20, 0]
    assert [s.count() for s in B.confident_splits(table, table.where("length = 20"), 0.3)] == [0]


def test_small_groups_are_mined_exactly(spark):
    rnd = random.Random(12)
    rows = [(g, sorted(rnd.sample("abcdefghij", rnd.randint(1, 7)))) for g, n in (("one", 1), ("few", 30), ("more", 250)) for _ in range(n)]
    got = {(r.g, tuple(r["items"])): r.freq for r in B.grouped_frequent_itemsets(
        spark.createDataFrame(rows, "g string, items array<string>"), ["g"], 0.02).collect()}
    assert got == {(g, k): v for g in ("one", "few", "more") for k, v in brute_force([set(b) for h, b in rows if h == g], 0.02).items()}


def test_bulk_orders_in_a_small_group_are_counted_before_they_are_listed(spark):
    rnd = random.Random(2)
    products = [f"P{i:03d}" for i in range(300)]
    bulk = [sorted(products[:40] + rnd.sample(products[40:], 80)) for _ in range(2)]
    rows = [("S1", b) for b in bulk + [sorted(rnd.sample(products, 4)) for _ in range(148)]]
    rows += [("S2", ["a", "b"])] * 150
    baskets = spark.createDataFrame(rows, "segment string, items array<string>")
    with pytest.raises(ValueError, match="segment 'S1': 150 baskets"):
        B.grouped_frequent_itemsets(baskets, ["segment"], 0.01)
    assert B.grouped_frequent_itemsets(baskets.where("segment = 'S2'"), ["segment"], 0.01).count() == 3


def plain_itemsets(baskets: list[set], min_support: float) -> dict[tuple, int]:
    """Frequent itemsets by counting, one length after another."""
    need = math.ceil(Fraction(str(min_support)) * len(baskets))
    level = {(x,): n for x, n in Counter(x for b in baskets for x in b).items() if n >= need}
    found = {}
    while level:
        found.update(level)
        single = sorted(k[0] for k in found if len(k) == 1)
        grown = [k + (x,) for k in level for x in single if x > k[-1]]
        level = {k: n for k in grown if (n := sum(b.issuperset(k) for b in baskets)) >= need}
    return found


def plain_rules(found: dict[tuple, int], n: int) -> dict[tuple, tuple]:
    """Strong rules as (antecedents, consequents) with confidence and lift."""
    out = {}
    for whole, freq in found.items():
        for size in range(1, len(whole)):
            for left in itertools.combinations(whole, size):
                right = tuple(x for x in whole if x not in left)
                confidence = freq / found[left]
                lift = confidence / (found[right] / n)
                if confidence >= 0.3 and lift >= 1.2:
                    out[left, right] = (pytest.approx(confidence), pytest.approx(lift))
    return out


def test_mining_of_odd_inputs_equals_plain_counting(spark, data_root):
    data_dir = f"{data_root}/odd"
    rows = reports.basket_sets(spark, data_dir).collect()
    baskets = [set(r["items"]) for r in rows]
    found = plain_itemsets(baskets, 0.01)
    assert {tuple(r["items"]): r.freq for r in reports.frequent_itemsets(spark, data_dir).collect()} == found
    rules = {(tuple(r.antecedents), tuple(r.consequents)): (r.confidence, r.lift) for r in reports.strong_rules(spark, data_dir).collect()}
    assert rules == plain_rules(found, len(baskets)) and rules
    counts = reports.mining_counts(spark, data_dir).first()
    assert counts.itemsets == len(found) and counts.strong_rules == len(rules)
    by_mall = reports.rules_by_mall(spark, data_dir).collect()
    per_mall = B.basket_sets(enriched(spark, data_dir), ["shopping_mall"]).collect()
    for mall in {r.shopping_mall for r in per_mall}:
        own = [set(r["items"]) for r in per_mall if r.shopping_mall == mall]
        want = plain_rules(plain_itemsets(own, 0.01), len(own))
        assert {(tuple(r.antecedents), tuple(r.consequents)): (r.confidence, r.lift) for r in by_mall if r.shopping_mall == mall} == want
