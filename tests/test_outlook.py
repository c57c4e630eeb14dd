"""Trends and outlook: plain Python computations over small made-up sales, and laws on whole input folders."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillwise.operators import outlook, trends
from tillwise.operators.baskets import basket_sets

SCHEMA = ("invoice_no string, customer_id string, invoice_date date, shopping_mall string, product_id string, "
          "category string, line_amount int")
START = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def sales() -> list[tuple]:
    """Made-up lines with missing customers, dates, malls, products and prices, and one unusually good day."""
    rng = random.Random(5)
    rows = []
    for i in range(500):
        customer = rng.choice([None, "", *[f"C{k}" for k in range(20)]])
        day = rng.choice([None] + [START + dt.timedelta(days=rng.randrange(120))] * 30)
        for _ in range(rng.randint(1, 4)):
            product = rng.choice([None, "", "P9", *[f"P{k}" for k in range(6)] * 3])
            known = product in [f"P{k}" for k in range(6)]
            rows.append((f"I{i}", customer, day, rng.choice(["A", "A", "B", None]), product, "Toys" if known else None,
                         rng.choice([5, 7, None]) if known else None))
    return rows + [("I999", "C1", START + dt.timedelta(days=100), "A", "P1", "Toys", 900)]


@pytest.fixture(scope="module")
def lines(spark, sales):
    table = spark.createDataFrame(sales, SCHEMA).withColumn("line_amount", F.col("line_amount").cast("decimal(18,2)"))
    return table.withColumn("month", F.date_format("invoice_date", "yyyy-MM")).cache()


def test_cohorts(lines, sales):
    months, revenue = defaultdict(set), Counter()
    for _, customer, day, _, _, _, amount in sales:
        if customer is not None and day:
            months[customer].add(day.month)
            revenue[customer, day.month] += amount or 0
    size = Counter(min(m) for m in months.values())
    active, spent = Counter(), Counter()
    for customer, seen in months.items():
        for m in seen:
            active[f"2025-{min(seen):02}", m - min(seen)] += 1
            spent[f"2025-{min(seen):02}", m - min(seen)] += revenue[customer, m]
    got = trends.cohort_retention(lines).collect()
    assert {(r.cohort, r.months_after): (r.active_customers, r.revenue) for r in got} == {k: (n, spent[k]) for k, n in active.items()}
    assert all(r.cohort_size == size[int(r.cohort[5:])] and r.retention == r.active_customers / r.cohort_size for r in got)


def test_alerts(lines, sales):
    daily = defaultdict(int)
    for _, _, day, mall, _, _, amount in sales:
        if mall and day:
            daily[mall, day] += amount or 0
    expected = {}
    for mall in "AB":
        days = sorted(d for m, d in daily if m == mall)
        for i in range(28, len(days)):
            past = [float(daily[mall, d]) for d in days[i - 28:i]]
            score = (daily[mall, days[i]] - statistics.fmean(past)) / statistics.pstdev(past)
            if abs(score) >= 3:
                expected[mall, days[i]] = score
    got = {(r.shopping_mall, r.invoice_date): r.score for r in trends.revenue_alerts(lines).collect()}
    assert got == pytest.approx(expected) and ("A", START + dt.timedelta(days=100)) in got


@pytest.mark.parametrize("slab", [outlook.SLAB, 20])
def test_recommendations(spark, lines, sales, slab, monkeypatch):
    monkeypatch.setattr(outlook, "SLAB", slab)  # a small one divides the catalogue
    products = [f"P{k}" for k in range(8)]
    baskets, bought = defaultdict(set), defaultdict(set)
    for invoice, customer, _, _, product, _, _ in sales:
        if product in products:
            baskets[invoice].add(product)
            if customer is not None:
                bought[customer].add(product)
    # Customers who have bought little, made up so that something is left to recommend.
    bought |= {"N1": {"P0"}, "N2": {"P1", "P3"}, "N3": {"P7"}}
    count = Counter(p for b in baskets.values() for p in itertools.product(b, b))
    expected = {}
    for customer, own in bought.items():
        scores = {p: round(sum(count[p, q] / math.sqrt(count[p, p] * count[q, q]) for q in own if count[p, q]), 9)
                  for p in products if p not in own}
        best = sorted((-s, p) for p, s in scores.items() if s > 0)[:3]
        expected |= {(customer, rank): (p, -s) for rank, (s, p) in enumerate(best, 1)}
    purchases = spark.createDataFrame([(c, p) for c, own in bought.items() for p in own], "customer_id string, product_id string")
    catalog = spark.createDataFrame([(p,) for p in products], "product_id string")
    got = {(r.customer_id, r["rank"]): (r.product_id, r.score)
           for r in outlook.product_recommendations(basket_sets(lines), purchases, catalog, most=3).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in expected.items()}
    assert all(math.isclose(got[k][1], v[1], abs_tol=2e-9) for k, v in expected.items())


def test_recommendations_from_a_large_catalogue(spark):
    catalog = spark.range(12_000).select(F.format_string("P%05d", "id").alias("product_id"))
    # Made-up sales: each product is bought with the next one only.
    baskets = spark.range(11_999).select(F.col("id").cast("string").alias("invoice_no"), F.array(
        F.format_string("P%05d", "id"), F.format_string("P%05d", F.col("id") + 1)).alias("items"))
    purchases = spark.createDataFrame([("C1", "P06000"), ("C2", "P11999")], "customer_id string, product_id string")
    got = {(r.customer_id, r["rank"], r.product_id, round(r.score, 6)) for r in outlook.product_recommendations(baskets, purchases, catalog).collect()}
    assert got == {("C1", 1, "P05999", 0.5), ("C1", 2, "P06001", 0.5), ("C2", 1, "P11998", round(0.5 ** 0.5, 6))}


def test_sequences(lines, sales):
    days = defaultdict(lambda: defaultdict(set))
    for _, customer, day, _, product, _, _ in sales:
        if customer is not None and day and product:
            days[customer][day].add(product)
    histories = [[h[d] for d in sorted(h)] for h in days.values()]

    def follows(sequence, history):
        steps = iter(history)
        return all(any(product in step for step in steps) for product in sequence)

    expected, longer = {}, [()]
    products = sorted({p for h in histories for step in h for p in step})
    while longer:
        tried = {s + (p,): sum(follows(s + (p,), h) for h in histories) for s in longer for p in products}
        longer = [s for s, n in tried.items() if n >= 0.9 * len(histories)]
        expected |= {s: tried[s] for s in longer}
    got = outlook.purchase_sequences(lines, min_support=0.9).collect()
    assert {tuple(r.sequence): r.freq for r in got} == expected and len(got) == len(expected) > 6


def test_sequences_with_many_products_on_one_day(spark):
    # Made-up sales: the subsets of what is bought on one day are far too many to be searched.
    lines = spark.range(40).select(
        F.explode(F.array(F.lit("C1"), F.lit("C2"))).alias("customer_id"), F.lit(START).alias("invoice_date"),
        F.format_string("P%02d", "id").alias("product_id"))
    got = outlook.purchase_sequences(lines, min_support=1.0).collect()
    assert sorted((r.sequence, r.length, r.freq, r.support) for r in got) == [([f"P{i:02d}"], 1, 2, 1.0) for i in range(40)]


def test_no_sales(lines):
    none = lines.limit(0)
    assert not trends.cohort_retention(none).count() and not trends.revenue_alerts(none).count()
    assert not trends.demand_forecast(trends.daily_units(none)).count()
    assert not outlook.churn_risk(outlook.customer_days(none)).count()
    assert not outlook.purchase_sequences(none).count()
