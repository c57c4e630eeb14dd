"""Matched groups, spending forecasts, erased customers and restated revenue, over small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.fixtures import CATALOG, ts
from tillwise.operators import outlook
from tillwise.operators.campaigns import matched_groups
from tillwise.operators.invoices import revenue_restatements
from tillwise.operators.lines import line_items
from tillwise.sources.tables import CATALOG_SCHEMA, FEED_SCHEMA

SEGMENTS_SCHEMA = "customer_id string, cluster int, monetary int"


@pytest.fixture(scope="module")
def segments() -> list[tuple]:
    """Made-up customers with many equal amounts; one segment holds most, another a single one."""
    rng = random.Random(3)
    return [(f"C{i}", rng.choice([0, 0, 0, 0, 1, 2]), rng.randrange(50)) for i in range(1001)] + [("D", 3, 7)]


def test_groups_are_balanced_among_the_biggest_spenders(spark, segments):
    rows = spark.createDataFrame(segments, SEGMENTS_SCHEMA)
    groups = {r.customer_id: r.test_group for r in matched_groups(rows).collect()}
    assert len(groups) == len(segments) and set(groups.values()) == {"promotion", "control"}
    lead = Counter()
    for customer, cluster, _ in sorted(segments, key=lambda r: (r[1], -r[2], r[0])):
        lead[cluster] += 1 if groups[customer] == "promotion" else -1
        assert abs(lead[cluster]) <= 1
    again = matched_groups(spark.createDataFrame(segments[::-1], SEGMENTS_SCHEMA).repartition(7))
    assert {r.customer_id: r.test_group for r in again.collect()} == groups
    other = {r.customer_id: r.test_group for r in matched_groups(rows, seed=7).collect()}
    assert 0.3 < sum(other[c] == groups[c] for c in groups) / len(groups) < 0.7
    assert matched_groups(rows.limit(0)).count() == 0


def test_forecast_of_spending(spark):
    # Made-up sales: customers spend their own amount every ten days, and one spends far more than all others.
    start = dt.date(2025, 1, 1)
    own = {f"C{i}": 1 + i % 20 for i in range(400)} | {"W": 50_000}
    rows = [(c, start + dt.timedelta(days=d), n) for c, n in own.items() for d in range(0, 201, 10)] + [("N", start, None), ("N", start, 5), (None, start, 5), ("C1", None, 5)]
    days = outlook.customer_days(spark.createDataFrame(rows, "customer_id string, invoice_date date, line_amount int").withColumn(
        "line_amount", F.col("line_amount").cast("decimal(18,2)"))).cache()
    found = outlook.value_forecast(days).collect()
    cutoff, last = start + dt.timedelta(days=110), start + dt.timedelta(days=200)
    assert {(r.customer_id, r.as_of) for r in found} == {(c, d) for c in [*own, "N"] for d in (cutoff, last)}
    assert all(r.actual_spend == (own.get(r.customer_id, 0) * 9 if r.as_of == cutoff else None) for r in found)
    assert all((r.held_out is None) == (r.as_of == last) for r in found)
    for r in found:
        if r.customer_id != "N":
            assert r.expected_spend == pytest.approx(own[r.customer_id] * 9, rel=0.1, abs=10)
    assert outlook.value_forecast(days.limit(0)).count() == 0
    # With a single day there is nothing to learn from.
    assert [r.expected_spend for r in outlook.value_forecast(days.where("customer_id = 'N'")).collect()] == [5.0]


def test_restated_revenue(spark):
    # Made-up deliveries: a correction moves invoice A to another month, and B is withdrawn by a date that doesn't exist.
    feed = [("A", "C1", "P1", "5/8/2024", "North", "Cash", ts(5, 8)), ("A", "C1", "P1,P2", "6/7/2024", "North", "Cash", ts(1, 10)),
            ("B", "C1", "P2, P9", "7/8/2024", "North", "Cash", ts(7, 8)), ("B", "C1", "P2", "31/2/2024", "North", "Cash", ts(2, 11)),
            ("C", None, None, "7/8/2024", None, None, ts(9, 9)), ("C", None, None, "7/8/2024", None, None, ts(9, 9)),
            ("D", "C1", "P3", "1/10/2024", "North", "Cash", ts(9, 8))]
    found = revenue_restatements(spark.createDataFrame(feed, FEED_SCHEMA), spark.createDataFrame(CATALOG, CATALOG_SCHEMA))
    assert sorted((r.month, r.as_of, r.invoices, float(r.revenue), None if r.change is None else float(r.change)) for r in found.collect()) == [
        ("2024-07", "2024-10", 1, 30.0, None), ("2024-07", "2024-11", 1, 30.0, 0.0),
        ("2024-08", "2024-08", 2, 30.0, None), ("2024-08", "2024-09", 3, 30.0, 0.0),
        ("2024-08", "2024-10", 2, 20.0, -10.0), ("2024-08", "2024-11", 1, 0.0, -20.0),
        ("2024-10", "2024-10", 1, 5.5, None), ("2024-10", "2024-11", 1, 5.5, 0.0)]
    assert revenue_restatements(spark.createDataFrame([], FEED_SCHEMA), spark.createDataFrame(CATALOG, CATALOG_SCHEMA)).count() == 0
