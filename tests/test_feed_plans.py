"""Reading the feed: one shuffle for baskets, and dates and product ids as their patterns say."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillwise.functions.columns import parse_invoice_date, strip_white_space
from tillwise.operators import baskets as B
from tillwise.operators import lines as L
from tillwise.sources.tables import CATALOG_SCHEMA, FEED_SCHEMA, REGISTER_SCHEMA


def test_baskets_need_one_shuffle_of_the_feed(spark):
    at = dt.datetime(2025, 1, 2)
    row = ("I1", "C1", "P2, P1", "1/1/2025", "HBR", "Cash", at)
    feed = spark.createDataFrame([row, row, ("I1", "C1", "P3", "1/1/2025", "HBR", "Cash", at), ("I2", None, "P1", "31/2/2025", None, None, at)], FEED_SCHEMA)
    lines = L.line_items(feed, spark.createDataFrame([("P1", "Toys", 2.0)], CATALOG_SCHEMA), spark.createDataFrame([("C1", "F", 30)], REGISTER_SCHEMA))
    baskets = B.basket_sets(lines)
    assert [tuple(r) for r in baskets.collect()] == [("I1", ["P1", "P2", "P3"], 3)]
    assert baskets._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("Exchange hashpartitioning") == 1


def test_dates_are_those_of_the_date_pattern(spark):
    texts = ["1/2/2025", "01/02/2025", "31/02/2025", "29/2/2024", "29/2/2023", "0/1/2025", "1/0/2025", "1/13/2025", "1/1/0000", "1/1/0001", "31/12/9999",
             "1/1/2025\n", " 1/1/2025", "1/1/25", "1/1/02025", "2025-01-01", "1/1/2025/1", "", None, "1//2025", "٣/1/2025"]
    dates = spark.createDataFrame([(t,) for t in texts], "t string")
    pattern = F.when(F.col("t").rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date("t", "d/M/yyyy"))
    found = dates.select("t", parse_invoice_date("t").cast("string").alias("date"), pattern.cast("string").alias("expected")).collect()
    assert [(t, date) for t, date, _ in found] == [(t, expected) for t, _, expected in found]
    assert sum(r["date"] is not None for r in found) == 6


def test_white_space_is_that_of_unicode(spark):
    texts = spark.range(0x3100).where("id not between 55296 and 57343").select(F.expr("decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE')").alias("c"))
    padded = texts.select(F.concat("c", F.lit("a b"), "c", F.lit(" \n")).alias("t"))
    assert padded.where(~strip_white_space("t").eqNullSafe(F.regexp_replace("t", r"(?U)^\s+|\s+$", ""))).count() == 0
    assert padded.where(strip_white_space("t") == "a b").count() == 25
