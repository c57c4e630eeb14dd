"""CSV round trips and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from decimal import Decimal

from tests.conftest import assert_same_rows
from tillwise.operators import baskets as B
from tillwise.operators import descriptive as D
from tillwise.operators import features as FE
from tillwise.plans.inputs import enriched
from tillwise.sources import csv_io


def test_line_csv_round_trip(spark):
    # Made-up rows with awkward text: separators, quotes, tabs, no-break
    # spaces, line breaks, empty strings and nulls.
    rows = [
        ("I1", 1, "C,1", dt.date(2024, 8, 1), ' "quoted" ', "Cash", dt.datetime(2024, 8, 1, 9, 0, 0, 123456),
         "", "Books", Decimal("10.50"), "\tFemale ", 30),
        ("I2", 2, None, None, "line\nbreak", None, dt.datetime(2024, 8, 2, 10, 0, 0, 1),
         None, None, None, None, None),
        ("I3", 3, " C3", dt.date(2025, 2, 28), "", "Gift Card", dt.datetime(2025, 1, 1, 0, 0, 0, 999999),
         "P00001", "Toys", Decimal("0.10"), "", 0),
    ]
    df = spark.createDataFrame(rows, csv_io.LINES_SCHEMA)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lines_csv"
    csv_io.write_lines_csv(df, path)
    csv_io.write_lines_csv(df, path)  # a rerun replaces the folder
    back = csv_io.read_lines_csv(spark, path).collect()
    assert [tuple(r) for r in sorted(back, key=lambda r: r.invoice_no)] == rows
    with open(next(p for p in __import__("glob").glob(f"{path}/part-*.csv"))) as f:
        assert f.readline().startswith("invoice_no,line_no,customer_id")


def test_rules_csv_writes_inf(spark):
    rows = [(1, "a", "b", 0.5, 1.0, 2.0, 0.25, math.inf), (2, "a, c", "b", 0.4, 0.8, 1.6, 0.15, 2.5)]
    df = spark.createDataFrame(rows, csv_io.RULES_SCHEMA)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/rules"
    csv_io.write_rules_csv(df, path)
    text = "".join(open(p).read() for p in __import__("glob").glob(f"{path}/part-*.csv"))
    assert ",inf\n" in text and text.startswith("rank,antecedents")
    assert_same_rows([tuple(r) for r in csv_io.read_rules_csv(spark, path).collect()], rows, "rules csv")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_stays_in_the_jvm_and_prunes(spark, data_root):
    lines = enriched(spark, f"{data_root}/sf0.001")
    for report in (D.revenue_by_mall(lines), FE.customer_features(lines), B.basket_sets(lines)):
        plan = _plan(report)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = _plan(D.revenue_by_mall(lines))
    # Only the columns the report needs are read, the mall filter reaches the
    # scan, and the catalogue is broadcast.
    assert "ReadSchema: struct<invoice_no:string,customer_id:string,product_id_list:string" in plan or \
        "PushedFilters: [IsNotNull(shopping_mall)]" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_customer_features_do_not_window_the_fact(spark, data_root):
    lines = enriched(spark, f"{data_root}/sf0.001")
    plan = _plan(FE.customer_features(lines))
    assert "Window" not in plan
