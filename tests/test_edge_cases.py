"""Reports over a hand-built input whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.fixtures import raw_tables
from tillwise.operators import baskets as B
from tillwise.operators import descriptive as D
from tillwise.operators import features as FE
from tillwise.operators import lines as L
from tillwise.sources import validation as V
from tillwise.sources.tables import FEED_COLUMNS, read_inputs


@pytest.fixture(scope="module")
def raw(spark):
    return raw_tables(spark)


@pytest.fixture(scope="module")
def lines(raw):
    return L.enrich(L.line_items(raw.feed, raw.catalog, raw.register)).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_line_count_and_tokens(lines):
    rows = lines.where("invoice_no = 'I8'").orderBy("line_no").collect()
    assert [r.product_id for r in rows] == ["P2", "", "p1", ""]
    assert [r.line_no for r in rows] == [1, 2, 3, 4]
    assert lines.count() == 15
    null_list = lines.where("invoice_no = 'I5'").collect()
    assert len(null_list) == 1 and null_list[0].product_id is None and null_list[0].line_no == 1
    assert lines.where("invoice_no = 'I7'").count() == 0


def test_dates_and_derived_columns(lines):
    i2 = lines.where("invoice_no = 'I2'").first()
    assert i2.invoice_date == dt.date(2024, 8, 6)
    assert (i2.month, i2.weekday, i2.year) == ("2024-08", "Tuesday", 2024)
    bands = as_dict(lines.select("customer_id", "age_group").distinct(), "customer_id", "age_group")
    assert bands == {"C1": "<=18", "C2": "46-60", "C3": None, "C9": None, "C4": "19-30"}


def test_kpis(lines):
    k = D.kpi_overview(lines).first()
    assert k.total_revenue == Decimal("131.00")
    assert (k.total_orders, k.total_customers) == (7, 5)
    assert k.avg_basket_size == pytest.approx(15 / 7)
    assert k.avg_basket_value == pytest.approx(131 / 7)


def test_breakdowns(lines):
    malls = D.revenue_by_mall(lines).collect()
    assert [(r["rank"], r.shopping_mall, r.revenue) for r in malls] == [
        (1, "North", Decimal("75.50")), (2, "South", Decimal("55.50"))]
    assert as_dict(D.revenue_by_category(lines), "category", "revenue") == {
        "Toys": Decimal("80.00"), "Books": Decimal("51.00")}
    assert as_dict(D.revenue_by_payment(lines), "payment_method", "revenue") == {
        "Cash": Decimal("55.50"), "Credit Card": Decimal("45.50"), "Mobile Payment": Decimal("20.00")}
    assert as_dict(D.revenue_by_month(lines), "month", "revenue") == {
        "2024-08": Decimal("75.50"), "2024-09": Decimal("55.50")}
    days = {r.weekday: (r.day_order, r.revenue) for r in D.revenue_by_weekday(lines).collect()}
    assert days == {"Monday": (1, Decimal("40.00")), "Tuesday": (2, Decimal("45.50")),
                    "Saturday": (6, Decimal("20.00")), "Sunday": (7, Decimal("25.50"))}


def test_shares_sum_to_one(lines):
    shares = D.category_revenue_share(lines).collect()
    assert sum(r.share for r in shares) == pytest.approx(1.0)
    ms = D.mall_revenue_share(lines).orderBy("rank").collect()
    assert ms[-1].cumulative_share == pytest.approx(1.0)


def test_customer_features(lines):
    f = {r.customer_id: r for r in FE.customer_features(lines).collect()}
    assert set(f) == {"C1", "C2", "C3", "C4", "C9"}
    c1, c2, c3, c4, c9 = f["C1"], f["C2"], f["C3"], f["C4"], f["C9"]
    assert (c1.recency, c1.frequency, c1.monetary) == (29, 2, Decimal("55.50"))
    assert c1.share_books == pytest.approx(35.5 / 55.5) and c1.share_toys == pytest.approx(20 / 55.5)
    assert (c1.mall_preference, c1.payment_preference) == ("South", "Cash")
    assert (c2.recency, c2.mall_preference, c2.payment_preference) == (3, "North", "Credit Card")
    assert (c3.recency, c3.monetary, c3.share_books, c3.age) == (2, Decimal("0.00"), None, 101)
    assert (c4.age, c4.gender, c4.share_toys, c4.recency) == (30, "Male", 1.0, 1)
    assert (c9.share_books, c9.payment_preference, c9.age) == (1.0, None, None)


def test_preferences_count_lines(lines):
    pref = {r.customer_id: (r.mall_preference, r.lines) for r in FE.mall_preference(lines).collect()}
    assert pref["C1"] == ("South", 3)
    assert pref["C2"] == ("North", 2)


def test_baskets(lines):
    shape = B.basket_shape(B.basket_sets(lines)).first()
    assert (shape.baskets, shape.products) == (6, 5)
    i8 = B.basket_sets(lines).where("invoice_no = 'I8'").first()
    assert i8["items"] == ["P2", "p1"] and i8["size"] == 2
    q = {(r.invoice_no, r.product_id): r.quantity for r in B.basket_quantities(lines).collect()}
    assert q[("I2", "P1")] == 2 and q[("I8", "")] == 2


def test_unknown_tokens(lines):
    got = {r.product_id: (r.lines, r.invoices) for r in D.unknown_product_tokens(lines).collect()}
    assert got == {"P9": (1, 1), "p1": (1, 1)}


def test_quarantine(raw):
    q = sorted((r.invoice_no, r.reason) for r in L.quarantined_rows(raw.feed).collect())
    assert q == [("I2", "repeat"), ("I7", "bad_invoice_date")]


def test_validation(raw):
    checks = {(r.table_name, r.check_name): r.failing for r in V.source_validation(raw).collect()}
    assert checks[("invoice_feed", "rows")] == 9
    assert checks[("invoice_feed", "exact_repeats")] == 1
    assert checks[("invoice_feed", "bad_invoice_date")] == 1
    assert checks[("invoice_feed", "unknown_customer_id")] == 1
    assert checks[("invoice_feed", "empty_tokens")] == 2
    assert checks[("invoice_feed", "unknown_product_tokens")] == 2
    assert checks[("shopper_register", "exact_repeats")] == 1
    assert checks[("shopper_register", "conflicting_customer_ids")] == 1
    assert checks[("shopper_register", "age_out_of_range")] == 1


def test_histogram_edges(spark):
    df = spark.createDataFrame([("M", i) for i in range(11)], "shopping_mall string, age int")
    counts = [r.line_count for r in D.age_histogram_by_mall(df, 5).orderBy("bin").collect()]
    assert counts == [2, 2, 2, 2, 3]
    const = spark.createDataFrame([("M", 7), ("M", 7)], "shopping_mall string, age int")
    rows = D.age_histogram_by_mall(const, 5).orderBy("bin").collect()
    assert rows[0].bin_low == 6.5 and rows[-1].bin_high == 7.5 and sum(r.line_count for r in rows) == 2


def test_crosstab_zero_cells(spark):
    df = spark.createDataFrame([("F", "Books"), ("M", "Toys"), (None, "Toys")], "gender string, category string")
    got = {(r.gender, r.category): r.line_count for r in D.gender_category_crosstab(df).collect()}
    assert got == {("F", "Books"): 1, ("F", "Toys"): 0, ("M", "Books"): 0, ("M", "Toys"): 1}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_kept_and_quarantined_rows_rebuild_the_feed(spark, data_root, dataset):
    """The distinct valid rows plus the set-aside rows are the feed, as a
    multiset, and the kept rows equal the plain distinct of the valid feed."""
    feed = read_inputs(spark, f"{data_root}/{dataset}").feed.select(*FEED_COLUMNS)
    copies = L.feed_row_copies(feed)
    kept = L.valid_rows_from_copies(copies)
    rebuilt = kept.unionByName(L.quarantine_from_copies(copies).drop("reason"))
    assert rebuilt.exceptAll(feed).count() == 0 and feed.exceptAll(rebuilt).count() == 0
    plain = L.valid_feed_rows(feed)
    assert kept.exceptAll(plain).count() == 0 and plain.exceptAll(kept).count() == 0
