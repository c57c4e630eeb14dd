"""Reading the three inputs from headered CSV exports."""

from __future__ import annotations

import tempfile

import pytest

from tests.fixtures import CATALOG, FEED, REGISTER
from tillwise.operators import descriptive as D
from tillwise.operators import lines as L
from tillwise.sources.tables import header_to_column, read_csv_inputs, read_csv_table


def _write(path: str, header: list[str], rows) -> None:
    import csv
    with open(path, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def test_header_names():
    assert header_to_column("Product id list") == "product_id_list"
    assert header_to_column(" Invoice  no ") == "invoice_no"


def test_csv_inputs_give_the_same_fact(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Columns in a different order from the declared schema, bound by name;
    # the sales export has no arrival time.
    _write(f"{root}/sales.csv", ["Shopping mall", "Invoice no", "Customer id", "Product id list", "Invoice date",
                                 "Payment method"],
           [(r[4], r[0], r[1], r[2], r[3], r[5]) for r in FEED])
    _write(f"{root}/customers.csv", ["Customer id", "Gender", "Age"], REGISTER)
    _write(f"{root}/products.csv", ["Product id", "Category", "Price"], CATALOG)
    raw = read_csv_inputs(spark, f"{root}/sales.csv", f"{root}/customers.csv", f"{root}/products.csv")
    lines = L.enrich(L.line_items(raw.feed, raw.catalog, raw.register))
    assert lines.count() == 15
    assert {r.shopping_mall: str(r.revenue) for r in D.revenue_by_mall(lines).collect()} == {
        "North": "75.50", "South": "55.50"}


def test_missing_column_is_an_error(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(f"{root}/products.csv", ["Product id", "Price"], [("P1", 1.0)])
    from tillwise.sources.tables import CATALOG_SCHEMA
    with pytest.raises(ValueError, match="category"):
        read_csv_table(spark, f"{root}/products.csv", CATALOG_SCHEMA)
