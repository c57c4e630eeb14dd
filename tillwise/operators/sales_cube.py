"""Daily sales per mall, product and payment method: one table that answers every revenue report.

The cube leaves out who bought and on which invoice, so it grows with days and products sold, not with invoices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import month_text, revenue_sum, weekday_name

CUBE_KEYS = ["invoice_date", "shopping_mall", "category", "product_id", "payment_method"]


def daily_sales_cube(lines: DataFrame) -> DataFrame:
    """Units and revenue of the enriched lines per day, mall, product and payment method.

    Null is a value of its own in each of them, so no line is lost.  A product has one category, null if it is not in
    the catalogue.
    """
    return lines.groupBy(*CUBE_KEYS).agg(F.count(F.lit(1)).alias("units"), revenue_sum().alias("revenue"))


def cube_lines(cube: DataFrame) -> DataFrame:
    """The cube with the column names of enriched lines, so that revenue reports can be taken from either."""
    return cube.select(*CUBE_KEYS, F.col("units").alias("quantity"), F.col("revenue").alias("line_amount"),
                       month_text("invoice_date").alias("month"), weekday_name("invoice_date").alias("weekday"))
