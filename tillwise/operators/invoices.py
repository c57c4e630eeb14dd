"""Invoice versions and feed timeliness.

The feed re-delivers rows (exact copies) and sends corrections (same
invoice number, later arrival).  ``merge_versions`` keeps every distinct row
once in a history table keyed by invoice number; ``current_versions`` picks
the newest version per invoice.  Both are order-independent and idempotent:
merging the same delivery twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import month_text, parse_invoice_date, utc_date
from tillwise.operators.lines import catalogue_prices, distinct_feed_rows, explode_products
from tillwise.sources.tables import FEED_COLUMNS

# Columns compared, in order, to pick the current version of an invoice.
VERSION_ORDER = ["received_at", "product_id_list", "customer_id", "invoice_date", "shopping_mall", "payment_method"]


def unseen_rows(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """The distinct rows of a delivery that are not yet stored (an anti-join on the whole row)."""
    incoming = distinct_feed_rows(delivery)
    return incoming.join(history, [incoming[c].eqNullSafe(history[c]) for c in FEED_COLUMNS], "left_anti")


def merge_versions(history: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """History of distinct invoice rows after merging a delivery.

    The history keeps every version, so an older one can never overwrite a
    newer one.
    """
    if history is None:
        return distinct_feed_rows(delivery)
    return history.unionByName(unseen_rows(history, delivery))


def current_versions(history: DataFrame) -> DataFrame:
    """One row per invoice: the newest version, with the number of versions.

    The newest is the largest (received_at, product_id_list, customer_id,
    invoice_date, shopping_mall, payment_method), nulls lowest; a plain
    ``max`` over that struct is order-independent and combines map-side.
    """
    rows = distinct_feed_rows(history)  # by invoice, so that its versions meet without another shuffle
    best = rows.groupBy("invoice_no").agg(
        F.max(F.struct(*VERSION_ORDER)).alias("v"), F.count(F.lit(1)).alias("versions"))
    return best.select("invoice_no", "v.customer_id", "v.product_id_list", "v.invoice_date",
                       "v.shopping_mall", "v.payment_method", "v.received_at", "versions")


def feed_arrival_lag(feed: DataFrame) -> DataFrame:
    """Days from sale to arrival per mall, with each lag's share of the mall."""
    rows = feed.select(*FEED_COLUMNS).distinct()
    sale = parse_invoice_date("invoice_date")
    dated = rows.where(sale.isNotNull() & F.col("shopping_mall").isNotNull())
    lags = dated.select("shopping_mall", F.datediff(utc_date("received_at"), sale).cast("int").alias("lag_days"))
    per = lags.groupBy("shopping_mall", "lag_days").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("shopping_mall"))
    return per.select("shopping_mall", "lag_days", "rows", (F.col("rows") / total).alias("share"))


def revenue_restatements(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each month's revenue as it stood at the end of every later month in which rows arrived.

    An invoice's newest version as of a month is the newest of the last month in which it arrived, so a version counts from
    its own month of arrival and is taken back in the month of the next one.  Each arrival therefore adds one row and
    removes at most one, and no state of the feed is built as a whole.  These changes are summed per product before they
    are priced, and again per month, before running totals over the months give the states.
    """
    arrived = feed.where("received_at is not null").groupBy("invoice_no", month_text(utc_date("received_at")).alias("as_of"))
    versions = arrived.agg(F.max(F.struct(*VERSION_ORDER)).alias("v")).select(
        "invoice_no", "as_of", F.struct("v.product_id_list", month_text(parse_invoice_date("v.invoice_date")).alias("month")).alias("v"))
    replaced = versions.withColumn("before", F.lag("v").over(Window.partitionBy("invoice_no").orderBy("as_of")))
    steps = replaced.select("as_of", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("v")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("v")))).alias("step"))
    tokens = explode_products(steps.where("step.v is not null").select("as_of", "step.sign", "step.v.month", "step.v.product_id_list"))
    units = tokens.groupBy("month", "as_of", "product_id").agg(
        F.sum("sign").alias("units"), F.sum(F.when(F.col("line_no") == 1, F.col("sign")).otherwise(0)).alias("invoices"))
    # From here on there is at most one row for each two months.
    changes = units.join(catalogue_prices(catalog), "product_id", "left").groupBy("month", "as_of").agg(
        F.sum("invoices").alias("invoices"), F.coalesce(F.sum(F.col("units") * F.col("price")), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    states = changes.select("*", F.collect_set("as_of").over(Window.partitionBy()).alias("states")).where("month is not null")
    later = F.explode(F.filter("states", lambda state: (state >= F.col("as_of")) & (state >= F.col("month"))))
    totals = states.select("month", later.alias("as_of"), "invoices", "revenue").groupBy("month", "as_of").agg(
        F.sum("invoices").alias("invoices"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")).where("invoices > 0")
    earlier = F.lag("revenue").over(Window.partitionBy("month").orderBy("as_of"))
    return totals.select("month", "as_of", "invoices", "revenue", (F.col("revenue") - earlier).cast("decimal(38,2)").alias("change"))
