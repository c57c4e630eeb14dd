"""The line-item fact: one row per product mention in each valid invoice row.

Plan, in the order Spark runs it:

1. exact repeats of a feed row are dropped (one shuffle on the invoice number;
   jobs that also keep the set-aside rows take both from one count of
   copies per row, ``feed_row_copies``);
2. rows whose date text is present but not a real d/M/yyyy date are set
   aside (``quarantined_rows`` returns them with a reason);
3. shopper attributes are joined at invoice-row level, before the explode,
   so the shuffle on customer_id moves rows, not lines.  Adaptive execution
   splits the skewed partition of the walk-in account (``shopper_attributes``
   says what that takes);
4. the product list is split and exploded, each token stripped of
   surrounding white space; empty tokens and repeats stay;
5. the catalogue (a small, fixed dimension that Catalyst broadcasts by its
   file size) adds category and price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import (
    age_band, is_bad_invoice_date, month_text, parse_invoice_date, strip_white_space,
    weekday_name,
)
from tillwise.sources.tables import FEED_COLUMNS

LINE_COLUMNS = [
    "invoice_no", "line_no", "customer_id", "invoice_date", "shopping_mall",
    "payment_method", "received_at", "product_id", "category", "price", "gender", "age",
]

ENRICHED_COLUMNS = LINE_COLUMNS + ["quantity", "line_amount", "year", "month", "weekday", "age_group"]


def _by_invoice(feed: DataFrame) -> DataFrame:
    """The feed's rows with those of an invoice in one partition, where its copies, products and baskets then meet.

    Hardly any row repeats, so combining copies where the feed is read would only fill memory.  A stream keeps
    the partitions of its state.
    """
    rows = feed.select(*FEED_COLUMNS)
    return rows if feed.isStreaming else rows.repartition("invoice_no")


def distinct_feed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows with exact repeats counted once."""
    return _by_invoice(feed).distinct()


def valid_feed_rows(feed: DataFrame) -> DataFrame:
    """Distinct feed rows whose date is null or a real d/M/yyyy date."""
    return distinct_feed_rows(feed.where(~F.coalesce(is_bad_invoice_date("invoice_date"), F.lit(False))))


def feed_row_copies(feed: DataFrame) -> DataFrame:
    """Each distinct feed row once, with its number of copies.

    This one shuffle over the feed yields both the rows the fact is built
    from (``valid_rows_from_copies``) and the set-aside rows
    (``quarantine_from_copies``); a job writing both persists it once
    instead of shuffling the feed twice.
    """
    return _by_invoice(feed).groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def valid_rows_from_copies(copies: DataFrame) -> DataFrame:
    """The distinct feed rows whose date is null or a real d/M/yyyy date."""
    return copies.where(~F.coalesce(is_bad_invoice_date("invoice_date"), F.lit(False))).select(*FEED_COLUMNS)


def quarantine_from_copies(copies: DataFrame) -> DataFrame:
    """Feed rows the load sets aside, as stored, with a reason.

    Every row with a malformed date (copies included) gets
    ``bad_invoice_date``; among the other rows each group of k equal rows
    yields k - 1 rows with reason ``repeat``.  Together with the distinct
    valid rows they make up the feed exactly.
    """
    bad = F.coalesce(is_bad_invoice_date("invoice_date"), F.lit(False))
    # A bad row is repeated once per copy; k equal good rows give k - 1 surplus rows.
    first = F.when(bad, F.lit(1)).otherwise(F.lit(2))
    return (copies.where(bad | (F.col("copies") > 1))
            .select(*FEED_COLUMNS, F.when(bad, F.lit("bad_invoice_date")).otherwise(F.lit("repeat")).alias("reason"),
                    F.explode(F.sequence(first, F.col("copies"))).alias("copy"))
            .select(*FEED_COLUMNS, "reason"))


def quarantined_rows(feed: DataFrame) -> DataFrame:
    """Feed rows the load sets aside (see ``quarantine_from_copies``)."""
    return quarantine_from_copies(feed_row_copies(feed))


def shopper_attributes(register: DataFrame) -> DataFrame:
    """One row per registered customer: its smallest non-null gender and age.

    The register may hold exact copies and customers registered twice; the
    smallest value is order-independent and so repeatable.

    The rebalance gives a join with this table a shuffle of its own.  Without
    it the join reads the aggregate in place, and adaptive execution splits
    skewed keys only where both sides of a join come straight from a shuffle.
    """
    # array_min over the (tiny) set of distinct genders keeps this a hash
    # aggregate; a plain string minimum would sort the register.
    return (
        register.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.array_min(F.collect_set("gender")).alias("gender"), F.min("age").alias("age"))
        .hint("rebalance")
    )


def catalogue_prices(catalog: DataFrame) -> DataFrame:
    """Product dimension with the price as exact money."""
    return catalog.select("product_id", "category", F.col("price").cast("decimal(18,2)").alias("price"))


def explode_products(rows: DataFrame) -> DataFrame:
    """One row per comma-separated token of ``product_id_list``.

    Tokens are stripped of surrounding Unicode white space; empty tokens and
    repeated products stay as rows, and a null list gives one line with a
    null product.  ``line_no`` is the 1-based token position.
    """
    keep = [c for c in rows.columns if c != "product_id_list"]
    exploded = rows.select(*keep, F.posexplode_outer(F.split(F.col("product_id_list"), ",", -1)).alias("pos", "token"))
    return exploded.select(
        *keep,
        F.coalesce(F.col("pos") + 1, F.lit(1)).cast("int").alias("line_no"),
        strip_white_space("token").alias("product_id"),
    )


def line_items(feed: DataFrame, catalog: DataFrame, register: DataFrame) -> DataFrame:
    """The line-item fact with product and shopper attributes.

    Works on a batch feed and on a streaming one; on a stream the distinct
    step is a stateful de-duplication kept in the checkpointed state store.
    """
    return lines_from_rows(valid_feed_rows(feed), catalog, register)


def lines_from_rows(rows: DataFrame, catalog: DataFrame, register: DataFrame) -> DataFrame:
    """Line items from feed rows that are already distinct and validly dated."""
    rows = rows.withColumn("invoice_date", parse_invoice_date("invoice_date"))
    rows = rows.join(shopper_attributes(register), "customer_id", "left")
    lines = explode_products(rows).join(catalogue_prices(catalog), "product_id", "left")
    return lines.select(*LINE_COLUMNS)


def feed_snapshot(feed: DataFrame) -> Column:
    """The recency reference date (latest valid invoice date plus one day) as
    a scalar subquery over the raw feed.

    It equals the latest date over the line items: repeats and the explode do
    not change a maximum, and malformed dates parse to null.  It reads one
    column of the feed instead of rebuilding the fact.
    """
    return feed.agg(F.date_add(F.max(parse_invoice_date("invoice_date")), 1)).scalar()


def enrich(lines: DataFrame) -> DataFrame:
    """Add quantity (always 1), amount, year, month, weekday and age band."""
    return lines.select(
        *LINE_COLUMNS,
        F.lit(1).alias("quantity"),
        (F.col("price") * F.lit(1)).cast("decimal(18,2)").alias("line_amount"),
        F.year("invoice_date").alias("year"),
        month_text("invoice_date").alias("month"),
        weekday_name("invoice_date").alias("weekday"),
        age_band("age").alias("age_group"),
    )


def enriched_lines(feed: DataFrame, catalog: DataFrame, register: DataFrame) -> DataFrame:
    """Line items with the derived analysis columns."""
    return enrich(line_items(feed, catalog, register))
