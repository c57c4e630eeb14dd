"""Input checks and profiles of the raw tables.

Each table is checked in one aggregate pass (conditional counts), plus one
distinct count for exact repeats and anti-joins for keys missing from the
dimensions.  Results are long tables, one row per (table, check) or
(table, column), so every check is listed even at 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.columns import is_bad_invoice_date, strip_white_space
from tillwise.sources.tables import CATALOG, FEED, FEED_COLUMNS, REGISTER, RawTables


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _long_rows(table: str, wide: DataFrame, names: list[str], key: str, value: str) -> DataFrame:
    return wide.select(F.lit(table).alias("table_name"),
                       F.inline(F.array(*[F.struct(F.lit(n).alias(key), F.col(n).cast("long").alias(value))
                                          for n in names])))


def source_validation(raw: RawTables) -> DataFrame:
    """Failing-row counts per table and named check."""
    feed, register, catalog = raw.feed, raw.register, raw.catalog
    known_customers = register.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    unknown_customer = feed.where(F.col("customer_id").isNotNull()).join(known_customers, "customer_id", "left_anti")
    tokens = (feed.select(*FEED_COLUMNS).distinct()
              .select(F.explode(F.split("product_id_list", ",", -1)).alias("t"))
              .select(strip_white_space("t").alias("product_id")))
    unknown_tokens = tokens.where(F.col("product_id") != "").join(
        catalog.select("product_id"), "product_id", "left_anti")
    feed_checks = feed.agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(is_bad_invoice_date("invoice_date")).alias("bad_invoice_date"),
        _count_if(F.col("invoice_date").isNull()).alias("null_invoice_date"),
        _count_if(F.col("customer_id").isNull()).alias("null_customer_id"),
        _count_if(F.col("product_id_list").isNull()).alias("null_product_list"),
    ).select(
        "rows",
        (F.col("rows") - feed.select(*FEED_COLUMNS).distinct().agg(F.count(F.lit(1))).scalar()).alias("exact_repeats"),
        "bad_invoice_date", "null_invoice_date", "null_customer_id",
        unknown_customer.agg(F.count(F.lit(1))).scalar().alias("unknown_customer_id"),
        "null_product_list",
        tokens.agg(_count_if(F.col("product_id") == "")).scalar().alias("empty_tokens"),
        unknown_tokens.agg(F.count(F.lit(1))).scalar().alias("unknown_product_tokens"),
    )
    conflicting = (register.distinct().groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") >= 2))
    register_checks = register.agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("gender").isNull()).alias("null_gender"),
        _count_if(F.col("age").isNull()).alias("null_age"),
        _count_if(F.col("age").isNotNull() & ((F.col("age") < 1) | (F.col("age") > 100))).alias("age_out_of_range"),
    ).select(
        "rows",
        (F.col("rows") - register.distinct().agg(F.count(F.lit(1))).scalar()).alias("exact_repeats"),
        conflicting.agg(F.count(F.lit(1))).scalar().alias("conflicting_customer_ids"),
        "null_gender", "null_age", "age_out_of_range",
    )
    catalog_checks = catalog.agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("price").isNull()).alias("null_price"),
        _count_if(F.col("category").isNull()).alias("null_category"),
    )
    return (_long_rows(FEED, feed_checks, feed_checks.columns, "check_name", "failing")
            .unionByName(_long_rows(REGISTER, register_checks, register_checks.columns, "check_name", "failing"))
            .unionByName(_long_rows(CATALOG, catalog_checks, catalog_checks.columns, "check_name", "failing")))


def _type_name(dt: T.DataType) -> str:
    return {"integer": "int"}.get(dt.typeName(), dt.typeName())


def _profile(name: str, df: DataFrame) -> DataFrame:
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in df.columns])
    return counts.select(
        F.lit(name).alias("table_name"),
        F.col("__rows").cast("long").alias("row_count"),
        F.inline(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(_type_name(f.dataType)).alias("data_type"),
                                    F.col(f.name).cast("long").alias("non_null_count")) for f in df.schema.fields])),
    ).select("table_name", "column_name", "data_type", "row_count", "non_null_count")


def table_profile(raw: RawTables) -> DataFrame:
    """Row count and, per column, type and non-null count of each input."""
    return (_profile(FEED, raw.feed).unionByName(_profile(REGISTER, raw.register))
            .unionByName(_profile(CATALOG, raw.catalog)))


def _nulls(name: str, df: DataFrame) -> DataFrame:
    def missing(f: T.StructField):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()
    counts = df.agg(*[_count_if(missing(f)).alias(f.name) for f in df.schema.fields])
    return _long_rows(name, counts, df.columns, "column_name", "null_count")


def null_counts(raw: RawTables) -> DataFrame:
    """Missing values (null, or NaN for doubles) per column of each input."""
    return (_nulls(FEED, raw.feed).unionByName(_nulls(REGISTER, raw.register))
            .unionByName(_nulls(CATALOG, raw.catalog)))
