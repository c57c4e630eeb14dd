"""Shared first steps of every job: read the inputs and build the fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import lines as L
from tillwise.sources.tables import CATALOG, FEED, REGISTER, read_inputs, read_table


def fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line-item fact of an input folder (not yet enriched)."""
    raw = read_inputs(spark, data_dir)
    return L.line_items(raw.feed, raw.catalog, raw.register)


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched line-item fact of an input folder."""
    return L.enrich(fact_lines(spark, data_dir))


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender and age of each registered customer, one row per customer."""
    return L.shopper_attributes(read_table(spark, data_dir, REGISTER))


def snapshot(spark: SparkSession, data_dir: str) -> Column:
    """Latest invoice date plus one day, from one column of the raw feed."""
    return L.feed_snapshot(read_table(spark, data_dir, FEED))


def input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Changes whenever a file of the inputs is added, removed or rewritten."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([f"{data_dir}/{name}.parquet" for name in (FEED, REGISTER, CATALOG)]))
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum(state)).first())
