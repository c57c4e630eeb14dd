"""Skewed accounts, changed column types, small groups with bulk orders, and streams taken up again."""

from __future__ import annotations

import os
import re
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.fixtures import raw_tables
from tillwise.operators import baskets, features, lines
from tillwise.plans import reports
from tillwise.plans.inputs import enriched

TABLES = ("invoice_feed", "shopper_register", "catalog_products")

# Thresholds low enough for small test data to count as skewed.
LOW_SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def low_skew(spark):
    before = {k: spark.conf.get(k) for k in LOW_SKEW}
    for k, v in LOW_SKEW.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def final_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_register_join_splits_the_largest_account(spark, data_root, low_skew):
    fact = reports.fact_lines(spark, f"{data_root}/sf0.01")
    fact.collect()
    assert "skew=true" in final_plan(fact)


def test_customer_features_join_the_register_once_per_customer(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plan = reports.features_of(spark, folder)[1]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_set(gender") == 1
    assert "gender" not in enriched(spark, folder).groupBy("shopping_mall").count()._jdf.queryExecution().optimizedPlan().toString()


def test_features_are_the_same_with_the_register_joined_late(spark):
    raw = raw_tables(spark)
    fact = lines.enrich(lines.line_items(raw.feed, raw.catalog, raw.register))
    late = features.customer_features(fact, shoppers=lines.shopper_attributes(raw.register))
    assert_same_rows(late.collect(), features.customer_features(fact).collect())


def test_customer_features_shuffle_nothing_but_the_number_of_each_invoice(spark):
    raw = raw_tables(spark)
    fact = lines.enrich(lines.line_items(raw.feed, raw.catalog, raw.register))
    found = features.customer_features(fact, shoppers=lines.shopper_attributes(raw.register))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    by_invoice = [x for x in plan.splitlines() if re.search(r"Aggregate\(keys=\[customer_id#\d+, invoice_no#\d+\]", x)]
    assert by_invoice and all("functions=[]" in x for x in by_invoice)


def copy_inputs(data_root, folder):
    for name in TABLES:
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)


def test_a_column_of_another_type_is_named(spark, data_root, tmp_path):
    folder = copy_inputs(data_root, tmp_path)
    register = spark.read.parquet(f"{data_root}/sf0.001/shopper_register.parquet")
    os.remove(tmp_path / "shopper_register.parquet")
    register.withColumn("age", F.col("age").cast("string")).write.parquet(f"{folder}/shopper_register.parquet")
    with pytest.raises(ValueError, match="shopper_register: column age is stored as string, expected int"):
        reports.source_validation(spark, folder)


def test_profiles_show_the_stored_type(spark, data_root, tmp_path):
    folder = copy_inputs(data_root, tmp_path)
    register = spark.read.parquet(f"{data_root}/sf0.001/shopper_register.parquet")
    os.remove(tmp_path / "shopper_register.parquet")
    register.withColumn("age", F.col("age").cast("long")).write.parquet(f"{folder}/shopper_register.parquet")
    assert reports.table_profile(spark, folder).where("column_name = 'age'").first()["data_type"] == "long"


def test_a_bulk_order_in_a_small_group_is_an_error(spark):
    # Made-up malls: one basket of 300 products among a handful.
    bulk = [f"P{i:03d}" for i in range(300)]
    small = spark.createDataFrame([("Corner", bulk), ("Corner", ["P001"])], "shopping_mall string, items array<string>")
    with pytest.raises(ValueError, match="shopping_mall 'Corner'"):
        baskets.grouped_frequent_itemsets(small, ["shopping_mall"], 0.01)


def test_a_stream_is_taken_up_where_it_ended(spark, data_root, tmp_path):
    folder = copy_inputs(data_root, tmp_path)
    os.remove(tmp_path / "invoice_feed.parquet")
    os.mkdir(tmp_path / "invoice_feed.parquet")
    feed = pq.read_table(f"{data_root}/sf0.001/invoice_feed.parquet")
    half = feed.num_rows // 2
    pq.write_table(feed.slice(0, half), f"{folder}/invoice_feed.parquet/part-0.parquet")
    first = reports.stream_line_items(spark, folder).count()
    pq.write_table(feed.slice(half), f"{folder}/invoice_feed.parquet/part-1.parquet")
    both = reports.stream_line_items(spark, folder)
    batches = {os.path.basename(os.path.dirname(f)) for f in both.inputFiles()}
    assert len(batches) >= 2 and both.count() > first
    assert_same_rows(both.collect(), reports.fact_lines(spark, folder).collect())
