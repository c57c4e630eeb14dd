"""Reports follow inputs that change within a session, and odd inputs get defined results."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from tillwise.operators import descriptive, segmentation
from tillwise.plans import reports
from tillwise.session import full_path


def test_mining_follows_a_changed_feed(spark, data_root, tmp_path):
    for name in ("invoice_feed", "shopper_register", "catalog_products"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    before = reports.frequent_itemsets(spark, str(tmp_path)).agg(F.max("freq")).first()[0]
    half = spark.read.parquet(f"{data_root}/sf0.001/invoice_feed.parquet").where(F.crc32("invoice_no") % 2 == 0).toPandas()
    half["received_at"] = half["received_at"].astype("datetime64[us]")
    half.to_parquet(tmp_path / "invoice_feed.parquet", index=False)
    spark.catalog.refreshByPath(str(tmp_path))
    after = reports.frequent_itemsets(spark, str(tmp_path)).agg(F.max("freq")).first()[0]
    assert after < 0.75 * before


def test_kmeans_with_fewer_points_than_clusters(spark):
    points = spark.createDataFrame([(f"C{i}", float(i % 2), float(i % 2), 1.0) for i in range(8)], "customer_id string, x double, monetary double, recency double")
    labels, centres = segmentation.kmeans(points, 3, ["x", "monetary", "recency"])
    assert {r.cluster for r in labels.collect()} == {0, 1} and len(centres) == 2


def test_sketches_count_an_empty_id(spark):
    lines = spark.createDataFrame([("HBR", "2025-01", ""), ("HBR", "2025-01", None)], "shopping_mall string, month string, customer_id string")
    assert round(descriptive.approx_customers_by_mall_month(lines).first()["customers_estimate"]) == 1


def test_remote_paths_stay_as_they_are():
    assert full_path("hdfs:///data/retail/") == "hdfs:///data/retail"
    assert full_path("/data/../retail") == "/retail"
