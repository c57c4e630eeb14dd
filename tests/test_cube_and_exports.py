"""The sales cube answers revenue reports, follows its inputs, and CSV exports read back exactly."""

from __future__ import annotations

import glob
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tillwise.operators import descriptive as D
from tillwise.operators.sales_cube import cube_lines, daily_sales_cube
from tillwise.plans import reports
from tillwise.plans.inputs import enriched
from tillwise.sources import csv_io
from tillwise.sources.tables import read_csv_table

FROM_CUBE = [D.revenue_by_mall, D.mall_revenue_share, D.revenue_by_category, D.category_revenue_share, D.revenue_by_product,
             D.top_products_per_category, D.top_products_matrix, D.revenue_by_payment, D.revenue_by_month,
             D.revenue_by_weekday, D.mall_category_revenue, D.category_month_revenue]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_reports_from_the_cube_equal_those_from_lines(spark, data_root, dataset):
    lines = enriched(spark, f"{data_root}/{dataset}").persist()
    cube = daily_sales_cube(lines).persist()
    assert cube.agg(F.sum("units")).first()[0] == lines.count()
    for report in FROM_CUBE:
        assert_same_rows(report(cube_lines(cube)).collect(), report(lines).collect(), report.__name__)
    lines.unpersist()


def test_the_cube_is_written_once_for_each_state_of_the_inputs(spark, data_root, tmp_path):
    for name in ("invoice_feed", "shopper_register", "catalog_products"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    first = reports.daily_sales_cube(spark, str(tmp_path))
    assert reports.daily_sales_cube(spark, str(tmp_path)).inputFiles() == first.inputFiles()
    feed = spark.read.parquet(f"{data_root}/sf0.001/invoice_feed.parquet").limit(10).toPandas()
    feed["received_at"] = feed["received_at"].astype("datetime64[us]")
    feed.to_parquet(tmp_path / "invoice_feed.parquet", index=False)
    spark.catalog.refreshByPath(str(tmp_path))
    assert reports.daily_sales_cube(spark, str(tmp_path)).agg(F.sum("units")).first()[0] < first.agg(F.sum("units")).first()[0]


def test_awkward_text_comes_back_from_csv(spark, tmp_path):
    # Made-up text with everything that CSV or the escapes could confuse.
    texts = [None, "", " ", "a,b", '"', '""', '\\"', "\n", "\r\n", "\\n", "\\\\n", "\\", "\\\\", "x\\", "\t x ", "line\nbreak\\n\\\n", " "]
    table = spark.createDataFrame([(i, t, 0.1 * i) for i, t in enumerate(texts)], "i int, t string, d double")
    path = f"{tmp_path}/text"
    assert sorted(csv_io.exported(table, path).collect()) == sorted(table.collect())
    for part in glob.glob(f"{path}/part-*.csv"):
        with open(part, newline="") as file:
            assert file.readline() == "i,t,d\n"
    assert csv_io.exported(table.limit(0), path).count() == 0
    with open(glob.glob(f"{path}/part-*.csv")[0]) as file:
        assert file.read() == "i,t,d\n"


def test_several_tasks_read_one_large_file(spark, tmp_path):
    table = spark.range(20_000).select("id", F.concat(F.lit("a\n\\n,"), "id").alias("text"))
    csv_io.write_csv_table(table.coalesce(1), f"{tmp_path}/large")
    assert len(glob.glob(f"{tmp_path}/large/part-*.csv")) == 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        back = csv_io.read_written_csv(spark, f"{tmp_path}/large", table.schema)
        assert back.rdd.getNumPartitions() > 3
        assert back.exceptAll(table).isEmpty() and back.count() == 20_000
        assert read_csv_table(spark, f"{tmp_path}/large").rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_line_breaks_in_foreign_files_are_read_where_asked(spark, tmp_path):
    (tmp_path / "one.csv").write_text('Product id,Name\nP1,"two\nlines"\n')
    rows = read_csv_table(spark, f"{tmp_path}/one.csv", line_breaks=True).collect()
    assert [tuple(r) for r in rows] == [("P1", "two\nlines")]


def test_exported_segments_equal_the_run(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    exported, segments = reports.customer_segments_export(spark, data_dir), reports.customer_segments(spark, data_dir)
    assert exported.columns == segments.columns and exported.count() == segments.count()
    assert exported.exceptAll(segments).isEmpty()
