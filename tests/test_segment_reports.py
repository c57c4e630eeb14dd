"""Reports over segments equal SQL over the same labels, and an empty feed gives empty results."""

from __future__ import annotations

import shutil

import duckdb
import numpy as np
import pytest

from tests.conftest import assert_same_rows
from tillwise.operators.features import FEATURE_COLUMNS
from tillwise.plans import analysis, reports
from tillwise.plans.reference_sql import over_lines
from tillwise.plans.segments import segment_run

# Over the line items (enriched_lines) and the segmented customers (segments).
SQL = {
    "lines_with_cluster": "SELECT invoice_no, line_no, customer_id, product_id, category, shopping_mall, line_amount, month, cluster "
                          "FROM enriched_lines JOIN segments USING (customer_id)",
    "segment_summary": "SELECT cluster, count(DISTINCT customer_id), count(DISTINCT invoice_no), sum(coalesce(line_amount, 0)) AS r, "
                       "r / sum(r) OVER () FROM enriched_lines JOIN segments USING (customer_id) GROUP BY cluster",
    "segment_mall_month_revenue": "SELECT cluster, shopping_mall, month, sum(coalesce(line_amount, 0)), count(DISTINCT invoice_no), "
                                  "count(DISTINCT customer_id) FROM enriched_lines JOIN segments USING (customer_id) "
                                  "WHERE shopping_mall IS NOT NULL AND month IS NOT NULL GROUP BY ALL",
    "cluster_mall_share": "SELECT cluster, shopping_mall, sum(coalesce(line_amount, 0)) AS r, r / sum(r) OVER (PARTITION BY cluster) "
                          "FROM enriched_lines JOIN segments USING (customer_id) WHERE shopping_mall IS NOT NULL GROUP BY cluster, shopping_mall",
    "rfm_points": "SELECT customer_id, recency, frequency, monetary, CAST(cluster AS VARCHAR) FROM segments",
    "cluster_profiles": f"SELECT cluster, count(*), {', '.join(f'avg({c})' for c in FEATURE_COLUMNS)} FROM segments GROUP BY cluster",
}


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def duck(spark, folder, tmp_path_factory):
    path = tmp_path_factory.mktemp("segments") / "segments.parquet"
    segment_run(spark, folder).segments.write.parquet(str(path))
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("invoice_feed", "shopper_register", "catalog_products"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    con.execute(f"CREATE VIEW segments AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_segment_report_matches_sql(spark, folder, duck, name):
    assert_same_rows(getattr(reports, name)(spark, folder).collect(), duck.execute(over_lines(SQL[name])).fetchall(), name)


def test_scorecard_joins_features_segment_and_projection(spark, folder):
    card = reports.customer_scorecard(spark, folder).toPandas().set_index("customer_id").sort_index()
    points = reports.pca_projection(spark, folder).toPandas().set_index("customer_id").sort_index()
    assert card.index.equals(points.index) and (card.cluster == points.cluster).all()
    assert np.allclose(card[["pc1", "pc2"]], points[["pc1", "pc2"]])


def test_quantiles_are_near_the_exact_ones(spark, folder, duck):
    exact = dict(duck.execute(over_lines(
        "SELECT shopping_mall, quantile_disc(v, [0.5, 0.9, 0.99]) FROM (SELECT shopping_mall, invoice_no, CAST(sum(coalesce(line_amount, 0)) AS DOUBLE) AS v "
        "FROM enriched_lines WHERE shopping_mall IS NOT NULL GROUP BY ALL) GROUP BY shopping_mall")).fetchall())
    got = {(m, q): value for m, q, value in reports.basket_value_quantiles(spark, folder).collect()}
    assert got == {(m, q): pytest.approx(v, rel=0.01) for m, values in exact.items() for q, v in zip((0.5, 0.9, 0.99), values)}


def test_whole_run_writes_what_it_reports(spark, folder):
    counts = {r.output: r.row_count for r in analysis.analysis_run(spark, folder).collect()}
    assert counts["line_items"] == reports.enriched_lines(spark, folder).count()
    assert counts["customer_features"] == counts["customer_segments"] == segment_run(spark, folder).segments.count()
    assert counts["association_rules_export"] == reports.strong_rules(spark, folder).count()


def test_an_empty_feed_gives_empty_results(spark, folder, tmp_path):
    for name in ("shopper_register", "catalog_products"):
        shutil.copyfile(f"{folder}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{folder}/invoice_feed.parquet").limit(0).write.parquet(f"{tmp_path}/invoice_feed.parquet")
    for report in (reports.kmeans_clusters, reports.pca_explained_variance, reports.kmeans_sweep, reports.customer_segments,
                   reports.pca_projection, reports.customer_silhouettes, reports.cluster_profiles, reports.strong_rules,
                   reports.rules_by_mall, reports.segment_rules, reports.daily_sales_cube, reports.customer_features_export):
        assert report(spark, str(tmp_path)).count() == 0, report.__name__
