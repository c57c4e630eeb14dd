"""Reports over an input folder, one function per report.

Each function takes a session and the folder holding the three raw tables
(``invoice_feed``, ``shopper_register``, ``catalog_products``), builds what
it needs from them and returns the report as a DataFrame.  Jobs that also
write a table put it below the session's shared working folder
(``spark.checkpoint.dir``) and return the rows read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.columns import parse_invoice_date
from tillwise.operators import baskets as B
from tillwise.operators import descriptive as D
from tillwise.operators import features as FE
from tillwise.operators import invoices as IV
from tillwise.operators import lines as L
from tillwise.operators import profiles as PR
from tillwise.operators import sales_cube as SC
from tillwise.operators import segmentation as SG
from tillwise.plans.inputs import enriched, fact_lines, shoppers, snapshot
from tillwise.plans.kept import kept_table
from tillwise.plans.segments import features_of, scaled_features, segment_run
from tillwise.session import output_root, written
from tillwise.sources import csv_io
from tillwise.sources import validation as V
from tillwise.sources.tables import CATALOG, FEED, read_inputs, read_table, stored_inputs, table_path
from tillwise.streaming import feed_jobs as S

# -- the fact -----------------------------------------------------------------


def line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line-item fact, write it (and the set-aside rows) as tables
    replaced whole on rerun, and return the written fact."""
    raw = read_inputs(spark, data_dir)
    root = output_root(spark, data_dir)
    # One shuffle of the feed serves both outputs.
    copies = L.feed_row_copies(raw.feed).persist(StorageLevel.MEMORY_AND_DISK)
    L.lines_from_rows(L.valid_rows_from_copies(copies), raw.catalog, raw.register).write.mode(
        "overwrite").parquet(f"{root}/line_items")
    L.quarantine_from_copies(copies).write.mode("overwrite").parquet(f"{root}/quarantined_invoices")
    copies.unpersist()
    return spark.read.parquet(f"{root}/line_items")


def enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched(spark, data_dir)


def quarantined_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the set-aside feed rows to the quarantine table and return them."""
    root = output_root(spark, data_dir)
    L.quarantined_rows(read_table(spark, data_dir, FEED)).write.mode("overwrite").parquet(
        f"{root}/quarantined_invoices")
    return spark.read.parquet(f"{root}/quarantined_invoices")


def line_items_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact as a headered CSV folder and return it as read back."""
    path = f"{output_root(spark, data_dir)}/line_items_csv"
    csv_io.write_lines_csv(fact_lines(spark, data_dir), path)
    return csv_io.read_lines_csv(spark, path)


def line_items_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.preview(fact_lines(spark, data_dir), ["invoice_no", "line_no", "received_at"], 5)


# -- input checks ---------------------------------------------------------------


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.source_validation(read_inputs(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.table_profile(stored_inputs(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.null_counts(read_inputs(spark, data_dir))


def unknown_product_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.unknown_product_tokens(enriched(spark, data_dir))


# -- descriptive ----------------------------------------------------------------


def daily_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales per mall, product and payment method; written once for each state of the inputs."""
    return kept_table(spark, data_dir, "daily_sales_cube", lambda: SC.daily_sales_cube(enriched(spark, data_dir)))


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """What revenue reports read: the cube, never the feed."""
    return SC.cube_lines(daily_sales_cube(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dataset_overview(enriched(spark, data_dir))


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.kpi_overview(enriched(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.monthly_kpis(enriched(spark, data_dir))


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest invoice date plus one day (read from the date column of the feed)."""
    feed = read_table(spark, data_dir, FEED)
    return feed.agg(F.date_add(F.max(parse_invoice_date("invoice_date")), 1).alias("snapshot_date"))


def avg_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm = FE.customer_rfm(enriched(spark, data_dir), snapshot(spark, data_dir))
    return rfm.agg(F.count(F.lit(1)).alias("customers"),
                   F.avg(F.col("monetary").cast("double")).alias("avg_customer_value"))


def revenue_by_mall(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.revenue_by_mall(_sales(spark, data_dir))


def transactions_by_mall(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.transactions_by_mall(enriched(spark, data_dir))


def mall_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.mall_revenue_share(_sales(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.revenue_by_category(_sales(spark, data_dir))


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.category_revenue_share(_sales(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.revenue_by_product(_sales(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.top_products_per_category(_sales(spark, data_dir), 10)


def top_products_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.top_products_matrix(_sales(spark, data_dir), 10)


def category_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.category_month_revenue(_sales(spark, data_dir))


def revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.revenue_by_payment(_sales(spark, data_dir))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.revenue_by_month(_sales(spark, data_dir))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.revenue_by_weekday(_sales(spark, data_dir))


def mall_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.mall_month_revenue(enriched(spark, data_dir))


def mall_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.mall_category_revenue(_sales(spark, data_dir))


def customers_by_mall_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.customers_by_mall_month(enriched(spark, data_dir))


def approx_customers_by_mall_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.approx_customers_by_mall_month(enriched(spark, data_dir))


def basket_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.basket_value_quantiles(enriched(spark, data_dir))


def gender_category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.gender_category_crosstab(enriched(spark, data_dir))


def age_group_mall_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.age_group_mall_crosstab(enriched(spark, data_dir))


def age_histogram_by_mall(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.age_histogram_by_mall(enriched(spark, data_dir), 15)


def mall_line_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.mall_line_ages(enriched(spark, data_dir), "HBR")


def distinct_malls(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.distinct_values(enriched(spark, data_dir), "shopping_mall")


# -- customer features ------------------------------------------------------------


def customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.customer_demographics(enriched(spark, data_dir), shoppers(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.customer_rfm(enriched(spark, data_dir), snapshot(spark, data_dir))


def mall_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.mall_preference(enriched(spark, data_dir))


def payment_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.payment_preference(enriched(spark, data_dir))


def customer_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.customer_category_spend(written(FE.category_spend(enriched(spark, data_dir))))


def customer_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.customer_category_share(written(FE.category_spend(enriched(spark, data_dir))))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer feature table, write it keyed by customer_id, and
    return the written rows."""
    path = f"{output_root(spark, data_dir)}/customer_features"
    _, features = features_of(spark, data_dir)
    features.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_features_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer features as a headered CSV folder and return them as read back."""
    _, features = features_of(spark, data_dir)
    return csv_io.exported(features, f"{output_root(spark, data_dir)}/customer_features_csv")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    _, features = features_of(spark, data_dir)
    return FE.feature_matrix(features)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled, _ = scaled_features(spark, data_dir)
    return scaled


# -- baskets and rules --------------------------------------------------------------


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.basket_sets(enriched(spark, data_dir))


def mined_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequent itemsets, mined once for each state of the inputs."""
    return kept_table(spark, data_dir, "frequent_itemsets", lambda: B.frequent_itemsets(_baskets(spark, data_dir), 0.01))


def _mined(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    itemsets = mined_itemsets(spark, data_dir)
    return itemsets, B.association_rules(itemsets, 1.0), B.strong_rules(B.confident_rules(itemsets))


def basket_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.basket_quantities(enriched(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.basket_size_distribution(B.basket_sets(enriched(spark, data_dir), ["shopping_mall"]))


def category_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.category_pair_affinity(enriched(spark, data_dir))


def basket_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _baskets(spark, data_dir)


def basket_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.basket_shape(_baskets(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return mined_itemsets(spark, data_dir).drop("n")


def sampled_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.sampled_frequent_itemsets(_baskets(spark, data_dir), 0.01)


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.top_itemsets(mined_itemsets(spark, data_dir), 10)


def rule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.rule_candidates(mined_itemsets(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.association_rules(mined_itemsets(spark, data_dir), 1.0)


def strong_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mined(spark, data_dir)[2]


def top_strong_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.top_rules(_mined(spark, data_dir)[2], 20)


def rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.rule_labels(_mined(spark, data_dir)[2], 15)


def rule_metric_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.rule_metric_matrix(_mined(spark, data_dir)[2], 10)


def mining_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.mining_counts(*_mined(spark, data_dir))


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.rule_summary(_mined(spark, data_dir)[2])


def top_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    itemsets, rules, _ = _mined(spark, data_dir)
    return B.top_bundle(itemsets, rules)


def association_rules_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the strong rules in rank order as one headered CSV file and
    return the rows read back."""
    path = f"{output_root(spark, data_dir)}/association_rules"
    csv_io.write_rules_csv(B.export_rows(_mined(spark, data_dir)[2]), path)
    return csv_io.read_rules_csv(spark, path)


def _group_rules(baskets: DataFrame, group: str) -> DataFrame:
    itemsets = B.grouped_frequent_itemsets(baskets, [group], 0.01)
    return B.strong_rules(B.confident_rules(itemsets, group_cols=[group])).select(group, *B.RULE_COLUMNS)


def rules_by_mall(spark: SparkSession, data_dir: str) -> DataFrame:
    return _group_rules(B.basket_sets(enriched(spark, data_dir), ["shopping_mall"]), "shopping_mall")


def segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    run = segment_run(spark, data_dir)
    labeled = run.lines.join(run.segments.select("customer_id", "cluster"), "customer_id")
    return _group_rules(B.basket_sets(labeled, ["cluster"]), "cluster")


def monthly_rule_support(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = enriched(spark, data_dir)
    itemsets = B.frequent_itemsets(B.basket_sets(lines), 0.01)
    strong = B.strong_rules(B.confident_rules(itemsets))
    monthly = B.basket_sets(lines, ["month"])
    return B.rule_support_by_period(monthly, strong, "month")


# -- segments -------------------------------------------------------------------------


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled, _ = scaled_features(spark, data_dir)
    labels, _ = SG.kmeans(written(scaled), 5)
    return labels


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_run(spark, data_dir).scores


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers, write the labelled feature table and the fitted
    scaling and centres, and return the written table."""
    run = segment_run(spark, data_dir)
    root = output_root(spark, data_dir)
    run.segments.write.mode("overwrite").parquet(f"{root}/customer_segments")
    run.scaling.write.mode("overwrite").parquet(f"{root}/customer_segments_scaling")
    centres = [(run.best_k, j, c) for j, c in enumerate(run.centres[run.best_k])]
    spark.createDataFrame(centres, "k int, cluster int, centre array<double>").write.mode("overwrite").parquet(
        f"{root}/customer_segments_centres")
    return spark.read.parquet(f"{root}/customer_segments")


def customer_segments_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the segmented customers as a headered CSV folder and return them as read back."""
    return csv_io.exported(segment_run(spark, data_dir).segments, f"{output_root(spark, data_dir)}/customer_segments_csv")


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of days between consecutive invoices per customer segment."""
    run = segment_run(spark, data_dir)
    return PR.repeat_purchase_interval(run.lines, run.segments)


def customer_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    run = segment_run(spark, data_dir)
    labels = run.segments.select("customer_id", F.col("cluster").alias("label"))
    sil = SG.silhouettes(run.scaled, labels, [run.best_k], ["label"])
    return sil.select("customer_id", "cluster", "a", "b", "silhouette")


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    run = segment_run(spark, data_dir)
    return SG.silhouette_estimate(run.scaled, run.segments.select("customer_id", "cluster"), run.best_k, 10_000)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.cluster_profiles(segment_run(spark, data_dir).segments)


def normalized_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.normalized_cluster_profiles(PR.cluster_profiles(segment_run(spark, data_dir).segments))


def cluster_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    run = segment_run(spark, data_dir)
    return PR.cluster_share(run.lines, run.segments, "category")


def cluster_mall_share(spark: SparkSession, data_dir: str) -> DataFrame:
    run = segment_run(spark, data_dir)
    return PR.cluster_share(run.lines, run.segments, "shopping_mall")


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.rfm_histograms(segment_run(spark, data_dir).segments, 20)


def rfm_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.rfm_points(segment_run(spark, data_dir).segments)


def lines_with_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    run = segment_run(spark, data_dir)
    return PR.lines_with_cluster(run.lines, run.segments)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    run = segment_run(spark, data_dir)
    return PR.segment_summary(run.lines, run.segments)


def segment_mall_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    run = segment_run(spark, data_dir)
    return PR.segment_mall_month_revenue(run.lines, run.segments)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    run = segment_run(spark, data_dir)
    scores, _ = SG.pca(run.scaled, 3)
    return scores.join(run.segments.select("customer_id", "cluster"), "customer_id").select(
        "customer_id", "pc1", "pc2", "pc3", "cluster")


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled, _ = scaled_features(spark, data_dir)
    return SG.pca(scaled, 3)[1]


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    run = segment_run(spark, data_dir)
    scores, _ = SG.pca(run.scaled, 3)
    return run.segments.join(scores.select("customer_id", "pc1", "pc2"), "customer_id").select(
        *FE.CUSTOMER_FEATURE_COLUMNS, "k", "cluster", "pc1", "pc2")


# -- invoice versions --------------------------------------------------------------------


def current_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the invoice history table and return the current
    version of each invoice.  Rows that are already stored change nothing."""
    history = S.invoice_history(spark, _stream_paths(spark, data_dir, "invoice_history").output)
    finished = history.batches()
    feed = read_table(spark, data_dir, FEED)
    if finished:
        history.merge(written(IV.unseen_rows(history.rows(), feed)), finished[-1] + 1, DataFrame.unionByName)
    else:
        history.merge(feed, 0, IV.merge_versions)
    return IV.current_versions(history.rows())


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's revenue changed as late invoices and corrections arrived."""
    return IV.revenue_restatements(read_table(spark, data_dir, FEED), read_table(spark, data_dir, CATALOG))


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return IV.feed_arrival_lag(read_table(spark, data_dir, FEED))



# -- streaming ---------------------------------------------------------------------------


def _stream_paths(spark: SparkSession, data_dir: str, name: str) -> S.StreamPaths:
    """The output and checkpoint folder of a streaming job over one feed.

    Every run of the job uses the same folder, so a run that was stopped is
    taken up where it ended, and later runs read only the files that are new.
    A feed kept as one single file is replaced as a whole when it changes;
    each state of such a file is a feed of its own.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, FEED))
    single = files.where(F.col("path").endswith(f"/{FEED}.parquet")).select(
        F.hex(F.xxhash64("length", "modificationTime"))).first()
    run = f"{output_root(spark, data_dir)}/streams/{name}" + (f"-{single[0].lower()}" if single else "")
    return S.StreamPaths(output=f"{run}/tables", checkpoint=f"{run}/checkpoints")


def stream_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the fact table until it is drained; return the fact."""
    paths = _stream_paths(spark, data_dir, "line_items")
    S.start_line_items(spark, data_dir, paths).awaitTermination()
    return S.read_line_items(spark, paths)


def stream_current_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _stream_paths(spark, data_dir, "current_invoices")
    S.start_current_invoices(spark, data_dir, paths).awaitTermination()
    return S.read_current_invoices(spark, paths)


def stream_mall_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _stream_paths(spark, data_dir, "mall_month")
    keys = ["shopping_mall", "month"]
    S.await_all(S.start_rollup(spark, data_dir, paths, "mall_month", keys))
    return S.read_rollup(spark, paths, "mall_month", keys, [T.StringType(), T.StringType()]).select(
        *keys, "revenue", "invoices")


def stream_daily_mall_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _stream_paths(spark, data_dir, "daily_mall")
    keys = ["shopping_mall", "invoice_date"]
    S.await_all(S.start_rollup(spark, data_dir, paths, "daily_mall", keys))
    return S.read_rollup(spark, paths, "daily_mall", keys, [T.StringType(), T.DateType()]).select(
        *keys, "revenue", "invoices", "lines")


def incremental_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _stream_paths(spark, data_dir, "customer_features")
    S.await_all(S.start_customer_features(spark, data_dir, paths))
    return S.read_customer_features(spark, paths)
