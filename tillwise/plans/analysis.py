"""The end-to-end analysis run.

Validates the inputs, builds the line-item fact, and writes
the fact, the customer features, the customer segments and the strong rules
below the run's output folder, each replaced whole on rerun.  Features, segments
and itemsets are shared with the reports over the same state of the inputs.
Returns one row per written output with its row count.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import baskets as B
from tillwise.operators import lines as L
from tillwise.plans import reports
from tillwise.plans.segments import segment_run
from tillwise.session import output_root
from tillwise.sources import csv_io
from tillwise.sources import validation as V
from tillwise.sources.tables import read_inputs


def analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    root = output_root(spark, data_dir)
    raw = read_inputs(spark, data_dir)  # declared schemas: a missing column fails here
    V.source_validation(raw).write.mode("overwrite").parquet(f"{root}/source_validation")
    # One shuffle of the feed serves both the quarantine and the fact.
    copies = L.feed_row_copies(raw.feed).persist(StorageLevel.MEMORY_AND_DISK)
    L.quarantine_from_copies(copies).write.mode("overwrite").parquet(f"{root}/quarantined_invoices")
    L.lines_from_rows(L.valid_rows_from_copies(copies), raw.catalog, raw.register).write.mode(
        "overwrite").parquet(f"{root}/line_items")
    copies.unpersist()

    # The segments are made from the same features.
    segment_run(spark, data_dir).features.write.mode("overwrite").parquet(f"{root}/customer_features")
    segments = reports.customer_segments(spark, data_dir)
    strong = B.strong_rules(B.confident_rules(reports.mined_itemsets(spark, data_dir)))
    csv_io.write_rules_csv(B.export_rows(strong), f"{root}/association_rules")

    counts = [
        ("line_items", spark.read.parquet(f"{root}/line_items").count()),
        ("customer_features", spark.read.parquet(f"{root}/customer_features").count()),
        ("customer_segments", segments.count()),
        ("association_rules_export", csv_io.read_rules_csv(spark, f"{root}/association_rules").count()),
    ]
    return spark.createDataFrame(counts, "output string, row_count long")
