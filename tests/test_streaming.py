"""Streaming jobs end equal to their batch counterparts, across restarts.

The feed is cut into files in arrival order; an exact copy of an early row
is appended to the last file (a late re-delivery).  Each job first drains
the first two files, is stopped, and is started again from its checkpoint
after the other files arrive; it must end with the batch result.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import assert_same_rows
from tillwise.operators import descriptive as D
from tillwise.operators import features as FE
from tillwise.operators import invoices as IV
from tillwise.operators import lines as L
from tillwise.plans import reports
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.tables import CATALOG, CATALOG_SCHEMA, FEED_COLUMNS, FEED_SCHEMA, REGISTER, REGISTER_SCHEMA, read_inputs
from tillwise.streaming import feed_jobs as S


@pytest.fixture(scope="module")
def feed_parts(data_root):
    """The sf0.001 feed in four files, in arrival order, plus a late copy."""
    src = f"{data_root}/sf0.001"
    feed = pq.read_table(f"{src}/invoice_feed.parquet").sort_by([("received_at", "ascending"),
                                                                 ("invoice_no", "ascending")])
    quarter = feed.num_rows // 4
    parts = [feed.slice(i * quarter, quarter if i < 3 else feed.num_rows - 3 * quarter) for i in range(4)]
    parts[3] = pa.concat_tables([parts[3], feed.slice(0, 1)])  # a late exact copy of the first row
    return src, parts


class Staged:
    """An input folder whose feed receives its files in two deliveries."""

    def __init__(self, src: str, parts):
        self.root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        self.data_dir = f"{self.root}/data"
        os.makedirs(f"{self.data_dir}/invoice_feed.parquet")
        for t in (CATALOG, REGISTER):
            shutil.copy(f"{src}/{t}.parquet", f"{self.data_dir}/{t}.parquet")
        self.parts = parts
        self._deliver(0, 2)

    def _deliver(self, lo: int, hi: int) -> None:
        for i in range(lo, hi):
            pq.write_table(self.parts[i], f"{self.data_dir}/invoice_feed.parquet/part-{i}.parquet")

    def deliver_rest(self) -> None:
        self._deliver(2, len(self.parts))

    def paths(self) -> S.StreamPaths:
        return S.StreamPaths(output=f"{self.root}/tables", checkpoint=f"{self.root}/checkpoints")


def _run_with_restart(start, spark, staged: Staged) -> S.StreamPaths:
    """Run until the first delivery is drained, stop, deliver the rest and
    start again from the same checkpoint."""
    paths = staged.paths()
    for step in range(2):
        if step == 1:
            staged.deliver_rest()
        queries = start(spark, staged.data_dir, paths, max_files_per_trigger=1)
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()
    return paths


def test_stream_line_items_restart(spark, feed_parts):
    staged = Staged(*feed_parts)
    paths = _run_with_restart(S.start_line_items, spark, staged)
    raw = read_inputs(spark, staged.data_dir)
    expected = L.line_items(raw.feed, raw.catalog, raw.register).collect()
    assert_same_rows(S.read_line_items(spark, paths).collect(), expected, "stream_line_items")
    bad = raw.feed.where(F.col("invoice_date").isNotNull()).join(
        L.quarantined_rows(raw.feed).where("reason = 'bad_invoice_date'").select(*FEED_COLUMNS).distinct(),
        FEED_COLUMNS, "left_semi").distinct().count()
    assert S.read_stream_quarantine(spark, paths).count() == bad


def test_stream_current_invoices_restart(spark, feed_parts):
    staged = Staged(*feed_parts)
    paths = _run_with_restart(S.start_current_invoices, spark, staged)
    raw = read_inputs(spark, staged.data_dir)
    expected = IV.current_versions(IV.merge_versions(None, raw.feed)).collect()
    assert_same_rows(S.read_current_invoices(spark, paths).collect(), expected, "stream_current_invoices")


def test_stream_rollup_restart(spark, feed_parts):
    staged = Staged(*feed_parts)
    keys = ["shopping_mall", "month"]
    paths = _run_with_restart(lambda s, d, p, **kw: S.start_rollup(s, d, p, "mm", keys, **kw), spark, staged)
    got = S.read_rollup(spark, paths, "mm", keys, [T.StringType(), T.StringType()]).select(
        *keys, "revenue", "invoices")
    raw = read_inputs(spark, staged.data_dir)
    expected = D.mall_month_revenue(L.enrich(L.line_items(raw.feed, raw.catalog, raw.register)))
    assert_same_rows(got.collect(), expected.collect(), "stream_mall_month_revenue")


def test_features_equal_a_rebuild_after_every_delivery(spark, feed_parts):
    staged, paths = Staged(*feed_parts), None
    for step in range(2):
        if step:
            staged.deliver_rest()
        paths = staged.paths()
        for query in S.start_customer_features(spark, staged.data_dir, paths, max_files_per_trigger=1):
            query.awaitTermination()
        raw = read_inputs(spark, staged.data_dir)
        expected = FE.customer_features(L.enrich(L.line_items(raw.feed, raw.catalog, raw.register)))
        assert_same_rows(S.read_customer_features(spark, paths).collect(), expected.collect(), f"delivery {step}")
    assert len(S.customer_sums(spark, paths).batches()) == 4  # one for each file


def test_a_repeated_delivery_leaves_current_invoices_as_they_are(spark, feed_parts):
    staged = Staged(*feed_parts)
    for _ in range(2):
        for _ in range(2):
            got = reports.current_invoices(spark, staged.data_dir)
            want = IV.current_versions(read_inputs(spark, staged.data_dir).feed)
            assert_same_rows(got.collect(), want.collect(), "current_invoices")
        assert reports.current_invoices(spark, staged.data_dir).inputFiles() == got.inputFiles()
        staged.deliver_rest()


def test_keyed_table_replaces_only_touched_parts(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    table = KeyedTable(spark, str(tmp_path / "t"), schema, ["k"], parts=8)
    add = lambda old, new: old.unionByName(new).groupBy("k").agg(F.sum("n").alias("n"))
    frame = lambda rows: spark.createDataFrame(rows, schema)
    assert table.rows().count() == 0
    table.merge(frame([(c, 1) for c in "abcdefghij"] + [(None, 5)]), 0, add)
    before = set(table.rows().inputFiles())
    for _ in range(2):  # a batch that is run again starts from the state before it
        table.merge(frame([("a", 10), (None, 1)]), 1, add)
    table.merge(frame([]), 2, add)
    assert {(r.k, r.n) for r in table.rows().collect()} == {("a", 11), (None, 6)} | {(c, 1) for c in "bcdefghij"}
    assert len(before & set(table.rows().inputFiles())) >= len(before) - 2
    assert {(r.k, r.n) for r in table.rows(before=1).collect()} == {(None, 5)} | {(c, 1) for c in "abcdefghij"}


def test_merge_versions_is_order_free_and_idempotent(spark, data_root):
    feed = read_inputs(spark, f"{data_root}/odd").feed
    first, second = feed.randomSplit([0.5, 0.5], seed=3)
    one = IV.merge_versions(IV.merge_versions(None, first), second)
    other = IV.merge_versions(IV.merge_versions(None, second), first)
    again = IV.merge_versions(one, second)
    a = IV.current_versions(one).collect()
    assert_same_rows(IV.current_versions(other).collect(), a, "merge order")
    assert_same_rows(IV.current_versions(again).collect(), a, "merge twice")
    assert_same_rows(a, IV.current_versions(feed).collect(), "merge in one go")


@pytest.mark.parametrize("start", [S.start_line_items, lambda *a, **kw: S.start_rollup(*a, "daily", ["shopping_mall", "invoice_date"], **kw)])
def test_streams_keep_no_state_of_the_feed(spark, feed_parts, start):
    paths = _run_with_restart(start, spark, Staged(*feed_parts))
    (job,) = os.listdir(paths.checkpoint)
    assert "commits" in os.listdir(paths.check(job)) and "state" not in os.listdir(paths.check(job))


def test_a_correction_counts_an_invoice_once(spark, tmp_path):
    at = lambda day: dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)
    first = ("I1", "C1", "P1", "1/1/2025", "HBR", "Cash", at(1))
    deliveries = [[first, first], [first, ("I1", "C1", "P1,P2", "1/1/2025", "HBR", "Cash", at(2)), ("I1", "C1", "P1", "2/1/2025", "HBR", "Cash", at(2))]]
    write = lambda rows, schema, name: pq.write_table(spark.createDataFrame(rows, schema).toArrow(), f"{tmp_path}/{name}")
    write([("P1", "Toys", 2.0), ("P2", "Toys", 3.0)], CATALOG_SCHEMA, "catalog_products.parquet")
    write([("C1", "F", 30)], REGISTER_SCHEMA, "shopper_register.parquet")
    os.makedirs(tmp_path / "invoice_feed.parquet")
    paths, keys = S.StreamPaths(f"{tmp_path}/tables", f"{tmp_path}/checkpoints"), ["shopping_mall", "invoice_date"]
    for i, rows in enumerate(deliveries):
        write(rows, FEED_SCHEMA, f"invoice_feed.parquet/part-{i}.parquet")
        S.await_all(S.start_rollup(spark, str(tmp_path), paths, "daily", keys))
    got = S.read_rollup(spark, paths, "daily", keys, [T.StringType(), T.DateType()]).select(*keys, "revenue", "invoices", "lines")
    assert_same_rows(got.collect(), [("HBR", dt.date(2025, 1, 1), 7, 1, 3), ("HBR", dt.date(2025, 1, 2), 2, 1, 1)])


def test_current_versions_need_one_shuffle_of_the_feed(spark, data_root):
    current = IV.current_versions(read_inputs(spark, f"{data_root}/sf0.001").feed)
    current.collect()
    assert current._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("Exchange hashpartitioning") == 1
