"""Streaming jobs that keep the fact and its rollups current as the invoice
feed arrives.

The feed is read as a file stream with its declared schema.  Each job stores
the distinct rows it has seen, and a batch looks up its own invoices among
them.  So a copy that arrives weeks later still counts once, no row is dropped
for lateness, and no streaming state has to hold the feed.

Every job writes through ``foreachBatch`` into a table partitioned by batch
id, replacing that batch's partition when it is rerun.  Together with the
checkpointed offsets and state this makes each batch exactly-once: a job
stopped at any point and restarted from its checkpoint ends with the same
tables.  Rollups are kept as logs of what each batch adds to a key; the current
table is their sum.  Current invoices and customer features are tables that
each batch merges into by key (see ``keyed_table``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.columns import CATEGORIES, is_bad_invoice_date
from tillwise.operators import features as FE
from tillwise.operators import invoices as IV
from tillwise.operators import lines as L
from tillwise.session import written
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.tables import CATALOG, FEED_COLUMNS, FEED_SCHEMA, REGISTER, feed_stream, read_table


_MONEY = T.DecimalType(38, 2)


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output tables and its checkpoints."""
    output: str
    checkpoint: str

    def table(self, name: str) -> str:
        return f"{self.output}/{name}"

    def check(self, name: str) -> str:
        return f"{self.checkpoint}/{name}"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace one batch's partition: rerunning a batch never doubles rows."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(path)


def _new_rows(batch: DataFrame, batch_id: int, log: str) -> tuple[DataFrame, DataFrame]:
    """Store the distinct rows of a batch that no earlier batch had.

    Returns them, and the stored rows of the same invoices from earlier batches.
    """
    spark, known = batch.sparkSession, batch.where(F.lit(False))
    if batch_id:
        batch = batch.persist()
        # Only the stored rows of this batch's invoices; their numbers are broadcast while they are few.
        known = written(_read_log(spark, log, FEED_SCHEMA).where(F.col("batch_id") < batch_id).select(*FEED_COLUMNS)
                        .join(batch.select("invoice_no").distinct(), "invoice_no", "left_semi").select(*FEED_COLUMNS))
    _write_batch(IV.unseen_rows(known, batch), log, batch_id)
    if batch_id:
        batch.unpersist()
    return spark.read.schema(FEED_SCHEMA).parquet(f"{log}/batch_id={batch_id}"), known


def _valid(rows: DataFrame) -> DataFrame:
    return rows.where(~F.coalesce(is_bad_invoice_date("invoice_date"), F.lit(False)))


def _start(df: DataFrame, paths: StreamPaths, name: str, handler, mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", paths.check(name))
              .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# -- line items -------------------------------------------------------------------


LINE_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("customer_id", T.StringType()), T.StructField("invoice_date", T.DateType()),
    T.StructField("shopping_mall", T.StringType()), T.StructField("payment_method", T.StringType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("gender", T.StringType()), T.StructField("age", T.IntegerType()),
])


def start_line_items(spark: SparkSession, data_dir: str, paths: StreamPaths,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append each batch's new lines to the fact and set aside rows with
    malformed dates; the catalogue and register are read as static tables."""
    catalog = read_table(spark, data_dir, CATALOG)
    register = read_table(spark, data_dir, REGISTER)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh, _ = _new_rows(batch, batch_id, paths.table("seen_rows"))
        _write_batch(fresh.where(is_bad_invoice_date("invoice_date")), paths.table("quarantine"), batch_id)
        _write_batch(L.lines_from_rows(_valid(fresh), catalog, register), paths.table("line_items"), batch_id)

    return _start(feed_stream(spark, data_dir, max_files_per_trigger), paths, "new_line_items", handle, available_now=available_now)


def read_line_items(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _read_log(spark, paths.table("line_items"), LINE_SCHEMA).drop("batch_id")


def read_stream_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _read_log(spark, paths.table("quarantine"), FEED_SCHEMA).drop("batch_id")


# -- current invoices ----------------------------------------------------------------

def invoice_history(spark: SparkSession, path: str) -> KeyedTable:
    """Every distinct feed row, by invoice number."""
    return KeyedTable(spark, path, FEED_SCHEMA, ["invoice_no"])


def start_current_invoices(spark: SparkSession, data_dir: str, paths: StreamPaths,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge each batch into the history of invoice versions as the feed streams.

    All versions are kept, so an older one that arrives late never wins, and
    a copy changes nothing however late it comes.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        invoice_history(batch.sparkSession, paths.table("invoice_history")).merge(batch, batch_id, IV.merge_versions)
        batch.unpersist()

    return _start(feed_stream(spark, data_dir, max_files_per_trigger), paths, "current_invoices", handle, available_now=available_now)


def read_current_invoices(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return IV.current_versions(invoice_history(spark, paths.table("invoice_history")).rows())


# -- rollups -----------------------------------------------------------------------------


def start_rollup(spark: SparkSession, data_dir: str, paths: StreamPaths, name: str, keys: list[str],
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Revenue, line and distinct-invoice counts per key, kept current.

    A batch adds the lines of its new rows to their keys, whenever they arrive.
    An invoice counts for a key unless one of its stored rows already does.
    """
    catalog, register = read_table(spark, data_dir, CATALOG), read_table(spark, data_dir, REGISTER)

    def keyed_lines(rows: DataFrame) -> DataFrame:
        return L.enrich(L.lines_from_rows(_valid(rows), catalog, register)).dropna(subset=keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh, known = _new_rows(batch, batch_id, paths.table(f"{name}_seen_rows"))
        lines, pair = keyed_lines(fresh), [*keys, "invoice_no"]
        sums = lines.groupBy(*keys).agg(F.coalesce(F.sum("line_amount"), F.lit(0)).cast(_MONEY).alias("revenue"), F.count(F.lit(1)).alias("lines"))
        invoices = (lines.select(*pair).distinct().join(keyed_lines(known).select(*pair), pair, "left_anti")
                    .groupBy(*keys).agg(F.count(F.lit(1)).alias("invoices")))
        _write_batch(sums.join(invoices, keys, "left"), paths.table(f"{name}_added"), batch_id)

    return [_start(feed_stream(spark, data_dir, max_files_per_trigger), paths, f"{name}_added", handle, available_now=available_now)]


def read_rollup(spark: SparkSession, paths: StreamPaths, name: str, keys: list[str],
                key_types: list[T.DataType]) -> DataFrame:
    schema = T.StructType([T.StructField(k, t) for k, t in zip(keys, key_types)] + [
        T.StructField("revenue", _MONEY), T.StructField("lines", T.LongType()), T.StructField("invoices", T.LongType())])
    return _read_log(spark, paths.table(f"{name}_added"), schema).groupBy(*keys).agg(
        F.sum("revenue").cast(_MONEY).alias("revenue"), F.sum("lines").alias("lines"), F.coalesce(F.sum("invoices"), F.lit(0)).alias("invoices"))


# -- customer features ------------------------------------------------------------------


_COUNTS = T.MapType(T.StringType(), T.LongType())
_SUMS = ["frequency", "monetary", "known_total"] + [f"amount_{c.lower()}" for c in CATEGORIES]
_SHOPPER_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.StringType()), T.StructField("age", T.IntegerType()), T.StructField("gender", T.StringType()),
     T.StructField("last_purchase", T.DateType()), T.StructField("frequency", T.LongType())]
    + [T.StructField(c, _MONEY) for c in _SUMS[1:]] + [T.StructField("malls", _COUNTS), T.StructField("payments", _COUNTS)])


def customer_sums(spark: SparkSession, paths: StreamPaths) -> KeyedTable:
    """Per customer what its features follow from and what new lines can be added to.

    These are the last purchase, the number of invoices, spend in all and by category, and lines per mall and payment
    method.  Rows without a customer have a row too, since their dates count for the snapshot.
    """
    return KeyedTable(spark, paths.table("customer_sums"), _SHOPPER_SCHEMA, ["customer_id"])


def _added_sums(rows: DataFrame, known: DataFrame, catalog: DataFrame, register: DataFrame) -> DataFrame:
    """What feed rows that were never seen before add to each customer's sums; ``known`` are stored rows of the same invoices."""
    lines = L.enrich(L.lines_from_rows(rows, catalog, register))
    amount = F.coalesce(F.col("line_amount"), F.lit(0))
    sums = lines.groupBy("customer_id", "age", "gender").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.sum(amount).cast(_MONEY).alias("monetary"),
        F.sum(F.when(F.col("category").isNotNull(), amount)).cast(_MONEY).alias("known_total"),
        *[F.sum(F.when(F.col("category") == c, amount)).cast(_MONEY).alias(f"amount_{c.lower()}") for c in CATEGORIES])
    pair = ["customer_id", "invoice_no"]
    invoices = (rows.select(*pair).distinct().join(known.select(*pair), pair, "left_anti")
                .groupBy("customer_id").agg(F.count(F.lit(1)).alias("frequency")))

    def counts(column: str, name: str) -> DataFrame:
        per = lines.where(F.col(column).isNotNull()).groupBy("customer_id", column).agg(F.count(F.lit(1)).alias("n"))
        return per.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct(column, "n"))).alias(name))

    return (sums.join(invoices, "customer_id", "left").join(counts("shopping_mall", "malls"), "customer_id", "left")
            .join(counts("payment_method", "payments"), "customer_id", "left").select(*_SHOPPER_SCHEMA.fieldNames()))


def _add(old: DataFrame, new: DataFrame) -> DataFrame:
    """Both sides' customers, with their sums and counts added up."""
    old, new = old.alias("old"), new.alias("new")
    none = F.create_map().cast(_COUNTS)
    total = lambda k, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0))
    pair = lambda c: (F.col(f"old.{c}"), F.col(f"new.{c}"))
    return old.join(new, F.col("old.customer_id").eqNullSafe(F.col("new.customer_id")), "full").select(
        *[F.coalesce(*pair(c)).alias(c) for c in ("customer_id", "age", "gender")],
        F.greatest(*pair("last_purchase")).alias("last_purchase"),
        *[total(None, *pair(c)).cast(_SHOPPER_SCHEMA[c].dataType).alias(c) for c in _SUMS],
        *[F.map_zip_with(*[F.coalesce(side, none) for side in pair(c)], total).alias(c) for c in ("malls", "payments")])


def start_customer_features(spark: SparkSession, data_dir: str, paths: StreamPaths,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> list[StreamingQuery]:
    """Keep the customer feature table current, one merge per batch.

    A batch first looks up which of its rows were never seen, then adds what
    they change to their customers' sums, so no customer's history is computed
    again.  Features are read
    from the sums alone, so after every batch, and at any time between, they
    equal a full rebuild over whole batches.  A batch that is run again starts
    from the state before it, so nothing is lost or counted twice.
    """
    catalog, register = read_table(spark, data_dir, CATALOG), read_table(spark, data_dir, REGISTER)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh, known = _new_rows(batch, batch_id, paths.table("seen_rows"))
        customer_sums(batch.sparkSession, paths).merge(
            written(_added_sums(_valid(fresh), _valid(known), catalog, register)), batch_id, _add)

    return [_start(feed_stream(spark, data_dir, max_files_per_trigger), paths, "customer_features", handle, available_now=available_now)]


def read_customer_features(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The features of every customer as of the last whole batch."""
    sums = customer_sums(spark, paths).rows()
    snapshot = sums.agg(F.date_add(F.max("last_purchase"), 1)).scalar()
    known = F.col("known_total").cast("double")

    def preferred(counts: str) -> Column:
        # Most lines first; ties go to the smallest text.
        return F.array_min(F.transform(F.map_entries(counts), lambda e: F.struct((-e["value"]).alias("n"), e["key"].alias("v"))))["v"]

    state = sums.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "last_purchase", "frequency", "monetary", "age", "gender",
        *[F.when(known != 0, F.col(f"amount_{c.lower()}").cast("double") / known).alias(f"share_{c.lower()}") for c in CATEGORIES],
        preferred("malls").alias("mall_preference"), preferred("payments").alias("payment_preference"))
    return FE.with_recency(state, snapshot)


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
