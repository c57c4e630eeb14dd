"""The three raw inputs, read with declared schemas.

The invoice feed, the shopper register and the product catalogue are stored
as Parquet tables (one file or folder per table) in one input folder.  Each
reader selects the declared columns by name and compares their types with the
declared ones, so a reordered or retyped upstream file fails loudly instead of
shifting values or turning them into nulls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED = "invoice_feed"
REGISTER = "shopper_register"
CATALOG = "catalog_products"

FEED_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id_list", T.StringType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("shopping_mall", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

REGISTER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

SCHEMAS = {FEED: FEED_SCHEMA, REGISTER: REGISTER_SCHEMA, CATALOG: CATALOG_SCHEMA}
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them to declared types.

    A missing column raises an analysis error naming it.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def check_types(df: DataFrame, schema: T.StructType, name: str) -> None:
    """Fail with the column's name where a stored type cannot stand for the declared one.

    Whole numbers of any width may be stored for an int (a value that does not
    fit is an error when it is read), any number for a double, and timestamps
    without a zone for timestamps.
    """
    stand_ins = {T.IntegerType: T.IntegralType, T.DoubleType: T.NumericType, T.TimestampType: T.TimestampNTZType}
    stored = {f.name: f.dataType for f in df.schema.fields}
    for f in schema.fields:
        if f.name not in stored:
            raise ValueError(f"{name}: column {f.name} is missing")
        accepted = (type(f.dataType), stand_ins.get(type(f.dataType), type(f.dataType)))
        if not isinstance(stored[f.name], accepted):
            raise ValueError(f"{name}: column {f.name} is stored as {stored[f.name].simpleString()}, "
                             f"expected {f.dataType.simpleString()}")


def stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The declared columns of one raw input with their types as stored."""
    df = spark.read.parquet(table_path(data_dir, name))
    check_types(df, SCHEMAS[name], name)
    return df.select(*SCHEMAS[name].names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw input, checked against its declared schema and conformed to it."""
    return conform(stored_table(spark, data_dir, name), SCHEMAS[name])


@dataclass(frozen=True)
class RawTables:
    feed: DataFrame
    register: DataFrame
    catalog: DataFrame


def read_inputs(spark: SparkSession, data_dir: str) -> RawTables:
    """The invoice feed, shopper register and product catalogue of a folder."""
    return RawTables(
        feed=read_table(spark, data_dir, FEED),
        register=read_table(spark, data_dir, REGISTER),
        catalog=read_table(spark, data_dir, CATALOG),
    )


def stored_inputs(spark: SparkSession, data_dir: str) -> RawTables:
    """The three inputs of a folder with their types as stored, for profiles."""
    return RawTables(*[stored_table(spark, data_dir, name) for name in (FEED, REGISTER, CATALOG)])


def feed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The invoice feed read as a stream of new files, with its declared schema.

    A file source watches a folder; a single-file table is matched with a glob
    so the same call serves both layouts.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("basePath", data_dir.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, FEED)
    # A glob on the last character matches both a file and a folder of that name.
    glob = path[:-1] + "[" + path[-1] + "]"
    return conform(reader.parquet(glob), FEED_SCHEMA)


def header_to_column(name: str) -> str:
    """``'Invoice no'`` -> ``invoice_no``: header text to a column name."""
    return "_".join(name.strip().lower().split())


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   optional: tuple[str, ...] = (), line_breaks: bool = False) -> DataFrame:
    """A headered CSV file or folder, with columns bound by header name.

    Header names are normalised (``'Product id list'`` -> ``product_id_list``)
    and, when a schema is given, the declared columns are selected by name
    and cast; a missing column raises unless listed in ``optional``, in which
    case it is null.  Without a schema, types are inferred.  A missing file
    is an error.

    Several tasks share a large file, since each row is taken to be one line.
    Quoted fields may hold line breaks only with ``line_breaks``; one task then
    reads the whole file.
    """
    reader = spark.read.option("header", "true").option("escape", '"').option("multiLine", line_breaks)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    df = df.toDF(*[header_to_column(c) for c in df.columns])
    if schema is None:
        return df
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in optional]
    if missing:
        raise ValueError(f"{path}: missing column(s) {', '.join(missing)}")
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def read_csv_inputs(spark: SparkSession, feed_path: str, register_path: str, catalog_path: str) -> RawTables:
    """The three inputs from headered CSV files (sales, customers, products).

    Invoice exports without an arrival time get a null ``received_at``.
    """
    return RawTables(
        feed=read_csv_table(spark, feed_path, FEED_SCHEMA, optional=("received_at",)),
        register=read_csv_table(spark, register_path, REGISTER_SCHEMA),
        catalog=read_csv_table(spark, catalog_path, CATALOG_SCHEMA),
    )
