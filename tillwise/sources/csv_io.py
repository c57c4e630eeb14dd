"""Headered CSV folders that read back to exactly the rows written.

Spark's CSV writer trims white space and escapes quotes with a backslash
by default; these writers keep white space, double embedded quotes, quote
fields holding separators, write null as an empty field and the empty string
as ``""`` (Spark's default), and keep timestamps to the microsecond.

Line breaks in text are written as ``\\n`` and ``\\r``, and a backslash as two.
Every row is then one line, so a large file can be read by several tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.operators.lines import LINE_COLUMNS

LINES_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("shopping_mall", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

RULES_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("antecedents", T.StringType()),
    T.StructField("consequents", T.StringType()),
    T.StructField("support", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("lift", T.DoubleType()),
    T.StructField("leverage", T.DoubleType()),
    T.StructField("conviction", T.DoubleType()),
])

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


# On read an unquoted empty field stands for null and a quoted empty field
# ("") for the empty string.  The parser hands the first over as
# ``nullValue``, so a control character that never occurs in the data marks
# it, and the second as ``emptyValue``.
_READ_OPTIONS = {**_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def _escaped(c: str) -> Column:
    text = F.replace(F.col(c), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def _unescaped(c: str) -> Column:
    # Pairs of backslashes are set aside first: what follows one of them is ordinary text.
    parts = F.transform(F.split(F.col(c), r"\\\\"), lambda x: F.replace(F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(parts, "\\")


def _text_columns(schema: T.StructType, change: Callable[[str], Column]) -> list[Column]:
    return [change(f.name).alias(f.name) if f.dataType == T.StringType() else F.col(f.name) for f in schema.fields]


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write any table as a headered CSV folder, replaced whole on rerun."""
    df.select(*_text_columns(df.schema, _escaped)).write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder of ``write_csv_table`` with the schema of what was written."""
    rows = spark.read.schema(schema).options(**_READ_OPTIONS).option("mode", "FAILFAST").csv(path)
    return rows.select(*_text_columns(schema, _unescaped))


def exported(df: DataFrame, path: str) -> DataFrame:
    """Write a table as CSV and return it as read back."""
    write_csv_table(df, path)
    return read_written_csv(df.sparkSession, path, df.schema)


def write_lines_csv(lines: DataFrame, path: str) -> None:
    """Write the line-item fact as a CSV folder, replaced whole on rerun."""
    write_csv_table(lines.select(*LINE_COLUMNS), path)


def read_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a line-item CSV folder with the declared fact schema."""
    return read_written_csv(spark, path, LINES_SCHEMA)


def write_rules_csv(rows: DataFrame, path: str) -> None:
    """Write ranked rules as one headered file, infinite conviction as ``inf``.

    The rule table is small (bounded by the frequent itemsets), so it is
    written from one partition to give a single file in rank order.
    """
    text = rows.select(
        "rank", "antecedents", "consequents", "support", "confidence", "lift", "leverage",
        F.when(F.col("conviction") == F.lit(float("inf")), F.lit("inf"))
         .otherwise(F.col("conviction").cast("string")).alias("conviction"))
    (text.repartition(1).sortWithinPartitions("rank")
     .write.mode("overwrite").options(**_OPTIONS).csv(path))


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(RULES_SCHEMA).options(**_READ_OPTIONS)
            .option("positiveInf", "inf").option("mode", "FAILFAST").csv(path))
