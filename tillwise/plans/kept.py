"""Tables that are written once for each state of the inputs, and shared by all reports over it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.inputs import input_state
from tillwise.session import output_root


def _finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder has been committed."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def kept_table(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The named table for the present state of an input folder.

    It is built and written to the shared folder unless an earlier report, of this session or another, has done so; once
    an input file changes, it is built anew.  Tables of earlier states stay where they are.
    """
    files, state = input_state(spark, data_dir)
    path = f"{output_root(spark, data_dir)}/{name}/inputs-{files}-{int(state or 0):x}"
    if not _finished(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
