"""Tables whose rows are replaced by key, as batches of changes arrive.

A table is divided into parts by a hash of its key.  A batch reads the parts that its keys fall into, combines them with
its changes and writes those parts anew, in a folder of its own; all others stay as they are.  Readers take the newest
finished version of every part, so they see the state after one whole batch, and a batch that was interrupted can be run
again: it starts from the versions before it.  Older versions are never touched and may be deleted once nobody reads them.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS = 32


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str], parts: int = PARTS):
        self.spark, self.path, self.schema, self.keys, self.parts = spark, path, schema, keys, parts

    def _glob(self, pattern: str) -> list[str]:
        where = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        found = where.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(where)
        return [status.getPath().toString() for status in found or []]

    def batches(self) -> list[int]:
        """The finished batches, in order."""
        return sorted(int(re.search(r"/batch=(\d+)/_SUCCESS$", p)[1]) for p in self._glob("batch=*/_SUCCESS"))

    def rows(self, before: int | None = None, parts: list[int] | None = None) -> DataFrame:
        """The table as of now, or before a batch; of all parts or some."""
        finished = {b for b in self.batches() if before is None or b < before}
        newest: dict[int, tuple[int, str]] = {}
        for path in self._glob("batch=*/part=*"):
            batch, part = map(int, re.search(r"/batch=(\d+)/part=(\d+)$", path).groups())
            if batch in finished and (parts is None or part in parts):
                newest[part] = max(newest.get(part, (batch, path)), (batch, path))
        if not newest:
            # The condition tells the optimizer that there are no rows to join or shuffle.
            return self.spark.createDataFrame([], self.schema).where(F.lit(False))
        return self.spark.read.schema(self.schema).parquet(*[path for _, path in newest.values()])

    def merge(self, changes: DataFrame, batch: int, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the parts that the changes' keys fall into by `combine(their rows so far, changes)`.

        `changes` is read twice, so it should be persisted or written.  Running a batch again gives the same table.
        """
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
        touched = [r[0] for r in changes.select(part).distinct().collect()]
        if touched:
            rows = combine(self.rows(batch, touched), changes).select(*self.schema.fieldNames(), part.alias("part"))
            rows.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/batch={batch}")
