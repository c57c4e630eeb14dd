"""Token ids of a corpus in ORC files.

Each file holds a range of documents in ascending order of doc_id.  ORC writes the ids and offsets with its run-length
encodings, keeps minima and maxima of every stripe and of every INDEX_ROWS rows, and Bloom filters on doc_id, so a
reader takes stripes in parallel and skips those without the documents that it looks for.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.memo import ListMemo, cut
from tillwise.llm.memo import strings
from tillwise.llm.textarrays import Block, hash_spans, owners, text_blocks

INDEX_ROWS = 1000
STRIPE_BYTES = 16 << 20
BLOCK_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
_ASCII_SPACE = np.zeros(256, dtype=bool)
_ASCII_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: White space beyond ASCII has one of these as the first, or last but one, of its bytes.
_WIDE_SPACE = np.zeros(256, dtype=bool)
_WIDE_SPACE[[0xC2, 0x80, 0x81, 0x9A]] = True


def _cuts(block: Block) -> np.ndarray:
    """Where a byte-level BPE tokenizer never joins: before white space that follows something else."""
    data, here = block.data, np.zeros(len(block.data), dtype=bool)
    here[1:] = _ASCII_SPACE[data[1:]] & ~_SPACE[data[:-1]]
    here[2:] &= ~((data[1:-1] >= 128) & _WIDE_SPACE[data[:-2]])
    return here


class Encoder:
    """Encodes blocks of texts; each distinct word with its leading space goes through the tokenizer once."""

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id, self.memo = Tokenizer.from_file(path), end_id, None

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts with an end id after each, and where each text's ids begin and the last ends."""
        if self.memo is None or self.memo.full():
            self.memo = ListMemo()
            self.memo.look_up(np.zeros(1, dtype=np.uint64))
            self.memo.add([[self.end_id]])
        parts = cut(block, _cuts(block))
        numbers, new = self.memo.look_up(hash_spans(block.data, parts.starts, parts.ends))
        self.memo.add([x.ids for x in self.tokenizer.encode_batch_fast(strings(block, parts, new), add_special_tokens=False)])
        first = parts.first + np.arange(len(parts.first))
        slots = np.zeros(first[-1], dtype=np.int64)
        slots[np.arange(len(numbers)) + owners(parts.first)] = numbers
        ids, bounds = self.memo.joined(slots)
        return ids, bounds[first]


@lru_cache(maxsize=1)
def _encoder(path: str, end_id: int) -> Encoder:
    """The worker's encoder, which later tasks of the same worker go on with."""
    return Encoder(path, end_id)


def _encode(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written, part = _encoder(path, end_id), 0, TaskContext.get().partitionId()
        for batch in batches:
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                ids, bounds = encoder.encode(block)
                rows = block.last - block.first
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, rows), pa.array(np.full(rows, part, dtype=np.int32)), pa.array(bounds[:-1] + written),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))],
                    ["doc_id", "part", "part_start", "ids"])
                written += int(bounds[-1])
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode whole texts and write doc_id, part, part_start (ids before the document in its part) and ids.

    `tokenizer` is the file of a byte-level BPE tokenizer of the tokenizers library, which all machines have; every
    text ends with `end_id`, which is all that a null or empty one has.  Parts follow each other in ascending order of
    doc_id, those without an id first; rows with one doc_id go by their texts.
    """
    kind = dict(docs.dtypes)["doc_id"]
    order = ["doc_id", "tie"]
    (docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(_encode(tokenizer, end_id), f"doc_id {kind}, part int, part_start long, ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", INDEX_ROWS)
     .option("orc.stripe.size", STRIPE_BYTES).option("orc.create.index", "true").orc(path))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        bounds, values = np.asarray(ids.offsets), np.asarray(ids.values).astype("<u4")
        sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), batch.column("part_start"), pa.array(np.diff(bounds).astype(np.int64)),
             pa.array(sums, type=pa.int64())], ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the files' common sequence: doc_id, start, n_tokens, ids_crc32.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.orc(path)
    kind = dict(files.dtypes)["doc_id"]
    ends = files.groupBy("part").agg(F.max(F.col("part_start") + F.size("ids")).alias("length"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    starts = ends.select("part", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("before"))
    index = files.mapInArrow(_checksums, f"doc_id {kind}, part int, part_start long, n_tokens long, ids_crc32 long")
    return index.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")
