"""Token ids of a corpus packed into training sequences of one size, by the sum-of-squares rule.

Documents are placed as they come.  A level array counts the windows that are filled to each level but not full.  A
document goes into the window, or a new one, after which the sum of the squared counts is smallest; levels then stay
evenly used, so documents of every length soon find a window that they fill up.

Every task packs its own documents.  What is left in its unfinished windows at the end is joined and cut anew: into full
sequences and, for the rest, sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.textarrays import text_blocks
from tillwise.llm.token_files import Encoder

BLOCK_BYTES = 1 << 21
#: Unfinished windows that a task holds; beyond that it joins them early.
MOST_WINDOWS = 2048

PIECE_FIELDS = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]


class Levels:
    """How many windows are filled to each level, and where the next document goes."""

    def __init__(self, size: int):
        self.size = size
        #: Twice the number of windows at each level.  Full windows don't count; -1 there is what filling one up saves.
        self.count = np.zeros(size + 1, dtype=np.int64)
        self.count[size] = -1

    def place(self, length: int) -> int:
        """The level of the window that takes a document shorter than a window; 0 stands for a new one.

        Moving a window from one level to another changes the sum of squares by the difference of the two counts.
        Equal changes go to the fuller window.
        """
        last = self.size - length
        change = self.count[length + 1:] - self.count[1:last + 1] + 1
        change[self.count[1:last + 1] <= 0] = np.iinfo(np.int64).max
        level = last - int(change[::-1].argmin()) if last > 0 else 0
        if level and change[level - 1] > self.count[length]:
            level = 0
        if level:
            self.count[level] -= 2
        if level + length < self.size:
            self.count[level + length] += 2
        return level


class Packer:
    """Places documents and hands out finished pieces: document, start, ids, document's length, sequence, offset."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.next, self.pieces = size, first_sequence, []
        self._begin()

    def _begin(self) -> None:
        self.levels = Levels(self.size)
        #: The pieces of each unfinished window, by level.
        self.windows: dict[int, list[list]] = {}
        self.held = 0

    def _finish(self, pieces: list) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.pieces.append((doc, start, ids, total, self.next, offset))
            offset += len(ids)
        self.next += 1

    def add(self, doc, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self._finish([(doc, start, ids[start:start + self.size], len(ids))])
        rest = ids[whole:]
        if not len(rest):
            return
        level = self.levels.place(len(rest))
        window = self.windows[level].pop() if level else []
        self.held += not level
        window.append((doc, whole, rest, len(ids)))
        if level + len(rest) == self.size:
            self._finish(window)
            self.held -= 1
        else:
            self.windows.setdefault(level + len(rest), []).append(window)
        if self.held > MOST_WINDOWS:
            self.join()

    def join(self) -> None:
        """Cut the contents of all unfinished windows into full sequences and powers of two."""
        pieces = [p for level in sorted(self.windows, reverse=True) for window in self.windows[level] for p in window]
        left = sum(len(p[2]) for p in pieces)
        current, room = [], min(self.size, _power(left))
        for doc, start, ids, total in pieces:
            while len(ids):
                part, ids = ids[:room], ids[room:]
                current.append((doc, start, part, total))
                start, room, left = start + len(part), room - len(part), left - len(part)
                if not room:
                    self._finish(current)
                    current, room = [], min(self.size, _power(left))
        self._begin()

    def take(self) -> list:
        pieces, self.pieces = self.pieces, []
        return pieces


def _power(n: int) -> int:
    """The greatest power of two up to n."""
    return 1 << (n.bit_length() - 1) if n else 0


@lru_cache(maxsize=1)
def _encoder(path: str, end_id: int) -> Encoder:
    """The worker's encoder, which later tasks of the same worker go on with."""
    return Encoder(path, end_id)


def _batch(pieces: list, kind: pa.DataType) -> pa.RecordBatch:
    doc, start, ids, total, sequence, offset = zip(*pieces)
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, kind), pa.array(start, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids))),
         pa.array(total, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())], PIECE_FIELDS)


def _pack(path: str, end_id: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, kind = _encoder(path, end_id), Packer(size, TaskContext.get().partitionId() << 36), None
        for batch in batches:
            kind = batch.column("doc_id").type
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                ids, bounds = encoder.encode(block)
                docs = batch.column("doc_id").slice(block.first, block.last - block.first).to_pylist()
                for doc, a, b in zip(docs, bounds[:-1].tolist(), bounds[1:].tolist()):
                    packer.add(doc, ids[a:b].copy())
                if packer.pieces:
                    yield _batch(packer.take(), kind)
        packer.join()
        if packer.pieces:
            yield _batch(packer.take(), kind)
    return run


def packed_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """Where every token of every document lies in sequences of `size` tokens.

    `docs` has doc_id and text; other columns are ignored.  `tokenizer` is the file of a tokenizer of the tokenizers
    library that never joins characters across white space; all machines have it.  `end_id` follows each document's ids
    and is all that a null or empty text has.  Returns one row per piece: doc_id, start (the document's ids before it),
    ids, doc_tokens (all of the document's ids), sequence_id and offset in the sequence.  A document that is longer than
    a sequence is cut; of the others, only those left in unfinished windows at the end of a task may be.  Sequences are
    full or have a power of two of tokens.  Repeated rows are packed each; numbers of sequences have gaps.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        _pack(tokenizer, end_id, size), f"doc_id {kind}, start long, ids array<int>, doc_tokens long, sequence_id long, offset long")


def sequences(pieces: DataFrame) -> DataFrame:
    """The ids of each sequence, ready for training; attention may be kept within documents by `starts`."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(ordered.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.offset").alias("starts"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        bounds, values = np.asarray(ids.offsets), np.asarray(ids.values).astype("<u4")
        sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64()),
             *[batch.column(c) for c in PIECE_FIELDS[3:]]], ["doc_id", "start", "length", "ids_crc32", *PIECE_FIELDS[3:]])


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Each piece's length and the checksum of its ids, as little-endian unsigned 32-bit integers, in place of the ids."""
    kind = dict(pieces.dtypes)["doc_id"]
    return pieces.select(*PIECE_FIELDS).mapInArrow(
        _digest, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
