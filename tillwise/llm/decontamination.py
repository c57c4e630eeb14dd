"""Benchmark items that documents contain, found by SimHash fingerprints of item-sized windows.

A window is as many words as an item has, or the whole text if the item is longer.  Windows with too few shingles of any item can't be similar to one and get
no fingerprint.  The others are looked up in an index of the items' fingerprints: RADIUS bits in 8 blocks leave one
block with at most 2 differing bits, so looking up each block's neighbours finds every item within RADIUS.  The
candidates' shingle counts are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.textarrays import LOWER_VALUES, find_words, hash_spans, shingles, text_blocks, windows

SHINGLE = 5
SIMILARITY = 0.8
#: Fingerprints of windows of similarity 0.8 differ in 10 of 64 bits; in more than this about once in a million.
RADIUS = 23
#: Items that are held in memory at a time; the documents are read once for each such block of items.
ITEMS_PER_BLOCK = 5000

_BITS = np.arange(64, dtype=np.uint64)


def _votes(values: np.ndarray) -> np.ndarray:
    return ((values[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1, bitorder="little").view(np.uint64).ravel()


class ItemIndex:
    """Shingles and fingerprints of a block of benchmark items."""

    def __init__(self, ids: list, texts: pa.Array):
        self.ids, self.sizes, self.values, self.prints = [], [], [], []
        for block in text_blocks(texts):
            words = find_words(block)
            values, text = shingles(hash_spans(block.data, words.starts, words.ends, LOWER_VALUES), words.first, SHINGLE)
            for i, n in enumerate(np.diff(words.first)):
                if n:
                    own = np.sort(values[text == i])
                    self.ids.append(ids[block.first + i])
                    self.sizes.append(int(n))
                    self.values.append(own)
                    self.prints.append(_fingerprints(_votes(own).sum(axis=0)[None])[0])
        self.prints, self.sizes = np.array(self.prints, dtype=np.uint64), np.array(self.sizes, dtype=np.int64)
        self.known = np.unique(np.concatenate([*self.values, np.empty(0, dtype=np.uint64)]))
        blocks = self.prints.view(np.uint8).reshape(-1, 8)
        near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= 2
        #: For each size of items: their numbers, and for each block and value whether theirs differ in 2 bits at most.
        self.by_size = {}
        for size in np.unique(self.sizes).tolist():
            items = np.flatnonzero(self.sizes == size)
            self.by_size[size] = items, np.stack([near[:, blocks[items, k]] for k in range(8)])

    def candidates(self, fingerprints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a fingerprint's number and an item of this size within RADIUS bits of it."""
        items, near = self.by_size[size]
        blocks = fingerprints.view(np.uint8).reshape(-1, 8)
        found = near[0][blocks[:, 0]]
        for k in range(1, 8):
            found |= near[k][blocks[:, k]]
        window, item = np.nonzero(found)
        within = np.bitwise_count(fingerprints[window] ^ self.prints[items[item]]) <= RADIUS
        return window[within], items[item[within]]

    def matches(self, hashes: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Items that a text of these words contains: number, first word and similarity of each similar window."""
        long = windows(hashes, np.array([0, len(hashes)]), SHINGLE)[0]
        long_known = np.concatenate([[0], np.cumsum(_member(long, self.known))])
        votes = None
        for size in [x for x in self.by_size if x <= len(hashes)]:
            length = min(size, SHINGLE)
            # Texts and items of fewer words than a shingle have their whole sequence as one.
            if size < SHINGLE:
                at = np.arange(len(hashes) - size + 1)
                values = shingles(hashes[at[:, None] + np.arange(size)].ravel(), np.arange(len(at) + 1) * size, SHINGLE)[0]
                known = np.concatenate([[0], np.cumsum(_member(values, self.known))])
            else:
                values, known = long, long_known
            n = size - length + 1
            # Similarity s needs 2s / (1 + s) of the shingles in common.
            starts = np.flatnonzero(known[n:] - known[:-n] >= np.ceil(2 * SIMILARITY / (1 + SIMILARITY) * n - 1e-9))
            for low in range(0, len(starts), 4096):
                some = starts[low:low + 4096]
                if size < SHINGLE:
                    total = _votes(values[some])
                else:
                    if votes is None:
                        votes = np.concatenate([np.zeros((1, 64), dtype=np.int32), np.cumsum(_votes(long), axis=0, dtype=np.int32)])
                    total = votes[some + n] - votes[some]
                for window, item in zip(*(x.tolist() for x in self.candidates(_fingerprints(total), size))):
                    start = int(some[window])
                    shared = _shared(values[start:start + n], self.values[item])
                    if shared >= SIMILARITY * (2 * n - shared) - 1e-9:
                        yield item, start, shared / (2 * n - shared)
        yield from self._longer(long, int(long_known[-1]))

    def _longer(self, values: np.ndarray, known: int) -> Iterator[tuple[int, int, float]]:
        """Items of more words than a text with these shingles that are still similar to the whole of it."""
        m, fingerprint = len(values), None
        for size in self.by_size:
            n = size - SHINGLE + 1
            # Similarity s needs s / (1 + s) of both sides' shingles in common, and so a text of s times the item's size.
            if not m < n or min(m, known) < SIMILARITY / (1 + SIMILARITY) * (m + n) - 1e-9:
                continue
            if fingerprint is None:
                fingerprint = _fingerprints(_votes(values).sum(axis=0)[None])
            for item in self.candidates(fingerprint, size)[1].tolist():
                shared = _shared(values, self.values[item])
                if shared >= SIMILARITY * (m + n - shared) - 1e-9:
                    yield item, 0, shared / (m + n - shared)


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """The size of the intersection of two collections in which values count as often as they occur."""
    values, n = np.unique(a, return_counts=True)
    others, m = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    return int(np.minimum(n[i], m[j]).sum())


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: ItemIndex = shared.value
        # A text that is shorter than an item may have as few as this part of its shingles.
        least = np.ceil(SIMILARITY * np.maximum(index.sizes - SHINGLE + 1, 1) - 1e-9).min() if len(index.sizes) else np.inf
        short = len(index.sizes) and index.sizes.min() < SHINGLE
        for batch in batches:
            found = []
            for block in text_blocks(batch.column("text")):
                words = find_words(block)
                hashes = hash_spans(block.data, words.starts, words.ends, LOWER_VALUES)
                values, text = shingles(hashes, words.first, SHINGLE)
                hits = np.bincount(text[_member(values, index.known)], minlength=len(block.offsets) - 1)
                for i in np.flatnonzero(np.ones_like(hits) if short else hits >= least).tolist():
                    best = {}
                    for item, start, similarity in index.matches(hashes[words.first[i]:words.first[i + 1]]):
                        best[item] = max(best.get(item, (0.0, 0)), (similarity, -start))
                    found += [(block.first + i, index.ids[item], -start, similarity) for item, (similarity, start) in best.items()]
            if found:
                row, item, start, similarity = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(item, type=pa.int64()), pa.array(start, type=pa.int64()),
                     pa.array(similarity, type=pa.float64())], ["doc_id", "item_id", "first_word", "similarity"])
    return run


def _member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find benchmark items in whole texts.

    An item is contained if a window of as many words, or the whole of a shorter text, has a similarity of SIMILARITY or more: common 5-word shingles,
    counted as often as they occur, against all.  Words are runs of characters other than space and 0x09-0x0D, with
    A-Z in lower case; items of fewer than 5 words are compared as a whole, and null or empty ones are in no document.
    `docs` needs doc_id and text, `benchmark` item_id (whole numbers) and text.  Returns a row for each document and
    item that it contains: doc_id, item_id, first_word (of the most similar window, from 0) and similarity.
    """
    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, item_id long, first_word long, similarity double"
    items = benchmark.where("text is not null").select("item_id", "text").distinct().toLocalIterator()
    out = docs.sparkSession.createDataFrame([], schema)
    while some := list(islice(items, ITEMS_PER_BLOCK)):
        index = ItemIndex([r[0] for r in some], pa.array([r[1] for r in some], type=pa.string()))
        shared = docs.sparkSession.sparkContext.broadcast(index)
        out = out.union(docs.select("doc_id", "text").mapInArrow(_search(shared), schema))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item."""
    leaks = benchmark_leaks(docs, benchmark).select(F.col("doc_id").alias("leaking")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(F.col("leaking")), "left_anti")
