"""Near-duplicate documents by an inverted join over the coordinates of MinHash signatures.

Every distinct shingle set gets a signature of SIGNATURE minima.  It is posted under (coordinate, value) pairs, and
sets that collide often enough are compared in full.  Two sets with MATCHES equal coordinates share at least one of
the SIGNATURE - MATCHES + 1 pairs that come first in any common order; the order puts pairs that many documents have
last, so the long posting lists are skipped and only looked up in the signatures.

A list isn't expanded into all its pairs.  Its members are first compared with its smallest id; then only pairs of
different components remain to be compared, which for a group of copies are none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.components import connected_components
from tillwise.llm.storage import Scratch, stored
from tillwise.llm.textarrays import LOWER_VALUES, distinct, find_words, hash_spans, mix, shingles, text_blocks

SIGNATURE = 32
#: Sets of similarity 0.8 have fewer equal coordinates than this about twice in a million pairs.
MATCHES = 13
PREFIX = SIGNATURE - MATCHES + 1
#: A posting list is long if it has over one in so many documents; so there are SIGNATURE times as many at most.
LONG_LIST_SHARE = 10_000

SKETCH = SIGNATURE // 8
SKETCH_COLUMNS = [f"sketch_{k}" for k in range(SKETCH)]
#: Bits that hold whether an odd number of a set's shingles falls on them, 64 to a column.  Two sets differ in at
#: least as many shingles as bits, so this bound never loses a similar pair; it is sharp for up to about 1,000 words.
PARITY_BITS = 512
PARITY_COLUMNS = [f"parity_{k}" for k in range(PARITY_BITS // 64)]

_FACTORS = (mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = mix(np.arange(101, SIGNATURE + 101, dtype=np.uint64)).astype(np.uint32)


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of texts: its first row, the texts' distinct shingles in order, and where each text's begin."""
    for block in text_blocks(column):
        words = find_words(block)
        hashes = hash_spans(block.data, words.starts, words.ends, LOWER_VALUES)
        values, text = distinct(*shingles(hashes, words.first, size))
        yield block.first, values, np.searchsorted(text, np.arange(len(block.offsets)))


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            count, one, two = (np.zeros(rows, dtype=np.int64) for _ in range(3))
            signature = np.zeros((rows, SIGNATURE), dtype=np.uint32)
            parity = np.zeros((rows, PARITY_BITS // 64), dtype=np.int64)
            for first, values, bounds in _sets(batch.column("text"), size):
                n = np.diff(bounds)
                full, starts = first + np.flatnonzero(n), bounds[:-1][n > 0]
                count[first:first + len(n)] = n
                places = np.repeat(np.arange(len(n)) * PARITY_BITS, n) + (values >> np.uint64(40)).astype(np.int64) % PARITY_BITS
                odd = np.bincount(places, minlength=len(n) * PARITY_BITS) & 1
                parity[first:first + len(n)] = np.packbits(odd.astype(bool)).view(np.int64).reshape(len(n), -1)
                if len(full):
                    one[full] = np.add.reduceat(mix(values + np.uint64(1)), starts).view(np.int64)
                    two[full] = np.add.reduceat(mix(values ^ np.uint64(0x5555_5555_5555)), starts).view(np.int64)
                    small = values.astype(np.uint32)
                    for k in range(SIGNATURE):
                        signature[full, k] = np.minimum.reduceat((small ^ _SHIFTS[k]) * _FACTORS[k], starts)
            # The lowest bytes of the coordinates, eight to a number, tell most dissimilar pairs apart inside a join.
            sketch = np.ascontiguousarray(signature.astype(np.uint8)).view(np.int64)
            flat = pa.py_buffer(signature.tobytes())
            marks = pa.py_buffer((np.arange(rows + 1) * SIGNATURE * 4).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count), pa.array(one), pa.array(two),
                 pa.Array.from_buffers(pa.binary(), rows, [None, marks, flat]),
                 *(pa.array(np.ascontiguousarray(sketch[:, k])) for k in range(SKETCH)),
                 *(pa.array(np.ascontiguousarray(column)) for column in parity.T)],
                ["doc_id", "n_shingles", "digest_1", "digest_2", "signature", *SKETCH_COLUMNS, *PARITY_COLUMNS])
    return run


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(-1, SIGNATURE)


def _keys(signatures: np.ndarray) -> np.ndarray:
    """One number for each (coordinate, value) pair."""
    return (np.arange(SIGNATURE, dtype=np.int64) << 32) | signatures.astype(np.int64)


def _all_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, n = np.unique(_keys(_matrix(batch.column("signature"))), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["posting", "n"])


def _prefix_postings(long_keys: np.ndarray, long_counts: np.ndarray):
    """Post each document under its PREFIX pairs with the shortest lists; short lists count as equally short."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _keys(_matrix(batch.column("signature")))
            length = np.zeros(keys.shape, dtype=np.int64)
            if len(long_keys):
                at = np.minimum(np.searchsorted(long_keys, keys), len(long_keys) - 1)
                length = np.where(long_keys[at] == keys, long_counts[at], 0)
            # Ties go by the key itself, so that all documents use one order.
            order = np.lexsort((keys, length), axis=1)[:, :PREFIX]
            kept = np.take_along_axis(keys, order, axis=1).ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(kept), *(pa.array(np.repeat(np.asarray(batch.column(c)), PREFIX)) for c in ("doc_id", "n_shingles"))],
                ["posting", "doc_id", "n_shingles"])
    return run


def _enough_matches(percent: int):
    """Keep pairs whose sizes allow the similarity and whose signatures have MATCHES equal coordinates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                equal = (_matrix(batch.column("signature_a")) == _matrix(batch.column("signature_b"))).sum(axis=1)
                n, m = np.asarray(batch.column("n_a")), np.asarray(batch.column("n_b"))
                kept = (equal >= MATCHES) & (100 * np.minimum(n, m) >= percent * np.maximum(n, m))
                yield batch.select(["a", "b"]).filter(pa.array(kept))
    return run


def _may_match(percent: int) -> Column:
    """Whether sizes and sketches allow a pair to be similar: MATCHES equal bytes and few shingles in one set only."""
    equal = F.lit(SIGNATURE)
    for c in SKETCH_COLUMNS:
        differ = F.col(c).bitwiseXOR(F.col(f"{c}_b"))
        for k in (4, 2, 1):  # afterwards the lowest bit of each byte tells whether the byte had any
            differ = differ.bitwiseOR(F.shiftrightunsigned(differ, k))
        equal -= F.bit_count(differ.bitwiseAND(F.lit(0x0101010101010101)))
    n, m = F.col("n_shingles"), F.col("n_shingles_b")
    apart = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_b"))) for c in PARITY_COLUMNS), F.lit(0))
    return ((100 * n >= percent * m) & (100 * m >= percent * n) & (equal >= MATCHES)
            & ((100 + percent) * apart <= (100 - percent) * (n + m)))


def _similar(size: int, percent: int):
    """Compare the full shingle sets of pairs of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [batch.column(c).fill_null("") for c in ("text_a", "text_b")]
            kept = np.zeros(batch.num_rows, dtype=bool)
            for low in range(0, batch.num_rows, 64):
                high = min(low + 64, batch.num_rows)
                # The texts of a pair lie side by side, so that they fall into one block or are read as two.
                sides = pa.concat_arrays([x.slice(low, high - low) for x in both])
                values, text = [], []
                for first, found, bounds in _sets(sides, size):
                    values.append(found)
                    text.append(np.repeat(np.arange(len(bounds) - 1) + first, np.diff(bounds)))
                values, text = np.concatenate(values), np.concatenate(text)
                n = np.bincount(text, minlength=2 * (high - low))
                union = np.bincount(distinct(values << np.uint64(10), text % (high - low))[1], minlength=high - low)
                shared = n[:high - low] + n[high - low:] - union
                kept[low:high] = (100 * shared >= percent * union) & (union > 0)
            yield batch.select(["a", "b"]).filter(pa.array(kept))
    return run


def _links(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int, scratch: Scratch) -> DataFrame:
    """Those of the pairs (a, b) of ids whose documents are similar."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                       F.col("signature").alias(f"signature_{side}")), side)
    near = scratch.stored(pairs.mapInArrow(_enough_matches(percent), "a long, b long").distinct())
    texts = near
    for side in "ab":
        texts = texts.join(docs.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return texts.mapInArrow(_similar(size, percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of `percent` / 100 or more.

    Words are runs of characters other than space and 0x09-0x0D, with A-Z in lower case.  A text with fewer words
    than a shingle has its whole word sequence as the only shingle; a null or empty text has none and is linked with
    nothing.  `docs` needs doc_id and text; other columns are ignored.  Returns one row per input row: doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links, itself included) and kept (whether doc_id is
    that id).  Rows that repeat a doc_id are one document, which has the links of all its texts.  A row without a
    doc_id has no component and is kept.
    """
    with Scratch(docs.sparkSession) as scratch:
        docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        rows = stored(docs.mapInArrow(_describe(shingle_words), "doc_id long, n_shingles long, digest_1 long, "
                                      "digest_2 long, signature binary, "
                                      + ", ".join(f"{c} long" for c in SKETCH_COLUMNS + PARITY_COLUMNS)))
        digest = ["digest_1", "digest_2"]
        full = rows.where("n_shingles > 0 and doc_id is not null")
        # Equal sets go on as one: the smallest id that has the set stands for it.
        classes = stored(full.groupBy(*digest).agg(F.min("doc_id").alias("first_id")))
        sets = scratch.stored(full.join(classes, [*digest]).where("doc_id = first_id").dropDuplicates(["doc_id", *digest])
                              .select("doc_id", "n_shingles", "signature", *SKETCH_COLUMNS, *PARITY_COLUMNS))
        long_list = max(2, sets.count() // LONG_LIST_SHARE)
        long_lists = (sets.mapInArrow(_all_postings, "posting long, n long").groupBy("posting").agg(F.sum("n").alias("n"))
                      .where(F.col("n") >= long_list).toPandas().sort_values("posting"))
        postings = scratch.stored(sets.mapInArrow(
            _prefix_postings(long_lists["posting"].to_numpy("int64"), long_lists["n"].to_numpy("int64")),
            "posting long, doc_id long, n_shingles long"))

        hubs = scratch.stored(postings.groupBy("posting").agg(
            F.min("doc_id").alias("b"), F.max("doc_id").alias("last"), F.min_by("n_shingles", "doc_id").alias("n_b"))
            .where("b < last").select("posting", "b", "n_b"))
        near_size = (100 * F.least("n_shingles", "n_b") >= percent * F.greatest("n_shingles", "n_b"))
        tried = scratch.stored(postings.join(hubs, "posting").where("doc_id > b").where(near_size)
                               .select(F.col("doc_id").alias("a"), "b").distinct())
        links = scratch.stored(_links(tried, sets, docs, shingle_words, percent, scratch))
        # A document that stands for one set and is in the class of another ties the two together.
        shared = full.join(classes, digest).select("doc_id", "first_id").distinct().where("doc_id <> first_id")
        several = scratch.stored(full.select("doc_id", *digest).distinct().groupBy("doc_id").count().where("count > 1"))
        links = links.union(shared.join(several, "doc_id", "left_semi"))
        components = connected_components(links)

        placed = scratch.stored(postings.join(components, F.col("doc_id") == F.col("node"), "left").select(
            "posting", "doc_id", F.coalesce("component", "doc_id").alias("component")))
        mixed = scratch.stored(placed.groupBy("posting").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                               .where("low < high").select("posting"))
        left = scratch.stored(placed.join(mixed, "posting").join(sets.drop("signature"), "doc_id"))
        other = left.select("posting", *(F.col(c).alias(f"{c}_b") for c in left.columns if c != "posting"))
        rest = left.join(other, "posting").where("component > component_b").where(_may_match(percent))
        rest = rest.select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b"))
        rest = rest.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
        more = scratch.stored(_links(rest, sets, docs, shingle_words, percent, scratch))
        if more.take(1):
            components = connected_components(components.union(more))

        members = rows.select("doc_id", "n_shingles", *digest).join(classes, digest, "left")
        reach = F.coalesce("component", F.when(F.col("n_shingles") > 0, F.col("first_id")), "doc_id")
        return (members.join(components, F.coalesce("first_id", "doc_id") == F.col("node"), "left")
                .select("doc_id", "n_shingles", reach.alias("component_id"))
                .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
