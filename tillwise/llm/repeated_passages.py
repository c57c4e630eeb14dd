"""Passages that several documents share, found with a sparse suffix array.

Only suffixes at minimisers are kept: positions whose next GRAM words have the smallest hash among SPARSE neighbouring
positions.  Equal passages have equal minimisers, and one of PASSAGE words has one in its first SPARSE words.  The
suffixes are sorted over the whole corpus by their first words and compared with their neighbours.  Around suffixes
with an equal neighbour, the match is extended to the left and right: every run of PASSAGE words there is looked for in
the other documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.memo import gather
from tillwise.llm.storage import Scratch, stored
from tillwise.llm.textarrays import LOWER_VALUES, Block, _power_tables, find_words, hash_spans, mix, owners, text_blocks, windows

PASSAGE = 50
SPARSE = 24
GRAM = 4
#: Words that a minimiser in the first SPARSE words of a passage has left in it.
PREFIX = PASSAGE - SPARSE + 1


def _slide(values: np.ndarray, size: int, of) -> np.ndarray:
    """Minimum or maximum of every run of `size` values, by runs of doubling length."""
    width = 1
    while 2 * width <= size:
        values = of(values[:-width], values[width:])
        width *= 2
    return of(values[:len(values) - (size - width)], values[size - width:])


def run_hashes(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of `size` words that begin at the given words."""
    up, down = _power_tables(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=total[1:])
    return mix((total[at + size] - total[at]) * down[at])


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(block)
    return hash_spans(block.data, words.starts, words.ends, LOWER_VALUES), words.first


def minimisers(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words at which suffixes are kept."""
    grams, at = windows(hashes, first, GRAM)
    if not len(at):
        return at
    values = np.full(len(hashes), np.uint64(0))
    values[at] = grams | np.uint64(1)
    if len(values) < SPARSE:
        return at[:0]
    # Runs that leave a text have a 0 among them or begin and end in different texts; they choose nothing.
    text = owners(first)
    least = _slide(values, SPARSE, np.minimum)
    least[text[:len(least)] != text[SPARSE - 1:]] = 0
    edge = np.zeros(SPARSE - 1, dtype=np.uint64)
    most = _slide(np.concatenate([edge, least, edge]), SPARSE, np.maximum)
    return np.flatnonzero((most == values) & (values > 0))


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            hashes, first = _words(block)
            at = minimisers(hashes, first)
            text = np.searchsorted(first, at, side="right") - 1
            whole = at + PREFIX <= first[text + 1]
            at, text = at[whole], text[whole]
            row = np.asarray(batch.column("row"))[block.first:block.last]
            yield pa.RecordBatch.from_arrays(
                [pa.array(run_hashes(hashes, at, PREFIX).view(np.int64)), pa.array(row[text]), pa.array((at - first[text]).astype(np.int32))],
                ["suffix", "row", "word"])


def _with_equal_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted suffixes that begin like the one before or after; those at a batch's ends pass, as the extension decides."""
    for batch in batches:
        suffix = np.asarray(batch.column("suffix"))
        if len(suffix):
            equal = np.concatenate([[True], suffix[1:] == suffix[:-1], [True]])
            yield batch.select(["row", "word"]).filter(pa.array(equal[1:] | equal[:-1]))


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run of PASSAGE words that has a matched suffix in its first SPARSE words."""
    for batch in batches:
        marks, matched = batch.column("words"), None
        marks, matched = np.asarray(marks.offsets), np.asarray(marks.values)
        for block in text_blocks(batch.column("text")):
            hashes, first = _words(block)
            n = np.diff(marks[block.first:block.last + 1])
            text = np.repeat(np.arange(len(n)), n)
            at = first[text] + matched[marks[block.first]:marks[block.last]]
            near = np.zeros(len(hashes) + 1, dtype=np.int64)
            np.add.at(near, np.maximum(at - SPARSE + 1, first[text]), 1)
            np.add.at(near, at + 1, -1)
            at = np.flatnonzero(np.cumsum(near)[:-1] > 0)
            text = np.searchsorted(first, at, side="right") - 1
            whole = at + PASSAGE <= first[text + 1]
            at, text = at[whole], text[whole]
            rows = [np.asarray(batch.column(c))[block.first:block.last][text] for c in ("row", "doc_id")]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, rows), pa.array((at - first[text]).astype(np.int32)), pa.array(run_hashes(hashes, at, PASSAGE).view(np.int64))],
                ["row", "doc_id", "word", "run"])


def _join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping runs of a document to passages; runs that it has first and others stay apart."""
    for batch in batches:
        runs = batch.column("runs")
        bounds, values = np.asarray(runs.offsets), np.asarray(runs.values)
        owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        order = np.lexsort((values >> 1, values & 1, owner))
        owner, word, again = owner[order], values[order] >> 1, values[order] & 1
        new = np.ones(len(word), dtype=bool)
        new[1:] = (owner[1:] != owner[:-1]) | (again[1:] != again[:-1]) | (word[1:] > word[:-1] + PASSAGE)
        at = np.flatnonzero(new)
        last = np.append(at[1:], len(word)) - 1
        rows = [np.asarray(batch.column(c))[owner[at]] for c in ("row", "doc_id")]
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, rows), pa.array(word[at].astype(np.int64)), pa.array((word[last] + PASSAGE).astype(np.int64)), pa.array(again[at] == 0)],
            ["row", "doc_id", "first_word", "end_word", "is_first"])


def _identified(docs: DataFrame) -> DataFrame:
    return docs.withColumn("row", F.xxhash64("doc_id", "text"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Find every passage of PASSAGE words or more that another document has too.

    Words are runs of characters other than space and 0x09-0x0D, with A-Z in lower case.  `docs` needs doc_id (whole
    numbers) and text.  Rows with a null id or text, and texts shorter than a passage, have no passages; rows that
    repeat a doc_id are one document, which doesn't count as another.  Returns a row for each passage: doc_id, row (a
    hash of id and text), first_word and end_word (from 0, the end excluded), and is_first: whether no document with a
    smaller id has it.
    """
    with Scratch(docs.sparkSession) as scratch:
        docs = _identified(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null"))
        order = ["suffix", "row", "word"]
        matched = (docs.mapInArrow(_suffixes, "suffix long, row long, word int").repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(_with_equal_neighbours, "row long, word int"))
        matched = scratch.stored(matched.groupBy("row").agg(F.collect_list("word").alias("words")))
        runs = scratch.stored(docs.join(matched, "row").mapInArrow(_extend, "row long, doc_id long, word int, run long"))
        shared = scratch.stored(runs.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                                .where("first_id < last_id").select("run", "first_id"))
        found = runs.join(shared, "run").select("row", "doc_id", (F.col("word") * 2 + (F.col("doc_id") > F.col("first_id")).cast("int")).alias("at"))
        return stored(found.groupBy("row", "doc_id").agg(F.collect_set("at").alias("runs")).mapInArrow(
            _join_runs, "row long, doc_id long, first_word long, end_word long, is_first boolean"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column("spans")
        texts = batch.column("text").to_pylist()
        for i, cuts in enumerate(spans.to_pylist()):
            if cuts:
                block = next(text_blocks(batch.column("text").slice(i, 1)))
                words = find_words(block)
                keep = np.ones(len(block.data), dtype=bool)
                for cut in cuts:
                    end = cut["end_word"]
                    keep[words.starts[cut["first_word"]]:words.starts[end] if end < len(words.starts) else len(keep)] = False
                texts[i] = block.data[keep].tobytes().decode()
        names = [n for n in batch.schema.names if n != "spans"]
        yield pa.RecordBatch.from_arrays([pa.array(texts, type=pa.string()) if n == "text" else batch.column(n) for n in names], names)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Cut repeated passages out of every document but the first that has them; rows and other columns stay."""
    passages = repeated_passages(docs).where("not is_first").groupBy("row").agg(
        F.collect_list(F.struct("first_word", "end_word")).alias("spans"))
    names = docs.columns
    plain = [F.col(f"`{c}`").alias(f"c{k}") if c != "text" else F.col("text") for k, c in enumerate(names)]
    rows = docs.select(*plain, F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row")).join(passages, "row", "left").drop("row")
    kinds = ", ".join(f"{n} {kind}" for n, kind in rows.dtypes if n != "spans")
    return rows.mapInArrow(_cut, kinds).toDF(*names)
