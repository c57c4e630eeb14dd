"""Ranked search for words over an inverted index, by best-first search of document intervals.

The index divides the corpus into shards, each a block of documents, with one posting list for each term of a shard.
Within a shard, every query term's list gets a sparse table that tells the greatest weight between any two documents at
once.  A query starts from the whole shard as one interval.  The sum of its terms' greatest weights bounds the score of
every document in an interval, so the interval with the highest bound is split at its heaviest document, which is
scored exactly, and intervals are left out once their bound is below the scores that are already found.  Every document
that can be among the best is therefore scored, and no other needs to be.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.storage import stored
from tillwise.llm.textarrays import LOWER_VALUES, Block, find_words, hash_spans, owners, text_blocks

#: A shard ends after so many documents or bytes of text, so the memory of a search doesn't grow with the corpus.
SHARD_DOCS = 1 << 13
SHARD_BYTES = 1 << 24
#: Query terms that are searched for at once; more queries are answered in several passes over the index.
TERMS_AT_ONCE = 1 << 20
#: Intervals that are split in one step.
WIDEST_STEP = 512

#: Bytes of terms: ASCII letters and digits, and all of every character beyond ASCII.
TERM_BYTES = np.zeros(256, dtype=bool)
TERM_BYTES[48:58] = TERM_BYTES[65:91] = TERM_BYTES[97:123] = TERM_BYTES[128:] = True

INDEX_COLUMNS = "shard long, term long, docs array<int>, counts array<int>"


def _terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each term in a block, with A-Z read as a-z, and its text's number."""
    found = find_words(block, TERM_BYTES)
    return hash_spans(block.data, found.starts, found.ends, LOWER_VALUES).view(np.int64), owners(found.first)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.astype(np.int32)))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        for block in text_blocks(batch.column("text"), SHARD_BYTES, SHARD_DOCS):
            hashes, text = _terms(block)
            n = block.last - block.first
            ids = batch.column("doc_id").slice(block.first, n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard]), pa.nulls(1, pa.int64()), _lists(np.arange(n), np.array([0, n])),
                 _lists(np.bincount(text, minlength=n), np.array([0, n])), pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), ids)],
                ["shard", "term", "docs", "counts", "ids"])
            order = np.argsort(hashes, kind="stable")  # a term's texts stay in order
            hashes, text = hashes[order], text[order]
            new_term = np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)]
            starts = np.flatnonzero(new_term | np.concatenate([[True], text[1:] != text[:-1]])[:len(hashes)])
            lists = np.flatnonzero(new_term[starts])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(lists), shard)), pa.array(hashes[starts[lists]]), _lists(text[starts], np.append(lists, len(starts))),
                 _lists(np.diff(np.append(starts, len(hashes))), np.append(lists, len(starts))), pa.nulls(len(lists), pa.list_(ids.type))],
                ["shard", "term", "docs", "counts", "ids"])
            shard += 1


def search_index(docs: DataFrame) -> DataFrame:
    """The inverted index of whole texts, written to the shared folder.

    One row for each shard and term has the numbers of the documents that hold it and how often each does; a term is
    known by a 64-bit hash.  One more row for each shard, without a term, has all its documents' ids and lengths.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return stored(docs.select("doc_id", "text").mapInArrow(_index, f"{INDEX_COLUMNS}, ids array<{kind}>"))


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            hashes, text = _terms(block)
            yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(text + block.first)), pa.array(hashes)], ["item", "term"])


class Queries(NamedTuple):
    """Distinct terms of several queries: query i has those from first[i] to first[i + 1], each so many times."""

    items: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    repeats: np.ndarray


def _gathered(terms: DataFrame) -> Queries:
    rows = terms.toArrow().sort_by([("item", "ascending"), ("term", "ascending")])
    items, first = np.unique(rows.column("item").to_numpy(), return_index=True)
    return Queries(items, np.append(first, rows.num_rows), rows.column("term").to_numpy(), rows.column("repeats").to_numpy())


class Lists:
    """A shard's posting lists one after another, with one sparse table over all of them.

    At level j the table has, for each place, the heaviest of the 2**j postings from there on.  Two overlapping
    entries answer any part of one list.
    """

    def __init__(self, docs: np.ndarray, weights: np.ndarray, bounds: np.ndarray, n_docs: int):
        self.docs, self.weights, self.bounds, self.n_docs = docs, weights, bounds, n_docs
        self.heaviest = np.zeros((max(1, int(np.diff(bounds).max(initial=1)).bit_length()), max(1, len(docs))), dtype=np.int32)
        self.heaviest[0] = np.arange(self.heaviest.shape[1])
        for j in range(1, len(self.heaviest)):
            half = 1 << (j - 1)
            below, size = self.heaviest[j - 1], len(docs) - 2 * half + 1
            a, b = below[:size], below[half:half + size]
            self.heaviest[j, :size] = np.where(weights[a] >= weights[b], a, b)
        self.level = np.zeros(n_docs + 2, dtype=np.int32)
        for j in range(1, len(self.heaviest)):
            self.level[1 << j:] = j

    def search(self, lists: np.ndarray, repeats: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the `most` with the highest scores above 0, and their scores; all ties are there."""
        repeats = repeats[:, None]
        # Where each term's first posting at or after each document lies.
        place = np.zeros((len(lists), self.n_docs + 1), dtype=np.int32)
        for row, one in zip(place, lists):
            row[self.docs[self.bounds[one]:self.bounds[one + 1]] + 1] = 1
        np.cumsum(place, axis=1, out=place)
        place += self.bounds[lists].astype(np.int32)[:, None]

        def bounds(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            a, b = place[:, low], place[:, high]
            level = self.level[b - a]
            some = b > a
            x, y = self.heaviest[level, np.where(some, a, 0)], self.heaviest[level, np.where(some, b - (1 << level), 0)]
            best = np.where(self.weights[x] >= self.weights[y], x, y)
            weights = self.weights[best] * repeats * some
            return weights.sum(axis=0), self.docs[best[weights.argmax(axis=0), np.arange(len(low))]]

        low, high = np.zeros(1, dtype=np.int64), np.full(1, self.n_docs)
        bound, middle = bounds(low, high)
        found, scores, least, step = [], [], 1, 1
        kept = np.empty(0, dtype=np.int64)
        while True:
            open_ = bound >= least
            low, high, bound, middle = low[open_], high[open_], bound[open_], middle[open_]
            if not len(low):
                break
            now = np.ones(len(low), dtype=bool)
            if len(low) > step:
                now[np.argpartition(bound, len(low) - step)[:len(low) - step]] = False
            step = min(2 * step, WIDEST_STEP)
            at = middle[now]
            a = place[:, at]
            score = (self.weights[np.minimum(a, len(self.weights) - 1)] * repeats * (place[:, at + 1] > a)).sum(axis=0)
            found.append(at[score >= least])
            scores.append(score[score >= least])
            kept = np.sort(np.concatenate([kept, scores[-1]]))[-most:]
            if len(kept) == most:
                least = max(1, int(kept[0]))
            new_low, new_high = np.concatenate([low[now], at + 1]), np.concatenate([at, high[now]])
            filled = new_high > new_low
            new_low, new_high = new_low[filled], new_high[filled]
            new_bound, new_middle = bounds(new_low, new_high)
            rest = ~now
            low, high = np.concatenate([low[rest], new_low]), np.concatenate([high[rest], new_high])
            bound, middle = np.concatenate([bound[rest], new_bound]), np.concatenate([middle[rest], new_middle])
        found, scores = np.concatenate(found or [kept]), np.concatenate(scores or [kept])
        return found[scores >= least], scores[scores >= least]


def _search(queries: Queries, documents: int, tokens: int, most: int):
    """Answer all queries from one shard."""
    def run(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks().sort_by("term")  # the row of the documents, which has no term, comes last
        lists = shard.slice(0, shard.num_rows - 1)
        ids, length = (shard.column(c).chunk(0)[-1].values for c in ("ids", "counts"))
        m = 75 + 25 * np.asarray(length).astype(np.int64) * documents // max(tokens, 1)
        out = []
        if lists.num_rows:
            docs, counts = (lists.column(c).combine_chunks().flatten().to_numpy() for c in ("docs", "counts"))
            sizes = np.diff(np.asarray(lists.column("docs").combine_chunks().offsets))
            weights = np.repeat(lists.column("weight").to_numpy(), sizes) * (1_000_000_000 * counts.astype(np.int64) // (1000 * counts.astype(np.int64) + 12 * m[docs]))
            postings = Lists(docs, weights, np.concatenate([[0], np.cumsum(sizes)]), len(m))
            terms = lists.column("term").to_numpy()
            for item, a, b in zip(queries.items, queries.first[:-1], queries.first[1:]):
                at = np.minimum(np.searchsorted(terms, queries.terms[a:b]), len(terms) - 1)
                here = terms[at] == queries.terms[a:b]
                if here.any():
                    found, scores = postings.search(at[here], queries.repeats[a:b][here], most)
                    best = pa.table({"item": np.full(len(found), item), "doc_id": ids.take(pa.array(found)), "score": scores})
                    out.append(best.sort_by([("score", "descending"), ("doc_id", "ascending")]).slice(0, most))
        return pa.concat_tables(out) if out else pa.table({"item": pa.array([], pa.int64()), "doc_id": ids.slice(0, 0), "score": pa.array([], pa.int64())})
    return run


def ranked_documents(docs: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """The `most` documents with the highest scores above 0 for each query: item_id, rank, doc_id, score.

    `docs` has doc_id and text, `queries` has item_id and text; other columns are ignored.  A term's weight w falls with
    the number of documents that hold it; a document's score sums w * (10**9 * tf div (1000 * tf + 12 * m)) over the
    query's terms, repeats included, where tf counts the term in the document and m grows with the document's length.
    Equal scores are ranked by ascending doc_id, a missing one first.  Null and empty texts have no terms: such a
    document is never found, such a query finds nothing.  Repeated documents are each ranked; equal rows of `queries`
    are one query, and different texts under one item_id are queries of their own.
    """
    kind = dict(docs.dtypes)["doc_id"]
    index = search_index(docs)
    asked = stored(queries.select("item_id", "text").distinct().withColumn("item", F.monotonically_increasing_id()))
    terms = stored(asked.select("item", "text").mapInArrow(_query_terms, "item long, term long")
                   .groupBy("item", "term").agg(F.count(F.lit(1)).alias("repeats")))
    shards = index.where("term is null").select("shard", F.explode("counts").alias("n"))
    documents, tokens, n_shards = shards.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0)), F.count_distinct("shard")).first()
    passes = max(1, math.ceil(terms.count() / TERMS_AT_ONCE))
    found = []
    for i in range(passes):
        part = terms.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i)
        frequencies = index.select("term", F.size("docs").alias("n")).join(part.select("term").distinct(), "term").groupBy("term").agg(F.sum("n").alias("n"))
        weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("n") + 1)))
        lists = (index.join(stored(frequencies.select("term", weight.alias("weight"))), "term").select("shard", "term", "weight", "docs", "counts", "ids")
                 .union(index.where("term is null").select("shard", "term", F.lit(None).cast("long"), "docs", "counts", "ids")))
        found.append(lists.repartition(max(1, n_shards), "shard").groupBy("shard").applyInArrow(
            _search(_gathered(part), documents, tokens, most), f"item long, doc_id {kind}, score long"))
    best = found[0]
    for other in found[1:]:
        best = best.union(other)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= most).join(asked, "item").select("item_id", "rank", "doc_id", "score")
