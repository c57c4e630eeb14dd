"""Scoring texts with a bigram model whose pair counts lie in a log-frequency Bloom filter.

Texts are held as blocks of about RUN tokens.  Each block sends its distinct words, and the pairs of words in its training
texts, to buckets by hash.  A bucket adds up what it gets, answers every block with exact counts of its words, and puts the
pairs into a filter: a pair is entered once for each step of COUNTS that its count reaches, so probing step after step until
one is missing tells the count.  Filters grow with the corpus.  They are broadcast in parts of bounded size, and every block
looks up its pairs in each part, so no pair is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.storage import Scratch, stored
from tillwise.llm.textarrays import LOWER_VALUES, Block, find_words, hash_spans, mix, owners, text_blocks

#: Tokens in a block of texts, and distinct words and pairs that one bucket should get.
RUN = 1 << 20
#: Bits of a hash that tell distinct words apart, and distinct pairs; of a trillion, about one in 70,000 is taken for another.
KEY_BITS = 56
#: The token that ends every text and stands before its first word.
END = np.uint64(1)
SMOOTHING = 0.1
#: Classes of contexts by their counts' powers of two; each has its own weight.
CLASSES = 64
#: Steps for each doubling in which the weights' evidence is added up.
STEPS = 64
#: The counts of pairs that the filter tells apart, four for each doubling; others are rounded down.
COUNTS = np.unique(np.floor(2.0 ** (np.arange(4 * 50) / 4)).astype(np.int64))
#: Bits of a filter for each entry, and how many of them an entry sets; a missing one is found in about 1 of 100 probes.
ENTRY_BITS, MARKS = 12, 5
#: Bytes of filters that are broadcast at a time.
PART_BYTES = 64 << 20


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of the block's texts, an END after each text, and where each text's begin."""
    words = find_words(block)
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], END, dtype=np.uint64)
    out[np.arange(len(words.starts)) + owners(words.first)] = hash_spans(block.data, words.starts, words.ends, LOWER_VALUES) >> np.uint64(64 - KEY_BITS)
    return out, first


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers byte by byte of their places, since high bytes differ little."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(width, -1).T).view(kind).ravel()


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: their ids, whether they are held out, their lengths, distinct words and each token's word."""
    def joined() -> pa.RecordBatch:
        found, lengths, ids, out = zip(*held)
        words, place = np.unique(np.concatenate(found), return_inverse=True)
        # The most frequent words get the smallest numbers, which compress best.
        order = np.argsort(-np.bincount(place), kind="stable")
        words, place = words[order], np.argsort(order)[place]
        lengths, ids, out = np.concatenate(lengths), pa.concat_arrays(ids), pa.concat_arrays(out)
        ends = pa.array([0, len(ids)], type=pa.int32())
        trained = int(lengths[~out.to_numpy(zero_copy_only=False)].sum())
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(ends, ids), pa.ListArray.from_arrays(ends, out), pa.array([_pack(lengths)]), pa.array([_pack(np.diff(words, prepend=np.uint64(0)))]),
             pa.array([_pack(place.astype(np.uint32))]), pa.array([len(place)]), pa.array([trained])],
            ["doc_ids", "held_out", "lengths", "words", "place", "n_tokens", "n_trained"])

    held, n = [], 0
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            found, first = tokens(block)
            rows = batch.slice(block.first, block.last - block.first)
            held.append((found, np.diff(first), rows.column("doc_id"), rows.column("held_out")))
            n += len(found)
            if n >= RUN:
                yield joined()
                held, n = [], 0
    if held:
        yield joined()


def _pairs(words: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token, and a hash of both."""
    # Every text has an END, so the block's words do.
    before = np.concatenate([np.flatnonzero(words == END), place[:-1]])
    return before, mix(words[before] * np.uint64(3) + words[place]) >> np.uint64(64 - KEY_BITS)


class Texts:
    """A block of texts: their distinct words and pairs, and which of them each token is and ends."""

    def __init__(self, row: dict):
        self.held_out = np.array(row["held_out"], dtype=bool)
        self.lengths, self.words, self.place = _unpack(row["lengths"], np.int64), np.cumsum(_unpack(row["words"], np.uint64)), _unpack(row["place"], np.uint32)
        before, pairs = _pairs(self.words, self.place)
        self.pairs, at, self.pair = np.unique(pairs, return_index=True, return_inverse=True)
        #: The words that each distinct pair consists of.
        self.context, self.word = before[at], self.place[at]
        self.order = np.argsort(self.words, kind="stable")

    def trained(self) -> tuple[np.ndarray, np.ndarray]:
        """How often the block's training texts have each word and each pair."""
        weights = np.repeat(~self.held_out, self.lengths)
        return np.bincount(self.place, weights, len(self.words)), np.bincount(self.pair, weights, len(self.pairs))

    def totals(self, row: dict) -> tuple[np.ndarray, np.ndarray]:
        """How often all training texts have each word, by the buckets' answers, and each pair, by the filters."""
        words = np.empty(len(self.words))
        words[self.order] = np.concatenate([_unpack(p["totals"], np.uint64) for p in row["answers"]])
        steps = np.concatenate([_unpack(p["steps"], np.uint8) for p in row["found"]])
        # No pair is more frequent than its words.
        return words, np.minimum(np.append(0, COUNTS)[steps], np.minimum(words[self.context], words[self.word]))


def _send(bits: int):
    """A row for each block and each of 2 ** bits ranges of hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(KEY_BITS - bits)
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                texts = Texts(row)
                n_words, n_pairs = (n.astype(np.uint64) for n in texts.trained())
                columns = [pa.array(np.arange(1 << bits)), pa.array(np.full(1 << bits, row["block"]))]
                for keys, n in ((texts.words[texts.order], n_words[texts.order]), (texts.pairs[n_pairs > 0], n_pairs[n_pairs > 0])):
                    cuts = np.searchsorted(keys, borders)
                    columns += [pa.array([_pack(np.diff(x, prepend=np.uint64(0))) for x in np.split(keys, cuts)]), pa.array([_pack(x) for x in np.split(n, cuts)])]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "block", "words", "word_counts", "pairs", "pair_counts"])
    return run


def _added(keys: pd.Series, counts: pd.Series) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """How many keys each block sent, the distinct ones, which of them each is, and their total counts."""
    sent = [np.cumsum(_unpack(x, np.uint64)) for x in keys]  # they travel as differences
    distinct, place = np.unique(np.concatenate(sent), return_inverse=True)
    total = np.bincount(place, np.concatenate([_unpack(x, np.uint64) for x in counts]), len(distinct)).astype(np.uint64)
    return [len(x) for x in sent], distinct, place, total


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """A bucket's answers to all blocks; the first also has the number of its distinct words in training texts and its filter."""
    lengths, _, place, total = _added(rows["words"], rows["word_counts"])
    answers = np.split(total[place], np.cumsum(lengths)[:-1])
    vocabulary = np.zeros(len(rows), dtype=np.int64)
    vocabulary[0] = np.count_nonzero(total)
    _, pairs, _, counts = _added(rows["pairs"], rows["pair_counts"])
    return pd.DataFrame({"bucket": rows["bucket"], "block": rows["block"], "totals": [_pack(x) for x in answers], "vocabulary": vocabulary,
                         "filter": [filter_of(pairs, counts).tobytes()] + [None] * (len(rows) - 1)})


def _marks(pairs: np.ndarray, step: np.ndarray | int, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit cell of a filter of `size` cells that an entry lies in, and the bits that it sets there."""
    found = mix(pairs * np.uint64(256) + np.asarray(step).astype(np.uint64))
    marks = reduce(np.bitwise_or, (np.uint64(1) << (found >> np.uint64(6 * k) & np.uint64(63)) for k in range(MARKS)))
    return (found >> np.uint64(32)) * np.asarray(size).astype(np.uint64) >> np.uint64(32), marks


def filter_of(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A filter that holds each pair with every step that its count reaches."""
    steps = np.searchsorted(COUNTS, counts, side="right")
    entries = np.repeat(pairs, steps)
    step = np.arange(1, len(entries) + 1) - np.repeat(np.cumsum(steps) - steps, steps)
    out = np.zeros(1 + len(entries) * ENTRY_BITS // 64, dtype=np.uint64)
    np.bitwise_or.at(out, *_marks(entries, step, len(out)))
    return out


class Filters(NamedTuple):
    """The filters of neighbouring buckets, one after another."""

    bits: int
    bucket: int
    sizes: np.ndarray
    cells: np.ndarray

    def steps(self, pairs: np.ndarray) -> np.ndarray:
        """How many steps each pair's count reaches; each probe looks for one more, as long as the last was found."""
        bucket = (pairs >> np.uint64(KEY_BITS - self.bits)).astype(np.int64) - self.bucket
        size, first = self.sizes[bucket], (np.cumsum(self.sizes) - self.sizes)[bucket]
        out, left = np.zeros(len(pairs), dtype=np.uint8), np.arange(len(pairs))
        for step in range(1, len(COUNTS) + 1):
            cell, marks = _marks(pairs[left], step, size[left])
            left = left[self.cells[first[left] + cell.astype(np.int64)] & marks == marks]
            out[left] = step
            if not len(left):
                break
        return out


def _probe(filters):
    """Look up each block's distinct pairs that belong to the broadcast filters' buckets, in order of their hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = filters.value
        for batch in batches:
            for row in batch.to_pylist():
                pairs = _pairs(np.cumsum(_unpack(row["words"], np.uint64)), _unpack(row["place"], np.uint32))[1]
                bucket = (pairs >> np.uint64(KEY_BITS - part.bits)).astype(np.int64) - part.bucket
                own = np.unique(pairs[(bucket >= 0) & (bucket < len(part.sizes))])
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]]), pa.array([part.bucket]), pa.array([_pack(part.steps(own))])], ["block", "bucket", "steps"])
    return run


def _found(scratch: Scratch, blocks: DataFrame, counted: DataFrame, bits: int) -> DataFrame:
    """The steps that all filters tell each block, part by part."""
    filters = counted.where("filter is not null").select("bucket", "filter")
    sizes = {r["bucket"]: r["size"] for r in filters.select("bucket", F.length("filter").alias("size")).collect()}
    parts, room = [], 0
    for bucket in range(1 << bits):
        size = sizes.get(bucket, 0)
        if size > room:
            parts.append([])
            room = max(PART_BYTES, size)
        if parts:
            parts[-1].append(bucket)
        room -= size
    out = []
    for part in parts:
        cells = [np.frombuffer(r["filter"], dtype=np.uint64) for r in filters.where(F.col("bucket").between(part[0], part[-1])).orderBy("bucket").collect()]
        shared = blocks.sparkSession.sparkContext.broadcast(Filters(bits, part[0], np.array([len(c) for c in cells]), np.concatenate(cells)))
        out.append(scratch.stored(blocks.select("block", "words", "place").mapInArrow(_probe(shared), "block long, bucket long, steps binary")))
        shared.destroy()
    return reduce(DataFrame.union, out) if out else blocks.select("block", F.lit(0).cast("long").alias("bucket"), F.lit(b"").alias("steps"))


class Model(NamedTuple):
    """What all blocks share."""

    train_tokens: int
    vocabulary: int
    weights: np.ndarray

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + SMOOTHING) / (self.train_tokens + SMOOTHING * (self.vocabulary + 1))


def context_class(counts: np.ndarray) -> np.ndarray:
    """0 for contexts that weren't seen, then one class for each doubling."""
    return np.where(counts > 0, np.log2(np.maximum(counts, 1)).astype(np.int64) + 1, 0)


def _evidence(model: Model):
    """How many training tokens of each class of context have which ratio of their share after it to their unigram probability.

    Each token is taken off the counts that judge it.  Ratios are in STEPS for each doubling; null stands for 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                texts = Texts(row)
                words, pairs = texts.totals(row)
                n = texts.trained()[1]
                seen = n > 0
                context, pairs, words = words[texts.context][seen] - 1, pairs[seen] - 1, words[texts.word][seen] - 1
                again = pairs > 0
                ratio = np.log2(np.where(again, pairs, 1) / np.maximum(context, 1) / model.unigram(words))
                # Ratios are far from the ends of 2 ** 20 steps.
                step = np.where(again, np.rint(ratio * STEPS).astype(np.int64) + (1 << 19), 0)
                keys, place = np.unique(context_class(context) << 20 | step, return_inverse=True)
                step = keys & (1 << 20) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys >> 20), pa.array(step - (1 << 19), mask=step == 0), pa.array(np.bincount(place, n[seen]).astype(np.int64))],
                    ["class", "step", "n"])
    return run


def _weights(model: Model, resolved: DataFrame) -> np.ndarray:
    """Interpolation weights of the bigram share for each class of context, by expectation maximisation."""
    found = resolved.mapInArrow(_evidence(model), "class long, step long, n long").groupBy("class", "step").agg(F.sum("n").alias("n")).toPandas()
    group, n = found["class"].to_numpy("int64"), found["n"].to_numpy("float64")
    ratio = np.nan_to_num(np.exp2(found["step"].to_numpy("float64", na_value=np.nan) / STEPS))
    weights, all_ = np.full(CLASSES, 0.5), np.bincount(group, n, CLASSES)
    for _ in range(20):
        part = weights[group] * ratio
        weights = (np.bincount(group, n * part / (part + 1 - weights[group]), CLASSES) + 0.5) / (all_ + 1)
    weights = np.clip(weights, 0.001, 0.95)
    weights[0] = 0
    return weights


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                values = row.to_pylist()[0]
                texts = Texts(values)
                words, pairs = texts.totals(values)
                single, context = model.unigram(words), words[texts.context]
                weight = model.weights[context_class(context)]
                score = np.log10(weight * pairs / np.maximum(context, 1) + (1 - weight) * single[texts.word])
                first = np.cumsum(texts.lengths) - texts.lengths
                total = lambda x: pa.array(np.add.reduceat(x, first))
                yield pa.RecordBatch.from_arrays(
                    [row.column("doc_ids").flatten(), row.column("held_out").flatten(), pa.array(texts.lengths),
                     total((words > 0).astype(np.int64)[texts.place]), total(np.log10(single)[texts.place]), total(score[texts.pair])],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])
    return run


def language_model_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of whole texts under a smoothed bigram model learnt from the rows that aren't held out.

    Tokens are runs of characters other than space and 0x09-0x0D, with A-Z in lower case, then one end token.  `docs`
    needs doc_id and text; a null text is an empty one, whose only token is the end; where `held_out` is null the row
    is learnt from.  Returns one row per input row: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (the add-0.1 unigram model's log10 probability) and score (this model's).
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    kind = dict(docs.dtypes)["doc_id"]
    with Scratch(docs.sparkSession) as scratch:
        blocks = scratch.stored(docs.mapInArrow(
            _index, f"doc_ids array<{kind}>, held_out array<boolean>, lengths binary, words binary, place binary, n_tokens long, n_trained long")
            .withColumn("block", F.monotonically_increasing_id()))
        n_tokens, n_trained = (x or 0 for x in blocks.agg(F.sum("n_tokens"), F.sum("n_trained")).first())
        bits = max(4, math.ceil(math.log2(max(1, n_tokens / RUN))))
        counted = scratch.stored(
            blocks.mapInArrow(_send(bits), "bucket long, block long, words binary, word_counts binary, pairs binary, pair_counts binary")
            .groupBy("bucket").applyInPandas(_add_up, "bucket long, block long, totals binary, vocabulary long, filter binary"))
        of_block = lambda rows, column, name: rows.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", column))).alias(name))
        resolved = scratch.stored(blocks.join(of_block(counted, "totals", "answers"), "block")
                                  .join(of_block(_found(scratch, blocks, counted, bits), "steps", "found"), "block"))
        model = Model(n_trained, counted.agg(F.sum("vocabulary")).first()[0] or 0, np.zeros(CLASSES))
        model = model._replace(weights=_weights(model, resolved))
        return stored(resolved.mapInArrow(
            _score(model), f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double").select(
            "doc_id", "held_out", "n_tokens", "n_known", F.lit(n_trained).cast("long").alias("train_tokens"), "base_score", "score"))
