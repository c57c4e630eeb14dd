"""Packing: every token lies in one piece, sequences are full, and placement follows the sum-of-squares rule."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillwise.llm.packed_sequences import Levels, Packer, packed_pieces, sequences, with_checksums

END = 1


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_placement_has_the_smallest_sum_of_squares():
    size, random_ = 24, random.Random(5)
    levels, counts = Levels(size), Counter()
    for _ in range(400):
        length = random_.randint(1, size - 1)

        def cost(level: int) -> int:
            after = counts.copy()
            if level:
                after[level] -= 1
            if level + length < size:
                after[level + length] += 1
            return sum(n * n for n in after.values())

        options = [0] + [h for h in counts if counts[h] > 0 and h + length <= size]
        level = levels.place(length)
        assert level in options and cost(level) == min(map(cost, options))
        if level:
            counts[level] -= 1
        if level + length < size:
            counts[level + length] += 1
    assert {h: n for h, n in counts.items() if n} == {h: int(n) // 2 for h, n in enumerate(levels.count[:size]) if n}


def test_documents_that_never_fit_together_are_joined():
    packer = Packer(16, 0)
    for i in range(5000):
        packer.add(i, np.full(9, i))
    packer.join()
    fill = Counter()
    for _, _, ids, _, sequence, _ in packer.take():
        fill[sequence] += len(ids)
    assert sum(fill.values()) == 45_000 and all(n == 16 or n & (n - 1) == 0 for n in fill.values())


def _check(spark, docs, tokenizer, size=2048):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    pieces = packed_pieces(docs, tokenizer, END, size)
    want = Counter((r.doc_id, tuple(plain.encode(r.text or "", add_special_tokens=False).ids + [END])) for r in docs.collect())
    rows = pieces.collect()
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, len(r.ids)))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == size or (end < size and end & (end - 1) == 0)
    if max(want.values(), default=1) == 1:
        texts = defaultdict(list)
        for r in sorted(rows, key=lambda r: r.start):
            assert r.start == len(texts[r.doc_id])
            texts[r.doc_id] += r.ids
            assert r.doc_tokens == len(next(ids for doc, ids in want if doc == r.doc_id))
        assert Counter((doc, tuple(ids)) for doc, ids in texts.items()) == want
    assert sum(len(r.ids) for r in rows) == sum(len(ids) * n for (_, ids), n in want.items())
    return pieces, rows


def test_pieces_hold_the_tokenizers_ids(spark, data_root, tokenizer):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    pieces, rows = _check(spark, docs, tokenizer)
    digests = {(r.doc_id, r.start): (r.length, r.ids_crc32) for r in with_checksums(pieces).collect()}
    assert digests == {(r.doc_id, r.start): (len(r.ids), zlib.crc32(np.array(r.ids, "<u4"))) for r in rows}
    whole = {r.sequence_id: r for r in sequences(pieces).collect()}
    for r in rows:
        one = whole[r.sequence_id]
        assert r.offset in one.starts and one.ids[r.offset:r.offset + len(r.ids)] == r.ids


def test_odd_texts(spark, tokenizer):
    # Made-up texts: missing, empty, blank, repeated, long and with white space and marks beyond ASCII.
    texts = [None, "", " \n\t ", "One  two three four", "é ́x", "it's 12,000!!", "word " * 900, "<|endoftext|> a"]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(None, "no id", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, offset int")
    _check(spark, docs, tokenizer, size=64)
    _check(spark, docs.union(docs), tokenizer, size=64)
    assert packed_pieces(docs.limit(0), tokenizer, END).count() == 0
