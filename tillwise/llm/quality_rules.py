"""Quality verdicts: fixed limits on repetition and length, then a hashed n-gram classifier.

The classifier is a logistic regression over hashed words, pairs of neighbouring words and runs of four characters, each
text being the mean weight of its n-grams of every kind.  It is fitted on a bounded sample of labelled texts and calibrated on the part of the sample that the weights
weren't learnt from; only then is its output held against the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.labels import LabelledTexts, fit_logistic, labelled_texts, sigmoid
from tillwise.llm.statistics import text_counts
from tillwise.llm.textarrays import Block, find_words, hash_spans, mix, owners, text_blocks

HASH_BITS = 18
#: Words, pairs of words and runs of characters.
KINDS = 3
#: Labelled texts of each class that the classifier is fitted on.
SAMPLE_PER_CLASS = 2000
STEPS = 60
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_PROBABILITY = 0.5
REPORTED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _features(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """The hashed words, pairs of words and runs of four characters of a block's texts, each with the texts' numbers."""
    words = find_words(block)
    word, of_word = hash_spans(block.data, words.starts, words.ends), owners(words.first)
    # Bytes 0x80-0xBF continue a character.
    starts = np.append(np.flatnonzero(block.data & 0xC0 != 0x80), len(block.data))
    run, of_run = hash_spans(block.data, starts[:-4], starts[4:]), owners(block.offsets)[starts[:-1]]
    kinds = [(word, of_word, of_word), (mix(word[:-1] * np.uint64(3) + word[1:]), of_word[:-1], of_word[1:]), (run, of_run[:len(run)], of_run[3:])]
    return [(((gram >> np.uint64(64 - HASH_BITS)) + np.uint64(kind << HASH_BITS)).astype(np.int32)[first == last], first[first == last])
            for kind, (gram, first, last) in enumerate(kinds)]


class TextModel(NamedTuple):
    weights: np.ndarray
    slope: float
    constant: float

    def logits(self, block: Block) -> np.ndarray:
        n = len(block.offsets) - 1
        total = np.zeros(n)
        for feature, text in _features(block):
            total += np.bincount(text, self.weights[feature], n) / np.maximum(np.bincount(text, minlength=n), 1)
        return total

    def probabilities(self, block: Block) -> np.ndarray:
        return sigmoid(self.slope * self.logits(block) + self.constant)


def fit(sample: LabelledTexts) -> TextModel:
    """Learn weights from three of four texts by full-batch gradient steps and calibrate on the fourth."""
    model = TextModel(np.zeros(KINDS << HASH_BITS, dtype=np.float32), 1.0, 0.0)
    if not len(sample.labels):
        return model
    feature, text = [], []
    for block in text_blocks(sample.texts):
        for f, t in _features(block):
            # Equal n-grams of a text go on as one with their share of it.
            keys, n = np.unique(t.astype(np.int64) << 32 | f, return_counts=True)
            owner = keys >> 32
            feature.append((keys & 0xFFFFFFFF).astype(np.int32))
            text.append(np.stack([owner + block.first, n / np.bincount(owner, n)[owner]]).astype(np.float32))
    feature, (text, share) = np.concatenate(feature), np.concatenate(text, axis=1)
    text = text.astype(np.int32)
    fitted = np.arange(len(sample.labels)) % 4 != 3
    weight = sample.weights * fitted / max((sample.weights * fitted).sum(), 1e-9)
    w, mean, square, constant = model.weights.astype(np.float64), 0.0, 0.0, 0.0
    for step in range(1, STEPS + 1):
        error = weight * (sigmoid(np.bincount(text, share * w[feature], len(weight)) + constant) - sample.labels)
        slope = np.bincount(feature, share * error[text], len(w)) + 1e-7 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w -= 1.0 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
        constant -= 2 * error.sum()
    logit = np.bincount(text, share * w[feature], len(weight))
    other = ~fitted if len(set(sample.labels[~fitted])) == 2 else np.ones_like(fitted)
    slope, constant = fit_logistic(logit[other, None], sample.labels[other], sample.weights[other], 1e-5)
    return TextModel(w.astype(np.float32), float(slope), float(constant))


def _judge(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                n = text_counts(block)
                failed = (n["n_words"] < MIN_WORDS) | (100 * n["n_repeat_words"] > MAX_REPEAT_PERCENT * n["n_words"])
                good = shared.value.probabilities(block)
                rows = batch.slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *(pa.array(n[c].astype(np.int64)) for c in REPORTED), pa.array(failed),
                     pa.array(~failed & (good >= MIN_PROBABILITY)), pa.array(good)],
                    [*rows.schema.names, *REPORTED, "base_failed", "kept", "quality"])
    return run


def quality_verdicts(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge whole texts: too short or repetitive ones fail at once, the others by the classifier's probability.

    Words are runs of characters other than space and 0x09-0x0D; a null text has none.  `labelled` holds the texts
    that `labels` (doc_id, quality) speaks of.  Without labels of both classes the classifier judges nothing: every
    text has the same probability, the share of good ones.  Returns the given columns, which need text, with n_words,
    word_chars (characters in words), n_symbols (of #*$%&|<>), n_dup_lines (lines with a word that repeat an earlier
    one), n_repeat_words (words in 5-word runs that the text has twice or more), base_failed, kept and quality.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(labelled_texts(labelled, labels, "quality", SAMPLE_PER_CLASS)))
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(_judge(shared), f"{kinds}, " + ", ".join(f"{c} long" for c in REPORTED) +
                           ", base_failed boolean, kept boolean, quality double")
