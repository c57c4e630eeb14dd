"""Toxicity by two Kneser-Ney models of words, one of toxic texts and one of ordinary ones.

Each model spells words letter by letter after the last CONTEXT bytes.  Both back off to the same counts of shorter
contexts, in which every distinct word counts once, so an expression that is rare in one class is judged by the forms
it is built from.  A text's score is the mean log-likelihood ratio of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.labels import LabelledTexts, fit_logistic, labelled_texts, sigmoid
from tillwise.llm.memo import Memo, gather
from tillwise.llm.textarrays import LOWER_VALUES, find_words, hash_spans, mix, owners, text_blocks

#: Labelled texts of each class that the models are fitted on.
SAMPLE_PER_CLASS = 2000
CONTEXT = 7
DISCOUNT = 0.75
#: How many occurrences the shared counts weigh in a class's model.
PRIOR = 3.0
BLOCK_BYTES = 1 << 22
#: From this log-likelihood ratio on a word counts as one that toxic texts are known for.
KNOWN_RATIO = 2.5
#: Added to a text's length, so that few words are weak evidence.
FEW_WORDS = 5

#: Letters of ASCII, apostrophes, and all bytes of other characters; everything else parts words.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[39, *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Letters:
    """Distinct words side by side, each between two spaces; every byte after the first space is to be predicted."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        bytes_, bounds = gather(data, starts, ends)
        at = np.arange(len(bytes_)) + 2 * owners(bounds) + 1
        self.values = np.full(len(bytes_) + 2 * len(starts), LOWER_VALUES[32], dtype=np.uint64)
        self.values[at] = LOWER_VALUES[bytes_]
        first = bounds[:-1] + 2 * np.arange(len(starts))
        self.word = np.repeat(np.arange(len(starts)), np.diff(bounds) + 1)
        self.at = np.arange(len(self.word)) + self.word + 1
        self.depth = self.at - first[self.word]

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the `size` bytes before each predicted one, or as many as the word has, with and without it."""
        context = np.full(len(self.at), size, dtype=np.uint64)
        for k in range(size, 0, -1):
            inside = self.depth >= k
            context = np.where(inside, context * np.uint64(0x9E3779B97F4A7C15) + self.values[np.maximum(self.at - k, 0)], context)
        return mix(context * np.uint64(0x9E3779B97F4A7C15) + self.values[self.at]), mix(context)


class Counts:
    """Discounted shares of n-grams after their contexts, and what is left for shorter contexts."""

    def __init__(self, grams: np.ndarray, contexts: np.ndarray, weights: np.ndarray, prior: float = 0.0):
        self.grams, first, inverse = np.unique(grams, return_index=True, return_inverse=True)
        n = np.bincount(inverse, weights)
        self.contexts, owner = np.unique(contexts[first], return_inverse=True)
        total = np.bincount(owner, n, len(self.contexts))
        taken = np.minimum(n, DISCOUNT)
        self.shares = ((n - taken) / (total[owner] + prior)).astype(np.float32)
        self.left = ((np.bincount(owner, taken, len(self.contexts)) + prior) / (total + prior)).astype(np.float32)

    def apply(self, grams: np.ndarray, contexts: np.ndarray, lower: np.ndarray) -> np.ndarray:
        find = lambda keys, values, x, none: np.where(
            keys[at := np.minimum(np.searchsorted(keys, x), len(keys) - 1)] == x, values[at], none)
        return find(self.grams, self.shares, grams, 0.0) + find(self.contexts, self.left, contexts, 1.0) * lower


def _once(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values, and the texts' numbers."""
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], text[new]


class ToxicityModel:
    def __init__(self, sample: LabelledTexts):
        self.slopes, self.constant, self.classes = np.zeros(2), -30.0, []
        toxic = sample.labels > 0
        if toxic.any():
            self.constant = 30.0
        if toxic.all() or not toxic.any():
            return
        fitted = np.arange(len(toxic)) % 4 != 3
        if len(set(toxic[~fitted])) < 2 or len(set(toxic[fitted])) < 2:
            fitted = np.ones(len(toxic), dtype=bool)
        hashes, owner, pieces, lengths = [], [], [], []
        for block in text_blocks(sample.texts):
            words = find_words(block, LETTERS)
            found = hash_spans(block.data, words.starts, words.ends, LOWER_VALUES)
            keep = fitted[block.first + owners(words.first)]
            one, first = np.unique(found[keep], return_index=True)
            first = np.flatnonzero(keep)[first]
            pieces.append(gather(block.data, words.starts[first], words.ends[first])[0])
            lengths.append((one, words.ends[first] - words.starts[first]))
            # A text counts each of its words once, so that one that repeats itself doesn't outweigh others.
            keys, at = _once(found, owners(words.first))
            hashes.append(keys[fitted[block.first + at]])
            owner.append((block.first + at)[fitted[block.first + at]])
        hashes, owner, data = (np.concatenate(x) for x in (hashes, owner, pieces))
        if not len(hashes):
            return
        keys, length = (np.concatenate(x) for x in zip(*lengths))
        ends = np.cumsum(length)
        keys, first = np.unique(keys, return_index=True)
        letters = Letters(data, (ends - length)[first], ends[first])
        number = np.searchsorted(keys, hashes)
        once = np.ones(len(letters.at))
        self.shared = [Counts(*letters.grams(k), once) for k in range(CONTEXT)]
        for label in (True, False):
            n = np.bincount(number[toxic[owner] == label], minlength=len(keys))[letters.word]
            grams, contexts = letters.grams(CONTEXT)
            self.classes.append(Counts(grams[n > 0], contexts[n > 0], n[n > 0], PRIOR))
        means = self.means(sample.texts)
        other = ~fitted if not fitted.all() else fitted
        split = lambda w: (w[:2], float(w[2]))
        self.slopes, self.constant = split(fit_logistic(means[other], sample.labels[other], sample.weights[other], 1e-5))

    def word_ratios(self, letters: Letters, words: int) -> np.ndarray:
        """Log-likelihood of each word in toxic texts less that in ordinary ones."""
        lower = np.full(len(letters.at), 1 / 256)
        for k, counts in enumerate(self.shared):
            lower = counts.apply(*letters.grams(k), lower)
        grams = letters.grams(CONTEXT)
        toxic, ordinary = (np.log(c.apply(*grams, lower)) for c in self.classes)
        return np.bincount(letters.word, toxic - ordinary, words)

    def means(self, column: pa.Array) -> np.ndarray:
        """The mean ratio of each text's distinct words, and the mean of what exceeds KNOWN_RATIO; 0 without words."""
        out = np.zeros((len(column), 2))
        if not self.classes:
            return out
        memo, ratios = getattr(self, "_memo", (None, None))
        for block in text_blocks(column, BLOCK_BYTES, len(column)):
            if memo is None or memo.full():
                memo, ratios = Memo(), np.empty(0)
            words = find_words(block, LETTERS)
            numbers, new = memo.look_up(hash_spans(block.data, words.starts, words.ends, LOWER_VALUES))
            for low in range(0, len(new), 20_000):
                some = new[low:low + 20_000]
                ratios = np.concatenate([ratios, self.word_ratios(Letters(block.data, words.starts[some], words.ends[some]), len(some))])
            numbers, text = _once(numbers, owners(words.first))
            n = np.bincount(text, minlength=block.last - block.first)
            found = ratios[numbers]
            for k, x in enumerate((found, np.maximum(found - KNOWN_RATIO, 0))):
                out[block.first:block.last, k] = np.bincount(text, x, len(n)) / (n + FEW_WORDS)
        self._memo = memo, ratios
        return out

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_memo"}


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            score = sigmoid(model.means(batch.column("text")) @ model.slopes + model.constant)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(score)],
                                             ["doc_id", "held_out", "score"])
    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.5) -> DataFrame:
    """Score whole texts for toxicity, learning from labelled rows that aren't held out.

    `docs` needs doc_id and text, `labels` doc_id and toxic (0 or 1).  A null text is an empty one; texts without words
    are scored by the classes' shares alone.  Where `held_out` is null the row counts as not held out.  Without labels
    of both classes every text gets the class that there is, or 0.  Returns one row per input row: doc_id, held_out,
    score (from 0 to 1, the probability of label 1) and predicted (1 from `threshold` on).
    """
    held_out = F.coalesce(held_out, F.lit(False))
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    model = ToxicityModel(labelled_texts(docs, labels.where(~held_out), "toxic", SAMPLE_PER_CLASS))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = dict(docs.dtypes)["doc_id"]
    return docs.mapInArrow(_score(shared), f"doc_id {kind}, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
