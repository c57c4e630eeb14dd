"""Counts that describe whole texts: words, symbols, and what is repeated."""

from __future__ import annotations

import numpy as np

from tillwise.llm.textarrays import (BYTE_VALUES, SOLID, Block, Spans, distinct, find_words, hash_spans, mix, owners, windows)


def _marks(members: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(members)] = True
    return out


SYMBOLS = _marks(b"#*$%&|<>")
UPPER = _marks(bytes(range(65, 91)))
LOWER = _marks(bytes(range(97, 123)))
DIGITS = _marks(bytes(range(48, 58)))
STOPS = _marks(b".,;:?")
SHOUTS = _marks(b"!")
#: First bytes of characters in UTF-8.
HEADS = np.ones(256, dtype=bool)
HEADS[128:192] = False

COUNTS = ["n_chars", "n_words", "word_chars", "n_symbols", "n_upper", "n_lower", "n_digits", "n_stops", "n_shouts",
          "n_lines", "n_dup_lines", "n_distinct_words", "n_same_neighbours", "n_repeat_words"]


def count_bytes(block: Block, marks: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    at = np.flatnonzero(marks[block.data])
    return np.diff(np.searchsorted(at, block.offsets))


def _repeats(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each value: whether its text has it again, and whether it comes later than an equal one."""
    keys = mix(values + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, inverse, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return n[inverse] > 1, first[inverse] != np.arange(len(keys))


def lines(block: Block) -> Spans:
    """The parts of each text between line feeds."""
    breaks = np.flatnonzero(block.data == 10)
    starts = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([breaks, block.offsets[1:]]), kind="stable")
    per_text = 1 + np.diff(np.searchsorted(breaks, block.offsets))
    return Spans(starts, ends, np.concatenate([[0], np.cumsum(per_text)]))


def text_counts(block: Block) -> dict[str, np.ndarray]:
    """The COUNTS of each text of a block."""
    words = find_words(block)
    hashes, text = hash_spans(block.data, words.starts, words.ends), owners(words.first)
    n = len(block.offsets) - 1
    per_text = lambda marks, owner: np.bincount(owner[marks], minlength=n)
    found = lines(block)
    line_text = owners(found.first)
    with_word = np.searchsorted(words.starts, found.ends) > np.searchsorted(words.starts, found.starts)
    kept = np.flatnonzero(with_word)
    again = _repeats(hash_spans(block.data, found.starts[kept], found.ends[kept]), line_text[kept])[1]
    runs, at = windows(hashes, words.first, 5)
    twice = at[_repeats(runs, text[at])[0]]
    cover = np.zeros(len(hashes) + 6, dtype=np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + 5, -1)
    covered = np.cumsum(cover)[:len(hashes)] > 0
    same = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])]) if len(hashes) else np.zeros(0, bool)
    return {
        "n_chars": count_bytes(block, HEADS), "n_words": np.diff(words.first), "word_chars": count_bytes(block, HEADS & SOLID),
        "n_symbols": count_bytes(block, SYMBOLS), "n_upper": count_bytes(block, UPPER), "n_lower": count_bytes(block, LOWER),
        "n_digits": count_bytes(block, DIGITS), "n_stops": count_bytes(block, STOPS), "n_shouts": count_bytes(block, SHOUTS),
        "n_lines": per_text(with_word, line_text), "n_dup_lines": np.bincount(line_text[kept][again], minlength=n),
        "n_distinct_words": np.bincount(distinct(hashes, text)[1], minlength=n),
        "n_same_neighbours": per_text(same, text), "n_repeat_words": per_text(covered, text),
    }
