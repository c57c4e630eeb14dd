"""Many texts at a time as one array of UTF-8 bytes: words, shingles and their hashes.

The functions here run inside Spark tasks on Arrow batches.  They work on
blocks of a few hundred kilobytes, so memory does not grow with the batch; a
text longer than a block is a block of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
#: Texts in a block; their number takes the top 10 bits of a set's values.
BLOCK_TEXTS = 1024
VALUE_BITS = 54
VALUE_MASK = np.uint64((1 << VALUE_BITS) - 1)

_STEP = 0x9E3779B97F4A7C15 | 1
_BACK = pow(_STEP, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range; equal values stay equal."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
#: The same values with A-Z read as a-z.
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]

#: Bytes that are part of a word: all but space and 0x09-0x0D.
SOLID = np.ones(256, dtype=bool)
SOLID[[9, 10, 11, 12, 13, 32]] = False

_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _STEP), ("down", _BACK)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class Block(NamedTuple):
    """Texts first to last (exclusive) of a batch: text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, most_bytes: int = BLOCK_BYTES, most_texts: int = BLOCK_TEXTS) -> Iterator[Block]:
    """Cut an Arrow text column into blocks; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, marks, data = column.buffers()
    offsets = np.frombuffer(marks, dtype=width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + most_texts, len(column))
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


class Spans(NamedTuple):
    """Parts of a block's texts in order; those of text i are first[i] to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(block: Block, members: np.ndarray = SOLID) -> Spans:
    """The maximal runs of bytes that are members of words, by default all but space and 0x09-0x0D."""
    solid = np.zeros(len(block.data) + 2, dtype=bool)
    solid[1:-1] = members[block.data]
    opens, closes = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
    joints = block.offsets[1:-1]
    both = joints[solid[joints] & solid[joints + 1]]  # a word ends one text and another begins the next
    opens[both] = closes[both] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return Spans(starts, ends, np.searchsorted(starts, block.offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")))
        high = int(ends[j - 1])
        up, down = _power_tables(high - low)
        total = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(values[data[low:high]] * up[:high - low], out=total[1:])
        out[i:j] = (total[ends[i:j] - low] - total[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return mix(out)


def owners(first: np.ndarray) -> np.ndarray:
    """The number of the text that each span belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words within a text, and the word that each begins at."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    text = owners(first)
    at = np.flatnonzero(text[:n] == text[size - 1:])
    total = hashes[at].copy()
    for k in range(1, size):
        total *= np.uint64(_STEP)
        total += hashes[at + k]
    return mix(total), at


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's word shingles and their texts' numbers.

    A text with fewer words than a shingle has its whole sequence as the only one; a text without words has none.
    """
    values, at = windows(hashes, first, size)
    text = owners(first)[at]
    counts = np.diff(first)
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            whole = hashes[first[short]] + np.uint64(n)
            for k in range(1, n):
                whole = whole * np.uint64(_STEP) + hashes[first[short] + k]
            values, text = np.concatenate([values, mix(whole)]), np.concatenate([text, short])
    return values, text


def distinct(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values, cut to VALUE_BITS bits, in order of text and value, and the texts' numbers."""
    keys = np.sort((text.astype(np.uint64) << np.uint64(VALUE_BITS)) | (values >> np.uint64(64 - VALUE_BITS)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys & VALUE_MASK, (keys >> np.uint64(VALUE_BITS)).astype(np.int64)


def text_column(values: list[str] | pa.Array) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, type=pa.string())
