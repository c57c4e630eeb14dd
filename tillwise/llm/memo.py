"""Results that are worked out once for each distinct part of the texts of a task."""

from __future__ import annotations

import numpy as np

from tillwise.llm.textarrays import Block, Spans

#: Distinct parts that are remembered; beyond that a task begins anew, so its memory is bounded.
MOST_PARTS = 1 << 20


class Memo:
    """Numbers distinct hashes in the order in which they are first asked for."""

    def __init__(self):
        self.keys, self.numbers = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)

    def full(self) -> bool:
        return len(self.keys) > MOST_PARTS

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each hash, and where the new ones are first found; these get the next numbers in that order."""
        keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        numbers = np.empty(len(keys), dtype=np.int64)
        numbers[known] = self.numbers[at[known]]
        numbers[~known] = len(self.keys) + np.arange(np.count_nonzero(~known))
        new = ~known
        self.keys = np.insert(self.keys, at[new], keys[new])
        self.numbers = np.insert(self.numbers, at[new], numbers[new])
        return numbers[inverse], first[new]


class ListMemo(Memo):
    """A memo whose results are lists of whole numbers."""

    def __init__(self):
        super().__init__()
        self.values, self.ends = [np.empty(0, dtype=np.int32)], np.zeros(1, dtype=np.int64)

    def add(self, lists: list[list[int]]) -> None:
        lengths = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
        self.values.append(np.fromiter((x for one in lists for x in one), dtype=np.int32, count=int(lengths.sum())))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def joined(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists of these numbers as one array, and where each begins and the last ends."""
        if len(self.values) > 1:
            self.values = [np.concatenate(self.values)]
        return gather(self.values[0], self.ends[numbers], self.ends[numbers + 1])


def gather(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parts of an array one after another, and where each begins in the result and the last ends."""
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    return values[np.repeat(starts - bounds[:-1], np.diff(bounds)) + np.arange(bounds[-1])], bounds


def cut(block: Block, here: np.ndarray) -> Spans:
    """Cut a block's texts at the marked bytes; an empty text has no part."""
    here = here.copy()
    filled = np.diff(block.offsets) > 0
    here[block.offsets[:-1][filled]] = True
    starts = np.flatnonzero(here)
    return Spans(starts, np.append(starts[1:], len(block.data)) if len(starts) else starts, np.searchsorted(starts, block.offsets))


def strings(block: Block, parts: Spans, which: np.ndarray) -> list[str]:
    data = block.data.tobytes()
    return [data[a:b].decode() for a, b in zip(parts.starts[which].tolist(), parts.ends[which].tolist())]
