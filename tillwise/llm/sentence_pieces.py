"""SentencePiece ids of whole texts by a max-plus scan over chunks.

A byte-pair model merges the best pair of neighbours again and again.  Its result is the only segmentation of a text in
which no two neighbouring pieces would have been merged differently on their own, so it is a best path: a step from one
piece to the next weighs 0 if the two stay apart, and minus infinity if not.

A text of more than CHUNK characters is split at fixed places.  What a chunk hands on is its transfer matrix: the weight
of the best path from each piece that may lie over its first border to each that may lie over its last.  Such matrices
combine associatively under (max, +), so a scan over them tells which piece lies over each border, and every chunk is
then segmented on its own.  No piece holds a space after another character, so all paths meet at word beginnings, and
each distinct word is segmented once per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.memo import ListMemo, cut, gather, strings
from tillwise.llm.textarrays import Block, hash_spans, text_blocks

#: Characters in a chunk; no piece may be longer.
CHUNK = 1 << 15
BLOCK_BYTES = 1 << 20
SPACE = "▁"
#: Pairs of pieces that a task remembers; beyond that it begins anew.
MOST_PAIRS = 1 << 17


class Pieces:
    """The vocabulary of a SentencePiece model file of the byte-pair kind with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.ids, self.scores, self.names, self.bytes, self.memo, self.pairs = {}, {}, {}, [0] * 256, ListMemo(), {}
        self.surface = [b""] * model.get_piece_size()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.surface[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                if SPACE in piece.lstrip(SPACE) or "\n" in piece:
                    raise ValueError(f"piece {piece!r} runs over the beginning of a word")
                self.scores[piece], self.ids[piece], self.names[piece] = model.get_score(i), i, piece
                self.surface[i] = piece.replace(SPACE, " ").encode()
        if 0 in self.bytes:
            raise ValueError("the model has no pieces for bytes")
        if any(score % 1 for score in self.scores.values()):
            raise ValueError("the model's scores aren't the ranks of merges")
        self.longest = max(map(len, self.scores))
        #: What the model puts before every text that isn't empty.
        self.prefix = " " if model.encode("a", out_type=str)[0].startswith(SPACE) else ""

    def merged(self, text: str) -> list[str]:
        """The pieces of a few characters: the pair with the best score is merged first, the leftmost among equal ones."""
        parts = list(text)
        while True:
            best, at = -np.inf, None
            for k in range(len(parts) - 1):
                score = self.scores.get(parts[k] + parts[k + 1])
                if score is not None and score > best:
                    best, at = score, k
            if at is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def apart(self, before: str, piece: str) -> bool:
        """Whether the two stay as they are side by side; `before` is empty at the beginning of a text."""
        found = self.pairs.get((before, piece))
        if found is None:
            if len(self.pairs) >= MOST_PAIRS:
                self.pairs.clear()
            found = self.pairs[before, piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return found

    def path(self, text: str, start: int = 0, before: str = "") -> list[str | None]:
        """For each position the last piece of the path of weight 0 from `start` to it, or None if there is none.

        `before` is the piece that ends at `start`.  No position has two such paths.
        """
        last: list[str | None] = [None] * (len(text) + 1)
        last[start] = before
        names, apart, longest, reached = self.names, self.apart, self.longest, start
        for end in range(start + 1, len(text) + 1):
            if end - reached > longest:
                break
            for low in range(max(start, end - longest), end):
                if last[low] is not None:
                    # The vocabulary's own string, so that remembered pairs hold no copies.
                    piece = names.get(text[low:end])
                    if piece is None and low == end - 1:
                        piece = text[low]  # a character without a piece; its bytes' pieces stand for it
                    if piece is not None and apart(last[low], piece):
                        last[end], reached = piece, end
                        break
        return last

    def backtraced(self, text: str) -> list[str]:
        """The pieces of the path of weight 0 through a text."""
        last, end, out = self.path(text), len(text), []
        while end:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def segment(self, text: str, short: bool = False) -> list[int]:
        """Ids of a text.  For `short` ones, merging by the definition is the quicker way to the same pieces."""
        text, out = text.replace(" ", SPACE), []
        for piece in self.merged(text) if short and len(text) <= 2 * self.longest else self.backtraced(text):
            out += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
        return out

    def over(self, before: str, after: str) -> list[tuple[int, int]]:
        """The pieces that may lie over the border between two texts or end at it: how many characters of each they take."""
        return [(i, j) for i in range(1, min(self.longest, len(before)) + 1) for j in range(min(self.longest - i, len(after)) + 1)
                if i + j == 1 or before[len(before) - i:] + after[:j] in self.scores]

    def transfer(self, before: str, chunk: str, after: str) -> tuple[np.ndarray, list[int]]:
        """The matrix of a chunk, and how many characters of `after` each of its exits takes.

        Rows are the pieces over the border to `before`, or the beginning of the text if that is empty; columns are those
        over the border to `after`.  The chunk is longer than any piece.
        """
        before, chunk, after = (x.replace(" ", SPACE) for x in (before, chunk, after))
        entries, exits = self.over(before, chunk) if before else [(0, 0)], self.over(chunk, after)
        starts = [i for i in range(self.longest - 1, len(chunk)) if chunk[i] == SPACE and chunk[i - 1] != SPACE]
        out = np.full((len(entries), len(exits)), -np.inf, dtype=np.float32)
        # All paths pass the first and the last word beginning, and one path leads from the one to the other.
        tail = self._exits(chunk, after, exits, starts[-1], "") if starts else None
        for row, (i, j) in zip(out, entries):
            piece = before[len(before) - i:] + chunk[:j]
            if not starts:
                row[:] = self._exits(chunk, after, exits, j, piece)
            elif self.path(chunk[:starts[0]], j, piece)[-1] is not None:
                row[:] = tail
        return out, [j for _, j in exits]

    def _exits(self, chunk: str, after: str, exits: list[tuple[int, int]], start: int, before: str) -> np.ndarray:
        """The weight of the best path from `start`, where the piece `before` ends, to each exit."""
        low = max(0, start - self.longest)
        last = self.path(chunk[low:], start - low, before)
        out = np.full(len(exits), -np.inf, dtype=np.float32)
        for k, (i, j) in enumerate(exits):
            at = len(chunk) - i
            if at >= start and last[at - low] is not None and self.apart(last[at - low], chunk[at:] + after[:j]):
                out[k] = 0
        return out


@lru_cache(maxsize=1)
def _pieces(path: str) -> Pieces:
    """The worker's vocabulary, with the words that its earlier tasks have segmented."""
    return Pieces(path)


def crossings(matrices: list[np.ndarray]) -> list[int]:
    """The number of the exit by which the best path leaves each chunk."""
    best, back = matrices[0][0], []
    for matrix in matrices[1:]:
        paths = best[:, None] + matrix
        back.append(np.argmax(paths, axis=0))
        best = paths.max(axis=0)
    out = [int(np.argmax(best))]
    for step in reversed(back):
        out.append(int(step[out[-1]]))
    return out[::-1]


def _unit_cuts(block: Block) -> np.ndarray:
    """Before spaces that follow something else, and around line feeds, which have no piece but their byte's."""
    data, here = block.data, np.zeros(len(block.data), dtype=bool)
    here[1:] = (data[1:] == 32) & (data[:-1] != 32) | (data[1:] == 10) | (data[:-1] == 10)
    return here


def _encode(path: str, names: list[str], whole: bool):
    """Segment texts, which are whole ones or parts that begin where a piece does."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(path)
        for batch in (batch.slice(low, 1024) for batch in batches for low in range(0, batch.num_rows, 1024)):
            texts = batch.column("text")
            if whole and pieces.prefix:
                texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pieces.prefix, texts, ""))
            for block in text_blocks(texts, BLOCK_BYTES):
                if pieces.memo.full():
                    pieces.memo = ListMemo()
                memo = pieces.memo
                parts = cut(block, _unit_cuts(block))
                numbers, new = memo.look_up(hash_spans(block.data, parts.starts, parts.ends))
                memo.add([pieces.segment(x, short=whole) for x in strings(block, parts, new)])
                ids, bounds = memo.joined(numbers)
                rows = batch.slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(n) for n in names), pa.ListArray.from_arrays(pa.array(bounds[parts.first].astype(np.int32)), pa.array(ids))],
                    [*names, "piece_ids"])
    return run


def chunks_of(text: str, size: int, longest: int) -> Iterator[tuple[str, str, str]]:
    """Chunks of a text that is longer than a piece, with the characters around each that a piece over its border may take.

    The last chunk takes in a rest that isn't longer than a piece.
    """
    starts = range(0, len(text) - longest, size)
    for low in starts:
        high = len(text) if low == starts[-1] else low + size
        yield text[max(0, low - longest):low], text[low:high], text[high:high + longest]


def _chunks(longest: int, prefix: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist()):
                for k, (before, chunk, after) in enumerate(chunks_of(prefix + text, CHUNK, longest)):
                    yield pa.RecordBatch.from_pydict({"row": [row], "chunk": [k], "before": [before], "text": [chunk], "after": [after]})
    return run


def _transfers(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(path)
        for batch in batches:
            found = [pieces.transfer(*x) for x in zip(*(batch.column(c).to_pylist() for c in ("before", "text", "after")))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("chunk"), pa.array([m.tobytes() for m, _ in found], type=pa.binary()),
                 pa.array([takes for _, takes in found], type=pa.list_(pa.int32()))], ["row", "chunk", "matrix", "takes"])
    return run


def _scan(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("chunk")
    left = crossings([np.frombuffer(m, dtype=np.float32).reshape(-1, len(takes)) for m, takes in zip(rows["matrix"], rows["takes"])])
    over = np.array([takes[k] for takes, k in zip(rows["takes"], left)])
    return pd.DataFrame({"row": rows["row"].to_numpy(), "chunk": rows["chunk"].to_numpy(), "skip": np.append(0, over[:-1]), "take": over})


def sentence_piece_ids(docs: DataFrame, model: str) -> DataFrame:
    """Add piece_ids, the model's ids of each whole text, to the columns of `docs`, which need text.

    `model` is the path of a SentencePiece model of the byte-pair kind with byte fallback and without normalisation,
    which all machines have.  Ids are those of the model's own encoder.  Decoding gives a text back exactly; only U+2581,
    which stands for a space in pieces, is read back as one.  A null or empty text has no ids.
    """
    names = docs.columns
    plain = docs.toDF(*(c if c == "text" else f"c{k}" for k, c in enumerate(names)))
    longest, prefix = _pieces(model).longest, _pieces(model).prefix
    kinds = ", ".join(f"{n} {kind}" for n, kind in plain.dtypes)
    short = plain.where(F.coalesce(F.length("text"), F.lit(0)) <= CHUNK).mapInArrow(_encode(model, plain.columns, True), f"{kinds}, piece_ids array<int>")

    long = plain.where(F.length("text") > CHUNK)
    # Equal texts have equal ids, so a text's hashes name it.
    key = F.concat_ws(" ", F.xxhash64("text"), F.crc32("text"), F.length("text"))
    chunks = (long.select(key.alias("row"), "text").dropDuplicates(["row"]).mapInArrow(
                  _chunks(longest, prefix), "row string, chunk long, before string, text string, after string")
              .repartition("row", "chunk"))
    borders = (chunks.mapInArrow(_transfers(model), "row string, chunk long, matrix binary, takes array<int>").groupBy("row")
               .applyInPandas(_scan, "row string, chunk long, skip int, take int"))
    own = chunks.join(borders, ["row", "chunk"]).select("row", "chunk", F.expr("substring(concat(text, substring(after, 1, take)), skip + 1)").alias("text"))
    encoded = own.mapInArrow(_encode(model, ["row", "chunk"], False), "row string, chunk long, piece_ids array<int>")
    joined = encoded.groupBy("row").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("chunk", "piece_ids"))), lambda x: x["piece_ids"])).alias("piece_ids"))
    return short.union(long.withColumn("row", key).join(joined, "row").select(*plain.columns, "piece_ids")).toDF(*names, "piece_ids")


def _decode(path: str, column: str, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surface, prefix = _pieces(path).surface, _pieces(path).prefix
        flat, ends = np.frombuffer(b"".join(surface), dtype=np.uint8), np.cumsum([0, *map(len, surface)])
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows = batch.slice(low, 256)
                lists = rows.column(column).fill_null([])
                ids = np.asarray(lists.flatten())
                first = np.concatenate([[0], np.cumsum(np.diff(np.asarray(lists.offsets)))])
                data, bounds = gather(flat, ends[ids], ends[ids + 1])
                text = pa.Array.from_buffers(pa.string(), len(lists), [None, pa.py_buffer(bounds[first].astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])
                if prefix:
                    text = pc.if_else(pc.starts_with(text, prefix), pc.utf8_slice_codeunits(text, len(prefix)), text)
                yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in names), text], [*names, "decoded"])
    return run


def with_decoded_size(encoded: DataFrame, model: str) -> DataFrame:
    """Decode piece_ids and add decoded_chars and decoded_crc32, by which the decoded text can be compared with another."""
    names = [c for c in encoded.columns if c not in ("decoded_chars", "decoded_crc32")]
    plain = encoded.select(*(F.col(f"`{n}`").alias(f"c{k}") for k, n in enumerate(names)), F.col("piece_ids").alias("decoding"))
    return decoded_text(plain, model, "decoding").select(
        *(F.col(f"c{k}").alias(n) for k, n in enumerate(names)),
        F.length("decoded").alias("decoded_chars"), F.crc32(F.col("decoded").cast("binary")).alias("decoded_crc32"))


def decoded_text(encoded: DataFrame, model: str, column: str = "piece_ids") -> DataFrame:
    """Replace a column of piece ids by `decoded`, the text that they spell; null ids spell an empty text."""
    names = [c for c in encoded.columns if c != column]
    kinds = "".join(f"`{n}` {kind}, " for n, kind in encoded.dtypes if n != column)
    return encoded.mapInArrow(_decode(model, column, names), f"{kinds}decoded string")
